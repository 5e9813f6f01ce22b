"""Monthly fault-count forecasts per component, with risk tiers.

The training series is one aggregate over the faults: monthly counts per
component. Each component's series (one row per month, so a few dozen rows
however many faults there are) is then fitted on its own:

* ``linear`` mode is pure Spark SQL: least squares of the count on the month
  index with window aggregates, and a residual-based 80% interval.
* ``seasonal`` mode fits, per component in parallel with ``applyInPandas``, a
  piecewise-linear trend with changepoints plus yearly Fourier seasonality:
  the additive model of Taylor and Letham ("Forecasting at Scale", 2018),
  estimated as penalized least squares in NumPy. Changepoint slopes get a
  Gaussian penalty matching a Laplace prior of scale 0.1; the 80% interval
  combines the residual variance with the parameter uncertainty.

A component with too few points, or whose fit fails, produces a status row
instead of forecasts and does not stop the others.
"""

from __future__ import annotations

import math

import sys

import numpy as np
import pandas as pd

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import month_start

# The per-group fit functions run in Python workers. Pickling this module by
# value ships them with the task, so executors need NumPy and pandas but not
# an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_POINTS = 6
HORIZON = 3
INTERVAL_Z = 1.2816  # two-sided 80% normal interval
CHANGEPOINT_PRIOR = 0.1
SEASONALITY_PRIOR = 10.0
#: Months at which the trend may bend, and the part of the series they are spread over.
CHANGEPOINTS, CHANGEPOINT_RANGE = 25, 0.8
#: Yearly waves in the season.
SEASONALITY_ORDER = 5
HIGH_RATIO = 1.4
MEDIUM_RATIO = 1.1

FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("ds", T.DateType()),
        T.StructField("component", T.StringType()),
        T.StructField("yhat", T.DoubleType()),
        T.StructField("yhat_lower", T.DoubleType()),
        T.StructField("yhat_upper", T.DoubleType()),
        T.StructField("actual_y", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
    ]
)

BACKTEST_SCHEMA = T.StructType(
    [
        T.StructField("component", T.StringType()),
        T.StructField("holdout_points", T.IntegerType()),
        T.StructField("covered", T.IntegerType()),
        T.StructField("mae", T.DoubleType()),
    ]
)


def fault_series(faults: DataFrame) -> DataFrame:
    """Monthly fault counts per component; months without faults are absent."""
    return faults.groupBy(month_start("occurred_at").alias("ds"), "component").agg(
        F.count(F.lit(1)).cast("double").alias("y")
    )


def training_series(series: DataFrame) -> DataFrame:
    """The series rows a model can use: known month and component."""
    return series.where(F.col("ds").isNotNull() & F.col("component").isNotNull())


# -- linear mode -------------------------------------------------------------------------
def _month_index(ds) -> F.Column:
    return F.year(ds) * 12 + F.month(ds)


def linear_fit(series: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Per component: n, intercept, slope, residual deviation, last point, mean of y."""
    per = Window.partitionBy("component")
    x = F.col("x").cast("double")
    s = training_series(series).withColumn("x", _month_index(F.col("ds")) - F.min(_month_index(F.col("ds"))).over(per))
    fitted = s.withColumn("_b", F.regr_slope("y", x).over(per)).withColumn("_a", F.regr_intercept("y", x).over(per))
    resid = F.col("y") - (F.col("_a") + F.col("_b") * x)
    return (
        fitted.groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.first("_a").alias("a"),
            F.first("_b").alias("b"),
            F.sum(resid * resid).alias("ssr"),
            F.max("x").alias("x_last"),
            F.max("ds").alias("ds_last"),
            F.avg("y").alias("historical_mean"),
        )
        .where(F.col("n") >= min_points)
        .withColumn("s", F.sqrt(F.greatest(F.col("ssr"), F.lit(0.0)) / (F.col("n") - 2)))
    )


def linear_history(series: DataFrame, min_points: int = MIN_POINTS) -> DataFrame:
    """Fitted straight-line values of the observed months, with ``actual_y``."""
    fit = linear_fit(series, min_points)
    per = Window.partitionBy("component")
    observed = training_series(series).withColumn(
        "x", _month_index(F.col("ds")) - F.min(_month_index(F.col("ds"))).over(per)
    )
    yhat = F.col("a") + F.col("b") * F.col("x").cast("double")
    return observed.join(fit, "component").select(
        "ds",
        "component",
        yhat.alias("yhat"),
        (yhat - INTERVAL_Z * F.col("s")).alias("yhat_lower"),
        (yhat + INTERVAL_Z * F.col("s")).alias("yhat_upper"),
        F.col("y").alias("actual_y"),
        "historical_mean",
    )


def forecast_linear(series: DataFrame, horizon: int = HORIZON, min_points: int = MIN_POINTS) -> DataFrame:
    """Straight-line forecasts of the next ``horizon`` month starts per component."""
    fit = linear_fit(series, min_points)
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k")
    yhat = F.col("a") + F.col("b") * (F.col("x_last") + F.col("k")).cast("double")
    return (
        fit.select("*", steps)
        .select(
            F.add_months("ds_last", F.col("k")).alias("ds"),
            "component",
            yhat.alias("yhat"),
            (yhat - INTERVAL_Z * F.col("s")).alias("yhat_lower"),
            (yhat + INTERVAL_Z * F.col("s")).alias("yhat_upper"),
            F.lit(None).cast("double").alias("actual_y"),
            "historical_mean",
        )
    )


# -- seasonal mode -----------------------------------------------------------------------
def _design(m_abs: np.ndarray, t: np.ndarray, changepoints: np.ndarray, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - c, 0.0) for c in changepoints]
    for k in range(1, order + 1):
        angle = 2.0 * math.pi * k * m_abs / 12.0
        cols += [np.sin(angle), np.cos(angle)]
    return np.column_stack(cols)


def fit_seasonal(months: np.ndarray, y: np.ndarray, future_months: np.ndarray,
                 changepoint_prior: float = CHANGEPOINT_PRIOR, z: float = INTERVAL_Z):
    """Fit the trend-plus-season model to one series and predict the given months.

    ``months`` and ``future_months`` are absolute month numbers (year*12 + month);
    ``future_months`` may also contain observed months to get fitted values.
    Returns (yhat, lower, upper) arrays for ``future_months``.
    """
    order_idx = np.argsort(months)
    months = months[order_idx].astype(float)
    y = y[order_idx].astype(float)
    n = len(y)
    span = max(months[-1] - months[0], 1.0)
    t = (months - months[0]) / span
    t_new = (future_months.astype(float) - months[0]) / span
    scale = max(np.max(np.abs(y)), 1.0)
    ys = y / scale

    # the trend may bend at months spread evenly over the first part of the series
    early = np.unique(t[1 : int(CHANGEPOINT_RANGE * n)])
    spread = np.linspace(0, len(early) - 1, min(CHANGEPOINTS, len(early))).round().astype(int)
    changepoints = early[spread]
    order = SEASONALITY_ORDER

    X = _design(months, t, changepoints, order)
    X_new = _design(future_months.astype(float), t_new, changepoints, order)
    n_cp = len(changepoints)
    prior_var = np.concatenate(
        [[np.inf, np.inf], np.full(n_cp, 2.0 * changepoint_prior**2), np.full(2 * order, SEASONALITY_PRIOR**2)]
    )
    inv_prior = np.where(np.isinf(prior_var), 0.0, 1.0 / prior_var)

    sigma2 = max(np.var(ys), 1e-6)
    for _ in range(5):
        A = X.T @ X + sigma2 * np.diag(inv_prior)
        beta = np.linalg.solve(A, X.T @ ys)
        resid = ys - X @ beta
        hat_df = np.trace(X @ np.linalg.solve(A, X.T))
        dof = max(n - hat_df, 1.0)
        sigma2 = max(float(resid @ resid) / dof, 1e-6)
    A = X.T @ X + sigma2 * np.diag(inv_prior)
    cov = sigma2 * np.linalg.inv(A)
    mean = X_new @ beta
    var = sigma2 + np.einsum("ij,jk,ik->i", X_new, cov, X_new)
    half = z * np.sqrt(np.maximum(var, 0.0))
    return mean * scale, (mean - half) * scale, (mean + half) * scale


def _month_number(ds: pd.Series) -> np.ndarray:
    d = pd.to_datetime(ds)
    return (d.dt.year * 12 + d.dt.month).to_numpy()


def _from_month_number(m: np.ndarray) -> list:
    return [pd.Timestamp(year=int((v - 1) // 12), month=int((v - 1) % 12 + 1), day=1).date() for v in m]


def _forecast_group(pdf: pd.DataFrame, horizon: int, min_points: int, include_history: bool = False) -> pd.DataFrame:
    component = pdf["component"].iloc[0]
    empty = {"ds": None, "component": component, "yhat": None, "yhat_lower": None, "yhat_upper": None,
             "actual_y": None}
    if len(pdf) < min_points:
        return pd.DataFrame([{**empty, "status": "skipped", "message": f"{len(pdf)} points"}])
    try:
        months = _month_number(pdf["ds"])
        future = months.max() + np.arange(1, horizon + 1)
        targets = np.concatenate([np.sort(months), future]) if include_history else future
        yhat, lo, hi = fit_seasonal(months, pdf["y"].to_numpy(), targets)
        if not np.all(np.isfinite(yhat)):
            raise ValueError("non-finite forecast")
    except Exception as exc:
        return pd.DataFrame([{**empty, "status": "failed", "message": str(exc)}])
    observed = dict(zip(months.tolist(), pdf["y"].astype(float).tolist()))
    return pd.DataFrame(
        {
            "ds": _from_month_number(targets),
            "component": component,
            "yhat": yhat,
            "yhat_lower": np.minimum(lo, yhat),
            "yhat_upper": np.maximum(hi, yhat),
            "actual_y": [observed.get(m) for m in targets.tolist()],
            "status": "ok",
            "message": None,
        }
    )


def forecast_seasonal(series: DataFrame, horizon: int = HORIZON, min_points: int = MIN_POINTS,
                      include_history: bool = False) -> DataFrame:
    """One model per component series, fitted in parallel; status rows included.

    Rows with ``status = 'ok'`` are forecasts; 'skipped' and 'failed' rows
    report the components without forecasts. ``include_history`` adds the
    fitted values of the observed months, with ``actual_y`` set.
    """
    return (
        training_series(series)
        .groupBy("component")
        .applyInPandas(lambda pdf: _forecast_group(pdf, horizon, min_points, include_history), FORECAST_SCHEMA)
    )


def _backtest_group(pdf: pd.DataFrame, holdout: int, min_points: int) -> pd.DataFrame:
    pdf = pdf.sort_values("ds")
    if len(pdf) < min_points:
        return pd.DataFrame(columns=[f.name for f in BACKTEST_SCHEMA.fields])
    months = _month_number(pdf["ds"])
    y = pdf["y"].to_numpy(dtype=float)
    train_m, test_m = months[:-holdout], months[-holdout:]
    yhat, lo, hi = fit_seasonal(train_m, y[:-holdout], test_m)
    actual = y[-holdout:]
    covered = int(np.sum((actual >= lo) & (actual <= hi)))
    return pd.DataFrame(
        {
            "component": [pdf["component"].iloc[0]],
            "holdout_points": [holdout],
            "covered": [covered],
            "mae": [float(np.mean(np.abs(actual - yhat)))],
        }
    )


def forecast_backtest(series: DataFrame, holdout: int = HORIZON, min_points: int = 9) -> DataFrame:
    """Hold out each component's last points, forecast them, report coverage and error."""
    return (
        training_series(series)
        .groupBy("component")
        .applyInPandas(lambda pdf: _backtest_group(pdf, holdout, min_points), BACKTEST_SCHEMA)
    )


# -- risk and the forecast mart -------------------------------------------------------------
def risk_tier(yhat, historical_mean) -> F.Column:
    """'unknown' for a zero mean, else high / medium / low by forecast over mean."""
    ratio = F.col(yhat) / F.col(historical_mean)
    return (
        F.when(F.col(historical_mean) == 0, "unknown")
        .when(ratio >= HIGH_RATIO, "high")
        .when(ratio >= MEDIUM_RATIO, "medium")
        .otherwise("low")
    )


def with_historical_mean(forecasts: DataFrame, series: DataFrame) -> DataFrame:
    """Adds each component's mean observed monthly count."""
    means = training_series(series).groupBy("component").agg(F.avg("y").alias("historical_mean"))
    return forecasts.join(means, "component", "left")


def risk_table(forecasts: DataFrame) -> DataFrame:
    """Forecast rows (with ``historical_mean``) labelled with their risk tier."""
    return forecasts.select(
        "component",
        F.col("ds").alias("forecast_month"),
        "yhat",
        "historical_mean",
        risk_tier("yhat", "historical_mean").alias("risk_tier"),
    )


def forecast_mart(forecasts: DataFrame, run_ts) -> DataFrame:
    """The stored forecast table: rounded prediction and bounds, tier and stamp."""
    dec = T.DecimalType(8, 2)
    return forecasts.select(
        "component",
        F.col("ds").alias("forecast_month"),
        F.bround("yhat", 2).cast(dec).alias("predicted_faults"),
        F.bround("yhat_lower", 2).cast(dec).alias("lower_bound"),
        F.bround("yhat_upper", 2).cast(dec).alias("upper_bound"),
        risk_tier("yhat", "historical_mean").alias("risk_tier"),
        F.lit(run_ts).cast("timestamp").alias("generated_at"),
    )


def risk_summary(mart: DataFrame) -> DataFrame:
    """Forecast rows per risk tier."""
    return mart.groupBy("risk_tier").agg(F.count(F.lit(1)).alias("forecasts"))
