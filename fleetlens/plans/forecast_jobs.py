"""Forecast jobs: the monthly series, linear and seasonal forecasts, risk tiers
and the forecast table."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.runs import resolve_run_ts
from fleetlens.operators import forecast, staging
from fleetlens.plans.jobs import _store, _tables
from fleetlens.sources.store import TableStore
from fleetlens.sources.tables import FleetTables

log = logging.getLogger(__name__)

FORECAST_COLUMNS = ["ds", "component", "yhat", "yhat_lower", "yhat_upper", "actual_y"]


def build_series(t: FleetTables) -> DataFrame:
    return forecast.fault_series(staging.dedup_faults(t.fault_codes))


def fault_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly raw fault counts per component."""
    return build_series(_tables(spark, tables_dir))


def seasonal_forecasts(store: TableStore, series: DataFrame) -> DataFrame:
    """Fit every component in parallel, store forecasts and status rows, return forecasts.

    The fitted rows are written once; the status report and the forecasts are
    both read from that write, so no model is fitted twice.
    """
    store.write_version("forecast_runs", forecast.forecast_seasonal(series), keep_when_empty=False)
    runs = store.read("forecast_runs")
    status = runs.where(F.col("status") != "ok").select("component", "status", "message")
    store.write_version("forecast_status", status, keep_when_empty=False)
    for row in store.read("forecast_status").collect():
        log.warning("forecast for %s %s: %s", row["component"], row["status"], row["message"])
    return runs.where(F.col("status") == "ok").select(*FORECAST_COLUMNS)


def forecast_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal trend model per component, three months ahead with an 80% interval."""
    t = _tables(spark, tables_dir)
    return seasonal_forecasts(_store(spark, "forecast_components"), build_series(t))


def forecast_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Straight-line forecasts with a residual-based interval."""
    return forecast.forecast_linear(build_series(_tables(spark, tables_dir))).select(*FORECAST_COLUMNS)


def risk_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear forecasts labelled by their ratio to the component's mean count."""
    return forecast.risk_table(forecast.forecast_linear(build_series(_tables(spark, tables_dir))))


def _write_forecast_mart(store: TableStore, mart: DataFrame) -> DataFrame:
    """Replace the forecast table; without a forecast the old rows stay."""
    result = store.write_version("mart_failure_forecast", mart, keep_when_empty=True)
    if not result.committed:
        log.warning("no forecast produced; the previous forecast table stays")
    return store.read("mart_failure_forecast", mart.schema)


def mart_failure_forecast(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """The forecast table from the linear mode, replacing the previous one."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, t.fault_codes)
    mart = forecast.forecast_mart(forecast.forecast_linear(build_series(t)), stamp)
    return _write_forecast_mart(store or _store(spark, "mart_failure_forecast"), mart)


def risk_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast rows per risk tier (linear mode)."""
    return forecast.risk_summary(risk_tier(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval coverage and error of the seasonal model on each series' last three points."""
    return forecast.forecast_backtest(build_series(_tables(spark, tables_dir)))


def forecast_refresh(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                     store: TableStore | None = None) -> DataFrame:
    """Monthly run: series, seasonal fit per component, risk tiers, forecast table."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, t.fault_codes)
    store = store or _store(spark, "forecast_refresh")
    series = build_series(t)
    store.write_version("fault_series", series, keep_when_empty=False)
    series = store.read("fault_series")
    fitted = forecast.with_historical_mean(seasonal_forecasts(store, series), series)
    return _write_forecast_mart(store, forecast.forecast_mart(fitted, stamp))
