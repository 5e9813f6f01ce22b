"""Fault-spike detection: per vehicle and component, score each month's fault
count against that pair's own monthly baseline.

The baseline is computed with aggregate window functions over the monthly
mart partitioned by (vehicle_id, component), so the mart is scanned once and
no join back to a grouped copy is needed. A window partition holds one row per
month of one pair, so its size is bounded by the length of the history, never
by fault volume.

Thresholds are decided exactly. With n months, S = sum of counts, Q = sum of
squared counts and d = n * x - S, the test z >= k is
``d > 0 and d^2 * (n - 1) >= k^2 * n * (n * Q - S^2)``, evaluated in 38-digit
decimals, so a z of exactly 2 or 3 never falls on the wrong side through
floating point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import round_quotient

MIN_MONTHS = 3
WARNING_Z = 2
CRITICAL_Z = 3

_D38 = T.DecimalType(38, 0)


def vehicle_baselines(monthly: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """Mean, sample deviation and maximum of monthly fault counts per pair."""
    return (
        monthly.groupBy("vehicle_id", "component")
        .agg(
            F.avg(F.col("total_faults").cast("double")).alias("avg_faults"),
            F.stddev_samp(F.col("total_faults").cast("double")).alias("stddev_faults"),
            F.max("total_faults").alias("max_faults"),
            F.count(F.lit(1)).alias("months_observed"),
        )
        .where(F.col("months_observed") >= min_months)
    )


def _z_at_least(d: Column, n: Column, spread: Column, k: int) -> Column:
    """Exact test of (x - mean) / sample_stddev >= k from integer sums."""
    lhs = (d * d * (n - F.lit(1).cast(_D38))).cast(_D38)
    rhs = (F.lit(k * k).cast(_D38) * n * spread).cast(_D38)
    return (d > 0) & (spread > 0) & (lhs >= rhs)


def fault_zscores(
    monthly: DataFrame,
    min_months: int = MIN_MONTHS,
    warning_z: int = WARNING_Z,
    critical_z: int = CRITICAL_Z,
) -> DataFrame:
    """Every monthly vehicle-component count scored against its pair's baseline.

    ``monthly`` has the mart_failure_rates columns. Pairs with fewer than
    ``min_months`` monthly rows are dropped; months without faults are absent
    and do not count, and the scored month is part of its own baseline.
    """
    pair = Window.partitionBy("vehicle_id", "component")
    x = F.col("total_faults").cast(_D38)
    # All baseline aggregates in one projection, so Spark evaluates them in a
    # single window pass over each pair's months.
    scored = (
        monthly.select(
            "vehicle_id",
            "vehicle_model",
            "fleet_id",
            "component",
            "period_month",
            "total_faults",
            "critical_faults",
            F.count(F.lit(1)).over(pair).cast(_D38).alias("_n"),
            F.sum(x).over(pair).cast(_D38).alias("_s"),
            F.sum(x * x).over(pair).cast(_D38).alias("_q"),
            F.stddev_samp(F.col("total_faults").cast("double")).over(pair).alias("stddev_faults"),
        )
        .where(F.col("_n") >= min_months)
        .withColumn("avg_faults", F.col("_s").cast("double") / F.col("_n").cast("double"))
        .withColumn("_d", (F.col("_n") * x - F.col("_s")).cast(_D38))
        .withColumn("_spread", (F.col("_n") * F.col("_q") - F.col("_s") * F.col("_s")).cast(_D38))
    )
    d, n, spread = F.col("_d"), F.col("_n"), F.col("_spread")
    z = (F.col("total_faults") - F.col("avg_faults")) / F.col("stddev_faults")
    warning = _z_at_least(d, n, spread, warning_z)
    critical = _z_at_least(d, n, spread, critical_z)
    flat = (spread <= 0) | F.col("stddev_faults").isNull()
    return scored.select(
        "vehicle_id",
        "vehicle_model",
        "fleet_id",
        "component",
        "period_month",
        "total_faults",
        "critical_faults",
        "avg_faults",
        "stddev_faults",
        round_quotient(d, n, 2).cast(T.DecimalType(12, 2)).alias("deviation_from_mean"),
        F.when(flat, F.lit(0)).otherwise(F.round(z, 2)).cast(T.DecimalType(12, 2)).alias("z_score"),
        warning.alias("is_anomaly"),
        F.when(critical, "critical").when(warning, "warning").otherwise("normal").alias("alert_level"),
    )


def mart_anomaly_alerts(zscores: DataFrame) -> DataFrame:
    """The anomalous rows, highest z first, then latest month first."""
    return zscores.where("is_anomaly").orderBy(F.desc("z_score"), F.desc_nulls_last("period_month"))


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Total, critical and warning alert counts; zeros when there are none."""
    return alerts.agg(
        F.count(F.lit(1)).alias("total_alerts"),
        F.count_if(F.col("alert_level") == "critical").alias("critical_alerts"),
        F.count_if(F.col("alert_level") == "warning").alias("warning_alerts"),
    )


def alert_table(alerts: DataFrame) -> DataFrame:
    """The dashboard's eight-column alert table with a year-month label."""
    return alerts.select(
        "alert_level",
        "vehicle_id",
        "vehicle_model",
        "component",
        F.date_format("period_month", "yyyy-MM").alias("month"),
        "total_faults",
        F.bround("avg_faults", 1).alias("avg_faults"),
        "z_score",
    )


def top_anomalies(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest z-scores; ties by latest month, then vehicle and component."""
    return alerts.orderBy(
        F.desc("z_score"),
        F.desc_nulls_last("period_month"),
        F.asc_nulls_last("vehicle_id"),
        F.asc_nulls_last("component"),
    ).limit(k)
