"""Reliability jobs: causes, survival, comebacks and likelihood of faults."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.runs import ts_value
from fleetlens.operators import reliability, staging
from fleetlens.plans.jobs import _tables

OBSERVED_UNTIL = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def fault_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each staged fault with the vehicle's last reading and charging session before it."""
    t = _tables(spark, tables_dir)
    return reliability.fault_context(
        staging.stg_fault_codes(t.fault_codes), staging.dedup_telemetry(t.telemetry), t.charging_sessions
    )


def charging_battery_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery faults per 100 charging sessions by model and share of fast charging."""
    t = _tables(spark, tables_dir)
    return reliability.charging_battery_faults(
        t.charging_sessions, staging.stg_vehicles(t.vehicles), staging.stg_fault_codes(t.fault_codes)
    )


def component_survival(spark: SparkSession, tables_dir: str, observed_until: dt.datetime = OBSERVED_UNTIL) -> DataFrame:
    """Share of components still free of faults, by days since the last one."""
    return reliability.component_survival(
        staging.stg_fault_codes(_tables(spark, tables_dir).fault_codes), observed_until
    )


def repair_comebacks(spark: SparkSession, tables_dir: str, observed_until: dt.datetime = OBSERVED_UNTIL) -> DataFrame:
    """Repairs followed by a fault of the same component within 30 days, per service center."""
    t = _tables(spark, tables_dir)
    return reliability.repair_comebacks(
        staging.stg_repair_logs(t.repair_logs), staging.stg_fault_codes(t.fault_codes), observed_until
    )


def fault_code_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault codes that strike the same vehicle in the same month, against chance."""
    return reliability.fault_code_pairs(staging.stg_fault_codes(_tables(spark, tables_dir).fault_codes))


def vehicle_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each vehicle with its period of validity."""
    return reliability.vehicle_history(_tables(spark, tables_dir).vehicles)


def failure_likelihood(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Chance of a fault in the next 30 days per vehicle and component, and whether one occurred."""
    t = _tables(spark, tables_dir)
    now = ts_value(as_of)

    def known(df: DataFrame) -> DataFrame:
        return df.where(F.col("landed_at") < now)

    vehicles = known(t.vehicles).where(F.col("vehicle_id").isNotNull()).select("vehicle_id").distinct()
    faults = staging.stg_fault_codes(known(t.fault_codes)).where(F.col("component").isNotNull())
    chances = reliability.failure_likelihood(vehicles, faults, known(t.telemetry), as_of)
    happened = (
        staging.stg_fault_codes(t.fault_codes)
        .where((F.col("occurred_at") >= now) & (F.col("occurred_at") < now + F.expr("INTERVAL 30 DAYS")))
        .select("vehicle_id", "component").distinct().withColumn("had_fault", F.lit(True))
    )
    return chances.join(happened, ["vehicle_id", "component"], "left").select(
        "vehicle_id", "component", "likelihood", F.coalesce("had_fault", F.lit(False)).alias("had_fault")
    )
