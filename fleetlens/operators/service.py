"""Service-operations views: open faults waiting for a repair, and the
repair workload of each technician.

Both are single aggregates after one anti join or none, so they scale with
the fault and repair tables like the other marts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import exact_mean, month_start, round_quotient


def repair_backlog(faults: DataFrame, repairs: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Unresolved faults that no repair points at, per component and severity.

    ``faults`` and ``repairs`` hold one row per id. Ages are whole days from
    ``occurred_at`` to ``as_of`` (NULL times are counted but have no age).
    """
    repaired = repairs.where(F.col("fault_id").isNotNull()).select("fault_id").distinct()
    waiting = faults.where(F.col("resolved") == F.lit(False)).join(repaired, "fault_id", "left_anti")
    age = F.datediff(F.lit(as_of).cast(T.TimestampType()).cast(T.DateType()), F.to_date("occurred_at"))
    return waiting.groupBy("component", "severity").agg(
        F.count(F.lit(1)).alias("open_faults"),
        F.min("occurred_at").alias("oldest_occurred_at"),
        round_quotient(F.sum(age), F.count(age), 1).cast(T.DecimalType(12, 1)).alias("mean_age_days"),
        F.max(age).alias("max_age_days"),
    )


def technician_workload(repairs: DataFrame) -> DataFrame:
    """Repairs, labor hours, mean repair time and spend per technician and repair month."""
    cost = F.col("parts_cost_usd") + F.col("labor_cost_usd")
    return repairs.groupBy("technician_id", month_start("repair_start").alias("period_month")).agg(
        F.count(F.lit(1)).alias("repairs"),
        F.coalesce(F.sum("labor_hours"), F.lit(0)).cast(T.DecimalType(18, 2)).alias("labor_hours"),
        exact_mean("mttr_hours", 2, 2).cast(T.DecimalType(10, 2)).alias("avg_mttr_hours"),
        F.coalesce(F.sum(cost), F.lit(0)).cast(T.DecimalType(22, 2)).alias("total_cost"),
        F.count_if(F.col("warranty_claim")).alias("warranty_repairs"),
    )


def battery_degradation(telemetry_month: DataFrame, min_months: int = 3) -> DataFrame:
    """Per vehicle, the least-squares slope of monthly mean battery health per month.

    ``telemetry_month`` has one row per vehicle and month (``period_month``,
    ``avg_battery_soh_pct``); a negative slope is health lost per month.
    """
    index = F.year("period_month") * 12 + F.month("period_month")
    soh = F.col("avg_battery_soh_pct").cast("double")
    return (
        telemetry_month.where(F.col("vehicle_id").isNotNull() & F.col("period_month").isNotNull() & soh.isNotNull())
        .groupBy("vehicle_id")
        .agg(
            F.count(F.lit(1)).alias("months_observed"),
            F.min("period_month").alias("first_month"),
            F.max("period_month").alias("last_month"),
            F.regr_slope(soh, index.cast("double")).alias("soh_slope_per_month"),
        )
        .where(F.col("months_observed") >= min_months)
    )


def service_center_turnaround(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """Hours from a fault to the start of its repair, per service center and repair month.

    ``repairs`` and ``faults`` hold one row per id; repairs without a known
    fault or either time are left out.
    """
    occurred = faults.select("fault_id", F.col("occurred_at").alias("_fault_at"))
    hours = (F.unix_micros("repair_start") - F.unix_micros("_fault_at")).cast("double") / 3.6e9
    return (
        repairs.join(occurred, "fault_id")
        .where(F.col("repair_start").isNotNull() & F.col("_fault_at").isNotNull())
        .groupBy("service_center", month_start("repair_start").alias("period_month"))
        .agg(
            F.count(F.lit(1)).alias("repairs"),
            F.avg(hours).alias("mean_hours_to_repair"),
            F.max(hours).alias("max_hours_to_repair"),
        )
    )


def ota_version_fault_rates(telemetry: DataFrame, staged_faults: DataFrame) -> DataFrame:
    """Faults per vehicle-month, split by the OTA version the vehicle reported that month.

    A vehicle-month's version is that of its latest reading (the greater
    version text on a tie), found with a max over (time, version) that is
    partially aggregated per map task, so a vehicle with a large share of the
    readings is reduced before the shuffle. Vehicle-months without faults
    count with zero faults.
    """
    reported = (
        telemetry.where(
            F.col("vehicle_id").isNotNull() & F.col("recorded_at").isNotNull() & F.col("ota_version").isNotNull()
        )
        .groupBy("vehicle_id", month_start("recorded_at").alias("period_month"))
        .agg(F.max(F.struct("recorded_at", "ota_version")).alias("_latest"))
        .select("vehicle_id", "period_month", F.col("_latest.ota_version").alias("ota_version"))
    )
    faults = staged_faults.groupBy("vehicle_id", month_start("occurred_at").alias("period_month")).agg(
        F.count(F.lit(1)).alias("_faults"),
        F.count_if(F.col("component") == "ota_module").alias("_ota_faults"),
    )
    joined = reported.join(faults, ["vehicle_id", "period_month"], "left")
    return joined.groupBy("ota_version").agg(
        F.count(F.lit(1)).alias("vehicle_months"),
        F.coalesce(F.sum("_faults"), F.lit(0)).cast("long").alias("faults"),
        F.coalesce(F.sum("_ota_faults"), F.lit(0)).cast("long").alias("ota_module_faults"),
        (F.coalesce(F.sum("_faults"), F.lit(0)) / F.count(F.lit(1))).cast("double").alias("faults_per_vehicle_month"),
    )
