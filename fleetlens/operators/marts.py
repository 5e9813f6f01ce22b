"""Monthly marts: repair times, failure rates, telemetry and the vehicle scorecard.

Every mart is one hash aggregate (partial aggregation before the shuffle, so a
very busy vehicle or component is collapsed map-side) followed, where needed,
by joins of already aggregated sides on their shared keys. Rounded measures
use exact integer rounding (see ``round_quotient``); types are fixed at the
end so the written tables have stable schemas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import (
    approx_median,
    exact_mean,
    exact_median,
    month_start,
    round_quotient,
)


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def mart_mttr(repairs_with_cost: DataFrame, approximate_median: bool = False) -> DataFrame:
    """Repair time and cost statistics per component, severity and repair month.

    Input: staged repairs with ``total_repair_cost`` and ``repair_month``.
    The median is exact and interpolated by default; ``approximate_median``
    swaps in a rank-bounded sketch for very large groups.
    """
    median = approx_median("mttr_hours", 2) if approximate_median else exact_median("mttr_hours", 2)
    return (
        repairs_with_cost.groupBy("component", "severity", F.col("repair_month").alias("period_month"))
        .agg(
            exact_mean("mttr_hours", 2, 2).cast(_dec(10, 2)).alias("avg_mttr_hours"),
            median.cast(_dec(10, 2)).alias("median_mttr_hours"),
            F.min("mttr_hours").cast(_dec(10, 2)).alias("min_mttr_hours"),
            F.max("mttr_hours").cast(_dec(10, 2)).alias("max_mttr_hours"),
            F.count(F.lit(1)).alias("total_repairs"),
            F.sum("total_repair_cost").cast(_dec(21, 2)).alias("total_cost"),
            exact_mean("total_repair_cost", 2, 2).cast(_dec(15, 2)).alias("avg_repair_cost"),
            F.count_if(F.col("is_warranty_claim")).alias("warranty_claims"),
        )
    )


def mart_failure_rates(vehicle_faults: DataFrame) -> DataFrame:
    """Monthly fault counts by severity, resolution and open rate per vehicle and component."""
    sev = F.col("severity")
    total = F.count(F.lit(1))
    return vehicle_faults.groupBy(
        "vehicle_id", "vehicle_model", "fleet_id", "component", F.col("fault_month").alias("period_month")
    ).agg(
        total.alias("total_faults"),
        F.count_if(sev == "critical").alias("critical_faults"),
        F.count_if(sev == "high").alias("high_faults"),
        F.count_if(sev == "medium").alias("medium_faults"),
        F.count_if(sev == "low").alias("low_faults"),
        F.count_if(F.col("is_resolved")).alias("resolved_faults"),
        F.count_if(~F.col("is_resolved")).alias("open_faults"),
        round_quotient(F.count_if(~F.col("is_resolved")) * 100, total, 2)
        .cast(_dec(5, 2))
        .alias("open_rate_pct"),
        round_quotient(F.sum("vehicle_age_years"), F.count("vehicle_age_years"), 1)
        .cast(_dec(5, 1))
        .alias("avg_vehicle_age_years"),
    )


def telemetry_monthly(staged_telemetry: DataFrame) -> DataFrame:
    """Monthly battery, temperature, regeneration, cycles and update status per vehicle."""
    return staged_telemetry.groupBy("vehicle_id", month_start("recorded_at").alias("period_month")).agg(
        exact_mean("battery_soh_pct", 2, 2).cast(_dec(5, 2)).alias("avg_battery_soh_pct"),
        F.min("battery_soh_pct").cast(_dec(5, 2)).alias("min_battery_soh_pct"),
        exact_mean("battery_temp_c", 1, 1).cast(_dec(5, 1)).alias("avg_battery_temp_c"),
        exact_mean("motor_temp_c", 1, 1).cast(_dec(5, 1)).alias("avg_motor_temp_c"),
        exact_mean("regen_efficiency_pct", 1, 1).cast(_dec(5, 1)).alias("avg_regen_efficiency_pct"),
        F.max("charge_cycles").alias("max_charge_cycles"),
        F.bool_or("ota_update_pending").alias("has_pending_ota"),
    )


def fault_monthly(staged_faults: DataFrame) -> DataFrame:
    """Monthly fault and critical-fault counts per vehicle."""
    return staged_faults.groupBy("vehicle_id", month_start("occurred_at").alias("period_month")).agg(
        F.count(F.lit(1)).alias("total_faults"),
        F.count_if(F.col("severity") == "critical").alias("critical_faults"),
    )


def repair_monthly(repairs_with_cost: DataFrame) -> DataFrame:
    """Monthly repair spend, mean repair time and repair count per vehicle, by repair month."""
    return repairs_with_cost.groupBy("vehicle_id", F.col("repair_month").alias("period_month")).agg(
        F.sum("total_repair_cost").cast(_dec(21, 2)).alias("total_repair_cost"),
        exact_mean("mttr_hours", 2, 2).cast(_dec(10, 2)).alias("avg_mttr_hours"),
        F.count(F.lit(1)).alias("total_repairs"),
    )


def mart_vehicle_health(telemetry_m: DataFrame, fault_m: DataFrame, repair_m: DataFrame) -> DataFrame:
    """Telemetry-driven monthly scorecard; fault and repair measures default to 0.

    All three sides are aggregated on (vehicle_id, period_month) before they
    meet, so the joins see one row per key on each side and reuse the hash
    partitioning of the aggregates.
    """
    keys = ["vehicle_id", "period_month"]
    zero_dec = F.lit(0).cast(_dec(21, 2))
    return (
        telemetry_m.join(fault_m, keys, "left")
        .join(repair_m, keys, "left")
        .select(
            *keys,
            "avg_battery_soh_pct",
            "min_battery_soh_pct",
            "avg_battery_temp_c",
            "avg_motor_temp_c",
            "avg_regen_efficiency_pct",
            "max_charge_cycles",
            "has_pending_ota",
            F.coalesce("total_faults", F.lit(0).cast("bigint")).alias("total_faults"),
            F.coalesce("critical_faults", F.lit(0).cast("bigint")).alias("critical_faults"),
            F.coalesce("total_repair_cost", zero_dec).cast(_dec(21, 2)).alias("total_repair_cost"),
            F.coalesce("avg_mttr_hours", F.lit(0).cast(_dec(10, 2))).cast(_dec(10, 2)).alias("avg_mttr_hours"),
            F.coalesce("total_repairs", F.lit(0).cast("bigint")).alias("total_repairs"),
        )
    )


def raw_mart_mttr_by_component(repairs: DataFrame) -> DataFrame:
    """Mean and median repair hours per component, severity and month, no staging filter."""
    return repairs.groupBy("component", "severity", month_start("repair_start").alias("period_month")).agg(
        exact_mean("mttr_hours", 2, 2).cast(_dec(8, 2)).alias("avg_mttr_hours"),
        exact_median("mttr_hours", 2).cast(_dec(8, 2)).alias("median_mttr_hours"),
        F.count(F.lit(1)).cast("int").alias("total_repairs"),
    )


def raw_mart_failure_rates(faults: DataFrame) -> DataFrame:
    """Monthly fault, critical and resolved counts and unresolved share, from raw faults."""
    total = F.count(F.lit(1))
    return faults.groupBy("vehicle_id", "component", month_start("occurred_at").alias("period_month")).agg(
        total.cast("int").alias("fault_count"),
        F.count_if(F.col("severity") == "critical").cast("int").alias("critical_count"),
        F.count_if(F.col("resolved")).cast("int").alias("resolved_count"),
        round_quotient(F.count_if(~F.col("resolved")) * 100, total, 2)
        .cast(_dec(5, 2))
        .alias("failure_rate_pct"),
    )


def raw_mart_vehicle_health(
    telemetry: DataFrame, faults: DataFrame, repairs: DataFrame, fanout_cost: bool = False
) -> DataFrame:
    """Monthly battery and temperature means with that month's faults and their repair cost.

    ``faults`` and ``repairs`` hold one row per id. Repair cost is summed per
    fault first, then per vehicle and fault month, and only then joined to the
    telemetry aggregate, so each repair counts once. ``fanout_cost=True``
    multiplies it by the month's telemetry rows, as a join before aggregation
    would.
    """
    keys = ["vehicle_id", "period_month"]
    tel = telemetry.groupBy("vehicle_id", month_start("recorded_at").alias("period_month")).agg(
        exact_mean("battery_soh_pct", 2, 2).cast(_dec(5, 2)).alias("avg_battery_soh_pct"),
        exact_mean("battery_temp_c", 1, 1).cast(_dec(5, 1)).alias("avg_battery_temp_c"),
        exact_mean("motor_temp_c", 1, 1).cast(_dec(5, 1)).alias("avg_motor_temp_c"),
        F.count(F.lit(1)).alias("_telemetry_rows"),
    )
    cost_per_fault = (
        repairs.select("fault_id", (F.col("parts_cost_usd") + F.col("labor_cost_usd")).alias("cost"))
        .where(F.col("cost").isNotNull() & F.col("fault_id").isNotNull())
        .groupBy("fault_id")
        .agg(F.sum("cost").alias("cost"))
    )
    fault_month = (
        faults.where(F.col("vehicle_id").isNotNull() & F.col("occurred_at").isNotNull())
        .select("fault_id", "vehicle_id", month_start("occurred_at").alias("period_month"))
        .join(cost_per_fault, "fault_id", "left")
        .groupBy(*keys)
        # faults hold one row per fault_id, so a plain count is the distinct count
        # and needs no second aggregation stage
        .agg(F.count("fault_id").alias("_faults"), F.sum("cost").alias("_cost"))
    )
    cost = F.coalesce(F.col("_cost"), F.lit(0))
    if fanout_cost:
        cost = cost * F.col("_telemetry_rows")
    return tel.join(fault_month, keys, "left").select(
        *keys,
        "avg_battery_soh_pct",
        "avg_battery_temp_c",
        "avg_motor_temp_c",
        F.coalesce(F.col("_faults"), F.lit(0)).cast("int").alias("total_fault_count"),
        F.round(cost, 2).cast(_dec(12, 2)).alias("total_repair_cost"),
    )
