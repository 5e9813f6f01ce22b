"""Dashboard aggregates: filters, KPIs, breakdowns, cost views and top lists.

Each function returns a small DataFrame; the heavy lifting (filtering and
partial aggregation) runs on the executors and only the final rows, one per
month, component or KPI, reach the caller. Empty months are filled in from the
monthly totals, so their number is bounded by the span of the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import in_set, month_start

DEFAULT_COMPONENTS = ("battery_pack", "charging_system", "hvac")
DEFAULT_SEVERITIES = ("critical", "high")
SOH_THRESHOLD_PCT = 80


@dataclass(frozen=True)
class DashboardFilter:
    """One selection of the dashboard's filter widgets.

    Dates are whole UTC days; the end day is included, so the time range is
    ``start 00:00 <= occurred_at < (end + 1 day) 00:00``.
    """

    components: Sequence[str] = field(default=DEFAULT_COMPONENTS)
    severities: Sequence[str] = field(default=DEFAULT_SEVERITIES)
    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 6, 30)


def _ts(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def filter_faults(faults: DataFrame, f: DashboardFilter = DashboardFilter()) -> DataFrame:
    """Faults whose component and severity are selected and whose time is in range."""
    lo = F.lit(_ts(f.start)).cast(T.TimestampType())
    hi = F.lit(_ts(f.end + dt.timedelta(days=1))).cast(T.TimestampType())
    return faults.where(
        in_set("component", f.components)
        & in_set("severity", f.severities)
        & (F.col("occurred_at") >= lo)
        & (F.col("occurred_at") < hi)
    )


def filter_repairs(repairs: DataFrame, components: Sequence[str] = DEFAULT_COMPONENTS) -> DataFrame:
    """Repairs of the selected components; severity and dates are not applied."""
    return repairs.where(in_set("component", components))


def repair_cost_lines(repairs: DataFrame) -> DataFrame:
    """One cost line per repair: categories, both costs and their sum."""
    return repairs.select(
        "component",
        "severity",
        "service_center",
        "root_cause",
        F.col("warranty_claim").alias("is_warranty_claim"),
        "parts_cost_usd",
        "labor_cost_usd",
        (F.col("parts_cost_usd") + F.col("labor_cost_usd")).alias("total_cost"),
        "repair_start",
    )


def filter_domains(faults: DataFrame) -> DataFrame:
    """Sorted distinct components and the first and last fault date.

    Faults are first reduced to one row per component (with that component's
    first and last date), so the final single-row aggregate sees only the
    distinct components, however many faults there are.
    """
    per_component = faults.groupBy("component").agg(
        F.min(F.to_date("occurred_at")).alias("lo"), F.max(F.to_date("occurred_at")).alias("hi")
    )
    return per_component.agg(
        F.sort_array(F.collect_list("component")).alias("components"),
        F.min("lo").alias("date_min"),
        F.max("hi").alias("date_max"),
    )


#: Log2 of the sketch's buckets: a relative error below 1%.
SKETCH_SIZE = 14


def fault_kpis(selected: DataFrame, approximate_vehicles: bool = False) -> DataFrame:
    """Headline figures of the selected faults.

    ``approximate_vehicles`` counts distinct vehicles with a HyperLogLog sketch,
    which keeps small counts exactly and needs no shuffle of vehicle ids.
    """
    total = F.count(F.lit(1))
    vehicles = F.count_distinct("vehicle_id")
    if approximate_vehicles:
        vehicles = F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("vehicle_id", F.lit(SKETCH_SIZE))), F.lit(0).cast("bigint"))
    critical = F.count_if(F.col("severity") == "critical")
    resolved = F.count_if(F.col("resolved"))
    return selected.agg(
        total.alias("total_faults"),
        vehicles.alias("vehicles"),
        critical.alias("critical_faults"),
        F.try_divide(critical * 100.0, total).alias("critical_pct"),
        F.coalesce(F.try_divide(resolved * 100.0, total), F.lit(0.0)).alias("resolution_pct"),
    )


def repair_kpis(selected: DataFrame) -> DataFrame:
    """Mean repair hours (0 when none) and total spend with NULL costs as 0."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    return selected.agg(
        F.coalesce(F.avg(F.col("mttr_hours").cast("double")), F.lit(0.0)).alias("avg_mttr_hours"),
        (
            F.coalesce(F.sum("parts_cost_usd"), zero) + F.coalesce(F.sum("labor_cost_usd"), zero)
        ).cast(T.DecimalType(22, 2)).alias("total_cost"),
    )


def _fill_months(totals: DataFrame, value: str, zero) -> DataFrame:
    """Monthly totals (``_m``, first day) with the empty months in between as ``zero``.

    Each month is repeated up to the next one that has a total, so the input is
    computed once. The window sorts one row per month.
    """
    following = F.add_months(F.lead("_m").over(Window.orderBy("_m")), -1)
    until = totals.withColumn("_until", F.coalesce(following, F.col("_m")))
    months = until.select("_m", value, F.explode(F.sequence("_m", "_until", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    return months.select(
        F.last_day("_month").alias("month"), F.when(F.col("_month") == F.col("_m"), F.col(value)).otherwise(zero).alias(value)
    ).orderBy("month")


def monthly_fault_trend(selected: DataFrame) -> DataFrame:
    """Selected faults per month, labelled by month end, empty months as 0."""
    counts = (
        selected.where(F.col("occurred_at").isNotNull())
        .groupBy(month_start("occurred_at").alias("_m"))
        .agg(F.count(F.lit(1)).alias("faults"))
    )
    return _fill_months(counts, "faults", F.lit(0).cast("bigint"))


def faults_by_severity(selected: DataFrame) -> DataFrame:
    """Fault counts per severity, most frequent first."""
    return (
        selected.groupBy("severity")
        .agg(F.count(F.lit(1)).alias("faults"))
        .orderBy(F.desc("faults"), F.asc_nulls_last("severity"))
    )


def faults_by_component(selected: DataFrame) -> DataFrame:
    """Fault counts per component, most frequent first."""
    return (
        selected.groupBy("component")
        .agg(F.count(F.lit(1)).alias("faults"))
        .orderBy(F.desc("faults"), F.asc_nulls_last("component"))
    )


def mttr_by_component(selected: DataFrame) -> DataFrame:
    """Mean repair hours per component, shortest first."""
    return (
        selected.groupBy("component")
        .agg(F.avg(F.col("mttr_hours").cast("double")).alias("mttr_hours"))
        .orderBy(F.asc_nulls_last("mttr_hours"), F.asc_nulls_last("component"))
    )


def fleet_soh_trend(vehicle_health: DataFrame, threshold: float = SOH_THRESHOLD_PCT) -> DataFrame:
    """Unweighted mean of per-vehicle monthly battery health, against a threshold."""
    return (
        vehicle_health.groupBy("period_month")
        .agg(F.avg(F.col("avg_battery_soh_pct").cast("double")).alias("avg_battery_soh_pct"))
        .withColumn("below_threshold", F.col("avg_battery_soh_pct") < F.lit(float(threshold)))
        .orderBy(F.asc_nulls_last("period_month"))
    )


def cost_kpis(lines: DataFrame) -> DataFrame:
    """Total spend, mean cost, warranty claims and cost of warranty repairs."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    warranty = F.col("is_warranty_claim")
    return lines.agg(
        F.coalesce(F.sum("total_cost"), zero).cast(T.DecimalType(22, 2)).alias("total_spend"),
        F.avg(F.col("total_cost").cast("double")).alias("avg_cost"),
        F.count_if(warranty).alias("warranty_claims"),
        F.coalesce(F.sum(F.when(warranty, F.col("total_cost"))), zero)
        .cast(T.DecimalType(22, 2))
        .alias("warranty_savings"),
    )


def _spend(lines: DataFrame, key: str) -> DataFrame:
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    return lines.groupBy(key).agg(
        F.coalesce(F.sum("total_cost"), zero).cast(T.DecimalType(22, 2)).alias("total_cost")
    )


def cost_by_component(lines: DataFrame) -> DataFrame:
    """Spend per component, smallest first."""
    return _spend(lines, "component").orderBy("total_cost", F.asc_nulls_last("component"))


def cost_by_root_cause(lines: DataFrame) -> DataFrame:
    """Spend per non-null root cause, largest first."""
    return (
        _spend(lines.where(F.col("root_cause").isNotNull()), "root_cause")
        .orderBy(F.desc("total_cost"), "root_cause")
    )


def monthly_repair_spend(lines: DataFrame) -> DataFrame:
    """Spend per month of repair start, labelled by month end, empty months as 0."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    counts = (
        lines.where(F.col("repair_start").isNotNull())
        .groupBy(month_start("repair_start").alias("_m"))
        .agg(F.coalesce(F.sum("total_cost"), zero).cast(T.DecimalType(22, 2)).alias("total_cost"))
    )
    return _fill_months(counts, "total_cost", zero)


def parts_vs_labor(lines: DataFrame) -> DataFrame:
    """Total parts and labor spend as two labelled rows."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    totals = lines.agg(
        F.coalesce(F.sum("parts_cost_usd"), zero).cast(T.DecimalType(22, 2)).alias("Parts"),
        F.coalesce(F.sum("labor_cost_usd"), zero).cast(T.DecimalType(22, 2)).alias("Labor"),
    )
    return totals.unpivot([], ["Parts", "Labor"], "cost_type", "amount")


def cost_by_service_center(lines: DataFrame) -> DataFrame:
    """Repairs with a cost, total and mean cost and warranty claims per center."""
    zero = F.lit(0).cast(T.DecimalType(22, 2))
    return (
        lines.where(F.col("service_center").isNotNull())
        .groupBy("service_center")
        .agg(
            F.count("total_cost").alias("total_repairs"),
            F.coalesce(F.sum("total_cost"), zero).cast(T.DecimalType(22, 2)).alias("total_cost"),
            F.avg(F.col("total_cost").cast("double")).alias("avg_cost"),
            F.count_if(F.col("is_warranty_claim")).alias("warranty_claims"),
        )
        .orderBy(F.desc("total_cost"), "service_center")
    )


def repair_cost_cube(lines: DataFrame) -> DataFrame:
    """Repair costs for every combination of component, root cause and service center.

    Each of the eight subsets of the three columns has its subtotals; the ``by_``
    columns tell which columns a row is broken down by, and so a NULL value from a
    subtotal. Lines are summed per combination first, so that only those few sums are
    copied once per subset.
    """
    keys, money = ["component", "root_cause", "service_center"], T.DecimalType(22, 2)
    sums = lines.groupBy(*keys).agg(
        F.count("total_cost").alias("_repairs"), F.sum("total_cost").alias("_cost"), F.count_if("is_warranty_claim").alias("_claims")
    )
    total = F.coalesce(F.sum("_cost"), F.lit(0)).cast(money)
    return sums.cube(*keys).agg(
        *((F.grouping(key) == 0).alias(f"by_{key}") for key in keys),
        F.sum("_repairs").alias("total_repairs"),
        total.alias("total_cost"),
        F.try_divide(total.cast("double"), F.sum("_repairs")).alias("avg_cost"),
        F.sum("_claims").alias("warranty_claims"),
    ).select(*(f"by_{key}" for key in keys), *keys, "total_repairs", "total_cost", "avg_cost", "warranty_claims")


def top_vehicles_by_faults(selected: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with most selected faults; ties go to the lower id."""
    return (
        selected.where(F.col("vehicle_id").isNotNull())
        .groupBy("vehicle_id")
        .agg(F.count(F.lit(1)).alias("faults"))
        .orderBy(F.desc("faults"), "vehicle_id")
        .limit(k)
    )


def recent_severe_faults(faults: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` latest critical or high faults of the whole fleet."""
    return (
        faults.where(in_set("severity", ("critical", "high")))
        .orderBy(F.desc_nulls_last("occurred_at"), F.desc("fault_id"))
        .limit(k)
        .select(
            "fault_id",
            F.date_format("occurred_at", "yyyy-MM-dd HH:mm").alias("occurred_at"),
            "vehicle_id",
            "component",
            "fault_code",
            "description",
            "severity",
            "resolved",
        )
    )


def ordered_mart_read(mart: DataFrame) -> DataFrame:
    """A month-keyed mart in month order, then by its other keys, NULLs last."""
    keys = [c for c in ("component", "severity", "vehicle_id") if c in mart.columns]
    return mart.orderBy(F.asc_nulls_last("period_month"), *[F.asc_nulls_last(k) for k in keys])
