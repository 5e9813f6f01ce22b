"""Where a vehicle's battery health begins to fall at another rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.exprs import month_start

#: Errors below this are rounding.
LEAST_ERROR = 1e-6
SUMS = ("n", "x", "y", "xx", "xy", "yy")


def _line(sums: dict[str, Column]) -> tuple[Column, Column]:
    """Slope and sum of squared residuals of the least-squares line through points with these sums."""
    n, x, y, xx, xy, yy = (sums[s] for s in SUMS)
    spread, shared = xx - x * x / n, xy - x * y / n
    return shared / spread, F.greatest(yy - y * y / n - shared * shared / spread, F.lit(0.0))


def battery_health_breaks(staged_telemetry: DataFrame, least_points: int = 6) -> DataFrame:
    """Month in which a vehicle's monthly battery health changes its slope most clearly.

    Each series is divided in two at every month that leaves ``least_points`` on both
    sides. Running sums give the lines of all divisions in one pass. The best division
    is a break if it at least halves the error of a single line; other vehicles and
    those with too few months have no row.
    """
    points = (
        staged_telemetry.where(F.col("vehicle_id").isNotNull() & F.col("recorded_at").isNotNull())
        .groupBy("vehicle_id", month_start("recorded_at").alias("month"))
        .agg((F.sum("battery_soh_pct").cast("double") / F.count("battery_soh_pct")).alias("soh"))
    )
    vehicle = Window.partitionBy("vehicle_id")
    so_far = vehicle.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    number = F.year("month") * 12 + F.month("month")
    # both axes start near zero, so that the sums of squares keep their last digits
    centred = points.withColumns({"x": (number - F.min(number).over(vehicle)).cast("double"), "y": F.col("soh") - F.avg("soh").over(vehicle)})
    terms = {"n": F.lit(1.0), "x": F.col("x"), "y": F.col("y"), "xx": F.col("x") ** 2, "xy": F.col("x") * F.col("y"), "yy": F.col("y") ** 2}
    summed = centred.select(
        "vehicle_id", "month",
        *(F.sum(term).over(so_far).alias(f"before_{name}") for name, term in terms.items()),
        *(F.sum(term).over(vehicle).alias(f"all_{name}") for name, term in terms.items()),
    ).where((F.col("before_n") >= least_points) & (F.col("all_n") - F.col("before_n") >= least_points))

    before = {name: F.col(f"before_{name}") for name in SUMS}
    whole = {name: F.col(f"all_{name}") for name in SUMS}
    slope_before, error_before = _line(before)
    slope_after, error_after = _line({name: whole[name] - before[name] for name in SUMS})
    division = F.struct(
        F.greatest(error_before + error_after, F.lit(LEAST_ERROR)).alias("error"), "month",
        slope_before.alias("slope_before"), slope_after.alias("slope_after"),
    )
    best = summed.groupBy("vehicle_id").agg(
        F.min(division).alias("best"), F.first(F.greatest(_line(whole)[1], F.lit(LEAST_ERROR))).alias("error")
    )
    return best.where("best.error * 2 <= error").select(
        "vehicle_id", F.col("best.month").alias("break_month"), "best.slope_before", "best.slope_after"
    )
