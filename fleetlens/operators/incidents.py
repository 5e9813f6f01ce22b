"""Faults that belong together: in one repair, in one episode.

The functions take staged faults and repairs (see ``staging``). A vehicle may hold a
large share of all rows, so its history is never gathered row by row in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.schemas import SEVERITIES

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS
#: Time buckets for periods of different lengths; the last is longer than any repair time that fits its column.
BUCKET_HOURS = (64, 512, 4_096, 32_768, 262_144, 2_097_152)


def faults_during_repair(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """Faults that strike a vehicle while another of its faults is being repaired.

    A repair is open from its start until its repair time has passed. Each repair is
    put into time buckets at least as long as itself, so it lies in two at most, however
    long it takes; a fault looks it up in one bucket of each length.
    """
    start, length = F.unix_micros("repair_start"), (F.col("mttr_hours") * HOUR_MICROS).cast("bigint")
    width = F.coalesce(*(F.when(F.col("_length") <= hours * HOUR_MICROS, F.lit(hours * HOUR_MICROS)) for hours in BUCKET_HOURS))
    opened = (
        repairs.where(F.col("vehicle_id").isNotNull() & F.col("repair_start").isNotNull())
        .select(
            "repair_id", F.col("fault_id").alias("_repaired"), "vehicle_id", "service_center",
            F.col("component").alias("repaired_component"), start.alias("_start"), length.alias("_length"),
        )
        .withColumn("_width", width)
        .withColumn("_bucket", F.explode(F.expr("sequence(_start div _width, (_start + _length - 1) div _width)")))
    )
    struck = (
        faults.where(F.col("occurred_at").isNotNull())
        .select("fault_id", "vehicle_id", "component", "severity", "occurred_at", F.unix_micros("occurred_at").alias("_at"))
        .withColumn("_width", F.explode(F.array(*(F.lit(hours * HOUR_MICROS) for hours in BUCKET_HOURS))))
        .withColumn("_bucket", F.expr("_at div _width"))
    )
    into = F.col("_at") - F.col("_start")
    return (
        opened.join(struck, ["vehicle_id", "_width", "_bucket"])
        .where((into >= 0) & (into < F.col("_length")) & ~F.col("fault_id").eqNullSafe(F.col("_repaired")))
        .select(
            "repair_id", "fault_id", "vehicle_id", "service_center", "repaired_component", "component", "severity",
            "occurred_at", (into / HOUR_MICROS).alias("hours_into_repair"),
        )
    )


def fault_episodes(faults: DataFrame, quiet_days: int = 7) -> DataFrame:
    """Each vehicle's faults in episodes that end after more than ``quiet_days`` without a fault.

    Faults of one day are always in one episode, so they are summed up first; the search
    for quiet times then sees one row per vehicle and day.
    """
    if quiet_days < 1:
        raise ValueError("quiet_days must be at least 1")
    ranks = F.array(*map(F.lit, SEVERITIES))
    at = F.unix_micros("occurred_at")
    days = (
        faults.where(F.col("occurred_at").isNotNull())
        .groupBy("vehicle_id", F.floor(at / DAY_MICROS).alias("_day"))
        .agg(
            F.min("occurred_at").alias("_first"),
            F.max("occurred_at").alias("_last"),
            F.count(F.lit(1)).alias("_faults"),
            F.collect_set("component").alias("_components"),
            F.min(F.array_position(ranks, F.col("severity"))).alias("_worst"),
            F.count_if(~F.col("is_resolved")).alias("_unresolved"),
        )
    )
    in_order = Window.partitionBy("vehicle_id").orderBy("_day")
    quiet = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(in_order))
    starts = F.coalesce(quiet > quiet_days * DAY_MICROS, F.lit(True)).cast("int")
    return (
        days.withColumn("_starts", starts)
        .withColumn("_episode", F.sum("_starts").over(in_order))
        .groupBy("vehicle_id", "_episode")
        .agg(
            F.min("_first").alias("started_at"),
            F.max("_last").alias("ended_at"),
            F.sum("_faults").alias("faults"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_components")))).cast("bigint").alias("components"),
            F.element_at(ranks, F.min("_worst").cast("int")).alias("worst_severity"),
            F.sum("_unresolved").alias("unresolved_faults"),
        )
        .drop("_episode")
    )
