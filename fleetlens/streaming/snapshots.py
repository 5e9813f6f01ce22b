"""Month-end snapshots of the fault log.

A snapshot holds the latest landed row of every fault by the end of a month. Most rows
stay in many snapshots, so each is stored once, with the first snapshot that has it and
the first that no longer does. Rows are laid out by the latter; those without one are the
newest snapshot. Further rows are merged into that one alone, for all their months at
once: older snapshots and the log itself are not read again. Readers see the last
finished state until the next one is complete. Merging the same rows twice changes
nothing, so a micro-batch that is repeated after a stop does no harm.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.exprs import latest_per_key, month_start
from fleetlens.sources.months import MonthlyTable
from fleetlens.sources.store import TableStore
from fleetlens.streaming.ingest import delivery_schema

NEW, CHANGED, SAME = "new", "changed", "same"
FAULTS = schemas.TABLE_SCHEMAS["fault_codes"]
#: ``known_since`` and ``replaced_in``: the first snapshots with and again without the row;
#: ``change``: how it differed from the fault's row before when it came in.
HISTORY = T.StructType(
    FAULTS.fields
    + [T.StructField("known_since", T.DateType()), T.StructField("change", T.StringType()), T.StructField("replaced_in", T.DateType())]
)


def _history(store: TableStore) -> MonthlyTable:
    return MonthlyTable(store, "fault_history", HISTORY)


def _follow(rows: DataFrame) -> DataFrame:
    """Put each fault's rows in order of their snapshots and tell when each was replaced, and how it differs."""
    # rows without an id can't be told to be one fault, so none replaces that of another month
    nameless = F.when(F.col("fault_id").isNull(), F.col("known_since"))
    in_order = Window.partitionBy("fault_id", nameless).orderBy("known_since")
    seen = F.max("landed_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    # a row that arrived late may be older than what was known before
    newer = latest_per_key(rows, ["fault_id", "known_since"]).withColumn("_seen", seen).where(
        F.col("_seen").isNull() | (F.col("landed_at") > F.col("_seen"))
    )
    content = F.struct(*(c for c in FAULTS.names if c != "landed_at"))
    return (
        newer.withColumn("_now", content)
        .withColumn("_before", F.lag("_now").over(in_order))
        .withColumn("replaced_in", F.lead("known_since").over(in_order))
        .withColumn(
            "change",
            F.when(F.col("_before").isNull(), F.coalesce("change", F.lit(NEW)))
            .when(F.col("_now").eqNullSafe(F.col("_before")), SAME)
            .otherwise(CHANGED),
        )
        .select(*HISTORY.names)
    )


def take_snapshots(store: TableStore, batch: DataFrame) -> None:
    """Bring the snapshots up to date with further rows of the log.

    Rows that arrive after a later month has begun belong to the newest snapshot.
    """
    history = _history(store)
    newest = history.read([None]).agg(F.max("known_since")).first()[0]
    month = F.greatest(month_start("landed_at"), F.lit(newest).cast("date"))
    rows = batch.select(*FAULTS.names, month.alias("known_since"), F.lit(None).cast("string").alias("change"))
    months = {found for (found,) in rows.select("known_since").distinct().collect()}
    if not months:
        return
    # what the newest snapshot replaced is needed too, as further rows may belong to it
    touched = {None, newest}
    stored = history.read(touched).drop("replaced_in")
    history.replace(_follow(stored.unionByName(rows)), "replaced_in", touched | months)


def read_snapshot(store: TableStore, month: dt.date) -> DataFrame:
    """The latest landed row of every fault by the end of a month, given by its first day.

    ``known_since`` is the snapshot that the row came in with, ``change`` how the row
    differs from the snapshot before.
    """
    history = _history(store)
    later = [replaced for replaced in history.months() if replaced is None or replaced > month]
    change = F.when(F.col("known_since") == F.lit(month), F.col("change")).otherwise(SAME)
    return history.read(later).where(F.col("known_since") <= F.lit(month)).select(*FAULTS.names, "known_since", change.alias("change"))


def snapshot_figures(store: TableStore) -> DataFrame:
    """Faults of each snapshot by component: all, resolved, open, and those new or changed since the one before."""
    history = _history(store).read()
    # counted before they are spread over the snapshots that hold them
    counts = history.groupBy("component", "known_since", "replaced_in").agg(
        F.count(F.lit(1)).alias("faults"),
        F.count_if("resolved").alias("resolved"),
        F.count_if(~F.col("resolved")).alias("open"),
        F.count_if(F.col("change") == NEW).alias("new"),
        F.count_if(F.col("change") == CHANGED).alias("changed"),
    )
    months = history.select(F.col("known_since").alias("snapshot_month")).distinct()
    month, came_in = F.col("snapshot_month"), F.col("snapshot_month") == F.col("known_since")
    held = (F.col("known_since") <= month) & (F.col("replaced_in").isNull() | (F.col("replaced_in") > month))
    return counts.join(F.broadcast(months), held).groupBy("snapshot_month", "component").agg(
        F.sum("faults").alias("faults"),
        F.sum("resolved").alias("resolved_faults"),
        F.sum("open").alias("open_faults"),
        F.sum(F.when(came_in, F.col("new")).otherwise(0)).alias("new_faults"),
        F.sum(F.when(came_in, F.col("changed")).otherwise(0)).alias("changed_faults"),
    )


def run_fault_snapshots(spark: SparkSession, deliveries_dir: str, store: TableStore) -> DataFrame:
    """Take snapshots over all deliveries available now; returns the figures of all snapshots."""
    query = (
        spark.readStream.schema(delivery_schema("fault_codes")).parquet(deliveries_dir)
        .writeStream.foreachBatch(lambda df, epoch: take_snapshots(store, df))
        .option("checkpointLocation", f"{store.root}/_checkpoints/fault_history")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return snapshot_figures(store)
