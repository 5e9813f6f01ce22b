"""Restartable stream loads of delivered fault and telemetry files.

The source is a folder of delivered Parquet files whose rows carry their
landing day (``landed_day``); a landing day must not be split across files
when micro-batches are bounded with ``maxFilesPerTrigger``. The folder is read
with Structured Streaming's file source, so
the checkpoint records which files were read and a restart resumes after the
last committed micro-batch. Each micro-batch goes through ``foreachBatch``:

* The mark moves per landing day: a row is a candidate when its event time
  is after the greater of the stored mark and the latest event time of all
  earlier days. Inside a micro-batch that is a running maximum over its days,
  so the result is the same whether the engine hands over one day or many.
* Invalid fault severities go to the dead letters (content-hash ids).
* Of the valid candidates, the earliest landed row per id is inserted when
  the raw table does not hold the id yet.
* The new mark is logged together with the micro-batch's epoch. A replayed
  epoch finds its mark already logged and starts from the mark before it, so
  a crash between the writes and the checkpoint commit repeats nothing.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.runs import as_utc, latest_time, ts_value
from fleetlens.operators import loads
from fleetlens.sources.store import TableStore

log = logging.getLogger(__name__)

MARK_LOG = T.StructType(
    [
        T.StructField("epoch", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mark", T.TimestampType()),
        T.StructField("rows_loaded", T.LongType()),
        T.StructField("late_rows", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def delivery_schema(source: str) -> T.StructType:
    """Schema of a delivery folder: the landed table plus its landing day."""
    base = schemas.TABLE_SCHEMAS[source]
    return T.StructType(base.fields + [T.StructField("landed_day", T.DateType())])


@dataclass(frozen=True)
class StreamLoad:
    """Where a stream load reads from and keeps its state."""

    source: str  # landed table name (fault_codes or telemetry)
    deliveries_dir: str
    store: TableStore
    initial_mark: dt.datetime
    run_ts: dt.datetime

    @property
    def spec(self) -> loads.LoadSpec:
        return loads.LOAD_SPECS[self.source]

    @property
    def checkpoint(self) -> str:
        return f"{self.store.root}/_checkpoints/{self.spec.raw}"


def mark_before_epoch(store: TableStore, raw: str, epoch: int, initial: dt.datetime) -> dt.datetime:
    """The mark left by the epochs before ``epoch`` (the initial mark if none)."""
    earlier = store.read("mark_log", MARK_LOG).where((F.col("table_name") == raw) & (F.col("epoch") < epoch))
    return max(as_utc(initial), latest_time(earlier, "mark") or as_utc(initial))


def day_marks(batch: DataFrame, time_col: str, prior: dt.datetime) -> DataFrame:
    """Per landing day in the batch, the mark its rows are compared with.

    The window runs over one row per day (not over rows), so its single
    partition holds only as many rows as the batch has delivery days.
    """
    by_day = batch.groupBy("landed_day").agg(F.max(time_col).alias("_day_max"))
    earlier = Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, -1)
    prior_lit = ts_value(prior)
    return by_day.select(
        "landed_day",
        F.greatest(prior_lit, F.coalesce(F.max("_day_max").over(earlier), prior_lit)).alias("_mark"),
        "_day_max",
    )


def process_batch(cfg: StreamLoad, batch: DataFrame, epoch: int) -> None:
    """Load one micro-batch with per-day marks; safe to replay."""
    spec = cfg.spec
    store = cfg.store
    logged = store.read("mark_log", MARK_LOG).where(
        (F.col("table_name") == spec.raw) & (F.col("epoch") == epoch)
    )
    if logged.limit(1).count():
        log.info("%s: epoch %d already applied", spec.raw, epoch)
        return
    prior = mark_before_epoch(store, spec.raw, epoch, cfg.initial_mark)
    # The batch is used several times below; its source files are durable, so
    # caching it (rather than writing a copy) is enough to read them once.
    batch = batch.persist()
    marks = day_marks(batch, spec.time_col, prior).persist()
    new_mark = max(prior, latest_time(marks, "_day_max") or prior)

    flagged = batch.join(F.broadcast(marks.select("landed_day", "_mark")), "landed_day").withColumn(
        "_candidate", F.coalesce(F.col(spec.time_col) > F.col("_mark"), F.lit(False))
    )
    late = flagged.where(~F.col("_candidate")).count()
    candidates = flagged.where("_candidate").drop("_candidate", "_mark", "landed_day")
    if spec.validate_severity:
        marked = loads.split_valid_rows(candidates)
        rejected = marked.where(~F.col("is_valid")).drop("is_valid")
        loads.append_dead_letters(
            store, loads.dead_letter_records(rejected, spec.raw, spec.key, loads.INVALID_SEVERITY, cfg.run_ts)
        )
        candidates = marked.where("is_valid").drop("is_valid")
    inserted = loads.append_new_rows(store, spec, candidates, cfg.run_ts).rows
    entry = store.spark.createDataFrame(
        [(epoch, spec.raw, new_mark, inserted, late, as_utc(cfg.run_ts))], MARK_LOG
    )
    store.append("mark_log", entry)
    batch.unpersist()
    marks.unpersist()
    log.info("%s epoch %d: %d inserted, %d late, mark %s", spec.raw, epoch, inserted, late, new_mark)


def start_stream_load(spark: SparkSession, cfg: StreamLoad, max_files_per_trigger: int | None = None):
    """Start the stream over all deliveries available now; returns the query.

    ``max_files_per_trigger`` bounds a micro-batch (one day file per trigger
    with 1); by default each trigger takes every new file.
    """
    reader = spark.readStream.schema(delivery_schema(cfg.source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(cfg.deliveries_dir)
    return (
        stream.writeStream.foreachBatch(lambda df, epoch: process_batch(cfg, df, epoch))
        .option("checkpointLocation", cfg.checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_stream_load(spark: SparkSession, cfg: StreamLoad, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every delivery available now, then return all inserted rows."""
    query = start_stream_load(spark, cfg, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return loads.read_raw(cfg.store, cfg.spec)


def late_rows(store: TableStore, raw: str) -> int:
    """Rows skipped as late or timeless across all applied micro-batches."""
    row = store.read("mark_log", MARK_LOG).where(F.col("table_name") == raw).agg(
        F.sum("late_rows").alias("n")
    ).first()
    return int(row["n"] or 0)
