"""Landing files ingested as a restartable file stream.

Delivered line files are read with Structured Streaming's file source, so the
checkpoint records which files were taken. Each micro-batch is loaded with
``load_landing_files``, which also skips file names recorded as read before;
a re-delivery arriving later is therefore read once, and a replayed
micro-batch adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.operators import landing_load
from fleetlens.sources.store import TableStore

LINE_DELIVERIES = T.StructType(
    schemas.LANDING_RECORDS.fields + [T.StructField("landed_day", T.DateType())]
)


def run_landing_stream(spark: SparkSession, deliveries_dir: str, store: TableStore, run_ts: dt.datetime,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest every delivered line file available now; returns the per-source summary."""
    reader = spark.readStream.schema(LINE_DELIVERIES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(deliveries_dir)
        .writeStream.foreachBatch(
            lambda df, epoch: landing_load.load_landing_files(store, df.drop("landed_day"), run_ts)
        )
        .option("checkpointLocation", f"{store.root}/_checkpoints/landing")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return landing_load.stored_summary(store)
