"""Faults and repairs matched as both stream in.

One stream carries the deliveries of both tables. What may still find a partner waits
in a stored table that each micro-batch reads and replaces; a fault or repair leaves it
once both tables have moved more than ``MATCH_DAYS`` beyond its landing. Replacing the
waiting rows is the last step of a micro-batch and also records its epoch, so a repeated
micro-batch either is skipped or gives the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import earliest_per_key
from fleetlens.operators.loads import unseen
from fleetlens.sources.store import TableStore
from fleetlens.streaming.ingest import delivery_schema

MATCH_DAYS = 14
FAULT, REPAIR = "fault", "repair"


def _columns(kind: T.DataType, *names: str) -> list[T.StructField]:
    return [T.StructField(name, kind) for name in names]


EVENT = T.StructType(_columns(T.StringType(), "kind", "id", "fault_id", "vehicle_id", "component") + _columns(T.TimestampType(), "landed_at"))
WAITING = T.StructType(EVENT.fields + _columns(T.BooleanType(), "matched") + _columns(T.LongType(), "epoch"))
KNOWN = T.StructType(_columns(T.StringType(), "known") + _columns(T.LongType(), "epoch"))
MATCHES = T.StructType(
    _columns(T.StringType(), "fault_id", "vehicle_id", "component") + _columns(T.TimestampType(), "fault_landed_at")
    + _columns(T.StringType(), "repair_id") + _columns(T.TimestampType(), "repair_landed_at")
)
PROGRESS = "progress"  # waits for ever: the latest landing of each table so far


def _events(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Both tables' rows in one shape."""
    return faults.select(F.lit(FAULT).alias("kind"), F.col("fault_id").alias("id"), "fault_id", "vehicle_id", "component", "landed_at").unionByName(
        repairs.select(F.lit(REPAIR).alias("kind"), F.col("repair_id").alias("id"), "fault_id", "vehicle_id", "component", "landed_at")
    )


def _pairs(faults: DataFrame, repairs: DataFrame) -> DataFrame:
    """Faults with the repairs that landed at most ``MATCH_DAYS`` before or after them."""
    repairs = repairs.select("fault_id", F.col("id").alias("repair_id"), F.col("landed_at").alias("repair_landed_at"))
    apart = F.abs(F.unix_micros("landed_at") - F.unix_micros("repair_landed_at"))
    near = faults.join(repairs, "fault_id").where(apart <= MATCH_DAYS * 86_400_000_000)
    return near.withColumnRenamed("landed_at", "fault_landed_at").select(*MATCHES.names)


def match_batch(store: TableStore, batch: DataFrame, epoch: int) -> None:
    """Match one micro-batch's rows with each other and with those that wait."""
    waiting = store.read("waiting", WAITING)
    if waiting.where(F.col("epoch") >= epoch).limit(1).count():
        return
    # ids are remembered for good: a later version of a fault is not a new fault
    known = store.read("known_ids", KNOWN).where(F.col("epoch") < epoch)
    first = earliest_per_key(batch.select(*EVENT.names).withColumn("known", F.concat_ws(":", "kind", "id")), "known")
    store.write_version("arrived", unseen(first, known, "known"), keep_when_empty=False)
    arrived = store.read("arrived")
    store.append("known_ids", arrived.select("known", F.lit(epoch).cast("bigint").alias("epoch")))

    new, old = arrived.select(*EVENT.names), waiting.where(F.col("kind") != PROGRESS)
    by_kind = {(side, kind): rows.where(F.col("kind") == kind) for side, rows in (("new", new), ("old", old)) for kind in (FAULT, REPAIR)}
    everyone = by_kind["new", REPAIR].unionByName(by_kind["old", REPAIR].select(*EVENT.names))
    found = _pairs(by_kind["new", FAULT], everyone).unionByName(_pairs(by_kind["old", FAULT], by_kind["new", REPAIR]))
    store.write_version("found", found, keep_when_empty=False)
    found = store.read("found", MATCHES)

    latest = batch.select("kind", "landed_at").unionByName(waiting.where(F.col("kind") == PROGRESS).select(F.col("id").alias("kind"), "landed_at"))
    progress = latest.groupBy("kind").agg(F.max("landed_at").alias("landed_at"))
    # until both tables have begun, nothing can be given up
    horizon = progress.agg(F.when(F.count("*") == 2, F.min("landed_at")).alias("_horizon"))
    matched = found.select(F.col("fault_id").alias("id"), F.lit(FAULT).alias("kind"), F.lit(True).alias("_now")).distinct()
    everyone = (
        old.drop("epoch").unionByName(new.withColumn("matched", F.lit(False)))
        .join(matched, ["kind", "id"], "left")
        .withColumn("matched", F.col("matched") | F.col("_now").isNotNull())
        .join(F.broadcast(horizon))  # one row
        .withColumn("_over", F.coalesce(F.unix_micros("_horizon") - F.unix_micros("landed_at") > MATCH_DAYS * 86_400_000_000, F.lit(False)))
    )
    alone = everyone.where((F.col("kind") == FAULT) & F.col("_over") & ~F.col("matched")).select(
        "fault_id", "vehicle_id", "component", F.col("landed_at").alias("fault_landed_at"),
        F.lit(None).cast("string").alias("repair_id"), F.lit(None).cast("timestamp").alias("repair_landed_at"),
    )
    store.append("matches", found.unionByName(alone))
    marks = progress.select(F.lit(PROGRESS).alias("kind"), F.col("kind").alias("id"), "landed_at")
    kept = everyone.where(~F.col("_over")).select(*EVENT.names, "matched").unionByName(marks, allowMissingColumns=True)
    store.write_version("waiting", kept.withColumn("epoch", F.lit(epoch).cast("bigint")).select(*WAITING.names), keep_when_empty=False)


def run_fault_repair_matching(spark: SparkSession, faults_dir: str, repairs_dir: str, store: TableStore) -> DataFrame:
    """Match all deliveries available now; returns everything matched or given up so far."""
    sources = [spark.readStream.schema(delivery_schema(s)).parquet(d) for s, d in (("fault_codes", faults_dir), ("repair_logs", repairs_dir))]
    query = (
        _events(*sources).writeStream.foreachBatch(lambda df, epoch: match_batch(store, df, epoch))
        .option("checkpointLocation", f"{store.root}/_checkpoints/matching")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    # a micro-batch that died after adding its rows added them again when repeated
    return store.read("matches", MATCHES).distinct()
