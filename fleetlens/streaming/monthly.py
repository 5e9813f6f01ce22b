"""Streaming monthly fault counts and anomaly alerts with late, replacing versions.

Each micro-batch of landed faults goes through ``foreachBatch`` into the stored counts
(see ``versions``), where newer versions of a fault take the place of older ones. Late
rows are never dropped. The alert stream counts staged faults only and, after each
micro-batch, rescores only the vehicle-component pairs whose monthly counts changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import round_quotient
from fleetlens.operators import anomaly
from fleetlens.sources.store import TableStore
from fleetlens.streaming.ingest import delivery_schema
from fleetlens.streaming.versions import KEYS, FaultCounts


def failure_rate_rows(counts: DataFrame) -> DataFrame:
    """Counts in the raw failure-rate mart's shape."""
    return counts.select(
        *KEYS,
        F.col("fault_count").cast("int").alias("fault_count"),
        F.col("critical_count").cast("int").alias("critical_count"),
        F.col("resolved_count").cast("int").alias("resolved_count"),
        round_quotient(F.col("unresolved_count") * 100, F.col("fault_count"), 2)
        .cast(T.DecimalType(5, 2))
        .alias("failure_rate_pct"),
    )


def _run(spark: SparkSession, deliveries_dir: str, counts: FaultCounts, handler, max_files_per_trigger: int | None) -> None:
    """Pass all deliveries available now to ``handler``, going on from where the last run ended."""
    reader = spark.readStream.schema(delivery_schema("fault_codes"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(deliveries_dir)
        .writeStream.foreachBatch(handler)
        .option("checkpointLocation", f"{counts.store.root}/_checkpoints/{counts.name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_monthly_fault_counts(spark: SparkSession, deliveries_dir: str, store: TableStore,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep monthly fault counts current over all deliveries available now."""
    counts = FaultCounts(store, "fault_counts")
    _run(spark, deliveries_dir, counts, counts.add, max_files_per_trigger)
    return failure_rate_rows(counts.monthly())


def _alerts_for(counts: FaultCounts, vehicles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Alerts of the given (vehicle_id, component) pairs."""
    monthly = counts.monthly()
    # A NULL component is a pair of its own, so it matches null-safely.
    monthly = monthly.join(
        pairs, (monthly["vehicle_id"] == pairs["_v"]) & monthly["component"].eqNullSafe(pairs["_c"]), "left_semi"
    )
    monthly = monthly.join(vehicles, "vehicle_id", "left").select(
        "vehicle_id",
        "vehicle_model",
        "fleet_id",
        "component",
        "period_month",
        F.col("fault_count").alias("total_faults"),
        F.col("critical_count").alias("critical_faults"),
    )
    return anomaly.mart_anomaly_alerts(anomaly.fault_zscores(monthly))


def rescore_batch(counts: FaultCounts, vehicles: DataFrame, faults: DataFrame, epoch: int) -> None:
    """Count a micro-batch's staged faults and rewrite the alerts of changed pairs."""
    store = counts.store
    counts.add(faults, epoch)
    pairs = counts.touched(epoch).toDF("_v", "_c")
    store.write_version("changed_pairs", pairs, keep_when_empty=False)
    pairs = store.read("changed_pairs")
    fresh = _alerts_for(counts, vehicles, pairs)
    previous = store.read("mart_anomaly_alerts", fresh.schema)
    kept = previous.join(
        pairs, (previous["vehicle_id"] == pairs["_v"]) & previous["component"].eqNullSafe(pairs["_c"]), "left_anti"
    )
    store.write_version("mart_anomaly_alerts", kept.unionByName(fresh), keep_when_empty=False)


def run_streaming_alerts(spark: SparkSession, deliveries_dir: str, vehicles: DataFrame, store: TableStore,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the alert table equal to the alerts over all faults landed so far.

    ``vehicles`` is the static dimension (one row per vehicle_id with
    ``vehicle_model`` and ``fleet_id``).
    """
    store.write_version("vehicles", vehicles, keep_when_empty=False)
    dims = store.read("vehicles")
    counts = FaultCounts(store, "staged_counts", staged_only=True)
    _run(spark, deliveries_dir, counts, lambda df, epoch: rescore_batch(counts, dims, df, epoch), max_files_per_trigger)
    return anomaly.mart_anomaly_alerts(store.read("mart_anomaly_alerts"))
