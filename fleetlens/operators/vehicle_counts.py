"""Distinct vehicles with faults in any range of months, from monthly summaries.

A summary is a HyperLogLog sketch of a month's vehicle ids, some kilobytes whatever the
number of faults. Sketches of several months can be merged without counting a vehicle
twice, so ranges are answered without reading a fault.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import month_start
from fleetlens.sources.months import MonthlyTable
from fleetlens.sources.store import TableStore

#: Base-2 logarithm of a sketch's registers: a standard error of 0.4%, and exact small counts.
REGISTERS = 16
SUMMARY = T.StructType([T.StructField("month", T.DateType()), T.StructField("vehicles", T.BinaryType())])


def summaries(store: TableStore) -> MonthlyTable:
    return MonthlyTable(store, "monthly_vehicles", SUMMARY)


def add_faults(store: TableStore, faults: DataFrame) -> None:
    """Add staged faults to the summaries of their months; other months stay as stored."""
    table = summaries(store)
    added = (
        faults.where(F.col("occurred_at").isNotNull())
        .groupBy(month_start("occurred_at").alias("month"))
        .agg(F.hll_sketch_agg("vehicle_id", F.lit(REGISTERS)).alias("vehicles"))
    )
    store.write_version("added_vehicles", added, keep_when_empty=False)
    added = store.read("added_vehicles", SUMMARY)
    months = {row["month"] for row in added.select("month").collect()}
    merged = table.read(months).unionByName(added).groupBy("month").agg(F.hll_union_agg("vehicles").alias("vehicles"))
    table.replace(merged, "month", months)


def vehicles_by_period(store: TableStore) -> DataFrame:
    """For each pair of stored months, about how many vehicles had faults from the first to the last."""
    stored = summaries(store).read()
    later = stored.join(stored.select(F.col("month").alias("first_month")), F.col("month") >= F.col("first_month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_union_agg("vehicles").over(so_far)
    return later.select("first_month", F.col("month").alias("last_month"), F.hll_sketch_estimate(merged).alias("vehicles"))
