"""Places in a sorted order, found without sorting all rows in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.stored import stored


def with_running_total(rows: DataFrame, *, order: Sequence[str], weight: Column, within: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``before``, the weight of the rows before each, and ``total``, that of all.

    Rows are ordered by the columns ``order`` among those that agree in the columns
    ``within``, which must not be null. Equal rows follow each other in any order.
    Rows are dealt out by range, so that a task holds one slice of the order; only
    the slices' sums are added up across tasks.
    """
    keys = [*within, *order, "_tie"]  # the last key lets very many equal rows share the work
    dealt = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(dealt.drop("_tie").withColumn("_at", F.monotonically_increasing_id()), "ordered-rows")
    placed = placed.withColumn("_slice", F.shiftright("_at", 33))

    slices = placed.groupBy(*within, "_slice").agg(F.sum(weight).alias("_sum"))
    all_slices = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    earlier = all_slices.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({"_earlier": F.coalesce(F.sum("_sum").over(earlier), F.lit(0)), "total": F.sum("_sum").over(all_slices)})

    in_slice = Window.partitionBy(*within, "_slice").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    return (
        placed.withColumn("_inside", F.coalesce(F.sum(weight).over(in_slice), F.lit(0)))
        .join(slices.drop("_sum"), [*within, "_slice"])
        .withColumn("before", F.col("_earlier") + F.col("_inside"))
        .drop("_at", "_slice", "_earlier", "_inside")
    )
