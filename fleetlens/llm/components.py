"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.stored import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour (or itself)."""
    both = links.unionAll(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    both = both.toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    moved = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    return moved.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches, as (node, root).

    ``links`` has two columns of one sortable type. Links of a node to itself
    and null ends are ignored; nodes without links are not returned. Large-star
    and small-star passes alternate until nothing moves; their number grows with
    the logarithm of the longest chain, and no pass gathers a node's neighbours.
    """
    a, b = links.columns
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    state, links = None, stored(links, "links")
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))"), F.expr("sum(hash(low, high))")).first()
        if now == state or not now[0]:
            return links.toDF("node", "root").unionAll(links.select("low", "low").distinct())
        state, links = now, stored(_small_star(_large_star(links)), "links")
