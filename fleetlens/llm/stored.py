"""Intermediate tables, written to the folder that the whole cluster shares.

Written tables survive lost executors, cut long lineages, and give the planner
real sizes, so that it broadcasts a side only when the side is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh folder and return the written copy."""
    spark = table.sparkSession
    path = f"{new_run_dir(spark, name)}/table"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
