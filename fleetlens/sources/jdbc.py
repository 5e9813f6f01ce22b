"""Database tables as sources and sinks through Spark's JDBC data source.

Reads are split into parallel range slices of a numeric or date column, so a
large table is fetched by many tasks instead of one connection; writes insert
in batches from each partition. The JDBC driver for the database must be on
the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table or a parenthesised query, sliced by ``partition_column`` when given.

    The bounds only decide the slice width; rows outside them are still read.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a sliced read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_database_table(
    df: DataFrame,
    url: str,
    table: str,
    *,
    mode: str = "overwrite",
    batch_size: int = 10000,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> None:
    """Write a DataFrame to a database table, replacing it by default.

    ``num_partitions`` caps the number of concurrent connections.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
