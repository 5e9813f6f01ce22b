"""Stored tables whose months can be replaced one by one.

A write puts the new rows of some months into a folder of its own, one sub-folder
per month. A log then names the folder that holds each month; it gets all entries
of a write at once, so readers see all of its months or none. Months that a write
does not name stay where they are, untouched and unread.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import latest_per_key
from fleetlens.sources.store import TableStore

MONTH = "stored_month"
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"  # how Spark's writer names the folder of NULL
LOG = T.StructType([T.StructField(MONTH, T.DateType()), T.StructField("folder", T.StringType()), T.StructField("seq", T.LongType())])

Months = Collection[dt.date | None]


class MonthlyTable:
    """A table in a store, by month; rows without a time form a month of their own, None.

    ``schema`` may be left out to read a table that has rows. The log is read once: an
    instance sees its own later writes, but not those of others.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType | None = None):
        self.store, self.name, self.schema = store, name, schema
        self.root = f"{store.root}/{name}"
        self._logged: dict[dt.date | None, str | None] | None = None

    def _folders(self) -> dict[dt.date | None, str]:
        """The folder of each month that has rows."""
        if self._logged is None:
            log = latest_per_key(self.store.read(f"{self.name}_months", LOG), MONTH, "seq")
            self._logged = {row[MONTH]: row["folder"] for row in log.collect()}
        return {month: folder for month, folder in self._logged.items() if folder}

    def months(self) -> set[dt.date | None]:
        """The months that have rows."""
        return set(self._folders())

    def read(self, months: Months | None = None) -> DataFrame:
        """The rows of some months, or of all; other months' files are not opened."""
        folders = [f for month, f in self._folders().items() if months is None or month in months]
        reader = self.store.spark.read.option("basePath", self.root)
        if self.schema is None:
            return reader.parquet(*folders).drop("write", MONTH)
        if not folders:
            return self.store.spark.createDataFrame([], self.schema)
        return reader.schema(self.schema).parquet(*folders).select(*self.schema.names)

    def replace(self, rows: DataFrame, month: str, months: Months) -> None:
        """Put ``rows`` in the place of all rows of ``months``.

        ``month`` is the column that holds the month of each row; rows of other months
        must not occur. A named month without rows is empty from then on.
        """
        if not months:
            return
        self._folders()
        seq = time.time_ns()
        written = f"{self.root}/write={seq}"
        rows = rows.select(*self.schema.names, F.col(month).alias(MONTH)).hint("rebalance", MONTH)
        rows.write.partitionBy(MONTH).parquet(written)
        path, files = self.store._path(written)
        made = {status.getPath().getName() for status in files.listStatus(path)}
        entries = []
        for value in months:
            folder = f"{MONTH}={NO_MONTH if value is None else value.isoformat()}"
            entries.append((value, f"{written}/{folder}" if folder in made else None, seq))
        self.store.append(f"{self.name}_months", self.store.spark.createDataFrame(entries, LOG))
        self._logged |= {value: folder for value, folder, _ in entries}
