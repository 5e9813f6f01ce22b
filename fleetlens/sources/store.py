"""A folder of Parquet tables that lasts between runs.

Plain Parquet folders cannot be overwritten while they are being read (Spark
deletes the old files before the new ones exist), and a job that dies during its
final commit can leave half of its files behind. So every write goes to a batch
folder of its own, and an empty marker file, made after the write has finished,
lets readers see it. A batch either replaces the table or adds to it; readers take
the newest replacing batch and all later additions. They see the state before a
write or after it, never a mix, and what a crashed job left is never read.

One writer per table is assumed, as for the scheduled loads.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPLACES = "replaces"
ADDS = "adds"


@dataclass
class WriteResult:
    table: str
    rows: int
    path: str | None
    committed: bool


class TableStore:
    """Tables under one root folder, shared by all executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_seq = 0

    # -- commit markers --------------------------------------------------------
    def _path(self, text: str):
        """A path and its file system, through the classes Spark itself uses."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(text)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _commit(self, name: str, seq: int, kind: str) -> None:
        path, fs = self._path(f"{self.root}/{name}/_commits/{seq}.{kind}")
        fs.create(path, False).close()

    def _visible(self, name: str) -> list[str]:
        """Folders of the newest replacing batch and of the additions after it."""
        path, fs = self._path(f"{self.root}/{name}/_commits")
        if not fs.exists(path):
            return []
        commits = sorted(
            (int(seq), kind) for seq, kind in (f.getPath().getName().split(".") for f in fs.listStatus(path))
        )
        start = max((seq for seq, kind in commits if kind == REPLACES), default=0)
        return [self._batch(name, seq) for seq, _ in commits if seq >= start]

    def _batch(self, name: str, seq: int) -> str:
        return f"{self.root}/{name}/batch={seq}"

    # -- writing ---------------------------------------------------------------
    def _write(self, name: str, df: DataFrame, kind: str, commit_empty: bool, partition_by) -> WriteResult:
        seq = self._last_seq = max(time.time_ns(), self._last_seq + 1)
        path = self._batch(name, seq)
        obs = Observation(f"rows_{name}_{seq}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        rows = int(obs.get["rows"])
        committed = rows > 0 or commit_empty
        if committed:
            self._commit(name, seq, kind)
        return WriteResult(name, rows, path if committed else None, committed)

    def write_version(
        self, name: str, df: DataFrame, *, keep_when_empty: bool = True, partition_by: list[str] | None = None
    ) -> WriteResult:
        """Replace ``name`` by ``df``.

        The row count is observed during the write, so the data is computed
        once. With ``keep_when_empty`` an empty result is not committed and
        readers keep the previous version. ``partition_by`` lays the table
        out in one folder per value, so filters on those columns prune files;
        later additions must use the same columns.
        """
        return self._write(name, df, REPLACES, not keep_when_empty, partition_by)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> WriteResult:
        """Add rows to ``name``; its result names the batch, to read back what was added."""
        return self._write(name, df, ADDS, False, partition_by)

    # -- reading ---------------------------------------------------------------
    def has_version(self, name: str) -> bool:
        """Whether anything has been committed to ``name``."""
        return bool(self._visible(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The rows of ``name``; without any commit None, or no rows if a schema is given.

        With ``schema`` only its columns are returned; without it, partition
        columns are included so callers can filter on them.
        """
        return self._read(name, self._visible(name), schema)

    def read_batch(self, result: WriteResult, schema: T.StructType) -> DataFrame:
        """The rows of one write."""
        return self._read(result.table, [result.path] if result.committed else [], schema)

    def _read(self, name: str, folders: list[str], schema: T.StructType | None) -> DataFrame | None:
        if not folders:
            # the limit tells the optimizer that there is nothing to join with
            return None if schema is None else self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.option("basePath", f"{self.root}/{name}")
        if schema is None:
            return reader.parquet(*folders).drop("batch")
        return reader.schema(schema).parquet(*folders).select(*schema.names)
