"""Loading delivered landing files into typed tables, once per file.

Each call takes a set of landing lines (a batch or a stream micro-batch),
drops files already recorded as read, keeps each remaining file's earliest
delivery, and for every source appends the typed rows, quarantines corrupt
lines and dead-letters rows with unparseable values. The files are then
recorded as read, so a replay or a later re-delivery adds nothing. Each table takes
all lines of a file in one append; a run that follows an interrupted one leaves out,
table by table, the files whose lines are there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.runs import ts_value
from fleetlens.operators import loads
from fleetlens.sources import landing
from fleetlens.sources.store import TableStore

FILES_READ = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("read_at", T.TimestampType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)


def typed_schema(source: str) -> T.StructType:
    _, layout, _ = landing.SOURCES[source]
    kinds = {"string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
             "int": T.IntegerType(), "bool": T.BooleanType()}
    fields = [T.StructField("record_id", T.LongType()), T.StructField("file_name", T.StringType()),
              T.StructField("line_no", T.IntegerType())]
    for name, kind in layout:
        if kind.startswith("decimal"):
            precision, scale = (int(v) for v in kind[len("decimal("):-1].split(","))
            dtype = T.DecimalType(precision, scale)
        else:
            dtype = kinds[kind]
        fields.append(T.StructField(name, dtype))
    fields.append(T.StructField("bad_fields", T.IntegerType()))
    return T.StructType(fields)


def _without_stored_files(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """Lines of files of which the table has none: it takes a file whole or not at all."""
    return lines.join(stored.select("file_name").distinct(), "file_name", "left_anti").select(*lines.columns)


def load_landing_files(store: TableStore, records: DataFrame, run_ts: dt.datetime) -> int:
    """Load the unread files among ``records``; returns the number of files read."""
    read_before = store.read("files_read", FILES_READ).select("file_name")
    fresh = landing.first_deliveries(records).join(read_before, "file_name", "left_anti")
    store.write_version("delivery", fresh, keep_when_empty=False)
    batch = store.read("delivery")
    # Parsed lines feed three outputs; the delivery they come from is stored,
    # so caching them is enough to parse each line once.
    parsed = {source: landing.parse_source(batch, source).persist() for source in landing.SOURCES}
    corrupt = None
    unparseable = None
    for source, lines in parsed.items():
        bad = lines.where(F.col("_ok") & (F.col("bad_fields") > 0)).select(
            "record_id", "file_name", "line_no", "body", "landed_at"
        )
        letters = loads.dead_letter_records(bad, source, "record_id", "unparseable value", run_ts)
        quarantined = landing.corrupt_lines(lines, source)
        corrupt = quarantined if corrupt is None else corrupt.unionByName(quarantined)
        unparseable = letters if unparseable is None else unparseable.unionByName(letters)
    store.append("quarantine", _without_stored_files(corrupt, store.read("quarantine", QUARANTINE)))
    loads.append_dead_letters(store, unparseable)
    for source, lines in parsed.items():
        stored = store.read(f"landed_{source}", typed_schema(source))
        store.append(f"landed_{source}", _without_stored_files(landing.typed_rows(lines, source), stored))
        lines.unpersist()
    return store.append(
        "files_read",
        batch.groupBy("file_name", "source")
        .agg(F.min("landed_at").alias("landed_at"))
        .withColumn("read_at", ts_value(run_ts)),
    ).rows


def stored_summary(store: TableStore) -> DataFrame:
    """Per source: files read, data lines, corrupt lines and distinct loaded ids."""
    files = store.read("files_read", FILES_READ).groupBy("source").agg(
        F.count_distinct("file_name").alias("files")
    )
    corrupt = store.read("quarantine", QUARANTINE).groupBy("source").agg(
        F.count(F.lit(1)).alias("corrupt_lines")
    )
    parts = []
    for source, (_, _, key) in landing.SOURCES.items():
        parts.append(
            store.read(f"landed_{source}", typed_schema(source)).agg(
                F.lit(source).alias("source"),
                F.count(F.lit(1)).alias("typed_lines"),
                F.count_distinct(key).alias("loaded"),
            )
        )
    typed = parts[0]
    for p in parts[1:]:
        typed = typed.unionByName(p)
    zero = F.lit(0).cast("bigint")
    return files.join(typed, "source", "left").join(corrupt, "source", "left").select(
        "source",
        "files",
        (F.coalesce("typed_lines", zero) + F.coalesce("corrupt_lines", zero)).alias("data_lines"),
        F.coalesce("corrupt_lines", zero).alias("corrupt_lines"),
        F.coalesce("loaded", zero).alias("loaded"),
    )
