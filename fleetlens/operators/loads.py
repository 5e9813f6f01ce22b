"""Loading landed rows into the raw tables: full loads, insert-only incremental
loads behind a stored event-time mark, dead letters and upserts.

Every step is a DataFrame operation: the mark filter is pushed into the scan,
"insert only unseen ids" is a left anti join on the id column, and dead
letters are keyed by a content hash so that appending them again is a no-op.
The only values brought to the driver are the marks and row counts.

Write order follows the load contract: dead letters first, then the rows,
then the mark. A replay after a crash re-derives the same rows and the anti
joins turn the repeated appends into empty ones.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.exprs import earliest_per_key, in_set, latest_per_key, month_start
from fleetlens.functions.runs import as_utc, from_micros, latest_time, ts_value
from fleetlens.sources.store import TableStore, WriteResult

log = logging.getLogger(__name__)

DEAD_LETTERS = T.StructType(
    [
        T.StructField("dead_letter_id", T.StringType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("record_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("record_data", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("failed_at", T.TimestampType()),
    ]
)

INVALID_SEVERITY = "invalid severity value"
DUPLICATE_VIN = "duplicate vin"
DUPLICATE_KEY = "duplicate key"


@dataclass(frozen=True)
class LoadSpec:
    """How one landed table is loaded into its raw table."""

    source: str  # landed table name
    raw: str  # raw table name
    key: str  # id column
    time_col: str | None  # event-time column compared with the mark; None loads all
    validate_severity: bool = False

    @property
    def raw_schema(self) -> T.StructType:
        base = schemas.without(schemas.TABLE_SCHEMAS[self.source], "landed_at")
        return T.StructType(base.fields + [T.StructField("loaded_at", T.TimestampType())])


LOAD_SPECS = {
    "vehicles": LoadSpec("vehicles", "raw_vehicles", "vehicle_id", None),
    "fault_codes": LoadSpec("fault_codes", "raw_fault_codes", "fault_id", "occurred_at", validate_severity=True),
    "repair_logs": LoadSpec("repair_logs", "raw_repair_logs", "repair_id", "repair_start"),
    "telemetry": LoadSpec("telemetry", "raw_telemetry", "telemetry_id", "recorded_at"),
}


# -- marks ----------------------------------------------------------------------------
DEFAULT_MARK = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)


def read_mark(watermarks: DataFrame, raw_table: str) -> dt.datetime:
    """The stored mark of one raw table, or 2000-01-01 when it has none."""
    return latest_time(watermarks.where(F.col("table_name") == raw_table), "last_loaded_at") or DEFAULT_MARK


def newer_than_watermark(df: DataFrame, time_col: str, mark: dt.datetime) -> DataFrame:
    """Rows whose event time is strictly after the mark (NULL times drop out)."""
    return df.where(F.col(time_col) > ts_value(mark))


def time_profile(df: DataFrame, time_col: str, mark: dt.datetime, accepted: Column | None = None) -> dict:
    """One pass: rows, NULL times, times at or before the mark, after it, and the max.

    ``rejected`` counts the rows after the mark that are not ``accepted``.
    """
    t = F.col(time_col)
    after = t > ts_value(mark)
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(t.isNull()).alias("null_time"),
        F.count_if(t <= ts_value(mark)).alias("at_or_before_mark"),
        F.count_if(after).alias("after_mark"),
        F.count_if(after & ~(F.lit(True) if accepted is None else accepted)).alias("rejected"),
        F.unix_micros(F.max(t)).alias("max_time"),
    ).first()
    return {**row.asDict(), "max_time": from_micros(row["max_time"])}


def late_row_report(tables: dict[str, DataFrame], watermarks: DataFrame) -> DataFrame:
    """Per raw table: rows an incremental load would skip as late or timeless."""
    parts = []
    for source in ("fault_codes", "repair_logs", "telemetry"):
        spec = LOAD_SPECS[source]
        mark = read_mark(watermarks, spec.raw)
        t = F.col(spec.time_col)
        parts.append(
            tables[source].agg(
                F.lit(spec.raw).alias("table_name"),
                ts_value(mark).alias("mark"),
                F.count(F.lit(1)).alias("rows"),
                F.count_if(t.isNull()).alias("null_time"),
                F.count_if(t <= ts_value(mark)).alias("at_or_before_mark"),
                F.count_if(t > ts_value(mark)).alias("after_mark"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


MARK_LOG = T.StructType(
    schemas.LOAD_WATERMARKS.fields + [T.StructField("seq", T.LongType())]
)


def log_mark(store: TableStore, raw_table: str, last_loaded_at, rows_loaded: int, run_ts) -> None:
    """Append one mark to the store's mark log; the latest entry per table wins.

    One small append per load, written after the rows it covers.
    """
    entry = store.spark.createDataFrame(
        [(raw_table, last_loaded_at, int(rows_loaded), as_utc(run_ts), time.time_ns())], MARK_LOG
    )
    store.append("pipeline_watermarks", entry)


def current_marks(store: TableStore, landed_marks: DataFrame) -> DataFrame:
    """The landed marks overridden by the latest logged mark of each table."""
    logged = store.read("pipeline_watermarks", MARK_LOG)
    base = landed_marks.select(*schemas.LOAD_WATERMARKS.names, F.lit(0).cast("long").alias("seq"))
    return latest_per_key(base.unionByName(logged), "table_name", "seq").drop("seq")


# -- validation and dead letters -------------------------------------------------------
def split_valid_rows(faults: DataFrame) -> DataFrame:
    """Adds ``is_valid``: severity exactly one of the accepted values, never NULL."""
    return faults.withColumn("is_valid", in_set("severity", schemas.SEVERITIES))


def dead_letter_records(
    rejected: DataFrame, source_table: str, key: str, reason: str, run_ts: dt.datetime
) -> DataFrame:
    """Rejected rows as dead-letter records keyed by a hash of their content.

    ``record_data`` is the row as a JSON object with NULLs written as null;
    exact copies share an id and are kept once.
    """
    payload = F.to_json(F.struct(*rejected.columns), {"ignoreNullFields": "false"})
    return (
        rejected.select(
            F.sha2(F.concat_ws("|", F.lit(source_table), F.lit(reason), payload), 256).alias("dead_letter_id"),
            F.lit(source_table).alias("source_table"),
            F.col(key).cast("string").alias("record_key"),
            F.col("landed_at") if "landed_at" in rejected.columns else F.lit(None).cast("timestamp").alias("landed_at"),
            payload.alias("record_data"),
            F.lit(reason).alias("reason"),
            ts_value(run_ts).alias("failed_at"),
        )
        .dropDuplicates(["dead_letter_id"])
    )


def unseen(batch: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Batch rows whose ``key`` the stored rows lack.

    The stored keys are first cut down to those that occur in the batch. A small
    batch is broadcast for that, so a large table is read but not shuffled.
    """
    wanted = batch.select(F.col(key).alias("_wanted"))
    held = stored.select(F.col(key).alias("_held"))
    held = held.join(wanted, F.col("_held").eqNullSafe(F.col("_wanted")), "left_semi")
    return batch.join(held, F.col(key).eqNullSafe(F.col("_held")), "left_anti")


def append_dead_letters(store: TableStore, letters: DataFrame) -> int:
    """Append dead letters not stored yet; a replay appends nothing."""
    stored = store.read("dead_letter_queue", DEAD_LETTERS)
    return store.append("dead_letter_queue", unseen(letters, stored, "dead_letter_id")).rows


# -- insert-only, upsert and full loads -------------------------------------------------
def insert_new_records(batch: DataFrame, target_keys: DataFrame, key: str) -> DataFrame:
    """Per id the earliest landed batch row, for ids the target does not hold.

    Stored rows are never updated: an id already in the target is skipped even
    when its new row differs.
    """
    return earliest_per_key(unseen(batch, target_keys, key), key)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str, order_col: str = "landed_at") -> DataFrame:
    """Merge updates into a table by key; the row with the latest ``order_col`` wins.

    Equal to applying the updates one by one in ``order_col`` order, and a
    replay of the same updates leaves the result unchanged.
    """
    return latest_per_key(target.unionByName(updates), key, order_col)


def stamp(df: DataFrame, run_ts: dt.datetime) -> DataFrame:
    return df.drop("landed_at").withColumn("loaded_at", ts_value(run_ts))


EVENT_MONTH = "event_month"


def read_raw(store: TableStore, spec: LoadSpec) -> DataFrame:
    """A raw table as loaded so far."""
    return store.read(spec.raw, spec.raw_schema)


def _laid_out(spec: LoadSpec, rows: DataFrame) -> tuple[DataFrame, list[str] | None]:
    """Rows and partition columns of a raw table, the same for every kind of load.

    Event tables have one folder per month of their event time, so month-bounded
    readers (see ``read_raw_months``) skip the others. Rebalancing by month first
    gives each month a few files of good size instead of one per task.
    """
    rows = rows.select(*spec.raw_schema.names)
    if spec.time_col is None:
        return rows, None
    return rows.withColumn(EVENT_MONTH, month_start(spec.time_col)).hint("rebalance", EVENT_MONTH), [EVENT_MONTH]


def full_load(
    store: TableStore, spec: LoadSpec, landed: DataFrame, run_ts: dt.datetime, duplicates: str = "latest"
) -> tuple[DataFrame, int]:
    """Replace a raw table with one row per key, stamped.

    ``duplicates`` says what to do with ids that are NULL or repeated: keep the
    ``latest`` landed row of each, ``fail`` the load, or send all their rows to
    the dead letters (``dead_letter``). An empty input keeps the previous table.
    Returns the table as read back and the rows written.
    """
    if duplicates == "latest":
        landed = latest_per_key(landed, spec.key)
    else:
        landed = enforce_keys(store, landed, spec.raw, spec.key, run_ts, dead_letter=duplicates == "dead_letter")
    rows, partition_by = _laid_out(spec, stamp(landed, run_ts))
    result = store.write_version(spec.raw, rows, keep_when_empty=True, partition_by=partition_by)
    return read_raw(store, spec), result.rows


def read_raw_months(store: TableStore, spec: LoadSpec, first_month: dt.date, last_month: dt.date) -> DataFrame:
    """Rows of a fully loaded raw event table whose event month is in a range.

    The range is a filter on the partition column, so only those months'
    folders are read.
    """
    table = store.read(spec.raw)
    months = F.col(EVENT_MONTH).between(F.lit(first_month), F.lit(last_month))
    return table.where(months).select(*spec.raw_schema.names)


def set_aside_shared_vins(
    store: TableStore, vehicles: DataFrame, stored: DataFrame | None, run_ts: dt.datetime
) -> tuple[DataFrame, int]:
    """Vehicles whose VIN no other new or stored vehicle has, and the number of others.

    The others all go to the dead letters.
    """
    vins = vehicles.select("vin") if stored is None else vehicles.select("vin").unionAll(stored.select("vin"))
    shared = (
        vins.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.count(F.lit(1)).alias("_holders"))
        .where(F.col("_holders") > 1)
        .select("vin")
    )
    rejected = vehicles.join(shared, "vin", "left_semi").select(*vehicles.columns)
    append_dead_letters(store, dead_letter_records(rejected, "raw_vehicles", "vehicle_id", DUPLICATE_VIN, run_ts))
    return vehicles.join(shared, "vin", "left_anti").select(*vehicles.columns), rejected.count()


def full_load_vehicles(store: TableStore, landed: DataFrame, run_ts: dt.datetime) -> tuple[DataFrame, int, int]:
    """Replace the vehicle table, setting aside every vehicle whose VIN is shared.

    The current row per vehicle is taken first; a VIN held by two or more of
    those vehicles rejects all of them to the dead letters.
    """
    spec = LOAD_SPECS["vehicles"]
    kept, rejected = set_aside_shared_vins(store, latest_per_key(landed, "vehicle_id"), None, run_ts)
    result = store.write_version(spec.raw, _laid_out(spec, stamp(kept, run_ts))[0], keep_when_empty=True)
    return read_raw(store, spec), result.rows, rejected


class DuplicateKeyError(RuntimeError):
    """A batch holds the same id twice with different content."""


def _bad_keys(df: DataFrame, key: str) -> DataFrame:
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counted.where(F.col(key).isNull() | (F.col("_n") > 1)).select(F.col(key).alias("_bad_key"))


def key_violation_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or is held by two or more rows."""
    return df.join(_bad_keys(df, key), F.col(key).eqNullSafe(F.col("_bad_key")), "left_semi")


def enforce_keys(
    store: TableStore | None, df: DataFrame, source: str, key: str, run_ts: dt.datetime, dead_letter: bool = False
) -> DataFrame:
    """Key constraint of a raw table: fail on NULL or repeated ids, or dead-letter them.

    Returns the rows that satisfy the constraint.
    """
    bad = key_violation_rows(df, key)
    if dead_letter:
        append_dead_letters(store, dead_letter_records(bad, source, key, DUPLICATE_KEY, run_ts))
        return df.join(_bad_keys(df, key), F.col(key).eqNullSafe(F.col("_bad_key")), "left_anti")
    if not bad.isEmpty():
        raise DuplicateKeyError(f"{source}.{key} holds NULL or repeated values")
    return df


# -- incremental loads -------------------------------------------------------------------
def append_new_rows(store: TableStore, spec: LoadSpec, candidates: DataFrame, run_ts: dt.datetime) -> WriteResult:
    """Append the candidates whose ids the raw table lacks."""
    new_rows = insert_new_records(candidates, read_raw(store, spec), spec.key)
    return store.append(spec.raw, *_laid_out(spec, stamp(new_rows, run_ts)))


@dataclass
class LoadResult:
    table: str
    rows_read: int
    late_rows: int
    rejected: int
    dead_letters: int  # invalid rows that had no dead letter yet
    inserted: int
    mark: dt.datetime
    batch: WriteResult


def incremental_load(
    store: TableStore,
    spec: LoadSpec,
    landed: DataFrame,
    watermarks: DataFrame,
    run_ts: dt.datetime,
    lookback: dt.timedelta = dt.timedelta(0),
    unique_vins: bool = False,
) -> LoadResult:
    """One incremental run of one raw table; logs its new mark and returns its result.

    ``lookback`` re-examines rows up to that long before the mark, so rows
    that arrive a little late are still picked up; the anti join on ids keeps
    rows loaded before from being inserted twice. The default of zero keeps the
    strict "after the mark" rule. ``unique_vins`` sets aside new vehicles whose
    VIN another vehicle has.

    Rows after the stored mark are candidates (facts only; vehicles have no
    time filter). Invalid fault severities go to dead letters. Of the rest,
    the earliest landed row per id is inserted when the target lacks the id.
    The new mark is the greater of the old one and the latest event time of
    the whole input, rejects included; for vehicles it is the run time.
    """
    target = read_raw(store, spec)
    late = rejected = dead = 0
    candidates = landed
    if spec.time_col is None:
        rows_read = landed.count()
        new_mark = as_utc(run_ts)
    else:
        old_mark = read_mark(watermarks, spec.raw)
        accepted = in_set("severity", schemas.SEVERITIES) if spec.validate_severity else None
        profile = time_profile(landed, spec.time_col, old_mark - lookback, accepted)
        rows_read, rejected = profile["rows"], profile["rejected"]
        late = rows_read - profile["after_mark"]
        new_mark = max(old_mark, profile["max_time"] or old_mark)
        candidates = newer_than_watermark(landed, spec.time_col, old_mark - lookback)
    if spec.validate_severity:
        flagged = split_valid_rows(candidates)
        invalid = flagged.where(~F.col("is_valid")).drop("is_valid")
        letters = dead_letter_records(invalid, spec.raw, spec.key, INVALID_SEVERITY, run_ts)
        dead = append_dead_letters(store, letters)
        candidates = flagged.where("is_valid").drop("is_valid")
    new_rows = insert_new_records(candidates, target, spec.key)
    if unique_vins and spec.source == "vehicles":
        new_rows, rejected = set_aside_shared_vins(store, new_rows, target, run_ts)
    batch = store.append(spec.raw, *_laid_out(spec, stamp(new_rows, run_ts)))
    log_mark(store, spec.raw, new_mark, batch.rows, run_ts)
    if late:
        log.info("%s: %d late or timeless rows skipped", spec.raw, late)
    return LoadResult(spec.raw, rows_read, late, rejected, dead, batch.rows, new_mark, batch)


def run_incremental(
    store: TableStore,
    source: str,
    landed: DataFrame,
    landed_marks: DataFrame,
    run_ts: dt.datetime,
    lookback: dt.timedelta = dt.timedelta(0),
    unique_vins: bool = False,
) -> tuple[LoadResult, DataFrame]:
    """Incremental load of one source; returns the result and the inserted rows."""
    spec = LOAD_SPECS[source]
    result = incremental_load(store, spec, landed, current_marks(store, landed_marks), run_ts, lookback, unique_vins)
    return result, store.read_batch(result.batch, spec.raw_schema)


def watermark_status(marks: DataFrame) -> DataFrame:
    """The stored marks, one row per raw table, ordered by table name."""
    return marks.select("table_name", "last_loaded_at", "rows_loaded", "updated_at").orderBy("table_name")


# -- publishing ---------------------------------------------------------------------------
def publish_tables(serving: TableStore, tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Copy tables whole to a serving store, keeping names and types.

    An empty table is skipped and its previous copy stays. Returns one row
    per table with its row count and status.
    """
    report = []
    for name, df in tables:
        result = serving.write_version(name, df, keep_when_empty=True)
        report.append((name, result.rows, "published" if result.committed else "skipped"))
    return serving.spark.createDataFrame(report, "table_name string, rows long, status string")
