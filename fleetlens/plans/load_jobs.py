"""Load jobs: full and incremental loads, marks, dead letters and landing files.

Raw targets, marks and dead letters live in a ``store``. Scheduled runs pass one
that lasts, so each run goes on where the last one ended; without it a job starts
in a fresh folder, like the first load of a new deployment. Run stamps default to
the data cut-off (see ``functions.runs``).
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.runs import resolve_run_ts, ts_value
from fleetlens.operators import landing_load, loads
from fleetlens.plans.jobs import _store, _tables
from fleetlens.sources import landing
from fleetlens.sources.store import TableStore

log = logging.getLogger(__name__)

INGEST_ORDER = ("vehicles", "fault_codes", "repair_logs", "telemetry")


# -- full loads -----------------------------------------------------------------------
def _full_load(spark: SparkSession, tables_dir: str, source: str, run_ts, store: TableStore | None) -> DataFrame:
    t = _tables(spark, tables_dir)
    landed = t.table(source)
    stamp = resolve_run_ts(run_ts, landed)
    store = store or _store(spark, f"full_load_{source}")
    table, rows = loads.full_load(store, loads.LOAD_SPECS[source], landed, stamp)
    log.info("full load of %s: %d rows written", source, rows)
    return table


def full_load_fault_codes(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Replace the raw fault table with one row per fault (latest landed)."""
    return _full_load(spark, tables_dir, "fault_codes", run_ts, store)


def full_load_repair_logs(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                          store: TableStore | None = None) -> DataFrame:
    """Replace the raw repair table with one row per repair."""
    return _full_load(spark, tables_dir, "repair_logs", run_ts, store)


def full_load_telemetry(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                        store: TableStore | None = None) -> DataFrame:
    """Replace the raw telemetry table with one row per reading."""
    return _full_load(spark, tables_dir, "telemetry", run_ts, store)


def full_load_vehicles(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Replace the vehicle table; vehicles sharing a VIN go to the dead letters."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, t.vehicles)
    table, rows, dead = loads.full_load_vehicles(
        store or _store(spark, "full_load_vehicles"), t.vehicles, stamp
    )
    log.info("full load of vehicles: %d rows written, %d rejected for a shared VIN", rows, dead)
    return table


# -- incremental loads ------------------------------------------------------------------
def _incremental(spark: SparkSession, tables_dir: str, source: str, run_ts, store: TableStore | None = None):
    t = _tables(spark, tables_dir)
    landed = t.table(source)
    stamp = resolve_run_ts(run_ts, landed)
    store = store or _store(spark, f"incremental_{source}")
    result, rows = loads.run_incremental(store, source, landed, t.load_watermarks, stamp)
    log.info(
        "%s: %d inserted, %d rejected, %d late rows, mark %s",
        result.table, result.inserted, result.rejected, result.late_rows, result.mark,
    )
    return result, rows


def incremental_fault_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                           store: TableStore | None = None) -> DataFrame:
    """Faults after the stored mark, invalid severities dead-lettered, unseen ids inserted."""
    return _incremental(spark, tables_dir, "fault_codes", run_ts, store)[1]


def incremental_repair_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                            store: TableStore | None = None) -> DataFrame:
    """Repairs started after the stored mark with unseen ids."""
    return _incremental(spark, tables_dir, "repair_logs", run_ts, store)[1]


def incremental_telemetry_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                               store: TableStore | None = None) -> DataFrame:
    """Readings recorded after the stored mark with unseen ids."""
    return _incremental(spark, tables_dir, "telemetry", run_ts, store)[1]


def incremental_vehicle_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                             store: TableStore | None = None) -> DataFrame:
    """Vehicles not yet in the dimension (first landed version); mark set to the run time."""
    return _incremental(spark, tables_dir, "vehicles", run_ts, store)[1]


def ingest_all(spark: SparkSession, tables_dir: str, store: TableStore, run_ts: dt.datetime) -> list[loads.LoadResult]:
    """Incremental loads of vehicles, faults, repairs and telemetry, in that order."""
    return [_incremental(spark, tables_dir, source, run_ts, store)[0] for source in INGEST_ORDER]


def advance_watermark(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                      store: TableStore | None = None) -> DataFrame:
    """The stored marks after one incremental run of all four raw tables."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, *[t.table(s) for s in INGEST_ORDER])
    store = store or _store(spark, "advance_watermark")
    ingest_all(spark, tables_dir, store, stamp)
    return loads.current_marks(store, t.load_watermarks)


INITIAL_LOAD_ENDS = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def initial_and_daily_loads(spark: SparkSession, tables_dir: str, store: TableStore | None = None,
                            initial_load_ends: dt.datetime = INITIAL_LOAD_ENDS) -> DataFrame:
    """Set up a raw store and account for every row that its loads read.

    Run 1 loads in full what landed before ``initial_load_ends``. Runs 2 and 3 load
    everything incrementally into the same store; the last shows that a repeated
    delivery adds nothing. One row per run and table: rows read, late, rejected,
    repeated and inserted, and the rows stored afterwards.
    """
    t = _tables(spark, tables_dir)
    store = store or _store(spark, "initial_and_daily_loads")
    run_ts = resolve_run_ts(None, *[t.table(s) for s in INGEST_ORDER])
    no_marks = spark.createDataFrame([], schemas.LOAD_WATERMARKS)
    report = []

    def account(run: int, raw: str, read: int, late: int, rejected: int, inserted: int) -> None:
        stored = store.read(raw)
        report.append((run, raw, read, late, rejected, read - late - rejected - inserted, inserted,
                       0 if stored is None else stored.count()))

    for source in INGEST_ORDER:
        spec = loads.LOAD_SPECS[source]
        landed = t.table(source).where(F.col("landed_at") < ts_value(initial_load_ends))
        if source == "vehicles":
            _, inserted, rejected = loads.full_load_vehicles(store, landed, run_ts)
        else:
            rejected, (_, inserted) = 0, loads.full_load(store, spec, landed, run_ts)
        account(1, spec.raw, landed.count(), 0, rejected, inserted)
    for run in (2, 3):
        for source in INGEST_ORDER:
            r, _ = loads.run_incremental(store, source, t.table(source), no_marks, run_ts, unique_vins=True)
            account(run, r.table, r.rows_read, r.late_rows, r.rejected, r.inserted)
    return spark.createDataFrame(
        report, "run int, table_name string, rows_read long, late long, rejected long, repeated long, "
        "inserted long, stored_rows long"
    )


def watermark_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored marks in table-name order."""
    return loads.watermark_status(_tables(spark, tables_dir).load_watermarks)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw table, rows an incremental load would skip as late or timeless."""
    t = _tables(spark, tables_dir)
    tables = {s: t.table(s) for s in ("fault_codes", "repair_logs", "telemetry")}
    return loads.late_row_report(tables, t.load_watermarks)


def newer_than_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault rows strictly after the stored fault mark; late rows are counted and logged."""
    t = _tables(spark, tables_dir)
    mark = loads.read_mark(t.load_watermarks, "raw_fault_codes")
    profile = loads.time_profile(t.fault_codes, "occurred_at", mark)
    log.info("raw_fault_codes: %d late or timeless rows", profile["rows"] - profile["after_mark"])
    return loads.newer_than_watermark(t.fault_codes, "occurred_at", mark)


def split_valid_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed fault row flagged valid or invalid by its severity."""
    return loads.split_valid_rows(_tables(spark, tables_dir).fault_codes)


def dead_letter_queue(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Dead letters for faults after the mark with an invalid severity; appended idempotently."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, t.fault_codes)
    mark = loads.read_mark(t.load_watermarks, "raw_fault_codes")
    candidates = loads.newer_than_watermark(t.fault_codes, "occurred_at", mark)
    rejected = loads.split_valid_rows(candidates).where(~F.col("is_valid")).drop("is_valid")
    store = _store(spark, "dead_letter_queue")
    letters = loads.dead_letter_records(rejected, "raw_fault_codes", "fault_id", loads.INVALID_SEVERITY, stamp)
    loads.append_dead_letters(store, letters)
    return store.read("dead_letter_queue", loads.DEAD_LETTERS).select(
        "dead_letter_id", "source_table", F.col("record_key").alias("fault_id"), "landed_at", "record_data",
        "reason", "failed_at",
    )


def insert_into_target(spark: SparkSession, target: DataFrame, batch: DataFrame, key: str = "fault_id") -> DataFrame:
    """Append to a stored target the batch rows whose ids it lacks; returns them.

    The target is copied into a run folder first, so the append never touches
    the caller's data; running it twice appends nothing the second time.
    """
    store = _store(spark, "insert_new_records")
    store.append("target", target)
    stored = store.read("target", target.schema)
    new_rows = loads.insert_new_records(batch, stored, key).select(*target.columns)
    return store.read_batch(store.append("target", new_rows), target.schema)


def upsert_into_target(spark: SparkSession, target: DataFrame, updates: DataFrame, key: str = "fault_id") -> DataFrame:
    """Merge updates into a target by key and store the result as a new version."""
    store = _store(spark, "upsert_by_key")
    store.write_version("target", target, keep_when_empty=False)
    merged = loads.upsert_by_key(store.read("target"), updates, key)
    store.write_version("target", merged, keep_when_empty=False)
    return store.read("target")


# -- landing files ------------------------------------------------------------------------
def _parsed(spark: SparkSession, records: DataFrame, source: str, store: TableStore) -> DataFrame:
    store.write_version(f"parsed_{source}", landing.parse_source(records, source), keep_when_empty=False)
    parsed = store.read(f"parsed_{source}")
    store.append("quarantine", landing.corrupt_lines(parsed, source))
    return parsed


def read_csv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fault rows from the landed fault CSV lines; corrupt lines quarantined."""
    t = _tables(spark, tables_dir)
    parsed = _parsed(spark, t.landing_records, "fault_codes", _store(spark, "read_csv_source"))
    return landing.typed_rows(parsed, "fault_codes")


def read_json_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed repair rows from the landed JSON lines; non-object lines quarantined."""
    t = _tables(spark, tables_dir)
    parsed = _parsed(spark, t.landing_records, "repair_logs", _store(spark, "read_json_source"))
    return landing.typed_rows(parsed, "repair_logs").drop("file_name", "line_no")


def coerce_types(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Typed telemetry rows; rows with unparseable values are also dead-lettered."""
    t = _tables(spark, tables_dir)
    store = _store(spark, "coerce_types")
    parsed = _parsed(spark, t.landing_records, "vehicle_telemetry", store)
    typed = landing.typed_rows(parsed, "vehicle_telemetry")
    stamp = resolve_run_ts(run_ts, t.landing_records)
    bad = parsed.where(F.col("_ok") & (F.col("bad_fields") > 0)).select("record_id", "file_name", "line_no", "body", "landed_at")
    loads.append_dead_letters(
        store, loads.dead_letter_records(bad, "raw_telemetry", "record_id", "unparseable value", stamp)
    )
    return typed.drop("file_name", "line_no")


def landing_file_load(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                      store: TableStore | None = None) -> DataFrame:
    """Load every delivered landing file into typed tables and report per source."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, t.landing_records)
    store = store or _store(spark, "landing_file_load")
    landing_load.load_landing_files(store, t.landing_records, stamp)
    return landing_load.stored_summary(store)
