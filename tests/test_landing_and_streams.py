"""Landing-line typing, and stream loads that stop and restart."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import landing_load, loads
from fleetlens.session import prepare_session
from fleetlens.sources import landing
from fleetlens.sources.store import TableStore
from fleetlens.streaming import ingest, monthly
from rows import fault, table, ts


@pytest.fixture(autouse=True)
def utc(spark):
    prepare_session(spark)


FAULT_HEADER = "fault_id,vehicle_id,fault_code,component,description,severity,occurred_at,odometer_at_fault_km,resolved"

# Delivered lines made up for the test: valid, quoted, cut short, open quote, bad values.
FAULT_LINES = [
    FAULT_HEADER,
    'F1,V1,BP-1,battery_pack,cell drift,high,2025-05-14T15:38:20,39705,False',
    'F2,V2,MC-2,motor_controller,"resolver lost, says ""twice""",low,2025-05-14 03:12:08.000000,-5,TRUE',
    'F3,V3,MC-2,motor_controller,cut short',
    'F4,V4,MC-2,motor_controller,"open quote,low,2025-05-14 03:12:08,1,True',
    'F5,V5,BP-1,battery_pack, spaced ,HIGH,2025-13-01 00:00:00,1 234,maybe',
    'F6,,BP-1,battery_pack,,medium,14/05/2025,,',
]


def _records(spark, source, file_name, lines, landed="2025-05-17 06:00:00", first_id=1):
    return spark.createDataFrame(
        [(first_id + i, file_name, i + 1, source, body, ts(landed)) for i, body in enumerate(lines)],
        "record_id long, file_name string, line_no int, source string, body string, landed_at timestamp",
    )


def test_fault_csv_lines_are_typed_and_corrupt_lines_set_aside(spark):
    parsed = landing.parse_source(_records(spark, "fault_codes", "f.csv", FAULT_LINES), "fault_codes")
    rows = {r["fault_id"]: r for r in landing.typed_rows(parsed, "fault_codes").collect()}
    corrupt = sorted(r["line_no"] for r in landing.corrupt_lines(parsed, "fault_codes").collect())
    assert sorted(rows) == ["F1", "F2", "F5", "F6"]
    assert corrupt == [4, 5]
    assert rows["F1"]["occurred_at"] == dt.datetime(2025, 5, 14, 15, 38, 20)
    assert (rows["F1"]["resolved"], rows["F1"]["bad_fields"]) == (False, 0)
    assert rows["F2"]["description"] == 'resolver lost, says "twice"'
    assert (rows["F2"]["odometer_at_fault_km"], rows["F2"]["resolved"]) == (-5, True)
    assert rows["F5"]["description"] == " spaced "
    assert (rows["F5"]["occurred_at"], rows["F5"]["odometer_at_fault_km"], rows["F5"]["resolved"]) == (None, None, None)
    assert rows["F5"]["bad_fields"] == 3
    assert (rows["F6"]["vehicle_id"], rows["F6"]["occurred_at"], rows["F6"]["bad_fields"]) == (None, None, 1)


# JSON repair lines made up for the test.
REPAIR_LINES = [
    '{"repair_id": "R1", "mttr_hours": 124.4, "parts_cost_usd": 1.005, "parts_replaced": false, '
    '"repair_start": "2025-05-14T22:33:30", "warranty_claim": true}',
    '{"repair_id": "R2", "mttr_hours": "NaN", "parts_replaced": "true", "repair_start": "14/05/2025", "labor_hours": null}',
    '{"repair_id": "R3", "mttr_hours": 5',
    '[1, 2]',
]


def test_repair_json_lines_keep_json_types(spark):
    parsed = landing.parse_source(_records(spark, "repair_logs", "r.json", REPAIR_LINES), "repair_logs")
    rows = {r["repair_id"]: r for r in landing.typed_rows(parsed, "repair_logs").collect()}
    assert sorted(rows) == ["R1", "R2"]
    assert landing.corrupt_lines(parsed, "repair_logs").count() == 2
    r1, r2 = rows["R1"], rows["R2"]
    assert (r1["mttr_hours"], r1["parts_cost_usd"], r1["parts_replaced"], r1["warranty_claim"]) == (
        Decimal("124.40"), Decimal("1.01"), False, True)
    assert r1["repair_start"] == dt.datetime(2025, 5, 14, 22, 33, 30)
    assert (r2["mttr_hours"], r2["parts_replaced"], r2["repair_start"], r2["labor_hours"]) == (None, None, None, None)
    assert r2["bad_fields"] == 3


def test_redelivered_file_is_read_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "landing"))
    first = _records(spark, "fault_codes", "f.csv", FAULT_LINES[:3])
    again = _records(spark, "fault_codes", "f.csv", FAULT_LINES[:3], landed="2025-05-18 06:00:00", first_id=100)
    landing_load.load_landing_files(store, first.unionByName(again), dt.datetime(2025, 5, 18))
    landing_load.load_landing_files(store, again, dt.datetime(2025, 5, 19))
    summary = {r["source"]: r for r in landing_load.stored_summary(store).collect()}
    assert (summary["fault_codes"]["files"], summary["fault_codes"]["data_lines"], summary["fault_codes"]["loaded"]) == (1, 2, 2)


def _deliver(faults, folder):
    faults.withColumn("landed_day", F.to_date("landed_at")).write.mode("append").parquet(folder)


def _fault_rows():
    return [
        fault("A", occurred_at="2024-01-10 00:00:00", landed_at=ts("2024-01-11 06:00:00")),
        fault("B", occurred_at="2024-01-05 00:00:00", landed_at=ts("2024-01-12 06:00:00")),  # before day 1's max
        fault("C", occurred_at="2024-01-13 00:00:00", severity="HIGH", landed_at=ts("2024-01-13 06:00:00")),
        fault("D", occurred_at="2024-01-20 00:00:00", landed_at=ts("2024-01-21 06:00:00")),
        fault("A", occurred_at="2024-01-10 00:00:00", resolved=False, landed_at=ts("2024-01-22 06:00:00")),
    ]


def test_stream_load_with_restart_equals_one_run(spark, tmp_path):
    rows = _fault_rows()
    results = []
    for waves in ([rows], [rows[:2], rows[2:]]):
        root = tmp_path / f"run{len(waves)}"
        cfg = ingest.StreamLoad("fault_codes", str(root / "deliveries"), TableStore(spark, str(root / "state")),
                                dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
        for wave in waves:
            _deliver(table(spark, "fault_codes", wave), cfg.deliveries_dir)
            out = ingest.run_stream_load(spark, cfg)
        results.append(sorted((r["fault_id"], r["resolved"]) for r in out.collect()))
        assert ingest.late_rows(cfg.store, "raw_fault_codes") == 2
        letters = cfg.store.read("dead_letter_queue", loads.DEAD_LETTERS)
        assert [r["record_key"] for r in letters.collect()] == ["C"]
    assert results[0] == results[1] == [("A", True), ("D", True)]


def test_one_day_per_micro_batch_equals_one_micro_batch(spark, tmp_path):
    rows = _fault_rows()
    results = []
    for bounded in (False, True):
        root = tmp_path / f"bounded{bounded}"
        cfg = ingest.StreamLoad("fault_codes", str(root / "deliveries"), TableStore(spark, str(root / "state")),
                                dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
        faults = table(spark, "fault_codes", rows).withColumn("landed_day", F.to_date("landed_at"))
        for day in sorted({r["landed_at"].date() for r in rows}):
            # one delivery file per landing day
            faults.where(F.col("landed_day") == F.lit(day)).coalesce(1).write.mode("append").parquet(cfg.deliveries_dir)
        out = ingest.run_stream_load(spark, cfg, max_files_per_trigger=1 if bounded else None)
        results.append(sorted((r["fault_id"], r["resolved"]) for r in out.collect()))
    assert results[0] == results[1] == [("A", True), ("D", True)]


def test_streamed_monthly_counts_replace_old_versions(spark, tmp_path):
    rows = _fault_rows()
    store = TableStore(spark, str(tmp_path / "state"))
    folder = str(tmp_path / "deliveries")
    _deliver(table(spark, "fault_codes", rows[:4]), folder)
    monthly.run_monthly_fault_counts(spark, folder, store)
    _deliver(table(spark, "fault_codes", rows[4:]), folder)
    out = monthly.run_monthly_fault_counts(spark, folder, store).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["fault_count"], r["resolved_count"], r["failure_rate_pct"]) == (4, 3, Decimal("25.00"))
