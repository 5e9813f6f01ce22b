"""Stream jobs that keep their state in stored tables: matching and snapshots, with stops and repeats."""

import datetime as dt
import random
from collections import Counter

import pytest

from fleetlens.session import prepare_session
from fleetlens.sources.store import TableStore
from fleetlens.streaming import matching, snapshots
from fleetlens.streaming.versions import FaultCounts
from rows import fault, repair, table

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def utc(spark):
    prepare_session(spark)


def day(number):
    return dt.datetime(2024, 1, 10, 6, tzinfo=UTC) + dt.timedelta(days=number)


def test_faults_and_repairs_match_within_two_weeks(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    faults = [("F1", 0), ("F2", 0), ("F3", 0), ("F4", 20), ("F5", 1), ("F1", 40), ("F6", 46)]
    repairs = [("R1", "F1", 14), ("R2", "F1", 3), ("R2", "F1", 3), ("R3", "F2", 15), ("R4", "F4", 6), ("R5", "F9", 60), ("R6", "F1", 41)]
    for epoch, until in enumerate((2, 5, 16, 30, 60)):
        first = -1 if epoch == 0 else (2, 5, 16, 30)[epoch - 1]
        landed = table(spark, "fault_codes", [fault(i, landed_at=day(d)) for i, d in faults if first < d <= until])
        repaired = table(spark, "repair_logs", [repair(i, fault_id=f, landed_at=day(d)) for i, f, d in repairs if first < d <= until])
        batch = matching._events(landed, repaired)
        matching.match_batch(store, batch, epoch)
        matching.match_batch(store, batch, epoch)  # a repeated micro-batch
    found = store.read("matches", matching.MATCHES).collect()
    assert sorted((r.fault_id, r.repair_id or "") for r in found) == [("F1", "R1"), ("F1", "R2"), ("F2", ""), ("F3", ""), ("F4", "R4"), ("F5", "")]
    waiting = store.read("waiting", matching.WAITING).where("kind != 'progress'").collect()
    assert {r.id for r in waiting} == {"F6", "R5", "R6"}


def test_snapshots_do_not_depend_on_where_the_stream_stops(spark, tmp_path):
    rng = random.Random(8)
    rows = {(f"F{rng.randint(0, 25)}", rng.randint(0, 80)): rng.choice([True, False, None]) for _ in range(90)}
    rows = sorted(((i, at, resolved) for (i, at), resolved in rows.items()), key=lambda r: r[1])
    stores = [TableStore(spark, str(tmp_path / name)) for name in ("once", "often")]
    landed = lambda part: table(spark, "fault_codes", [fault(i, component=None, resolved=r, landed_at=day(at)) for i, at, r in part])
    snapshots.take_snapshots(stores[0], landed(rows))
    for low in range(0, 81, 27):
        part = landed([r for r in rows if low <= r[1] < low + 27])
        snapshots.take_snapshots(stores[1], part)
        snapshots.take_snapshots(stores[1], part)
    known, expected = {}, set()
    for month in sorted({day(at).date().replace(day=1) for _, at, _ in rows}):
        before = dict(known)
        known |= {i: r for i, at, r in rows if day(at).date().replace(day=1) == month}
        new, changed = len(known.keys() - before.keys()), sum(known[i] is not before[i] for i in before)
        expected.add((month, None, len(known), sum(r is True for r in known.values()), sum(r is False for r in known.values()), new, changed))
    for store in stores:
        assert set(map(tuple, snapshots.snapshot_figures(store).collect())) == expected


def test_a_row_is_stored_once_however_many_snapshots_hold_it(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    snapshots.take_snapshots(store, table(spark, "fault_codes", [fault(f"F{n}", landed_at=day(31 * n)) for n in range(12)]))
    written = spark.read.option("recursiveFileLookup", True).parquet(*map(str, tmp_path.glob("*/write=*")))
    assert written.count() == 12
    assert sorted(r.faults for r in snapshots.snapshot_figures(store).collect()) == list(range(1, 13))


def test_a_snapshot_can_be_read_as_it_was_known(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    landed = [("F1", 0, "low"), ("F2", 1, "low"), ("F1", 30, "high"), ("F2", 60, "low"), ("F1", 61, "low"), ("F3", 61, "low")]
    late = [("F1", 59, "critical"), ("F3", 59, "critical"), ("F2", 62, "high"), ("F4", 2, "low")]
    for part in (landed, late):
        snapshots.take_snapshots(store, table(spark, "fault_codes", [fault(i, severity=s, landed_at=day(at)) for i, at, s in part]))
    found = lambda month: {tuple(r) for r in snapshots.read_snapshot(store, dt.date(2024, month, 1)).select("fault_id", "severity", "change").collect()}
    assert found(1) == {("F1", "low", "new"), ("F2", "low", "new")}
    assert found(2) == {("F1", "high", "changed"), ("F2", "low", "same")}
    assert found(3) == {("F1", "low", "changed"), ("F2", "high", "changed"), ("F3", "low", "new"), ("F4", "low", "new")}


@pytest.mark.parametrize("staged_only", [False, True])
def test_counts_follow_newer_versions_across_snapshots(spark, tmp_path, staged_only):
    rng = random.Random(5)
    landed = [
        (fault(rng.choice(["F1", "F2", "F3", "F4", None]), vehicle_id=rng.choice(["V1", "V2", None]), component=rng.choice(["hvac", None]),
               severity=rng.choice(["critical", "low", "odd"]), resolved=rng.choice([True, False, None]),
               occurred_at=rng.choice([None, "2024-01-15 10:00:00", "2024-02-15 10:00:00"]), landed_at=day(at)))
        for at in rng.sample(range(100), 42)
    ]
    store, known = TableStore(spark, str(tmp_path)), {}
    for epoch in range(7):
        batch = landed[6 * epoch : 6 * epoch + 6]
        rows = table(spark, "fault_codes", batch)
        for _ in range(2):  # the second time as after a restart
            FaultCounts(store, "counts", staged_only, snapshot_every=2).add(rows, epoch)
        for f in batch:
            if f["fault_id"] not in known or f["landed_at"] > known[f["fault_id"]]["landed_at"]:
                known[f["fault_id"]] = f
    expected = {}
    for f in known.values():
        if staged_only and (f["vehicle_id"] is None or f["severity"] == "odd"):
            continue
        month = f["occurred_at"] and f["occurred_at"].date().replace(day=1)
        counted = Counter(all=1, critical=f["severity"] == "critical", resolved=f["resolved"] is True, open=f["resolved"] is False)
        expected.setdefault((f["vehicle_id"], f["component"], month), Counter()).update(counted)
    counts = FaultCounts(store, "counts", staged_only)
    found = {tuple(r[:3]): tuple(r[3:]) for r in counts.monthly().collect()}
    assert found == {k: (c["all"], c["critical"], c["resolved"], c["open"]) for k, c in expected.items()}
    assert {r.epoch for r in counts.changes().select("epoch").distinct().collect()} < {4, 5, 6}
