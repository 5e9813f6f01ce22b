"""Repairs, episodes, battery breaks and replayed dead letters, on hand-made rows."""

import datetime as dt
import random
from collections import Counter
from itertools import product

import pytest

from fleetlens.operators import battery, incidents, loads, precursors, staging
from fleetlens.session import prepare_session
from rows import fault, repair, table, ts


@pytest.fixture(autouse=True)
def utc(spark):
    prepare_session(spark)


def test_a_repair_is_open_from_its_start_to_before_its_end(spark):
    start = ts("2024-03-01 00:00:00")
    second = dt.timedelta(seconds=1)
    repairs = [repair("R1", 10, fault_id="F0", repair_start=start), repair("R2", "999999.99", fault_id=None, repair_start=start)]
    times = {"F0": start, "F1": start, "F2": start - second, "F3": start + dt.timedelta(hours=10) - second, "F4": start + dt.timedelta(hours=10),
             "F5": start + dt.timedelta(days=40_000)}
    faults = [fault(i, occurred_at=at) for i, at in times.items()]
    found = incidents.faults_during_repair(
        staging.stg_repair_logs(table(spark, "repair_logs", repairs)), staging.stg_fault_codes(table(spark, "fault_codes", faults))
    ).collect()
    assert sorted((r.repair_id, r.fault_id) for r in found) == [
        ("R1", "F1"), ("R1", "F3"), ("R2", "F0"), ("R2", "F1"), ("R2", "F3"), ("R2", "F4"), ("R2", "F5")
    ]


def test_an_episode_ends_after_more_than_seven_days(spark):
    start = ts("2024-03-01 12:00:00")
    week = dt.timedelta(days=7)
    times = [start, start + week, start + 2 * week, start + 3 * week + dt.timedelta(seconds=1)]
    faults = [fault(f"F{i}", component=c, severity=s, occurred_at=at, resolved=r)
              for i, (at, c, s, r) in enumerate(zip(times, ["hvac", None, "hvac", None], ["low", "high", "medium", "low"], [False, None, True, False]))]
    found = incidents.fault_episodes(staging.stg_fault_codes(table(spark, "fault_codes", faults))).orderBy("started_at").collect()
    assert [(r.faults, r.components, r.worst_severity, r.unresolved_faults) for r in found] == [(3, 1, "high", 1), (1, 0, "low", 1)]


def test_battery_breaks_are_found_and_straight_lines_have_none(spark):
    months = [dt.datetime(2022 + i // 12, i % 12 + 1, 5) for i in range(24)]
    health = {"bent": [98 - 0.1 * i - max(0, i - 14) for i in range(24)], "straight": [98 - 0.5 * i for i in range(24)],
              "short": [98 - max(0, i - 5) for i in range(11)], "late": [98 - max(0, i - 20) for i in range(24)]}
    readings = [dict(telemetry_id=f"{v}{i}", vehicle_id=v, recorded_at=months[i], battery_soh_pct=round(soh, 2))
                for v, series in health.items() for i, soh in enumerate(series)]
    found = battery.battery_health_breaks(staging.stg_telemetry(table(spark, "telemetry", readings)))
    rows = {r.vehicle_id: r for r in found.collect()}
    assert "straight" not in rows and "short" not in rows
    # the slope changes after the fifteenth month, which lies on both lines
    assert rows["bent"].break_month in (dt.date(2023, 3, 1), dt.date(2023, 4, 1))
    assert (rows["bent"].slope_before, rows["bent"].slope_after) == (pytest.approx(-0.1), pytest.approx(-1.1))


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_code_sequences_are_counted_once_per_history(spark, batch_rows):
    rng, day = random.Random(batch_rows), dt.timedelta(days=1)
    start = ts("2024-03-01 00:00:00")
    # one vehicle has most faults, many at the same time or exactly 30 days apart
    faults = [
        fault(f"F{i}", vehicle_id=rng.choice(["busy"] * 4 + ["calm"]), fault_code=rng.choice(["A", "B", "C", "a", None]),
              severity=rng.choice(["critical", "low"]), occurred_at=None if i == 0 else start + rng.randrange(0, 400, 5) * day)
        for i in range(120)
    ]
    known = [f for f in faults if f["fault_code"] and f["occurred_at"]]
    after, critical = Counter(), Counter()
    for f in known:
        history = [(e["occurred_at"], e["fault_code"]) for e in known
                   if e["vehicle_id"] == f["vehicle_id"] and f["occurred_at"] - 30 * day <= e["occurred_at"] < f["occurred_at"]]
        held = {tuple(c for _, c in chain) for size in (2, 3) for chain in product(history, repeat=size)
                if all(x[0] < y[0] for x, y in zip(chain, chain[1:]))}
        after.update(held)
        critical.update(held if f["severity"] == "critical" else ())
    n_critical = sum(f["severity"] == "critical" for f in known)
    expected = {s: (n, critical[s]) for s, n in after.items() if critical[s] >= 1 and critical[s] * len(known) > n * n_critical}
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = precursors.sequences_before_critical(staging.stg_fault_codes(table(spark, "fault_codes", faults)), min_critical=1).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {tuple(c for c in r[:3] if c): (r.faults_after, r.critical_after) for r in found} == expected
    assert len(found) == len(expected) > 5 and all(r.lift > 1 for r in found)
    assert precursors.sequences_before_critical(staging.stg_fault_codes(table(spark, "fault_codes", []))).count() == 0
