"""Marts that are refreshed month by month equal marts built afresh, and nothing else is written."""

import datetime as dt
import random

import pytest

from fleetlens.operators import marts, month_refresh, staging, vehicle_counts
from fleetlens.session import prepare_session
from fleetlens.sources.months import MonthlyTable
from fleetlens.sources.store import TableStore
from rows import fault, repair, table, ts

UTC = dt.timezone.utc


@pytest.fixture(autouse=True)
def utc(spark):
    prepare_session(spark)


def day(number):
    return dt.datetime(2024, 1, 1, 6, tzinfo=UTC) + dt.timedelta(days=number)


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_only_named_months_are_replaced(spark, tmp_path):
    months = [dt.date(2024, m, 1) for m in (1, 2, 3)] + [None]
    made = MonthlyTable(TableStore(spark, str(tmp_path)), "t", spark.createDataFrame([], "id long, month date").schema)
    assert made.read().count() == 0
    made.replace(spark.createDataFrame([(i, m) for i, m in enumerate(months)], "id long, month date"), "month", months)
    before = made._folders()
    made.replace(spark.createDataFrame([(9, months[1])], "id long, month date"), "month", [months[1], None])
    assert {(r.id, r.month) for r in made.read().collect()} == {(0, months[0]), (9, months[1]), (2, months[2])}
    after = made._folders()
    assert {m for m in after if after[m] == before[m]} == {months[0], months[2]}
    assert [r.id for r in made.read([months[2], None]).collect()] == [2]


def deliveries(rng, first, last):
    """Landed rows of some days: new ids, copies, and versions that move an event to another month."""
    landed = lambda: day(rng.randint(first, last - 1))
    when = lambda: rng.choice([None, day(rng.randint(-40, 150))])
    faults = [fault(f"F{rng.randint(0, 60)}", rng.choice(["V1", "V2", None]), rng.choice(["hvac", None]), rng.choice(["critical", "low"]),
                    when(), rng.choice([True, False, None]), landed_at=landed()) for _ in range(40)]
    repairs = [repair(f"R{rng.randint(0, 40)}", rng.randint(1, 50), fault_id=f"F{rng.randint(0, 70)}", repair_start=day(rng.randint(0, 150)),
                      parts_cost_usd=rng.randint(0, 90), landed_at=landed()) for _ in range(15)]
    readings = [dict(telemetry_id=f"T{rng.randint(0, 200)}", vehicle_id=rng.choice(["V1", "V2"]), recorded_at=when(),
                     battery_soh_pct=rng.randint(70, 100), landed_at=landed()) for _ in range(60)]
    # one row per id and landing time, as the tables promise
    alone = lambda rows, key: list({(r[key], r["landed_at"]): r for r in rows}.values())
    return alone(faults, "fault_id"), alone(repairs, "repair_id"), alone(readings, "telemetry_id")


def test_refreshed_marts_equal_new_ones(spark, tmp_path):
    rng, store, landed = random.Random(5), TableStore(spark, str(tmp_path)), ([], [], [])
    for step in range(3):
        for rows, new in zip(landed, deliveries(rng, 30 * step, 30 * step + 30)):
            rows += new
        tables = [table(spark, name, rows).cache() for name, rows in zip(("fault_codes", "repair_logs", "telemetry"), landed)]
        report = month_refresh.refresh_marts(store, *tables).collect()
        assert report
        faults, repairs, readings = (f(t) for f, t in zip((staging.dedup_faults, staging.dedup_repairs, staging.dedup_telemetry), tables))
        expected = {
            "mart_mttr_by_component": marts.raw_mart_mttr_by_component(repairs),
            "mart_failure_rates": marts.raw_mart_failure_rates(faults),
            "mart_vehicle_health": marts.raw_mart_vehicle_health(readings, faults, repairs),
        }
        for name, mart in expected.items():
            assert rows_of(month_refresh.read_mart(store, name).drop("updated_at")) == rows_of(mart)
    assert month_refresh.refresh_marts(store, *tables).count() == 0


def test_untouched_months_are_neither_read_nor_written(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    early = [fault(f"F{m}", occurred_at=f"2024-0{m}-10 00:00:00", landed_at=day(150)) for m in (1, 2, 3)]
    late = [fault("F2", occurred_at="2024-03-11 00:00:00", landed_at=day(160)), fault("F9", occurred_at="2024-03-12 00:00:00", landed_at=day(160))]
    none = table(spark, "repair_logs", []), table(spark, "telemetry", [])
    month_refresh.refresh_marts(store, table(spark, "fault_codes", early + late), *none, until=day(155))
    report = month_refresh.refresh_marts(store, table(spark, "fault_codes", early + late), *none)
    found = {(r.period_month.month, r.rows_before, r.rows_after, r.rows_changed) for r in report.collect()}
    assert found == {(2, 1, 0, 1), (3, 1, 1, 1)}
    stamps = {r.period_month.month: r.updated_at for r in month_refresh.read_mart(store, "mart_failure_rates").collect()}
    assert set(stamps) == {1, 3} and stamps[1] < stamps[3]
    scanned = MonthlyTable(store, "current_fault_codes", month_refresh.FAULTS.schema).read([dt.date(2024, 3, 1)]).inputFiles()
    assert scanned and all("2024-03-01" in f for f in scanned)


def test_vehicles_by_period_are_near_the_exact_number(spark, tmp_path):
    store, rng = TableStore(spark, str(tmp_path)), random.Random(6)
    seen = [(f"V{rng.randint(0, 20_000)}", ts(f"2024-{rng.choice([1, 1, 2, 4]):02d}-05 00:00:00")) for _ in range(30_000)]
    seen += [(f"V{i}", ts("2024-03-01 00:00:00")) for i in range(40)]
    faults = spark.createDataFrame(seen, "vehicle_id string, occurred_at timestamp")
    for part in (faults.where("month(occurred_at) < 3"), faults.where("month(occurred_at) > 2"), faults.where("month(occurred_at) = 1")):
        vehicle_counts.add_faults(store, part)
    found = {(r.first_month.month, r.last_month.month): r.vehicles for r in vehicle_counts.vehicles_by_period(store).collect()}
    assert len(found) == 10 and found[3, 3] == 40
    for (first, last), vehicles in found.items():
        exact = len({v for v, at in seen if first <= at.month <= last})
        assert abs(vehicles - exact) <= 0.02 * exact
