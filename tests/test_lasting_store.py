"""Loads and refreshes that go on in the store of an earlier run, and runs that were cut short."""

import datetime as dt
import os
import time

import pytest

from fleetlens import schemas
from fleetlens.operators import landing_load, loads
from fleetlens.plans import load_jobs, pipelines, reliability_jobs
from fleetlens.sources import landing
from fleetlens.sources.store import TableStore
from rows import fault, table

RUN = dt.datetime(2024, 4, 1)


def _ids(df, key="fault_id"):
    return sorted(r[key] for r in df.select(key).collect())


def test_incremental_load_after_a_full_load_adds_only_new_ids(spark, tmp_path):
    spec = loads.LOAD_SPECS["fault_codes"]
    old = [fault("F1"), fault("F2", occurred_at="2024-02-01 00:00:00"), fault("F3", occurred_at=None)]
    loads.full_load(TableStore(spark, str(tmp_path)), spec, table(spark, "fault_codes", old), RUN)
    marks = spark.createDataFrame([], schemas.LOAD_WATERMARKS)
    later = table(spark, "fault_codes", [*old, fault("F4", occurred_at="2024-03-01 00:00:00")])
    result, rows = loads.run_incremental(TableStore(spark, str(tmp_path)), "fault_codes", later, marks, RUN)
    assert (result.inserted, result.late_rows, _ids(rows)) == (1, 1, ["F4"])
    store = TableStore(spark, str(tmp_path))
    assert _ids(loads.read_raw(store, spec)) == ["F1", "F2", "F3", "F4"]
    loads.full_load(store, spec, later.limit(0), RUN)
    assert loads.read_raw(store, spec).count() == 4


def test_full_load_can_refuse_repeated_ids(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    faults = table(spark, "fault_codes", [fault("F1"), fault("F1"), fault("F2")])
    spec = loads.LOAD_SPECS["fault_codes"]
    with pytest.raises(loads.DuplicateKeyError):
        loads.full_load(store, spec, faults, RUN, duplicates="fail")
    assert not store.has_version(spec.raw)
    assert _ids(loads.full_load(store, spec, faults, RUN, duplicates="dead_letter")[0]) == ["F2"]


def test_second_daily_refresh_inserts_nothing(spark, data_root, tmp_path):
    first, again = [
        {r["table_name"]: r["rows"] for r in
         pipelines.daily_refresh(spark, f"{data_root}/sf0.001", store=TableStore(spark, str(tmp_path))).collect()}
        for _ in range(2)
    ]
    raw = [t for t in first if t.startswith("raw_") and t != "raw_checks"]
    assert all(first[t] > 0 for t in raw) and all(again[t] == 0 for t in raw)
    assert all(first[t] == again[t] for t in first if t.startswith("mart_"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_row_of_three_loads_is_accounted_for(spark, data_root, folder):
    rows = load_jobs.initial_and_daily_loads(spark, f"{data_root}/{folder}").collect()
    stored = {}
    for r in sorted(rows, key=lambda r: r["run"]):
        assert r["rows_read"] == r["late"] + r["rejected"] + r["repeated"] + r["inserted"]
        assert min(r["late"], r["rejected"], r["repeated"]) >= 0
        stored[r["table_name"]] = stored.get(r["table_name"], 0) + r["inserted"]
        assert r["stored_rows"] == stored[r["table_name"]]
        assert r["run"] < 3 or r["inserted"] == 0


class CutShort(Exception):
    pass


class FailingStore(TableStore):
    """Raises instead of making write number ``fail_at``."""

    def __init__(self, spark, root, fail_at):
        super().__init__(spark, root)
        self.left = fail_at

    def _write(self, *args):
        self.left -= 1
        if self.left < 0:
            raise CutShort
        return super()._write(*args)


def test_landing_load_can_be_repeated_after_any_write(spark, tmp_path):
    # Made-up delivery: a header, a good line and a corrupt one.
    columns = [name for name, _ in landing.SOURCES["fault_codes"][1]]
    good = ",".join("F1" if c == "fault_id" else "" for c in columns)
    lines = [(i, "f.csv", i + 1, "fault_codes", body, RUN) for i, body in enumerate([",".join(columns), good, '"open'])]
    records = spark.createDataFrame(lines, schemas.LANDING_RECORDS)
    whole = TableStore(spark, str(tmp_path / "whole"))
    landing_load.load_landing_files(whole, records, RUN)
    expected = landing_load.stored_summary(whole).collect()
    for fail_at in range(20):
        root = str(tmp_path / f"cut{fail_at}")
        try:
            landing_load.load_landing_files(FailingStore(spark, root, fail_at), records, RUN)
            break
        except CutShort:
            landing_load.load_landing_files(TableStore(spark, root), records, RUN)
        assert landing_load.stored_summary(TableStore(spark, root)).collect() == expected
    assert fail_at >= 5


def test_marks_are_utc_wherever_the_program_runs(spark):
    # 2024-11-03 06:30 UTC is in the hour that New York had twice.
    mark = dt.datetime(2024, 11, 3, 6, 30, tzinfo=dt.timezone.utc)
    zone = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        marks = spark.createDataFrame([("raw_telemetry", mark, 1, mark)], schemas.LOAD_WATERMARKS)
        assert loads.read_mark(marks, "raw_telemetry") == mark
        assert loads.read_mark(marks, "raw_fault_codes") == dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
        assert loads.newer_than_watermark(marks, "last_loaded_at", mark).count() == 0
    finally:
        os.environ.pop("TZ")
        if zone:
            os.environ["TZ"] = zone
        time.tzset()


def test_dashboard_figures_repeat_the_numbers_of_the_views(spark, data_root):
    from fleetlens.plans import jobs

    folder = f"{data_root}/sf0.01"
    rows = pipelines.dashboard_figures(spark, folder).collect()
    figures = {(r["view"], r["label"], r["measure"]): r["value"] for r in rows}
    assert len(figures) == len(rows) and {r["view"] for r in rows} == set(pipelines.VIEW_KEYS)
    assert figures["fault_kpis", "", "total_faults"] == jobs.fault_kpis(spark, folder).first()["total_faults"]
    for r in jobs.monthly_repair_spend(spark, folder).collect():
        assert figures["monthly_repair_spend", r["month"].isoformat(), "total_cost"] == float(r["total_cost"])


def test_likelihood_ranks_faults_and_ignores_the_future(spark, data_root):
    rows = reliability_jobs.failure_likelihood(spark, f"{data_root}/sf0.1").toPandas()
    assert rows.likelihood.between(0, 1).all()
    hits, ranks = rows.had_fault, rows.likelihood.rank()
    pairs = hits.sum() * (~hits).sum()
    assert (ranks[hits].sum() - hits.sum() * (hits.sum() + 1) / 2) / pairs >= 0.65
    assert 0.5 < rows.likelihood.mean() / hits.mean() < 2
