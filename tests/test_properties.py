"""Queries whose exact values are open, checked by the properties they promise."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import loads
from fleetlens.plans import forecast_jobs, jobs, load_jobs, pipelines, quality_jobs
from fleetlens.sources.store import TableStore
from fleetlens.session import new_run_dir
from compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


KEYS = ["component", "severity", "period_month"]


def test_approximate_median_is_a_group_value_of_bounded_rank(spark, folder):
    approx = {tuple(r[k] for k in KEYS): r for r in jobs.approx_mart_mttr(spark, folder).collect()}
    exact = {tuple(r[k] for k in KEYS): r for r in jobs.mart_mttr(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    values = duck(folder).execute("""
        WITH r AS (SELECT * FROM repair_logs QUALIFY row_number() OVER (PARTITION BY repair_id ORDER BY landed_at DESC) = 1)
        SELECT component, severity, CAST(date_trunc('month', repair_start AT TIME ZONE 'UTC') AS DATE) AS m,
               list(mttr_hours ORDER BY mttr_hours) FROM r WHERE mttr_hours > 0 AND repair_end > repair_start
        GROUP BY ALL""").fetchall()
    for component, severity, month, group in values:
        key = (component, severity, month)
        row = approx[key]
        for col in exact[key].asDict():
            if col != "median_mttr_hours":
                assert row[col] == exact[key][col]
        n = len(group)
        ranks = [i + 1 for i, v in enumerate(group) if v == row["median_mttr_hours"]]
        assert ranks and min(abs(r - (n + 1) / 2) for r in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_vehicles_within_five_percent(spark, folder):
    approx = jobs.approx_fault_kpis(spark, folder).first()
    exact = jobs.fault_kpis(spark, folder).first()
    for col in ("total_faults", "critical_faults", "critical_pct", "resolution_pct"):
        assert approx[col] == exact[col]
    if exact["vehicles"] < 100:
        assert approx["vehicles"] == exact["vehicles"]
    else:
        assert abs(approx["vehicles"] - exact["vehicles"]) <= 0.05 * exact["vehicles"]


def test_seasonal_forecasts_keep_their_contract(spark, folder):
    series = forecast_jobs.fault_series(spark, folder).where("ds IS NOT NULL AND component IS NOT NULL")
    points = {r["component"]: (r["n"], r["last"]) for r in
              series.groupBy("component").agg(F.count("*").alias("n"), F.max("ds").alias("last")).collect()}
    out = forecast_jobs.forecast_components(spark, folder).collect()
    by = {}
    for r in out:
        by.setdefault(r["component"], []).append(r)
    assert set(by) == {c for c, (n, _) in points.items() if n >= 6}
    for component, rows in by.items():
        last = points[component][1]
        expected = [(pd.Timestamp(last) + pd.DateOffset(months=k)).date() for k in (1, 2, 3)]
        assert sorted(r["ds"] for r in rows) == expected
        for r in rows:
            assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"] and r["actual_y"] is None


def test_forecast_refresh_rounds_and_orders_bounds(spark, folder):
    rows = forecast_jobs.forecast_refresh(spark, folder).collect()
    assert rows
    for r in rows:
        assert r["lower_bound"] <= r["predicted_faults"] <= r["upper_bound"]
        assert r["risk_tier"] in ("high", "medium", "low", "unknown")


def test_backtest_reports_coverage_and_error(spark, folder):
    for r in forecast_jobs.forecast_backtest(spark, folder).collect():
        assert r["holdout_points"] == 3 and 0 <= r["covered"] <= 3 and r["mae"] >= 0


def test_model_tests_are_thirty_seven_and_find_shared_vins(spark, folder):
    report = quality_jobs.model_tests_suite(spark, folder).collect()
    assert len(report) == 37
    vin = [r for r in report if r["table_name"] == "raw_vehicles" and r["column_name"] == "vin"
           and r["rule"] == "unique"]
    assert len(vin) == 1 and vin[0]["success"] is False


def test_dead_letters_replay_adds_nothing(spark, folder):
    t_faults = spark.read.parquet(f"{folder}/fault_codes.parquet")
    store = TableStore(spark, new_run_dir(spark, "dlq-replay"))
    run = dt.datetime(2025, 7, 1)
    rejected = loads.split_valid_rows(t_faults).where(~F.col("is_valid")).drop("is_valid")
    letters = loads.dead_letter_records(rejected, "raw_fault_codes", "fault_id", loads.INVALID_SEVERITY, run)
    first = loads.append_dead_letters(store, letters)
    again = loads.append_dead_letters(store, letters)
    distinct_rows = rejected.distinct().count()
    assert (first, again) == (distinct_rows, 0)
    queued = load_jobs.dead_letter_queue(spark, folder)
    assert queued.select("dead_letter_id").distinct().count() == queued.count()


def test_daily_refresh_agrees_with_its_parts(spark, folder):
    report = [(r["step"], r["table_name"], r["rows"]) for r in pipelines.daily_refresh(spark, folder).collect()]
    assert [s for s, _, _ in report] == ["ingest"] * 4 + ["check"] + ["transform"] * 3
    ingested = dict((t, n) for s, t, n in report if s == "ingest")
    assert ingested["raw_fault_codes"] == load_jobs.incremental_fault_load(spark, folder).count()
    assert ingested["raw_telemetry"] == load_jobs.incremental_telemetry_load(spark, folder).count()
    assert ingested["raw_vehicles"] == load_jobs.incremental_vehicle_load(spark, folder).count()
