"""Hand-built cases for the rules that are easy to get subtly wrong."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import anomaly, dashboard, forecast, loads, marts, quality, staging
from fleetlens.functions.exprs import round_quotient
from fleetlens.session import prepare_session
from rows import fault, repair, table, ts


@pytest.fixture(autouse=True)
def utc(spark):
    prepare_session(spark)


def _mttr(spark, rows):
    repairs = staging.with_repair_cost(staging.stg_repair_logs(table(spark, "repair_logs", rows)))
    return marts.mart_mttr(repairs).collect()


def test_median_of_a_half_cent_rounds_up(spark):
    out = _mttr(spark, [repair("R1", mttr_hours="1.00"), repair("R2", mttr_hours="1.01")])
    assert out[0]["median_mttr_hours"] == Decimal("1.01")
    assert out[0]["avg_mttr_hours"] == Decimal("1.01")


def test_exact_mean_rounding_matches_rational_arithmetic(spark):
    # a sixth above a whole number on a huge numerator: exact integer rounding keeps it
    df = spark.createDataFrame([(Decimal(10**20 * 3 + 1), 6)], "num decimal(38,0), den long")
    got = df.select(round_quotient(F.col("num"), F.col("den"), 0).alias("r")).first()["r"]
    assert got == Decimal(10**20 // 2)
    df = spark.createDataFrame([(-5, 2), (5, 2), (-4, 3)], "num long, den long")
    got = [r["r"] for r in df.select(round_quotient(F.col("num"), F.col("den"), 0).alias("r")).collect()]
    assert got == [Decimal(-3), Decimal(3), Decimal(-1)]


@pytest.mark.parametrize(
    "built,occurred,age",
    [(dt.date(2020, 2, 29), "2021-02-28 12:00:00", 0), (dt.date(2023, 5, 1), "2023-02-01 00:00:00", 0),
     (dt.date(2020, 2, 29), "2021-03-01 00:00:00", 1)],
)
def test_vehicle_age_counts_completed_years_toward_zero(spark, built, occurred, age):
    vehicles = table(spark, "vehicles", [dict(vehicle_id="V1", vin="X", manufactured_date=built)])
    faults = table(spark, "fault_codes", [fault("F1", occurred_at=occurred)])
    out = staging.int_vehicle_faults(staging.stg_fault_codes(faults), staging.stg_vehicles(vehicles)).first()
    assert out["vehicle_age_years"] == age


def _z(spark, counts):
    months = [dt.date(2022 + i // 12, i % 12 + 1, 1) for i in range(len(counts))]
    monthly = spark.createDataFrame(
        [("V1", "m", "f", "battery_pack", m, c, 0) for m, c in zip(months, counts)],
        "vehicle_id string, vehicle_model string, fleet_id string, component string, period_month date, "
        "total_faults long, critical_faults long",
    )
    scored = anomaly.fault_zscores(monthly).orderBy("period_month").collect()
    return scored[-1]


@pytest.mark.parametrize(
    "counts,z,level",
    [
        ([2, 2, 2], Decimal("0.00"), "normal"),
        ([1, 1, 1, 1, 100], Decimal("1.79"), "normal"),
        ([1, 1, 1, 1, 1, 2], Decimal("2.04"), "warning"),
        ([1, 1, 1, 1, 2, 6], Decimal("2.00"), "warning"),
        ([1, 1, 1] + [2] * 9 + [5], Decimal("3.00"), "critical"),
        ([1] * 10 + [2], Decimal("3.02"), "critical"),
    ],
)
def test_zscore_thresholds_are_exact(spark, counts, z, level):
    last = _z(spark, counts)
    assert last["z_score"] == z
    assert last["alert_level"] == level
    assert last["is_anomaly"] == (level != "normal")


def test_pairs_with_fewer_than_three_months_are_not_scored(spark):
    monthly = spark.createDataFrame(
        [("V1", None, None, "hvac", dt.date(2024, 1, 1), 5, 0), ("V1", None, None, "hvac", dt.date(2024, 2, 1), 1, 0)],
        "vehicle_id string, vehicle_model string, fleet_id string, component string, period_month date, "
        "total_faults long, critical_faults long",
    )
    assert anomaly.fault_zscores(monthly).count() == 0
    assert anomaly.vehicle_baselines(monthly).count() == 0


def test_repair_cost_counts_once_unless_fanned_out(spark):
    telemetry = table(spark, "telemetry", [
        dict(telemetry_id=f"T{i}", vehicle_id="V1", recorded_at=ts(f"2024-01-0{i + 1} 00:00:00"), battery_soh_pct=90)
        for i in range(4)
    ])
    faults = table(spark, "fault_codes", [fault("F1", occurred_at="2024-01-31 20:00:00")])
    repairs = table(spark, "repair_logs", [
        repair("R1", fault_id="F1", repair_start="2024-02-01 02:00:00", parts_cost_usd=60, labor_cost_usd=40)
    ])
    true_cost = marts.raw_mart_vehicle_health(telemetry, faults, repairs).first()
    assert true_cost["total_repair_cost"] == Decimal("100.00")
    assert true_cost["period_month"] == dt.date(2024, 1, 1)
    fanned = marts.raw_mart_vehicle_health(telemetry, faults, repairs, fanout_cost=True).first()
    assert fanned["total_repair_cost"] == Decimal("400.00")
    by_repair_month = marts.repair_monthly(staging.with_repair_cost(staging.stg_repair_logs(repairs))).first()
    assert by_repair_month["period_month"] == dt.date(2024, 2, 1)


def test_null_severity_is_rejected_dropped_passes_set_and_fails_not_null(spark):
    faults = table(spark, "fault_codes", [fault("F1", severity=None), fault("F2")])
    flagged = {r["fault_id"]: r["is_valid"] for r in loads.split_valid_rows(faults).collect()}
    assert flagged == {"F1": False, "F2": True}
    assert [r["fault_id"] for r in staging.stg_fault_codes(faults).collect()] == ["F2"]
    rules = [quality.Rule("fault_codes", "severity", "accepted_values", values=("high",)),
             quality.Rule("fault_codes", "severity", "not_null")]
    report = {r["rule"]: r["failed"] for r in quality.run_rules({"fault_codes": faults}, rules, "s").collect()}
    assert report == {"accepted_values": 0, "not_null": 1}


def test_unique_rule_counts_rows_or_values(spark):
    faults = table(spark, "fault_codes", [fault("F1"), fault("F1"), fault("F1"), fault("F2"), fault(None)])
    rows = quality.run_rules({"f": faults}, [quality.Rule("f", "fault_id", "unique")], "s").first()
    values = quality.run_rules({"f": faults}, [quality.Rule("f", "fault_id", "unique")], "s",
                               unique_counts_values=True).first()
    assert (rows["evaluated"], rows["failed"], values["failed"]) == (5, 3, 1)


def test_gate_raises_only_in_strict_mode(spark):
    report = spark.createDataFrame([("a", "t", "c", "r", 1, 1, False)], quality.REPORT_SCHEMA)
    gate = quality.gate(report)
    assert quality.enforce_gate(gate) is False
    with pytest.raises(quality.QualityFailure):
        quality.enforce_gate(gate, strict=True)


def test_event_at_the_mark_is_late(spark):
    mark = dt.datetime(2024, 1, 1)
    faults = table(spark, "fault_codes", [fault("F1", occurred_at="2024-01-01 00:00:00"),
                                           fault("F2", occurred_at="2024-01-01 00:00:01"),
                                           fault("F3", occurred_at=None)])
    assert [r["fault_id"] for r in loads.newer_than_watermark(faults, "occurred_at", mark).collect()] == ["F2"]
    profile = loads.time_profile(faults, "occurred_at", mark)
    assert (profile["null_time"], profile["at_or_before_mark"], profile["after_mark"]) == (1, 1, 1)


def test_incremental_load_replay_adds_nothing(spark, tmp_path):
    from fleetlens.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    marks = spark.createDataFrame([("raw_fault_codes", dt.datetime(2023, 1, 1), 0, dt.datetime(2023, 1, 1))],
                                  "table_name string, last_loaded_at timestamp, rows_loaded int, updated_at timestamp")
    faults = table(spark, "fault_codes", [fault("F1"), fault("F2", severity="HIGH"), fault("F1", landed_at=ts("2024-07-01 06:00:00"))])
    run = dt.datetime(2024, 7, 2)
    first, rows = loads.run_incremental(store, "fault_codes", faults, marks, run)
    assert (first.inserted, first.dead_letters) == (1, 1)
    assert rows.first()["loaded_at"] == run
    again, _ = loads.run_incremental(store, "fault_codes", faults, marks, run)
    assert (again.inserted, again.dead_letters) == (0, 0)
    mark_row = loads.current_marks(store, marks).where("table_name = 'raw_fault_codes'").first()
    assert mark_row["last_loaded_at"] == ts("2024-01-15 10:00:00")


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [fault("F1", resolved=False, landed_at=ts("2024-01-01 06:00:00")),
            fault("F1", resolved=True, landed_at=ts("2024-01-03 06:00:00")),
            fault("F2", landed_at=ts("2024-01-02 06:00:00"))]
    target = table(spark, "fault_codes", rows[:1])
    updates = table(spark, "fault_codes", rows[1:])
    once = loads.upsert_by_key(target, updates, "fault_id")
    twice = loads.upsert_by_key(once, updates, "fault_id")
    at_once = loads.upsert_by_key(table(spark, "fault_codes", []), table(spark, "fault_codes", rows), "fault_id")
    def as_set(df):
        return sorted(map(tuple, df.collect()))

    assert as_set(once) == as_set(twice) == as_set(at_once)
    assert {r["fault_id"]: r["resolved"] for r in once.collect()} == {"F1": True, "F2": True}


def test_filter_keeps_the_whole_end_day_and_spine_fills_gaps(spark):
    faults = table(spark, "fault_codes", [
        fault("F1", occurred_at="2024-01-10 00:00:00"), fault("F2", occurred_at="2024-03-10 00:00:00"),
        fault("F3", occurred_at="2024-06-30 12:00:00"), fault("F4", occurred_at="2024-07-01 00:00:00"),
        fault("F5", component=None), fault("F6", severity="low"),
    ])
    selected = dashboard.filter_faults(faults)
    assert sorted(r["fault_id"] for r in selected.collect()) == ["F1", "F2", "F3"]
    trend = [(r["month"], r["faults"]) for r in dashboard.monthly_fault_trend(selected).collect()]
    assert trend == [(dt.date(2024, 1, 31), 1), (dt.date(2024, 2, 29), 0), (dt.date(2024, 3, 31), 1),
                     (dt.date(2024, 4, 30), 0), (dt.date(2024, 5, 31), 0), (dt.date(2024, 6, 30), 1)]
    assert dashboard.monthly_fault_trend(dashboard.filter_faults(faults, dashboard.DashboardFilter(components=()))).count() == 0
    kpis = dashboard.fault_kpis(dashboard.filter_faults(faults, dashboard.DashboardFilter(components=()))).first()
    assert (kpis["total_faults"], kpis["critical_pct"], kpis["resolution_pct"]) == (0, None, 0.0)


def test_null_cost_counts_differently_in_the_two_totals(spark):
    repairs = table(spark, "repair_logs", [repair("R1", parts_cost_usd=None, labor_cost_usd=50)])
    assert dashboard.repair_kpis(repairs).first()["total_cost"] == Decimal("50.00")
    assert dashboard.cost_kpis(dashboard.repair_cost_lines(repairs)).first()["total_spend"] == Decimal("0.00")


def test_mean_repair_hours_per_component(spark):
    repairs = table(spark, "repair_logs", [
        repair("R1", mttr_hours=10), repair("R2", mttr_hours=20), repair("R3", mttr_hours=5, component="motor_controller")
    ])
    out = [(r["component"], r["mttr_hours"]) for r in
           dashboard.mttr_by_component(dashboard.filter_repairs(repairs, ("battery_pack", "motor_controller"))).collect()]
    assert out == [("motor_controller", 5.0), ("battery_pack", 15.0)]


def test_unresolved_share(spark):
    faults = table(spark, "fault_codes", [fault("F1"), fault("F2"), fault("F3", resolved=False), fault("F4")])
    assert marts.raw_mart_failure_rates(faults).first()["failure_rate_pct"] == Decimal("25.00")


@pytest.mark.parametrize("yhat,mean,tier", [(15.0, 10.0, "high"), (11.0, 10.0, "medium"), (9.0, 10.0, "low"),
                                            (5.0, 0.0, "unknown")])
def test_risk_tiers(spark, yhat, mean, tier):
    df = spark.createDataFrame([(yhat, mean)], "yhat double, historical_mean double")
    assert df.select(forecast.risk_tier("yhat", "historical_mean").alias("t")).first()["t"] == tier


def _series(spark, component, values, start=dt.date(2022, 1, 1)):
    months = [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
              for i in range(len(values))]
    return spark.createDataFrame([(m, component, float(v)) for m, v in zip(months, values)],
                                 "ds date, component string, y double")


def test_short_series_get_status_rows_not_forecasts(spark):
    series = _series(spark, "a", [1, 2, 3, 4, 5]).unionByName(_series(spark, "b", [1, 2, 3, 4, 5, 6]))
    out = forecast.forecast_seasonal(series).collect()
    by = {}
    for r in out:
        by.setdefault(r["component"], []).append(r)
    assert [r["status"] for r in by["a"]] == ["skipped"]
    assert len(by["b"]) == 3 and all(r["status"] == "ok" for r in by["b"])
    assert forecast.forecast_linear(series).where("component = 'a'").count() == 0


def test_seasonal_model_follows_known_trend_and_season(spark):
    import math

    def truth(i):
        return 50 + 2 * i + 10 * math.sin(2 * math.pi * (i % 12) / 12)

    series = _series(spark, "c", [truth(i) for i in range(36)])
    out = sorted(forecast.forecast_seasonal(series).collect(), key=lambda r: r["ds"])
    for k, r in enumerate(out):
        expected = truth(36 + k)
        assert abs(r["yhat"] - expected) < 3.0
        assert r["yhat_lower"] <= r["yhat"] <= r["yhat_upper"]


def test_linear_mode_recovers_a_straight_line(spark):
    series = _series(spark, "d", [3 + 2 * i for i in range(8)])
    out = sorted(forecast.forecast_linear(series).collect(), key=lambda r: r["ds"])
    assert [round(r["yhat"], 6) for r in out] == [19.0, 21.0, 23.0]
    assert out[0]["ds"] == dt.date(2022, 9, 1)


def test_lookback_picks_up_late_rows_without_repeating_loaded_ones(spark, tmp_path):
    from fleetlens.sources.store import TableStore

    store = TableStore(spark, str(tmp_path / "store"))
    marks = spark.createDataFrame([("raw_fault_codes", dt.datetime(2024, 1, 10), 0, dt.datetime(2024, 1, 10))],
                                  "table_name string, last_loaded_at timestamp, rows_loaded int, updated_at timestamp")
    first = table(spark, "fault_codes", [fault("F1", occurred_at="2024-01-12 00:00:00")])
    loads.run_incremental(store, "fault_codes", first, marks, dt.datetime(2024, 1, 13))
    late = table(spark, "fault_codes", [fault("F1", occurred_at="2024-01-12 00:00:00"),
                                         fault("F2", occurred_at="2024-01-11 00:00:00")])
    strict, _ = loads.run_incremental(store, "fault_codes", late, marks, dt.datetime(2024, 1, 14))
    assert (strict.inserted, strict.late_rows) == (0, 2)
    window, rows = loads.run_incremental(store, "fault_codes", late, marks, dt.datetime(2024, 1, 14),
                                         lookback=dt.timedelta(days=2))
    assert (window.inserted, [r["fault_id"] for r in rows.collect()]) == (1, ["F2"])


def test_fitted_history_carries_the_observations(spark):
    values = [3 + 2 * i for i in range(8)]
    series = _series(spark, "d", values)
    seasonal = [r for r in forecast.forecast_seasonal(series, include_history=True).collect() if r["actual_y"] is not None]
    assert sorted(r["actual_y"] for r in seasonal) == [float(v) for v in values]
    linear = sorted(forecast.linear_history(series).collect(), key=lambda r: r["ds"])
    assert [round(r["yhat"], 6) for r in linear] == [float(v) for v in values]
    assert [r["actual_y"] for r in linear] == [float(v) for v in values]


def test_key_constraint_fails_or_dead_letters(spark, tmp_path):
    from fleetlens.sources.store import TableStore

    faults = table(spark, "fault_codes", [fault("F1"), fault("F1", resolved=False), fault("F2"), fault(None)])
    with pytest.raises(loads.DuplicateKeyError):
        loads.enforce_keys(None, faults, "raw_fault_codes", "fault_id", dt.datetime(2024, 1, 1))
    store = TableStore(spark, str(tmp_path / "store"))
    kept = loads.enforce_keys(store, faults, "raw_fault_codes", "fault_id", dt.datetime(2024, 1, 1), dead_letter=True)
    assert [r["fault_id"] for r in kept.collect()] == ["F2"]
    letters = store.read("dead_letter_queue", loads.DEAD_LETTERS).collect()
    assert sorted((r["record_key"] or "") for r in letters) == ["", "F1", "F1"]
