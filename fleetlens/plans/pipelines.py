"""End-to-end runs composed from the operators, each in one Spark session.

* ``daily_refresh``: incremental loads of the four raw tables, the raw checks
  and the quality gate (warn by default), then the three raw-table marts.
* ``model_build_marts``: staging, enrichment, the monthly marts and the
  anomaly alerts, written in dependency order, then the model tests.
* ``publish_tables``: copies the raw tables, the forecast and four marts to a
  serving store, skipping empty ones.
* ``dashboard_refresh``: every dashboard aggregate for one filter selection.

Shared inputs of several outputs are written once and read back, so each
upstream step runs once and the lineage of later steps stays short.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import in_set
from fleetlens.functions.runs import EPOCH, resolve_run_ts, ts_value
from fleetlens.schemas import SEVERITIES
from fleetlens.operators import anomaly, dashboard, forecast, loads, marts, quality, staging
from fleetlens.plans import forecast_jobs, load_jobs, quality_jobs
from fleetlens.plans.jobs import _store, _tables
from fleetlens.sources.store import TableStore

log = logging.getLogger(__name__)


def daily_refresh(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                  strict: bool = False, store: TableStore | None = None) -> DataFrame:
    """One scheduled daily run; returns ``(step, table_name, rows)`` in run order.

    With the ``store`` of the day before, only what is new since then is loaded.
    """
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, *[t.table(s) for s in load_jobs.INGEST_ORDER])
    store = store or _store(spark, "daily_refresh")
    report: list[tuple[str, str, int]] = []
    for result in load_jobs.ingest_all(spark, tables_dir, store, stamp):
        report.append(("ingest", result.table, result.inserted))

    raw = {spec.raw: loads.read_raw(store, spec) for spec in (loads.LOAD_SPECS[s] for s in load_jobs.INGEST_ORDER)}
    checks = quality_jobs.raw_table_checks(raw)
    store.write_version("raw_checks_report", checks, keep_when_empty=False)
    checks = store.read("raw_checks_report")
    failing = checks.where(~F.col("success")).count()
    report.append(("check", "raw_checks", failing))
    store.write_version("quality_gate", quality.gate(checks), keep_when_empty=False)
    quality.enforce_gate(store.read("quality_gate"), strict=strict)

    built = {
        "mart_mttr_by_component": marts.raw_mart_mttr_by_component(raw["raw_repair_logs"]),
        "mart_failure_rates": marts.raw_mart_failure_rates(raw["raw_fault_codes"]),
        "mart_vehicle_health": marts.raw_mart_vehicle_health(
            raw["raw_telemetry"], raw["raw_fault_codes"], raw["raw_repair_logs"]
        ),
    }
    for name, mart in built.items():
        # The marts of the model layer have the same names, so these are stored as raw ones.
        result = store.write_version(f"raw_{name}", mart.withColumn("updated_at", ts_value(stamp)),
                                     keep_when_empty=False)
        report.append(("transform", name, result.rows))
    return spark.createDataFrame(report, "step string, table_name string, rows long")


def build_model_marts(spark: SparkSession, tables_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """Write mart_mttr, mart_failure_rates, mart_vehicle_health and the alert mart.

    The alert mart is scored from the stored failure-rate mart, so the fault
    staging and vehicle join run once for both.
    """
    t = _tables(spark, tables_dir)
    sv = staging.stg_vehicles(t.vehicles)
    sf = staging.stg_fault_codes(t.fault_codes)
    repairs = staging.with_repair_cost(staging.stg_repair_logs(t.repair_logs))
    store.write_version("mart_mttr", marts.mart_mttr(repairs), keep_when_empty=False)
    store.write_version(
        "mart_failure_rates", marts.mart_failure_rates(staging.int_vehicle_faults(sf, sv)), keep_when_empty=False
    )
    health = marts.mart_vehicle_health(
        marts.telemetry_monthly(staging.stg_telemetry(t.telemetry)),
        marts.fault_monthly(sf),
        marts.repair_monthly(repairs),
    )
    store.write_version("mart_vehicle_health", health, keep_when_empty=False)
    alerts = anomaly.mart_anomaly_alerts(anomaly.fault_zscores(store.read("mart_failure_rates")))
    store.write_version("mart_anomaly_alerts", alerts, keep_when_empty=False)
    return {name: store.read(name) for name in ("mart_mttr", "mart_failure_rates", "mart_vehicle_health",
                                                "mart_anomaly_alerts")}


def model_build_marts(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the model marts, test the stored ones and return the alert mart."""
    store = store or _store(spark, "model_build_marts")
    built = build_model_marts(spark, tables_dir, store)
    tests = quality_jobs.model_tests_report(_tables(spark, tables_dir), built)
    store.write_version("model_tests_report", tests, keep_when_empty=False)
    failing = store.read("model_tests_report").where(~F.col("success")).count()
    if failing:
        log.warning("model tests: %d failed", failing)
    return anomaly.mart_anomaly_alerts(built["mart_anomaly_alerts"])


def publish_tables(spark: SparkSession, tables_dir: str, run_ts: dt.datetime | None = None,
                   store: TableStore | None = None) -> DataFrame:
    """Copy raw tables, the forecast and four marts to a serving store (``store``)."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(run_ts, *[t.table(s) for s in load_jobs.INGEST_ORDER])
    work = _store(spark, "publish_build")
    raw_vehicles, _, _ = loads.full_load_vehicles(work, t.vehicles, stamp)
    tables = [("raw_vehicles", raw_vehicles)]
    for source in ("fault_codes", "repair_logs", "telemetry"):
        spec = loads.LOAD_SPECS[source]
        table, _ = loads.full_load(work, spec, t.table(source), stamp)
        tables.append((spec.raw, table))
    series = forecast_jobs.build_series(t)
    tables.append(("mart_failure_forecast", forecast.forecast_mart(forecast.forecast_linear(series), stamp)))
    built = build_model_marts(spark, tables_dir, work)
    tables += [(name, built[name]) for name in ("mart_mttr", "mart_failure_rates", "mart_vehicle_health",
                                                 "mart_anomaly_alerts")]
    return loads.publish_tables(store or _store(spark, "serving"), tables)


def dashboard_views(faults: DataFrame, repairs: DataFrame, health: DataFrame, alerts: DataFrame,
                    selection: dashboard.DashboardFilter) -> dict[str, DataFrame]:
    """Every dashboard aggregate for one filter selection."""
    selected = dashboard.filter_faults(faults, selection)
    chosen_repairs = dashboard.filter_repairs(repairs, selection.components)
    lines = dashboard.repair_cost_lines(chosen_repairs)
    return {
        "fault_kpis": dashboard.fault_kpis(selected),
        "repair_kpis": dashboard.repair_kpis(chosen_repairs),
        "monthly_fault_trend": dashboard.monthly_fault_trend(selected),
        "faults_by_severity": dashboard.faults_by_severity(selected),
        "faults_by_component": dashboard.faults_by_component(selected),
        "mttr_by_component": dashboard.mttr_by_component(chosen_repairs),
        "fleet_soh_trend": dashboard.fleet_soh_trend(health),
        "top_vehicles_by_faults": dashboard.top_vehicles_by_faults(selected),
        "recent_severe_faults": dashboard.recent_severe_faults(faults),
        "cost_kpis": dashboard.cost_kpis(lines),
        "cost_by_component": dashboard.cost_by_component(lines),
        "cost_by_root_cause": dashboard.cost_by_root_cause(lines),
        "monthly_repair_spend": dashboard.monthly_repair_spend(lines),
        "parts_vs_labor": dashboard.parts_vs_labor(lines),
        "cost_by_service_center": dashboard.cost_by_service_center(lines),
        "alert_summary": anomaly.alert_summary(alerts),
        "alert_table": anomaly.alert_table(alerts),
        "top_anomalies": anomaly.top_anomalies(alerts),
    }


# Columns that name a row of each dashboard view; views without any have one row.
VIEW_KEYS = {
    "fault_kpis": (), "repair_kpis": (), "cost_kpis": (), "alert_summary": (),
    "monthly_fault_trend": ("month",), "monthly_repair_spend": ("month",), "fleet_soh_trend": ("period_month",),
    "faults_by_severity": ("severity",), "faults_by_component": ("component",), "mttr_by_component": ("component",),
    "cost_by_component": ("component",), "cost_by_root_cause": ("root_cause",), "parts_vs_labor": ("cost_type",),
    "cost_by_service_center": ("service_center",), "top_vehicles_by_faults": ("vehicle_id",),
    "mart_failure_forecast": ("component", "forecast_month"), "risk_summary": ("risk_tier",),
    "top_anomalies": ("vehicle_id", "component", "period_month"),
}


def view_figures(view: str, rows: DataFrame) -> DataFrame:
    """One row per number in a view: (view, label, measure, value)."""
    keys = VIEW_KEYS[view]
    numbers = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    label = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) if keys else F.lit("")
    measures = F.array(*[
        F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers
    ])
    return rows.select(F.lit(view).alias("view"), label.alias("label"), F.inline(measures))


def dashboard_figures(spark: SparkSession, tables_dir: str,
                      selection: dashboard.DashboardFilter = dashboard.DashboardFilter()) -> DataFrame:
    """Every number of the dashboard for one filter selection, as one long table.

    The tables that several views share are written once and read back.
    """
    t = _tables(spark, tables_dir)
    store = _store(spark, "dashboard_figures")

    def kept(name: str, df: DataFrame) -> DataFrame:
        store.write_version(name, df, keep_when_empty=False)
        return store.read(name)

    faults = kept("faults", staging.dedup_faults(t.fault_codes))
    repairs = kept("repairs", staging.dedup_repairs(t.repair_logs))
    health = marts.telemetry_monthly(staging.stg_telemetry(t.telemetry))
    staged = faults.where(F.col("vehicle_id").isNotNull() & in_set("severity", SEVERITIES))
    rates = marts.mart_failure_rates(staging.int_vehicle_faults(
        staging.rename_staged_faults(staged), staging.stg_vehicles(t.vehicles)))
    alerts = kept("alerts", anomaly.mart_anomaly_alerts(anomaly.fault_zscores(rates)))
    mart = kept("forecast", forecast.forecast_mart(forecast.forecast_linear(forecast.fault_series(faults)), EPOCH))
    views = {
        **dashboard_views(faults, repairs, health, alerts, selection),
        "mart_failure_forecast": mart,
        "risk_summary": forecast.risk_summary(mart),
    }
    return reduce(DataFrame.unionAll, [view_figures(name, views[name]) for name in VIEW_KEYS])


def dashboard_refresh(spark: SparkSession, tables_dir: str,
                      selection: dashboard.DashboardFilter = dashboard.DashboardFilter()) -> DataFrame:
    """Compute and store every dashboard view; returns ``(view, rows)``.

    The one-row-per-id faults and repairs, the monthly telemetry summary and
    the alerts are cached once and shared by all views; the views are then
    written together as one serving table of (view, row as JSON), so Spark
    runs them as a single job. The caches are rebuilt from the durable landed
    files if an executor is lost.
    """
    t = _tables(spark, tables_dir)
    store = _store(spark, "dashboard_refresh")
    faults = staging.dedup_faults(t.fault_codes).persist()
    repairs = staging.dedup_repairs(t.repair_logs).persist()
    health = marts.telemetry_monthly(staging.stg_telemetry(t.telemetry)).persist()
    staged_faults = faults.where(F.col("vehicle_id").isNotNull() & in_set("severity", SEVERITIES))
    rates = marts.mart_failure_rates(staging.int_vehicle_faults(
        staging.rename_staged_faults(staged_faults), staging.stg_vehicles(t.vehicles)))
    alerts = anomaly.mart_anomaly_alerts(anomaly.fault_zscores(rates)).persist()
    views = dashboard_views(faults, repairs, health, alerts, selection)
    served = None
    for name, df in views.items():
        rows = df.select(F.lit(name).alias("view"), F.to_json(F.struct(*df.columns)).alias("row"))
        served = rows if served is None else served.unionByName(rows)
    store.write_version("dashboard_views", served, keep_when_empty=False)
    for cached in (faults, repairs, health, alerts):
        cached.unpersist()
    counted = store.read("dashboard_views").groupBy("view").agg(F.count(F.lit(1)).alias("rows"))
    order = spark.createDataFrame([(n, i) for i, n in enumerate(views)], "view string, _pos int")
    return order.join(counted, "view", "left").select(
        "view", F.coalesce("rows", F.lit(0).cast("bigint")).alias("rows")
    ).orderBy("_pos")
