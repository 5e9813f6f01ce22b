"""Runnable jobs: each takes a session and the folder of landed tables.

A job reads the landed tables, runs one operator chain and returns a
DataFrame. Jobs whose product is a stored table write it to the ``store`` they are
given, replacing its previous version, or else to a fresh folder under the shared
folder (``fleetlens.store.dir`` or ``spark.checkpoint.dir``). They return the table
as read back, which also cuts the lineage.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.runs import resolve_run_ts, ts_value
from fleetlens.operators import anomaly, dashboard, marts, service, staging
from fleetlens.session import new_run_dir, prepare_session
from fleetlens.sources.store import TableStore
from fleetlens.sources.tables import FleetTables

log = logging.getLogger(__name__)


def _tables(spark: SparkSession, tables_dir: str) -> FleetTables:
    prepare_session(spark)
    return FleetTables(spark, tables_dir)


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_dir(spark, job))


def _write_and_read(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    store.write_version(name, df, keep_when_empty=False)
    return store.read(name)


# -- staging and enrichment ---------------------------------------------------
def stg_vehicles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current row per vehicle, model renamed."""
    return staging.stg_vehicles(_tables(spark, tables_dir).vehicles)


def stg_fault_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults with a vehicle and a valid severity, latest version per id."""
    return staging.stg_fault_codes(_tables(spark, tables_dir).fault_codes)


def stg_repair_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs with positive repair time that end after they start."""
    return staging.stg_repair_logs(_tables(spark, tables_dir).repair_logs)


def stg_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with battery health in 0-100, one per reading id."""
    return staging.stg_telemetry(_tables(spark, tables_dir).telemetry)


def _vehicle_faults(t: FleetTables) -> DataFrame:
    return staging.int_vehicle_faults(staging.stg_fault_codes(t.fault_codes), staging.stg_vehicles(t.vehicles))


def int_vehicle_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged faults enriched with vehicle attributes, month and age."""
    return _vehicle_faults(_tables(spark, tables_dir))


def int_repair_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged repairs enriched with cost, month, fault code and vehicle model."""
    t = _tables(spark, tables_dir)
    return staging.int_repair_enriched(
        staging.stg_repair_logs(t.repair_logs),
        staging.stg_fault_codes(t.fault_codes),
        staging.stg_vehicles(t.vehicles),
    )


# -- monthly marts ------------------------------------------------------------
def _repairs_with_cost(t: FleetTables) -> DataFrame:
    return staging.with_repair_cost(staging.stg_repair_logs(t.repair_logs))


def build_mart_mttr(t: FleetTables, approximate_median: bool = False) -> DataFrame:
    # The mart reads no column of the joined fault or vehicle, so it is fed
    # from staged repairs directly and the two enrichment joins are skipped.
    return marts.mart_mttr(_repairs_with_cost(t), approximate_median=approximate_median)


def mart_mttr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair-time mart per component, severity and month; written, then read back."""
    t = _tables(spark, tables_dir)
    return _write_and_read(_store(spark, "mart_mttr"), "mart_mttr", build_mart_mttr(t))


def approx_mart_mttr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair-time mart with a rank-bounded approximate median."""
    return build_mart_mttr(_tables(spark, tables_dir), approximate_median=True)


def build_mart_failure_rates(t: FleetTables) -> DataFrame:
    return marts.mart_failure_rates(_vehicle_faults(t))


def mart_failure_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly failure-rate mart per vehicle and component; written, then read back."""
    t = _tables(spark, tables_dir)
    return _write_and_read(_store(spark, "mart_failure_rates"), "mart_failure_rates", build_mart_failure_rates(t))


def telemetry_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly telemetry summary per vehicle."""
    return marts.telemetry_monthly(staging.stg_telemetry(_tables(spark, tables_dir).telemetry))


def fault_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly fault counts per vehicle."""
    return marts.fault_monthly(staging.stg_fault_codes(_tables(spark, tables_dir).fault_codes))


def repair_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly repair spend and time per vehicle."""
    return marts.repair_monthly(_repairs_with_cost(_tables(spark, tables_dir)))


def build_mart_vehicle_health(t: FleetTables) -> DataFrame:
    return marts.mart_vehicle_health(
        marts.telemetry_monthly(staging.stg_telemetry(t.telemetry)),
        marts.fault_monthly(staging.stg_fault_codes(t.fault_codes)),
        marts.repair_monthly(_repairs_with_cost(t)),
    )


def mart_vehicle_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry-driven vehicle scorecard; written, then read back."""
    t = _tables(spark, tables_dir)
    return _write_and_read(_store(spark, "mart_vehicle_health"), "mart_vehicle_health", build_mart_vehicle_health(t))


def build_raw_mart_mttr_by_component(t: FleetTables) -> DataFrame:
    return marts.raw_mart_mttr_by_component(staging.dedup_repairs(t.repair_logs))


def build_raw_mart_failure_rates(t: FleetTables) -> DataFrame:
    return marts.raw_mart_failure_rates(staging.dedup_faults(t.fault_codes))


def build_raw_mart_vehicle_health(t: FleetTables) -> DataFrame:
    return marts.raw_mart_vehicle_health(
        staging.dedup_telemetry(t.telemetry), staging.dedup_faults(t.fault_codes), staging.dedup_repairs(t.repair_logs)
    )


# -- anomaly alerts -------------------------------------------------------------
def build_zscores(t: FleetTables) -> DataFrame:
    return anomaly.fault_zscores(build_mart_failure_rates(t))


def build_alerts(t: FleetTables) -> DataFrame:
    return anomaly.mart_anomaly_alerts(build_zscores(t))


def vehicle_baselines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vehicle and component baseline of monthly fault counts."""
    return anomaly.vehicle_baselines(build_mart_failure_rates(_tables(spark, tables_dir)))


def fault_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every monthly count scored against its pair's baseline."""
    return build_zscores(_tables(spark, tables_dir))


def mart_anomaly_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anomalous fault spikes; written as the alert table, then read back in order."""
    t = _tables(spark, tables_dir)
    stored = _write_and_read(_store(spark, "mart_anomaly_alerts"), "mart_anomaly_alerts", build_alerts(t))
    return anomaly.mart_anomaly_alerts(stored)


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts by level."""
    return anomaly.alert_summary(build_alerts(_tables(spark, tables_dir)))


def alert_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts as the dashboard's eight-column table."""
    return anomaly.alert_table(build_alerts(_tables(spark, tables_dir)))


def top_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty highest-scoring alerts."""
    return anomaly.top_anomalies(build_alerts(_tables(spark, tables_dir)))


# -- dashboard ------------------------------------------------------------------
def _selected_faults(t: FleetTables, f: dashboard.DashboardFilter = dashboard.DashboardFilter()) -> DataFrame:
    return dashboard.filter_faults(staging.dedup_faults(t.fault_codes), f)


def _selected_repairs(t: FleetTables, f: dashboard.DashboardFilter = dashboard.DashboardFilter()) -> DataFrame:
    return dashboard.filter_repairs(staging.dedup_repairs(t.repair_logs), f.components)


def _cost_lines(t: FleetTables, f: dashboard.DashboardFilter = dashboard.DashboardFilter()) -> DataFrame:
    return dashboard.repair_cost_lines(_selected_repairs(t, f))


def filter_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults selected by the dashboard filter."""
    return _selected_faults(_tables(spark, tables_dir)).drop("landed_at")


def filter_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs selected by component."""
    return _selected_repairs(_tables(spark, tables_dir)).select(
        "repair_id", "component", "severity", "mttr_hours", "parts_cost_usd", "labor_cost_usd", "repair_start"
    )


def repair_cost_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cost line per repair, unfiltered."""
    return dashboard.repair_cost_lines(staging.dedup_repairs(_tables(spark, tables_dir).repair_logs))


def filter_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filter widgets' choices."""
    return dashboard.filter_domains(_tables(spark, tables_dir).fault_codes)


def fault_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline fault figures for the filter."""
    return dashboard.fault_kpis(_selected_faults(_tables(spark, tables_dir)))


def approx_fault_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline fault figures with a sketched distinct-vehicle count."""
    return dashboard.fault_kpis(_selected_faults(_tables(spark, tables_dir)), approximate_vehicles=True)


def repair_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline repair figures for the component filter."""
    return dashboard.repair_kpis(_selected_repairs(_tables(spark, tables_dir)))


def monthly_fault_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected faults per month end, gaps as zero."""
    return dashboard.monthly_fault_trend(_selected_faults(_tables(spark, tables_dir)))


def faults_by_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected faults per severity."""
    return dashboard.faults_by_severity(_selected_faults(_tables(spark, tables_dir)))


def faults_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected faults per component."""
    return dashboard.faults_by_component(_selected_faults(_tables(spark, tables_dir)))


def mttr_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean repair hours per selected component."""
    return dashboard.mttr_by_component(_selected_repairs(_tables(spark, tables_dir)))


def fleet_soh_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fleet battery health per month against the 80% line."""
    t = _tables(spark, tables_dir)
    health = marts.telemetry_monthly(staging.stg_telemetry(t.telemetry))
    return dashboard.fleet_soh_trend(health)


def cost_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline cost figures for the component filter."""
    return dashboard.cost_kpis(_cost_lines(_tables(spark, tables_dir)))


def cost_by_component(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per component."""
    return dashboard.cost_by_component(_cost_lines(_tables(spark, tables_dir)))


def cost_by_root_cause(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per root cause."""
    return dashboard.cost_by_root_cause(_cost_lines(_tables(spark, tables_dir)))


def monthly_repair_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per month end of repair start, gaps as zero."""
    return dashboard.monthly_repair_spend(_cost_lines(_tables(spark, tables_dir)))


def parts_vs_labor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parts and labor totals."""
    return dashboard.parts_vs_labor(_cost_lines(_tables(spark, tables_dir)))


def cost_by_service_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs, spend and warranty claims per service center."""
    return dashboard.cost_by_service_center(_cost_lines(_tables(spark, tables_dir)))


def repair_cost_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair costs by every combination of component, root cause and service center."""
    return dashboard.repair_cost_cube(repair_cost_lines(spark, tables_dir))


def top_vehicles_by_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten vehicles with the most selected faults."""
    return dashboard.top_vehicles_by_faults(_selected_faults(_tables(spark, tables_dir)))


def recent_severe_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty latest critical or high faults, unfiltered."""
    return dashboard.recent_severe_faults(staging.dedup_faults(_tables(spark, tables_dir).fault_codes))


def ordered_mart_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repair-time mart written, read back and served in month order."""
    return dashboard.ordered_mart_read(mart_mttr(spark, tables_dir))


# -- raw-table marts --------------------------------------------------------------
def _stamped_mart(spark, store, name, mart, run_ts, *inputs) -> DataFrame:
    """Replace a stored mart, stamped; the previous version stays readable until then."""
    stamp = resolve_run_ts(run_ts, *inputs)
    store = store or _store(spark, name)
    result = store.write_version(name, mart.withColumn("updated_at", ts_value(stamp)), keep_when_empty=False)
    log.info("%s: %d rows", name, result.rows)
    return store.read(name)


def raw_mart_mttr_by_component(spark: SparkSession, tables_dir: str, run_ts=None, store=None) -> DataFrame:
    """Repair hours per component, severity and month from raw repairs; replaced and stamped."""
    t = _tables(spark, tables_dir)
    mart = build_raw_mart_mttr_by_component(t)
    return _stamped_mart(spark, store, "raw_mart_mttr_by_component", mart, run_ts, t.repair_logs).drop("updated_at")


def raw_mart_failure_rates(spark: SparkSession, tables_dir: str, run_ts=None, store=None) -> DataFrame:
    """Unresolved share per vehicle, component and month from raw faults; replaced and stamped."""
    return materialize_mart(spark, tables_dir, run_ts, store).drop("updated_at")


def raw_mart_vehicle_health(spark: SparkSession, tables_dir: str, run_ts=None, store=None) -> DataFrame:
    """Battery means with the month's faults and true repair cost; replaced and stamped."""
    t = _tables(spark, tables_dir)
    return _stamped_mart(
        spark, store, "raw_mart_vehicle_health", build_raw_mart_vehicle_health(t), run_ts,
        t.telemetry, t.fault_codes, t.repair_logs,
    ).drop("updated_at")


def materialize_mart(spark: SparkSession, tables_dir: str, run_ts=None, store=None) -> DataFrame:
    """Rebuild the raw failure-rate mart as a new version and switch readers to it."""
    t = _tables(spark, tables_dir)
    return _stamped_mart(spark, store, "raw_mart_failure_rates", build_raw_mart_failure_rates(t), run_ts, t.fault_codes)


# -- service operations -------------------------------------------------------------
def repair_backlog(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Unresolved, unrepaired faults per component and severity, aged to the data cut-off."""
    t = _tables(spark, tables_dir)
    stamp = resolve_run_ts(as_of, t.fault_codes, t.repair_logs)
    return service.repair_backlog(staging.dedup_faults(t.fault_codes), staging.dedup_repairs(t.repair_logs), stamp)


def technician_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair workload per technician and month."""
    return service.technician_workload(staging.dedup_repairs(_tables(spark, tables_dir).repair_logs))


def battery_degradation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly battery-health slope per vehicle from staged telemetry."""
    return service.battery_degradation(marts.telemetry_monthly(staging.stg_telemetry(_tables(spark, tables_dir).telemetry)))


def service_center_turnaround(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault-to-repair hours per service center and month."""
    t = _tables(spark, tables_dir)
    return service.service_center_turnaround(staging.dedup_repairs(t.repair_logs), staging.dedup_faults(t.fault_codes))


def ota_version_fault_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fault rates of vehicle-months by the OTA version reported that month."""
    t = _tables(spark, tables_dir)
    return service.ota_version_fault_rates(staging.dedup_telemetry(t.telemetry), staging.stg_fault_codes(t.fault_codes))
