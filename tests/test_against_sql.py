"""Each query with a stated answer is compared with an independent DuckDB query
over the same landed tables, at one scale and on the table copy with nulls,
repeated rows and repeated keys."""

import pytest

from fleetlens.plans import jobs, reliability_jobs
from compare import assert_same_rows, check_sql, duck, duck_rows, spark_rows

OPERATOR_QUERIES = [
    "stg_vehicles", "stg_fault_codes", "stg_repair_logs", "stg_telemetry",
    "int_vehicle_faults", "int_repair_enriched",
    "mart_mttr", "mart_failure_rates", "telemetry_monthly", "fault_monthly", "repair_monthly",
    "mart_vehicle_health", "raw_mart_mttr_by_component", "raw_mart_failure_rates", "raw_mart_vehicle_health",
    "vehicle_baselines", "fault_zscores", "mart_anomaly_alerts", "alert_summary", "alert_table", "top_anomalies",
    "filter_faults", "filter_repairs", "repair_cost_lines", "filter_domains", "fault_kpis", "repair_kpis",
    "monthly_fault_trend", "faults_by_severity", "faults_by_component", "mttr_by_component", "fleet_soh_trend",
    "cost_kpis", "cost_by_component", "cost_by_root_cause", "monthly_repair_spend", "parts_vs_labor",
    "cost_by_service_center", "top_vehicles_by_faults", "recent_severe_faults", "ordered_mart_read",
    "repair_backlog", "technician_workload", "battery_degradation", "service_center_turnaround",
    "ota_version_fault_rates", "repair_cost_cube",
]

ORDERED = {"top_anomalies", "top_vehicles_by_faults", "recent_severe_faults", "faults_by_severity",
           "faults_by_component", "cost_by_root_cause", "cost_by_service_center", "cost_by_component"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


RELIABILITY_QUERIES = [
    "fault_context", "charging_battery_faults", "component_survival", "repair_comebacks", "fault_code_pairs",
    "vehicle_history",
]


@pytest.mark.parametrize("name", RELIABILITY_QUERIES)
def test_reliability_query_matches_sql(spark, folder, name):
    got = spark_rows(getattr(reliability_jobs, name)(spark, folder))
    assert_same_rows(got, duck_rows(duck(folder), check_sql("fleetlens.operators", name)))


PLAN_QUERIES = {
    "quality_jobs": [
        "check_not_null", "raw_checks_suite", "contract_suites", "quality_gate", "check_accepted_values",
        "check_range", "check_positive", "check_column_order", "check_row_count", "check_unique", "enforce_keys",
        "table_row_counts", "check_repairs_reference_resolved", "model_tests_suite",
    ],
    "load_jobs": [
        "full_load_fault_codes", "full_load_repair_logs", "full_load_telemetry", "full_load_vehicles",
        "incremental_fault_load", "incremental_repair_load", "incremental_telemetry_load",
        "incremental_vehicle_load", "advance_watermark", "watermark_status", "newer_than_watermark",
        "split_valid_rows", "late_row_report",
    ],
    "forecast_jobs": ["fault_series", "forecast_linear", "risk_tier", "mart_failure_forecast", "risk_summary"],
    "pipelines": ["model_build_marts", "daily_refresh", "publish_tables", "dashboard_refresh"],
    "jobs": ["materialize_mart"],
}
PLAN_CASES = [(module, name) for module, names in PLAN_QUERIES.items() for name in names]
