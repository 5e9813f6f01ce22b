"""Data-quality jobs over the landed tables.

Reports are written to the run folder so a scheduler or a reader can pick them
up; failing rules are logged as warnings and, by default, do not stop the run.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import anomaly, quality, staging
from fleetlens.plans.jobs import _store, _tables, build_mart_mttr, build_mart_failure_rates
from fleetlens.sources.tables import FleetTables

log = logging.getLogger(__name__)

FLEET_TABLES = ("vehicles", "fault_codes", "repair_logs", "telemetry")


def _landed(t: FleetTables, names=FLEET_TABLES) -> dict[str, DataFrame]:
    return {n: t.table(n) for n in names}


def _report(spark: SparkSession, name: str, report: DataFrame) -> DataFrame:
    store = _store(spark, name)
    store.write_version(name, report, keep_when_empty=False)
    stored = store.read(name)
    failing = stored.where(~F.col("success")).count()
    if failing:
        log.warning("%s: %d rules failed", name, failing)
    return stored


def raw_checks_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.run_rules(tables, quality.RAW_CHECKS, "raw_checks")


def contracts_report(tables: dict[str, DataFrame]) -> DataFrame:
    return quality.run_rules(tables, quality.CONTRACTS, "contracts")


def raw_checks_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seventeen raw-table checks; the report is stored and failures only warn."""
    return _report(spark, "raw_checks_report", raw_checks_report(_landed(_tables(spark, tables_dir))))


def contract_suites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen data contracts on faults, repairs and telemetry."""
    return _report(spark, "contracts_report", contracts_report(_landed(_tables(spark, tables_dir))))


def quality_gate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Raw checks and contracts rolled up per suite and overall.

    The gate is written first; in strict mode a failing overall result then
    raises ``QualityFailure``.
    """
    tables = _landed(_tables(spark, tables_dir))
    report = raw_checks_report(tables).unionByName(contracts_report(tables))
    store = _store(spark, "quality_gate")
    store.write_version("quality_report", report, keep_when_empty=False)
    store.write_version("quality_gate", quality.gate(store.read("quality_report")), keep_when_empty=False)
    gate_rows = store.read("quality_gate")
    quality.enforce_gate(gate_rows, strict=strict)
    return gate_rows


def model_tests_report(t: FleetTables, built: dict[str, DataFrame] | None = None) -> DataFrame:
    """The 37 model tests over raw (one row per id), staged, enriched and mart tables.

    Marts in ``built`` are tested as they are; the others are computed.
    """
    built = built or {}
    raw = {
        "raw_vehicles": staging.dedup_vehicles(t.vehicles),
        "raw_fault_codes": staging.dedup_faults(t.fault_codes),
        "raw_repair_logs": staging.dedup_repairs(t.repair_logs),
        "raw_telemetry": staging.dedup_telemetry(t.telemetry),
    }
    sv = staging.stg_vehicles(t.vehicles)
    sf = staging.stg_fault_codes(t.fault_codes)
    sr = staging.stg_repair_logs(t.repair_logs)
    tables = {
        **raw,
        "stg_vehicles": sv,
        "stg_fault_codes": sf,
        "stg_repair_logs": sr,
        "stg_telemetry": staging.stg_telemetry(t.telemetry),
        "int_vehicle_faults": staging.int_vehicle_faults(sf, sv),
        "int_repair_enriched": staging.int_repair_enriched(sr, sf, sv),
        "mart_mttr": built["mart_mttr"] if built else build_mart_mttr(t),
        "mart_anomaly_alerts": built["mart_anomaly_alerts"] if built else anomaly.mart_anomaly_alerts(
            anomaly.fault_zscores(build_mart_failure_rates(t))),
    }
    return quality.run_rules(tables, quality.model_test_rules(), "model_tests", unique_counts_values=True)


def model_tests_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null, unique and accepted-value tests across all model layers."""
    return _report(spark, "model_tests_report", model_tests_report(_tables(spark, tables_dir)))


def _plain(report: DataFrame) -> DataFrame:
    return report.drop("suite")


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts for every column of the four fleet tables."""
    tables = _landed(_tables(spark, tables_dir))
    return _plain(quality.run_rules(tables, quality.not_null_everywhere(tables), "not_null"))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated rows and values in the key columns."""
    return quality.check_unique(_landed(_tables(spark, tables_dir)))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside the accepted severity and root-cause sets."""
    tables = _landed(_tables(spark, tables_dir))
    return _plain(quality.run_rules(tables, quality.ACCEPTED_VALUES_CHECKS, "accepted_values"))


def check_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values outside inclusive numeric bounds."""
    tables = _landed(_tables(spark, tables_dir))
    return _plain(quality.run_rules(tables, quality.RANGE_CHECKS, "range"))


def check_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs with zero or negative repair time."""
    tables = _landed(_tables(spark, tables_dir), ("repair_logs",))
    rules = [quality.Rule("repair_logs", "mttr_hours", "positive")]
    return _plain(quality.run_rules(tables, rules, "positive"))


def check_column_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs that end at or before they start."""
    tables = _landed(_tables(spark, tables_dir), ("repair_logs",))
    rules = [quality.Rule("repair_logs", "repair_end", "after", other="repair_start", name="after_repair_start")]
    return _plain(quality.run_rules(tables, rules, "column_order"))


def check_row_count(spark: SparkSession, tables_dir: str, min_rows: int = 1000, max_rows: int = 20000) -> DataFrame:
    """Whether the fault table's row count is within bounds."""
    return quality.row_count_check(_tables(spark, tables_dir).fault_codes, "fault_codes", min_rows, max_rows)


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct keys of every landed table."""
    t = _tables(spark, tables_dir)
    names = FLEET_TABLES + ("landing_records", "load_watermarks")
    return quality.table_row_counts({n: t.table(n) for n in names}, schemas.TABLE_KEYS)


def check_repairs_reference_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repairs that do not point at a resolved fault."""
    t = _tables(spark, tables_dir)
    return quality.repairs_without_resolved_fault(staging.dedup_repairs(t.repair_logs), staging.dedup_faults(t.fault_codes))


def enforce_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key values that are NULL or repeated in the landed tables."""
    return quality.key_violations(_landed(_tables(spark, tables_dir)))


def raw_table_checks(raw: dict[str, DataFrame]) -> DataFrame:
    """The raw checks over loaded raw tables (named raw_<table>)."""
    renamed = {name.removeprefix("raw_"): df for name, df in raw.items()}
    return raw_checks_report(renamed)

