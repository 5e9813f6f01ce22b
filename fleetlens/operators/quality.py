"""Declarative data-quality rules evaluated as Spark aggregates.

A rule names a table, a column and a check. All row-level rules of one table
(not-null, accepted values, ranges, positivity, column order) are fused into
a single aggregate, so each table is scanned once per suite however many
rules it has. A uniqueness rule needs one grouping on its column; the
grouping is partially aggregated before its shuffle. Each rule gives one report
row ``(suite, table_name, column_name, rule, evaluated, failed, success)``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.schemas import ROOT_CAUSES, SEVERITIES

log = logging.getLogger(__name__)

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("suite", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("success", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """One check. ``kind`` is one of not_null, accepted_values, range,
    positive, after, row_count, unique. ``rule`` is the name reported."""

    table: str
    column: str | None
    kind: str
    values: Sequence[str] = field(default=())
    low: float | None = None
    high: float | None = None
    other: str | None = None
    name: str | None = None

    @property
    def rule(self) -> str:
        return self.name or self.kind


class QualityFailure(RuntimeError):
    """Raised in strict mode when a suite does not pass."""


def _failed_expr(r: Rule) -> Column:
    c = F.col(r.column) if r.column else None
    if r.kind == "not_null":
        return F.count_if(c.isNull())
    if r.kind == "accepted_values":
        return F.count_if(c.isNotNull() & ~c.isin(list(r.values)))
    if r.kind == "range":
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (c < F.lit(r.low))
        if r.high is not None:
            bad = bad | (c > F.lit(r.high))
        return F.count_if(c.isNotNull() & bad)
    if r.kind == "positive":
        return F.count_if(c <= 0)
    if r.kind == "after":
        return F.count_if(c <= F.col(r.other))
    if r.kind == "row_count":
        n = F.count(F.lit(1))
        outside = F.lit(False)
        if r.low is not None:
            outside = outside | (n < F.lit(int(r.low)))
        if r.high is not None:
            outside = outside | (n > F.lit(int(r.high)))
        return F.when(outside, F.lit(1)).otherwise(F.lit(0))
    raise ValueError(f"unknown rule kind {r.kind}")


def _row_rules_report(df: DataFrame, rules: Sequence[Rule], suite: str) -> DataFrame:
    """All row-level rules of one table in one aggregate, unpivoted to report rows."""
    parts = [
        F.struct(
            F.lit(r.column).cast("string").alias("column_name"),
            F.lit(r.rule).alias("rule"),
            _failed_expr(r).cast("long").alias("failed"),
        )
        for r in rules
    ]
    table = rules[0].table
    return (
        df.agg(F.count(F.lit(1)).alias("evaluated"), F.array(*parts).alias("_rules"))
        .select("evaluated", F.inline("_rules"))
        .select(
            F.lit(suite).alias("suite"),
            F.lit(table).alias("table_name"),
            "column_name",
            "rule",
            "evaluated",
            "failed",
            (F.col("failed") == 0).alias("success"),
        )
    )


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """One row: all rows, non-null rows, rows whose value repeats, repeated values.

    A single grouping on the column (NULL forms its own group) gives all four.
    """
    key = F.col(column)
    per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    repeated = key.isNotNull() & (F.col("n") > 1)
    return per_value.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(key.isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("evaluated"),
        F.coalesce(F.sum(F.when(repeated, F.col("n"))), F.lit(0)).cast("long").alias("failed_rows"),
        F.count_if(repeated).cast("long").alias("failed_values"),
    )


def _unique_report(df: DataFrame, r: Rule, suite: str, count_values: bool) -> DataFrame:
    failed = "failed_values" if count_values else "failed_rows"
    return repeated_values(df, r.column).select(
        F.lit(suite).alias("suite"),
        F.lit(r.table).alias("table_name"),
        F.lit(r.column).alias("column_name"),
        F.lit(r.rule).alias("rule"),
        F.col("rows").alias("evaluated"),
        F.col(failed).alias("failed"),
        (F.col(failed) == 0).alias("success"),
    )


def run_rules(
    tables: Mapping[str, DataFrame], rules: Sequence[Rule], suite: str, unique_counts_values: bool = False
) -> DataFrame:
    """Evaluate ``rules`` over ``tables`` and return one report row per rule.

    ``unique_counts_values`` reports a uniqueness failure as the number of
    repeated values (as model tests do) instead of the rows holding them.
    """
    reports = []
    by_table: dict[str, list[Rule]] = {}
    for r in rules:
        if r.kind == "unique":
            reports.append(_unique_report(tables[r.table], r, suite, unique_counts_values))
        else:
            by_table.setdefault(r.table, []).append(r)
    for table, table_rules in by_table.items():
        reports.append(_row_rules_report(tables[table], table_rules, suite))
    out = reports[0]
    for rep in reports[1:]:
        out = out.unionByName(rep)
    return out


def gate(report: DataFrame) -> DataFrame:
    """Pass counts per suite plus an overall row with suite 'all'."""
    per_suite = report.groupBy("suite").agg(
        F.count_if("success").alias("passed"), F.count(F.lit(1)).alias("evaluated")
    )
    overall = report.agg(
        F.lit("all").alias("suite"), F.count_if("success").alias("passed"), F.count(F.lit(1)).alias("evaluated")
    )
    return per_suite.unionByName(overall).withColumn("success", F.col("passed") == F.col("evaluated"))


def enforce_gate(gate_rows: DataFrame, strict: bool = False) -> bool:
    """Warn on failing suites; raise in strict mode. Returns whether all rules passed."""
    rows = {r["suite"]: r for r in gate_rows.collect()}
    all_passed = bool(rows["all"]["success"]) if "all" in rows else True
    for name, r in rows.items():
        if not r["success"]:
            log.warning("quality suite %s: %s of %s rules passed", name, r["passed"], r["evaluated"])
    if strict and not all_passed:
        raise QualityFailure("quality gate failed")
    return all_passed


# -- the rule sets ----------------------------------------------------------------
RAW_CHECKS = [
    Rule("fault_codes", "fault_id", "not_null"),
    Rule("fault_codes", "vehicle_id", "not_null"),
    Rule("fault_codes", "severity", "not_null"),
    Rule("fault_codes", "occurred_at", "not_null"),
    Rule("repair_logs", "repair_id", "not_null"),
    Rule("repair_logs", "vehicle_id", "not_null"),
    Rule("repair_logs", "mttr_hours", "not_null"),
    Rule("repair_logs", "repair_start", "not_null"),
    Rule("telemetry", "telemetry_id", "not_null"),
    Rule("telemetry", "vehicle_id", "not_null"),
    Rule("telemetry", "battery_soh_pct", "not_null"),
    Rule("vehicles", "vehicle_id", "not_null"),
    Rule("vehicles", "model", "not_null"),
    Rule("fault_codes", "severity", "accepted_values", values=SEVERITIES),
    Rule("repair_logs", "mttr_hours", "positive"),
    Rule("repair_logs", "repair_end", "after", other="repair_start", name="after_repair_start"),
    Rule("telemetry", "battery_soh_pct", "range", low=0, high=100),
]

CONTRACTS = [
    Rule("fault_codes", "fault_id", "not_null"),
    Rule("fault_codes", "fault_id", "unique"),
    Rule("fault_codes", "vehicle_id", "not_null"),
    Rule("fault_codes", "severity", "accepted_values", values=SEVERITIES),
    Rule("fault_codes", None, "row_count", low=1000, high=20000),
    Rule("fault_codes", "odometer_at_fault_km", "range", low=0),
    Rule("repair_logs", "repair_id", "not_null"),
    Rule("repair_logs", "repair_id", "unique"),
    Rule("repair_logs", "mttr_hours", "range", low=0.01, high=1000),
    Rule("repair_logs", "parts_cost_usd", "range", low=0),
    Rule("repair_logs", "root_cause", "accepted_values", values=ROOT_CAUSES),
    Rule("telemetry", "telemetry_id", "not_null"),
    Rule("telemetry", "battery_soh_pct", "range", low=0, high=100),
    Rule("telemetry", "battery_temp_c", "range", low=-20, high=80),
    Rule("telemetry", "avg_regen_efficiency_pct", "range", low=0, high=100),
]

RANGE_CHECKS = [
    Rule("telemetry", "battery_soh_pct", "range", low=0, high=100),
    Rule("telemetry", "battery_temp_c", "range", low=-20, high=80),
    Rule("telemetry", "avg_regen_efficiency_pct", "range", low=0, high=100),
    Rule("repair_logs", "mttr_hours", "range", low=0.01, high=1000),
    Rule("repair_logs", "parts_cost_usd", "range", low=0),
    Rule("fault_codes", "odometer_at_fault_km", "range", low=0),
]

ACCEPTED_VALUES_CHECKS = [
    Rule("fault_codes", "severity", "accepted_values", values=SEVERITIES),
    Rule("repair_logs", "root_cause", "accepted_values", values=ROOT_CAUSES),
]

KEY_COLUMNS = [
    ("vehicles", "vehicle_id"),
    ("vehicles", "vin"),
    ("fault_codes", "fault_id"),
    ("repair_logs", "repair_id"),
    ("telemetry", "telemetry_id"),
]


def model_test_rules() -> list[Rule]:
    """The 37 model tests over raw, staged, intermediate and mart tables."""
    rules: list[Rule] = []
    raw_ids = [("vehicles", "vehicle_id"), ("vehicles", "vin"), ("fault_codes", "fault_id"),
               ("repair_logs", "repair_id"), ("telemetry", "telemetry_id")]
    for t, c in raw_ids:
        rules += [Rule(f"raw_{t}", c, "unique"), Rule(f"raw_{t}", c, "not_null")]
    rules += [Rule(f"raw_{t}", "vehicle_id", "not_null") for t in ("fault_codes", "repair_logs", "telemetry")]
    rules += [
        Rule("raw_fault_codes", "severity", "not_null"),
        Rule("raw_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    ]
    stg_ids = [("stg_vehicles", "vehicle_id"), ("stg_vehicles", "vin"), ("stg_fault_codes", "fault_id"),
               ("stg_repair_logs", "repair_id"), ("stg_telemetry", "telemetry_id")]
    for t, c in stg_ids:
        rules += [Rule(t, c, "unique"), Rule(t, c, "not_null")]
    rules += [
        Rule("stg_fault_codes", "vehicle_id", "not_null"),
        Rule("stg_fault_codes", "is_resolved", "not_null"),
        Rule("stg_repair_logs", "mttr_hours", "not_null"),
        Rule("stg_telemetry", "battery_soh_pct", "not_null"),
        Rule("stg_fault_codes", "severity", "accepted_values", values=SEVERITIES),
    ]
    for t, c in (("int_vehicle_faults", "fault_id"), ("int_repair_enriched", "repair_id")):
        rules += [Rule(t, c, "unique"), Rule(t, c, "not_null")]
    rules += [
        Rule("mart_mttr", "component", "not_null"),
        Rule("mart_anomaly_alerts", "vehicle_id", "not_null"),
        Rule("mart_anomaly_alerts", "alert_level", "accepted_values", values=("critical", "warning")),
    ]
    return rules


def not_null_everywhere(tables: Mapping[str, DataFrame]) -> list[Rule]:
    """A not-null rule for every column of every table."""
    return [Rule(name, c, "not_null") for name, df in tables.items() for c in df.columns]


def check_unique(tables: Mapping[str, DataFrame], columns=KEY_COLUMNS) -> DataFrame:
    """Rows and values repeated in each key column."""
    parts = [
        repeated_values(tables[t], c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "evaluated", "failed_rows", "failed_values",
            (F.col("failed_values") == 0).alias("success"),
        )
        for t, c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_violations(tables: Mapping[str, DataFrame], columns=KEY_COLUMNS) -> DataFrame:
    """Key values that are NULL or held by two or more rows, with their row count."""
    parts = [
        tables[t].groupBy(F.col(c).alias("key_value")).agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("key_value").isNull() | (F.col("row_count") > 1))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "key_value", "row_count")
        for t, c in columns
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_check(df: DataFrame, table: str, min_rows: int = 1000, max_rows: int = 20000) -> DataFrame:
    """Whether a table's row count lies within inclusive bounds."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"),
        "row_count",
        F.lit(min_rows).cast("long").alias("min_rows"),
        F.lit(max_rows).cast("long").alias("max_rows"),
        F.col("row_count").between(min_rows, max_rows).alias("success"),
    )


def table_row_counts(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """All rows and distinct non-null keys per table."""
    parts = [
        df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("landed_rows"),
            F.count_distinct(keys[name]).alias("distinct_keys"),
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repairs_without_resolved_fault(repairs: DataFrame, faults: DataFrame) -> DataFrame:
    """Repairs whose fault is unknown ('missing_fault') or not resolved
    ('fault_not_resolved': false or NULL), one row per repair."""
    f = faults.select("fault_id", F.lit(True).alias("_known"), F.col("resolved").alias("_resolved"))
    joined = repairs.select("repair_id", "fault_id").join(f, "fault_id", "left")
    reason = F.when(F.col("_known").isNull(), "missing_fault").when(
        ~F.coalesce(F.col("_resolved"), F.lit(False)), "fault_not_resolved"
    )
    return joined.select("repair_id", "fault_id", reason.alias("reason")).where(F.col("reason").isNotNull())
