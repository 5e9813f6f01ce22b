"""Declared schemas of the landed fleet tables and their value domains.

Schemas are declared, never inferred: a landed file that drifts from them
fails loudly at read time instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Accepted fault severities, compared exactly (case and blanks matter).
SEVERITIES = ("critical", "high", "medium", "low")

# Accepted repair root causes, compared exactly.
ROOT_CAUSES = (
    "manufacturing_defect",
    "wear_and_tear",
    "software_bug",
    "user_error",
    "environmental",
    "unknown",
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VEHICLES = _struct(
    ("vehicle_id", T.StringType()),
    ("vin", T.StringType()),
    ("model", T.StringType()),
    ("manufactured_date", T.DateType()),
    ("battery_capacity_kwh", T.IntegerType()),
    ("odometer_km", T.IntegerType()),
    ("fleet_id", T.StringType()),
    ("landed_at", T.TimestampType()),
)

FAULT_CODES = _struct(
    ("fault_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("fault_code", T.StringType()),
    ("component", T.StringType()),
    ("description", T.StringType()),
    ("severity", T.StringType()),
    ("occurred_at", T.TimestampType()),
    ("odometer_at_fault_km", T.IntegerType()),
    ("resolved", T.BooleanType()),
    ("landed_at", T.TimestampType()),
)

REPAIR_LOGS = _struct(
    ("repair_id", T.StringType()),
    ("fault_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("component", T.StringType()),
    ("severity", T.StringType()),
    ("repair_start", T.TimestampType()),
    ("repair_end", T.TimestampType()),
    ("mttr_hours", T.DecimalType(8, 2)),
    ("technician_id", T.StringType()),
    ("service_center", T.StringType()),
    ("parts_replaced", T.BooleanType()),
    ("parts_cost_usd", T.DecimalType(10, 2)),
    ("labor_hours", T.DecimalType(6, 2)),
    ("labor_cost_usd", T.DecimalType(10, 2)),
    ("root_cause", T.StringType()),
    ("warranty_claim", T.BooleanType()),
    ("landed_at", T.TimestampType()),
)

TELEMETRY = _struct(
    ("telemetry_id", T.StringType()),
    ("vehicle_id", T.StringType()),
    ("recorded_at", T.TimestampType()),
    ("battery_soh_pct", T.DecimalType(5, 2)),
    ("battery_temp_c", T.DecimalType(5, 1)),
    ("motor_temp_c", T.DecimalType(5, 1)),
    ("odometer_km", T.IntegerType()),
    ("charge_cycles", T.IntegerType()),
    ("avg_regen_efficiency_pct", T.DecimalType(5, 1)),
    ("ota_version", T.StringType()),
    ("ota_update_pending", T.BooleanType()),
    ("hvac_hours", T.DecimalType(8, 1)),
    ("landed_at", T.TimestampType()),
)

CHARGING_SESSIONS = _struct(
    ("session_id", T.LongType()),
    ("vehicle_id", T.StringType()),
    ("charger_type", T.StringType()),
    ("site_id", T.StringType()),
    ("started_at", T.TimestampType()),
    ("ended_at", T.TimestampType()),
    ("start_soc_pct", T.IntegerType()),
    ("end_soc_pct", T.IntegerType()),
    ("energy_kwh", T.DecimalType(7, 2)),
    ("peak_power_kw", T.DecimalType(6, 1)),
    ("landed_at", T.TimestampType()),
)

LANDING_RECORDS = _struct(
    ("record_id", T.LongType()),
    ("file_name", T.StringType()),
    ("line_no", T.IntegerType()),
    ("source", T.StringType()),
    ("body", T.StringType()),
    ("landed_at", T.TimestampType()),
)

LOAD_WATERMARKS = _struct(
    ("table_name", T.StringType()),
    ("last_loaded_at", T.TimestampType()),
    ("rows_loaded", T.IntegerType()),
    ("updated_at", T.TimestampType()),
)

TABLE_SCHEMAS = {
    "vehicles": VEHICLES,
    "fault_codes": FAULT_CODES,
    "repair_logs": REPAIR_LOGS,
    "telemetry": TELEMETRY,
    "charging_sessions": CHARGING_SESSIONS,
    "landing_records": LANDING_RECORDS,
    "load_watermarks": LOAD_WATERMARKS,
}

# Key column of each landed table: the id a raw table holds once.
TABLE_KEYS = {
    "vehicles": "vehicle_id",
    "fault_codes": "fault_id",
    "repair_logs": "repair_id",
    "telemetry": "telemetry_id",
    "landing_records": "record_id",
    "load_watermarks": "table_name",
}

# Event-time column that the incremental loads compare with the stored mark.
EVENT_TIME = {
    "fault_codes": "occurred_at",
    "repair_logs": "repair_start",
    "telemetry": "recorded_at",
}


def without(schema: T.StructType, *names: str) -> T.StructType:
    """The schema with some columns removed."""
    return T.StructType([f for f in schema.fields if f.name not in names])
