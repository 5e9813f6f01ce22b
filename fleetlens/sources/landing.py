"""Typing the raw lines of delivered landing files.

Landing files arrive as lines (``landing_records``: file, line number, text).
CSV lines are checked against a full-line pattern for the expected number of
fields (a field is either a complete double-quoted string with doubled
quotes inside, or text without commas that does not start with a quote), so
lines cut short or with an open quote are quarantined instead of being
mis-split. Valid lines are split with Spark's CSV parser into text fields and
then typed with declared rules. JSON lines are parsed into Spark's VARIANT
type, which keeps each value's JSON type, so numbers, booleans and strings
are told apart exactly. Everything is a built-in expression; no Python runs
per row.

Every typed field that was present and non-empty but could not be typed
becomes NULL and is counted in ``bad_fields``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column layouts of the delivered files, in file order: (name, kind).
FAULT_CSV = [
    ("fault_id", "string"),
    ("vehicle_id", "string"),
    ("fault_code", "string"),
    ("component", "string"),
    ("description", "string"),
    ("severity", "string"),
    ("occurred_at", "timestamp"),
    ("odometer_at_fault_km", "int"),
    ("resolved", "bool"),
]

TELEMETRY_CSV = [
    ("telemetry_id", "string"),
    ("vehicle_id", "string"),
    ("recorded_at", "timestamp"),
    ("battery_soh_pct", "decimal(5,2)"),
    ("battery_temp_c", "decimal(5,1)"),
    ("motor_temp_c", "decimal(5,1)"),
    ("odometer_km", "int"),
    ("charge_cycles", "int"),
    ("avg_regen_efficiency_pct", "decimal(5,1)"),
    ("ota_version", "string"),
    ("ota_update_pending", "bool"),
    ("hvac_hours", "decimal(8,1)"),
]

VEHICLE_CSV = [
    ("vehicle_id", "string"),
    ("vin", "string"),
    ("model", "string"),
    ("manufactured_date", "date"),
    ("battery_capacity_kwh", "int"),
    ("odometer_km", "int"),
    ("fleet_id", "string"),
]

REPAIR_JSON = [
    ("repair_id", "string"),
    ("fault_id", "string"),
    ("vehicle_id", "string"),
    ("component", "string"),
    ("severity", "string"),
    ("repair_start", "timestamp"),
    ("repair_end", "timestamp"),
    ("mttr_hours", "decimal(8,2)"),
    ("technician_id", "string"),
    ("service_center", "string"),
    ("parts_replaced", "bool"),
    ("parts_cost_usd", "decimal(10,2)"),
    ("labor_hours", "decimal(6,2)"),
    ("labor_cost_usd", "decimal(10,2)"),
    ("root_cause", "string"),
    ("warranty_claim", "bool"),
]

# Landing sources, their format, layout and id column.
SOURCES = {
    "fault_codes": ("csv", FAULT_CSV, "fault_id"),
    "vehicle_telemetry": ("csv", TELEMETRY_CSV, "telemetry_id"),
    "vehicles": ("csv", VEHICLE_CSV, "vehicle_id"),
    "repair_logs": ("json", REPAIR_JSON, "repair_id"),
}

_TS_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_DEC_TEXT = r"^-?\d+(\.\d+)?$"
_INT_TEXT = r"^-?\d+$"
# possessive, so that the length of a quoted field does not deepen the match
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?:[^",][^,]*)?)'


def csv_line_ok(body: Column, fields: int) -> Column:
    """True when the line is exactly ``fields`` well-formed CSV fields."""
    pattern = "^" + _CSV_FIELD + ("," + _CSV_FIELD) * (fields - 1) + "$"
    return F.coalesce(body.rlike(pattern), F.lit(False))


def _type_text(raw: Column, kind: str) -> Column:
    """Type one text field; anything that does not fit the kind becomes NULL."""
    if kind == "string":
        return raw
    if kind == "timestamp":
        ok = raw.rlike(_TS_TEXT)
        return F.when(
            ok, F.try_to_timestamp(F.regexp_replace(raw, "T", " "), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]"))
        )
    if kind == "date":
        return F.when(raw.rlike(_DATE_TEXT), F.try_to_date(raw, "yyyy-MM-dd"))
    if kind == "int":
        return F.when(raw.rlike(_INT_TEXT), raw.try_cast(T.IntegerType()))
    if kind == "bool":
        low = F.lower(raw)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if kind.startswith("decimal"):
        return F.when(raw.rlike(_DEC_TEXT), raw.try_cast(kind))
    raise ValueError(kind)


def _bad_count(pairs: Sequence[tuple[Column, Column]]) -> Column:
    flags = [
        F.when(raw.isNotNull() & (raw != "") & typed.isNull(), 1).otherwise(0) for raw, typed in pairs
    ]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total.cast("int")


def data_lines(records: DataFrame, source: str) -> DataFrame:
    """Lines of one source without CSV header lines."""
    fmt = SOURCES[source][0]
    lines = records.where(F.col("source") == source)
    return lines.where(F.col("line_no") != 1) if fmt == "csv" else lines


def parse_csv_lines(lines: DataFrame, layout) -> DataFrame:
    """Typed rows of CSV lines plus ``_ok`` (well-formed) and ``bad_fields``."""
    names = [n for n, _ in layout]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    parsed = lines.withColumn("_ok", csv_line_ok(F.col("body"), len(layout))).withColumn(
        "_f", F.when(F.col("_ok"), F.from_csv("body", text_schema, {"escape": '"', "mode": "PERMISSIVE"}))
    )
    raw = {n: F.col("_f")[n] for n in names}
    typed = {n: _type_text(raw[n], kind) for n, kind in layout}
    return parsed.select(
        "record_id",
        "file_name",
        "line_no",
        "landed_at",
        "body",
        "_ok",
        *[typed[n].alias(n) for n in names],
        _bad_count([(raw[n], typed[n]) for n, kind in layout if kind != "string"]).alias("bad_fields"),
    )


def _json_field(v: Column, name: str, kind: str) -> tuple[Column, Column]:
    """(present flag, typed value) of one JSON field."""
    item = F.try_variant_get(v, f"$.{name}", "variant")
    jtype = F.schema_of_variant(item)
    present = item.isNotNull() & (jtype != "VOID")
    if kind == "string":
        value = F.when(jtype == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
    elif kind == "timestamp":
        text = F.when(jtype == "STRING", F.try_variant_get(v, f"$.{name}", "string"))
        value = _type_text(text, "timestamp")
    elif kind == "bool":
        value = F.when(jtype == "BOOLEAN", F.try_variant_get(v, f"$.{name}", "boolean"))
    elif kind.startswith("decimal"):
        numeric = jtype.startswith("DECIMAL") | jtype.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT")
        value = F.when(numeric, F.try_variant_get(v, f"$.{name}", kind))
    else:
        raise ValueError(kind)
    return present, value


def parse_json_lines(lines: DataFrame, layout) -> DataFrame:
    """Typed rows of JSON lines plus ``_ok`` (a complete JSON object) and ``bad_fields``."""
    v = F.try_parse_json("body")
    # the parser stops after the first value; only a lone value fits both into a list and into a field
    alone = (
        F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), "body", F.lit("}"))).isNotNull()
    )
    parsed = lines.withColumn("_v", v).withColumn(
        "_ok", F.coalesce(F.schema_of_variant(F.col("_v")).startswith("OBJECT") & alone, F.lit(False))
    )
    fields = {n: _json_field(F.col("_v"), n, kind) for n, kind in layout}
    bad = [F.when(p & val.isNull(), 1).otherwise(0) for p, val in fields.values()]
    total = bad[0]
    for b in bad[1:]:
        total = total + b
    return parsed.select(
        "record_id",
        "file_name",
        "line_no",
        "landed_at",
        "body",
        "_ok",
        *[fields[n][1].alias(n) for n, _ in layout],
        total.cast("int").alias("bad_fields"),
    )


def parse_source(records: DataFrame, source: str) -> DataFrame:
    """All data lines of one source, typed, with ``_ok`` and ``bad_fields``."""
    fmt, layout, _ = SOURCES[source]
    lines = data_lines(records, source)
    return parse_csv_lines(lines, layout) if fmt == "csv" else parse_json_lines(lines, layout)


def typed_rows(parsed: DataFrame, source: str) -> DataFrame:
    """The well-formed lines of a parsed source, without the working columns."""
    _, layout, _ = SOURCES[source]
    return parsed.where("_ok").select("record_id", "file_name", "line_no", *[n for n, _ in layout], "bad_fields")


def corrupt_lines(parsed: DataFrame, source: str) -> DataFrame:
    """Lines set aside as corrupt, with file name and line number."""
    return parsed.where(~F.col("_ok")).select(
        "record_id", "file_name", "line_no", F.lit(source).alias("source"), "body", "landed_at",
        F.lit("corrupt line").alias("reason"),
    )


def first_deliveries(records: DataFrame) -> DataFrame:
    """Lines of each file's earliest delivery; a re-delivered file is read once."""
    firsts = records.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    return records.join(firsts, ["file_name", "landed_at"], "left_semi")


def landing_summary(records: DataFrame) -> DataFrame:
    """Per source: files, data lines, corrupt lines and distinct loaded ids.

    One pass over the lines: the well-formedness test and the id are chosen
    per row by its source, then a single aggregate groups by source.
    """
    src = F.col("source")
    body = F.col("body")
    json_ok = F.coalesce(F.schema_of_variant(F.try_parse_json(body)).startswith("OBJECT"), F.lit(False))
    ok = (
        F.when(src == "fault_codes", csv_line_ok(body, len(FAULT_CSV)))
        .when(src == "vehicle_telemetry", csv_line_ok(body, len(TELEMETRY_CSV)))
        .when(src == "vehicles", csv_line_ok(body, len(VEHICLE_CSV)))
        .otherwise(json_ok)
    )
    first_csv_field = F.from_csv(body, "id string", {"escape": '"'})["id"]
    json_id = F.when(
        F.schema_of_variant(F.try_variant_get(F.try_parse_json(body), "$.repair_id", "variant")) == "STRING",
        F.try_variant_get(F.try_parse_json(body), "$.repair_id", "string"),
    )
    is_header = (src != "repair_logs") & (F.col("line_no") == 1)
    lines = records.where(~is_header).select(
        "source",
        "file_name",
        ok.alias("_ok"),
        F.when(ok, F.when(src == "repair_logs", json_id).otherwise(first_csv_field)).alias("_id"),
    )
    files = records.groupBy("source").agg(F.count_distinct("file_name").alias("files"))
    counts = lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(~F.col("_ok")).alias("corrupt_lines"),
        F.count_distinct("_id").alias("loaded"),
    )
    return files.join(counts, "source", "left").select(
        "source",
        "files",
        F.coalesce("data_lines", F.lit(0).cast("bigint")).alias("data_lines"),
        F.coalesce("corrupt_lines", F.lit(0).cast("bigint")).alias("corrupt_lines"),
        F.coalesce("loaded", F.lit(0).cast("bigint")).alias("loaded"),
    )
