"""The landing parsers against a line-by-line Python parser over every landed line."""

import csv
import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from fleetlens.plans import load_jobs
from fleetlens.sources.landing import FAULT_CSV, REPAIR_JSON, TELEMETRY_CSV

TS = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")
DEC = re.compile(r"-?\d+(\.\d+)?")
INT = re.compile(r"-?\d+")


def _timestamp(text):
    if text is None or not TS.fullmatch(text):
        return None
    try:
        return dt.datetime.fromisoformat(text.replace("T", " "))
    except ValueError:
        return None


def _decimal(text, kind):
    precision, scale = (int(v) for v in kind[len("decimal("):-1].split(","))
    try:
        value = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return None
    return value if len(value.as_tuple().digits) <= precision or value == 0 else None


def _type_text(text, kind):
    if text is None:
        return None
    if kind == "string":
        return text
    if kind == "timestamp":
        return _timestamp(text)
    if kind == "int":
        return int(text) if INT.fullmatch(text) and -(2**31) <= int(text) < 2**31 else None
    if kind == "bool":
        return {"true": True, "false": False}.get(text.lower())
    return _decimal(text, kind) if DEC.fullmatch(text) else None


def parse_csv_line(body, layout):
    try:
        fields = next(csv.reader([body], strict=True))
    except csv.Error:
        return None
    if len(fields) != len(layout) or body.count('"') % 2:
        return None
    row, bad = {}, 0
    for (name, kind), text in zip(layout, fields):
        text = text if text != "" else None
        value = _type_text(text, kind)
        bad += int(text is not None and kind != "string" and value is None)
        row[name] = value
    row["bad_fields"] = bad
    return row


def parse_json_line(body, layout):
    try:
        obj = json.loads(body, parse_float=Decimal, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    row, bad = {}, 0
    for name, kind in layout:
        raw = obj.get(name)
        if kind in ("string", "timestamp"):
            value = raw if isinstance(raw, str) else None
            value = _timestamp(value) if kind == "timestamp" else value
        elif kind == "bool":
            value = raw if isinstance(raw, bool) else None
        else:
            number = isinstance(raw, (int, Decimal)) and not isinstance(raw, bool)
            value = _decimal(str(raw), kind) if number else None
        bad += int(raw is not None and value is None)
        row[name] = value
    row["bad_fields"] = bad
    return row


def _expected(folder, source, layout, parse, skip_header):
    lines = pd.read_parquet(f"{folder}/landing_records.parquet")
    lines = lines[lines["source"] == source]
    if skip_header:
        lines = lines[lines["line_no"] != 1]
    out = []
    for rec in lines.itertuples():
        row = parse(rec.body, layout)
        if row is not None:
            out.append((rec.record_id, *[row[n] for n, _ in layout], row["bad_fields"]))
    return sorted(out, key=lambda r: r[0])


def _got(df, layout):
    rows = df.select("record_id", *[n for n, _ in layout], "bad_fields").collect()
    return sorted((tuple(r) for r in rows), key=lambda r: r[0])


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_fault_csv_matches_python_parser(spark, folder):
    want = _expected(folder, "fault_codes", FAULT_CSV, parse_csv_line, True)
    assert _got(load_jobs.read_csv_source(spark, folder), FAULT_CSV) == want


def test_telemetry_csv_matches_python_parser(spark, folder):
    want = _expected(folder, "vehicle_telemetry", TELEMETRY_CSV, parse_csv_line, True)
    assert _got(load_jobs.coerce_types(spark, folder), TELEMETRY_CSV) == want


def test_repair_json_matches_python_parser(spark, folder):
    want = _expected(folder, "repair_logs", REPAIR_JSON, parse_json_line, False)
    assert _got(load_jobs.read_json_source(spark, folder), REPAIR_JSON) == want


VEHICLE_LAYOUT = [("vehicle_id", "string"), ("vin", "string"), ("model", "string"), ("manufactured_date", "string"),
                  ("battery_capacity_kwh", "string"), ("odometer_km", "string"), ("fleet_id", "string")]


def test_landing_summary_matches_python_parser(spark, folder):
    lines = pd.read_parquet(f"{folder}/landing_records.parquet")
    first = lines.groupby("file_name")["landed_at"].transform("min")
    lines = lines[lines["landed_at"] == first]
    layouts = {"fault_codes": (FAULT_CSV, parse_csv_line, "fault_id"),
               "vehicle_telemetry": (TELEMETRY_CSV, parse_csv_line, "telemetry_id"),
               "vehicles": (VEHICLE_LAYOUT, parse_csv_line, "vehicle_id"),
               "repair_logs": (REPAIR_JSON, parse_json_line, "repair_id")}
    want = []
    for source, (layout, parse, key) in layouts.items():
        part = lines[lines["source"] == source]
        files = part["file_name"].nunique()
        if source != "repair_logs":
            part = part[part["line_no"] != 1]
        parsed = [parse(body, layout) for body in part["body"]]
        ids = {row[key] for row in parsed if row is not None and row[key] is not None}
        want.append((source, files, len(part), sum(row is None for row in parsed), len(ids)))
    got = [tuple(r) for r in load_jobs.landing_file_load(spark, folder).collect()]
    assert sorted(got) == sorted(w for w in want if w[1] > 0)
