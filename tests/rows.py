"""Builds small landed tables from partial rows; missing columns are NULL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetlens import schemas

LANDED = dt.datetime(2024, 6, 1, 6, 0)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def table(spark, name: str, rows: list[dict]):
    schema = schemas.TABLE_SCHEMAS[name]
    full = []
    for r in rows:
        values = []
        for f in schema.fields:
            v = r.get(f.name)
            if f.name == "landed_at" and v is None:
                v = LANDED
            if v is not None and f.dataType.typeName() == "decimal" and not isinstance(v, Decimal):
                v = Decimal(str(v))
            values.append(v)
        full.append(tuple(values))
    return spark.createDataFrame(full, schema)


def fault(fault_id, vehicle_id="V1", component="battery_pack", severity="high", occurred_at="2024-01-15 10:00:00",
          resolved=True, **extra):
    row = dict(fault_id=fault_id, vehicle_id=vehicle_id, component=component, severity=severity,
               occurred_at=ts(occurred_at) if isinstance(occurred_at, str) else occurred_at, resolved=resolved)
    row.update(extra)
    return row


def repair(repair_id, mttr_hours=10, component="battery_pack", severity="high", repair_start="2024-01-15 12:00:00",
           hours_later=1, **extra):
    start = ts(repair_start) if isinstance(repair_start, str) else repair_start
    row = dict(repair_id=repair_id, fault_id=extra.pop("fault_id", "F" + repair_id), vehicle_id="V1",
               component=component, severity=severity, repair_start=start,
               repair_end=start + dt.timedelta(hours=hours_later) if start else None,
               mttr_hours=mttr_hours, parts_cost_usd=0, labor_cost_usd=0, warranty_claim=False)
    row.update(extra)
    return row
