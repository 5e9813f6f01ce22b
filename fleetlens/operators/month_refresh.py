"""Monthly marts that follow new deliveries month by month.

The store holds the current version of every fault, repair and reading, laid out by
month of the event, and a thin index that tells in which months an id has been. A
delivery touches the months of its rows and those where earlier versions of them
stand. Only these months are read, merged and written again, and only the marts' rows
that depend on them are computed anew.

A fault's month also depends on its repairs, which may lie in other months; the index
of repairs names the fault of each, so those months are found without a search.

The mark of what has been loaded is written last. A run that dies half-way is repeated
by the next one, with the same result.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens import schemas
from fleetlens.functions.exprs import latest_per_key, month_start
from fleetlens.functions.runs import latest_time, ts_value
from fleetlens.operators import marts
from fleetlens.sources.months import MonthlyTable, Months
from fleetlens.sources.store import TableStore

log = logging.getLogger(__name__)

MARK = T.StructType([T.StructField("loaded_until", T.TimestampType())])
REPORT = "mart_name string, period_month date, rows_before bigint, rows_after bigint, rows_changed bigint"


@dataclass(frozen=True)
class Source:
    """What the marts need of one landed table."""

    name: str
    key: str
    time: str
    columns: tuple[str, ...]
    parent: str | None = None  # id of the row that this one belongs to

    @property
    def schema(self) -> T.StructType:
        wanted = {self.key, self.time, "landed_at", *self.columns}
        return T.StructType([f for f in schemas.TABLE_SCHEMAS[self.name].fields if f.name in wanted])


FAULTS = Source("fault_codes", "fault_id", "occurred_at", ("vehicle_id", "component", "severity", "resolved"))
REPAIRS = Source(
    "repair_logs", "repair_id", "repair_start",
    ("fault_id", "component", "severity", "mttr_hours", "parts_cost_usd", "labor_cost_usd"), parent="fault_id",
)
TELEMETRY = Source(
    "telemetry", "telemetry_id", "recorded_at", ("vehicle_id", "battery_soh_pct", "battery_temp_c", "motor_temp_c")
)

#: The marts, and what identifies a row besides its month.
MART_KEYS = {
    "mart_mttr_by_component": ("component", "severity"),
    "mart_failure_rates": ("vehicle_id", "component"),
    "mart_vehicle_health": ("vehicle_id",),
}


def _distinct_months(*tables: DataFrame) -> set[dt.date | None]:
    """The months in the tables' first columns; as few as the calendar has."""
    found = [table.distinct() for table in tables]
    return {row[0] for table in found for row in table.collect()}


class StoredEvents:
    """The current version of each event of one source, by month."""

    def __init__(self, store: TableStore, source: Source):
        self.source, self.store = source, store
        self.table = MonthlyTable(store, f"current_{source.name}", source.schema)
        self.index_schema = T.StructType(
            [T.StructField("id", T.StringType()), T.StructField("month", T.DateType()), T.StructField("parent", T.StringType())]
        )

    @property
    def index(self) -> DataFrame:
        """Each id with all months it has been in, and all rows it has belonged to."""
        return self.store.read(f"{self.source.name}_index", self.index_schema)

    def months_of(self, ids: DataFrame, column: str = "id") -> set[dt.date | None]:
        """The months of the events whose id, or whose parent, is in the first column of ``ids``."""
        wanted = ids.select(F.col(ids.columns[0]).alias(column))
        return _distinct_months(self.index.join(wanted, column, "left_semi").select("month"))

    def merge(self, delivered: DataFrame) -> set[dt.date | None]:
        """Take in delivered rows, the latest landed of each id; returns the months touched."""
        source, month = self.source, month_start(self.source.time)
        rows = delivered.select(*source.schema.names)
        entries = rows.select(
            F.col(source.key).alias("id"), month.alias("month"),
            (F.col(source.parent) if source.parent else F.lit(None).cast("string")).alias("parent"),
        ).distinct()
        touched = _distinct_months(entries.select("month"))
        if not touched:
            return touched
        touched |= self.months_of(entries.select("id"))
        # indexed first: an entry too many costs some reading, one too few would leave an old version behind
        self.store.append(f"{source.name}_index", entries)
        current = latest_per_key(self.table.read(touched).unionByName(rows), source.key)
        self.table.replace(current.withColumn("_month", month), "_month", touched)
        return touched


def _changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Months whose rows differ, with the number of rows and of changed keys."""
    keys = [*MART_KEYS[name], "period_month"]
    values = F.struct(*(c for c in before.columns if c not in keys))
    old, new = before.select(*keys, values.alias("old")), after.select(*keys, values.alias("new"))
    # a key has one row on each side at most
    both = old.unionByName(new, allowMissingColumns=True)
    per_key = both.groupBy(*keys).agg(*(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new")))
    return (
        per_key.groupBy("period_month")
        .agg(
            F.count("old").alias("rows_before"),
            F.count("new").alias("rows_after"),
            F.count_if(~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
        )
        .where("rows_changed > 0")
        .select(F.lit(name).alias("mart_name"), "period_month", "rows_before", "rows_after", "rows_changed")
    )


def _rewrite(store: TableStore, name: str, rows: DataFrame, months: Months, run_ts: dt.datetime) -> DataFrame:
    """Replace the months of a stored mart, stamped; returns what changed in them."""
    stored = MonthlyTable(store, name, T.StructType([*rows.schema.fields, T.StructField("updated_at", T.TimestampType())]))
    before = stored.read(months).drop("updated_at")
    stored.replace(rows.withColumn("updated_at", ts_value(run_ts)), "period_month", months)
    log.info("%s: %d months written", name, len(months))
    return _changes(name, before, stored.read(months).drop("updated_at"))


def read_mart(store: TableStore, name: str) -> DataFrame:
    """One of the marts as it stands, each month with the time it was last written."""
    return MonthlyTable(store, name).read()


def refresh_marts(
    store: TableStore, faults: DataFrame, repairs: DataFrame, telemetry: DataFrame, until: dt.datetime | None = None
) -> DataFrame:
    """Load what landed since the last run and bring the three marts up to date.

    With ``until``, only rows landed before it. The first run builds everything. Returns
    one row per mart and month whose rows changed; a run without new rows writes nothing.
    """
    landed = {FAULTS: faults, REPAIRS: repairs, TELEMETRY: telemetry}
    since = latest_time(store.read("monthly_marts_mark", MARK), "loaded_until")
    if since:
        landed = {source: table.where(F.col("landed_at") >= ts_value(since)) for source, table in landed.items()}
    if until:
        landed = {source: table.where(F.col("landed_at") < ts_value(until)) for source, table in landed.items()}
    last = max(filter(None, (latest_time(table, "landed_at") for table in landed.values())), default=None)
    if last is None:
        return store.spark.createDataFrame([], REPORT)

    events = {source: StoredEvents(store, source) for source in landed}
    touched = {source: events[source].merge(table) for source, table in landed.items()}
    stored = {source: events[source].table for source in landed}

    # a month of the vehicle mart also depends on repairs of its faults, whenever they took place
    repaired = events[REPAIRS].index.join(landed[REPAIRS].select(F.col("repair_id").alias("id")), "id", "left_semi")
    vehicle_months = touched[TELEMETRY] | touched[FAULTS] | events[FAULTS].months_of(repaired.select("parent"))
    month_faults = stored[FAULTS].read(vehicle_months)
    repair_months = events[REPAIRS].months_of(month_faults.select("fault_id"), "parent")

    health = marts.raw_mart_vehicle_health(stored[TELEMETRY].read(vehicle_months), month_faults, stored[REPAIRS].read(repair_months))
    rebuilt = {
        "mart_mttr_by_component": (marts.raw_mart_mttr_by_component(stored[REPAIRS].read(touched[REPAIRS])), touched[REPAIRS]),
        "mart_failure_rates": (marts.raw_mart_failure_rates(stored[FAULTS].read(touched[FAULTS])), touched[FAULTS]),
        "mart_vehicle_health": (health, vehicle_months),
    }
    report = store.spark.createDataFrame([], REPORT)
    for name, (rows, months) in rebuilt.items():
        if months:
            report = report.unionAll(_rewrite(store, name, rows, months, last))
    mark = until or last + dt.timedelta(microseconds=1)
    store.append("monthly_marts_mark", store.spark.createDataFrame([(mark,)], MARK))
    return report
