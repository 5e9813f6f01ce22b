"""Monthly fault counts kept right while newer versions of faults arrive.

A fault id can land again with new content. Each micro-batch is joined with the
versions counted so far, and a change log gets one row per fault that is new or newer:
its version now and the one that it replaces. Current counts are those of the last
snapshot, plus what the log has added and taken away since.

Every ``SNAPSHOT_EVERY`` micro-batches the log is folded into new snapshots of versions
and counts, and then starts again. Each snapshot names the last micro-batch in it, so
a reader that has the log from before and the snapshot from after, or a job that stops
in between, counts nothing twice. A repeated micro-batch finds its changes logged.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.functions.exprs import in_set, latest_per_key, month_start
from fleetlens.schemas import SEVERITIES
from fleetlens.sources.store import TableStore

log = logging.getLogger(__name__)

SNAPSHOT_EVERY = 24
KEYS = ["vehicle_id", "component", "period_month"]
MEASURES = ["fault_count", "critical_count", "resolved_count", "unresolved_count"]

_KEY_FIELDS = [T.StructField(k, T.DateType() if k == "period_month" else T.StringType()) for k in KEYS]
_VERSION = T.StructType([*_KEY_FIELDS, T.StructField("critical", T.BooleanType()), T.StructField("resolved", T.BooleanType())])
VERSIONS = T.StructType(
    [T.StructField("epoch", T.LongType()), T.StructField("fault_id", T.StringType()), T.StructField("landed_at", T.TimestampType()), T.StructField("now", _VERSION)]
)
#: One row per new or newer fault: its version now, and the one before; versions that don't count are NULL.
CHANGES = T.StructType([*VERSIONS.fields, T.StructField("before", _VERSION)])
COUNTS = T.StructType([T.StructField("epoch", T.LongType()), *_KEY_FIELDS, *(T.StructField(m, T.LongType()) for m in MEASURES)])


def _last_epoch(snapshot: DataFrame) -> int:
    last = snapshot.agg(F.max("epoch")).first()[0]
    return -1 if last is None else last


def _tally(version: str, sign: int) -> Column:
    """A version's share in the counts of its vehicle, component and month."""
    counted = {
        "fault_count": F.lit(True),
        "critical_count": F.col(f"{version}.critical"),
        "resolved_count": F.col(f"{version}.resolved"),
        "unresolved_count": ~F.col(f"{version}.resolved"),
    }
    shares = [F.when(is_counted, sign).otherwise(0).cast("bigint").alias(name) for name, is_counted in counted.items()]
    return F.when(F.col(version).isNotNull(), F.struct(*(F.col(f"{version}.{k}").alias(k) for k in KEYS), *shares))


@dataclass(frozen=True)
class FaultCounts:
    """Counts of one stream, in the tables of a store whose names begin with ``name``.

    With ``staged_only`` a version counts only with a vehicle and an exactly valid
    severity; otherwise every version counts.
    """

    store: TableStore
    name: str
    staged_only: bool = False
    snapshot_every: int = SNAPSHOT_EVERY

    def changes(self, epoch: int | None = None) -> DataFrame:
        """The change log since the last snapshot, or one micro-batch's part of it."""
        logged = self.store.read(f"{self.name}_changes", CHANGES)
        return logged if epoch is None else logged.where(F.col("epoch") == epoch)

    def _landed(self, faults: DataFrame) -> DataFrame:
        counted = F.col("vehicle_id").isNotNull() & in_set("severity", SEVERITIES) if self.staged_only else F.lit(True)
        critical = F.coalesce(F.col("severity") == "critical", F.lit(False)).alias("critical")
        version = F.struct("vehicle_id", "component", month_start("occurred_at").alias("period_month"), critical, "resolved")
        return latest_per_key(faults.select("fault_id", "landed_at", F.when(counted, version).alias("now")), "fault_id")

    def _versions(self) -> tuple[DataFrame, int]:
        """The counted version of every fault, and the last micro-batch in the snapshot."""
        changes = self.changes()  # before the snapshot, which may take its rows in meanwhile
        snapshot = self.store.read(f"{self.name}_versions", VERSIONS)
        last, columns = _last_epoch(snapshot), ["fault_id", "landed_at", "now"]
        later = changes.where(F.col("epoch") > last).select(*columns)
        return latest_per_key(snapshot.select(*columns).unionByName(later), "fault_id"), last

    def add(self, faults: DataFrame, epoch: int) -> None:
        """Take in one micro-batch of landed faults."""
        if self.changes(epoch).limit(1).count():
            log.info("%s: micro-batch %d is already counted", self.name, epoch)
            return
        known, last = self._versions()
        if epoch - last > self.snapshot_every:
            self._take_snapshot(known, epoch)
            known, _ = self._versions()
        known = known.select(F.col("fault_id").alias("_id"), F.col("landed_at").alias("_landed_at"), F.col("now").alias("before"), F.lit(True).alias("_known"))
        newer = F.col("_known").isNull() | (F.col("landed_at") > F.col("_landed_at"))
        changed = self._landed(faults).join(known, F.col("fault_id").eqNullSafe(F.col("_id")), "left").where(newer)
        self.store.append(f"{self.name}_changes", changed.select(F.lit(epoch).cast("bigint").alias("epoch"), *CHANGES.names[1:]))

    def _take_snapshot(self, versions: DataFrame, epoch: int) -> None:
        """Fold all micro-batches before ``epoch`` into the snapshots, then empty the log."""
        until = F.lit(epoch - 1).cast("bigint").alias("epoch")
        counts = self.monthly().select(until, *KEYS, *MEASURES)
        self.store.write_version(f"{self.name}_versions", versions.select(until, *VERSIONS.names[1:]))
        self.store.write_version(f"{self.name}_counts", counts)
        self.store.write_version(f"{self.name}_changes", self.changes().where(F.col("epoch") >= epoch), keep_when_empty=False)

    def monthly(self) -> DataFrame:
        """Current counts per vehicle, component and month."""
        changes = self.changes()
        snapshot = self.store.read(f"{self.name}_counts", COUNTS)
        since = changes.where(F.col("epoch") > _last_epoch(snapshot))
        tallies = since.select(F.explode(F.array(_tally("now", 1), _tally("before", -1))).alias("tally")).where("tally IS NOT NULL")
        both = snapshot.drop("epoch").unionByName(tallies.select("tally.*"))
        return both.groupBy(*KEYS).agg(*(F.sum(m).alias(m) for m in MEASURES)).where("fault_count > 0")

    def touched(self, epoch: int) -> DataFrame:
        """Vehicles and components whose counts a micro-batch may have changed."""
        both = self.changes(epoch).select(F.explode(F.array("now", "before")).alias("version")).where("version IS NOT NULL")
        return both.select("version.vehicle_id", "version.component").distinct()
