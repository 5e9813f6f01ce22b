"""Sequences of fault codes that announce critical faults.

A fault's history is what struck the same vehicle in the days before it. A sequence
of two or three codes is in the history if faults with these codes follow each other
there. Histories are never built: a vehicle's faults are read once in order of time,
keeping for each code the latest way in which every sequence ending in it came about.
A sequence is in the histories of all faults between its last and its first fault's
reach, so these are counted by two look-ups in running totals.

A vehicle may hold a large share of all faults. Its timeline is cut into periods as
long as a history, each read together with the one before; memory holds one Arrow
batch and the sequences that are still in reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY_MICROS = 24 * 3_600_000_000
#: Bits that number a code within a sequence of three; 0 stands for no code.
CODE_BITS = 21
COUNTS = "code_1 string, code_2 string, code_3 string, faults_after bigint, critical_after bigint"
#: Sequences counted in a task before their counts are handed on.
HELD = 500_000
_NONE = np.zeros(0, np.int64)


class _Timeline:
    """The sequences in reach on one vehicle's timeline, by the code that they end in."""

    def __init__(self, reach: int):
        self.reach = reach
        self.latest: dict[int, int] = {}
        #: Sequences that end in the latest fault of a code, and when each began: pairs, then threes.
        self.ending: dict[int, tuple[np.ndarray, np.ndarray, int]] = {}
        self.since: dict[int, int] = {}

    def strike(self, at: int, codes: list[int]) -> dict[int, tuple[np.ndarray, np.ndarray, int]]:
        """The sequences that faults with ``codes`` end, given all faults before ``at``."""
        oldest = at - self.reach
        for code in [c for c, last in self.latest.items() if last < oldest]:
            del self.latest[code]
        if not self.latest:
            return {code: (_NONE, _NONE, 0) for code in codes}
        before, began = [np.array(list(self.latest), np.int64)], [np.array(list(self.latest.values()), np.int64)]
        for code in self.latest:
            keys, starts, pairs = self.ending[code]
            near = starts[:pairs] >= oldest
            before.append(keys[:pairs][near])
            began.append(starts[:pairs][near])
        prefixes, starts = np.concatenate(before), np.concatenate(began)
        return {code: ((prefixes << CODE_BITS) | code, starts, len(before[0])) for code in codes}


def _count(reach: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial counts of sequences from moments sorted by vehicle, period and time."""
    numbers: dict[str, int] = {}
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    line, place = _Timeline(reach), None

    def summed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, faults, critical = (np.concatenate(part) for part in zip(*found))
        unique, group = np.unique(keys, return_inverse=True)
        totals = np.zeros((2, len(unique)), np.int64)
        np.add.at(totals[0], group, faults)
        np.add.at(totals[1], group, critical)
        return unique, *totals

    def named() -> pa.RecordBatch:
        keys, faults, critical = summed() if found else (_NONE, _NONE, _NONE)
        names, mask = [None, *numbers], (1 << CODE_BITS) - 1
        columns = [[], [], []]
        for key in keys.tolist():
            codes = [names[c] for c in (key >> 2 * CODE_BITS, key >> CODE_BITS & mask, key & mask) if c]
            for column, code in zip(columns, [*codes, None]):
                column.append(code)
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.string()) for c in columns), pa.array(faults), pa.array(critical)],
            ["code_1", "code_2", "code_3", "faults_after", "critical_after"],
        )

    for batch in batches:
        vehicles, periods, times, codes, faults, critical = (batch.column(i) for i in range(6))
        at = times.to_numpy()
        all_faults, all_critical = (np.concatenate([[0], np.cumsum(c.to_numpy())]) for c in (faults, critical))

        def settle(code: int, first: int, until: int) -> None:
            """Count the faults before row ``until`` that the code's sequences are in the history of."""
            keys, starts, _ = line.ending[code]
            since = max(line.since[code], first)
            if len(keys) and since < until:
                stop = since + np.searchsorted(at[since:until], starts + reach, side="right")
                after = all_faults[stop] - all_faults[since]
                some = after > 0
                if some.any():
                    found.append((keys[some], after[some], (all_critical[stop] - all_critical[since])[some]))

        first = 0
        for row, (vehicle, period, struck) in enumerate(zip(vehicles.to_pylist(), periods.to_pylist(), codes.to_pylist())):
            if (vehicle, period) != place:
                for code in line.ending:
                    settle(code, first, row)
                line, place, first = _Timeline(reach), (vehicle, period), row
            now = [numbers.setdefault(code, len(numbers) + 1) for code in struck]
            ended = line.strike(int(at[row]), now)
            for code in now:
                if code in line.ending:
                    settle(code, first, row + 1)
                line.ending[code], line.since[code], line.latest[code] = ended[code], row + 1, int(at[row])
        for code in line.ending:
            settle(code, first, len(at))
            line.since[code] = 0
        if len(numbers) >> CODE_BITS:
            raise ValueError(f"more than {1 << CODE_BITS} fault codes in one task")
        if found:
            found = [summed()]
            if len(found[0][0]) > HELD:
                yield named()
                found = []
    yield named()


def sequences_before_critical(faults: DataFrame, days: int = 30, min_critical: int = 3) -> DataFrame:
    """Code sequences that precede critical faults more often than other faults.

    ``faults`` are staged. A history reaches back ``days`` times 24 hours; its faults are
    strictly earlier than the fault, and those of a sequence strictly follow each other.
    Returned are sequences before at least ``min_critical`` critical faults whose
    ``lift`` is above 1: their share of critical faults over their share of all faults.
    Faults without a code or time are left out.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    reach = days * DAY_MICROS
    known = faults.where(F.col("fault_code").isNotNull() & F.col("occurred_at").isNotNull())
    moments = known.groupBy("vehicle_id", F.unix_micros("occurred_at").alias("at")).agg(
        F.collect_set("fault_code").alias("codes"), F.count(F.lit(1)).alias("faults"), F.count_if(F.col("severity") == "critical").alias("critical")
    )
    # each moment counts in its own period, and is only looked back at from the next
    own = F.col("ahead") == 0
    read = moments.withColumn("ahead", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "vehicle_id",
        F.expr(f"at div {reach} + ahead").alias("period"),
        "at",
        "codes",
        F.when(own, F.col("faults")).otherwise(0).alias("faults"),
        F.when(own, F.col("critical")).otherwise(0).alias("critical"),
    )
    ordered = read.repartition("vehicle_id", "period").sortWithinPartitions("vehicle_id", "period", "at")
    counted = ordered.mapInArrow(partial(_count, reach), COUNTS)
    sums = counted.groupBy("code_1", "code_2", "code_3").agg(
        F.sum("faults_after").alias("faults_after"), F.sum("critical_after").alias("critical_after")
    )
    totals = moments.agg(F.sum("faults").alias("_all"), F.sum("critical").alias("_critical"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in ("critical_after", "faults_after", "_all", "_critical")}
    return (
        sums.where(F.col("critical_after") >= min_critical)
        .crossJoin(F.broadcast(totals))  # one row
        .where(exact["critical_after"] * exact["_all"] > exact["faults_after"] * exact["_critical"])
        .withColumn("lift", (F.col("critical_after") / F.col("_critical")) / (F.col("faults_after") / F.col("_all")))
        .drop("_all", "_critical")
    )
