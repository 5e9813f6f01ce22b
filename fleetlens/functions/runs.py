"""Run stamps and load marks, always in UTC.

A scheduled run is stamped with one ``run_ts``. When the caller gives none, the
stamp is the data's cut-off: the latest ``landed_at`` among the rows the run
reads. That makes a replay of the same input produce the same stamps, so
replays stay idempotent and their output can be compared row for row.

Times that pass through Python carry their zone. Spark turns a time without one
into the local time of the machine, where an hour can be missing or occur twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_utc(value: dt.datetime) -> dt.datetime:
    """The same time with a zone; a time without one is taken as UTC."""
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value.astimezone(dt.timezone.utc)


def ts_value(value: dt.datetime) -> Column:
    """A timestamp literal."""
    return F.lit(as_utc(value)).cast(T.TimestampType())


def latest_time(df: DataFrame, col: str) -> dt.datetime | None:
    """The greatest value of a timestamp column, or None."""
    return from_micros(df.agg(F.unix_micros(F.max(col)).alias("m")).first()["m"])


def from_micros(micros: int | None) -> dt.datetime | None:
    """The time that many microseconds after 1970."""
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


def data_cutoff(*tables: DataFrame) -> dt.datetime:
    """Latest ``landed_at`` over the given tables (one small aggregate each)."""
    found = [t for t in (latest_time(df, "landed_at") for df in tables) if t is not None]
    return max(found) if found else dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def resolve_run_ts(run_ts: dt.datetime | None, *tables: DataFrame) -> dt.datetime:
    """The given stamp, or the data cut-off of the tables."""
    return as_utc(run_ts) if run_ts is not None else data_cutoff(*tables)
