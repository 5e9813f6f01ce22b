"""Column expressions shared by the marts, reports and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def month_start(ts: str | Column) -> Column:
    """First day of the UTC calendar month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def round_quotient(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, exactly.

    ``num`` and ``den`` must be integral (counts, or decimals scaled to whole
    units). The division is done in integers, so there is no intermediate
    rounding: Spark's decimal ``avg`` first rounds to scale + 4, which can push
    a mean just below a half up to it on very large groups. NULL when ``den``
    is 0 or NULL.
    """
    dec0 = T.DecimalType(38, 0)
    n = num.cast(dec0)
    d = den.cast(dec0)
    scale = F.lit(10**places).cast(dec0)
    two_d = F.when(d != 0, (F.lit(2).cast(dec0) * F.abs(d)).cast(dec0))
    twice = (F.lit(2).cast(dec0) * F.abs(n) * scale + F.abs(d)).cast(dec0)
    # floor(twice / two_d) for non-negative integers, exactly: subtracting the
    # remainder leaves a multiple of two_d, so the decimal division is exact
    magnitude = ((twice - twice % two_d) / two_d).cast(dec0)
    signed = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    return (signed / scale).cast(T.DecimalType(38 - places, places))


def exact_mean(col: str, scale: int, places: int) -> Column:
    """Mean of a decimal column with ``scale`` decimals, rounded half away from zero.

    Uses the exact sum and the count of non-null values; NULL when all are NULL.
    """
    units = (F.sum(col) * F.lit(10**scale)).cast(T.DecimalType(38, 0))
    den = F.count(col) * F.lit(10**scale)
    return round_quotient(units, den, places)


def exact_median(col: str, places: int) -> Column:
    """Interpolated median of a decimal column, rounded half away from zero.

    ``percentile`` returns a double; the exact median of two-decimal values has
    at most three decimals, so fixing it at six places before the final rounding
    removes the binary representation error. Its buffer holds one counter per
    distinct value, so memory is bounded by the value domain, not group size.
    """
    return F.round(F.percentile(col, F.lit(0.5)).cast(T.DecimalType(18, 6)), places)


def approx_median(col: str, places: int, accuracy: int = 10000) -> Column:
    """Approximate median: a value of the group whose rank is within n/accuracy."""
    return F.round(
        F.percentile_approx(col, F.lit(0.5), F.lit(accuracy)).cast(T.DecimalType(18, 6)),
        places,
    )


def completed_years(start_date: Column, ts: Column) -> Column:
    """Whole years from a date (midnight UTC) to a timestamp, toward zero."""
    return F.timestamp_diff("YEAR", start_date.cast(T.TimestampType()), ts).cast(T.IntegerType())


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str = "landed_at") -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    ``row_number()`` over a window partitioned by the key is one hash
    exchange and one sort; Spark's window group limit keeps only the first
    row per key within each map task before the exchange, and columns that no
    later step reads are pruned from the scan. (A ``max_by`` over a struct of
    all columns would instead need a sort-based aggregate on both sides of
    the exchange and would read every column.)
    """
    return _pick_per_key(df, key, F.col(order_col).desc_nulls_last())


def earliest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str = "landed_at") -> DataFrame:
    """One row per key: the one with the smallest ``order_col``."""
    return _pick_per_key(df, key, F.col(order_col).asc_nulls_last())


def _pick_per_key(df: DataFrame, key, ordering: Column) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    per_key = Window.partitionBy(*keys).orderBy(ordering)
    return df.withColumn("_pick", F.row_number().over(per_key)).where(F.col("_pick") == 1).drop("_pick")


def in_set(col: str | Column, values: Sequence[str]) -> Column:
    """Exact membership that is never NULL: a NULL value is not in the set."""
    c = F.col(col) if isinstance(col, str) else col
    if not values:
        return F.lit(False)
    return F.coalesce(c.isin(list(values)), F.lit(False))

