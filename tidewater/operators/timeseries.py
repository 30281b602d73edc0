"""Calendar spines, zero-filled series and trailing windows."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DateLike = str | _dt.date


def _date_lit(d: DateLike) -> Column:
    return F.lit(d if isinstance(d, _dt.date) else _dt.date.fromisoformat(d))


def date_spine(spark: SparkSession, start: DateLike, end: DateLike, name: str = "date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(_date_lit(start), _date_lit(end), F.expr("INTERVAL 1 DAY"))).alias(name))


def day_sequence(start: DateLike, end: DateLike) -> Column:
    """The array of days from ``start`` to ``end``, for ``explode`` per key."""
    return F.sequence(_date_lit(start), _date_lit(end), F.expr("INTERVAL 1 DAY"))


def densify(totals: DataFrame, keys: Sequence[str], date_col: str, start: DateLike,
            end: DateLike, values: Sequence[str], fill=0,
            key_rows: DataFrame | None = None) -> DataFrame:
    """Put per-key daily totals on the full calendar, ``fill`` on silent days.

    ``key_rows`` lists the keys to expand (default: the keys present in
    ``totals``).  Days are generated per key with ``explode(sequence(...))``,
    so no cross join is planned, and the totals are joined on (keys, day).
    """
    keys = list(keys)
    if key_rows is None:
        key_rows = totals.select(*keys).distinct()
    spine = key_rows.select(*keys, F.explode(day_sequence(start, end)).alias(date_col))
    in_range = totals.filter(F.col(date_col).between(_date_lit(start), _date_lit(end)))
    joined = spine.join(in_range, on=[*keys, date_col], how="left")
    return joined.select(*keys, date_col,
                         *[F.coalesce(F.col(v), F.lit(fill)).alias(v) for v in values])


def missing_days(spark: SparkSession, days_with_rows: DataFrame, date_col: str,
                 start: DateLike, end: DateLike) -> DataFrame:
    """Calendar days in the range on which ``days_with_rows`` has no row."""
    day = F.col(date_col)
    seen = days_with_rows.filter(day.between(_date_lit(start), _date_lit(end))).select(day.alias("date")).distinct()
    return date_spine(spark, start, end).join(seen, "date", "left_anti")


def forward_fill(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Carry the last non-NULL value of each column forward; leading NULLs stay.

    With no ``keys`` the window is global and must only be used on
    calendar-sized tables.
    """
    w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df
    for c in cols:
        out = out.withColumn(c, F.last(F.col(c), ignorenulls=True).over(w))
    return out


def rolling_mean(col: str | Column, keys: Sequence[str], order: str, n: int) -> Column:
    """Trailing mean over the row and the ``n - 1`` before it.

    NULL until the window is full, so the first ``n - 1`` rows of each key
    are NULL.  Rows must be dense (one per day) for this to be a day window.
    """
    c = F.col(col) if isinstance(col, str) else col
    base = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
    w = base.rowsBetween(-(n - 1), Window.currentRow)
    return F.when(F.count(F.lit(1)).over(w) == n, F.avg(c.cast("double")).over(w))
