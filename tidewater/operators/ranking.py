"""Ordered top-k reports and full rankings with a rank column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.keys import gap_free_id


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k merged into one
    small result, so only ``k`` rows per task move; the rank is numbered
    over those at most ``k`` rows.  ``order`` should end with a unique key.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w).cast("int"))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row numbered 1..n in ``order`` without a single-task sort.

    Uses a range-partitioned sort and per-partition offsets; ``order``
    must be a total order (end it with a unique key).
    """
    return gap_free_id(df, order, rank_col)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-group limit
    before the shuffle, so a very large group is cut to ``k`` rows per task
    before it is gathered.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)
