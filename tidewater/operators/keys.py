"""Surrogate keys and one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import shared_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def gap_free_id(df: DataFrame, order: Sequence[Column], id_col: str = "id",
                num_partitions: int | None = None) -> DataFrame:
    """Number rows 1, 2, 3, ... without gaps in ``order``.

    The rows are range-partitioned and sorted by ``order``; each row gets its
    position inside its partition, and a small table of per-partition row
    counts (one row per partition) gives each partition its starting offset.
    No step gathers the data into one task.  The positions are written once
    (a checkpoint in the shared folder), so that rows are counted in the same
    partitions in which they were numbered.  ``order`` must be a total order
    (ties would be numbered arbitrarily).
    """
    shared_folder(df.sparkSession)
    parts = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    sorted_df = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    tagged = sorted_df.withColumn("__gf_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__gf_part", F.shiftright("__gf_mid", _ROW_BITS)) \
                   .withColumn("__gf_pos", F.col("__gf_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))).checkpoint()
    counts = tagged.groupBy("__gf_part").agg(F.count(F.lit(1)).alias("__gf_n"))
    offsets = counts.select(
        "__gf_part",
        (F.sum("__gf_n").over(Window.orderBy("__gf_part")
                          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__gf_n")).alias("__gf_offset"))
    numbered = tagged.join(F.broadcast(offsets), "__gf_part")
    return numbered.withColumn(id_col, F.col("__gf_offset") + F.col("__gf_pos") + 1) \
                   .drop("__gf_mid", "__gf_part", "__gf_pos", "__gf_offset")



def running_total(df: DataFrame, order: Sequence[Column], weight: str, total_col: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add the sum of ``weight`` over all rows up to and including each one in ``order``, a total order.

    Like :func:`gap_free_id`, this sums inside range partitions and adds a small table of
    per-partition sums, so that no step gathers the data into one task.
    """
    shared_folder(df.sparkSession)
    parts = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    placed = df.repartitionByRange(parts, *order).withColumn("__rt_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("__rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("__rt_part").agg(F.sum(weight).alias("__rt_sum")).select(
        "__rt_part", F.coalesce(F.sum("__rt_sum").over(before), F.lit(0)).alias("__rt_offset"))
    inside = Window.partitionBy("__rt_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn(total_col, F.sum(weight).over(inside)).join(F.broadcast(offsets), "__rt_part") \
        .withColumn(total_col, F.col(total_col) + F.col("__rt_offset")).drop("__rt_part", "__rt_offset")


def distinct_on(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row that is first in ``order`` (ascending, NULL first).

    An aggregation of ``min(struct(order..., rest...))``, combined
    map-side, so a key repeated very often costs one row per task.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*order, *rest)).alias("_first"))
    return best.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order + rest]).select(*df.columns)
