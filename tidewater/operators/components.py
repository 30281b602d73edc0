"""Connected components of a large graph, as joins and aggregations.

Large-star and small-star rounds alternate until nothing changes: each node links its
neighbours to the smallest node it knows, so every component ends as a star around its
smallest node.  The rounds grow with the logarithm of the longest path.  Edges never
reach the driver, only their count and checksum do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_folder


def join_hot(left: DataFrame, grouped: DataFrame, key: str, check: Column, how: str = "inner") -> DataFrame:
    """Join rows with a table grouped by ``key``, whose hot keys may hold most rows of ``left``.

    Both sides are joined on the key and on ``_check``, a second value that the key
    determines: ``check`` computes it for ``left`` and ``grouped`` brings it as an aggregate.
    A table that is only partitioned by the key doesn't meet that join, so both sides are
    shuffled for it, and adaptive execution can then split a hot key over many tasks.
    """
    return left.withColumn("_check", check).join(grouped, [key, "_check"], how).drop("_check")


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Give each (u, v) the smallest node ``low`` among u and all v beside it."""
    check = F.xxhash64("u")
    low = pairs.groupBy("u").agg(F.least(F.first("u"), F.min("v")).alias("low"), F.first(check).alias("_check"))
    return join_hot(pairs, low, "u", check)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = _to_smallest(down)
    hung = near.select(F.col("v").alias("u"), F.col("low").alias("v"))
    return hung.unionByName(near.select("u", F.col("low").alias("v"))).where("u <> v")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node that has an edge; component is its smallest node.

    ``a`` and ``b`` name the two ends, of one orderable type.  Edges with a NULL end and
    loops are ignored, repeated edges count once.  No edges give an empty table.
    """
    shared_folder(edges.sparkSession)
    now = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct().checkpoint()
    state = None
    while True:
        summary = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if summary == state or not summary[0]:
            break
        state = summary
        now = _small_star(_large_star(now).distinct()).distinct().checkpoint()
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
