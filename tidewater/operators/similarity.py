"""Item-to-item similarity from who bought what.

The cosine between two products over their buyers is
``shared / sqrt(buyers_a * buyers_b)``: only pairs with a shared buyer have
a non-zero value, so pairs are generated from each customer's basket and
counted, never from a product cross product.

A customer who bought ``m`` products yields ``m * (m - 1) / 2`` pairs, far
more than there are purchases, so pairs never leave the task that makes them.
The products are dealt into blocks of about ``block_size``, and each pair of
blocks is one task: it gets who bought the products of both, and counts
their at most ``block_size ** 2`` pairs in memory.  Only the purchases are
shuffled, once per block.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ranking import top_k_per_group
from tidewater.session import shared_folder

_LISTED_USERS = 4096  # users in one list at most, about


def interactions(sales: DataFrame, products: DataFrame, user: str = "client_id",
                 item: str = "product_id", product_key: str = "id") -> DataFrame:
    """Distinct (user, item) pairs for catalogued items; ``bought`` = 1."""
    known = products.select(F.col(product_key).alias(item)).filter(F.col(item).isNotNull()).distinct()
    pairs = (sales.select(user, item).filter(F.col(user).isNotNull() & F.col(item).isNotNull())
             .distinct().join(known, item, "left_semi"))
    return pairs.withColumn("bought", F.lit(1))


def item_similarity(pairs: DataFrame, user: str = "client_id", item: str = "product_id",
                    block_size: int = 1280) -> DataFrame:
    """Cosine similarity of every item pair ``a < b`` sharing at least one user.

    ``pairs`` holds distinct (user, item) rows.  Returns ``product_a,
    product_b, shared, buyers_a, buyers_b, cosine``.
    """
    shared_folder(pairs.sparkSession)
    ui = pairs.select(F.col(user).alias("_u"), F.col(item).alias("_i")).distinct().checkpoint()
    buyers = ui.groupBy("_i").agg(F.count(F.lit(1)).alias("_n"))
    least_tasks = pairs.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(buyers.count() / block_size), math.ceil(math.sqrt(2 * least_tasks)))
    # an item's users travel as lists; a long one is cut
    part = F.pmod(F.xxhash64("_u"), F.ceil(F.col("_n") / F.lit(_LISTED_USERS)))
    lists = ui.join(buyers, "_i").groupBy("_i", part.alias("_part")).agg(F.collect_list("_u").alias("_users"))
    # the pair of blocks x <= y is task number y * (y + 1) / 2 + x; a block goes to its pairs with every other
    placed = lists.select("_i", "_users", F.pmod(F.xxhash64("_i"), F.lit(blocks)).cast("int").alias("_b"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_other"))
    x, y = F.least("_b", "_other"), F.greatest("_b", "_other")
    dealt = placed.select((y * (y + 1) / 2 + x).cast("int").alias("_task"), (F.col("_b") == x).alias("_in_x"),
                          (F.col("_b") == y).alias("_in_y"), "_i", "_users").repartitionById(blocks * (blocks + 1) // 2, "_task")
    baskets = dealt.select("_task", "_in_x", "_in_y", "_i", F.explode("_users").alias("_u")).groupBy("_task", "_u").agg(
        F.collect_list(F.when(F.col("_in_x"), F.col("_i"))).alias("_xs"),
        F.collect_list(F.when(F.col("_in_y"), F.col("_i"))).alias("_ys"),
        F.bool_and(F.col("_in_x") & F.col("_in_y")).alias("_same"))
    # across two blocks every unordered pair appears once; inside one block keep a < b
    both = baskets.select("_task", "_same", "_ys", F.explode("_xs").alias("_a")).select(
        "_task", "_same", "_a", F.explode("_ys").alias("_b")).filter(~F.col("_same") | (F.col("_a") < F.col("_b")))
    shared = both.groupBy("_task", "_a", "_b").agg(F.count(F.lit(1)).alias("shared")).select(
        F.least("_a", "_b").alias("product_a"), F.greatest("_a", "_b").alias("product_b"), "shared")
    # one row per item: sent to every task, so that the pairs stay where they are
    ba = F.broadcast(buyers.select(F.col("_i").alias("product_a"), F.col("_n").alias("buyers_a")))
    bb = F.broadcast(buyers.select(F.col("_i").alias("product_b"), F.col("_n").alias("buyers_b")))
    return shared.join(ba, "product_a").join(bb, "product_b").select(
        "product_a", "product_b", "shared", "buyers_a", "buyers_b",
        (F.col("shared") / F.sqrt(F.col("buyers_a").cast("double") * F.col("buyers_b"))).alias("cosine"))


def similar_items(similarity: DataFrame, k: int = 5) -> DataFrame:
    """For every anchor, the ``k`` most similar other items (positive cosine).

    Ordered by cosine descending then item id ascending; both directions of
    each pair are considered.  Returns ``anchor_id, rank, product_id, cosine``.
    """
    def way(anchor: str, other: str) -> Column:
        return F.struct(F.col(anchor).alias("anchor_id"), F.col(other).alias("product_id"), "cosine")

    # both directions from one pass over the pairs
    both = similarity.select(F.inline(F.array(way("product_a", "product_b"), way("product_b", "product_a"))))
    both = both.filter((F.col("cosine") > 0) & (F.col("anchor_id") != F.col("product_id")))
    return top_k_per_group(both, ["anchor_id"], [F.col("cosine").desc(), F.col("product_id").asc()], k)
