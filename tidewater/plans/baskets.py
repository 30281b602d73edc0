"""Products that customers buy together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import shared_folder


def frequent_sets(baskets: DataFrame, least_baskets: int = 3, least_share: float = 0.0001) -> DataFrame:
    """Return (products, baskets, lift) for every frequent set of two or more products.

    ``baskets`` has one row per basket and product.  A set is frequent if at least
    ``least_baskets`` baskets and ``least_share`` of all hold it.  Sets grow by one product a
    round: each basket's frequent sets are extended by its later products, and a longer set is
    counted only if all sets one shorter are frequent.  So the work follows the frequent sets,
    not all combinations.
    """
    spark = baskets.sparkSession
    shared_folder(spark)
    rows = baskets.select("basket", "product_id").distinct().checkpoint()
    total = rows.select("basket").distinct().count()
    # the share is compared exactly: multiplied, not divided
    enough = (F.col("baskets") >= least_baskets) & (F.col("baskets") >= F.lit(float(total)) * least_share - 1e-9)
    single = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("baskets")).where(enough).checkpoint()
    items = rows.join(single.select("product_id"), "product_id", "left_semi").checkpoint()
    held = items.select("basket", F.array("product_id").alias("products"))
    found = single.select(F.array("product_id").alias("products"), "baskets")
    levels: list[DataFrame] = []
    while True:
        longer = held.join(items, "basket").where(F.col("product_id") > F.element_at("products", -1)) \
            .select("basket", F.concat("products", F.array("product_id")).alias("products"))
        if levels:
            # a set whose parts aren't all frequent can't be: leave it out before counting
            candidates = longer.select("products").distinct()
            parts = candidates.select("products", F.explode(F.transform("products", lambda p: F.array_remove("products", p))).alias("part"))
            known = parts.join(found.select(F.col("products").alias("part")), "part", "left_semi")
            whole = known.groupBy("products").agg(F.count(F.lit(1)).alias("n")).where("n = size(products)").select("products")
            longer = longer.join(whole, "products", "left_semi").select("basket", "products")
        found = longer.groupBy("products").agg(F.count(F.lit(1)).alias("baskets")).where(enough).checkpoint()
        if found.isEmpty():
            break
        levels.append(found)
        held = longer.join(found.select("products"), "products", "left_semi").select("basket", "products").checkpoint()
    if not levels:
        return spark.createDataFrame([], "products array<bigint>, baskets bigint, lift double")
    sets = reduce(DataFrame.unionByName, levels)
    share = single.select("product_id", F.log(F.col("baskets") / F.lit(float(total))).alias("log_share"))
    expected = sets.select("products", "baskets", F.explode("products").alias("product_id")).join(share, "product_id") \
        .groupBy("products", "baskets").agg(F.sum("log_share").alias("expected"))
    return expected.select("products", "baskets", F.exp(F.log(F.col("baskets") / F.lit(float(total))) - F.col("expected")).alias("lift"))


def product_bundles(fact_sales: DataFrame) -> DataFrame:
    """Sets of products that customers often buy on one day; see :func:`frequent_sets`."""
    bought = fact_sales.where("client_id is not null and sale_date is not null and product_id is not null")
    return frequent_sets(bought.select(F.struct("client_id", "sale_date").alias("basket"), "product_id"))
