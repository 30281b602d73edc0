"""Pricing reports: list prices against current costs, and what moved each product's profit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.change_points import level_runs
from tidewater.operators.joins import asof_join
from tidewater.plans.reports import PERIOD_END


def price_review(dim_product: DataFrame, costs: DataFrame, rates: DataFrame, as_of=PERIOD_END) -> DataFrame:
    """Every list price beside the product's import cost in reais on ``as_of``.

    ``break_even_rate`` is the dollar rate from which the product earns nothing; it is NULL
    for a cost of zero.  Products without a cost are kept with NULLs.
    """
    listed = dim_product.select(F.col("id").alias("product_id"), "name", "category", "sale_price",
                                F.lit(as_of).alias("as_of"))
    rate = rates.filter(F.col("date") == F.lit(as_of)).agg(F.max("usd_to_brl")).scalar()
    priced = asof_join(listed, costs.select("product_id", "start_date", "usd_price"), by="product_id",
                       left_on="as_of", right_on="start_date", values=["usd_price"]).withColumn("usd_to_brl", rate)
    unit_cost = F.round(F.col("usd_price") * F.col("usd_to_brl"), 2).cast("decimal(18,2)")
    costed = priced.withColumn("unit_cost", unit_cost).withColumn(
        "unit_profit", (F.col("sale_price") - F.col("unit_cost")).cast("decimal(18,2)"))
    return costed.select(
        "product_id", "name", "category", "sale_price", "usd_price", "usd_to_brl", "unit_cost", "unit_profit",
        (F.col("unit_profit") < 0).alias("below_cost"),
        F.try_divide(F.col("sale_price").cast("double"), F.col("usd_price").cast("double")).alias("break_even_rate"))


def profit_change_drivers(txn: DataFrame, first_year: int = 2023) -> DataFrame:
    """Per product, the profit change to the next year split into volume, price, dollar cost and rate.

    Each effect changes one factor and keeps the earlier ones at their new and the later ones
    at their old level, so the four add up to the whole change.  A product without sales or
    costs in either year has no such factors; its whole change counts as volume.
    """
    year = F.year("sale_date")
    rows = txn.filter(F.col("product_id").isNotNull() & F.col("profit").isNotNull()
                      & year.isin(first_year, first_year + 1))
    measures = {"q": F.col("quantity"), "r": F.col("total_amount"), "c": F.col("total_cost"),
                "d": F.col("usd_price") * F.col("quantity")}
    sums = rows.groupBy("product_id").agg(*[
        F.coalesce(F.sum(F.when(year == first_year + i, value)), F.lit(0)).alias(f"{name}{i}")
        for name, value in measures.items() for i in (0, 1)])
    q0, q1, r0, r1, c0, c1, d0, d1 = (F.col(f"{name}{i}").cast("double") for name in measures for i in (0, 1))
    growth, rate = F.try_divide(q1, q0), F.try_divide(c0, d0)
    comparable = (q0 > 0) & (q1 > 0) & (d0 > 0) & (d1 > 0)

    def effect(value, otherwise=F.lit(0.0)):
        return F.when(comparable, value).otherwise(otherwise)

    profit = [(F.col(f"r{i}") - F.col(f"c{i}")).cast("decimal(28,2)") for i in (0, 1)]
    return sums.select(
        "product_id", profit[0].alias(f"profit_{first_year}"), profit[1].alias(f"profit_{first_year + 1}"),
        effect((growth - 1) * (r0 - c0), (profit[1] - profit[0]).cast("double")).alias("volume_effect"),
        effect(r1 - growth * r0).alias("price_effect"),
        effect((growth * d0 - d1) * rate).alias("usd_cost_effect"),
        effect(d1 * rate - c1).alias("rate_effect"))


def cost_level_shifts(costs: DataFrame, penalty: float = 0.02) -> DataFrame:
    """When each product's dollar cost moved to a lasting new level, and by how much.

    The logarithms of a product's costs, one per date, are cut into runs around their means; a
    run costs ``penalty``, so that ordinary variation makes none.  ``costs`` holds product_id,
    start_date and usd_price; of several prices on a date the greatest counts.
    """
    daily = costs.where("start_date is not null and usd_price > 0").groupBy("product_id", "start_date").agg(
        F.ln(F.max("usd_price").cast("double")).alias("level"))

    def shifts(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values("start_date")
        starts = level_runs(history["level"].to_numpy(), penalty)
        means = np.array([part.mean() for part in np.split(history["level"].to_numpy(), starts[1:])])
        levels = np.exp(means)
        return pd.DataFrame({"product_id": history["product_id"].iloc[0], "shift_date": history["start_date"].to_numpy()[starts[1:]],
                             "old_level": levels[:-1], "new_level": levels[1:], "change": np.expm1(np.diff(means))})

    return daily.groupBy("product_id").applyInPandas(
        shifts, "product_id bigint, shift_date date, old_level double, new_level double, change double")
