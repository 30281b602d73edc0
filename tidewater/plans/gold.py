"""Gold layer: the star schema and the costed transactions.

``dim_customer``, ``category_mapping``, ``dim_product``, ``fact_costs``,
``dim_date``, ``dim_exchange_rate`` and ``fact_sales`` form the published
star; ``transaction_profit`` costs every sale on it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.dates import day_name_pt, day_of_week_sunday0, month_name_pt
from tidewater.functions.text import (
    DEFAULT_CATEGORY_RULES,
    REVIEW_NEEDED,
    UNKNOWN_CATEGORY,
    canonical_category,
    category_key,
    location_city,
    location_reference_city,
    location_state,
)
from tidewater.operators.joins import asof_join, enrich, join_daily_rate, lookup_normalized
from tidewater.operators.keys import gap_free_id
from tidewater.operators.timeseries import date_spine, forward_fill

# The calendar of the warehouse: every day of 2016 to 2025.
CALENDAR_START = _dt.date(2016, 1, 1)
CALENDAR_END = _dt.date(2025, 12, 31)


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """Customer dimension with the location split into city, reference city and state."""
    loc = F.col("location")
    return silver_customers.select(
        F.col("code").alias("id"),
        F.col("full_name").alias("name"),
        location_city(loc).alias("city"),
        location_reference_city(loc).alias("reference_city"),
        location_state(loc).alias("state"),
        "email",
    )


def category_mapping(products_raw: DataFrame,
                     rules: tuple[tuple[str, str], ...] = DEFAULT_CATEGORY_RULES) -> DataFrame:
    """Each distinct raw category spelling (NULL included) with its clean label."""
    spellings = products_raw.select(F.col("actual_category").alias("raw_category")).distinct()
    return spellings.select(
        "raw_category",
        F.when(F.col("raw_category").isNull(), F.lit(REVIEW_NEEDED))
         .otherwise(canonical_category("raw_category", rules)).alias("clean_category"))


def dim_product(silver_products: DataFrame, mapping: DataFrame) -> DataFrame:
    """Product dimension: the clean category looked up by normalised spelling.

    The mapping is reduced to one label per lower-cased, space-free key (all
    spellings of a key carry the same label), so the lookup cannot duplicate
    products; a miss or a NULL category is ``Unknown``.
    """
    labelled = lookup_normalized(silver_products, mapping, "actual_category", category_key("raw_category"),
                                 "clean_category", "category", UNKNOWN_CATEGORY)
    return labelled.select(
        F.col("code").alias("id"),
        "name",
        "category",
        F.col("price").alias("sale_price"),
    )


def cost_history(silver_costs: DataFrame) -> DataFrame:
    """Distinct ``(product_id, start_date, usd_price)`` rows of the cost history."""
    return silver_costs.select("product_id", "start_date", "usd_price").distinct()


def fact_costs(silver_costs: DataFrame) -> DataFrame:
    """Cost history with a gap-free id in product, date and price order (NULLs last)."""
    order = [F.col("product_id").asc_nulls_last(), F.col("start_date").asc_nulls_last(),
             F.col("usd_price").asc_nulls_last()]
    numbered = gap_free_id(cost_history(silver_costs), order)
    return numbered.select("id", "product_id", "start_date", "usd_price")


def dim_date(spark: SparkSession, start=CALENDAR_START, end=CALENDAR_END) -> DataFrame:
    """Calendar with a ``yyyymmdd`` id, date parts, Portuguese names and a weekend flag."""
    d = F.col("date")
    dow = day_of_week_sunday0(d)
    return date_spine(spark, start, end).select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        month_name_pt(d).alias("month_name"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        dow.alias("day_of_week"),
        day_name_pt(d).alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def dim_exchange_rate(calendar: DataFrame, silver_rates: DataFrame) -> DataFrame:
    """A rate for every calendar day; days without a quote take the last earlier one.

    Quotes outside the calendar are ignored, so days before the first quote
    inside it stay NULL.  The calendar is bounded (one row per day), so the
    rates are broadcast and the fill window runs over calendar-sized data.
    """
    days = calendar.select("date")
    joined = days.join(F.broadcast(silver_rates.select("date", "usd_to_brl")), "date", "left")
    return forward_fill(joined, [], "date", ["usd_to_brl"]).select("date", "usd_to_brl")


def fact_sales(silver_sales: DataFrame) -> DataFrame:
    """Silver sales under their gold column names."""
    return silver_sales.select(
        "id",
        F.col("id_client").alias("client_id"),
        F.col("id_product").alias("product_id"),
        "sale_date",
        F.col("qtd").alias("quantity"),
        F.col("total").alias("total_amount"),
    )


def transaction_profit(sales: DataFrame, costs: DataFrame, rates: DataFrame) -> DataFrame:
    """Cost every sale at its product's USD price in force and that day's rate.

    ``costs`` holds ``(product_id, start_date, usd_price)``; among several
    prices on one date the greatest wins (NULL lowest).  ``rates`` is the
    daily rate table (one row per calendar day, so it is broadcast).
    Unit and total cost are rounded half up to cents; total cost is computed
    from the unrounded unit cost times quantity.  Any NULL input makes the
    derived columns NULL; no sale is dropped.
    """
    priced = asof_join(sales, costs.select("product_id", "start_date", "usd_price"),
                       by="product_id", left_on="sale_date", right_on="start_date",
                       values=["usd_price"])
    return with_profit(priced, rates).select(*sales.columns, "usd_price", "usd_to_brl", "unit_cost", "total_cost", "profit", "is_loss")


def with_profit(priced: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the day's rate, costs and profit to sales that have their ``usd_price``; see :func:`transaction_profit`."""
    usd_brl = F.col("usd_price") * F.col("usd_to_brl")
    return (join_daily_rate(priced, rates, "sale_date")
            .withColumns({"unit_cost": F.round(usd_brl, 2).cast("decimal(18,2)"),
                          "total_cost": F.round(usd_brl * F.col("quantity"), 2).cast("decimal(18,2)")})
            .withColumn("profit", (F.col("total_amount") - F.col("total_cost")).cast("decimal(18,2)"))
            .withColumn("is_loss", F.col("profit") < 0))


def sales_with_details(sales: DataFrame, costs: DataFrame, rates: DataFrame, customers: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Every sale with its cost, profit, customer and product: the wide table that reports start from.

    Details are NULL where no customer or product matches.  Of several products with one id,
    the first by name and then category counts, NULL last.

    A product's details are joined together with its prices, and costs are computed last, so that
    large tables are shuffled once by product and once by customer, with few columns.
    """
    first = F.min(F.struct(F.col("name").isNull(), "name", F.col("category").isNull(), "category"))
    listed = products.groupBy(F.col("id").alias("product_id")).agg(first.alias("p")).select(
        "product_id", F.col("p.name").alias("product_name"), "p.category")
    # every listed product has an entry without a price from before all dates; undated sales take that one
    long_ago = F.date_from_unix_date(F.lit(-1_000_000))
    history = costs.select("product_id", "start_date", "usd_price").unionByName(
        listed.select("product_id", long_ago.alias("start_date"), F.lit(None).cast("decimal(10,2)").alias("usd_price")))
    details = ["usd_price", "product_name", "category"]
    priced = asof_join(sales.withColumn("sale_date", F.coalesce("sale_date", long_ago)), enrich(history, [(listed, "product_id", "product_id")]),
                       by="product_id", left_on="sale_date", right_on="start_date", values=details)
    priced = priced.withColumn("sale_date", F.nullif("sale_date", long_ago))
    known = customers.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"), "reference_city", "state")
    return with_profit(enrich(priced, [(known, "client_id", "client_id")]), rates).select(
        "id", "sale_date", "client_id", "client_name", "reference_city", "state", "product_id", "product_name",
        "category", "quantity", "total_amount", "usd_price", "usd_to_brl", "total_cost", "profit")
