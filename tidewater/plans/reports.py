"""Profit, customer, geography, calendar and catalogue reports.

Reports read the costed transactions (``txn``, see
:func:`tidewater.plans.gold.transaction_profit`) or the gold tables.  Where a
report joins a large fact to a dimension it first aggregates the fact to the
join key, so the shuffle carries one row per key instead of one per sale.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.dates import day_name_pt, day_of_week_sunday0
from tidewater.functions.numbers import safe_divide
from tidewater.functions.text import profit_class
from tidewater.operators.joins import restrict_to_cohort, star_join
from tidewater.operators.profiling import equal_width_histogram, exact_quantiles
from tidewater.operators.ranking import rank_all, top_k
from tidewater.operators.timeseries import date_spine, missing_days, rolling_mean

# The reporting period of the calendar reports.
PERIOD_START = _dt.date(2023, 1, 1)
PERIOD_END = _dt.date(2024, 12, 31)


def _decimal_ratio(num, den, num_type: str = "decimal(22,2)", den_type: str = "decimal(20,2)"):
    """Exact decimal quotient (NULL on a zero divisor) for half-up rounding."""
    return F.try_divide(num.cast(num_type), den.cast(den_type))


def _percent(num: str, den: str):
    """``num`` in hundredths of ``den``, rounded half up once, to 2 decimals, from exact amounts."""
    steps = F.expr(f"(abs({num}) * 20000 + abs({den})) div nullif(2 * abs({den}), 0)")
    return steps * F.signum(F.col(num).cast("double")) * F.signum(F.col(den).cast("double")) / 100


def product_names(dim_product: DataFrame) -> DataFrame:
    """One name per product id (the smallest when a code is listed twice)."""
    return dim_product.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id")).agg(
        F.min("name").alias("name"))


def product_categories(dim_product: DataFrame) -> DataFrame:
    """One category per product id (the smallest when a code is listed twice)."""
    return dim_product.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("product_id")).agg(
        F.min("category").alias("category"))


# ------------------------------------------------------------ product profit

def product_gross_loss(txn: DataFrame) -> DataFrame:
    """Per product: revenue, money lost on losing sales, loss as % of revenue, largest loss first."""
    agg = txn.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("profit") < 0, -F.col("profit"))),
                   F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("gross_loss"))
    pct = F.round(_decimal_ratio(F.col("gross_loss"), F.col("revenue")), 4) * 100
    out = agg.select("product_id", "revenue", "gross_loss",
                     F.when(F.col("revenue") != 0, pct).cast("double").alias("gross_loss_pct"))
    # largest loss first: a range-partitioned sort of the per-product rows
    return out.orderBy(F.col("gross_loss").desc(), F.col("product_id").asc())


def product_net_profit(txn: DataFrame) -> DataFrame:
    """Per product: revenue, net profit, sale count, margin and margin %."""
    agg = txn.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("net_profit"),
        F.count(F.lit(1)).alias("sale_count"))
    return agg.select("product_id", "revenue", "net_profit", "sale_count",
                      safe_divide("net_profit", "revenue").alias("margin"),
                      _percent("net_profit", "revenue").alias("margin_pct"))


def top_loss_products(net: DataFrame, dim_product: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` products with the largest net loss, with name and positive loss."""
    losing = net.filter(F.col("net_profit") < 0)
    best = top_k(losing, [F.col("net_profit").asc(), F.col("product_id").asc()], k)
    named = best.join(product_names(dim_product), "product_id", "left")
    return named.select("rank", "product_id", "name", "net_profit",
                        (-F.col("net_profit")).cast("decimal(28,2)").alias("net_loss"), "margin_pct")


def top_loss_products_by_pct(net: DataFrame, dim_product: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` loss-making products with the most negative margin."""
    losing = net.filter((F.col("net_profit") < 0) & F.col("margin").isNotNull())
    best = top_k(losing, [F.col("margin").asc(), F.col("product_id").asc()], k)
    named = best.join(product_names(dim_product), "product_id", "left")
    return named.select("rank", "product_id", "name", "revenue",
                        (-F.col("net_profit")).cast("decimal(28,2)").alias("net_loss"), "margin_pct")


def worst_margin_products(net: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the lowest margin, whatever its sign."""
    best = top_k(net.filter(F.col("margin").isNotNull()),
                 [F.col("margin").asc(), F.col("product_id").asc()], k)
    return best.select("rank", "product_id", "revenue", "net_profit", "margin")


def loss_incidence(txn: DataFrame, net: DataFrame) -> DataFrame:
    """Counts and shares of losing sales and losing products."""
    t = txn.agg(F.count("profit").alias("total"), F.count_if(F.col("profit") < 0).alias("losing")) \
           .withColumn("level", F.lit("transaction"))
    p = net.agg(F.count("net_profit").alias("total"), F.count_if(F.col("net_profit") < 0).alias("losing")) \
           .withColumn("level", F.lit("product"))
    both = t.unionByName(p)
    return both.select("level", "total", "losing",
                       F.try_divide(F.col("losing").cast("double"), F.col("total")).alias("share"))


def uncosted_days(fact_sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Per product and day, dated sales with no cost in force yet, and their revenue.

    Sales are first reduced to one row per (product, day), so the join to the
    per-product first cost date moves at most one row per product and day.
    """
    first = costs.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("start_date").alias("first_cost_date"))
    daily = (fact_sales.filter(F.col("sale_date").isNotNull() & F.col("product_id").isNotNull())
             .groupBy("product_id", "sale_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev")))
    joined = daily.join(first, "product_id", "left")
    return joined.filter(F.col("first_cost_date").isNull() | (F.col("sale_date") < F.col("first_cost_date")))


def uncosted_sales(fact_sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Per product, dated sales with no cost in force yet, and their revenue."""
    return uncosted_days(fact_sales, costs).groupBy("product_id").agg(
        F.sum("n").alias("uncosted_sales"),
        F.sum("rev").cast("decimal(20,2)").alias("uncosted_revenue"),
        F.first("first_cost_date").alias("first_cost_date"))


# ------------------------------------------------------------------ customers

def known_sales(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Sales (or sums of them per customer and product) of catalogued products by known customers.

    Sum first where possible: a popular product then is one row per customer in the joins.
    """
    by_known = restrict_to_cohort(fact_sales, dim_customer.select(F.col("id").alias("client_id")), "client_id")
    return restrict_to_cohort(by_known, dim_product.select(F.col("id").alias("product_id")), "product_id")


def customer_metrics(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per known customer: revenue, transactions, ticket, categories and products bought.

    Sales are reduced to (customer, product) first; categories are counted
    over the distinct categories of the products each customer bought.
    """
    per_cp = known_sales(fact_sales.groupBy("client_id", "product_id").agg(
        F.sum("total_amount").alias("rev"), F.count(F.lit(1)).alias("n")), dim_customer, dim_product)
    totals = per_cp.groupBy("client_id").agg(
        F.sum("rev").cast("decimal(20,2)").alias("revenue"),
        F.sum("n").alias("transactions"),
        F.count(F.lit(1)).alias("products"))
    cats = dim_product.select(F.col("id").alias("product_id"), "category").distinct()
    categories = (per_cp.select("client_id", "product_id").join(cats, "product_id")
                  .select("client_id", "category").distinct()
                  .groupBy("client_id").agg(F.count("category").alias("categories")))
    out = totals.join(categories, "client_id", "left")
    return out.select("client_id", "revenue", "transactions",
                      F.try_divide(F.col("revenue").cast("double"), F.col("transactions")).alias("ticket"),
                      F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
                      "products")


def loyal_customers(metrics: DataFrame, dim_customer: DataFrame, min_categories: int = 3,
                    k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest rounded ticket among those buying
    from at least ``min_categories`` categories (ties by id)."""
    ticket = F.round(F.try_divide(F.col("revenue"), F.col("transactions").cast("decimal(20,0)")), 2)
    eligible = metrics.filter(F.col("categories") >= min_categories).withColumn("_ticket", ticket)
    best = top_k(eligible, [F.col("_ticket").desc(), F.col("client_id").asc()], k)
    names = dim_customer.groupBy(F.col("id").alias("client_id")).agg(F.min("name").alias("name"))
    named = best.join(names, "client_id", "left")
    return named.select("rank", "client_id", "name", F.col("_ticket").cast("double").alias("ticket"),
                        "revenue", "transactions", "categories")


def loyal_category_mix(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       loyal: DataFrame) -> DataFrame:
    """Units and sales per product category bought by the loyal customers."""
    per_cp = fact_sales.groupBy("client_id", "product_id").agg(F.sum("quantity").alias("u"), F.count(F.lit(1)).alias("n"))
    sales = known_sales(restrict_to_cohort(per_cp, loyal, "client_id"), dim_customer, dim_product)
    per_product = sales.groupBy("product_id").agg(F.sum("u").alias("u"), F.sum("n").alias("n"))
    cats = dim_product.select(F.col("id").alias("product_id"), "category").distinct()
    return per_product.join(cats, "product_id").groupBy("category").agg(
        F.sum("u").cast("bigint").alias("units"), F.sum("n").cast("bigint").alias("sales"))


def customer_profitability(txn: DataFrame) -> DataFrame:
    """Per customer: revenue, profit, losing sales, transactions, margin, class."""
    agg = txn.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.sum("total_amount").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.count_if(F.col("profit") < 0).alias("loss_count"),
        F.count(F.lit(1)).alias("transactions"))
    return agg.select("client_id", "revenue", "profit", "loss_count", "transactions",
                      safe_divide("profit", "revenue").alias("margin"),
                      profit_class("profit").alias("profit_class"))


def profit_contribution(profitability: DataFrame) -> DataFrame:
    """Per profit class: customers, their share, and their share of net profit."""
    classes = profitability.filter(F.col("profit_class").isNotNull())
    per = classes.groupBy("profit_class").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"))
    n_all = classes.agg(F.count(F.lit(1))).scalar()
    p_all = classes.agg(F.sum("profit")).scalar()
    return per.select("profit_class", "customers",
                      F.try_divide(F.col("customers").cast("double"), n_all).alias("customer_share"),
                      "profit",
                      F.try_divide(F.col("profit").cast("double"), p_all.cast("double")).alias("profit_share"))


def customer_activity(txn: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer (unknown ones kept): transactions, units, revenue, net loss."""
    agg = txn.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").alias("revenue"),
        (-F.sum("profit")).cast("decimal(28,2)").alias("net_loss"))
    names = dim_customer.groupBy(F.col("id").alias("client_id")).agg(F.min("name").alias("name"))
    out = agg.join(names, "client_id", "left")
    return out.select("client_id", "name", "transactions", "units", "revenue", "net_loss")


def customer_sales_ranking(fact_sales: DataFrame) -> DataFrame:
    """Every customer ranked by sales, then revenue, then id."""
    agg = fact_sales.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("revenue"))
    ranked = rank_all(agg, [F.col("sales").desc(), F.col("revenue").desc_nulls_last(),
                            F.col("client_id").asc()])
    return ranked.select("rank", "client_id", "sales", "revenue")


def product_sale_counts(fact_sales: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Every product ranked by number of sales, with units and name."""
    agg = fact_sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("quantity").cast("bigint").alias("units"))
    ranked = rank_all(agg, [F.col("sales").desc(), F.col("product_id").asc()])
    named = ranked.join(product_names(dim_product), "product_id", "left")
    return named.select("rank", "product_id", "name", "sales", "units")


# ------------------------------------------------------------------ geography

def _per_client(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("rev"))


def sales_by_state(fact_sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Sale count and revenue per customer state (known customers only)."""
    joined = star_join(_per_client(fact_sales), [(dim_customer.select("id", "state"), "client_id", "id")])
    return joined.groupBy("state").agg(F.sum("n").cast("bigint").alias("sales"),
                                       F.sum("rev").cast("decimal(20,2)").alias("revenue"))


def top_reference_cities(fact_sales: DataFrame, dim_customer: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` reference cities with the highest revenue."""
    joined = star_join(_per_client(fact_sales), [(dim_customer.select("id", "reference_city"), "client_id", "id")])
    per_city = joined.filter(F.col("reference_city").isNotNull()).groupBy("reference_city").agg(
        F.sum("n").cast("bigint").alias("sales"), F.sum("rev").cast("decimal(20,2)").alias("revenue"))
    best = top_k(per_city, [F.col("revenue").desc_nulls_last(), F.col("reference_city").asc()], k)
    return best.select("rank", "reference_city", "sales", "revenue")


def customers_by_geo(dim_customer: DataFrame) -> DataFrame:
    """Customers per state, city and reference city (NULL is its own group)."""
    levels = ("state", "city", "reference_city")
    long = dim_customer.select(F.explode(F.array(*[
        F.struct(F.lit(lv).alias("level"), F.col(lv).alias("value")) for lv in levels])).alias("s"))
    return long.groupBy("s.level", "s.value").agg(F.count(F.lit(1)).alias("customers"))


# ------------------------------------------------------------------- calendar

def daily_summary(spark: SparkSession, txn: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Per calendar day: revenue, profit, orders, ticket, margin and cost.

    Silent days are zeros; ticket and margin are 0 when their divisor is 0.
    The sales are aggregated per day first; the calendar is one row per day.
    """
    per_day = (txn.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
               .groupBy(F.col("sale_date").alias("date"))
               .agg(F.sum("total_amount").alias("revenue"), F.sum("profit").alias("profit"),
                    F.count(F.lit(1)).alias("orders")))
    days = date_spine(spark, start, end).join(per_day, "date", "left")
    rev = F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)")
    prof = F.coalesce(F.col("profit"), F.lit(0)).cast("decimal(28,2)")
    out = days.select("date", rev.alias("revenue"), prof.alias("profit"),
                      F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))
    return out.select(
        "date", "revenue", "profit", "orders",
        F.coalesce(F.try_divide(F.col("revenue").cast("double"), F.col("orders")), F.lit(0.0)).alias("ticket"),
        F.coalesce(F.try_divide(F.col("profit").cast("double"), F.col("revenue").cast("double")),
                   F.lit(0.0)).alias("margin"),
        (F.col("revenue") - F.col("profit")).cast("decimal(29,2)").alias("cost"))


def yearly_summary(daily: DataFrame) -> DataFrame:
    """Revenue and profit per year and in total, with per-day averages."""
    agg = daily.withColumn("y", F.year("date")).rollup("y").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.count(F.lit(1)).alias("days"),
        F.grouping("y").alias("_g"))
    return agg.select(
        F.when(F.col("_g") == 1, F.lit("Total")).otherwise(F.col("y").cast("string")).alias("year"),
        "revenue", "profit", "days",
        F.try_divide(F.col("revenue").cast("double"), F.col("days")).alias("avg_daily_revenue"),
        F.try_divide(F.col("profit").cast("double"), F.col("days")).alias("avg_daily_profit"))


def daily_revenue(spark: SparkSession, fact_sales: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Every calendar day with its revenue (0 when silent) and whether it had sales."""
    per_day = (fact_sales.filter(F.col("sale_date").between(F.lit(start), F.lit(end)))
               .groupBy(F.col("sale_date").alias("date"))
               .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("n")))
    days = date_spine(spark, start, end).join(per_day, "date", "left")
    return days.select("date",
                       F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
                       F.col("n").isNotNull().alias("has_sales"),
                       day_of_week_sunday0("date").alias("day_of_week"),
                       day_name_pt("date").alias("day_name"))


def _weekday_stats(days: DataFrame) -> DataFrame:
    return days.groupBy("day_of_week", "day_name").agg(
        F.count(F.lit(1)).alias("days_all"),
        F.avg("revenue").alias("mean_all"),
        F.count_if("has_sales").alias("days_obs"),
        F.avg(F.when(F.col("has_sales"), F.col("revenue"))).alias("mean_obs"))


def _round2(c):
    return F.round(c, 2).cast("double")


def weekday_average(spark: SparkSession, fact_sales: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Mean daily revenue per weekday over the calendar, silent days as zero."""
    s = _weekday_stats(daily_revenue(spark, fact_sales, start, end))
    return s.select("day_of_week", "day_name", F.col("days_all").alias("days"),
                    _round2(F.col("mean_all")).alias("avg_revenue"))


def weekday_average_observed(spark: SparkSession, fact_sales: DataFrame, start=PERIOD_START,
                             end=PERIOD_END) -> DataFrame:
    """Mean daily revenue per weekday over the days that had sales."""
    s = _weekday_stats(daily_revenue(spark, fact_sales, start, end)).filter(F.col("days_obs") > 0)
    return s.select("day_of_week", "day_name", F.col("days_obs").alias("days"),
                    _round2(F.col("mean_obs")).alias("avg_revenue"))


def weekday_bias(spark: SparkSession, fact_sales: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """How much ignoring silent days inflates each weekday's mean revenue."""
    s = _weekday_stats(daily_revenue(spark, fact_sales, start, end))
    return s.select("day_of_week", "day_name", _round2(F.col("mean_obs") - F.col("mean_all")).alias("bias"))


def silent_days(spark: SparkSession, fact_sales: DataFrame, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Calendar days in the period with no sale at all."""
    return missing_days(spark, fact_sales, "sale_date", start, end).select(
        "date", day_of_week_sunday0("date").cast("int").alias("day_of_week"), day_name_pt("date").alias("day_name"))


def daily_rolling_means(daily: DataFrame) -> DataFrame:
    """Trailing 7- and 30-day means of revenue, profit, margin and cost.

    ``daily`` is one row per day of the period, so the windows are bounded
    by the calendar and the means are NULL until a window is full.
    """
    cols = [("revenue", 7), ("revenue", 30), ("profit", 7), ("profit", 30),
            ("margin", 7), ("margin", 30), ("cost", 30)]
    return daily.select("date", *[rolling_mean(c, [], "date", n).alias(f"{c}_ma{n}") for c, n in cols])


def margin_vs_rate(rolling: DataFrame, dim_exchange_rate: DataFrame) -> DataFrame:
    """The 30-day mean margin beside each day's exchange rate."""
    return rolling.select("date", "margin_ma30").join(
        F.broadcast(dim_exchange_rate.select("date", "usd_to_brl")), "date", "left")


def monthly_kpis(txn: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue, cost, profit and margin per month and product category."""
    per = (txn.filter(F.col("sale_date").isNotNull())
           .groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), "product_id")
           .agg(F.sum("total_amount").alias("rev"), F.sum("profit").alias("prof")))
    joined = per.join(product_categories(dim_product), "product_id", "left")
    agg = joined.groupBy("year", "month", "category").agg(
        F.sum("rev").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("prof"), F.lit(0)).cast("decimal(28,2)").alias("profit"))
    return agg.select("year", "month", "category", "revenue",
                      (F.col("revenue") - F.col("profit")).cast("decimal(29,2)").alias("cost"),
                      "profit",
                      safe_divide("profit", "revenue").alias("margin"))


# The groupings of :func:`kpi_summary`, by level name: the dashboard's overall
# figures, its period, category and state slicers, and year by category.
KPI_LEVELS: dict[str, tuple[str, ...]] = {
    "total": (),
    "year": ("year",),
    "quarter": ("year", "quarter"),
    "category": ("category",),
    "state": ("state",),
    "year_category": ("year", "category"),
}
_KPI_DIMS = ("year", "quarter", "category", "state")


def kpi_summary(txn: DataFrame, dim_product: DataFrame, dim_customer: DataFrame,
                levels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Sales, revenue, cost, profit and margin overall and per grouping, in one pass.

    Over costed sales with a sale date.  Category comes from the product
    dimension and state from the customer dimension (NULL when unknown).
    Sales are first summed per (year, quarter, product, customer), which
    combines a hot product or customer map-side, then labelled with their
    category and state and reduced to (year, quarter, category, state);
    the groupings are ``GROUPING SETS`` over that small table, so every
    level comes from the same single shuffle of the sales.  ``level`` names
    the grouping; dimensions outside it are NULL.
    """
    levels = levels or KPI_LEVELS
    dated = txn.filter(F.col("sale_date").isNotNull())
    per = dated.groupBy(F.year("sale_date").alias("year"), F.quarter("sale_date").alias("quarter"),
                        "product_id", "client_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total_amount").alias("_rev"), F.sum("profit").alias("_prof"))
    states = (dim_customer.filter(F.col("id").isNotNull())
              .groupBy(F.col("id").alias("client_id")).agg(F.min("state").alias("state")))
    labelled = (per.join(product_categories(dim_product), "product_id", "left")
                .join(states, "client_id", "left"))
    cells = labelled.groupBy(*_KPI_DIMS).agg(
        F.sum("_n").alias("_n"), F.sum("_rev").alias("_rev"), F.sum("_prof").alias("_prof"))
    sets = [[F.col(c) for c in dims] for dims in levels.values()]
    grouped = cells.groupingSets(sets, *_KPI_DIMS).agg(
        F.grouping_id(*_KPI_DIMS).alias("_gid"),
        F.sum("_n").cast("bigint").alias("sales"),
        F.sum("_rev").cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("_prof"), F.lit(0)).cast("decimal(28,2)").alias("profit"))
    # grouping_id sets bit (n - 1 - i) when the i-th dimension is not grouped
    width = len(_KPI_DIMS)
    label = None
    for name, dims in levels.items():
        gid = sum(1 << (width - 1 - i) for i, d in enumerate(_KPI_DIMS) if d not in dims)
        label = (F.when(F.col("_gid") == gid, F.lit(name)) if label is None
                 else label.when(F.col("_gid") == gid, F.lit(name)))
    return grouped.select(
        label.alias("level"), F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "category", "state", "sales", "revenue",
        (F.col("revenue") - F.col("profit")).cast("decimal(29,2)").alias("cost"), "profit",
        safe_divide("profit", "revenue").alias("margin"))


# ------------------------------------------------------------------ catalogue

def category_price_stats(dim_product: DataFrame) -> DataFrame:
    """Products, mean, median (interpolated) and maximum list price per category."""
    base = dim_product.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("sale_price").cast("double").alias("avg_price"),
        F.max("sale_price").alias("max_price"))
    med = exact_quantiles(dim_product, "sale_price", [0.5], ["category"]).select(
        "category", F.col("value").alias("median_price"))
    out = base.join(med, base["category"].eqNullSafe(med["category"]), "left").drop(med["category"])
    return out.select("category", "products", "avg_price", "median_price", "max_price")


def pareto_share(fact_sales: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Share of all sales held by the top ``fraction`` of products by sale count.

    Per-product counts are reduced to a distribution ``count -> products``
    (at most about sqrt(2 * sales) rows), and the top products are taken
    from its cumulative sum, so no step sorts all products in one task.
    """
    per_product = fact_sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("c"))
    n = per_product.agg(F.count(F.lit(1))).scalar()
    total = per_product.agg(F.sum("c")).scalar()
    k = F.floor(n * F.lit(fraction))
    dist = per_product.groupBy("c").agg(F.count(F.lit(1)).alias("m"))
    w = Window.orderBy(F.col("c").desc()).rowsBetween(Window.unboundedPreceding, -1)
    taken = dist.withColumn("_before", F.coalesce(F.sum("m").over(w), F.lit(0)))
    take = F.greatest(F.lit(0), F.least(F.col("m"), k - F.col("_before")))
    top_sales = taken.agg(F.coalesce(F.sum(take * F.col("c")), F.lit(0)).cast("bigint").alias("v")).scalar()
    one = fact_sales.sparkSession.range(1)
    return one.select(n.alias("products"), k.cast("bigint").alias("top_products"),
                      top_sales.alias("top_sales"), F.coalesce(total, F.lit(0)).cast("bigint").alias("total_sales"),
                      F.try_divide(top_sales.cast("double"), total.cast("double")).alias("share"))


def sales_per_product_histogram(fact_sales: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of sale counts per product."""
    counts = fact_sales.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("c"))
    return equal_width_histogram(counts, "c", bins)


# ------------------------------------------------------------------- lookups

def sale_rate_asof(fact_sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Each dated sale with the last quote on or before its date, however far back.

    The quotes are forward-filled over a day spine from the first to the
    last quote, which turns the inequality lookup into an equi-join on the
    day; a sale after the last quote takes the last quote.  The spine has
    one row per day of the quote feed's span; adaptive execution picks the
    join from its size.
    """
    spark = fact_sales.sparkSession
    dated = fact_sales.filter(F.col("sale_date").isNotNull()).select("id", "sale_date")
    quotes = rates.filter(F.col("date").isNotNull()).select("date", "usd_to_brl")
    first = quotes.agg(F.min("date")).scalar()
    latest = quotes.agg(F.max_by(F.struct(F.col("date").alias("quote_date"), "usd_to_brl"), "date")).scalar()
    spine = spark.range(1).select(
        F.explode(F.sequence(first, latest.getField("quote_date"), F.expr("INTERVAL 1 DAY"))).alias("day"))
    marked = spine.join(quotes.select(F.col("date").alias("day"), F.col("date").alias("quote_date"),
                                      "usd_to_brl"), "day", "left")
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quote = F.when(F.col("quote_date").isNotNull(), F.struct("quote_date", "usd_to_brl"))
    filled = marked.select(F.col("day").alias("sale_date"), F.last(quote, ignorenulls=True).over(w).alias("_q"))
    joined = dated.join(filled, "sale_date", "left")
    q = F.when(F.col("sale_date") > latest.getField("quote_date"), latest).otherwise(F.col("_q"))
    return joined.select("id", "sale_date", q.getField("quote_date").alias("quote_date"),
                         q.getField("usd_to_brl").alias("usd_to_brl"))


def repeatable_sample(fact_sales: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """``n`` sales chosen by a seeded hash of their id: same seed, same rows.

    Every row has the same chance whatever its position in storage, and the
    choice is a per-task top-n merged into one small result.
    """
    key = F.xxhash64(F.lit(seed), F.col("id"))
    return fact_sales.orderBy(key, F.col("id")).limit(n)
