"""Profiles and checks of the raw, silver and gold tables.

Every check returns a DataFrame of metrics or offending rows; the layer
validations fuse their row rules into one aggregation per table and return
``(table_name, check, violations, passed)`` rows.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import DAY_FIRST_DASH_SHAPE, ISO_DATE_SHAPE
from tidewater.functions.text import REVIEW_NEEDED, UNKNOWN_CATEGORY, blank_to_null, pack_texts, unpack_texts
from tidewater.operators.checks import (
    check_not_null,
    check_unique,
    compare_cardinality,
    format_census,
    parse_failures,
    table_overview,
    validate_layer,
    value_counts,
)
from tidewater.operators.joins import orphan_keys
from tidewater.operators.profiling import (
    approx_quantiles,
    check_rows,
    column_profile,
    describe_numeric,
    duplicate_rows,
    iqr_fence,
)
from tidewater.plans.bronze import SALES_TEXT_COLUMNS, is_empty_sales_line, non_empty_sales

AS_OF = _dt.date(2025, 1, 1)


def empty_sales_rows(sales_raw: DataFrame) -> DataFrame:
    """Empty lines of the sales file: all, all-NULL and blank (whitespace)."""
    all_null = F.lit(True)
    for c in SALES_TEXT_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    agg = sales_raw.agg(F.count_if(is_empty_sales_line()).alias("empty_lines"),
                        F.count_if(all_null).alias("all_null_lines"))
    return agg.select("empty_lines", "all_null_lines",
                      (F.col("empty_lines") - F.col("all_null_lines")).alias("blank_lines"))


def sales_overview(sales_raw: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """One-row profile: line counts, date range and total amount range and mean."""
    raw = sales_raw.agg(F.count(F.lit(1)).alias("lines"),
                        F.count_if(is_empty_sales_line()).alias("empty_lines"))
    s = table_overview(silver_sales, "sale_date", "total")
    names = {"rows": "sales", "first_date": "first_date", "last_date": "last_date",
             "min_value": "min_total", "max_value": "max_total", "mean_value": "mean_total"}
    return raw.select(
        "lines", "empty_lines", F.lit(len(sales_raw.columns)).cast("int").alias("columns"),
        *[s.select(metric).scalar().alias(name) for metric, name in names.items()])


def sales_column_profile(sales_raw: DataFrame, approximate: bool = False) -> DataFrame:
    """Per column of the sales file: type, non-NULL, NULL and distinct counts."""
    prof = column_profile(sales_raw, approximate=approximate)
    name = "approx_distinct" if approximate else "distinct_values"
    return prof.select("column_name", "data_type", "non_null", "nulls", F.col("distinct").alias(name))


def duplicate_sales_rows(sales_raw: DataFrame) -> DataFrame:
    """Groups of identical sales lines with the number of extra copies.

    Lines are compared with their texts packed into one field, which takes less memory.
    """
    packed = duplicate_rows(sales_raw.select("ingested_at", pack_texts(SALES_TEXT_COLUMNS).alias("line")))
    return unpack_texts(packed, "line", SALES_TEXT_COLUMNS).select(*sales_raw.columns, "copies")


def duplicate_sale_ids(sales_raw: DataFrame) -> DataFrame:
    """Trimmed sale ids on two or more non-empty lines, with their distinct versions."""
    lines = non_empty_sales(sales_raw).withColumn("_id", F.trim("id")).filter(F.col("_id") != "")
    versions = lines.groupBy("_id", *sales_raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("_id").agg(F.sum("_n").alias("lines"), F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("lines") >= 2).select(F.col("_id").alias("id"), "lines", "versions")


def sale_date_format_census(sales_raw: DataFrame) -> DataFrame:
    """Lines per date shape (``iso``, ``dmy``, ``null``, ``other``) and text length."""
    return format_census(non_empty_sales(sales_raw), "sale_date",
                         {"iso": ISO_DATE_SHAPE, "dmy": DAY_FIRST_DASH_SHAPE})


def sale_date_parse_failures(sales_raw: DataFrame) -> DataFrame:
    """For each candidate format, how many non-NULL sales dates it cannot read."""
    return parse_failures(non_empty_sales(sales_raw), "sale_date",
                          [("yyyy-MM-dd", ISO_DATE_SHAPE), ("dd-MM-yyyy", DAY_FIRST_DASH_SHAPE)])


def sales_total_stats(silver_sales: DataFrame) -> DataFrame:
    """count, mean, deviation, min, quartiles and max of quantity and total."""
    return describe_numeric(silver_sales, ["qtd", "total"])


def approx_sales_total_quantiles(silver_sales: DataFrame,
                                 probs=(0.01, 0.25, 0.5, 0.75, 0.99)) -> DataFrame:
    """Approximate percentiles of the sale total (rank error about 1e-4)."""
    return approx_quantiles(silver_sales.filter(F.col("total").isNotNull()), "total", list(probs))


def unit_price_outliers(silver_sales: DataFrame, k: float = 1.5) -> DataFrame:
    """Sales whose unit price (total / quantity) is above the upper IQR fence."""
    priced = silver_sales.filter((F.col("qtd") > 0) & F.col("total").isNotNull()).select(
        "id", (F.col("total").cast("double") / F.col("qtd")).alias("unit_price"))
    fence = iqr_fence(priced, "unit_price", k)
    return priced.filter(F.col("unit_price") > fence).select("id", "unit_price", fence.alias("fence"))


def sales_range_check(silver_sales: DataFrame, as_of=AS_OF) -> DataFrame:
    """Ranges and counts of NULL, non-positive, negative and future values."""
    q, t, d = F.col("qtd"), F.col("total"), F.col("sale_date")
    return silver_sales.agg(
        F.min(q).alias("qty_min"), F.max(q).alias("qty_max"),
        F.count_if(q.isNull()).alias("qty_nulls"), F.count_if(q <= 0).alias("qty_non_positive"),
        F.min(t).alias("total_min"), F.max(t).alias("total_max"),
        F.avg(t).cast("double").alias("total_mean"),
        F.count_if(t.isNull()).alias("total_nulls"), F.count_if(t < 0).alias("total_negative"),
        F.min(d).alias("date_min"), F.max(d).alias("date_max"),
        F.count_if(d.isNull()).alias("date_nulls"), F.count_if(d > F.lit(as_of)).alias("date_future"))


def revenue_reconciliation(silver_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Total revenue and rows in silver sales and in the gold fact."""
    s = silver_sales.agg(F.count(F.lit(1)).alias("rows_silver"),
                         F.sum("total").cast("decimal(20,2)").alias("silver_total"))
    g = fact_sales.agg(F.count(F.lit(1)).alias("rows_gold"),
                       F.sum("total_amount").cast("decimal(20,2)").alias("gold_total"))
    rows_gold = g.select("rows_gold").scalar()
    gold_total = g.select("gold_total").scalar()
    return s.select("rows_silver", rows_gold.alias("rows_gold"), "silver_total",
                    gold_total.alias("gold_total"),
                    (gold_total - F.col("silver_total")).cast("decimal(21,2)").alias("difference"))


# ------------------------------------------------------------------ catalogue

def category_spelling_counts(products_raw: DataFrame) -> DataFrame:
    """Lines and share per raw category spelling (NULL its own row)."""
    counts = value_counts(products_raw, ["actual_category"], normalize=True)
    return counts.select("actual_category", F.col("count").alias("lines"), "share")


def category_review_list(mapping: DataFrame, products_raw: DataFrame) -> DataFrame:
    """Raw spellings no rule recognises, with the catalogue lines that use them."""
    review = mapping.filter(F.col("clean_category") == REVIEW_NEEDED).select("raw_category")
    lines = products_raw.groupBy(F.col("actual_category").alias("_raw")).agg(F.count(F.lit(1)).alias("lines"))
    joined = review.join(lines, review["raw_category"].eqNullSafe(lines["_raw"]), "left")
    return joined.select("raw_category", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"))


def category_cardinality_change(products_raw: DataFrame, silver_products: DataFrame,
                                dim_product: DataFrame) -> DataFrame:
    """Distinct category values in the raw, silver and gold catalogue."""
    gold = dim_product.agg(F.count_distinct("category")).scalar()
    return compare_cardinality(products_raw, silver_products, "actual_category").select(
        F.col("before_distinct").alias("raw_distinct"), F.col("after_distinct").alias("silver_distinct"),
        gold.alias("gold_distinct"))


def same_day_cost_conflicts(silver_costs: DataFrame) -> DataFrame:
    """Products with several different prices starting on the same day."""
    dated = silver_costs.filter(F.col("start_date").isNotNull())
    prices = dated.filter(F.col("usd_price").isNotNull()).select("product_id", "start_date", "usd_price").distinct()
    per = prices.groupBy("product_id", "start_date").agg(
        F.count(F.lit(1)).alias("prices"), F.min("usd_price").alias("min_price"),
        F.max("usd_price").alias("max_price"))
    return per.filter(F.col("prices") >= 2)


# ------------------------------------------------------------------ customers

def contact_pattern_check(silver_customers: DataFrame) -> DataFrame:
    """Customers whose location starts with a state code or whose e-mail is malformed."""
    loc, email = F.col("location"), F.col("email")
    first = F.split_part(loc, F.lit(","), F.lit(1))
    rules = F.array(
        F.when(F.length(first) == 2, F.struct(F.lit("location_starts_with_state").alias("rule"),
                                              loc.alias("value"))),
        F.when(email.contains("#"), F.struct(F.lit("email_hash").alias("rule"), email.alias("value"))),
        F.when(email.isNotNull() & ~email.contains("@"),
               F.struct(F.lit("email_no_at").alias("rule"), email.alias("value"))),
    )
    broken = silver_customers.select("code", F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("r"))
    return broken.select("code", "r.rule", "r.value")


# ------------------------------------------------------------------ key checks

def orphan_sale_keys(fact_sales: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Client and product keys used by sales that no dimension knows."""
    def orphans(key: str, dim: DataFrame, kind: str) -> DataFrame:
        return orphan_keys(fact_sales, dim, key, "id").select(
            F.lit(kind).alias("kind"), "key_value", F.col("rows").alias("sales"))
    return orphans("client_id", dim_customer, "client").unionByName(orphans("product_id", dim_product, "product"))


def price_discrepancies(fact_sales: DataFrame, dim_product: DataFrame, tolerance: str = "1.00") -> DataFrame:
    """Sales whose total differs from quantity x list price by more than the tolerance.

    A product that is listed at several prices counts with the lowest, so a sale comes once.
    """
    prices = dim_product.groupBy(F.col("id").alias("product_id")).agg(F.min("sale_price").alias("sale_price"))
    joined = fact_sales.join(prices, "product_id")
    expected = (F.col("quantity").cast("decimal(10,0)") * F.col("sale_price")).cast("decimal(21,2)")
    diff = (F.col("total_amount") - F.col("expected")).cast("decimal(22,2)")
    out = joined.withColumn("expected", expected).withColumn("difference", diff)
    return out.filter(F.abs(F.col("difference")) > F.lit(tolerance).cast("decimal(10,2)")).select(
        "id", "product_id", "quantity", "total_amount", "sale_price", "expected", "difference")


def _count_rows(df: DataFrame):
    return df.agg(F.count(F.lit(1))).scalar()


def _orphan_rows(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, null_is_orphan: bool = False):
    return orphan_keys(child, parent, child_key, parent_key, null_is_orphan).agg(F.sum("rows")).scalar()


def validate_bronze(bronze: dict[str, DataFrame]) -> DataFrame:
    """Bronze checks: keys present and unique, sales refer to known keys.

    Values are compared as trimmed text, empty text counting as NULL.  Every table is read once:
    per key value, the rows that own it and the sales that refer to it are counted together, and
    all checks are sums over those counts.
    """
    # (column, key that its values belong to, whether it is that key)
    tables = {
        "sales_raw": (("id", 0, True), ("id_client", 1, False), ("id_product", 2, False)),
        "customers_raw": (("code", 1, True),),
        "products_raw": (("code", 2, True),),
    }
    values = reduce(DataFrame.unionByName, [
        bronze[table].select(F.inline(F.array(*[F.struct(F.lit(key).alias("key"), blank_to_null(c).alias("value"), F.lit(own).alias("own"))
                                                for c, key, own in columns])))
        for table, columns in tables.items()])
    per_value = values.groupBy("key", "value").agg(F.count_if("own").alias("owners"), F.count_if(~F.col("own")).alias("sales"))
    missing = F.col("value").isNull()

    def of(key: int) -> Column:
        return F.col("key") == key

    def null(key: int) -> Column:
        return F.sum(F.when(of(key) & missing, F.col("owners")))

    def duplicate(key: int) -> Column:
        return F.count_if(of(key) & ~missing & (F.col("owners") > 1))

    def orphan(key: int) -> Column:
        return F.sum(F.when(of(key) & ~missing & (F.col("owners") == 0), F.col("sales")))

    checks = [
        ("sales_raw", "null_id", null(0)),
        ("sales_raw", "duplicate_id", duplicate(0)),
        ("sales_raw", "orphan_client", orphan(1)),
        ("sales_raw", "orphan_product", orphan(2)),
        ("customers_raw", "null_code", null(1)),
        ("customers_raw", "duplicate_code", duplicate(1)),
        ("products_raw", "null_code", null(2)),
        ("products_raw", "duplicate_code", duplicate(2)),
    ]
    sums = per_value.agg(*[count.alias(f"c{i}") for i, (*_, count) in enumerate(checks)])
    return sums.select(F.inline(F.array(*[check_rows(table, check, F.col(f"c{i}")) for i, (table, check, _) in enumerate(checks)])))


def validate_silver(customers: DataFrame, products: DataFrame, costs: DataFrame, sales: DataFrame) -> DataFrame:
    """Silver checks: leftover dirty text, duplicate keys, same-day costs, orphans, impossible values."""
    first = F.split_part(F.col("location"), F.lit(","), F.lit(1))
    cust = customers.agg(
        F.count_if(F.length(first) == 2).alias("loc"),
        F.count_if(F.col("email").contains("#") | (F.col("email").isNotNull() & ~F.col("email").contains("@")))
        .alias("email"))
    same_day = costs.groupBy("product_id", "start_date").count().filter("count > 1")
    cost_orphans = orphan_keys(costs, products, "product_id", "code", null_is_orphan=True)
    sales_checks = sales.agg(
        F.count_if(F.col("sale_date").isNull()).alias("null_date"),
        F.count_if((F.col("qtd") <= 0) | (F.col("total") <= 0)).alias("non_positive"))
    spark = sales.sparkSession
    checks = [
        ("customers", "location_starts_with_state", cust.select("loc").scalar()),
        ("customers", "bad_email", cust.select("email").scalar()),
        ("products", "duplicate_code", _count_rows(check_unique(products, ["code"]))),
        ("costs", "same_day", _count_rows(same_day)),
        ("costs", "orphan_product", _count_rows(cost_orphans)),
        ("sales", "null_date", sales_checks.select("null_date").scalar()),
        ("sales", "orphan_client", _orphan_rows(sales, customers, "id_client", "code")),
        ("sales", "orphan_product", _orphan_rows(sales, products, "id_product", "code")),
        ("sales", "non_positive", sales_checks.select("non_positive").scalar()),
    ]
    return validate_layer(spark, checks)


def validate_gold(gold: dict[str, DataFrame], silver_sales: DataFrame) -> DataFrame:
    """Gold checks: unique keys, missing rates, revenue reconciled, orphans, price discrepancies."""
    dc, dp, dr = gold["dim_customer"], gold["dim_product"], gold["dim_exchange_rate"]
    fc, fs = gold["fact_costs"], gold["fact_sales"]

    def dup_ids(df: DataFrame):
        return _count_rows(check_unique(df, ["id"]))

    gold_total = fs.agg(F.sum("total_amount")).scalar()
    silver_total = silver_sales.agg(F.sum("total")).scalar()
    mismatch = F.when(~gold_total.eqNullSafe(silver_total), F.lit(1)).otherwise(F.lit(0))
    spark = fs.sparkSession
    checks = [
        ("dim_customer", "duplicate_id", dup_ids(dc)),
        ("dim_product", "duplicate_id", dup_ids(dp)),
        ("dim_product", "unknown_category",
                   _count_rows(dp.filter(F.col("category").isin(UNKNOWN_CATEGORY, REVIEW_NEEDED)))),
        ("dim_exchange_rate", "null_rate", _count_rows(check_not_null(dr, ["usd_to_brl"]))),
        ("fact_costs", "duplicate_id", dup_ids(fc)),
        ("fact_sales", "duplicate_id", dup_ids(fs)),
        ("fact_sales", "revenue_mismatch", mismatch),
        ("fact_sales", "orphan_client", _orphan_rows(fs, dc, "client_id", "id", null_is_orphan=True)),
        ("fact_sales", "orphan_product", _orphan_rows(fs, dp, "product_id", "id", null_is_orphan=True)),
        ("fact_sales", "price_discrepancy", _count_rows(price_discrepancies(fs, dp))),
    ]
    return validate_layer(spark, checks)

