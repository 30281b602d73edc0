"""Bronze layer: the five raw sources as all-text tables.

Values are kept unchanged; the only rows removed are empty sales lines, and
the nested import-cost records are flattened to one row per price entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.text import is_blank

SALES_TEXT_COLUMNS: tuple[str, ...] = ("id", "id_client", "id_product", "qtd", "total", "sale_date")

# Names of the bronze tables, in load order.
BRONZE_TABLES: tuple[str, ...] = (
    "customers_raw", "products_raw", "sales_raw", "costs_raw", "exchange_rate",
)


def is_empty_sales_line(columns=SALES_TEXT_COLUMNS):
    """True when every text field of a sales line is NULL or whitespace."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_blank(c)
    return cond


def non_empty_sales(sales_raw: DataFrame) -> DataFrame:
    """The sales lines that carry at least one non-blank text field."""
    return sales_raw.filter(~is_empty_sales_line())


def bronze_customers(crm_customers: DataFrame) -> DataFrame:
    return crm_customers.select(*[F.col(c).cast("string").alias(c)
                                  for c in ("full_name", "location", "code", "email")])


def bronze_products(products_raw: DataFrame) -> DataFrame:
    return products_raw.select(*[F.col(c).cast("string").alias(c)
                                 for c in ("name", "price", "code", "actual_category")])


def bronze_sales(sales_raw: DataFrame) -> DataFrame:
    return non_empty_sales(sales_raw).select(
        *SALES_TEXT_COLUMNS, F.col("ingested_at").cast("string").alias("ingested_at"))


def bronze_costs(import_costs: DataFrame) -> DataFrame:
    """One text row per price-history entry; empty histories give no row."""
    return import_costs.select(
        F.col("product_id").cast("string").alias("product_id"),
        "product_name", "category",
        F.inline("historic_data"),
    ).select("product_id", "product_name", "category",
             F.col("start_date").cast("string").alias("start_date"),
             F.col("usd_price").cast("string").alias("usd_price"))


def bronze_exchange_rate(usd_brl_quotes: DataFrame) -> DataFrame:
    return usd_brl_quotes.select(F.col("data").alias("date"), F.col("valor").alias("usd_to_brl"))


def bronze_tables(sales_raw: DataFrame, crm_customers: DataFrame, products_raw: DataFrame,
                  import_costs: DataFrame, usd_brl_quotes: DataFrame) -> dict[str, DataFrame]:
    """All five bronze tables, keyed by their bronze names."""
    return {
        "customers_raw": bronze_customers(crm_customers),
        "products_raw": bronze_products(products_raw),
        "sales_raw": bronze_sales(sales_raw),
        "costs_raw": bronze_costs(import_costs),
        "exchange_rate": bronze_exchange_rate(usd_brl_quotes),
    }
