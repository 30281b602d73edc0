"""The warehouse as lazy DataFrames, from raw tables to costed sales.

:class:`Warehouse` builds each layer on demand from a folder of raw tables
(or from DataFrames handed to it), so a report only plans the part of the
chain it reads.  :func:`build_warehouse` materialises all layers through the
versioned :class:`~tidewater.sources.store.TableStore`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import bronze, gold, silver
from tidewater.sources.raw import RAW_TABLES, read_raw
from tidewater.sources.store import TableStore


class Warehouse:
    """Raw, silver and gold tables of one set of inputs, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str | None = None,
                 raw: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._raw = dict(raw or {})

    @classmethod
    def from_tables(cls, spark: SparkSession, **raw: DataFrame) -> "Warehouse":
        """A warehouse over raw DataFrames given by name (for tests and pipelines)."""
        return cls(spark, None, raw)

    @classmethod
    def from_store(cls, store: TableStore) -> "Warehouse":
        """A warehouse over the published silver and gold tables, so reports clean nothing again."""
        wh = cls(store.spark)
        silver_names = {f"silver_{n}": n for n in ("customers", "products", "sales", "costs", "exchange_rate")}
        gold_names = ("dim_customer", "category_mapping", "dim_product", "dim_date", "dim_exchange_rate",
                      "fact_costs", "fact_sales")
        for attribute, table in silver_names.items():
            wh.__dict__[attribute] = store.read("silver", table)
        for table in gold_names:
            wh.__dict__[table] = store.read("gold", table)
        return wh

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            if self.source_dir is None:
                raise KeyError(f"raw table {name} was not given")
            self._raw[name] = read_raw(self.spark, self.source_dir, name)
        return self._raw[name]

    # raw ------------------------------------------------------------------
    @property
    def sales_raw(self) -> DataFrame:
        return self.raw("sales_raw")

    @property
    def crm_customers(self) -> DataFrame:
        return self.raw("crm_customers")

    @property
    def products_raw(self) -> DataFrame:
        return self.raw("products_raw")

    @property
    def import_costs(self) -> DataFrame:
        return self.raw("import_costs")

    @property
    def usd_brl_quotes(self) -> DataFrame:
        return self.raw("usd_brl_quotes")

    # bronze ---------------------------------------------------------------
    @cached_property
    def bronze(self) -> dict[str, DataFrame]:
        return bronze.bronze_tables(*(self.raw(n) for n in RAW_TABLES))

    # silver ---------------------------------------------------------------
    @cached_property
    def silver_sales(self) -> DataFrame:
        return silver.silver_sales(self.sales_raw)

    @cached_property
    def silver_customers(self) -> DataFrame:
        return silver.silver_customers(self.crm_customers)

    @cached_property
    def silver_products(self) -> DataFrame:
        return silver.silver_products(self.products_raw)

    @cached_property
    def silver_costs(self) -> DataFrame:
        return silver.silver_costs(self.import_costs)

    @cached_property
    def silver_exchange_rate(self) -> DataFrame:
        return silver.silver_exchange_rate(self.usd_brl_quotes)

    # gold -----------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_customers)

    @cached_property
    def category_mapping(self) -> DataFrame:
        return gold.category_mapping(self.products_raw)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products, self.category_mapping)

    @cached_property
    def cost_history(self) -> DataFrame:
        return gold.cost_history(self.silver_costs)

    @cached_property
    def fact_costs(self) -> DataFrame:
        return gold.fact_costs(self.silver_costs)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.spark)

    @cached_property
    def dim_exchange_rate(self) -> DataFrame:
        return gold.dim_exchange_rate(self.dim_date, self.silver_exchange_rate)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return gold.fact_sales(self.silver_sales)

    @cached_property
    def transaction_profit(self) -> DataFrame:
        return gold.transaction_profit(self.fact_sales, self.cost_history, self.dim_exchange_rate)

    @property
    def txn(self) -> DataFrame:
        return self.transaction_profit

    def gold_tables(self) -> dict[str, DataFrame]:
        """The seven published gold tables, by name."""
        return {
            "dim_customer": self.dim_customer,
            "category_mapping": self.category_mapping,
            "dim_product": self.dim_product,
            "dim_date": self.dim_date,
            "dim_exchange_rate": self.dim_exchange_rate,
            "fact_costs": self.fact_costs,
            "fact_sales": self.fact_sales,
        }

    def silver_tables(self) -> dict[str, DataFrame]:
        """The five silver tables, by name."""
        return {
            "customers": self.silver_customers,
            "products": self.silver_products,
            "sales": self.silver_sales,
            "costs": self.silver_costs,
            "exchange_rate": self.silver_exchange_rate,
        }
