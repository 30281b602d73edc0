"""The raw inputs: stored as Parquet, or as the CSV and JSON files that the source systems export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.files import read_csv_raw, read_json_records

# The five raw sources of the warehouse.
RAW_TABLES: tuple[str, ...] = (
    "sales_raw", "crm_customers", "products_raw", "import_costs", "usd_brl_quotes",
)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table, ``<folder>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_source_files(spark: SparkSession, folder: str, names: tuple[str, ...] = RAW_TABLES) -> dict[str, DataFrame]:
    """The raw tables from ``<name>.csv`` and ``<name>.json`` in ``folder`` (files or folders).

    Sales and catalogue lines are CSV, where blank sales lines are skipped.  CRM records,
    import costs and quotes are JSON arrays or JSON Lines.
    """
    base = folder.rstrip("/")

    def csv(name: str, columns: list[str], **options) -> DataFrame:
        return read_csv_raw(spark, f"{base}/{name}.csv", columns, **options)

    sales = ["id", "id_client", "id_product", "qtd", "total", "sale_date", "ingested_at"]
    schemas = {
        "crm_customers": "full_name string, location string, code bigint, email string",
        "import_costs": "product_id bigint, product_name string, category string, "
                        "historic_data array<struct<start_date: string, usd_price: double>>",
        "usd_brl_quotes": "data string, valor string",
    }
    readers = {
        "sales_raw": lambda: csv("sales_raw", sales, skip_blank=True).withColumn("ingested_at", F.col("ingested_at").cast("timestamp")),
        "products_raw": lambda: csv("products_raw", ["name", "price", "code", "actual_category"]),
    }
    return {name: readers[name]() if name in readers else read_json_records(spark, f"{base}/{name}.json", schemas[name])
            for name in names}
