"""Jobs that write: bronze loads, the full warehouse rebuild and CSV exports.

Tables go through :class:`~tidewater.sources.store.TableStore`, which writes
each run into new folders and publishes a manifest last, so a failed run is
invisible and a rerun never deletes earlier output.  Later layers are built
from the tables just written, which also cuts the lineage between layers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans import gold as gold_layer
from tidewater.plans import silver as silver_layer
from tidewater.plans.warehouse import Warehouse
from tidewater.session import shared_folder
from tidewater.sources.files import write_csv
from tidewater.sources.raw import read_source_files
from tidewater.sources.store import TableStore, new_run_id

CRM_CSV_SCHEMA = "full_name string, location string, code bigint, email string"


def load_bronze_tables(wh: Warehouse, store: TableStore) -> DataFrame:
    """Load the five raw sources into all-text bronze tables, published together.

    Empty sales lines are dropped; every other line is kept.  Returns one
    row per bronze table with its row count.
    """
    written = store.publish("bronze", wh.bronze)
    return wh.spark.createDataFrame([(n, df.count()) for n, df in written.items()],
                                    "table_name string, row_count bigint")


def publish_table(store: TableStore, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Publish one table and return it as read back from its files."""
    return store.publish(layer, {name: df})[name]


def publish_silver_sales(wh: Warehouse, store: TableStore) -> DataFrame:
    """Write the quarantine of unusable sales lines and the silver sales table."""
    written = store.publish("silver", {
        "sales_quarantine": silver_layer.sales_quarantine(wh.sales_raw),
        "sales": wh.silver_sales,
    })
    return written["sales"]


def build_warehouse(wh: Warehouse, store: TableStore) -> DataFrame:
    """Rebuild bronze, silver and gold from the raw inputs, published together.

    Each layer is computed from the files of the layer below written in the
    same run; all 17 tables become visible at once when the run's manifest
    is written.  Returns ``(layer, table_name, row_count)``.
    """
    spark = wh.spark
    run_id = new_run_id()
    entries: list[tuple[str, str, str, int]] = []

    def write(layer: str, name: str, df: DataFrame) -> DataFrame:
        path = store.table_path(layer, name, run_id)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        back = spark.read.parquet(path)
        entries.append((layer, name, path, back.count()))
        return back

    b = {n: write("bronze", n, df) for n, df in wh.bronze.items()}
    # silver is typed from the written bronze text
    raw_sales = b["sales_raw"].withColumn("ingested_at", F.col("ingested_at").cast("timestamp"))
    crm = b["customers_raw"].withColumn("code", F.col("code").cast("bigint"))
    s_sales = write("silver", "sales", silver_layer.latest_delivery(silver_layer.typed_sales(raw_sales)))
    s_customers = write("silver", "customers", silver_layer.silver_customers(crm))
    s_products = write("silver", "products", silver_layer.silver_products(b["products_raw"]))
    s_costs = write("silver", "costs", silver_layer.silver_costs(wh.import_costs))
    rates_raw = b["exchange_rate"].select(F.col("date").alias("data"), F.col("usd_to_brl").alias("valor"))
    s_rates = write("silver", "exchange_rate", silver_layer.silver_exchange_rate(rates_raw))
    mapping = write("gold", "category_mapping", gold_layer.category_mapping(b["products_raw"]))
    write("gold", "dim_customer", gold_layer.dim_customer(s_customers))
    write("gold", "dim_product", gold_layer.dim_product(s_products, mapping))
    calendar = write("gold", "dim_date", gold_layer.dim_date(spark))
    write("gold", "dim_exchange_rate", gold_layer.dim_exchange_rate(calendar, s_rates))
    write("gold", "fact_costs", gold_layer.fact_costs(s_costs))
    write("gold", "fact_sales", gold_layer.fact_sales(s_sales))
    store.write_manifest(run_id, entries)
    return spark.createDataFrame([(layer, name, rows) for layer, name, _, rows in entries],
                                 "layer string, table_name string, row_count bigint")


def load_warehouse(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Build the warehouse from the source systems' CSV and JSON files; return its sales with all details.

    See :func:`~tidewater.sources.raw.read_source_files` for the files.  A malformed line
    stops the load, and nothing is published.
    """
    build_warehouse(Warehouse.from_tables(spark, **read_source_files(spark, folder)), store)
    return gold_layer.sales_with_details(*(store.read("gold", name) for name in (
        "fact_sales", "fact_costs", "dim_exchange_rate", "dim_customer", "dim_product")))


def export_gold_csv(wh: Warehouse, folder: str) -> DataFrame:
    """Write every gold table as a CSV folder with a header and read each back.

    ``folder`` receives a new sub-folder per run.  Returns
    ``(table_name, rows_written, rows_read)``.
    """
    spark = wh.spark
    shared_folder(spark)
    run_folder = f"{folder.rstrip('/')}/export-{new_run_id()}"
    rows = []
    for name, df in wh.gold_tables().items():
        path = f"{run_folder}/{name}"
        # computed once into the shared checkpoint folder, then written and counted from there
        table = df.checkpoint(eager=True)
        write_csv(table, path)
        n_written = table.count()
        n_read = (spark.read.option("header", "true").option("multiLine", "true")
                  .option("escape", '"').csv(path).count())
        rows.append((name, n_written, n_read))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint, rows_read bigint")


# Stand-ins for a quoted empty field when reading a CSV back; the first one
# that no input value equals is used, so the empty string and NULL both survive.
_EMPTY_MARKERS = ("\u0001empty\u0001", "\u0002empty\u0002", "\u0001\u0002empty\u0002\u0001")


def _free_marker(df: DataFrame, columns: list[str]) -> str:
    """The first marker that equals no value of the text ``columns`` (one pass over ``df``)."""
    hits = df.agg(*[F.max(F.coalesce(F.array_contains(
        F.array(*[F.col(c) for c in columns]), F.lit(m)), F.lit(False))).alias(f"m{i}")
        for i, m in enumerate(_EMPTY_MARKERS)]).first()
    for i, m in enumerate(_EMPTY_MARKERS):
        if not hits[f"m{i}"]:
            return m
    raise ValueError("every empty-string marker occurs in the data")


def crm_json_to_csv(spark: SparkSession, crm_customers: DataFrame, folder: str) -> DataFrame:
    """Convert the CRM export to a CSV folder with a header and read it back.

    NULL is written as an empty field and the empty string as ``""``; the
    folder is read back with a marker for quoted empty fields that no input
    value equals, so both survive the round trip.  Values with commas,
    quotes or line breaks are quoted and surrounding spaces kept.  Returns
    the rows read back with the CRM schema.
    """
    records = crm_customers.select("full_name", "location", "code", "email")
    text = ["full_name", "location", "email"]
    marker = _free_marker(records, text)
    path = f"{folder.rstrip('/')}/crm-{new_run_id()}"
    write_csv(records, path)
    back = (spark.read.schema(CRM_CSV_SCHEMA).option("header", "true").option("multiLine", "true")
            .option("escape", '"').option("nullValue", "").option("emptyValue", marker)
            .option("mode", "FAILFAST").csv(path))
    back = back.select(*[F.when(F.col(c) == F.lit(marker), F.lit("")).otherwise(F.col(c)).alias(c)
                         if c in text else F.col(c) for c in back.columns])
    n_in, n_out = records.count(), back.count()
    if n_in != n_out:
        raise ValueError(f"CSV round trip lost rows: wrote {n_in}, read {n_out}")
    return back
