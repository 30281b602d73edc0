"""Incremental and streaming loads of the sales lines.

Two ways to keep the sales tables current as lines arrive, both built on
:class:`~tidewater.streaming.merge.SalesMergeTable`:

* :func:`stream_into_table` - a Structured Streaming query over a folder
  (or file) of sales lines; every micro-batch is merged as the version of
  its batch id, and the stream's checkpoint and the table's commits
  together make a restarted query neither lose nor repeat a line.
* :func:`stream_daily_revenue` - the same stream, also storing per batch the
  change it makes to each sale date's count and revenue, so the daily totals
  follow corrections without rescanning the table.

File streams take files in the order they arrived, which for a loader that
appends files is ``ingested_at`` order.  Late lines are merged whenever they
come: the merge has no watermark, because a correction may arrive any time.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.silver import SILVER_SALES_COLUMNS
from tidewater.streaming.merge import (
    DAILY_CHANGES_SCHEMA,
    DEFAULT_SNAPSHOT_EVERY,
    SalesMergeTable,
    daily_revenue,
    daily_revenue_changes,
    fold_daily_changes,
    is_directory,
)

RAW_SALES_SCHEMA = ("id string, id_client string, id_product string, qtd string, total string, "
                    "sale_date string, ingested_at timestamp")

DAILY_CHANGES = "daily_changes"


def source_key(path: str) -> str:
    """A short stable name for an input path, to keep one state folder per input."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


# ----------------------------------------------------------------- views

def fact_sales_view(table: SalesMergeTable) -> DataFrame:
    """The merged table under the gold sales column names."""
    return table.table().select(
        "id", F.col("id_client").alias("client_id"), F.col("id_product").alias("product_id"),
        "sale_date", F.col("qtd").alias("quantity"), F.col("total").alias("total_amount"))


def silver_sales_view(table: SalesMergeTable) -> DataFrame:
    """The merged table in the silver sales columns."""
    return table.table().select(*SILVER_SALES_COLUMNS)


# --------------------------------------------------------------- streams

def read_sales_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The sales lines under ``path`` (a folder of Parquet files, or one file) as a stream."""
    reader = spark.readStream.schema(RAW_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_into_table(table: SalesMergeTable, stream: DataFrame, checkpoint: str,
                      side_outputs=None, available_now: bool = True, query_name: str | None = None):
    """Merge every micro-batch of ``stream`` into ``table`` as version ``batch_id``.

    With ``available_now`` the query processes what has arrived and stops
    (a scheduled incremental run); otherwise it keeps running and the
    returned query handle is left to the caller.
    """
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id, side_outputs)

    writer = stream.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def stream_daily_revenue(table: SalesMergeTable, stream: DataFrame, checkpoint: str,
                         available_now: bool = True):
    """Stream sales into ``table`` while storing each batch's daily changes."""
    return stream_into_table(table, stream, checkpoint, {DAILY_CHANGES: daily_revenue_changes},
                             available_now)


def daily_revenue_table(spark: SparkSession, root: str, snapshot_every: int = DEFAULT_SNAPSHOT_EVERY,
                        **options) -> SalesMergeTable:
    """A merge table whose snapshots sum the stored daily changes per date."""
    return SalesMergeTable(spark, root, snapshot_every=snapshot_every,
                           folds={DAILY_CHANGES: fold_daily_changes}, **options)


def daily_revenue_view(table: SalesMergeTable) -> DataFrame:
    """Sale count and revenue per sale date, as of the last committed batch."""
    return daily_revenue(table.side_output(DAILY_CHANGES, DAILY_CHANGES_SCHEMA))
