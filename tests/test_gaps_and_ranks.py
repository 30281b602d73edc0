"""Ranks on many rows, margins, prices, published tables, late files, and reports on gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.frames import same_rows
from tidewater.operators.keys import gap_free_id
from tidewater.plans import gold, jobs, quality, reports
from tidewater.plans.publish import build_warehouse
from tidewater.plans.warehouse import Warehouse
from tidewater.session import shared_folder
from tidewater.sources.store import TableStore


def test_ranks_have_no_gaps_or_repeats_with_columns_outside_the_order(spark):
    rows = spark.range(60_000).select("id", F.xxhash64("id").alias("by"), F.repeat(F.lit("x"), 20).alias("other"))
    ranked = gap_free_id(rows, [F.col("by")], "rank", 13)
    got = [r.rank for r in ranked.orderBy("by").select("rank").collect()]
    assert got == list(range(1, 60_001))


def test_margin_percent_is_rounded_once(spark):
    txn = spark.sql("""select 1L as product_id, 10000000.00BD as total_amount, 1234499.96BD as profit
                       union all select 2L, 800.00BD, -1.00BD union all select 3L, 0.00BD, 5.00BD""")
    got = {r.product_id: r for r in reports.product_net_profit(txn).collect()}
    assert got[1].margin_pct == 12.34 and got[1].margin == 1234499.96 / 10000000
    assert got[2].margin_pct == -0.13
    assert got[3].margin_pct is None and got[3].margin is None


def test_a_product_with_two_prices_gives_each_sale_once(spark):
    sales = spark.sql("select 1L as id, 5L as product_id, 2 as quantity, 50.00BD as total_amount")
    products = spark.sql("select 5L as id, 10.00BD as sale_price union all select 5L, 25.00BD")
    rows = quality.price_discrepancies(sales, products).collect()
    assert [(r.id, float(r.sale_price), float(r.difference)) for r in rows] == [(1, 10.0, 30.0)]


def test_reports_read_the_published_warehouse(spark, sf_tiny, tmp_path):
    raw = Warehouse(spark, sf_tiny)
    store = TableStore(spark, str(tmp_path / "store"))
    build_warehouse(raw, store)
    stored = Warehouse.from_store(store)
    assert store.read("gold", "fact_sales").count() == raw.fact_sales.count()
    rows = [[tuple(r) for r in reports.product_net_profit(w.txn).collect()] for w in (raw, stored)]
    assert same_rows(*rows) is None


def test_late_files_are_merged_whatever_their_stamp(spark, sf_tiny, tmp_path):
    lines = spark.read.parquet(sf_tiny + "/sales_raw.parquet")
    parts = lines.withColumn("part", F.abs(F.hash("id")) % 2)
    folder = str(tmp_path / "raw")
    for part in (0, 1):  # the second half has stamps before and at those of the first
        parts.where(F.col("part") == part).drop("part").write.mode("append").parquet(folder + "/sales_raw.parquet")
        got = [tuple(r) for r in jobs.incremental_sales_upsert(spark, folder).collect()]
        want = [tuple(r) for r in gold.fact_sales(Warehouse(spark, folder).silver_sales).collect()]
        assert same_rows(got, want) is None


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Conf:
        def get(self, key, default):
            return default

    class Session:
        conf, sparkContext = Conf(), Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(Session())
