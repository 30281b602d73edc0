"""Jobs whose result is a round trip, a rebuild or an estimate.

Writers are checked by reading back exactly what they wrote, the rebuild
by running it twice, the sample by its seed, and the approximate profiles
against exact answers computed here.
"""

from __future__ import annotations

import math
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tidewater.plans import jobs, publish, reports
from tidewater.plans.warehouse import Warehouse
from tidewater.sources.raw import read_raw


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_crm_csv_round_trip_on_the_export(spark, sf_tiny):
    back = jobs.crm_json_to_csv(spark, sf_tiny)
    original = read_raw(spark, sf_tiny, "crm_customers").select("full_name", "location", "code", "email")
    assert back.columns == ["full_name", "location", "code", "email"]
    assert multiset(back) == multiset(original)


def test_crm_csv_round_trip_keeps_awkward_text(spark):
    # made-up records: commas, quotes, a line break, accents, NULL beside the empty string
    rows = [("Ana, \"Nena\" Sá", "Ji-Paraná , RO", 1, "ana#mail.com"),
            ("Línea\nDois", None, 2, ""),
            (None, "", None, None),
            ("Ana, \"Nena\" Sá", "Ji-Paraná , RO", 1, "ana#mail.com")]
    crm = spark.createDataFrame(rows, "full_name string, location string, code bigint, email string")
    back = publish.crm_json_to_csv(spark, crm, tempfile.mkdtemp(prefix="tidewater-csv-"))
    assert multiset(back) == multiset(crm)


def test_gold_export_reads_back_complete(spark, sf_tiny):
    report = {r["table_name"]: (r["rows_written"], r["rows_read"])
              for r in jobs.export_gold_csv(spark, sf_tiny).collect()}
    gold = Warehouse(spark, sf_tiny).gold_tables()
    assert set(report) == set(gold)
    for name, df in gold.items():
        assert report[name] == (df.count(), df.count()), name


def test_warehouse_rebuild_is_idempotent_and_matches_the_lazy_layers(spark, sf_tiny):
    first = sorted(tuple(r) for r in jobs.build_warehouse(spark, sf_tiny).collect())
    second = sorted(tuple(r) for r in jobs.build_warehouse(spark, sf_tiny).collect())
    assert first == second
    layers = Counter(layer for layer, _, _ in first)
    assert layers == {"bronze": 5, "silver": 5, "gold": 7}
    wh = Warehouse(spark, sf_tiny)
    counts = {(layer, name): n for layer, name, n in first}
    assert counts[("gold", "fact_sales")] == wh.fact_sales.count()
    assert counts[("silver", "sales")] == wh.silver_sales.count()
    assert counts[("gold", "dim_product")] == wh.dim_product.count()


def test_bronze_load_is_all_text_and_drops_only_empty_lines(spark, sf_tiny):
    wh = Warehouse(spark, sf_tiny)
    for name, df in wh.bronze.items():
        types = {f.dataType.simpleString() for f in df.schema.fields if f.name != "ingested_at"}
        assert types == {"string"}, name
    loaded = {r["table_name"]: r["row_count"] for r in jobs.load_bronze_tables(spark, sf_tiny).collect()}
    assert loaded == {n: df.count() for n, df in wh.bronze.items()}


def test_repeatable_sample_is_stable_and_unchanged(spark, sf_tiny):
    a = sorted(tuple(r) for r in jobs.repeatable_sample(spark, sf_tiny, n=20, seed=7).collect())
    b = sorted(tuple(r) for r in jobs.repeatable_sample(spark, sf_tiny, n=20, seed=7).collect())
    c = sorted(tuple(r) for r in jobs.repeatable_sample(spark, sf_tiny, n=20, seed=8).collect())
    assert a == b and len(a) == 20 and len({r[0] for r in a}) == 20
    assert a != c
    facts = set(tuple(r) for r in Warehouse(spark, sf_tiny).fact_sales.collect())
    assert set(a) <= facts


def test_repeatable_sample_of_a_small_table_returns_every_row(spark):
    # made-up sales lines
    sales = spark.createDataFrame(
        [(str(i), "1", "2", "1", "10.00", "2023-01-02", None) for i in range(5)],
        "id string, id_client string, id_product string, qtd string, total string, sale_date string, "
        "ingested_at timestamp").withColumn("ingested_at", F.current_timestamp())
    wh = Warehouse.from_tables(spark, sales_raw=sales)
    assert reports.repeatable_sample(wh.fact_sales, 20, 1).count() == 5


def test_approximate_distinct_counts_are_within_five_percent(spark, sf_small):
    exact = {r["column_name"]: r for r in jobs.column_profile(spark, sf_small).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_column_profile(spark, sf_small).collect()}
    assert exact.keys() == approx.keys()
    for name, r in approx.items():
        e = exact[name]
        assert (r["data_type"], r["non_null"], r["nulls"]) == (e["data_type"], e["non_null"], e["nulls"])
        assert abs(r["approx_distinct"] - e["distinct_values"]) <= 0.05 * e["distinct_values"], name


def test_approximate_quantiles_have_small_rank_error(spark, sf_small):
    totals = sorted(float(r[0]) for r in Warehouse(spark, sf_small).silver_sales
                    .filter(F.col("total").isNotNull()).select("total").collect())
    n = len(totals)
    for r in jobs.approx_sales_total_quantiles(spark, sf_small).collect():
        value, p = r["value"], r["percentile"]
        below = sum(1 for t in totals if t < value)
        at_most = sum(1 for t in totals if t <= value)
        # some rank of the value lies within 1% of n from p * n
        target = p * n
        distance = 0 if below <= target <= at_most else min(abs(below - target), abs(at_most - target))
        assert distance <= 0.01 * n + 1, (p, value)
        assert not math.isnan(value)


def test_recommendations_clean_the_sales_once(spark, sf_tiny):
    # who bought what is stored, and read from there for the similarity and for what each customer has
    assert not [f for f in jobs.customer_recommendations(spark, sf_tiny).inputFiles() if "sales_raw" in f]
