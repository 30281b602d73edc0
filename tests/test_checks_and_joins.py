"""Generic checks, joins and key operators on small made-up rows, against Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tidewater.operators.joins import enrich, join_daily_rate, lookup_normalized, star_join
from tidewater.plans.quality import duplicate_sales_rows, validate_bronze

D = dt.date


def test_star_join_and_enrich_keep_or_drop_orphans(spark):
    fact = spark.createDataFrame([(1, 10, 100), (2, 11, 100), (3, 99, None)], "id int, pid int, cid int")
    products = spark.createDataFrame([(10, "anchor"), (11, "prop")], "code int, name string")
    customers = spark.createDataFrame([(100, "SP")], "code int, state string")
    dims = [(products, "pid", "code"), (customers, "cid", "code")]
    inner = sorted((r["id"], r["name"], r["state"]) for r in star_join(fact, dims).collect())
    assert inner == [(1, "anchor", "SP"), (2, "prop", "SP")]
    left = sorted((r["id"], r["name"], r["state"]) for r in enrich(fact, dims).collect())
    assert left == [(1, "anchor", "SP"), (2, "prop", "SP"), (3, None, None)]


def test_join_daily_rate_and_normalized_lookup(spark):
    sales = spark.createDataFrame([(1, D(2024, 1, 2)), (2, D(2024, 1, 6)), (3, None)], "id int, d date")
    rates = spark.createDataFrame([(D(2024, 1, 2), Decimal("5.0100"))], "date date, usd_to_brl decimal(10,4)")
    got = {r["id"]: r["usd_to_brl"] for r in join_daily_rate(sales, rates, "d").collect()}
    assert got == {1: Decimal("5.0100"), 2: None, 3: None}
    products = spark.createDataFrame([(1, "eletronicos"), (2, "velas"), (3, None)], "id int, cat string")
    mapping = spark.createDataFrame([("Eletrônicos", "E"), ("ELE TRONICOS", "E"), ("eletronicos", "E")],
                                    "raw string, label string")
    key = F.lower(F.regexp_replace("raw", r"\s+", ""))
    out = lookup_normalized(products, mapping, "cat", key, "label", "clean")
    assert sorted((r["id"], r["clean"]) for r in out.collect()) == [(1, "E"), (2, "Unknown"), (3, "Unknown")]


def test_bronze_checks_count_every_key_value_once(spark):
    """Counting the values a second time, per key that they belong to, took over twice the memory."""
    sales = spark.createDataFrame([("1", "7", "5"), (" 1", "8", "5"), ("", "7", None)], "id string, id_client string, id_product string")
    customers, products = (spark.createDataFrame(rows, "code string") for rows in ([("7",), (None,)], [("5",), ("5",)]))
    checked = validate_bronze({"sales_raw": sales, "customers_raw": customers, "products_raw": products})
    assert {(r["table_name"], r["check"]): r["violations"] for r in checked.collect()} == {
        ("sales_raw", "null_id"): 1, ("sales_raw", "duplicate_id"): 1, ("sales_raw", "orphan_client"): 1,
        ("sales_raw", "orphan_product"): 0, ("customers_raw", "null_code"): 1, ("customers_raw", "duplicate_code"): 0,
        ("products_raw", "null_code"): 0, ("products_raw", "duplicate_code"): 1}
    assert checked._jdf.queryExecution().sparkPlan().toString().count("keys=[key#") == 2  # partial and final


def test_duplicate_sales_rows_compare_packed_lines(spark):
    at = dt.datetime(2024, 1, 1)
    line, other = ("1", None, "", "4", "5", " 2024-01-01", at), ("1", "", None, "4", "5", " 2024-01-01", at)
    lines = spark.createDataFrame([line, other, line, line], "id string, id_client string, id_product string, qtd string, "
                                                             "total string, sale_date string, ingested_at timestamp")
    found = duplicate_sales_rows(lines)
    assert [tuple(r) for r in found.collect()] == [(*line, 2)]
    assert "keys=[ingested_at#" in found._jdf.queryExecution().sparkPlan().toString()  # and the packed line, no other field
