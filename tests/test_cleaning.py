"""Cleaning expressions and silver builders on small hand-made rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions import (
    canonical_category,
    collapse_spaced_letters,
    location_city,
    location_reference_city,
    location_state,
    normalize_location,
    pack_texts,
    parse_day_first,
    parse_mixed_date,
    parse_money,
    profit_class,
    repair_email,
    unpack_texts,
)
from tidewater.plans import silver


def one_col(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_mixed_dates(spark):
    got = one_col(spark, ["2023-02-01", "01-02-2023", "2023/02/01", "31-02-2023", " 2023-02-01", None],
                  parse_mixed_date)
    assert got == [dt.date(2023, 2, 1), dt.date(2023, 2, 1), None, None, None, None]


def test_day_first_dates_accept_unpadded_parts(spark):
    got = one_col(spark, ["3/6/2021", "07/07/2022", "31/02/2023"], parse_day_first)
    assert got == [dt.date(2021, 6, 3), dt.date(2022, 7, 7), None]


def test_money(spark):
    got = one_col(spark, ["R$ 1200.5", "R$1234.56", "R$  69.17", None, "R$ "], parse_money)
    assert got == [Decimal("1200.50"), Decimal("1234.56"), Decimal("69.17"), None, None]


def test_packed_texts_keep_values_and_order(spark):
    texts = [None, "", "\x00", "\x00\x01", "\x01", "\x01\x00", "\x01\x01", "\x01\x02", "\x02", " ", "a", "a\x00", "ab", "é", "\uffff", "😀"]
    rows = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame(rows, "a string, b string")
    packed = df.select(pack_texts(["a", "b"]).alias("p"))
    assert sorted(map(tuple, unpack_texts(packed, "p", ["a", "b"]).collect()), key=repr) == sorted(rows, key=repr)
    by_values = [tuple(r) for r in df.orderBy("a", "b").collect()]
    assert [tuple(r) for r in unpack_texts(packed.orderBy("p"), "p", ["a", "b"]).collect()] == by_values


def test_a_sales_line_is_sorted_as_one_packed_field(spark):
    """As six fields, the texts of a line took almost twice the memory."""
    lines = spark.createDataFrame([("1", "2", "3", "4", "5.00", "2024-01-01", dt.datetime(2024, 1, 1))],
                                  "id string, id_client string, id_product string, qtd string, total string, "
                                  "sale_date string, ingested_at timestamp")
    plan = silver.silver_sales(lines)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate [" in line)
    assert "line#" in aggregate and "raw_" not in aggregate


def test_email_repair(spark):
    # made-up address for the test
    assert one_col(spark, ["Ana.Sá#Example.com", None], repair_email) == ["ana.sá@example.com", None]


def test_location_shapes(spark):
    shapes = ["RN / Natal", "Natal - RN", "Natal , RN", "RN,Natal", " natal,RN ", None]
    assert one_col(spark, shapes, normalize_location) == ["Natal,RN"] * 3 + ["Natal,RN", "natal,RN", None]


def test_location_split(spark):
    vals = ["Ponta Negra (Natal),RN", "Natal,RN", "Natal", None]
    assert one_col(spark, vals, location_city) == ["Ponta Negra", "Natal", "Natal", None]
    assert one_col(spark, vals, location_reference_city) == ["Natal", "Natal", "Natal", None]
    assert one_col(spark, vals, location_state) == ["RN", "RN", "", None]


def test_spaced_letters_keep_accents(spark):
    assert one_col(spark, ["C A F É S", "E L E T R Ô N I C O S", " Propulsão ", "prop ancora"],
                   collapse_spaced_letters) == ["cafés", "eletrônicos", "propulsão", "propancora"]


def test_category_rules_first_match_wins(spark):
    got = one_col(spark, ["prop ancora", "velas", "ELETRÔNICOS", "Propulçao", "âncoragem", "N/A"],
                  canonical_category)
    assert got == ["Ancoragem", "Review Needed", "Eletrônicos", "Propulsão", "Ancoragem", "Review Needed"]


def test_profit_class(spark):
    got = one_col(spark, [Decimal("1.00"), Decimal("-0.01"), Decimal("0"), None], profit_class,
                  "v decimal(10,2)")
    assert got == ["Lucrativo", "Prejuízo", "Break-even", None]


SALES_SCHEMA = ("id string, id_client string, id_product string, qtd string, total string, "
                "sale_date string, ingested_at timestamp")


def test_sales_lines_are_not_sorted_before_they_are_shuffled(spark):
    lines = spark.createDataFrame([], "id string, id_client string, id_product string, qtd string, total string, sale_date string, ingested_at timestamp")
    plan = silver.silver_sales(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("Aggregate") < plan.index("Exchange hashpartitioning")


def test_large_sales_are_cleaned_in_many_small_tasks(spark):
    """The session has 4 shuffle partitions; a task that sorted a quarter of a large table would need too much memory."""
    lines = spark.range(0, 20_000, numPartitions=13).select(
        (F.col("id") * 4096).cast("string").alias("id"), *[F.lit("1").alias(c) for c in ("id_client", "id_product", "qtd", "total")],
        F.lit("2024-01-01").alias("sale_date"), F.lit(dt.datetime(2024, 1, 1)).alias("ingested_at"))
    tasks = [r["count"] for r in silver.silver_sales(lines).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 20_000 and max(tasks) < 400


def test_silver_sales_latest_delivery_and_blank_lines(spark):
    t = dt.datetime
    rows = [
        ("1", "5", "7", "2", "10.5", "2023-01-02", t(2023, 1, 3)),
        ("1", "5", "7", "3", "15", "2023-01-02", t(2023, 1, 9)),      # correction, later
        (" 2", "6", "7", "1", "9", "02-01-2023", t(2023, 1, 3)),
        ("2", "6", "7", "1", "9", "02-01-2023", t(2023, 1, 3)),       # tie: greater raw text wins
        ("", "", " ", None, None, None, t(2023, 1, 4)),                # empty line
        ("x", "1", "1", "1", "1", "2023-01-01", t(2023, 1, 4)),       # bad id
        ("3", "a", "7", "1.5", "abc", "2023/01/01", t(2023, 1, 4)),  # bad fields
    ]
    raw = spark.createDataFrame(rows, SALES_SCHEMA)
    got = {r["id"]: r for r in silver.silver_sales(raw).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["qtd"] == 3 and got[1]["total"] == Decimal("15.00")
    assert got[2]["sale_date"] == dt.date(2023, 1, 2)
    assert got[3]["id_client"] is None and got[3]["qtd"] is None and got[3]["total"] is None
    assert got[3]["sale_date"] is None
    reasons = {(r["id"], r["reason"]) for r in silver.sales_quarantine(raw).collect()}
    assert reasons == {("x", "bad_id"), ("3", "bad_number")}


def test_silver_customers_one_row_per_code(spark):
    rows = [("  Ana  Sá ", "RN / Natal", 1, "a#x.com"), ("Ana", "Natal,RN", 1, "b@x.com"),
            ("Bo", None, 2, None), ("Nobody", "X,Y", None, "n@x.com")]
    df = spark.createDataFrame(rows, "full_name string, location string, code bigint, email string")
    got = {r["code"]: r for r in silver.silver_customers(df).collect()}
    assert set(got) == {1, 2}
    assert got[1]["email"] == "b@x.com" and got[1]["full_name"] == "Ana"
    assert got[2]["location"] is None


def test_silver_products_keeps_smallest_category(spark):
    rows = [("Boia", "R$ 10.5", "3", "b"), ("Boia", "R$ 10.5", "3", "a"), ("Boia", "R$ 10.5", "3", None),
            ("Remo", None, "4", None)]
    df = spark.createDataFrame(rows, "name string, price string, code string, actual_category string")
    got = sorted(silver.silver_products(df).collect(), key=lambda r: r["code"])
    assert [(r["code"], r["price"], r["actual_category"]) for r in got] == [
        (3, Decimal("10.50"), "a"), (4, None, None)]
