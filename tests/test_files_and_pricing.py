"""Source files, recommendations, monthly demand and pricing on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pytest

from tidewater.plans import gold, pricing
from tidewater.sources.files import read_csv_raw, read_csv_typed, read_json_records, write_csv

D = dt.date


def test_csv_keeps_every_value(spark, tmp_path):
    odd = ["", None, " ", " a ", "a,b", 'say "x"', '"', "two\nlines", "cr\rlf\r\nend", "trailing\r", "ação", "\\", 'back\\"slash', "#x", "'"]
    rows = [(a, b, "end") for a in odd for b in odd] + [("x", a, b) for a in odd for b in odd]
    path = str(tmp_path / "t.csv")
    write_csv(spark.createDataFrame(rows, "a string, b string, c string"), path)
    got = [tuple(r) for r in read_csv_raw(spark, path, ["a", "b", "c"]).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_malformed_csv_lines_stop_the_load(spark, tmp_path):
    def read(name, *lines, **options):
        path = tmp_path / name
        path.write_text("\n".join(["a,b,c", *lines]) + "\n", encoding="utf-8")
        return read_csv_raw(spark, str(path), ["a", "b", "c"], **options)

    blank = read("blank.csv", "1,2,3", "", "  ", ",,", ",", " , ,,, ", "4,,", skip_blank=True)
    assert [tuple(r) for r in blank.collect()] == [("1", "2", "3"), ("4", None, None)]
    for i, line in enumerate(["4,5", "6,7,8,9", ",,,x"]):
        for skip in (False, True):
            with pytest.raises(Exception, match="malformed CSV line"):
                read(f"bad{i}{skip}.csv", "1,2,3", line, skip_blank=skip).select("a").collect()
            with pytest.raises(Exception, match="malformed CSV line"):
                read(f"count{i}{skip}.csv", "1,2,3", line, skip_blank=skip).count()


def test_monthly_demand_beats_the_weekly_mean(spark, sf_small):
    from tidewater.plans import jobs

    rows = jobs.next_month_demand(spark, sf_small).collect()
    assert sum(abs(r.forecast - r.actual) for r in rows) <= 0.7 * sum(abs(r.baseline - r.actual) for r in rows)


def test_price_review(spark):
    products = spark.createDataFrame([(1, "a", "x", Decimal("100.00")), (1, "b", "x", None), (2, "c", "y", Decimal("5.00")),
                                      (3, "d", "y", Decimal("5.00"))], "id long, name string, category string, sale_price decimal(10,2)")
    costs = spark.createDataFrame([(1, D(2024, 1, 1), Decimal("20.00")), (1, D(2025, 1, 1), Decimal("9.00")), (2, D(2024, 1, 1), Decimal("0.00"))],
                                  "product_id long, start_date date, usd_price decimal(10,2)")
    rates = spark.createDataFrame([(D(2024, 12, 31), Decimal("5.2500"))], "date date, usd_to_brl decimal(10,4)")
    got = {r.name: r for r in pricing.price_review(products, costs, rates).collect()}
    assert tuple(got["a"])[6:] == (Decimal("105.00"), Decimal("-5.00"), True, 5.0)
    assert tuple(got["b"])[6:] == (Decimal("105.00"), None, None, None)
    assert tuple(got["c"])[6:] == (Decimal("0.00"), Decimal("5.00"), False, None)
    assert tuple(got["d"])[4:] == (None, Decimal("5.2500"), None, None, None, None)


def test_json_arrays_and_lines_load_alike(spark, tmp_path):
    records = [{"data": "01/02/2023", "valor": "5.1"}, {"data": None, "valor": "a\nb"}]
    forms = {"indented": json.dumps(records, indent=2), "flat": json.dumps(records), "blank": "\n \n" + json.dumps(records, indent=1),
             "lines": "\n".join(map(json.dumps, records)) + "\n"}
    for name, text in forms.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
        got = read_json_records(spark, str(tmp_path / f"{name}.json"), "data string, valor string")
        assert [r.asDict() for r in got.collect()] == records


def test_typed_csv_reads_back_what_was_written(spark, tmp_path):
    schema = "id bigint, day date, amount decimal(10,2), name string, at timestamp"
    rows = [(1, D(2024, 2, 29), Decimal("-1.50"), "a,\"b\"\nc", dt.datetime(2024, 1, 1, 5, 6, 7)), (2, None, None, "", None), (None, D(2023, 1, 1), Decimal("0.00"), None, None)]
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "t"))
    back = read_csv_typed(spark, str(tmp_path / "t"), schema)
    assert back.dtypes == df.dtypes and sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_csv_typed(spark, str(tmp_path / "t"), "id bigint, day date, amount int, name int, at timestamp").collect()


def test_compressed_csv_reads_back(spark, tmp_path):
    rows = [("a,\n1", ""), (None, "ç")]
    write_csv(spark.createDataFrame(rows, "a string, b string"), str(tmp_path / "t"), "gzip")
    assert sorted(map(tuple, read_csv_raw(spark, str(tmp_path / "t"), ["a", "b"]).collect()), key=repr) == sorted(rows, key=repr)


def test_details_join_every_sale_once_by_product_and_once_by_customer(spark, capsys):
    day = dt.date(2024, 1, 5)
    sales = spark.createDataFrame(
        [(1, 1, 7, day, 2, Decimal(90)), (2, 9, 7, None, 2, Decimal(90)), (3, None, 8, day, 1, Decimal(5)), (4, 1, 9, day, 1, Decimal(5)),
         (5, 1, None, day, 1, Decimal(5)), (6, 1, 7, dt.date(2023, 1, 1), 1, Decimal(5))],
        "id long, client_id long, product_id long, sale_date date, quantity int, total_amount decimal(10,2)")
    costs = spark.createDataFrame([(7, dt.date(2024, 1, 1), Decimal(4)), (8, dt.date(2024, 1, 1), Decimal(1)), (7, None, Decimal(99))],
                                  "product_id long, start_date date, usd_price decimal(10,2)")
    rates = spark.createDataFrame([(day, Decimal(5))], "date date, usd_to_brl decimal(10,4)")
    customers = spark.createDataFrame([(1, "Ana", "Rio", "RJ")], "id long, name string, reference_city string, state string")
    products = spark.createDataFrame([(7, "b", "y"), (7, "a", None), (7, "a", "x"), (9, None, "z")], "id long, name string, category string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        wide = gold.sales_with_details(sales, costs, rates, customers, products)
        wide.explain("formatted")
        got = {r.id: (r.client_name, r.product_name, r.category, r.usd_price, r.profit) for r in wide.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(re.findall(r"\) Exchange\nInput \[\d+\]: \[.*quantity#", capsys.readouterr().out)) == 2
    assert got == {1: ("Ana", "a", "x", 4, 50), 2: (None, "a", "x", None, None), 3: (None, None, None, 1, 0), 4: ("Ana", None, "z", None, None),
                   5: ("Ana", None, None, None, None), 6: ("Ana", "a", "x", None, None)}
