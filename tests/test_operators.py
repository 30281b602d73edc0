"""Operators on hand-made rows, and properties against brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.joins import asof_join
from tidewater.operators.keys import gap_free_id, running_total
from tidewater.operators.similarity import item_similarity, similar_items
from tidewater.operators.timeseries import forward_fill, rolling_mean
from tidewater.plans import gold, reports

D = dt.date


def asof_join_ranked(left, history, by: str, left_on: str, right_on: str, values, row_id: str, tie_break):
    """The same lookup as ``asof_join``: pair each row with all earlier history rows, keep the newest."""
    hist = history.select(F.col(by).alias("_k"), F.col(right_on).alias("_on"), *[t.alias(f"_t{i}") for i, t in enumerate(tie_break)],
                          *[F.col(v).alias(f"_v_{v}") for v in values])
    pairs = left.join(hist, (left[by] == hist["_k"]) & (hist["_on"] <= left[left_on]), "left")
    newest = Window.partitionBy(row_id).orderBy(*[F.col(c).desc_nulls_last() for c in ("_on", *[f"_t{i}" for i in range(len(tie_break))])])
    ranked = pairs.withColumn("_rn", F.row_number().over(newest)).filter("_rn = 1")
    return ranked.select(*left.columns, *[F.col(f"_v_{v}").alias(v) for v in values])


def test_asof_join_same_day_counts(spark):
    costs = spark.createDataFrame([(1, D(2023, 1, 5), 10), (1, D(2023, 1, 10), 12)], "k int, d date, v int")
    sales = spark.createDataFrame([(i, 1, D(2023, 1, day)) for i, day in enumerate([4, 5, 9, 10])] + [(9, 2, None)],
                                  "id int, k int, s date")
    got = {r["id"]: r["v"] for r in asof_join(sales, costs, "k", "s", "d", ["v"]).collect()}
    assert got == {0: None, 1: 10, 2: 10, 3: 12, 9: None}


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(hist=st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30), st.one_of(st.none(), st.integers(0, 9))),
                     max_size=25),
       sales=st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(0, 35))), max_size=25))
def test_asof_join_equals_ranked_join_and_brute_force(spark, hist, sales):
    base = D(2023, 1, 1)
    h = spark.createDataFrame([(k, base + dt.timedelta(d), v) for k, d, v in hist], "k int, d date, v int")
    s = spark.createDataFrame([(i, k, None if d is None else base + dt.timedelta(d))
                               for i, (k, d) in enumerate(sales)], "id int, k int, s date")
    tie = [F.col("v")]
    a = {r["id"]: r["v"] for r in asof_join(s, h, "k", "s", "d", ["v"], tie).collect()}
    b = {r["id"]: r["v"] for r in asof_join_ranked(s, h, "k", "s", "d", ["v"], "id", tie).collect()}
    expected = {}
    for i, (k, d) in enumerate(sales):
        cands = [(hd, hv) for hk, hd, hv in hist if hk == k and d is not None and hd <= d]
        if not cands:
            expected[i] = None
            continue
        best_day = max(c[0] for c in cands)
        vals = [c[1] for c in cands if c[0] == best_day]
        non_null = [v for v in vals if v is not None]
        expected[i] = max(non_null) if non_null else None
    assert a == expected == b


def test_forward_fill_and_rolling_mean(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([None, 5.0, None, 5.2])], "d int, v double")
    assert [r["v"] for r in forward_fill(df, [], "d", ["v"]).orderBy("d").collect()] == [None, 5.0, 5.0, 5.2]
    nums = spark.createDataFrame([(i, float(i + 1)) for i in range(4)], "d int, v double")
    got = [r[0] for r in nums.select(rolling_mean("v", [], "d", 3)).collect()]
    assert got == [None, None, 2.0, 3.0]


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(-50, 50), min_size=1, max_size=60), st.integers(1, 6))
def test_gap_free_id_is_a_dense_ranking(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int").repartition(parts)
    got = gap_free_id(df, [F.col("v"), F.col("i")], "id", num_partitions=parts).collect()
    expected = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert sorted((r["id"], r["i"]) for r in got) == [(n + 1, i) for n, i in enumerate(expected)]


def _interp(xs, p):
    xs = sorted(xs)
    h = (len(xs) - 1) * p
    lo, hi = math.floor(h), math.ceil(h)
    return xs[lo] + (xs[hi] - xs[lo]) * (h - lo)


def test_item_similarity_example(spark):
    pairs = spark.createDataFrame([(1, "A"), (2, "A"), (1, "A"), (2, "B"), (3, "B"), (4, "C")],
                                  "client_id int, product_id string")
    got = item_similarity(pairs).collect()
    assert [(r["product_a"], r["product_b"], r["shared"], r["cosine"]) for r in got] == [("A", "B", 1, 0.5)]


def test_product_pairs_stay_in_the_task_that_makes_them(spark):
    pairs = spark.createDataFrame([(u, i) for u in range(4) for i in range(u, 9)], "client_id int, product_id int")
    found = similar_items(item_similarity(pairs, block_size=4), 2)
    exchanges = re.findall(r"Exchange \w+\(([^)]*)\)", found._jdf.queryExecution().executedPlan().toString())
    # nothing is dealt out by both products of a pair, nor all pairs by one of them before the best are taken
    assert exchanges and not any("product_a" in e or "product_b" in e or "_a#" in e for e in exchanges), exchanges


def test_similar_items_read_the_pairs_once(spark):
    pairs = spark.createDataFrame([(1, 2, 0.5), (1, 3, 0.9), (2, 3, 0.5)], "product_a int, product_b int, cosine double")
    best = similar_items(pairs, 1)
    assert best._jdf.queryExecution().executedPlan().toString().count("Scan ExistingRDD") == 1
    assert {(r["anchor_id"], r["product_id"]) for r in best.collect()} == {(1, 3), (2, 1), (3, 1)}


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 12)), max_size=60), st.integers(1, 4))
def test_blocked_similarity_equals_brute_force(spark, rows, block):
    pairs = spark.createDataFrame(rows, "client_id int, product_id int") if rows else \
        spark.createDataFrame([], "client_id int, product_id int")
    got = {(r["product_a"], r["product_b"]): (r["shared"], r["cosine"])
           for r in item_similarity(pairs, block_size=block).collect()}
    buyers = {}
    for u, i in set(rows):
        buyers.setdefault(i, set()).add(u)
    expected = {}
    for a, b in itertools.combinations(sorted(buyers), 2):
        shared = len(buyers[a] & buyers[b])
        if shared:
            expected[(a, b)] = (shared, shared / math.sqrt(len(buyers[a]) * len(buyers[b])))
    assert got.keys() == expected.keys()
    for k in got:
        assert got[k][0] == expected[k][0] and math.isclose(got[k][1], expected[k][1])


def test_transaction_profit_rounds_total_cost_from_unrounded_unit_cost(spark):
    sales = spark.createDataFrame([(1, 1, 9, D(2023, 1, 2), 10, Decimal("50.00"))],
                                  "id long, client_id long, product_id long, sale_date date, quantity int, "
                                  "total_amount decimal(10,2)")
    costs = spark.createDataFrame([(9, D(2023, 1, 1), Decimal("1.00"))],
                                  "product_id long, start_date date, usd_price decimal(10,2)")
    rates = spark.createDataFrame([(D(2023, 1, 2), Decimal("5.0050"))], "date date, usd_to_brl decimal(10,4)")
    r = gold.transaction_profit(sales, costs, rates).first()
    assert (r["unit_cost"], r["total_cost"], r["profit"], r["is_loss"]) == (
        Decimal("5.01"), Decimal("50.05"), Decimal("-0.05"), True)


def test_gross_and_net_loss_example(spark):
    txn = spark.createDataFrame([(1, Decimal("100.00"), Decimal("-30.00")), (1, Decimal("100.00"), Decimal("50.00"))],
                                "product_id long, total_amount decimal(10,2), profit decimal(18,2)")
    g = reports.product_gross_loss(txn).first()
    n = reports.product_net_profit(txn).first()
    assert (g["gross_loss"], g["gross_loss_pct"]) == (Decimal("30.00"), 15.0)
    assert (n["net_profit"], n["margin_pct"]) == (Decimal("20.00"), 10.0)


def test_weekday_means_example(spark):
    # two Mondays in the period: one with 100, one silent
    sales = spark.createDataFrame([(1, D(2023, 1, 2), Decimal("100.00"))],
                                  "id long, sale_date date, total_amount decimal(10,2)")
    start, end = D(2023, 1, 2), D(2023, 1, 9)
    mon = lambda df: [r for r in df.collect() if r["day_of_week"] == 1][0]
    assert mon(reports.weekday_average(spark, sales, start, end))["avg_revenue"] == 50.0
    obs = mon(reports.weekday_average_observed(spark, sales, start, end))
    assert (obs["avg_revenue"], obs["days"]) == (100.0, 1)
    assert mon(reports.weekday_bias(spark, sales, start, end))["bias"] == 50.0


def test_loyal_customers_filter_and_tie_break(spark):
    metrics = spark.createDataFrame(
        [(2, Decimal("100.00"), 1, 100.0, 3, 1), (1, Decimal("100.00"), 1, 100.0, 3, 1),
         (3, Decimal("900.00"), 1, 900.0, 2, 1)],
        "client_id long, revenue decimal(20,2), transactions long, ticket double, categories long, products long")
    names = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, name string")
    got = [(r["rank"], r["client_id"]) for r in reports.loyal_customers(metrics, names).orderBy("rank").collect()]
    assert got == [(1, 1), (2, 2)]


def test_pareto_share_example(spark):
    rows = [(i, 1) for i in range(6)] + [(6 + i, p) for i, p in enumerate([2, 3, 4, 5])]
    sales = spark.createDataFrame(rows, "id long, product_id long")
    r = reports.pareto_share(sales).first()
    assert (r["products"], r["top_products"], r["top_sales"], r["share"]) == (5, 1, 6, 0.6)


def test_running_total(spark):
    rows = [(i, (i * 7) % 5) for i in range(100)]
    got = running_total(spark.createDataFrame(rows, "i int, w int").repartition(5), [F.col("i")], "w", "t", 6)
    assert {r["i"]: r["t"] for r in got.collect()} == {i: sum(w for _, w in rows[:i + 1]) for i, _ in rows}
