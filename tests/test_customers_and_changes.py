"""Customers, baskets, cost levels, visits and refreshes against plain Python on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tidewater.operators.change_points import level_runs
from tidewater.plans import baskets, pricing
from tidewater.streaming.visits import store_events, user_visits

D = dt.date
SALES = "id long, client_id long, product_id long, sale_date date, quantity int, total_amount decimal(10,2)"


def test_frequent_sets_equal_a_count_of_all_subsets(spark):
    rng = random.Random(4)
    held = {b: set(rng.sample(range(12), rng.randint(1, 5))) | ({1, 2, 3, 4, 5} if b % 9 == 0 else set()) for b in range(120)}
    df = spark.createDataFrame([(b, p) for b, ps in held.items() for p in ps] + [(0, 1)], "basket long, product_id long")
    count = Counter(s for ps in held.values() for n in range(1, len(ps) + 1) for s in itertools.combinations(sorted(ps), n))
    for least, share in ((3, 0.0), (3, 0.08)):
        enough = {s: n for s, n in count.items() if len(s) > 1 and n >= max(least, share * 120)}
        got = {tuple(r.products): r for r in baskets.frequent_sets(df, least, share).collect()}
        assert {s: r.baskets for s, r in got.items()} == enough and max(map(len, enough)) >= 3
        for s, row in got.items():
            assert math.isclose(row.lift, (count[s] / 120) / math.prod(count[(p,)] / 120 for p in s), rel_tol=1e-9)
    assert baskets.frequent_sets(df.where("basket < 2"), 3).count() == 0


def test_level_runs_are_the_best_of_all_cuttings():
    rng = np.random.default_rng(5)

    def cost(values, starts):
        return sum(((part - part.mean()) ** 2).sum() + 0.02 for part in np.split(values, starts[1:]))

    for _ in range(60):
        values = rng.normal(0, 0.05, rng.integers(1, 10)) + np.repeat(rng.normal(0, 0.3, 10), 3)[:10][:1] * (rng.random() < 0.5)
        values = np.where(np.arange(len(values)) >= rng.integers(0, 10), values + 0.4, values)
        best = min(cost(values, [0, *cut]) for n in range(len(values)) for cut in itertools.combinations(range(1, len(values)), n))
        assert math.isclose(cost(values, level_runs(values, 0.02)), best, abs_tol=1e-8)
    assert level_runs(np.repeat([1.0, 5.0, 1.0], 20_000), 0.02) == [0, 20_000, 40_000]


def test_cost_level_shift_example(spark):
    rows = [(1, D(2023, m, 1), Decimal(p)) for m, p in enumerate([10, 10, 10, 20, 20], 1)] + [(1, D(2023, 1, 1), Decimal(3)), (1, None, Decimal(90)),
                                                                                           (2, D(2023, 1, 1), Decimal(5)), (1, D(2023, 2, 9), Decimal(0))]
    got = pricing.cost_level_shifts(spark.createDataFrame(rows, "product_id long, start_date date, usd_price decimal(10,2)")).collect()
    assert [(r.product_id, r.shift_date) for r in got] == [(1, D(2023, 4, 1))]
    assert np.allclose([got[0].old_level, got[0].new_level, got[0].change], [10, 20, 1])


def test_visits_from_a_restarted_stream_with_late_events(spark, tmp_path):
    def at(minutes: float):
        return dt.datetime(2024, 3, 31, 1, 50) + dt.timedelta(minutes=minutes)

    events = [(1, at(0), 1, "view", None, "a"), (2, at(20), 1, "purchase", 5.0, "a"), (3, at(50), 1, "purchase", None, "a"), (4, at(81), 1, "view", 9.0, None),
              (4, at(81), 1, "view", 9.0, None), (4, at(81), 1, "Purchase", 9.0, None), (5, None, 1, "view", None, None), (6, at(1), None, "view", None, None)]
    late = [(7, at(65), 1, "view", None, None), (8, at(500), 2, "purchase", 1.5, "")]
    names = ["event_id", "ts", "user_id", "event_type", "value", "props"]
    types = [pa.int64(), pa.timestamp("us"), pa.int64(), pa.string(), pa.float64(), pa.string()]

    def run(name: str | None = None, rows=()):
        if name:
            pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names), tmp_path / "in" / name)
        return sorted(tuple(r) for r in user_visits(store_events(spark, str(tmp_path / "in"), str(tmp_path / "state"))).collect())

    (tmp_path / "in").mkdir()
    first = run("1.parquet", events)
    assert first == [(1, at(0), at(50), 3, 2, 5.0), (1, at(81), at(81), 2, 0, 0.0)]
    assert run() == first
    assert run("2.parquet", late) == [(1, at(0), at(81), 6, 2, 5.0), (2, at(500), at(500), 1, 1, 1.5)]
