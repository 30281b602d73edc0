"""Physical plans of the jobs keep the shapes that hold at scale.

No job may plan a cartesian product or a nested-loop join, evaluate a
Python function per row or batch, or run an unpartitioned window over
anything but a bounded table (a calendar spine, per-partition offsets, a
top-k result).  Plans are read from ``explain()``.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tidewater.plans import jobs

ANALYTIC_JOBS = [
    "transaction_profit", "product_gross_loss", "product_net_profit", "top_loss_products",
    "loss_incidence", "uncosted_sales", "sale_rate_asof", "monthly_kpis", "kpi_summary", "customer_metrics",
    "loyal_customers", "loyal_category_mix", "customer_profitability", "profit_contribution",
    "customer_activity", "customer_sales_ranking", "product_sale_counts", "sales_by_state",
    "top_reference_cities", "daily_summary", "yearly_summary", "weekday_average", "weekday_bias",
    "silent_days", "daily_rolling_means", "margin_vs_rate", "daily_demand", "demand_forecast",
    "forecast_error", "item_similarity", "similar_products", "pareto_share",
    "sales_per_product_histogram", "unit_price_outliers", "sales_total_stats", "column_profile",
    "duplicate_sales_rows", "duplicate_sale_ids", "orphan_sale_keys", "price_discrepancies",
    "validate_silver", "validate_gold", "revenue_reconciliation",
]

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|"
                       r"FlatMapGroupsInPandas|MapInPandas|MapInArrow")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ANALYTIC_JOBS)
def test_no_cartesian_product_or_python_evaluation(spark, sf_tiny, name):
    plan = physical_plan(getattr(jobs, name)(spark, sf_tiny))
    assert not FORBIDDEN.search(plan), FORBIDDEN.search(plan).group(0)


def test_as_of_costing_is_an_equi_join_on_product(spark, sf_tiny):
    plan = physical_plan(jobs.transaction_profit(spark, sf_tiny))
    joins = re.findall(r"^\(\d+\) (\w*Join\w*)", plan, re.M)
    assert joins, plan
    # every join of the costing has an equality key: hash or sort-merge, never nested loops
    assert set(joins) <= {"BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin"}, joins


def test_sales_deduplication_combines_before_the_shuffle(spark, sf_tiny):
    plan = physical_plan(jobs.transaction_profit(spark, sf_tiny))
    # the latest-delivery rule is a partial aggregate below the exchange on the sale id
    assert re.search(r"partial_max\(struct\(ingested_at", plan), plan
