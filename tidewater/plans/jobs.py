"""Named jobs: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` is a folder holding the five raw tables as Parquet
(``sales_raw``, ``crm_customers``, ``products_raw``, ``import_costs``,
``usd_brl_quotes``).  Every job plans its result from those inputs; jobs
that publish tables write them under the warehouse root of the session
(``spark.tidewater.warehouse``, else a folder in ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.plans import baskets, coverage, customers, late_sales, models, portfolio, pricing, publish, quality, reports, silver
from tidewater.plans.warehouse import Warehouse
from tidewater.session import shared_folder, warehouse_root
from tidewater.sources.store import TableStore
from tidewater.streaming import sales_streams, visits
from tidewater.streaming.merge import SalesMergeTable


def _wh(spark: SparkSession, source_dir: str) -> Warehouse:
    return Warehouse(spark, source_dir)


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark))


# ---------------------------------------------------------------- layers

def load_bronze_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.load_bronze_tables(_wh(spark, source_dir), _store(spark))


def validate_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.validate_bronze(_wh(spark, source_dir).bronze)


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.publish_silver_sales(_wh(spark, source_dir), _store(spark))


def sales_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return publish.publish_table(_store(spark), "silver", "sales_quarantine",
                                 silver.sales_quarantine(wh.sales_raw))


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver_customers


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver_products


def silver_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver_costs


def silver_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).silver_exchange_rate


def validate_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.validate_silver(wh.silver_customers, wh.silver_products, wh.silver_costs, wh.silver_sales)


def _publish_gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return publish.publish_table(_store(spark), "gold", name, wh.gold_tables()[name])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "dim_customer")


def category_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "category_mapping")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "dim_product")


def dim_exchange_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "dim_exchange_rate")


def fact_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "fact_costs")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return _publish_gold(spark, source_dir, "fact_sales")


def validate_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.validate_gold(wh.gold_tables(), wh.silver_sales)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.build_warehouse(_wh(spark, source_dir), _store(spark))


def export_gold_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    return publish.export_gold_csv(_wh(spark, source_dir), warehouse_root(spark) + "/exports")


def crm_json_to_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return publish.crm_json_to_csv(spark, wh.crm_customers, warehouse_root(spark) + "/exports")


# ------------------------------------------------------------- profiling

def sales_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.sales_overview(wh.sales_raw, wh.silver_sales)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_column_profile(_wh(spark, source_dir).sales_raw)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_column_profile(_wh(spark, source_dir).sales_raw, approximate=True)


def empty_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.empty_sales_rows(_wh(spark, source_dir).sales_raw)


def duplicate_sales_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_sales_rows(_wh(spark, source_dir).sales_raw)


def duplicate_sale_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_sale_ids(_wh(spark, source_dir).sales_raw)


def sale_date_format_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sale_date_format_census(_wh(spark, source_dir).sales_raw)


def sale_date_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sale_date_parse_failures(_wh(spark, source_dir).sales_raw)


def sales_total_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_total_stats(_wh(spark, source_dir).silver_sales)


def approx_sales_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.approx_sales_total_quantiles(_wh(spark, source_dir).silver_sales)


def unit_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.unit_price_outliers(_wh(spark, source_dir).silver_sales)


def sales_range_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.sales_range_check(_wh(spark, source_dir).silver_sales)


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.revenue_reconciliation(wh.silver_sales, wh.fact_sales)


def category_spelling_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.category_spelling_counts(_wh(spark, source_dir).products_raw)


def category_review_list(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.category_review_list(wh.category_mapping, wh.products_raw)


def category_cardinality_change(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.category_cardinality_change(wh.products_raw, wh.silver_products, wh.dim_product)


def same_day_cost_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.same_day_cost_conflicts(_wh(spark, source_dir).silver_costs)


def contact_pattern_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.contact_pattern_check(_wh(spark, source_dir).silver_customers)


def orphan_sale_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.orphan_sale_keys(wh.fact_sales, wh.dim_customer, wh.dim_product)


def price_discrepancies(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return quality.price_discrepancies(wh.fact_sales, wh.dim_product)


# ---------------------------------------------------------------- profit

def transaction_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).transaction_profit


def product_gross_loss(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_gross_loss(_wh(spark, source_dir).txn)


def product_net_profit(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_net_profit(_wh(spark, source_dir).txn)


def top_loss_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_loss_products(reports.product_net_profit(wh.txn), wh.dim_product)


def top_loss_products_by_pct(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_loss_products_by_pct(reports.product_net_profit(wh.txn), wh.dim_product)


def worst_margin_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.worst_margin_products(reports.product_net_profit(_wh(spark, source_dir).txn))


def loss_incidence(spark: SparkSession, source_dir: str) -> DataFrame:
    txn = _wh(spark, source_dir).txn
    return reports.loss_incidence(txn, reports.product_net_profit(txn))


def uncosted_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.uncosted_sales(wh.fact_sales, wh.cost_history)


def sale_rate_asof(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.sale_rate_asof(wh.fact_sales, wh.silver_exchange_rate)


def kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.kpi_summary(wh.txn, wh.dim_product, wh.dim_customer)


def monthly_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.monthly_kpis(wh.txn, wh.dim_product)


# ------------------------------------------------------------- customers

def customer_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_metrics(wh.fact_sales, wh.dim_customer, wh.dim_product)


def loyal_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    metrics = reports.customer_metrics(wh.fact_sales, wh.dim_customer, wh.dim_product)
    return reports.loyal_customers(metrics, wh.dim_customer)


def loyal_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    metrics = reports.customer_metrics(wh.fact_sales, wh.dim_customer, wh.dim_product)
    loyal = reports.loyal_customers(metrics, wh.dim_customer)
    return reports.loyal_category_mix(wh.fact_sales, wh.dim_customer, wh.dim_product, loyal)


def customer_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_profitability(_wh(spark, source_dir).txn)


def profit_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.profit_contribution(reports.customer_profitability(_wh(spark, source_dir).txn))


def customer_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.customer_activity(wh.txn, wh.dim_customer)


def customer_sales_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_sales_ranking(_wh(spark, source_dir).fact_sales)


def product_sale_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.product_sale_counts(wh.fact_sales, wh.dim_product)


def sales_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.sales_by_state(wh.fact_sales, wh.dim_customer)


def top_reference_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return reports.top_reference_cities(wh.fact_sales, wh.dim_customer)


def customers_by_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customers_by_geo(_wh(spark, source_dir).dim_customer)


def repeatable_sample(spark: SparkSession, source_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    return reports.repeatable_sample(_wh(spark, source_dir).fact_sales, n, seed)


# --------------------------------------------------------------- calendar

def daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_summary(spark, _wh(spark, source_dir).txn)


def yearly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.yearly_summary(reports.daily_summary(spark, _wh(spark, source_dir).txn))


def daily_rolling_means(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.daily_rolling_means(reports.daily_summary(spark, _wh(spark, source_dir).txn))


def margin_vs_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    rolling = reports.daily_rolling_means(reports.daily_summary(spark, wh.txn))
    return reports.margin_vs_rate(rolling, wh.dim_exchange_rate)


def weekday_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_average(spark, _wh(spark, source_dir).fact_sales)


def weekday_average_observed(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_average_observed(spark, _wh(spark, source_dir).fact_sales)


def weekday_bias(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekday_bias(spark, _wh(spark, source_dir).fact_sales)


def silent_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.silent_days(spark, _wh(spark, source_dir).fact_sales)


# -------------------------------------------------------------- catalogue

def category_price_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_price_stats(_wh(spark, source_dir).dim_product)


def pareto_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.pareto_share(_wh(spark, source_dir).fact_sales)


def sales_per_product_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_per_product_histogram(_wh(spark, source_dir).fact_sales)


# ----------------------------------------------------------------- models

def daily_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.daily_demand(_wh(spark, source_dir).fact_sales)


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.demand_forecast_from_sales(_wh(spark, source_dir).fact_sales)


def seasonal_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.seasonal_demand_forecast(_wh(spark, source_dir).fact_sales)


def forecast_error(spark: SparkSession, source_dir: str) -> DataFrame:
    fc = models.demand_forecast_from_sales(_wh(spark, source_dir).fact_sales)
    return models.demand_forecast_error(fc)


def forecast_first_week(spark: SparkSession, source_dir: str) -> DataFrame:
    fc = models.demand_forecast_from_sales(_wh(spark, source_dir).fact_sales)
    return models.forecast_first_week(fc)


def customer_product_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return models.customer_product_interactions(wh.fact_sales, wh.dim_product)


def item_similarity(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return models.product_similarity(models.customer_product_interactions(wh.fact_sales, wh.dim_product))


def similar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    sim = models.product_similarity(models.customer_product_interactions(wh.fact_sales, wh.dim_product))
    return models.similar_products(sim, wh.dim_product)


def customer_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    shared_folder(spark)
    # read twice: for the similarity and for what each customer has
    pairs = models.customer_product_interactions(wh.fact_sales, wh.dim_product).checkpoint()
    similar = models.similar_products(models.product_similarity(pairs), wh.dim_product)
    return models.customer_recommendations(pairs, similar)


def next_month_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.next_month_demand(_wh(spark, source_dir).fact_sales)


# ------------------------------------------------------------------ pricing

def price_review(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return pricing.price_review(wh.dim_product, wh.cost_history, wh.dim_exchange_rate)


def profit_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.profit_change_drivers(_wh(spark, source_dir).transaction_profit)


def cost_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    return pricing.cost_level_shifts(_wh(spark, source_dir).cost_history)


def portfolio_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export three gold tables as CSV files, and review the products from those files alone."""
    tables = _wh(spark, source_dir).gold_tables()
    read = portfolio.through_csv({n: tables[n] for n in ("fact_sales", "fact_costs", "dim_exchange_rate")}, shared_folder(spark))
    return portfolio.portfolio_review(*read.values())


# ---------------------------------------------------------------- customers

def customer_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_identities(_wh(spark, source_dir).crm_customers)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_segments(_wh(spark, source_dir).fact_sales)


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_retention(_wh(spark, source_dir).fact_sales)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish one sketch of buyers per day, and count active customers of any period from those."""
    return customers.publish_active_customers(_store(spark), _wh(spark, source_dir).fact_sales)


def product_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_bundles(_wh(spark, source_dir).fact_sales)


def late_sales_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_sales.late_sales_estimate(_wh(spark, source_dir).sales_raw)


# --------------------------------------------------------------------- gaps

def dim_date_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the calendar, and return the days of the sales period with the data there is for each."""
    wh = _wh(spark, source_dir)
    calendar = _publish_gold(spark, source_dir, "dim_date")
    return coverage.date_coverage(calendar, wh.fact_sales, wh.silver_exchange_rate, wh.cost_history)


def customer_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return coverage.customer_recency(wh.fact_sales, wh.dim_customer)


def rate_gap_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return coverage.rate_gap_days(_wh(spark, source_dir).silver_exchange_rate)


# -------------------------------------------------------------- incremental

def _state_root(spark: SparkSession, kind: str, source_dir: str) -> str:
    return f"{warehouse_root(spark)}/{kind}/{sales_streams.source_key(source_dir)}"


def incremental_sales_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the sales files that are new since the last run into the gold sales table, by id.

    Progress is kept per file, so a line is merged whenever its file comes, whatever its
    ``ingested_at``; a stopped run resumes with the files it had not finished.
    """
    root = _state_root(spark, "incremental/fact_sales", source_dir)
    table = SalesMergeTable(spark, root + "/table")
    lines = sales_streams.read_sales_stream(spark, f"{source_dir.rstrip('/')}/sales_raw.parquet")
    sales_streams.stream_into_table(table, lines, root + "/checkpoint")
    return sales_streams.fact_sales_view(table)


def stream_silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales lines into the silver sales table; a rerun picks up only new files."""
    root = _state_root(spark, "streams/silver_sales", source_dir)
    table = SalesMergeTable(spark, root + "/table")
    stream = sales_streams.read_sales_stream(spark, f"{source_dir.rstrip('/')}/sales_raw.parquet")
    sales_streams.stream_into_table(table, stream, root + "/checkpoint")
    return sales_streams.silver_sales_view(table)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the sales lines and keep sale count and revenue per sale date."""
    root = _state_root(spark, "streams/daily_revenue", source_dir)
    table = sales_streams.daily_revenue_table(spark, root + "/table")
    stream = sales_streams.read_sales_stream(spark, f"{source_dir.rstrip('/')}/sales_raw.parquet")
    sales_streams.stream_daily_revenue(table, stream, root + "/checkpoint")
    return sales_streams.daily_revenue_view(table)


def user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the new event files into the stored events, and group all of those into visits."""
    root = _state_root(spark, "streams/user_visits", source_dir)
    return visits.user_visits(visits.store_events(spark, f"{source_dir.rstrip('/')}/events.parquet", root))
