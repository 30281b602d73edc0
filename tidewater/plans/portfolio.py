"""The product portfolio, reviewed from the CSV files that the reporting notebooks get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.keys import gap_free_id, running_total
from tidewater.plans.gold import transaction_profit
from tidewater.sources.files import read_csv_typed, write_csv
from tidewater.sources.store import new_run_id

YEAR = 2024
#: a product belongs to the first class whose share of revenue isn't reached by the products before it
CLASSES = (("A", 0.8), ("B", 0.95))


def through_csv(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write every table as a CSV folder in a new sub-folder, and read each back with its column types."""
    base = f"{folder.rstrip('/')}/export-{new_run_id()}"
    for name, df in tables.items():
        write_csv(df, f"{base}/{name}")
    return {name: read_csv_typed(df.sparkSession, f"{base}/{name}", df.schema) for name, df in tables.items()}


def portfolio_review(sales: DataFrame, costs: DataFrame, rates: DataFrame, year: int = YEAR) -> DataFrame:
    """Products by revenue, with their class (A, B, C), profit and how much their monthly demand varies.

    Ranks and running revenue come from a distributed sort, so the catalogue may be large.
    """
    sold = transaction_profit(sales.where(F.col("product_id").isNotNull() & (F.year("sale_date") == year)), costs, rates)
    monthly = sold.groupBy("product_id", F.month("sale_date").alias("month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("revenue"), F.coalesce(F.sum("profit"), F.lit(0)).alias("profit"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("decimal(19,0)").alias("units"))
    per = monthly.groupBy("product_id").agg(
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"), F.sum("profit").cast("decimal(28,2)").alias("profit"),
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("units")).alias("squares"))
    # over twelve months, of which those without sales are zero
    spread = F.sqrt((12 * F.col("squares") - F.col("units") * F.col("units")).cast("double"))
    variation = F.when(F.col("units") > 0, spread / F.col("units").cast("double"))
    order = [F.col("revenue").desc(), F.col("product_id").asc()]
    ranked = running_total(gap_free_id(per.withColumn("demand_variation", variation), order, "rank"), order, "revenue", "upto").checkpoint()
    everything = ranked.agg(F.sum("revenue")).scalar()
    share = F.when(everything > 0, (F.col("upto") - F.col("revenue")).cast("double") / everything.cast("double"))
    label = F.lit("C")
    for name, limit in reversed(CLASSES):
        label = F.when(F.col("share_before") < limit, name).otherwise(label)
    return ranked.withColumn("share_before", share).select("product_id", "rank", "revenue", "profit", "share_before", label.alias("class"), "demand_variation")
