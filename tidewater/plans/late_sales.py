"""Revenue that is still to arrive, estimated from how late earlier months' sales came."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.plans.bronze import SALES_TEXT_COLUMNS, non_empty_sales
from tidewater.plans.reports import PERIOD_START
from tidewater.plans.silver import typed_sales

AS_OF = _dt.date(2024, 6, 1)


def revenue_changes(sales_raw: DataFrame) -> DataFrame:
    """Return (month, known_in, change): what each calendar month's deliveries changed of each sale month's revenue.

    A sale's lines are first reduced to the last one of each month of delivery.  Each of those
    counts from its month on, until a later one takes its place.
    """
    typed = typed_sales(non_empty_sales(sales_raw)).where("id is not null")
    # the later line wins, and of lines of one instant the one with the greatest text, as in the silver layer
    line = F.struct("ingested_at", *[f"raw_{c}" for c in SALES_TEXT_COLUMNS], "sale_date", F.coalesce("total", F.lit(0)).alias("total"))
    known_in = F.trunc(F.col("ingested_at").cast("date"), "month")
    last = typed.groupBy("id", known_in.alias("known_in")).agg(F.max(line).alias("line")).select("id", "known_in", "line.sale_date", "line.total")
    values = last.withColumn("until", F.lead("known_in").over(Window.partitionBy("id").orderBy("known_in")))
    steps = F.array(F.struct(F.col("known_in").alias("at"), F.col("total").alias("change")), F.struct(F.col("until").alias("at"), (-F.col("total")).alias("change")))
    return values.where("sale_date is not null").select(F.trunc("sale_date", "month").alias("month"), F.inline(steps)) \
        .where("at is not null").groupBy("month", F.col("at").alias("known_in")).agg(F.sum("change").alias("change"))


def late_sales_estimate(sales_raw: DataFrame, as_of: _dt.date = AS_OF, start: _dt.date = PERIOD_START) -> DataFrame:
    """Per sale month up to ``as_of``: revenue known then, expected in the end, and known today.

    The expected revenue grows from month to month of waiting as that of earlier months did (a
    development triangle).  Only the oldest month is taken as complete.
    """
    changes = revenue_changes(sales_raw).checkpoint()
    month = F.explode(F.sequence(F.lit(start), F.lit(as_of), F.expr("interval 1 month"))).alias("month")
    months = sales_raw.sparkSession.range(1).select(month).withColumn("age", F.months_between(F.lit(as_of), "month").cast("int"))
    waits = months.withColumn("wait", F.explode(F.sequence(F.lit(0), F.col("age"))))
    reached = F.col("known_in") <= F.add_months("month", F.col("wait"))
    known = waits.join(changes, "month", "left").groupBy("month", "age", "wait").agg(
        F.coalesce(F.sum(F.when(reached, F.col("change"))), F.lit(0)).alias("known"))
    following = known.select("month", (F.col("wait") - 1).alias("wait"), F.col("known").alias("next"))
    growth = known.join(following, ["month", "wait"]).groupBy("wait").agg(
        F.when(F.sum("known") != 0, F.sum("next").cast("double") / F.sum("known").cast("double")).otherwise(1.0).alias("growth"))
    factors = growth.agg(F.array_sort(F.collect_list(F.struct("wait", "growth")))).scalar()  # one entry per month of waiting
    actual = changes.groupBy("month").agg(F.sum("change").alias("actual"))
    later = F.filter("factors", lambda f: f["wait"] >= F.col("age"))
    expected = F.aggregate(later, F.col("known").cast("double"), lambda value, f: value * f["growth"])
    money = "decimal(20,2)"
    last = known.where("wait = age").withColumn("factors", factors)
    return last.withColumn("expected", expected).join(actual, "month", "left").select(
        "month", F.col("known").cast(money).alias("known_revenue"), F.col("expected").alias("expected_revenue"),
        (F.col("expected") - F.col("known").cast("double")).alias("to_come"),
        F.coalesce("actual", F.lit(0)).cast(money).alias("actual_revenue"))
