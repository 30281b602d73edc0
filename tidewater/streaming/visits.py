"""Visits of users, from a stream of web events that may arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.streaming.merge import is_directory

EVENTS_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"


def store_events(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Append the event files that are new since the last run to the stored events, and return all of them.

    Each file counts once, however often a run is stopped and started again: the stream's
    checkpoint and the stored table's log are both kept under ``root``.
    """
    reader = spark.readStream.schema(EVENTS_SCHEMA)
    if not is_directory(spark, path):
        path, _, name = path.rstrip("/").rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    stream = reader.parquet(path).where("ts is not null and user_id is not null")
    stream.writeStream.format("parquet").option("path", f"{root}/events").option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(EVENTS_SCHEMA).parquet(f"{root}/events")


def user_visits(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """One row per visit: events of a user with no more than ``gap_minutes`` between neighbours.

    Fully equal rows count once.  Events are first summed per user and stretch of ``gap_minutes``,
    whose events always belong together, so that even a very busy user has few rows to put in
    order.  A late event may lengthen a visit or join two, as visits are built from all events.
    """
    bought = F.col("event_type") == "purchase"
    stretches = events.where("ts is not null and user_id is not null").distinct() \
        .groupBy("user_id", F.window("ts", f"{gap_minutes} minutes")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("events"), F.count_if(bought).alias("purchases"),
        F.sum(F.when(bought, F.coalesce("value", F.lit(0.0))).otherwise(0.0)).alias("value"))
    by_time = Window.partitionBy("user_id").orderBy("first")
    pause = F.col("first") - F.lag("last").over(by_time)
    opens = F.coalesce(pause > F.expr(f"interval {gap_minutes} minutes"), F.lit(True)).cast("int")
    visits = stretches.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(by_time))
    return visits.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start"), F.max("last").alias("visit_end"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.sum("value").alias("purchase_value")).drop("visit")
