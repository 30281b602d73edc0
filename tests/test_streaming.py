"""Incremental merges and sales streams, on small made-up sales lines.

Every result is compared with the batch silver rule applied to all lines
at once, which is the answer a merge must reach however the lines are cut
into batches, stopped, restarted or replayed.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidewater.plans.bronze import non_empty_sales
from tidewater.plans.silver import latest_lines, sales_quarantine, silver_sales, typed_sales
from tidewater.streaming import (
    SalesMergeTable,
    daily_revenue_table,
    daily_revenue_view,
    fact_sales_view,
    read_sales_stream,
    silver_sales_view,
    stream_daily_revenue,
    stream_into_table,
)
from tidewater.streaming.merge import daily_revenue_changes
from tidewater.streaming.sales_streams import RAW_SALES_SCHEMA

T0 = dt.datetime(2023, 1, 1, 8, 0, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


# Made-up sales lines with the usual dirt: an exact re-delivery, a later
# correction, a late line, a tie on ingested_at, an empty line, lines
# without a usable id, a bad date and a NULL total.
LINES = [
    ("1", "10", "7", "2", "100.00", "2023-01-01", at(1)),
    ("1", "10", "7", "2", "100.00", "2023-01-01", at(30)),        # re-delivered copy
    ("2", "11", "7", "1", "50.5", "02-01-2023", at(2)),
    ("2", "11", "7", "3", "151.5", "02-01-2023", at(60)),         # correction, next batch
    ("3", "12", "8", "1", "20", "2023-01-02", at(3)),
    ("3", "12", "8", "1", "20", "2023-01-03", at(3)),             # same instant, later text wins
    ("4", "13", "9", "5", None, "2023-01-02", at(4)),             # no total
    ("5", "13", "9", "1", "9.99", "2023/01/02", at(5)),           # unreadable date
    ("6", "14", "7", "1", "70.00", "2023-01-01", at(24 * 90)),    # arrives three months late
    (None, "10", "7", "1", "1.00", "2023-01-01", at(6)),          # no id
    ("x7", "10", "7", "1", "1.00", "2023-01-01", at(7)),          # id is not a number
    (" ", "", None, " ", "", None, at(8)),                         # empty line
    ("1", "10", "7", "4", "200.00", "2023-01-04", at(24 * 40)),   # correction moves the sale
]


def lines_df(spark, rows=LINES):
    return spark.createDataFrame(rows, RAW_SALES_SCHEMA)


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def upsert_in_batches(table, lines, period: str) -> int:
    """Merge the lines after the table's mark, one batch per period of ``ingested_at``."""
    version, mark = table.progress()
    pending = lines if mark is None else lines.filter(F.col("ingested_at") > F.lit(mark))
    batches = pending.withColumn("start", F.date_trunc(period, "ingested_at"))
    starts = [r["start"] for r in batches.select("start").distinct().orderBy("start").collect()]
    return sum(table.merge(batches.filter(F.col("start") == F.lit(start)).drop("start"), version + i)
               for i, start in enumerate(starts, 1))


SILVER_COLS = ["id", "id_client", "id_product", "qtd", "total", "sale_date", "ingested_at"]


def expected_silver(spark, rows=LINES):
    return rows_of(silver_sales(lines_df(spark, rows)), SILVER_COLS)


def fresh_root() -> str:
    return tempfile.mkdtemp(prefix="tidewater-merge-")


def test_upsert_in_daily_batches_equals_silver(spark):
    table = SalesMergeTable(spark, fresh_root(), ids_per_bucket=2)
    merged = upsert_in_batches(table, lines_df(spark), period="day")
    assert merged >= 5
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)
    gold = fact_sales_view(table)
    assert gold.columns == ["id", "client_id", "product_id", "sale_date", "quantity", "total_amount"]


def test_lines_dealt_by_bucket_are_merged_without_another_shuffle(spark):
    typed = typed_sales(non_empty_sales(lines_df(spark))).withColumn("bucket", F.floor(F.col("id") / 2))
    merged = latest_lines(typed.repartition("bucket"), ("bucket",))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert rows_of(merged, SILVER_COLS) == expected_silver(spark)


def test_daily_changes_need_no_join(spark):
    rows = silver_sales(lines_df(spark))
    changes = daily_revenue_changes(rows, rows, rows)
    assert "Join" not in changes._jdf.queryExecution().executedPlan().toString()
    assert all(r["sales"] == r["revenue"] == r["priced"] == 0 for r in changes.collect())


def test_a_merge_stores_its_lines_once(spark):
    root = fresh_root()
    SalesMergeTable(spark, root).merge(lines_df(spark), 0)
    folders = [f"{root}/{name}" for name in os.listdir(root) if name not in ("quarantine", "_commits")]
    stored = spark.read.option("recursiveFileLookup", "true").parquet(*folders)
    assert stored.count() == len(expected_silver(spark))


def test_upsert_resumes_after_a_stop_and_ignores_a_replay(spark):
    table = SalesMergeTable(spark, fresh_root(), ids_per_bucket=2)
    early = lines_df(spark).filter(F.col("ingested_at") < F.lit(at(40)))
    upsert_in_batches(table, early, period="day")
    version_after_stop, mark = table.progress()
    assert mark == at(30)
    # a restart over all lines merges only what came after the mark
    upsert_in_batches(table, lines_df(spark), period="week")
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)
    # the same lines merged again as a new version change nothing
    last, _ = table.progress()
    assert table.merge(lines_df(spark), last + 1)
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)
    # a committed version is never merged twice
    assert not table.merge(lines_df(spark), version_after_stop)


def test_an_interrupted_batch_is_invisible_and_redone(spark):
    table = SalesMergeTable(spark, fresh_root(), ids_per_bucket=2)
    first = lines_df(spark).filter(F.col("ingested_at") < F.lit(at(10)))
    assert table.merge(first, 0)

    def fail(before, after, batch):
        raise RuntimeError("stopped")

    rest = lines_df(spark).filter(F.col("ingested_at") >= F.lit(at(10)))
    with pytest.raises(RuntimeError):
        table.merge(rest, 1, side_outputs={"broken": fail})
    assert table.progress()[0] == 0
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(
        spark, [r for r in LINES if r[6] < at(10)])
    assert table.merge(rest, 1)
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)


def test_quarantine_keeps_lines_without_a_usable_id(spark):
    table = SalesMergeTable(spark, fresh_root())
    upsert_in_batches(table, lines_df(spark), period="month")
    reasons = {(r["id"], r["reason"]) for r in table.quarantine().collect()}
    assert (None, "missing_id") in reasons and ("x7", "bad_id") in reasons
    assert ("5", "bad_date") in reasons


def expected_daily(spark, rows=LINES):
    """Count and revenue per sale date over the silver rows, computed in Python."""
    per_day = defaultdict(lambda: [0, None])
    for r in silver_sales(lines_df(spark, rows)).collect():
        if r["sale_date"] is None:
            continue
        day = per_day[r["sale_date"]]
        day[0] += 1
        if r["total"] is not None:
            day[1] = (day[1] or Decimal(0)) + r["total"]
    return sorted((d, n, rev) for d, (n, rev) in per_day.items())


LANDING_SCHEMA = pa.schema([(c, pa.string()) for c in
                            ("id", "id_client", "id_product", "qtd", "total", "sale_date")]
                           + [("ingested_at", pa.timestamp("us", tz="UTC"))])


def drop_files(folder: str, rows, files: int, prefix: str = "part") -> None:
    """Drop ``rows`` into ``folder`` as ``files`` Parquet files in ingestion order, as a loader does."""
    os.makedirs(folder, exist_ok=True)
    ordered = sorted(rows, key=lambda r: r[6])
    size = -(-len(ordered) // files)
    for i in range(files):
        chunk = ordered[i * size:(i + 1) * size]
        if chunk:
            cols = list(zip(*[(*r[:6], r[6].replace(tzinfo=dt.timezone.utc)) for r in chunk]))
            table = pa.Table.from_arrays([pa.array(c, t) for c, t in zip(cols, LANDING_SCHEMA.types)],
                                         schema=LANDING_SCHEMA)
            pq.write_table(table, f"{folder}/{prefix}-{i:03d}.parquet")


def test_stream_maintains_silver_and_daily_revenue_across_restarts(spark):
    root = fresh_root()
    landing = f"{root}/landing"
    first, second = LINES[:7], LINES[7:]
    drop_files(landing, first, files=3)
    table = SalesMergeTable(spark, f"{root}/table", ids_per_bucket=2)
    stream = read_sales_stream(spark, landing, max_files_per_trigger=1)
    stream_daily_revenue(table, stream, f"{root}/checkpoint")
    assert table.progress()[0] >= 2            # one micro-batch per file
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark, first)

    # more files arrive; the restarted query reads only those
    drop_files(landing, second, files=2, prefix="later")
    stream = read_sales_stream(spark, landing, max_files_per_trigger=1)
    stream_daily_revenue(table, stream, f"{root}/checkpoint")
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)
    daily = rows_of(daily_revenue_view(table), ["sale_date", "sales", "revenue"])
    assert daily == expected_daily(spark)
    # the sale moved by its correction left its first day, where only the late sale remains
    assert {d: n for d, n, _ in daily}[dt.date(2023, 1, 1)] == 1

    # a rerun with nothing new changes nothing
    stream = read_sales_stream(spark, landing)
    stream_daily_revenue(table, stream, f"{root}/checkpoint")
    assert rows_of(daily_revenue_view(table), ["sale_date", "sales", "revenue"]) == daily


def test_stream_over_a_single_file(spark):
    root = fresh_root()
    drop_files(f"{root}/in", LINES, files=1)
    drop_files(f"{root}/in", [("99", "10", "7", "1", "5.00", "2023-01-01", at(1))], files=1, prefix="other")
    table = SalesMergeTable(spark, f"{root}/table")
    stream_into_table(table, read_sales_stream(spark, f"{root}/in/part-000.parquet"), f"{root}/checkpoint")
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)


def test_snapshots_keep_results_and_restarts_exact(spark):
    root = fresh_root()
    table = SalesMergeTable(spark, root, ids_per_bucket=2, snapshot_every=2)
    early = lines_df(spark).filter(F.col("ingested_at") < F.lit(at(40)))
    upsert_in_batches(table, early, period="day")
    assert os.listdir(f"{root}/_snapshots")
    # a new handle on the same folder starts from the newest snapshot
    again = SalesMergeTable(spark, root, ids_per_bucket=2, snapshot_every=2)
    assert again.progress() == table.progress()
    upsert_in_batches(again, lines_df(spark), period="day")
    assert rows_of(silver_sales_view(again), SILVER_COLS) == expected_silver(spark)
    reasons = sorted((r["id"] or "", r["reason"]) for r in again.quarantine().collect())
    assert reasons == sorted((r["id"] or "", r["reason"]) for r in sales_quarantine(lines_df(spark)).collect())
    assert not again.merge(lines_df(spark), 0)


def test_daily_revenue_snapshots_fold_changes_per_date(spark):
    root = fresh_root()
    landing = f"{root}/landing"
    drop_files(landing, LINES, files=5)
    table = daily_revenue_table(spark, f"{root}/table", snapshot_every=1, ids_per_bucket=2)
    stream_daily_revenue(table, read_sales_stream(spark, landing, max_files_per_trigger=1), f"{root}/checkpoint")
    assert rows_of(daily_revenue_view(table), ["sale_date", "sales", "revenue"]) == expected_daily(spark)
    state = table._state()
    assert state.snapshot is not None and state.snapshot["version"] == state.last_version
    folded = table.side_output("daily_changes", "sale_date date, sales bigint, revenue decimal(20,2), priced bigint")
    assert folded.count() == folded.select("sale_date").distinct().count()


def test_commit_folders_by_version_range_across_snapshots(spark, monkeypatch):
    from tidewater.streaming import merge

    monkeypatch.setattr(merge, "COMMITS_PER_FOLDER", 2)
    root = fresh_root()
    table = SalesMergeTable(spark, root, ids_per_bucket=2, snapshot_every=3)
    upsert_in_batches(table, lines_df(spark), period="day")
    last, _ = table.progress()
    assert len(os.listdir(f"{root}/_commits")) == last // 2 + 1
    state = table._state()
    # only the commits after the newest snapshot are read back
    assert state.snapshot is not None
    assert all(r["version"] > state.snapshot["version"] for r in state.recent)
    assert rows_of(silver_sales_view(table), SILVER_COLS) == expected_silver(spark)
