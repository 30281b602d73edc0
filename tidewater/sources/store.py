"""A versioned, all-or-nothing table store on a shared file system.

Parquet has no multi-table transaction, so each publish writes every table
of a layer into a new run folder and only then records a manifest for the
run.  Readers follow the newest manifest, so a failed or interrupted publish
is never seen, and a rerun publishes a new, identical version instead of
overwriting (and deleting) an earlier one.  Nothing is ever removed; old runs
can be expired by the platform's retention policy.

Layout::

    <root>/<layer>/<table>/run=<run_id>/part-*.parquet
    <root>/<layer>/_manifests/run=<run_id>/part-*.json   (table, path, rows)
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    """A sortable, unique run id: UTC time then a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Publish and read layers of Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, layer: str, name: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{name}/run={run_id}"

    def write_manifest(self, run_id: str, entries: list[tuple[str, str, str, int]]) -> None:
        """Make the (layer, table, path, row count) entries of a run visible, all at once."""
        rows = self.spark.createDataFrame(entries, "layer string, table_name string, path string, row_count bigint")
        rows.withColumn("run_id", F.lit(run_id)).coalesce(1).write.mode("errorifexists").json(
            f"{self.root}/_manifests/run={run_id}")

    def publish(self, layer: str, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write every table of ``tables`` and then the manifest of the run.

        Returns the tables read back from their written files, which also cuts
        their lineage.  If any write fails no manifest is written and readers
        keep seeing the previous version.
        """
        run = StoreRun(self)
        written = {name: run.write(layer, name, df) for name, df in tables.items()}
        run.publish()
        return written

    def tables(self) -> set[tuple[str, str]]:
        """The (layer, table) pairs that have been published."""
        try:
            entries = self.spark.read.schema("layer string, table_name string").json(f"{self.root}/_manifests")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return set()
        return {tuple(r) for r in entries.select("layer", "table_name").distinct().collect()}

    def manifest(self, layer: str) -> DataFrame:
        """The newest manifest entry of every table of a layer."""
        entries = self.spark.read.schema(
            "layer string, table_name string, path string, row_count bigint, run_id string"
        ).json(f"{self.root}/_manifests").where(F.col("layer") == layer)
        latest = entries.groupBy("table_name").agg(
            F.max(F.struct("run_id", "path", "row_count")).alias("m"))
        return latest.select("table_name", "m.run_id", "m.path", "m.row_count")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the newest published version of a table."""
        rows = self.manifest(layer).filter(F.col("table_name") == name).select("path").take(1)
        if not rows:
            raise KeyError(f"no published table {layer}.{name} under {self.root}")
        return self.spark.read.parquet(rows[0]["path"])


class StoreRun:
    """Tables of any layers that are written one after the other and become visible together."""

    def __init__(self, store: TableStore):
        self.store, self.run_id = store, new_run_id()
        self.entries: list[tuple[str, str, str, int]] = []

    def write(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        """Write a table, unseen by readers, and return it as read back from its files."""
        path = self.store.table_path(layer, name, self.run_id)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        back = self.store.spark.read.parquet(path)
        self.entries.append((layer, name, path, back.count()))
        return back

    def publish(self) -> None:
        self.store.write_manifest(self.run_id, self.entries)
