"""Merge batches of sales lines into a sales table by id, resumably.

The table keeps one typed line per sale id (the raw text beside the typed
values, so that a later line can be compared with the stored one by the
silver rule).  Rows are grouped into buckets of consecutive ids; a batch
rewrites only the buckets it touches, and because sale ids grow with time,
a batch of new sales touches the newest buckets plus the few old ones that
its corrections and late lines fall into.

Every batch has a version number, and every try at a batch writes into
folders of its own (``a=<attempt>``); nothing is overwritten or deleted.  A
try becomes visible only when its commit record is written last, so a batch
interrupted half-way is invisible and is simply tried again, and a batch
that was already committed is skipped.  Merging is a maximum per id, so
feeding the same lines twice, as the same or as a new version, leaves the
table unchanged.  Abandoned tries can be expired by retention.

Layout under ``root``::

    data/v=<version>/a=<attempt>/bucket=<b>/       every row of bucket b as of version
    quarantine/v=<version>/a=<attempt>/            the batch's unusable lines and why
    <side output>/v=<version>/a=<attempt>/         per-batch results derived from the change
    <output>/snapshot/v=<version>/a=<attempt>/     an output's rows up to version, folded
    _commits/r=<range>/v=<version>-<attempt>/      one JSON row: version, attempt, buckets,
                                                   high-water mark, ids merged, outputs
    _snapshots/v=<version>-<attempt>/              one JSON row: where every bucket's rows
                                                   are, the high-water mark, the outputs

Every ``snapshot_every`` versions the state is gathered into a snapshot, so
the work of reading the state (before each batch, and for every reader)
stays bounded however long a stream runs: the newest snapshot plus the
commits after it, which are filed by version range so older ones are not
even listed.

With a table format that has ``MERGE INTO`` (Delta Lake, Apache Iceberg) the
data and commit folders would be one such table; the rules stay the same.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.bronze import SALES_TEXT_COLUMNS, non_empty_sales
from tidewater.plans.silver import TYPED_SALES_COLUMNS, latest_lines, sales_quarantine, typed_sales
from tidewater.sources.store import new_run_id

# Ids per bucket: about a million rows, a few tens of MB of Parquet per bucket.
DEFAULT_IDS_PER_BUCKET = 1 << 20
# Committed versions between two snapshots of the table's state.
DEFAULT_SNAPSHOT_EVERY = 64
# Commit records are filed in folders of this many versions, so a reader lists
# only the folders at or after its newest snapshot.
COMMITS_PER_FOLDER = 1024

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("buckets", T.ArrayType(T.LongType())),
    T.StructField("high_water_mark", T.TimestampType()),
    T.StructField("ids", T.LongType()),
    T.StructField("outputs", T.ArrayType(T.StringType())),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("sources", T.ArrayType(T.StructType([
        T.StructField("bucket", T.LongType()),
        T.StructField("version", T.LongType()),
        T.StructField("attempt", T.StringType()),
    ]))),
    T.StructField("high_water_mark", T.TimestampType()),
    T.StructField("outputs", T.ArrayType(T.StringType())),
])

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = ("id string, id_client string, id_product string, qtd string, total string, "
                     "sale_date string, ingested_at timestamp, reason string")

# A side output gets (rows before, rows after, batch) and returns a DataFrame to store.
SideOutput = Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
# A fold shrinks the stored rows of an output when a snapshot gathers them (a sum per key).
Fold = Callable[[DataFrame], DataFrame]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (none if it does not exist)."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(jpath)]


@dataclass
class _State:
    """The committed state: the newest snapshot and the commits after it."""

    snapshot: dict | None
    recent: list[dict] = field(default_factory=list)

    @property
    def base_version(self) -> int:
        return self.snapshot["version"] if self.snapshot else -1

    @property
    def last_version(self) -> int:
        return max([self.base_version] + [r["version"] for r in self.recent])

    @property
    def high_water_mark(self):
        marks = [r["high_water_mark"] for r in self.recent if r["high_water_mark"] is not None]
        if self.snapshot and self.snapshot["high_water_mark"] is not None:
            marks.append(self.snapshot["high_water_mark"])
        return max(marks, default=None)

    def sources(self) -> dict[int, tuple[int, str]]:
        """Where the current rows of every bucket are: ``bucket -> (version, attempt)``."""
        out = {s["bucket"]: (s["version"], s["attempt"]) for s in (self.snapshot or {}).get("sources") or []}
        for r in sorted(self.recent, key=lambda r: r["version"]):
            for b in r["buckets"] or []:
                out[b] = (r["version"], r["attempt"])
        return out

    def outputs(self) -> set[str]:
        names = set((self.snapshot or {}).get("outputs") or [])
        for r in self.recent:
            names.update(r["outputs"] or [])
        return names

    def with_commit(self, commit: dict) -> "_State":
        return _State(self.snapshot, self.recent + [commit])


class SalesMergeTable:
    """A sales table kept current by merging batches of raw sales lines by id.

    Versions are merged in increasing order; a version at or below the last
    committed one counts as done.  ``folds`` name, per side output, how a
    snapshot shrinks its stored rows (default: they are kept as they are).
    """

    def __init__(self, spark: SparkSession, root: str, ids_per_bucket: int = DEFAULT_IDS_PER_BUCKET,
                 snapshot_every: int = DEFAULT_SNAPSHOT_EVERY, folds: dict[str, Fold] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ids_per_bucket = ids_per_bucket
        self.snapshot_every = snapshot_every
        self.folds = dict(folds or {})
        self._row_schema: T.StructType | None = None

    # ------------------------------------------------------------- layout
    def _path(self, part: str, version: int, attempt: str) -> str:
        return f"{self.root}/{part}/v={version}/a={attempt}"

    def _snapshot_path(self, part: str, version: int, attempt: str) -> str:
        return f"{self.root}/{part}/snapshot/v={version}/a={attempt}"

    def _commit_path(self, version: int, attempt: str) -> str:
        return f"{self.root}/_commits/r={version // COMMITS_PER_FOLDER}/v={version}-{attempt}"

    def _bucket(self) -> F.Column:
        return F.floor(F.col("id") / F.lit(self.ids_per_bucket)).cast("bigint")

    # -------------------------------------------------------------- state
    def _newest_snapshot(self) -> dict | None:
        folder = f"{self.root}/_snapshots"
        entries = []
        for name in list_names(self.spark, folder):
            m = re.fullmatch(r"v=(\d+)-(.+)", name)
            if m:
                entries.append((int(m.group(1)), name))
        for _, name in sorted(entries, reverse=True):
            if path_exists(self.spark, f"{folder}/{name}/_SUCCESS"):
                row = self.spark.read.schema(SNAPSHOT_SCHEMA).json(f"{folder}/{name}").first()
                return row.asDict(recursive=True)
        return None

    def _state(self) -> _State:
        """The newest snapshot and the first committed try of every later version."""
        snapshot = self._newest_snapshot()
        base = snapshot["version"] if snapshot else -1
        folder = f"{self.root}/_commits"
        first_range = max(base, 0) // COMMITS_PER_FOLDER
        ranges = [n for n in list_names(self.spark, folder)
                  if re.fullmatch(r"r=\d+", n) and int(n[2:]) >= first_range]
        if not ranges:
            return _State(snapshot)
        # the folder names only file the records; read the files without partition inference
        raw = (self.spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true")
               .json([f"{folder}/{n}" for n in ranges])
               .filter(F.col("version") > base))
        first = raw.groupBy("version").agg(F.min(F.struct(*COMMIT_SCHEMA.names[1:])).alias("c"))
        rows = first.select("version", *[F.col(f"c.{n}").alias(n) for n in COMMIT_SCHEMA.names[1:]]).collect()
        return _State(snapshot, [r.asDict(recursive=True) for r in rows])

    def is_committed(self, version: int) -> bool:
        return version <= self._state().last_version

    def progress(self) -> tuple[int, object]:
        """``(last committed version or -1, high-water mark of ingested_at or None)``."""
        state = self._state()
        return state.last_version, state.high_water_mark

    def _output_paths(self, state: _State, name: str) -> list[str]:
        paths = []
        if state.snapshot and name in (state.snapshot["outputs"] or []):
            paths.append(self._snapshot_path(name, state.snapshot["version"], state.snapshot["attempt"]))
        for r in sorted(state.recent, key=lambda r: r["version"]):
            if name in (r["outputs"] or []):
                paths.append(self._path(name, r["version"], r["attempt"]))
        return paths

    def _write_snapshot(self, state: _State, attempt: str) -> None:
        """Gather the state as of its last version into one snapshot, written last."""
        version = state.last_version
        outputs = sorted(state.outputs())
        for name in outputs:
            rows = self.spark.read.parquet(*self._output_paths(state, name))
            fold = self.folds.get(name)
            (fold(rows) if fold else rows).write.mode("errorifexists").parquet(
                self._snapshot_path(name, version, attempt))
        sources = [(b, v, a) for b, (v, a) in sorted(state.sources().items())]
        record = self.spark.createDataFrame(
            [(version, attempt, sources, state.high_water_mark, outputs)], SNAPSHOT_SCHEMA)
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_snapshots/v={version}-{attempt}")

    # --------------------------------------------------------------- rows
    def _schema(self) -> T.StructType:
        if self._row_schema is None:
            sample = self.spark.createDataFrame(
                [], "id string, id_client string, id_product string, qtd string, total string, "
                    "sale_date string, ingested_at timestamp")
            self._row_schema = latest_lines(typed_sales(sample)).schema
        return self._row_schema

    def _read_buckets(self, sources: dict[int, tuple[int, str]]) -> DataFrame:
        paths = [f"{self._path('data', v, a)}/bucket={b}" for b, (v, a) in sorted(sources.items())]
        if not paths:
            rows = self.spark.createDataFrame([], self._schema())
        else:
            rows = self.spark.read.schema(self._schema()).parquet(*paths)
        return rows.select(*TYPED_SALES_COLUMNS).withColumn("bucket", self._bucket())

    def table(self) -> DataFrame:
        """Every current row: one typed line per sale id, raw text included."""
        return self._read_buckets(self._state().sources()).drop("bucket")

    def side_output(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The rows a side output stored for the committed batches (folded in snapshots)."""
        paths = self._output_paths(self._state(), name)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def quarantine(self) -> DataFrame:
        """The quarantined lines of every committed batch, with their reason."""
        return self.side_output(QUARANTINE, QUARANTINE_SCHEMA)

    # -------------------------------------------------------------- merge
    def merge(self, lines: DataFrame, version: int,
              side_outputs: dict[str, SideOutput] | None = None) -> bool:
        """Merge one batch of raw sales lines as ``version``.

        Returns False (and does nothing) when the version is at or below
        the last committed one.  Every ``snapshot_every`` versions the
        committed state is gathered into a snapshot after the commit, so
        later batches and readers start from it.  Empty lines are dropped; lines with a problem are written
        to the quarantine, and those without a usable id go no further.  For
        every id of the batch the later line by the silver rule wins.
        """
        state = self._state()
        if version <= state.last_version:
            return False
        spark = self.spark
        attempt = new_run_id()
        lines = non_empty_sales(lines)
        quarantine_path = self._path(QUARANTINE, version, attempt)
        sales_quarantine(lines).write.mode("errorifexists").parquet(quarantine_path)

        typed = typed_sales(lines).where("id is not null").withColumn("bucket", self._bucket())
        merged_ids = {r["bucket"]: r["count"] for r in typed.select("bucket", "id").distinct().groupBy("bucket").count().collect()}
        mark = lines.agg(F.max("ingested_at")).first()[0]
        touched, current = sorted(merged_ids), state.sources()
        before = self._read_buckets({b: current[b] for b in touched if b in current})

        # the lines are shuffled once, by bucket: one task merges a bucket and writes it as one file
        kept = ["bucket", "id", "ingested_at", *[f"raw_{c}" for c in SALES_TEXT_COLUMNS]]
        dealt = before.select(*kept).unionByName(typed.select(*kept)).repartition("bucket")
        latest_lines(dealt, ("bucket",)).write.mode("errorifexists").option("compression", "zstd").partitionBy("bucket").parquet(
            self._path("data", version, attempt))
        after = self._read_buckets({b: (version, attempt) for b in touched})
        batch = latest_lines(typed)

        for name, build in (side_outputs or {}).items():
            build(before, after, batch).write.mode("errorifexists").parquet(self._path(name, version, attempt))

        outputs = [QUARANTINE, *(side_outputs or {})]
        commit = (version, attempt, touched, mark, sum(merged_ids.values()), outputs)
        spark.createDataFrame([commit], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").json(
            self._commit_path(version, attempt))
        after_commit = state.with_commit(dict(zip(COMMIT_SCHEMA.names, commit)))
        if version - state.base_version >= self.snapshot_every:
            self._write_snapshot(after_commit, attempt)
        return True


def daily_revenue_changes(before: DataFrame, after: DataFrame, batch: DataFrame) -> DataFrame:
    """Per sale date, the change a batch makes to sale count and revenue.

    The stored rows of the touched buckets count negatively and the merged rows
    positively, so a correction moves its sale from the old values (and date) to
    the new ones, and a sale that the batch doesn't change adds nothing.
    ``priced`` counts sales with a total, so a date whose totals are all
    NULL has NULL revenue.
    """
    def signed(rows: DataFrame, sign: int) -> DataFrame:
        return rows.filter(F.col("sale_date").isNotNull()).select(
            "sale_date",
            F.lit(sign).cast("bigint").alias("sales"),
            (F.coalesce(F.col("total"), F.lit(0)) * F.lit(sign)).cast("decimal(20,2)").alias("revenue"),
            F.when(F.col("total").isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("priced"),
        )

    changes = signed(after, 1).unionByName(signed(before, -1))
    return changes.groupBy("sale_date").agg(
        F.sum("sales").alias("sales"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("priced").alias("priced"))


DAILY_CHANGES_SCHEMA = "sale_date date, sales bigint, revenue decimal(20,2), priced bigint"


def fold_daily_changes(changes: DataFrame) -> DataFrame:
    """Stored daily changes summed per sale date (how a snapshot shrinks them)."""
    return changes.groupBy("sale_date").agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum("priced").cast("bigint").alias("priced"))


def daily_revenue(changes: DataFrame) -> DataFrame:
    """Sale count and revenue per sale date from the stored per-batch changes."""
    total = changes.groupBy("sale_date").agg(
        F.sum("sales").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.sum("priced").alias("priced"))
    return total.filter(F.col("sales") > 0).select(
        "sale_date", F.col("sales").cast("bigint").alias("sales"),
        F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(20,2)").alias("revenue"))
