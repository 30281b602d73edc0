"""Join operators that Spark has no single method for."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def validity_intervals(history: DataFrame, by: str | Sequence[str], on: str,
                       values: Sequence[str], tie_break: Sequence[Column] | None = None,
                       valid_from: str = "valid_from", valid_to: str = "valid_to") -> DataFrame:
    """Turn effective-dated rows ``(by, on, values)`` into intervals.

    Rows with a NULL key or date are dropped.  Several rows on one date are
    resolved to one: the greatest ``tie_break`` (default: the values
    themselves, NULL lowest).  Each remaining row holds from its date until
    the next date of the same key (``valid_to`` exclusive, NULL when open).

    After the per-date reduction a key has at most one row per day, so the
    window below holds at most the calendar span of one key, whatever the
    size of the table.
    """
    by = _as_list(by)
    tie = list(tie_break) if tie_break is not None else [F.col(v) for v in values]
    keyed = history.filter(F.col(on).isNotNull())
    for k in by:
        keyed = keyed.filter(F.col(k).isNotNull())
    per_day = (keyed.groupBy(*by, on)
               .agg(F.max(F.struct(*[t.alias(f"_t{i}") for i, t in enumerate(tie)],
                                   *[F.col(v) for v in values])).alias("_best")))
    w = Window.partitionBy(*by).orderBy(on)
    return per_day.select(
        *by, F.col(on).alias(valid_from),
        F.lead(on).over(w).alias(valid_to),
        *[F.col(f"_best.{v}").alias(v) for v in values],
    )


def asof_join(left: DataFrame, history: DataFrame, by: str | Sequence[str], left_on: str,
              right_on: str, values: Sequence[str],
              tie_break: Sequence[Column] | None = None) -> DataFrame:
    """Attach to each left row the history values in force on ``left_on``.

    In force means the row of the same key with the greatest ``right_on`` on
    or before ``left_on`` (the same day counts).  Every left row is kept;
    values are NULL when nothing is in force yet, or the key or date is NULL.

    The history is turned into validity intervals, so this is an equi-join on
    the key with a range condition: at most one interval matches, no row is
    fanned out.  The join also compares a hash of the key: what follows is then
    shuffled anew even if it groups by the same key, so adaptive skew-join
    handling is free to split a key that dominates the left side.
    """
    by = _as_list(by)
    iv = validity_intervals(history, by, right_on, values, tie_break,
                            "_valid_from", "_valid_to")
    iv = iv.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(by)],
                   "_valid_from", "_valid_to", F.xxhash64(*by).alias("_key_hash"), *values)
    cond = [left[k] == iv[f"_k{i}"] for i, k in enumerate(by)]
    cond.append(F.xxhash64(*[left[k] for k in by]) == iv["_key_hash"])
    cond.append(left[left_on] >= iv["_valid_from"])
    cond.append(iv["_valid_to"].isNull() | (left[left_on] < iv["_valid_to"]))
    joined = left.join(iv, on=cond, how="left")
    return joined.drop(*[f"_k{i}" for i in range(len(by))], "_valid_from", "_valid_to", "_key_hash")


def orphan_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                null_is_orphan: bool = False) -> DataFrame:
    """Child key values that no parent row carries, with their row counts.

    NULL keys are left out unless ``null_is_orphan``.  Child rows are counted per key before
    the join, so a key that dominates the table is one row in it.
    """
    rows = child if null_is_orphan else child.filter(F.col(child_key).isNotNull())
    counted = rows.groupBy(F.col(child_key).alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(F.col(parent_key).alias("key_value")).filter(F.col("key_value").isNotNull()).distinct()
    return counted.join(known, "key_value", "left_anti")


def restrict_to_cohort(df: DataFrame, cohort: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose key is in ``cohort`` (a semi join)."""
    return df.join(cohort.select(on).distinct(), on=on, how="left_semi")


def _attach(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]], how: str) -> DataFrame:
    out = fact
    for i, (dim, fact_key, dim_key) in enumerate(dims):
        renamed = dim.withColumnRenamed(dim_key, f"_dk{i}")
        out = out.join(renamed, out[fact_key] == renamed[f"_dk{i}"], how).drop(f"_dk{i}")
    return out


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Inner equi-join of a fact to each ``(dimension, fact key, dimension key)``; orphans drop out.

    Dimension columns other than the key must not clash with the fact's;
    select or alias them first.  Spark picks the join per size at run time,
    and splits a key that dominates the fact (adaptive skew-join handling).
    """
    return _attach(fact, dims, "inner")


def enrich(fact: DataFrame, dims: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Left equi-join of a fact to each ``(dimension, fact key, dimension key)``; orphans are kept."""
    return _attach(fact, dims, "left")


def join_daily_rate(df: DataFrame, rates: DataFrame, date_col: str, rate_date: str = "date",
                    rate_col: str = "usd_to_brl") -> DataFrame:
    """The rate of exactly ``date_col``'s day, NULL when there is none.

    ``rates`` holds at most one row per calendar day, so its size is bounded
    by the calendar and it is broadcast.
    """
    r = rates.select(F.col(rate_date).alias("_rate_day"), F.col(rate_col).alias(rate_col))
    return df.join(F.broadcast(r), df[date_col] == r["_rate_day"], "left").drop("_rate_day")


def lookup_normalized(df: DataFrame, mapping: DataFrame, col: str, key: Column, label_col: str,
                      out_col: str, default: str = "Unknown") -> DataFrame:
    """Left lookup of ``df[col]`` in ``mapping`` by a normalised key, one label per key.

    ``key`` normalises a ``mapping`` value the same way ``df[col]`` is
    already normalised (for example lower-cased, spaces removed).  Several
    mapping rows on one key are reduced to their greatest label first, so
    the lookup never duplicates a row; a miss is ``default``.
    """
    labels = (mapping.select(key.alias("_key"), F.col(label_col).alias("_label"))
              .filter(F.col("_key").isNotNull()).groupBy("_key").agg(F.max("_label").alias("_label")))
    joined = df.join(labels, df[col] == labels["_key"], "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_label"), F.lit(default))).drop("_key", "_label")
