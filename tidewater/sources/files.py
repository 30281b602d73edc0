"""CSV and JSON readers and the CSV writer.

Raw CSV is read with an explicit all-text schema so that a bad value can
never fail or silently change the load; typing happens in the silver layer.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv_raw(spark: SparkSession, path: str, columns: Sequence[str], skip_blank: bool = False) -> DataFrame:
    """A comma CSV with a header into all-text columns, matched by position.

    An empty field is NULL and a quoted empty field (``""``) an empty text.  A line with too
    few or too many fields stops the load with an error.  Values may hold line breaks, so a
    file is read by one task; large inputs should be folders of many files.

    ``skip_blank`` drops lines that hold only white space and commas, however many fields
    they have.
    """
    empty = f"\x01{uuid.uuid4().hex}"  # stands for quoted empty fields while reading
    schema = T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "_malformed"]])
    rows = (spark.read.schema(schema).options(**_CSV_OPTIONS, nullValue="", emptyValue=empty)
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_malformed").csv(path))
    malformed = F.col("_malformed")
    if skip_blank:
        has_text = F.greatest(*[F.coalesce(F.col(c).rlike(r"\S"), F.lit(False)) for c in columns], F.lit(False))
        rows = rows.filter(F.when(malformed.isNotNull(), malformed.rlike(r"[^\s,]")).otherwise(has_text))
    # A filter is evaluated whichever columns are read later.  It names a data column too, as
    # Spark refuses to read the malformed lines alone.
    line = F.coalesce(malformed, F.col(columns[0]))
    error = F.raise_error(F.concat(F.lit("malformed CSV line: "), line)).cast("boolean")
    checked = rows.filter(F.when(malformed.isNotNull(), error).otherwise(True))
    return checked.select(*[F.when(F.col(c) == empty, "").otherwise(F.col(c)).alias(c) for c in columns])


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a CSV folder that :func:`write_csv` made back into columns of the given types.

    An empty field is NULL and a quoted empty field an empty text.  A value that doesn't fit
    its column stops the load with an error.
    """
    columns = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    raw = read_csv_raw(spark, path, columns.fieldNames())
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in columns])


def _is_array(spark: SparkSession, path: str) -> bool:
    """Whether the first text in the files at ``path`` opens a JSON array."""
    first = spark.read.text(path).where(F.col("value").rlike(r"\S")).select(F.substring(F.ltrim("value"), 1, 1)).take(1)
    return bool(first) and first[0][0] == "["


def read_json_records(spark: SparkSession, path: str, schema: T.StructType | str,
                      multi_line: bool | None = None) -> DataFrame:
    """JSON records with a fixed schema; a malformed record stops the load with an error.

    The files hold one top-level array each, indented or not (``multi_line``), or JSON Lines; by
    default the first one tells which.  A file with an array cannot be split, so large exports
    should be many files or JSON Lines.
    """
    if multi_line is None:
        multi_line = _is_array(spark, path)
    return (spark.read.schema(schema).option("multiLine", str(multi_line).lower())
            .option("mode", "FAILFAST").json(path))


def flatten_history(df: DataFrame, array_col: str, parents: Sequence[str]) -> DataFrame:
    """One row per entry of a nested array of structs, the parent fields repeated.

    An empty or NULL array gives no row.  The entry fields become columns.
    """
    return df.select(*parents, F.inline(array_col))


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write a CSV folder with a header; fields with commas or quotes are quoted.

    Dates are written as ``yyyy-MM-dd``, NULL as an empty field, and the
    empty string as ``""`` so that the two read back differently.  Spaces
    around values are kept (Spark's CSV writer trims them by default).  The
    readers here also read files written with a ``compression`` such as ``gzip``.
    """
    (df.write.mode("errorifexists").option("compression", compression)
     .option("header", "true").option("escape", '"').option("quote", '"')
     .option("dateFormat", "yyyy-MM-dd").option("nullValue", "")
     .option("emptyValue", '""').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
