"""Numeric parsing and arithmetic that never fails a job on bad input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import blank_to_null


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_long(c: str | Column) -> Column:
    """Trimmed text as bigint; blank or non-integer text is NULL."""
    return blank_to_null(c).try_cast("bigint")


def to_int(c: str | Column) -> Column:
    """Trimmed text as int; blank or non-integer text is NULL."""
    return blank_to_null(c).try_cast("int")


def to_decimal(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Trimmed text as a decimal, rounded half up; bad text is NULL."""
    return blank_to_null(c).try_cast(f"decimal({precision},{scale})")


def safe_divide(numerator: str | Column, denominator: str | Column) -> Column:
    """Division as double that yields NULL instead of failing on zero."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
