"""Text cleaning expressions: blanks, locations, e-mails, money, categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ordered category rules: the first lowercase substring found in the
# space-free, lower-cased raw spelling decides the clean label.
DEFAULT_CATEGORY_RULES: tuple[tuple[str, str], ...] = (
    ("eletr", "Eletrônicos"),
    ("ncora", "Ancoragem"),
    ("prop", "Propulsão"),
)
REVIEW_NEEDED = "Review Needed"
UNKNOWN_CATEGORY = "Unknown"

# Profit classes of a customer or product, by the sign of its profit.
PROFIT_CLASS_POSITIVE = "Lucrativo"
PROFIT_CLASS_NEGATIVE = "Prejuízo"
PROFIT_CLASS_ZERO = "Break-even"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or made only of whitespace."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def blank_to_null(c: str | Column) -> Column:
    """Trim spaces; empty text becomes NULL."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def pack_texts(columns: Sequence[str]) -> Column:
    """The texts of ``columns`` in one, which takes less memory to sort and orders rows as they do.

    Packed texts compare like the texts themselves in column order (binary order, NULL lowest).
    :func:`unpack_texts` gives them back unchanged.
    """
    def packed(c: str) -> Column:
        # U+0000 ends a text; inside one, it and U+0001 are written as two characters
        escaped = F.replace(F.replace(F.col(c), F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01"))
        return F.coalesce(F.when(F.col(c) == "", "\x01").otherwise(escaped), F.lit(""))

    return F.concat_ws("\x00", *[packed(c) for c in columns])


def unpack_texts(df: DataFrame, packed: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with the texts that :func:`pack_texts` put into ``packed`` as ``columns`` in its place."""
    def text(i: int) -> Column:
        part = F.split_part(packed, F.lit("\x00"), F.lit(i + 1))
        plain = F.replace(F.replace(part, F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01"))
        return F.when(part == "\x01", "").when(part != "", plain)

    kept = [c for c in df.columns if c != packed]
    return df.select(*kept, *[text(i).alias(c) for i, c in enumerate(columns)])


def repair_email(c: str | Column) -> Column:
    """Replace ``#`` by ``@`` and lower-case the address."""
    return F.lower(F.translate(_col(c), "#", "@"))


def normalize_location(c: str | Column, separators: str = "/-") -> Column:
    """Rewrite a free-form location as ``City,UF``.

    Every separator character becomes a comma, whitespace around commas is
    dropped and the text trimmed; when the part before the first comma is
    exactly two characters long (a state code written first) the first two
    parts are swapped and later parts dropped.
    """
    commas = F.translate(_col(c), separators, "," * len(separators))
    tidy = F.trim(F.regexp_replace(commas, r"\s*,\s*", ","))
    first = F.split_part(tidy, F.lit(","), F.lit(1))
    second = F.split_part(tidy, F.lit(","), F.lit(2))
    return F.when(F.length(first) == 2,
                  F.concat(F.trim(second), F.lit(","), F.trim(first))).otherwise(tidy)


def _first_part(c: str | Column) -> Column:
    return F.split_part(_col(c), F.lit(","), F.lit(1))


def location_city(c: str | Column) -> Column:
    """City: the part before the first comma without any ``(...)``."""
    return F.trim(F.regexp_replace(_first_part(c), r"\s*\([^)]*\)", ""))


def location_reference_city(c: str | Column) -> Column:
    """The city named inside the parentheses, else the city part itself."""
    first = _first_part(c)
    inner = F.regexp_extract(first, r"\(([^)]*)\)", 1)
    return F.when(first.rlike(r"\([^)]*\)"), F.trim(inner)).otherwise(F.trim(first))


def location_state(c: str | Column) -> Column:
    """State: the trimmed text between the first and second commas."""
    return F.trim(F.split_part(_col(c), F.lit(","), F.lit(2)))


def parse_money(c: str | Column, symbol: str = "R$", precision: int = 10,
                scale: int = 2) -> Column:
    """Strip the currency symbol and all whitespace, read as a decimal."""
    digits = F.regexp_replace(F.replace(_col(c), F.lit(symbol), F.lit("")), r"\s", "")
    return F.when(digits != "", digits).try_cast(f"decimal({precision},{scale})")


def collapse_spaced_letters(c: str | Column) -> Column:
    """Join letters written apart (``E L E T R Ô N I C O S``), trim, lower-case.

    Whitespace between two word characters (Unicode letters, digits and
    underscore) is removed.
    """
    joined = F.regexp_replace(_col(c), r"(?U)(\w)\s+(?=\w)", "$1")
    return F.lower(F.trim(joined))


def category_key(c: str | Column) -> Column:
    """Lookup key of a category spelling: lower-cased with all whitespace removed."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)\s+", ""))


def canonical_category(c: str | Column,
                       rules: tuple[tuple[str, str], ...] = DEFAULT_CATEGORY_RULES,
                       default: str = REVIEW_NEEDED) -> Column:
    """Clean label of a raw category spelling by ordered substring rules."""
    key = category_key(c)
    expr = None
    for needle, label in rules:
        cond = key.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def profit_class(c: str | Column) -> Column:
    """Label a profit by its sign; NULL stays NULL."""
    c = _col(c)
    return (F.when(c > 0, F.lit(PROFIT_CLASS_POSITIVE))
            .when(c < 0, F.lit(PROFIT_CLASS_NEGATIVE))
            .when(c == 0, F.lit(PROFIT_CLASS_ZERO)))
