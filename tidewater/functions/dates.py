"""Date parsing and calendar labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese weekday names, Sunday first (index = day_of_week 0..6).
WEEKDAY_NAMES_PT: tuple[str, ...] = (
    "Domingo", "Segunda-feira", "Terça-feira", "Quarta-feira",
    "Quinta-feira", "Sexta-feira", "Sábado",
)
# Portuguese month names, January first.
MONTH_NAMES_PT: tuple[str, ...] = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)

ISO_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
DAY_FIRST_DASH_SHAPE = r"^\d{2}-\d{2}-\d{4}\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_mixed_date(c: str | Column) -> Column:
    """Read ``YYYY-MM-DD`` or ``DD-MM-YYYY`` text, untrimmed, as a date.

    The shape is recognised by an anchored pattern; any other shape, or a
    day that does not exist, gives NULL.
    """
    c = _col(c)
    return (F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
            .when(c.rlike(DAY_FIRST_DASH_SHAPE), F.try_to_date(c, "dd-MM-yyyy")))


def parse_day_first(c: str | Column, separator: str = "/") -> Column:
    """Read day/month/year text with one- or two-digit day and month."""
    fmt = f"d{separator}M{separator}yyyy"
    return F.try_to_date(_col(c), fmt)


def day_of_week_sunday0(c: str | Column) -> Column:
    """Weekday number with Sunday = 0 and Saturday = 6."""
    return F.dayofweek(_col(c)) - 1


def day_name_pt(c: str | Column) -> Column:
    """Portuguese weekday name of a date."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_PT])
    return F.element_at(names, F.dayofweek(_col(c)))


def month_name_pt(c: str | Column) -> Column:
    """Portuguese month name of a date."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.element_at(names, F.month(_col(c)))
