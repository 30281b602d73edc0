"""Column expressions used by the builders and reports.

All of them are built from native Spark SQL functions, so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from tidewater.functions.dates import (
    WEEKDAY_NAMES_PT,
    MONTH_NAMES_PT,
    day_name_pt,
    day_of_week_sunday0,
    month_name_pt,
    parse_day_first,
    parse_mixed_date,
)
from tidewater.functions.numbers import (
    safe_divide,
    to_decimal,
    to_int,
    to_long,
)
from tidewater.functions.text import (
    DEFAULT_CATEGORY_RULES,
    blank_to_null,
    canonical_category,
    category_key,
    collapse_spaced_letters,
    is_blank,
    location_city,
    location_reference_city,
    location_state,
    normalize_location,
    pack_texts,
    parse_money,
    profit_class,
    repair_email,
    unpack_texts,
)

__all__ = [
    "WEEKDAY_NAMES_PT", "MONTH_NAMES_PT", "day_name_pt", "day_of_week_sunday0",
    "month_name_pt", "parse_day_first", "parse_mixed_date",
    "safe_divide", "to_decimal", "to_int", "to_long",
    "DEFAULT_CATEGORY_RULES", "blank_to_null", "canonical_category", "category_key",
    "collapse_spaced_letters", "is_blank", "location_city", "location_reference_city",
    "location_state", "normalize_location", "pack_texts", "parse_money", "profit_class",
    "repair_email", "unpack_texts",
]
