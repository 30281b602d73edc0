"""Silver layer: typed, cleaned and deduplicated tables.

Each builder is one projection plus, where the source repeats keys, one
aggregation that keeps a single row per key, ``max(struct(...))`` inside
``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tidewater.functions.dates import parse_day_first, parse_mixed_date
from tidewater.functions.numbers import to_decimal, to_int, to_long
from tidewater.functions.text import (
    blank_to_null,
    collapse_spaced_letters,
    is_blank,
    normalize_location,
    pack_texts,
    parse_money,
    repair_email,
    unpack_texts,
)
from tidewater.plans.bronze import SALES_TEXT_COLUMNS, non_empty_sales
from tidewater.sources.files import flatten_history

SILVER_SALES_COLUMNS: tuple[str, ...] = (
    "id", "id_client", "id_product", "qtd", "total", "sale_date", "ingested_at",
)


# --------------------------------------------------------------------- sales

def _typed_values(prefix: str = "") -> list[Column]:
    """The typed values of a sales line other than its id, read from its text fields."""
    return [
        to_long(f"{prefix}id_client").alias("id_client"),
        to_long(f"{prefix}id_product").alias("id_product"),
        to_int(f"{prefix}qtd").alias("qtd"),
        to_decimal(f"{prefix}total", 10, 2).alias("total"),
        parse_mixed_date(f"{prefix}sale_date").alias("sale_date"),
    ]


def typed_sales(lines: DataFrame) -> DataFrame:
    """Type sales lines; keeps the raw text beside the typed values.

    Fields are trimmed and empty text is NULL; text that is not a number of
    the column's type is NULL.  The date is read untrimmed as ``YYYY-MM-DD``
    or ``DD-MM-YYYY``; any other shape or an impossible day is NULL.
    """
    return lines.select(
        to_long("id").alias("id"),
        *_typed_values(),
        "ingested_at",
        *[F.col(c).alias(f"raw_{c}") for c in SALES_TEXT_COLUMNS],
    )


# Columns of a typed sales line: the typed values and the raw text beside them.
TYPED_SALES_COLUMNS: tuple[str, ...] = SILVER_SALES_COLUMNS + tuple(f"raw_{c}" for c in SALES_TEXT_COLUMNS)


def latest_lines(typed: DataFrame, dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One typed line per sale id, raw text kept: the latest ``ingested_at`` wins.

    Ties on ``ingested_at`` between differing lines go to the line whose raw
    text fields, in column order, are greatest in binary order (NULL lowest).
    The rule is a maximum, so it can be applied again to any union of its
    results (an incremental merge) and gives the same answer.  Only the text
    is sorted and shuffled, packed into one field to take less memory; the
    winning line is typed from it afterwards.  Lines are shuffled as they are
    read: nearly all ids differ, so sorting them in each task beforehand would
    take the memory of a whole input split and drop few lines.

    ``dealt_by`` names columns that an id determines and by which the rows are partitioned
    already: nothing is shuffled then, and the columns are kept.
    """
    texts = [f"raw_{c}" for c in SALES_TEXT_COLUMNS]
    packed = typed.filter(F.col("id").isNotNull()).select(*dealt_by, "id", "ingested_at", pack_texts(texts).alias("line"))
    best = ((packed.groupBy(*dealt_by, "id") if dealt_by else by_sale_id(packed))
            .agg(F.max(F.struct("ingested_at", "line")).alias("best")))
    lines = unpack_texts(best.select(*dealt_by, "id", "best.*"), "line", texts)
    return lines.select(*dealt_by, "id", *_typed_values("raw_"), "ingested_at", *texts)


def by_sale_id(lines: DataFrame) -> GroupedData:
    """Group lines by sale id; ids that follow each other are shuffled together, as such lines compress well.

    A task sorts all lines it gets, so their number of partitions follows the input: 16 per input split
    up to 200, the most to which Spark deals rows without sorting them first, and at least one per split.
    Left to itself, Spark would join partitions by their compressed size, which is far below what they take in memory.
    """
    splits = max(1, lines.rdd.getNumPartitions())
    partitions = max(splits, min(16 * splits, 200))
    return lines.withColumn("id_run", F.shiftright("id", 12)).repartition(partitions, "id_run").groupBy("id_run", "id")


def merged_lines(published: DataFrame, delivered: DataFrame) -> DataFrame:
    """One line per sale id from the ``published`` ones, which have one each, and those of a delivery.

    The latest line wins as in :func:`latest_lines`; of equal ones the published line stays.
    ``delivered`` tells whether the line came with the delivery, and ``replaced`` holds the packed
    text of the published line that it took the place of.
    """
    texts = [f"raw_{c}" for c in SALES_TEXT_COLUMNS]

    def packed(lines: DataFrame, known: bool) -> DataFrame:
        return lines.where("id is not null").select("id", "ingested_at", pack_texts(texts).alias("line"), F.lit(known).alias("known"))

    best = by_sale_id(packed(published, True).unionByName(packed(delivered, False))).agg(
        F.max(F.struct("ingested_at", "line", "known")).alias("best"), F.max(F.when(F.col("known"), F.col("line"))).alias("old"))
    rows = best.select("id", "best.ingested_at", "best.line", (~F.col("best.known")).alias("delivered"),
                       F.when(~F.col("best.known"), F.col("old")).alias("replaced"))
    return unpack_texts(rows, "line", texts)


def typed_lines(lines: DataFrame) -> DataFrame:
    """The typed values of lines whose texts are in ``raw_`` columns."""
    return lines.select("id", *_typed_values("raw_"))


def replaced_lines(lines: DataFrame) -> DataFrame:
    """The typed values of the published lines that :func:`merged_lines` replaced."""
    texts = [f"raw_{c}" for c in SALES_TEXT_COLUMNS]
    return typed_lines(unpack_texts(lines.where("replaced is not null").select("id", "replaced"), "replaced", texts))


def latest_delivery(typed: DataFrame) -> DataFrame:
    """One row per sale id in the silver columns; see :func:`latest_lines`."""
    return latest_lines(typed).select(*SILVER_SALES_COLUMNS)


def silver_sales(sales_raw: DataFrame) -> DataFrame:
    """Typed sales, one row per id, empty lines and lines without id left out."""
    return latest_delivery(typed_sales(non_empty_sales(sales_raw)))


def sales_quarantine(sales_raw: DataFrame) -> DataFrame:
    """Non-empty sales lines with a missing or malformed field and the first reason.

    Rules, in order: ``missing_id`` (id blank), ``bad_id`` (id not an
    integer), ``bad_number`` (a non-blank client, product, quantity or total
    that is not a number of its type), ``bad_date`` (sale date, untrimmed,
    neither ``YYYY-MM-DD`` nor ``DD-MM-YYYY``, or no such day).  Repeated
    lines are all listed.
    """
    lines = non_empty_sales(sales_raw)

    def bad_number(c: str, parsed):
        return ~is_blank(c) & parsed.isNull()

    reason = (
        F.when(is_blank("id"), F.lit("missing_id"))
        .when(to_long("id").isNull(), F.lit("bad_id"))
        .when(bad_number("id_client", to_long("id_client"))
              | bad_number("id_product", to_long("id_product"))
              | bad_number("qtd", to_int("qtd"))
              | bad_number("total", to_decimal("total", 10, 2)), F.lit("bad_number"))
        .when(parse_mixed_date("sale_date").isNull(), F.lit("bad_date"))
    )
    return (lines.withColumn("reason", reason)
            .filter(F.col("reason").isNotNull())
            .select(*SALES_TEXT_COLUMNS, "ingested_at", "reason"))


# ----------------------------------------------------------------- customers

def silver_customers(crm_customers: DataFrame) -> DataFrame:
    """Cleaned CRM customers, one row per code.

    Name trimmed, location rewritten as ``City,UF``, e-mail repaired and
    lower-cased.  Records without code are dropped; among differing records
    of a code the greatest ``(email, full_name, location)`` wins, NULL lowest.
    """
    cleaned = crm_customers.filter(F.col("code").isNotNull()).select(
        F.trim("full_name").alias("full_name"),
        normalize_location("location").alias("location"),
        F.col("code").cast("bigint").alias("code"),
        repair_email("email").alias("email"),
    )
    best = cleaned.groupBy("code").agg(F.max(F.struct("email", "full_name", "location")).alias("b"))
    return best.select(F.col("b.full_name").alias("full_name"), F.col("b.location").alias("location"),
                       "code", F.col("b.email").alias("email"))


# ------------------------------------------------------------------ products

def silver_products(products_raw: DataFrame) -> DataFrame:
    """Deduplicated, typed catalogue lines.

    One line per raw ``(name, price, code)`` (NULL equal to NULL) keeping the
    smallest category spelling, NULL last; then the name is trimmed, the
    price read from ``R$`` text, the code typed and the category spelling
    normalised (letters written apart joined, trimmed, lower-cased).
    """
    firsts = products_raw.groupBy("name", "price", "code").agg(
        F.min("actual_category").alias("actual_category"))
    return firsts.select(
        F.trim("name").alias("name"),
        parse_money("price").alias("price"),
        to_long("code").alias("code"),
        collapse_spaced_letters("actual_category").alias("actual_category"),
    )


# --------------------------------------------------------------------- costs

def silver_costs(import_costs: DataFrame) -> DataFrame:
    """One typed row per entry of the nested price history, without repeats.

    Dates are day/month/year with one- or two-digit day and month (NULL if
    they do not parse); prices are decimals rounded half up to cents.  Two
    entries on one date with different prices are both kept.
    """
    parents = import_costs.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.trim("product_name").alias("product_name"),
        F.lower(F.trim("category")).alias("category"),
        "historic_data",
    )
    flat = flatten_history(parents, "historic_data", ["product_id", "product_name", "category"])
    return flat.select(
        "product_id", "product_name", "category",
        parse_day_first("start_date").alias("start_date"),
        F.col("usd_price").try_cast("decimal(10,2)").alias("usd_price"),
    ).distinct()


# ---------------------------------------------------------------------- rates

def silver_exchange_rate(usd_brl_quotes: DataFrame) -> DataFrame:
    """The quote feed typed: ISO date and a four-decimal rate.

    Rows whose date does not parse are left out; no day is added.
    """
    typed = usd_brl_quotes.select(
        parse_day_first("data").alias("date"),
        blank_to_null("valor").try_cast("decimal(10,4)").alias("usd_to_brl"),
    )
    return typed.filter(F.col("date").isNotNull())
