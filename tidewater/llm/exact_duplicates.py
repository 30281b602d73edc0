"""Exact duplicates, with Bloom filtering that keeps unique texts out of the shuffle.

The first pass gives every text hash one of many positions, 32 for each row of the table, and
finds the positions that several rows take.  They go into a Bloom filter, sized by their number,
which is broadcast.  The second pass looks every row up: a row that the filter doesn't know is
unique and passes straight through.  Only the others, true copies and about 4% of the unique
rows at any size of the table, are grouped by their SHA-256 digest.  A filter too big for one
broadcast is looked up slice by slice.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.components import join_hot
from tidewater.session import shared_folder

#: positions for each row in the first pass
SPREAD = 32
#: suspected positions for each 64-bit word of the filter
PER_WORD = 4
#: bytes of the filter that are broadcast at once
FILTER_BYTES = 128 << 20
#: words in one bitmap of 4 KB, as the bitmap functions make them
_BITMAP_WORDS = 512
_BIT_SHIFTS = (58, 52, 46)


def _text(col: str) -> Column:
    return F.coalesce(F.col(f"`{col}`").cast("string"), F.lit(""))


def _place(position: Column, words: int) -> tuple[Column, list[Column]]:
    """The word of the filter that a position belongs to, and its three bits there."""
    mixed = F.xxhash64(position)
    return F.pmod(mixed, F.lit(words)), [F.shiftrightunsigned(mixed, n).bitwiseAND(F.lit(63)) for n in _BIT_SHIFTS]


def shared_positions(positions: DataFrame) -> DataFrame:
    """The values of ``position`` that two or more rows have."""
    return positions.groupBy("position").count().where("count > 1").select("position")


def bloom_filter(positions: DataFrame, words: int) -> DataFrame:
    """The filter as (bitmap, bits), one row per 4 KB of it."""
    word, bits = _place(F.col("position"), words)
    # the bitmap functions count from 1
    each = positions.select(F.explode(F.array(*[word * 64 + bit + 1 for bit in bits])).alias("at"))
    return each.groupBy(F.bitmap_bucket_number("at").alias("bitmap")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))


def mark_repeated(rows: DataFrame, filter_words: int | None = None, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Add ``repeated``: false only where no other row has the same ``text_hash``."""
    shared_folder(rows.sparkSession)
    position = F.pmod(F.col("text_hash"), F.lit(max(1, SPREAD * rows.count())))
    suspected = shared_positions(rows.select(position.alias("position"))).checkpoint()
    words = filter_words or suspected.count() // PER_WORD + 1
    lookup = bloom_filter(suspected, words).checkpoint()
    word, bits = _place(position, words)
    own = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseXOR(F.lit(56)).cast("int")) for bit in bits])
    # a bitmap's bytes ascend, while the first digits of a number are its highest
    first = (F.col("word") % _BITMAP_WORDS * 8 + 1).cast("int")
    held = F.conv(F.hex(F.substring(F.col("bits"), first, F.lit(8))), 16, -10).cast("long")
    asked = rows.withColumns({"word": word, "own": own}).withColumn("bitmap", F.expr(f"word div {_BITMAP_WORDS} + 1"))
    slices, parts = -(-8 * words // filter_bytes), []
    for i in range(slices):
        mine = F.col("bitmap") % slices == i
        parts.append(asked.where(mine).join(F.broadcast(lookup.where(mine)), "bitmap", "left") if slices > 1
                     else asked.join(F.broadcast(lookup), "bitmap", "left"))
    return reduce(DataFrame.unionByName, parts) \
        .withColumn("repeated", F.coalesce(held.bitwiseAND(F.col("own")) == F.col("own"), F.lit(False))).drop("bitmap", "word", "own", "bits")


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                filter_words: int | None = None) -> DataFrame:
    """Return one row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are identical; NULL counts as empty.  ``keep_id`` is the largest
    id among equal texts and ``kept`` tells whether the row has it.  Rows that repeat both id
    and text are all ``kept``; a NULL id is kept only if its group has no other.  An empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    shared_folder(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.sha2(_text(text_col), 256).alias("text_sha256"),
                       F.xxhash64(_text(text_col)).alias("text_hash")).checkpoint()
    marked = mark_repeated(rows, filter_words)
    alone = marked.where("not repeated").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                "text_sha256")
    copies = marked.where("repeated").select("id", "text_sha256", "text_hash")
    groups = copies.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"),
                                               F.first("text_hash").alias("_check"))
    joined = join_hot(copies, groups, "text_sha256", F.col("text_hash"))
    return alone.unionByName(joined.select("id", "keep_id", "group_size", "text_sha256")).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          filter_words: int | None = None) -> DataFrame:
    """Keep one row of each text, that with the largest id, with all its columns.

    Texts are equal if they are identical; NULL counts as empty.  Of rows that repeat both id and
    text one stays; a row with a NULL id stays if its text has no other.  An empty table gives an
    empty result.  Only rows that the filter takes for copies are shuffled with their texts.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(f"`{id_col}`").alias("id"), _text(text_col).alias("text"),
                       F.xxhash64(_text(text_col)).alias("text_hash"))
    marked = mark_repeated(rows, filter_words)
    copies = marked.where("repeated").groupBy(F.sha2("text", 256)).agg(
        F.max_by("row", F.struct("id")).alias("row"))
    return marked.where("not repeated").select("row.*").unionByName(copies.select("row.*"))
