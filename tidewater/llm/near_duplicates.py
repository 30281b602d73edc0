"""Near-duplicate documents by SimHash fingerprints.

Each text becomes 64 bits.  Two fingerprints that differ in at most three bits differ in at
most one bit in one of their halves.  Every fingerprint is therefore indexed under each
half as it is, and under each half with one bit struck out.  Equality joins on these keys
find all candidates, and the count of differing bits verifies them.  Equal fingerprints
are joined as one, so a large group of copies costs one row.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.operators.components import connected_components, join_hot
from tidewater.llm.text_arrays import map_texts
from tidewater.session import shared_folder

HASH_SEED = 42
HALF = 32


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text, as a signed integer.

    A-Z is lower-cased; words are split at ASCII white space.  Each run of ``shingle_words``
    words, repeats included, is hashed; a bit is set if more than half of the hashes have it.
    A text of fewer words is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=count)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, count, 255):  # a byte counts up to 255
        ones += bits[first:first + 255].sum(axis=0, dtype=np.uint8)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """Return (id, fingerprint) with one row per document."""
    def each(texts: pa.Array) -> dict[str, object]:
        return {"fingerprint": np.array([simhash(t.as_py(), shingle_words) for t in texts], dtype=np.int64)}

    return map_texts(docs, id_col, text_col, "fingerprint long", each)


def close_pairs(codes: DataFrame, code: str = "fingerprint") -> DataFrame:
    """Return (a, b): all pairs of distinct fingerprints that differ in one to three bits.

    A pair may come twice, once for each half under which it was found.
    """
    slots = F.array(*[F.lit(i) for i in range(2 * (HALF + 1))])

    def keyed(side: int, name: str) -> DataFrame:
        rows = codes.select(F.col(code).alias(name), F.explode(slots).alias("slot"))
        half = F.when(F.col("slot") > HALF, F.expr(f"shiftrightunsigned({name}, {HALF})")).otherwise(
            F.col(name).bitwiseAND(F.lit((1 << HALF) - 1)))
        rows = rows.select(name, "slot", half.alias("half"), F.expr(f"cast(slot % {HALF + 1} as int)").alias("bit"))
        # slot 32 of a half is the whole half; the others strike one bit, which the two sides must have unlike
        rows = rows.where(f"bit = {HALF} or (shiftright(half, bit) & 1) = {side}")
        return rows.select(name, (F.expr(f"if(bit = {HALF}, half, half & ~shiftleft(1L, bit))") * 128
                                  + F.col("slot")).alias("key"), (F.col("bit") == HALF).alias(f"whole_{name}"))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 3
    left, right = keyed(0, "a"), keyed(1, "b")
    return left.join(right, (left["key"] == right["key"]) & near & (~F.col("whole_a") | (F.col("a") < F.col("b")))) \
        .select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3) -> DataFrame:
    """Return (id, fingerprint, component_id) with one row per row of ``docs``.

    Documents whose fingerprints differ in at most three bits are linked; ``component_id``
    is the smallest id that a document reaches over links, itself included.  NULL and empty
    texts have fingerprint 0 and are linked like others.  An id of NULL takes part in links
    but names no component, unless all ids of a component are NULL.  An empty table gives an
    empty result; other columns of ``docs`` are ignored.
    """
    shared_folder(docs.sparkSession)
    check = F.xxhash64("fingerprint")
    marked = fingerprints(docs, id_col, text_col, shingle_words).toDF("id", "fingerprint").checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("id").alias("low"), F.first(check).alias("_check")).checkpoint()
    found = connected_components(close_pairs(codes.select("fingerprint")), "a", "b")
    placed = codes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = placed.groupBy("component").agg(F.min("low").alias("component_id"))
    named = placed.join(lowest, "component").select("fingerprint", "_check", "component_id")
    return join_hot(marked, named, "fingerprint", check).select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3) -> DataFrame:
    """Keep, of each group of linked documents, the one with the smallest id; all columns stay.

    NULL and empty texts are linked like others.  A row with a NULL id stays only if its group has
    no other.  Different texts may share an id: each is judged by itself, and of two in one group
    one stays.  Rows that repeat both id and text stay or go together.  An empty table gives an
    empty result.
    """
    column = F.col(f"`{id_col}`")
    # NULL comes last, so that it doesn't name a group
    key = F.struct(column.isNull().alias("unknown"), column.alias("id"), F.xxhash64(F.col(f"`{text_col}`").cast("string")).alias("text"))
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(f"`{text_col}`").alias("text")), "key", "text", shingle_words)
    gone = groups.where(F.col("key") != F.col("component_id")).select(F.to_json("key").alias("_gone"))
    return docs.join(gone, F.to_json(key) == gone["_gone"], "left_anti")
