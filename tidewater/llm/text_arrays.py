"""Whole columns of text as NumPy arrays.

The text operators read Arrow batches and work on the UTF-8 bytes of many rows at once.
A block holds about a megabyte of text, whatever the batch size, so temporary arrays stay
small.  One very long text makes a block of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window, functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20
EMPTY, GAP = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
#: A-Z to a-z, every other byte as it is
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry truth table of the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row starts) for consecutive rows of about ``size`` bytes.

    Each row is followed by one space, so that neither words nor n-grams cross rows; row i
    is ``bytes[starts[i]:starts[i + 1] - 1]``.  Null texts are empty.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, side="right")) - 1)
        spaced = pc.binary_join_element_wise(texts.slice(first, last - first), EMPTY, GAP)
        starts = np.frombuffer(spaced.buffers()[1], dtype=np.int64)[spaced.offset:spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2], dtype=np.uint8)[starts[0]:starts[-1]]
        yield first, data, starts - starts[0]
        first = last


def spans(member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the last entry must be False."""
    edges = np.flatnonzero(member[1:] != member[:-1]) + 1
    if member[0]:
        edges = np.concatenate(([0], edges))
    return edges[::2], edges[1::2]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes, the same wherever the span stands.

    Spans in order are hashed in pieces of about a megabyte of ``data``, as each byte takes
    some 50 bytes of temporary memory.
    """
    hashes, first = np.empty(len(starts), dtype=np.uint64), 0
    ordered = len(data) > BLOCK_BYTES and bool((np.diff(starts) >= 0).all() and (np.diff(ends) >= 0).all())
    while first < len(starts):
        last, low = len(starts), 0
        if ordered:
            low = int(starts[first])
            last = max(first + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, side="right")))
        high = int(ends[last - 1]) if ordered else len(data)
        hashes[first:last] = _hashes(data[low:high], starts[first:last] - low, ends[first:last] - low)
        first = last
    return hashes


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    room = 1 << int(len(data)).bit_length()
    if room not in _powers:
        up = np.full(room, _BASE, dtype=np.uint64)
        down = np.full(room, _BASE_INVERSE, dtype=np.uint64)
        up[0] = down[0] = 1
        _powers.clear()  # one size at a time
        _powers[room] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    up, down = _powers[room]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    hashes = (total[ends] - total[starts]) * down[starts]
    hashes ^= hashes >> np.uint64(31)
    hashes *= _MIX
    return hashes ^ (hashes >> np.uint64(29))


def row_sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` from each start to the next; ``starts`` has one entry more than rows."""
    total = np.zeros(len(values) + 1, dtype=np.float64)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def map_texts(docs: DataFrame, id_col: str, text_col: str, schema: str,
              each: Callable[[pa.Array], dict[str, object]]) -> DataFrame:
    """Apply ``each`` to the text column batch by batch and return the id beside its columns.

    ``each`` gets an Arrow string array and returns one value per row for every column that
    ``schema`` lists after the id.  Only the two columns are sent to Python, whatever else
    ``docs`` has.
    """
    names = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = each(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(made[n]) for n in names)], [id_col, *names])

    id_type = docs.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    picked = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    return picked.mapInArrow(run, f"`{id_col}` {id_type}, {schema}")


def code_points(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The characters of a block as numbers, and where its rows start among them."""
    before = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32), before[starts]


def bounded_sample(docs: DataFrame, max_rows: int, seed: int = 1) -> DataFrame:
    """A repeatable random sample of about ``max_rows`` rows at most, to learn from."""
    return docs.sample(min(1.0, max_rows / max(1, docs.count())), seed)


def hash_sample(texts: DataFrame, find: Callable[[str], Iterable[tuple[int, bytes, bytes]]], size: int) -> list[Row]:
    """Up to ``size`` different items of each kind in the first column of ``texts``, as (kind, item, label).

    ``find`` lists a text's items.  Those with the smallest hashes are taken, so that neither
    copies nor the order of rows matter, and no task keeps more than twice ``size`` of a kind.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: dict[int, dict[bytes, tuple[int, bytes]]] = {}
        bound: dict[int, int] = {}
        for batch in batches:
            for text in batch.column(0):
                for kind, item, label in find(text.as_py() or ""):
                    rank = int.from_bytes(blake2b(item, digest_size=7).digest())
                    if rank > bound.get(kind, rank):
                        continue
                    own = kept.setdefault(kind, {})
                    own[item] = max((rank, label), own.get(item, (rank, label)))
                    if len(own) > 2 * size:
                        bound[kind] = sorted(r for r, _ in own.values())[size - 1]
                        kept[kind] = {i: x for i, x in own.items() if x[0] <= bound[kind]}
        rows = [(kind, rank, item, label) for kind, own in kept.items() for item, (rank, label) in own.items()]
        columns = list(zip(*rows)) or [()] * 4
        types = pa.int32(), pa.int64(), pa.binary(), pa.binary()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["kind", "rank", "item", "label"])

    found = texts.mapInArrow(each, "kind int, rank long, item binary, label binary")
    order = Window.partitionBy("kind").orderBy("rank", "item")
    return found.groupBy("kind", "rank", "item").agg(F.max("label").alias("label")).withColumn("n", F.row_number().over(order)) \
        .where(F.col("n") <= size).orderBy("kind", "n").select("kind", "item", "label").collect()
