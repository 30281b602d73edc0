"""Find and remove passages of benchmark items in training documents.

A window is a run of consecutive words of an item.  Each task indexes its documents in
shards with an FM-index over words, looks up all windows in every shard, and merges the
words that any window covers into spans.  A word that no item has can't be part of a
window, so the index holds just the runs of item words that are long enough for one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.fm_index import FMIndex
from tidewater.llm.text_arrays import LOWER, blocks, byte_class, map_texts, span_hashes, spans

#: in UTF-8: digits, a-z and every character beyond ASCII
WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
SHARD_BYTES = 4 << 20


@dataclass
class Windows:
    """The benchmark's windows, ready for look-up."""

    vocabulary: np.ndarray           # sorted word hashes; a word's symbol is its place plus 2
    #: per number of words: the windows; where each one's items start; places in ``items``
    by_length: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    items: list                      # item ids


def _words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = LOWER[data]
    first, end = spans(WORD[data])
    return first, end, span_hashes(data, first, end)


def build_windows(items: list[tuple[object, str | None]], window_words: int = 10) -> Windows:
    """Cut every item into its windows; an item of fewer words is one window, one of none has none."""
    hashes: list[np.ndarray] = []
    for _, data, starts in blocks(pa.array([t for _, t in items], pa.string())):
        first, _, found = _words(data)
        hashes += np.split(found, np.searchsorted(first, starts[1:-1]))
    vocabulary = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]))
    cut: dict[int, list[tuple[bytes, int]]] = {}
    for i, found in enumerate(hashes):
        symbols = np.searchsorted(vocabulary, found) + 2
        size = min(window_words, len(symbols))
        for at in range(len(symbols) - size + 1) if size else ():
            cut.setdefault(size, []).append((symbols[at:at + size].astype(">i8").tobytes(), i))
    by_length = {}
    for size, pairs in cut.items():
        pairs = sorted(set(pairs))
        starts = [k for k, p in enumerate(pairs) if not k or p[0] != pairs[k - 1][0]]
        phrases = np.frombuffer(b"".join(pairs[k][0] for k in starts), dtype=">i8").astype(np.int64).reshape(-1, size)
        by_length[size] = phrases, np.array([*starts, len(pairs)]), np.array([i for _, i in pairs])
    return Windows(vocabulary, by_length, [i for i, _ in items])


@dataclass
class Hits:
    """What the windows cover in one shard of documents."""

    words: np.ndarray   # words per row
    covered: np.ndarray  # covered words per row
    items: list[list]   # per row, the ids of items with a window in it
    cuts: list[list[tuple[int, int]]]  # per row, merged byte spans


def _occurrences(text: np.ndarray, windows: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each window length: the windows that occur, once per occurrence, with where they do."""
    index = FMIndex(text)
    for size, (phrases, at, owners) in windows.by_length.items():
        low, high = index.search(phrases)
        which, suffix = _ranges(low, high)
        yield size, which, index.locate(suffix), at, owners


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """List the integers of each range [low, high), beside the number of their range."""
    size = high - low
    which = np.repeat(np.arange(len(low)), size)
    return which, np.arange(len(which)) + np.repeat(low - np.cumsum(size) + size, size)


def find_hits(data: np.ndarray, starts: np.ndarray, windows: Windows) -> Hits:
    """Look up every window in the rows of one shard."""
    first, end, hashes = _words(data)
    rows = len(starts) - 1
    bounds = np.searchsorted(first, starts)
    hits = Hits(np.diff(bounds), np.zeros(rows, dtype=np.int64), [[] for _ in range(rows)], [[] for _ in range(rows)])
    if not windows.by_length or not len(first):
        return hits
    row = np.repeat(np.arange(rows), np.diff(bounds))
    opens_row = np.diff(row, prepend=-1) != 0
    place = np.minimum(np.searchsorted(windows.vocabulary, hashes), len(windows.vocabulary) - 1)
    known = windows.vocabulary[place] == hashes
    run = np.cumsum(opens_row | np.diff(known, prepend=False))
    known &= np.bincount(run)[run] >= min(windows.by_length)
    kept = np.flatnonzero(known)
    if not len(kept):
        return hits
    gaps = np.flatnonzero(np.diff(run[kept])) + 1  # symbol 1 parts the runs
    text, origin = np.insert(place[kept] + 2, gaps, 1), np.insert(kept, gaps, -1)
    cover = np.zeros(len(first) + 1, dtype=np.int64)
    for size, which, found, at, owners in _occurrences(text, windows):
        word = origin[found]
        np.add.at(cover, word, 1)
        np.add.at(cover, word + size, -1)
        occurrence, owner = _ranges(at[which], at[which + 1])
        for r, i in np.unique(np.stack((row[word[occurrence]], owners[owner]), axis=1), axis=0):
            hits.items[r].append(windows.items[i])
    covered = np.cumsum(cover)[:-1] > 0
    closes_row = np.append(opens_row[1:], True)
    opens = np.flatnonzero(covered & (opens_row | ~np.roll(covered, 1)))
    closes = np.flatnonzero(covered & (closes_row | ~np.roll(covered, -1)))
    for a, b in zip(opens, closes):
        hits.cuts[row[a]].append((int(first[a] - starts[row[a]]), int(end[b] - starts[row[a]])))
    hits.covered = np.bincount(row[covered], minlength=rows)
    return hits


def _shards(texts: pa.Array, windows: Windows) -> Iterator[tuple[int, np.ndarray, np.ndarray, Hits]]:
    for at, data, starts in blocks(texts, SHARD_BYTES):
        yield at, data, starts, find_hits(data, starts, windows)


def _windows_of(items: DataFrame, item_id: str, item_text: str, window_words: int) -> Windows:
    rows = items.select(F.col(f"`{item_id}`"), F.col(f"`{item_text}`").cast("string")).collect()
    return build_windows([tuple(r) for r in rows], window_words)


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window_words: int = 10) -> DataFrame:
    """Return (id, n_words, n_hit, items, spans) for every row of ``docs``.

    ``items`` lists the ids whose windows occur, sorted as strings; ``spans`` the merged
    passages as "start:end" in UTF-8 bytes.  NULL and empty texts have no words.  Items are
    a published test set and small: their windows go to every task.  Without items nothing
    is hit.  Repeated item ids are reported once, NULL as an empty string.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_windows_of(items, item_id, item_text, window_words))

    def each(texts: pa.Array) -> dict[str, object]:
        words, hit, found, cuts = [], [], [], []
        for *_, hits in _shards(texts, shared.value):
            words.append(hits.words)
            hit.append(hits.covered)
            found += [sorted({"" if i is None else str(i) for i in ids}) for ids in hits.items]
            cuts += [[f"{a}:{b}" for a, b in spans] for spans in hits.cuts]
        return {"n_words": np.concatenate(words), "n_hit": np.concatenate(hit),
                "items": pa.array(found, pa.list_(pa.string())), "spans": pa.array(cuts, pa.list_(pa.string()))}

    return map_texts(docs, id_col, text_col, "n_words long, n_hit long, items array<string>, spans array<string>", each)


def remove_spans(texts: pa.Array, windows: Windows) -> pa.Array:
    """Cut the covered passages out of every text, again where a cut brings a new one together.

    Texts without such a passage, and NULL, are not copied.
    """
    cut: dict[int, str] = {}
    rows, current = range(len(texts)), texts
    while len(rows):
        again = []
        for first, data, starts, hits in _shards(current, windows):
            for i, cuts in enumerate(hits.cuts):
                if cuts:
                    raw, ends = data[starts[i]:starts[i + 1] - 1].tobytes(), [0, *(b for _, b in cuts)]
                    cut[rows[first + i]] = b"".join(raw[a:b] for a, b in zip(ends, [*(a for a, _ in cuts), len(raw)])).decode()
                    again.append(rows[first + i])
        rows, current = again, pa.array([cut[i] for i in again], pa.string())
    if not cut:
        return texts
    changed = np.zeros(len(texts), dtype=bool)
    changed[list(cut)] = True
    return pc.replace_with_mask(texts, pa.array(changed), pa.array([cut[i] for i in sorted(cut)], texts.type))


def remove_contamination(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                         item_text: str = "text", window_words: int = 10) -> DataFrame:
    """Return ``docs`` without the passages that benchmark items share; rows and columns stay.

    A text without such a passage, NULL included, stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_windows_of(items, item_id, item_text, window_words))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(place, batch.schema.field(place), remove_spans(batch.column(place), shared.value))

    return docs.mapInArrow(run, docs.schema)
