"""SentencePiece encoding and decoding with a public BPE vocabulary, many words at a time.

Pieces never cross a space, so a text is cut into words, and every distinct word of a batch is
encoded once.  Words of equal length advance together, character by character: hashes of
the substrings that end there are looked up among the sorted piece hashes, and the maximum
over the pieces that may follow the best path so far becomes the back-pointer.

Merging pieces pair by pair, as BPE does, leaves two pieces side by side only if the same
merges applied to the two alone leave them apart.  With that rule for what may follow what,
the best path is the BPE encoding, with the ids that the SentencePiece library gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tidewater.llm.text_arrays import blocks, code_points, map_texts, span_hashes

SPACE_MARK = "▁"
NORMAL, BYTE = 1, 6  # piece types in the model file
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 20


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - _SLOT_BITS)


class Lookup:
    """A table of 64-bit keys sorted by slot, with the place where each slot starts."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        slots = _slots(keys)
        order = np.argsort(slots, kind="stable")
        taken, first, count = np.unique(slots[order], return_index=True, return_counts=True)
        self.most = int(count.max())
        self.keys = np.concatenate((keys[order], np.zeros(self.most, dtype=np.uint64)))
        self.values = np.concatenate((values[order], np.full(self.most, -1, dtype=np.int32)))
        self.first = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        self.first[taken] = first

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        shape, keys = keys.shape, keys.ravel()
        out = np.full(len(keys), -1, dtype=np.int32)
        at = self.first[_slots(keys)]
        left = np.flatnonzero(at >= 0)
        at = at[left]
        for _ in range(self.most):
            hit = self.keys[at] == keys[left]
            out[left[hit]] = self.values[at[hit]]
            left, at = left[~hit], at[~hit] + 1
        return out.reshape(shape)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


@dataclass
class Vocabulary:
    """A BPE vocabulary; inside, pieces are numbered by priority, single characters first."""

    ids: np.ndarray          # priority number to piece id
    characters: np.ndarray   # code point to the number of its piece, or -1
    merged: np.ndarray       # whether a code point occurs in longer pieces
    halves: np.ndarray       # the two pieces that merge into each piece; a character has itself
    pieces: Lookup           # substring hash to number
    pairs: Lookup            # two numbers to the number of their merger
    longest: int
    runs: dict[int, int]     # length of a run of spaces to piece id
    bytes_from: int          # id of byte 0
    texts: list[bytes]       # piece id to the bytes it stands for

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the two pieces' characters leaves ``left`` and ``right`` apart.

        The last merges on either side of the border are undone in reverse; at no point may a
        merger across the border have come first.
        """
        apart = np.ones(len(left), dtype=bool)
        open_, limit = np.arange(len(left)), np.full(len(left), 1 << 30)
        left, right = left.copy(), right.copy()
        while len(open_):
            across = self.pairs.get(_pair_keys(left, right))
            lost = (across >= 0) & (across < limit)
            apart[open_[lost]] = False
            later = left > right
            inner_left, inner_right = self.halves[left, 1], self.halves[right, 0]
            whole_left, whole_right = inner_left == left, inner_right == right
            undo_left = (later & ~whole_left) | (~later & whole_right & ~whole_left)
            limit = np.where(undo_left, left, right + 1)
            left, right = np.where(undo_left, inner_left, left), np.where(undo_left, right, inner_right)
            go = ~lost & ~(whole_left & whole_right)
            open_, limit, left, right = open_[go], limit[go], left[go], right[go]
        return apart


def _substring_hashes(points: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` characters, along the last axis."""
    width = points.shape[-1] - size + 1
    out = np.zeros((*points.shape[:-1], width), dtype=np.uint64)
    for i in range(size):
        out = out * _STEP + points[..., i:i + width].astype(np.uint64) + np.uint64(1)
    return out


def _splits(pieces: list[str], numbers: dict[str, int]) -> tuple[np.ndarray, dict[tuple[int, int], int]]:
    """The last merger that makes each piece, found in order of priority."""
    halves = np.repeat(np.arange(len(pieces))[:, None], 2, axis=1)
    first, second = list(range(len(pieces))), list(range(len(pieces)))
    pairs: dict[tuple[int, int], int] = {}

    def apart(a: int, b: int) -> bool:
        limit = len(pieces)
        while True:
            if pairs.get((a, b), limit) < limit:
                return False
            if second[a] == a and first[b] == b:
                return True
            if (a > b and second[a] != a) or first[b] == b:
                limit, a = a, second[a]
            else:
                limit, b = b + 1, first[b]

    for number, piece in enumerate(pieces):
        for at in range(1, len(piece)):
            a, b = numbers.get(piece[:at], number), numbers.get(piece[at:], number)
            if a < number and b < number and apart(a, b):
                first[number], second[number] = a, b
                pairs[a, b] = number
                break
    halves[:, 0], halves[:, 1] = first, second
    return halves, pairs


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model: BPE with byte fallback, a space put before each text, no other normalisation."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    if model.trainer_spec.model_type != 2 or not model.trainer_spec.byte_fallback \
            or model.normalizer_spec.precompiled_charsmap or not model.normalizer_spec.add_dummy_prefix \
            or model.normalizer_spec.remove_extra_whitespaces:
        raise ValueError(f"{path} is not a BPE model with byte fallback that leaves texts as they are")
    normal = [(p.piece, i, p.score) for i, p in enumerate(model.pieces) if p.type == NORMAL]
    runs = {len(p): i for p, i, _ in normal if not p.strip(SPACE_MARK)}
    single = sorted((p, i) for p, i, _ in normal if len(p) == 1)
    longer = [(p, i) for p, i, score in sorted(normal, key=lambda x: -x[2]) if len(p) > 1 and p.strip(SPACE_MARK)]
    pieces = [p for p, _ in single + longer]
    numbers = {p: n for n, p in enumerate(pieces)}
    halves, pairs = _splits(pieces, numbers)
    made = [n for n in range(len(single), len(pieces)) if halves[n, 0] != n]
    keys = [int(_substring_hashes(np.array([ord(c) for c in pieces[n]], dtype=np.uint32), len(pieces[n]))[0]) for n in made]
    characters, merged = np.full(0x110000, -1, dtype=np.int32), np.zeros(0x110000, dtype=bool)
    characters[[ord(p) for p, _ in single]] = np.arange(len(single))
    merged[[ord(c) for n in made for c in pieces[n]]] = True
    texts = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else
             p.piece.replace(SPACE_MARK, " ").encode() if p.type == NORMAL else b"" for p in model.pieces]
    return Vocabulary(
        ids=np.array([i for _, i in single + longer], dtype=np.int32),
        characters=characters, merged=merged, halves=halves,
        pieces=Lookup(np.array(keys, dtype=np.uint64), np.array(made, dtype=np.int32)),
        pairs=Lookup(np.array([a << 32 | b for a, b in pairs], dtype=np.uint64), np.array(list(pairs.values()), dtype=np.int32)),
        longest=max(map(len, pieces)), runs=runs,
        bytes_from=next(i for i, p in enumerate(model.pieces) if p.type == BYTE), texts=texts)


def encode_words(points: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode equally long words, one a row, of characters that all have a piece.

    Returns the piece numbers, right-aligned in an array as wide as the words, and their count.
    """
    rows, length = points.shape
    ends: list[list[np.ndarray]] = [[vocabulary.characters[points[:, i]]] for i in range(length)]
    for size in range(2, min(vocabulary.longest, length) + 1):
        found = vocabulary.pieces.get(_substring_hashes(points, size))
        for start in range(length - size + 1):
            ends[start + size - 1].append(found[:, start])
    last = np.zeros((length + 1, rows), dtype=np.int64)
    back = np.zeros((length + 1, rows), dtype=np.int64)
    for end in range(1, length + 1):
        options = np.stack(ends[end - 1])
        size, row = np.nonzero(options >= 0)
        piece, before = options[size, row].astype(np.int64), end - size - 1
        fits = before == 0
        inner = np.flatnonzero(~fits)
        fits[inner] = vocabulary.may_follow(last[before[inner], row[inner]], piece[inner])
        np.maximum.at(back[end], row[fits], size[fits] + 1)
        last[end] = options[back[end] - 1, np.arange(rows)]
    out, count = np.zeros((rows, length), dtype=np.int64), np.zeros(rows, dtype=np.int64)
    at, left = np.full(rows, length), np.arange(rows)
    while len(left):
        count[left] += 1
        out[left, length - count[left]] = last[at[left], left]
        at[left] -= back[at[left], left]
        left = left[at[left] > 0]
    return out, count


@lru_cache(maxsize=4096)
def _space_run(lengths: tuple[int, ...], count: int) -> tuple[int, ...]:
    """Merge ``count`` spaces: the leftmost two neighbours whose sum has a piece, again and again."""
    parts = [1] * count
    at = 0
    while at < len(parts) - 1:
        if parts[at] + parts[at + 1] in lengths:
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            at = max(0, at - 1)
        else:
            at += 1
    return tuple(parts)


def encode(texts: pa.Array, vocabulary: Vocabulary) -> list[np.ndarray]:
    """Piece ids of every text."""
    return [ids for block in blocks(texts, 3 << 20) for ids in _encode_block(*block[1:], vocabulary)]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _encode_block(data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    points, rows = code_points(data, starts)
    points = np.append(np.uint32(0x20), points)  # so the gap after each row is the space before the next
    mark = ord(SPACE_MARK)
    points = np.where(points == 0x20, np.uint32(mark), points)
    joins = vocabulary.merged[points]
    # a word starts at a space, and before and after a character that merges with nothing
    opens = (points == mark) | ~joins
    opens[1:] |= ~joins[:-1]
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(points)))
    hashes = span_hashes(points, first, first + size)
    _, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
    counts, begins, flat, filled = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64), [], 0
    usable = vocabulary.characters[points[first[sample]]] >= 0
    for length in np.unique(size[sample[usable]]):
        own = np.flatnonzero(usable & (size[sample] == length))
        for part in np.array_split(own, 1 + len(own) * int(length) // 2_000_000):
            numbers, count = encode_words(points[first[sample[part]][:, None] + np.arange(length)], vocabulary)
            taken = np.arange(length) >= (length - count)[:, None]
            counts[part], begins[part] = count, filled + np.cumsum(count) - count
            flat.append(vocabulary.ids[numbers[taken]])
            filled += int(count.sum())
    for w in np.flatnonzero(~usable):  # characters without a piece become bytes
        raw = np.frombuffer(chr(points[first[sample[w]]]).encode(), dtype=np.uint8)
        counts[w], begins[w] = len(raw), filled
        flat.append(raw.astype(np.int32) + np.int32(vocabulary.bytes_from))
        filled += len(raw)
    ids = np.concatenate([*flat, np.zeros(0, np.int32)])
    out = ids[_ranges(begins[which], counts[which])]
    ends = np.concatenate(([0], np.cumsum(counts[which])))
    bounds = ends[np.searchsorted(first, rows)]
    space = vocabulary.runs[1]
    for a, b, empty in zip(bounds[:-1], bounds[1:], np.diff(rows) == 1):
        yield out[:0] if empty else _merge_spaces(out[a:b], space, vocabulary)


def _merge_spaces(ids: np.ndarray, space: int, vocabulary: Vocabulary) -> np.ndarray:
    """Join runs of single spaces, which merge after everything else."""
    lone = ids == space
    if not (lone[1:] & lone[:-1]).any():
        return ids
    edges = np.flatnonzero(np.diff(np.concatenate(([False], lone, [False])).astype(np.int8)))
    parts, at, lengths = [], 0, tuple(sorted(vocabulary.runs))
    for a, b in zip(edges[::2], edges[1::2]):
        parts += [ids[at:a], np.array([vocabulary.runs[n] for n in _space_run(lengths, int(b - a))], dtype=ids.dtype)]
        at = b
    return np.concatenate([*parts, ids[at:]])


def decode(ids: np.ndarray, vocabulary: Vocabulary) -> str:
    """The text of piece ids, less the space put before it; bytes that form no character become U+FFFD."""
    return b"".join([vocabulary.texts[i] for i in ids]).removeprefix(b" ").decode(errors="replace")


def encode_texts(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, pieces, n_pieces, intact) for every row of ``docs``.

    ``pieces`` are the ids that the SentencePiece library gives; ``intact`` tells whether
    they decode to the same text.  A text that holds the space mark U+2581 itself decodes to
    a space there.  NULL and empty texts have no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def each(texts: pa.Array) -> dict[str, object]:
        found = encode(texts, shared.value)
        return {"pieces": pa.array(found, pa.list_(pa.int32())), "n_pieces": np.array([len(i) for i in found], np.int64),
                "intact": [decode(i, shared.value) == (t.as_py() or "") for i, t in zip(found, texts)]}

    return map_texts(docs, id_col, text_col, "pieces array<int>, n_pieces long, intact boolean", each)


def decode_texts(encoded: DataFrame, model_path: str, id_col: str = "doc_id", pieces_col: str = "pieces") -> DataFrame:
    """Return (id, text) for every row of piece ids; NULL gives NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(model_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [None if i is None else decode(i, shared.value) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_col, "text"])

    rows = encoded.select(F.col(f"`{id_col}`"), F.col(f"`{pieces_col}`"))
    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, text string")
