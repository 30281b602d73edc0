"""Language identification that follows language changes inside a text.

Every word gets a score per language from its character trigrams.  Only languages that use
the word's script are candidates.  The best path over the words, with a penalty for each
change of language, labels every word; runs of one language are the spans of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.text_arrays import blocks, code_points, map_texts, spans

BUCKETS = 1 << 16
UNKNOWN = "und"
#: first code point of each script range, in order; what lies between two scripts is "other"
SCRIPTS = ((0x0041, "Latin"), (0x0250, "other"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"),
           (0x0590, "Hebrew"), (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"),
           (0x0A00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "other"), (0x0E00, "Thai"),
           (0x0E80, "other"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"),
           (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"),
           (0x3400, "Han"), (0xA000, "other"), (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "other"),
           (0x20000, "Han"), (0x32000, "other"))
NAMES = sorted({name for _, name in SCRIPTS})
_STARTS = np.array([start for start, _ in SCRIPTS])
_NUMBERS = np.array([NAMES.index(name) for _, name in SCRIPTS])
_letters: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000))
    return _letters[0][points]


@dataclass
class Words:
    """The words of one block: runs of letters, with the features that score them."""

    first: np.ndarray    # first character
    end: np.ndarray
    bounds: np.ndarray   # first word of each row
    rows: np.ndarray     # where rows start, in characters
    script: np.ndarray
    trigrams: np.ndarray  # bucket of the trigram around each character


def _words(data: np.ndarray, starts: np.ndarray) -> Words:
    points, rows = code_points(data, starts)
    letter = _is_letter(points)
    capital = ((points >= 0x41) & (points <= 0x5A)) | ((points >= 0xC0) & (points <= 0xDE) & (points != 0xD7))
    plain = np.where(letter, points + capital * np.uint32(0x20), np.uint32(0x20))
    first, end = spans(letter)
    grams = np.full(len(points), 0, dtype=np.uint32)
    grams[1:-1] = plain[:-2] * np.uint32(0x01000193 ** 2 & 0xFFFFFFFF) + plain[1:-1] * np.uint32(0x01000193) + plain[2:]
    if len(points) > 1:  # the first character of a block has nothing before it but a gap
        grams[0] = np.uint32((0x20 * 0x01000193 ** 2 + int(plain[0]) * 0x01000193 + int(plain[1])) & 0xFFFFFFFF)
    script = _NUMBERS[np.searchsorted(_STARTS, points[first], side="right") - 1]
    return Words(first, end, np.searchsorted(first, rows), rows, script, (grams * np.uint32(0x9E3779B1)) >> np.uint32(16))


@dataclass
class LanguageModel:
    """Log-probabilities of trigrams per language, and the scripts that each language uses."""

    languages: list[str]
    table: np.ndarray    # language x bucket
    uses: np.ndarray     # script x language
    penalty: float

    def _scores(self, words: Words) -> np.ndarray:
        out = np.empty((len(words.first), len(self.languages)), dtype=np.float32)
        total = np.zeros(len(words.trigrams) + 1)
        for k, row in enumerate(self.table):
            np.cumsum(row[words.trigrams], out=total[1:])
            out[:, k] = total[words.end] - total[words.first]
        barred = ~self.uses[words.script]
        out[barred & ~barred.all(axis=1)[:, None]] = -1e6  # a script that no language uses bars none
        return out

    def _best_path(self, scores: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Viterbi over the words of all rows, one word of each row at a time."""
        size = np.diff(bounds)
        order = np.argsort(-size, kind="stable")
        start, size = bounds[:-1][order], size[order]
        longest = int(size[0]) if len(size) else 0
        active = np.searchsorted(-size, -np.arange(longest), side="left")
        came = np.empty(scores.shape, dtype=np.uint8)
        own = np.arange(scores.shape[1], dtype=np.uint8)
        value = np.zeros((len(size), scores.shape[1]))
        for step in range(longest):
            n = active[step]
            at, now = start[:n] + step, value[:n]
            top = now.argmax(axis=1)
            switch = now[np.arange(n), top][:, None] - self.penalty
            came[at] = np.where(now >= switch, own, top[:, None])
            value[:n] = np.maximum(now, switch) + scores[at]
        label = np.empty(len(scores), dtype=np.uint8)
        state = value.argmax(axis=1) if len(value) else np.zeros(0, dtype=np.int64)
        for step in range(longest - 1, -1, -1):
            n = active[step]
            at = start[:n] + step
            label[at] = state[:n]
            state[:n] = came[at, state[:n]]
        return label

    def label(self, texts: pa.Array) -> dict[str, object]:
        """Language, share of letters in it, and spans of every text."""
        parts = [_words(data, starts) for _, data, starts in blocks(texts)]
        scores = np.concatenate([self._scores(w) for w in parts])
        counts = np.concatenate([np.diff(w.bounds) for w in parts])
        row = np.repeat(np.arange(len(texts)), counts)
        label = self._best_path(scores, np.concatenate(([0], np.cumsum(counts))))
        first = np.concatenate([w.first - np.repeat(w.rows[:-1], np.diff(w.bounds)) for w in parts])
        end = first + np.concatenate([w.end - w.first for w in parts])
        k = len(self.languages)
        letters = np.bincount(row * k + label, weights=end - first, minlength=len(texts) * k).reshape(-1, k)
        best, total = letters.argmax(axis=1), letters.sum(axis=1)
        opens = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(label.astype(int), prepend=-1) != 0))
        closes = np.append(opens[1:], len(row)) - 1 if len(opens) else opens
        found: list[list[str]] = [[] for _ in range(len(texts))]
        for r, lang, a, b in zip(row[opens], label[opens], first[opens], end[closes]):
            found[r].append(f"{self.languages[lang]}:{a}:{b}")
        return {"lang_pred": [self.languages[b] if t else UNKNOWN for b, t in zip(best, total)],
                "score": letters.max(axis=1) / np.maximum(total, 1), "spans": pa.array(found, pa.list_(pa.string()))}


def learn_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", penalty: float = 12.0) -> LanguageModel:
    """Count the trigrams and scripts of every row whose language is known.

    Tasks add up their rows first, so a language costs each task at most one row per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist())
            for at, data, starts in blocks(batch.column(1)):
                words = _words(data, starts)
                inside = np.zeros(len(words.trigrams) + 1, dtype=np.int64)
                inside[words.first], inside[words.end] = 1, -1
                inside = np.cumsum(inside)[:-1] > 0
                row = np.repeat(np.arange(len(starts) - 1), np.diff(words.rows))
                for lang in np.unique(langs[at:at + len(starts) - 1]):
                    own = langs[at:at + len(starts) - 1] == lang
                    total = sums.setdefault(lang, np.zeros(BUCKETS + len(NAMES), dtype=np.int64))
                    total[:BUCKETS] += np.bincount(words.trigrams[inside & own[row]], minlength=BUCKETS)
                    word_row = np.repeat(np.arange(len(starts) - 1), np.diff(words.bounds))
                    total[BUCKETS:] += np.bincount(words.script[own[word_row]], minlength=len(NAMES))
        for lang, total in sums.items():
            slot = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(slot), pa.string()), pa.array(slot, pa.int64()),
                                              pa.array(total[slot], pa.int64())], ["lang", "slot", "n"])

    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    counted = known.where("lang is not null and text is not null").mapInArrow(count, "lang string, slot long, n long") \
        .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names, lang = np.unique(np.array(counted.column("lang").to_pylist(), dtype=object).astype(str), return_inverse=True)
    table = np.zeros((len(names), BUCKETS + len(NAMES)))
    table[lang, counted.column("slot").to_numpy()] = counted.column("n").to_numpy()
    grams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    uses = scripts >= 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return LanguageModel(list(map(str, names)), np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                         uses.T.copy(), penalty)


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, lang_pred, score, spans) for every row of ``docs``.

    ``lang_pred`` is the language with most letters and ``score`` its share of them; a NULL
    text or one without a letter is "und" with score 0, and so is every text if the model
    knows no language.  ``spans`` lists "language:start:end" in characters.
    """
    if not model.languages:
        return docs.select(F.col(f"`{id_col}`"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<string>").alias("spans"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, id_col, text_col, "lang_pred string, score double, spans array<string>",
                     lambda texts: shared.value.label(texts))
