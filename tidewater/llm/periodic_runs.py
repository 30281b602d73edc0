"""Find stretches of text that repeat the same words over and over, and cut the repeats.

A run is a stretch of words with a period: words that far apart are identical.  Each task
builds a pair grammar of its texts.  A run crosses the middle of the smallest symbol that holds
it, so runs are searched across the middle of every symbol, once however often it occurs, and
then placed wherever it does.  Pieces of a run that smaller symbols hold lie inside it and are
merged with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidewater.llm.pair_grammar import derive
from tidewater.llm.text_arrays import blocks, byte_class, map_texts, span_hashes, spans

#: every byte but the ASCII white space
WORD = ~byte_class((0x09, 0x0D), (0x20, 0x20))
_BASE = np.uint64(0xD6E8FEB86659FD93)


def _agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, ``limit`` at most, reading by ``step``."""
    equal = np.zeros(len(a), dtype=np.int64)
    active, width = np.flatnonzero(limit > 0), 8
    while len(active):
        offset = equal[active, None] + np.arange(width)
        inside = offset < limit[active, None]
        offset = np.where(inside, offset, 0) * step
        same = inside & (words[a[active, None] + offset] == words[b[active, None] + offset])
        more = same.all(axis=1)
        equal[active] += np.where(more, width, same.argmin(axis=1))
        active = active[more]
        width = min(2 * width, max(8, (1 << 20) // max(1, len(active))))
    return equal


class _Squares:
    """Finds runs whose part after the middle of a symbol holds two periods."""

    def __init__(self, words: np.ndarray):
        self.words = words
        self.power = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        self.power[0] = 1
        np.multiply.accumulate(self.power, out=self.power)
        self.total = np.zeros(len(words) + 1, dtype=np.uint64)
        np.cumsum(words * self.power[:-1], out=self.total[1:])

    def runs(self, begin: np.ndarray, middle: np.ndarray, end: np.ndarray,
             exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (symbol, start, end, period) of the runs, as far as they lie in their symbol."""
        tried = np.minimum((end - middle) // 2, (end - begin) // exponent)
        symbol = np.repeat(np.arange(len(tried)), tried)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(tried) - tried, tried) + 1
        first = middle[symbol]
        likely = np.flatnonzero(self.words[first] == self.words[first + period])
        symbol, period, first = symbol[likely], period[likely], first[likely]
        once, twice = self.total[first + period] - self.total[first], self.total[first + 2 * period] - self.total[first + period]
        square = once * self.power[period] == twice
        symbol, period, found = symbol[square], period[square], []
        while len(symbol):
            # the shortest period of each symbol; longer ones within its reach are multiples of it
            lead = np.flatnonzero(np.diff(symbol, prepend=-1))
            s, q = symbol[lead], period[lead]
            after = q + _agreement(self.words, middle[s], middle[s] + q, end[s] - middle[s] - q, 1)
            before = _agreement(self.words, middle[s] - 1, middle[s] - 1 + q, middle[s] - begin[s], -1)
            found.append((s, middle[s] - before, middle[s] + after, q))
            later = np.ones(len(symbol), dtype=bool)
            later[lead] = False
            later &= 2 * period > np.repeat(after, np.diff(lead, append=len(symbol)))
            symbol, period = symbol[later], period[later]
        return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4


def find_runs(words: np.ndarray, starts: np.ndarray, exponent: int = 4,
              least: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (start, end, period) of all runs in the rows of ``words``, ordered by start, then period.

    A run has at least ``least`` words and ``exponent`` periods (two or more), its smallest period
    counts, and it can't be extended.
    """
    size = len(words)
    ahead, back = _Squares(words), _Squares(words[::-1].copy())
    parts = [(np.zeros(0, np.int64),) * 3]
    for rules in derive(words, starts):
        big = np.flatnonzero(rules.end - rules.begin >= max(least, exponent))
        if not len(big):
            continue
        _, example, same = np.unique(rules.name[big], return_index=True, return_inverse=True)
        begin, middle, end = (x[big[example]] for x in (rules.begin, rules.middle, rules.end))
        s1, a1, b1, q1 = ahead.runs(begin, middle, end, exponent)
        s2, b2, a2, q2 = back.runs(size - end, size - middle, size - begin, exponent)
        symbol, period = np.concatenate((s1, s2)), np.concatenate((q1, q2))
        low, high = np.concatenate((a1, size - a2)), np.concatenate((b1, size - b2))
        long = np.flatnonzero(high - low >= np.maximum(least, exponent * period))
        if not len(long):
            continue
        # place each symbol's runs at all its occurrences
        order = np.argsort(same, kind="stable")
        first = np.searchsorted(same[order], symbol[long])
        times = np.searchsorted(same[order], symbol[long], side="right") - first
        run = np.repeat(long, times)
        site = order[np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)]
        shift = rules.begin[big[site]] - begin[symbol[run]]
        parts.append((low[run] + shift, high[run] + shift, period[run]))
    low, high, period = (np.concatenate(p) for p in zip(*parts))
    # of one period, what lies inside another stretch is a piece of it
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(period * (size + 1) + high)
    whole = np.diff(reach, prepend=-1) > 0
    low, high, period = low[whole], high[whole], period[whole]
    # of one stretch, the smallest period counts
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    smallest = (np.diff(low, prepend=-1) != 0) | (np.diff(high, prepend=-1) != 0)
    low, high, period = low[smallest], high[smallest], period[smallest]
    order = np.lexsort((period, low))
    return low[order], high[order], period[order]


def _collapse(texts: Iterator[bytes], starts: np.ndarray, kept: np.ndarray, cut: np.ndarray) -> Iterator[str]:
    """The kept words of each text, joined by one space."""
    for i, text in enumerate(texts):
        words = text.split()
        if cut[i]:
            words = [w for w, k in zip(words, kept[starts[i]:starts[i + 1]].tolist()) if k]
        yield b" ".join(words).decode()


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exponent: int = 4,
                 least: int = 6) -> DataFrame:
    """Return (id, runs, collapsed) for every row of ``docs``.

    ``runs`` has the start, length and period, in words, of every run of at least ``least`` words
    and ``exponent`` periods, ordered by start, then period.  Words are split at ASCII white
    space and numbered from 0.  ``collapsed`` is the text with only the first period of each run,
    its words joined by one space.  NULL, empty and blank texts have no words, no runs and an
    empty ``collapsed``.  Repeated rows and NULL ids stay; an empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    entry = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def each(texts: pa.Array) -> dict[str, object]:
        sizes, parts, collapsed = [np.zeros(1, np.int64)], [], []
        for _, data, starts in blocks(texts):
            first, end = spans(WORD[data])
            begin = np.searchsorted(first, starts)
            low, high, period = find_runs(span_hashes(data, first, end), begin, exponent, least)
            row = np.searchsorted(begin, low, side="right") - 1
            dropped = np.zeros(len(first) + 1, dtype=np.int64)
            np.add.at(dropped, low + period, 1)
            np.add.at(dropped, high, -1)
            count = np.bincount(row, minlength=len(starts) - 1)
            raw = (data[a:b].tobytes() for a, b in zip(starts[:-1], starts[1:] - 1))
            collapsed += _collapse(raw, begin, np.cumsum(dropped) == 0, count > 0)
            sizes.append(count)
            parts.append((low - begin[row], high - low, period))
        fields = [pa.array(np.concatenate(p)) for p in zip(*parts)]
        offsets = pa.array(np.cumsum(np.concatenate(sizes)), pa.int32())
        return {"runs": pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, fields=list(entry))),
                "collapsed": collapsed}

    return map_texts(docs, id_col, text_col,
                     "runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string", each)
