"""An FM-index over integer symbols, queried with many phrases at once.

The index holds the Burrows-Wheeler transform of a text in a wavelet tree, and every 16th
text position.  A backward search narrows the suffixes that start with a phrase, one
symbol at a time from its end; stepping back through the text from a found suffix to the
next stored position gives where the phrase occurs.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text by doubling the number of symbols compared."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    size, width = len(text), 1
    while True:
        after = np.zeros(size, dtype=np.int64)
        after[:max(0, size - width)] = rank[width:] + 1
        key = rank * (size + 1) + after
        order = np.argsort(key, kind="stable")
        changed = np.concatenate(([0], np.diff(key[order]) != 0))
        rank[order] = np.cumsum(changed)
        if rank[order[-1]] == size - 1:
            return order
        width *= 2


class WaveletTree:
    """Ranks of symbols in a sequence, one bit level at a time from the highest bit."""

    def __init__(self, sequence: np.ndarray, bits: int):
        self.ones: list[tuple[int, np.ndarray]] = []
        for shift in range(bits - 1, -1, -1):
            bit = (sequence >> shift) & 1
            ones = np.zeros(len(sequence) + 1, dtype=np.int32)
            np.cumsum(bit, out=ones[1:])
            self.ones.append((shift, ones))
            sequence = np.concatenate((sequence[bit == 0], sequence[bit == 1]))

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        low, high = np.zeros_like(ends), ends
        for shift, ones in self.ones:
            one = (symbols >> shift) & 1 == 1
            zeros = len(ones) - 1 - ones[-1]
            low = np.where(one, zeros + ones[low], low - ones[low])
            high = np.where(one, zeros + ones[high], high - ones[high])
        return high - low


class FMIndex:
    """Index of a text of symbols from 1 up; 0 is kept for its end."""

    def __init__(self, text: np.ndarray):
        text = np.append(np.asarray(text, dtype=np.int64), 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        top = int(text.max()) + 1
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=top + 1))))
        self.tree = WaveletTree(self.last, top.bit_length())
        self.stored = order % SAMPLE_EVERY == 0
        self.slot = np.cumsum(self.stored) - 1
        self.positions = order[self.stored]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges (start, end) of equally long phrases, one phrase a row; empty if absent."""
        start = np.zeros(len(phrases), dtype=np.int64)
        end = np.full(len(phrases), len(self.last), dtype=np.int64)
        known = (phrases < len(self.before) - 1).all(axis=1)
        for column in phrases.T[::-1]:
            symbol = np.where(known, column, 0)
            start = self.before[symbol] + self.tree.rank(symbol, start)
            end = self.before[symbol] + self.tree.rank(symbol, end)
        return start, np.where(known, np.maximum(start, end), start)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, by stepping back to the nearest stored position."""
        found, rows = np.zeros(len(rows), dtype=np.int64), rows.copy()
        left = np.arange(len(rows))
        steps = 0
        while len(left):
            here = rows[left]
            done = self.stored[here]
            found[left[done]] = self.positions[self.slot[here[done]]] + steps
            left, here = left[~done], here[~done]
            symbol = self.last[here]
            rows[left] = self.before[symbol] + self.tree.rank(symbol, here)
            steps += 1
        return found
