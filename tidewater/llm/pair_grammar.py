"""A grammar for word sequences, by replacing frequent pairs of neighbours (Re-Pair).

Every round replaces many pairs at once: where two pairs overlap, the more frequent one wins.
Once hardly any pair repeats, neighbours are joined evenly, so the derivation of a text is a
tree whose depth grows with the logarithm of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: pairs are counted by the upper 20 bits of their names; a shared counter only changes which pair goes first
_COUNTER_BITS = 20
#: share of symbols that a round must replace for frequent pairs to be worth another one
_WORTHWHILE = 0.02


@dataclass
class Rules:
    """The replacements of one round: where each pair's words begin, meet and end, and the new symbol."""

    begin: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    name: np.ndarray


def _frequent(pair: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: repeated ones that are more frequent than the pairs they overlap."""
    counter = (pair >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)
    count = np.bincount(counter[joined], minlength=1 << _COUNTER_BITS)[counter]
    rank = (np.minimum(count, (1 << 23) - 1).astype(np.uint64) << np.uint64(40)) | (pair >> np.uint64(24))
    rank[~joined | (count < 2)] = 0
    # a pair of equal words may overlap itself; of such a run every other place is taken
    opens = np.flatnonzero(np.diff(rank, prepend=~rank[:1]) != 0)
    level = np.concatenate((np.zeros(1, np.uint64), rank[opens], np.zeros(1, np.uint64)))
    wins = (level[1:-1] > level[:-2]) & (level[1:-1] > level[2:])
    size = np.diff(opens, append=len(rank))
    offset = np.arange(len(rank)) - np.repeat(opens, size)
    return np.flatnonzero(np.repeat(wins, size) & (offset % 2 == 0))


def derive(words: np.ndarray, starts: np.ndarray) -> Iterator[Rules]:
    """Build the grammar of the rows of ``words`` and yield each round's replacements.

    ``words`` holds 64-bit names; row i is ``words[starts[i]:starts[i + 1]]``.  Equal names in a
    round stand for equal words.
    """
    name, begin = words, np.arange(len(words))
    row = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    frequent = True
    while len(name) > 1:
        joined = row[1:] == row[:-1]
        if not joined.any():
            return
        pair = (name[:-1] * _LEFT + (name[1:] ^ (name[1:] >> np.uint64(29)))) * _RIGHT
        pair ^= pair >> np.uint64(32)
        if frequent:
            at = _frequent(pair, joined)
            frequent = len(at) > _WORTHWHILE * len(name)
        if not frequent:
            first = np.flatnonzero(np.diff(row, prepend=-1))
            place = np.arange(len(row)) - np.repeat(first, np.diff(first, append=len(row)))
            at = np.flatnonzero(joined & (place[:-1] % 2 == 0))
        end = np.append(begin[1:], len(words))
        yield Rules(begin[at], begin[at + 1], end[at + 1], pair[at])
        name = name.copy()
        name[at] = pair[at]
        left = np.ones(len(name), dtype=bool)
        left[at + 1] = False
        name, begin, row = name[left], begin[left], row[left]
