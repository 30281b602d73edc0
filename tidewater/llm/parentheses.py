"""A tree as a sequence of parentheses, with a tree of block minima for moving around in it."""

from __future__ import annotations

import numpy as np

BLOCK = 64


class Parentheses:
    """Every node opens and closes one pair; the nodes are numbered in the order in which they open."""

    def __init__(self, opens: np.ndarray):
        self.open_at = np.flatnonzero(opens)
        excess = np.cumsum(np.where(opens, 1, -1))
        self.depth = excess[self.open_at] - 1
        blocks = 1 << int(-(-len(excess) // BLOCK) - 1).bit_length()
        self.excess = np.full(blocks * BLOCK, len(excess), dtype=np.int64)
        self.excess[:len(excess)] = excess
        self.minima = [self.excess.reshape(-1, BLOCK).min(axis=1)]
        while len(self.minima[-1]) > 1:
            self.minima.append(self.minima[-1].reshape(-1, 2).min(axis=1))
        #: where each node closes, and the number of nodes in its subtree
        self.close_at = self._find_close()
        self.size = (self.close_at - self.open_at + 1) // 2

    def _scan(self, at: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """The first place from ``at`` on, in its block, where the excess falls to ``goal``; -1 if it doesn't."""
        found = np.full(len(at), -1)
        active = np.arange(len(at))
        while len(active):
            hit = self.excess[at[active]] <= goal[active]
            found[active[hit]] = at[active[hit]]
            active = active[~hit & (at[active] % BLOCK < BLOCK - 1)]
            at = at.copy()
            at[active] += 1
        return found

    def _find_close(self) -> np.ndarray:
        goal = self.depth
        close = self._scan(self.open_at, goal)
        far = np.flatnonzero(close < 0)
        goal, place = goal[far], self.open_at[far] // BLOCK
        level = np.full(len(far), -1)
        for i, minima in enumerate(self.minima[:-1]):  # up, until the subtree to the right falls low enough
            climbing = level < 0
            right = np.minimum(place + 1, len(minima) - 1)
            hit = climbing & (place % 2 == 0) & (minima[right] <= goal)
            level[hit] = i
            place = np.where(hit, place + 1, np.where(climbing, place // 2, place))
        for i in range(len(self.minima) - 2, -1, -1):  # down, to its first such block
            down = level > i
            left = np.where(down, 2 * place, 0)
            place = np.where(down, left + (self.minima[i][left] > goal), place)
        close[far] = self._scan(place * BLOCK, goal)
        return close

    def parents(self) -> np.ndarray:
        """The parent of each node; the root is its own."""
        count = len(self.depth)
        keys = np.sort(self.depth * count + np.arange(count))
        before = np.searchsorted(keys, (self.depth - 1) * count + np.arange(count)) - 1
        return keys[np.maximum(before, 0)] % count

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        """For each node, the sum of ``values`` over its subtree, itself included."""
        total = np.concatenate((np.zeros(1, np.int64), np.cumsum(values)))
        first = np.arange(len(values))
        return total[first + self.size] - total[first]
