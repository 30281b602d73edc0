"""Formats of credentials, learned from examples as probabilistic automata.

The examples of one kind form a prefix tree with counts.  Two of its states are merged if
the chances of ending and of every next symbol, here and in all states below, are the same
as far as the counts can tell (the ALERGIA test).  What remains is a small automaton that
gives every string a likelihood.
"""

from __future__ import annotations

import math
from collections import Counter, deque

#: characters that formats rarely tell apart, and how many share a symbol; others stand for themselves
SYMBOLS = {"0123456789": "0", "abcdef": "a", "ghijklmnopqrstuvwxyz": "g", "ABCDEF": "A", "GHIJKLMNOPQRSTUVWXYZ": "G"}
_SYMBOL = {c: s for group, s in SYMBOLS.items() for c in group}
_SPREAD = {s: math.log(len(group)) for group, s in SYMBOLS.items()}
_ABSENT = 1e-4  # chance left for a symbol that no example has here


class Automaton:
    """A probabilistic automaton inferred from example strings."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.ends: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.seen: list[Counter] = [Counter()]
        for text in examples:
            state = 0
            for c in text:
                symbol = _SYMBOL.get(c, c)
                self.seen[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.ends)
                    self.ends.append(0)
                    self.next.append({})
                    self.seen.append(Counter())
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._bound = math.sqrt(0.5 * math.log(2 / alpha))
        self._merge_states()
        self._score_moves()

    def _visits(self, state: int) -> int:
        return self.ends[state] + self.seen[state].total()

    def _alike(self, a: int, b: int) -> bool:
        """Whether no chance differs by more than sampling explains, in these states and below."""
        pending = [(a, b)]
        while pending:
            a, b = pending.pop()
            n, m = self._visits(a), self._visits(b)
            if not n or not m:
                continue
            most = self._bound * (n ** -0.5 + m ** -0.5)
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a][symbol] / n - self.seen[b][symbol] / m) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    pending.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to the states that its strings now lead to."""
        pending = [(into, tree)]
        while pending:
            into, tree = pending.pop()
            self.ends[into] += self.ends[tree]
            for symbol, child in self.next[tree].items():
                self.seen[into][symbol] += self.seen[tree][symbol]
                if symbol in self.next[into]:
                    pending.append((self.next[into][symbol], child))
                else:
                    self.next[into][symbol] = child

    def _merge_states(self) -> None:
        kept, border = [0], deque((0, s) for s in self.next[0])
        while border:
            parent, symbol = border.popleft()
            state = self.next[parent][symbol]
            if state in kept:
                continue
            match = next((k for k in kept if self._alike(k, state)), None)
            if match is None:
                kept.append(state)
                border.extend((state, s) for s in self.next[state])
            else:
                self.next[parent][symbol] = match
                known = {k: set(self.next[k]) for k in kept}
                self._fold(match, state)
                border.extend((k, s) for k in kept for s in self.next[k].keys() - known[k])
        self.kept = kept

    def _score_moves(self) -> None:
        """Log-chances per state: ending, and each character with the state it leads to."""
        self.moves: dict[int, dict[str, tuple[float, int]]] = {}
        self.stops: dict[int, float] = {}
        for state in self.kept:
            total = self._visits(state) + 1
            self.stops[state] = math.log((self.ends[state] + _ABSENT) / total)
            self.moves[state] = {s: (math.log(self.seen[state][s] / total) - _SPREAD.get(s, 0.0), to)
                                 for s, to in self.next[state].items()}

    def log_likelihood(self, text: str) -> float:
        """Log-likelihood per character, the end counted as one."""
        state, total = 0, 0.0
        for c in text:
            symbol = _SYMBOL.get(c, c)
            chance, state = self.moves[state].get(symbol, (math.log(_ABSENT) - _SPREAD.get(symbol, 0.0), state))
            total += chance
        return (total + self.stops[state]) / (len(text) + 1)
