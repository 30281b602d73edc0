"""A character-level bidirectional LSTM with a CRF on top, in NumPy.

One LSTM reads a window forwards, one backwards.  Their outputs score each character's
label, and learned transitions between labels make the best path a sequence of sensible
runs.  Windows of one length are trained and decoded in batches.
"""

from __future__ import annotations

import numpy as np

CHARACTERS = 130  # ASCII, one for every other character, one for padding
OTHER, PAD = 128, 129
DECODED = 1000  # windows decoded at once, so that their numbers stay in cache


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SequenceTagger:
    """Labels every character of equally long windows; label 0 is "nothing"."""

    def __init__(self, labels: int, units: int = 16, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.units, self.labels = units, labels
        shape = {"in": (2, CHARACTERS, 4 * units), "rec": (2, units, 4 * units), "out": (2 * units, labels),
                 "bias": (labels,), "move": (labels, labels), "first": (labels,)}
        self.weights = {k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shape.items()}
        self.weights["in"][:, :, units:2 * units] += 0.5  # every gate to keep the memory starts half open

    def _read(self, chars: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Outputs of one LSTM, in reading order, with what its gradient needs."""
        u, given, rec = self.units, self.weights["in"][way], self.weights["rec"][way]
        out = memory = np.zeros((chars.shape[1], u), dtype=np.float32)
        outs, kept = np.empty((*chars.shape, u), dtype=np.float32), []
        for t, now in enumerate(chars):
            gates = given[now] + out @ rec
            opened, new = _sigmoid(gates[:, :3 * u]), np.tanh(gates[:, 3 * u:])
            before, past = memory, out
            memory = opened[:, u:2 * u] * memory + opened[:, :u] * new
            shown = np.tanh(memory)
            out = opened[:, 2 * u:] * shown
            outs[t] = out
            kept.append((opened, new, before, past, shown))
        return outs, kept

    def _scores(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
        ahead, kept_ahead = self._read(chars, 0)
        back, kept_back = self._read(chars[::-1], 1)
        both = np.concatenate((ahead, back[::-1]), axis=2)
        return both @ self.weights["out"] + self.weights["bias"], both, [kept_ahead, kept_back]

    def _outputs(self, chars: np.ndarray, way: int) -> np.ndarray:
        """What ``_read`` outputs, without what only the gradient needs.

        Each gate has a block of its own, so that a step reads and writes whole stretches of memory.
        """
        u, n = self.units, chars.shape[1]
        half = np.repeat(np.float32([0.5, 1]), [3 * u, u])  # a sigmoid is a tanh of half the value
        given, rec = (np.ascontiguousarray((self.weights[k][way] * half).reshape(-1, 4, u).swapaxes(0, 1)) for k in ("in", "rec"))
        out = memory = np.zeros((n, u), dtype=np.float32)
        outs = np.empty((len(chars), n, u), dtype=np.float32)
        for t, now in enumerate(chars):
            gates = np.take(given, now, axis=1, mode="clip")
            gates += out @ rec
            np.tanh(gates, out=gates)
            write, keep, show, new = gates
            gates[:3] += 1
            memory = keep * memory
            write *= new
            memory += write
            memory *= 0.5
            out = np.tanh(memory, out=outs[t])
            show *= 0.5
            out *= show
        return outs

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best label path of every window, one window a row."""
        paths = np.zeros(windows.shape, dtype=np.uint8)
        for at in range(0, len(windows), DECODED):
            paths[at:at + DECODED] = self._decode(np.ascontiguousarray(windows[at:at + DECODED].T, dtype=np.int64))
        return paths

    def _decode(self, chars: np.ndarray) -> np.ndarray:
        weight, move = self.weights["out"].T, self.weights["move"]
        scores = weight[:, :self.units] @ self._outputs(chars, 0).swapaxes(1, 2)
        scores += weight[:, self.units:] @ self._outputs(chars[::-1], 1)[::-1].swapaxes(1, 2)
        scores += self.weights["bias"][:, None]
        scores[0] += self.weights["first"][:, None]
        # Each labelled character changes two moves at most.  Where none can make up for them, "nothing" is best throughout.
        gain = 2 * max(0.0, float((move - move[0, 0]).max()))
        open_ = np.flatnonzero((scores[:, 1:].max(axis=1) + gain >= scores[:, 0]).any(axis=0))
        paths = np.zeros(chars.shape[::-1], dtype=np.uint8)
        values = np.ascontiguousarray(scores[:, :, open_])
        for before, now in zip(values, values[1:]):
            now += (before[:, None] + move[:, :, None]).max(axis=0)
        best = values[-1].argmax(axis=0)
        paths[open_, -1] = best
        for t in range(len(values) - 2, -1, -1):
            best = (values[t] + move[:, best]).argmax(axis=0)
            paths[open_, t] = best
        return paths

    def gradient(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the label paths, and its slope in every weight."""
        chars, gold, n, u = windows.T, labels.T, len(windows), self.units
        scores, both, kept = self._scores(chars)
        move, rows = self.weights["move"], np.arange(n)
        alpha = np.empty_like(scores)
        beta = np.zeros_like(scores)
        alpha[0] = scores[0] + self.weights["first"]
        for t in range(1, len(chars)):
            alpha[t] = scores[t] + _logsum(alpha[t - 1][:, :, None] + move, 1)
            beta[-t - 1] = _logsum(move + (scores[-t] + beta[-t])[:, None, :], 2)
        total = _logsum(alpha[-1], 1)
        slope = {k: np.zeros_like(w) for k, w in self.weights.items()}
        d_scores = np.exp(alpha + beta - total[:, None])
        pairs = np.exp(alpha[:-1, :, :, None] + move + (scores[1:] + beta[1:])[:, :, None, :] - total[:, None, None])
        slope["move"] = pairs.sum(axis=(0, 1))
        np.add.at(slope["move"], (gold[:-1], gold[1:]), -1)
        slope["first"] = d_scores[0].sum(axis=0) - np.bincount(gold[0], minlength=self.labels)
        own = np.take_along_axis(scores, gold[:, :, None], axis=2).sum(axis=(0, 2))
        loss = (total - own - move[gold[:-1], gold[1:]].sum(axis=0) - self.weights["first"][gold[0]]).mean()
        d_scores[np.arange(len(chars))[:, None], rows, gold] -= 1
        slope["out"] = both.reshape(-1, 2 * u).T @ d_scores.reshape(-1, self.labels)
        slope["bias"] = d_scores.sum(axis=(0, 1))
        d_both = d_scores @ self.weights["out"].T
        for way, d_outs in enumerate((d_both[:, :, :u], d_both[::-1, :, u:])):
            order, rec = chars[::1 - 2 * way], self.weights["rec"][way]
            d_out = d_memory = np.zeros((n, u), dtype=np.float32)
            for t in range(len(chars) - 1, -1, -1):
                opened, new, before, past, shown = kept[way][t]
                write, keep, show = opened[:, :u], opened[:, u:2 * u], opened[:, 2 * u:]
                d_out = d_out + d_outs[t]
                d_memory = d_memory + d_out * show * (1 - shown * shown)
                d_gates = np.concatenate((d_memory * new, d_memory * before, d_out * shown), axis=1) * opened * (1 - opened)
                d_gates = np.concatenate((d_gates, d_memory * write * (1 - new * new)), axis=1)
                np.add.at(slope["in"][way], order[t], d_gates)
                slope["rec"][way] += past.T @ d_gates
                d_out, d_memory = d_gates @ rec.T, d_memory * keep
        return float(loss), {k: g / n for k, g in slope.items()}

    def fit(self, windows: np.ndarray, labels: np.ndarray, steps: int = 400, batch: int = 48, rate: float = 0.02,
            seed: int = 1) -> None:
        """Train on random batches with Adam steps that shrink to nothing."""
        rng = np.random.default_rng(seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1 if len(windows) else 1):
            rows = rng.integers(0, len(windows), batch)
            _, slope = self.gradient(windows[rows], labels[rows])
            now = rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            for k, g in slope.items():
                g = np.clip(g, -1, 1)
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                self.weights[k] -= (now * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
