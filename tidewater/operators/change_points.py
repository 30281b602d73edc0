"""Lasting changes of level in a short series."""

from __future__ import annotations

import numpy as np

#: totals closer than this are equal
EQUAL = 1e-9


def level_runs(values: np.ndarray, penalty: float) -> list[int]:
    """Cut a series into the runs that fit it best and return where each starts, 0 first.

    Of all ways to cut, the one with the smallest sum of squared differences to the run's mean
    plus ``penalty`` per run is taken; of equal ones, that with fewer runs.  A start that can't
    lead to the best cutting any more is dropped on the way, so long series stay fast.
    """
    values = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (values, values * values))
    total, runs, cut = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int), np.zeros(len(values) + 1, dtype=int)
    starts = np.array([0])
    for end in range(1, len(values) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        reached = total[starts] + np.maximum(spread, 0)
        equal = np.flatnonzero(reached <= reached.min() + EQUAL)
        best = equal[runs[starts[equal]].argmin()]
        total[end], runs[end], cut[end] = reached[best] + penalty, runs[starts[best]] + 1, starts[best]
        starts = np.append(starts[reached <= total[end] + EQUAL], end)
    found, at = [], len(values)
    while at:
        at = cut[at]
        found.append(int(at))
    return found[::-1]
