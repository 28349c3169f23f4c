"""Splitting series into straight pieces, many series at once."""

from __future__ import annotations

import math

import numpy as np

SHORTEST = 3
PENALTY = 4.0
# Costs that differ by less than this share are equal in exact arithmetic.
ROUNDING = 1e-11


def line(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope, middle value and squared error of the least-squares line of each row."""
    x = np.arange(values.shape[1]) - (values.shape[1] - 1) / 2
    middle = values.mean(axis=1)
    slope = (values - middle[:, None]) @ x / (x @ x)
    return slope, middle, ((values - middle[:, None] - slope[:, None] * x) ** 2).sum(axis=1)


def piece_starts(series: np.ndarray) -> np.ndarray:
    """For each row of ``series`` and each position, whether a piece starts there.

    The split has the least squared error plus a penalty per piece that grows
    with the noise of the series (the mean square of its second differences)
    and the logarithm of its length. Among equal splits the one with fewer
    pieces wins, then the one whose first differing piece starts earlier."""
    count, n = series.shape
    penalty = PENALTY * math.log(n) * (np.diff(series, 2, axis=1) ** 2).mean(axis=1) / 6
    # From the end backwards: the best split of what follows each position.
    cost, pieces = np.full((n + 1, count), np.inf), np.zeros((n + 1, count), int)
    then = np.zeros((n + 1, count), int)
    cost[n] = 0
    for start in range(n - SHORTEST, -1, -1):
        for end in range(start + SHORTEST, n + 1):
            if end == n or end <= n - SHORTEST:
                total = line(series[:, start:end])[2] + penalty + cost[end]
                margin = ROUNDING * total
                fewer = (total <= cost[start] + margin) & (pieces[end] + 1 < pieces[start])
                better = (total < cost[start] - margin) | fewer
                cost[start, better], then[start, better] = total[better], end
                pieces[start, better] = pieces[end, better] + 1
    starts = np.zeros((count, n), bool)
    rows, at = np.arange(count), np.zeros(count, int)
    while len(rows):
        starts[rows, at] = True
        at = then[at, rows]
        rows, at = rows[at < n], at[at < n]
    return starts
