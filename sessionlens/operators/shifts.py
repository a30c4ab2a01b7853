"""Find when the level of an hourly series shifts for good, apart from its daily rhythm."""

from __future__ import annotations

import numpy as np

#: A cut costs so many times the noise of the series, times the logarithm of its length.
CUT_COST = 5


def without_daily_rhythm(loads: np.ndarray, first_hour: int) -> np.ndarray:
    """Loads less the mean load at the same hour of the day."""
    hours = (first_hour + np.arange(len(loads))) % 24
    means = np.bincount(hours, loads, 24) / np.maximum(np.bincount(hours, minlength=24), 1)
    return loads - means[hours]


def best_cuts(values: np.ndarray) -> list[int]:
    """Where to cut ``values`` into stretches of even level: the first place after each cut.

    The cuts minimise the squared distances from the stretches' means plus the cost of
    the cuts. Among equal costs, fewer cuts win, then earlier ones. All possibilities are
    covered by working backwards: the best cuts from a place on depend only on where the
    stretch that starts there ends. That takes the square of the length in time.
    """
    size = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if size > 1 else 0.0
    if noise == 0:
        return []
    cut = CUT_COST * noise * np.log(size)
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    # From each place on: the cost, the number of cuts, and where the first stretch ends.
    cost, cuts, stop = np.zeros(size + 1), np.zeros(size + 1, int), np.full(size + 1, size)
    cost[size], cuts[size] = -cut, -1
    for start in range(size - 1, -1, -1):
        ends = np.arange(start + 1, size + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = apart + cut + cost[ends]
        # Rounding must not decide between equal costs.
        equal = np.flatnonzero(total <= total.min() + 1e-9 * cut)
        best = equal[np.lexsort((equal, cuts[ends[equal]]))[0]]
        cost[start], cuts[start], stop[start] = total[best], cuts[ends[best]] + 1, ends[best]
    found, place = [], stop[0]
    while place < size:
        found.append(int(place))
        place = stop[place]
    return found
