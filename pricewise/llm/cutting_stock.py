"""Cutting-stock plans: how many bins to fill with which mix of item sizes.

The linear program has one row per item size and one column per pattern, a mix
of sizes that fits into a bin.  Columns are generated: the current prices of the
sizes go into a knapsack, whose best pattern enters the basis until no pattern
is worth more than its bin.  Work depends on the number of sizes alone, not on
the number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The most valuable mix of items that fits, by dynamic programming over the capacity."""
    value, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        value[room] = value[room - 1]
        if fits:
            worth = prices[:fits] + value[room - sizes[:fits]]
            i = int(worth.argmax())
            if worth[i] > value[room] + 1e-12:
                value[room], last[room] = worth[i], i
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return pattern


def _coordinates(inverse: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """``inverse @ pattern`` without BLAS, whose threads cost more than they save on so small a product."""
    return (inverse * pattern).sum(axis=1)


def _exchange(inverse: np.ndarray, step: np.ndarray, out: int) -> None:
    """Update the inverse of the basis for a pattern with coordinates ``step`` that replaces column ``out``."""
    inverse[out] /= step[out]
    step = np.where(np.arange(len(step)) == out, 0, step)
    inverse -= np.outer(step, inverse[out])


def first_basis(sizes: np.ndarray, demand: np.ndarray,
                capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One pattern per size to start from, how often to use each, and the inverse of the patterns.

    Bins are filled largest first until one size runs out, then without it.
    """
    left, open_sizes = demand.astype(float), list(range(len(sizes)))
    patterns, uses, inverse = np.zeros((len(sizes), len(sizes))), np.zeros(len(sizes)), np.eye(len(sizes))
    while open_sizes:
        room, pattern = capacity, np.zeros(len(sizes))
        for i in reversed(open_sizes):
            pattern[i] = room // sizes[i]
            room -= int(pattern[i]) * int(sizes[i])
        used = np.flatnonzero(pattern)
        ended = int(used[(left[used] / pattern[used]).argmin()])
        uses[ended], patterns[:, ended] = left[ended] / pattern[ended], pattern
        left = np.maximum(left - uses[ended] * pattern, 0)
        open_sizes.remove(ended)
        _exchange(inverse, _coordinates(inverse, pattern), ended)
    return patterns, uses, inverse


def fractional_plan(sizes: np.ndarray, demand: np.ndarray, capacity: int,
                    tolerance: float = 2e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (as columns) and how often to use each, to within ``tolerance`` of the fewest bins.

    Stops after ten columns per size at the latest; the plan is then valid, if
    perhaps a little above that tolerance.
    """
    patterns, uses, inverse = first_basis(sizes, demand, capacity)
    fewest = float(sizes @ demand) / capacity
    for _ in range(10 * len(sizes)):
        if uses.sum() <= fewest * (1 + tolerance):
            break
        prices = inverse.sum(axis=0)
        entering = best_pattern(np.maximum(prices, 0), sizes, capacity)
        worth = prices @ entering
        fewest = max(fewest, uses.sum() / worth)  # prices divided by this worth give a lower bound on the bins
        step = _coordinates(inverse, entering)
        ratios = np.where(step > 1e-9, uses / np.where(step > 1e-9, step, 1), np.inf)
        out = int(ratios.argmin())
        used = ratios[out]
        uses = np.maximum(uses - used * step, 0)
        uses[out] = used
        patterns[:, out] = entering
        _exchange(inverse, step, out)
    return patterns, uses


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: items}) with whole numbers of bins that together hold exactly ``demand`` ({size: items}).

    Fractions are rounded down; the few items left over go into the fullest bin that has room, largest first.
    """
    demand = {size: n for size, n in sorted(demand.items()) if n > 0}
    if not demand:
        return []
    sizes, left = np.array(list(demand)), np.array(list(demand.values()), dtype=np.int64)
    patterns, uses = fractional_plan(sizes, left.astype(float), capacity)
    plan = []
    for pattern, times in zip(patterns.T.round().astype(np.int64), np.floor(uses + 1e-6).astype(np.int64)):
        used = pattern > 0
        times = min(int(times), int((left[used] // pattern[used]).min()))
        if times:
            left = left - times * pattern
            plan.append(({int(s): int(n) for s, n in zip(sizes[used], pattern[used])}, times))
    bins_with_room: list[list[dict[int, int]]] = [[] for _ in range(capacity + 1)]
    for size, items in zip(sizes[::-1].tolist(), left[::-1].tolist()):
        for _ in range(items):
            room = next((r for r in range(size, capacity) if bins_with_room[r]), capacity)
            chosen = bins_with_room[room].pop() if room < capacity else {}
            chosen[size] = chosen.get(size, 0) + 1
            bins_with_room[room - size].append(chosen)
    return plan + [(chosen, 1) for bins in bins_with_room for chosen in bins]
