"""Cutting-stock linear program by column generation.

Given how many items of each length there are, find patterns (how many items
of each length share one bin) and how often to use each, so that few bins are
needed.  The program starts with patterns of one length each.  Its dual prices
say what an item of each length is worth; a knapsack over the prices finds the
pattern worth most, and if that beats the cost of a bin, it enters the basis.

The size of the program depends on the number of different lengths only, never
on the number of items.
"""

from __future__ import annotations

import numpy as np


def best_pattern(worth: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits (unbounded knapsack): its value and the count of each size.

    ``sizes`` are distinct, ascending and at least 1.
    """
    best = np.zeros(capacity + 1)
    chosen = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fit = int(np.searchsorted(sizes, room, side="right"))
        values = worth[:fit] + best[room - sizes[:fit]]
        i = int(values.argmax())
        if values[i] > best[room - 1]:
            best[room], chosen[room] = values[i], i
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room >= sizes[0]:
        if chosen[room] < 0:
            room -= 1
        else:
            counts[chosen[room]] += 1
            room -= int(sizes[chosen[room]])
    return float(best[capacity]), counts


def bin_patterns(demand: dict[int, int], capacity: int, slack: float = 0.001, rounds: int = 4000) -> list[tuple[int, dict[int, int]]]:
    """Patterns and how often to use each, rounded down: ``[(times, {size: items per bin})]``.

    Stops within ``slack`` of the least possible number of bins.  Rounding down
    leaves less than one bin's items for each pattern over, and no more items
    of a size are placed than ``demand`` has.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), dtype=int)
    if not len(sizes):
        return []
    wanted = np.array([demand[int(s)] for s in sizes], dtype=float)
    basis = np.diag((capacity // sizes).astype(float))  # one column per pattern
    inverse = np.diag(1 / np.diag(basis))
    times = inverse @ wanted
    least = float(wanted @ sizes) / capacity
    for _ in range(rounds):
        if times.sum() <= least * (1 + slack):
            break
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + slack:
            break
        change = inverse @ pattern
        up = change > 1e-9
        ratios = np.where(up, times / np.where(up, change, 1), np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        times = np.maximum(times - step * change, 0)
        times[leaves] = step
        basis[:, leaves] = pattern
        row = inverse[leaves] / change[leaves]
        inverse -= np.outer(change, row)
        inverse[leaves] = row
    whole = np.floor(times + 1e-6).astype(int)
    while ((basis @ whole) > wanted).any():  # a rounding error took one item too many
        whole[int((basis[int(((basis @ whole) - wanted).argmax())] * (whole > 0)).argmax())] -= 1
    return [(int(n), {int(s): int(k) for s, k in zip(sizes, basis[:, j]) if k}) for j, n in enumerate(whole) if n]
