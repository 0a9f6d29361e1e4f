"""Bin packing by linear grouping, planned on a histogram of lengths.

The scheme is that of Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in
linear time" (1981), with the column generation of Gilmore and Gomory (1961) for its linear
program. Identical bins are stored as a count rather than enumerated, so the running time depends on
the bin capacity and not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# The linear program stops when it is provably this close to its optimum.
_OPTIMALITY_GAP = 2e-4
_EPSILON = 1e-9


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, each holding items of the given ``lengths``."""

    count: int
    lengths: tuple[int, ...]


def plan_bins(
    histogram: Mapping[int, int], capacity: int, n_groups: int, small_item_ratio: float
) -> list[BinGroup]:
    """Plan bins for ``histogram[length]`` items of each length from 1 to ``capacity``.

    Items above ``small_item_ratio`` of the capacity are large, and are rounded up within ``n_groups``
    groups. Items that fill a whole bin skip the linear program.
    """
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_item_ratio * capacity < length < capacity
    }
    items_by_size = round_up_in_groups(large_items, n_groups)
    sizes = sorted(items_by_size)
    demand = [sum(count for _, count in items_by_size[size]) for size in sizes]
    bins = [
        bin_group
        for count, slots in optimise_configurations(sizes, demand, capacity)
        for bin_group in _fill_slots(count, slots, items_by_size)
    ]
    remaining_items = Counter(
        {
            length: count
            for length, count in histogram.items()
            if length not in large_items
        }
    )
    for queue in items_by_size.values():
        for length, count in queue:
            remaining_items[length] += count
    return _pack_best_fit(bins, remaining_items, capacity)


def round_up_in_groups(
    histogram: Mapping[int, int], n_groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split the items, longest first, into groups of equal cardinality, each keyed by its maximum length.

    Returns a queue of ``(length, count)`` pairs for each rounded size.
    """
    cardinality = -(-sum(histogram.values()) // n_groups)
    items_by_size: dict[int, deque[tuple[int, int]]] = defaultdict(deque)
    size = free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                size, free_slots = length, cardinality
            n_assigned = min(count, free_slots)
            items_by_size[size].append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return dict(items_by_size)


def optimise_configurations(
    sizes: list[int], demand: list[int], capacity: int
) -> list[BinGroup]:
    """Solve the LP relaxation for ``demand`` items of the ascending ``sizes``, and round the bin counts down.

    The simplex method selects configurations, and a knapsack over its dual prices generates better ones.
    """
    if not sizes:
        return []
    widths = np.array(sizes)
    demand_vector = np.array(demand, float)
    basis = np.diag((capacity // widths).astype(float))
    basis_inverse = np.diag(1 / (capacity // widths))
    solution = demand_vector / (capacity // widths)
    lower_bound = (demand_vector * widths).sum() / capacity
    # The products use einsum: at this size, a multi-threaded BLAS on a busy machine is many times slower.
    for _ in range(20 * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = _find_best_configurations(widths, dual_prices, capacity)
        if (
            solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP)
            or np.einsum("ij,j", candidates, dual_prices).max() <= 1 + _OPTIMALITY_GAP
        ):
            break
        for _ in range(len(sizes)):
            gains = np.einsum("ij,j", candidates, dual_prices) - 1
            entering = gains.argmax()
            if gains[entering] <= _OPTIMALITY_GAP:
                break
            nonzero = np.flatnonzero(candidates[entering])
            direction = np.einsum(
                "ij,j", basis_inverse[:, nonzero], candidates[entering, nonzero]
            )
            ratios = np.divide(
                solution + _EPSILON,
                direction,
                out=np.full(len(solution), np.inf),
                where=direction > 1e-6,
            )
            leaving = ratios.argmin()
            step = solution[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            solution = np.maximum(solution - step * direction, 0)
            basis_inverse -= np.outer(direction, pivot_row)
            dual_prices -= gains[entering] * pivot_row
            solution[leaving], basis_inverse[leaving], basis[:, leaving] = (
                step,
                pivot_row,
                candidates[entering],
            )
    counts = np.floor(solution + 1e-6).astype(np.int64)
    return [
        BinGroup(
            int(count),
            tuple(np.repeat(widths, configuration.astype(int))[::-1].tolist()),
        )
        for count, configuration in zip(counts, basis.T)
        if count > 0
    ]


def _find_best_configurations(
    widths: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find, for each size, the item counts of the highest-value bin containing it."""
    # best_values[capacity + c] is the maximum value that fits in capacity c; negative c is infeasible.
    best_values = np.concatenate([np.full(capacity, -np.inf), np.zeros(capacity + 1)])
    best_item = np.full(capacity + 1, -1)
    for start in range(widths[0], capacity + 1, widths[0]):
        capacities = np.arange(start, min(start + widths[0], capacity + 1))
        values = best_values[capacity + capacities[:, None] - widths] + dual_prices
        max_values = values.max(axis=1)
        best_values[capacity + capacities] = np.maximum(max_values, 0)
        best_item[capacities] = np.where(max_values > 0, values.argmax(axis=1), -1)
    configurations = np.eye(len(widths))
    capacities = capacity - widths
    while len(active := np.flatnonzero(best_item[capacities] >= 0)):
        next_items = best_item[capacities[active]]
        configurations[active, next_items] += 1
        capacities[active] -= widths[next_items]
    return configurations


def _fill_slots(
    count: int,
    slots: tuple[int, ...],
    items_by_size: Mapping[int, deque[tuple[int, int]]],
) -> list[BinGroup]:
    """Fill the rounded ``slots`` of ``count`` bins with actual items, removing them from ``items_by_size``."""
    bins = [BinGroup(count, ())]
    for size in slots:
        queue, next_bins = items_by_size[size], []
        for n_unfilled, lengths in bins:
            while n_unfilled and queue:
                length, n_available = queue.popleft()
                n_assigned = min(n_unfilled, n_available)
                next_bins.append(BinGroup(n_assigned, (*lengths, length)))
                n_unfilled -= n_assigned
                if n_available > n_assigned:
                    queue.appendleft((length, n_available - n_assigned))
            if n_unfilled:
                next_bins.append(BinGroup(n_unfilled, lengths))
        bins = next_bins
    return [bin_group for bin_group in bins if bin_group.lengths]


def _pack_best_fit(
    bins: list[BinGroup], items: Mapping[int, int], capacity: int
) -> list[BinGroup]:
    """Pack ``items`` using best-fit decreasing, opening new bins when no existing one has enough space."""
    by_free_space = sorted(
        (capacity - sum(bin_group.lengths), bin_group) for bin_group in bins
    )
    for length, count in sorted(items.items(), reverse=True):
        while count:
            index = bisect_left(by_free_space, (length,))
            is_new = index == len(by_free_space)
            free_space, bin_group = (
                (capacity, BinGroup(count, ())) if is_new else by_free_space.pop(index)
            )
            per_bin = min(free_space // length, count)
            bins_used = min(bin_group.count, count // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinGroup(bins_used, bin_group.lengths + (length,) * per_bin),
                ),
            )
            if bins_used < bin_group.count and not is_new:
                insort(
                    by_free_space,
                    (
                        free_space,
                        BinGroup(bin_group.count - bins_used, bin_group.lengths),
                    ),
                )
            count -= bins_used * per_bin
    return [bin_group for _, bin_group in by_free_space]
