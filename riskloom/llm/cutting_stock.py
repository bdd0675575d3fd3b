"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

Vectors are indexed by size, from 0 to the bin capacity: `demand[s]` items have size s, and a pattern
packs `pattern[s]` of them into one bin. Runtime depends on the capacity, not on the number of items.
"""

from typing import NamedTuple

import numpy as np

# The linear program is solved to within this relative gap of its proven lower bound.
OPTIMALITY_GAP = 1e-4
# Every basis is a feasible packing, so stopping a stalled search only costs some extra padding.
MAX_PIVOTS_PER_SIZE = 100
_TOLERANCE = 1e-9


class CuttingPattern(NamedTuple):
    pattern: np.ndarray
    times: int


def solve_knapsacks(prices: np.ndarray) -> np.ndarray:
    """Solve unbounded knapsacks by dynamic programming. Row r is the highest-value pattern for capacity r."""
    best_values = np.zeros(len(prices))
    patterns = np.zeros((len(prices), len(prices)))
    # A size with a non-positive price represents unused capacity.
    item_values = np.maximum(prices, 0)
    for capacity in range(1, len(prices)):
        candidate_values = (
            item_values[1 : capacity + 1] + best_values[capacity - 1 :: -1]
        )
        size = candidate_values.argmax() + 1
        best_values[capacity], patterns[capacity] = (
            candidate_values[size - 1],
            patterns[capacity - size],
        )
        patterns[capacity, size] += item_values[size] > 0
    return patterns


def _fill_bin_greedily(available: np.ndarray) -> np.ndarray:
    """Fill one bin with the largest available items that fit."""
    pattern = np.zeros(len(available), np.int64)
    free_capacity = len(available) - 1
    while len(
        feasible_sizes := np.flatnonzero(
            available[: free_capacity + 1] > pattern[: free_capacity + 1]
        )
    ):
        size = feasible_sizes[-1]
        pattern[size] = min(available[size], free_capacity // size)
        free_capacity -= size * pattern[size]
    return pattern


class _Basis:
    """A simplex basis: one pattern per demanded size, the bin counts (`amounts`) that meet demand, and the dual `prices`.

    It starts with one bin per item, and updates its inverse on each pivot as in the revised simplex method.
    """

    def __init__(self, demand: np.ndarray):
        self.sizes = np.flatnonzero(demand)
        self.patterns, self._inverse = np.eye(len(demand))[self.sizes], np.eye(
            len(self.sizes)
        )
        self.amounts = demand[self.sizes].astype(float)
        self.prices = (demand > 0).astype(float)

    def worth(self, patterns: np.ndarray) -> np.ndarray:
        return np.einsum("...s,s", patterns, self.prices)

    def enter(self, pattern: np.ndarray) -> int:
        """Pivot `pattern` into the basis using the minimum ratio test, and return the index of the leaving pattern."""
        nonzero = np.flatnonzero(pattern[self.sizes])
        direction = (self._inverse[:, nonzero] * pattern[self.sizes[nonzero]]).sum(
            axis=1
        )
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin(self.amounts[candidates] / direction[candidates])
        ]

        step = self.amounts[leaving] / direction[leaving]
        pivot_row = self._inverse[leaving] / direction[leaving]
        affected_rows = np.flatnonzero(np.abs(direction) > _TOLERANCE)
        self._inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
        self.amounts = np.maximum(self.amounts - step * direction, 0)
        self.prices[self.sizes] -= (self.worth(pattern) - 1) * pivot_row
        self.patterns[leaving], self.amounts[leaving], self._inverse[leaving] = (
            pattern,
            step,
            pivot_row,
        )
        return leaving


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation: return patterns and fractional bin counts that meet a non-empty demand with the fewest bins.

    The initial basis uses greedy patterns. The knapsack pricing step then uses the dual prices to find
    the highest-value pattern containing each size. Patterns whose value exceeds one bin enter the basis.
    """
    basis = _Basis(demand)
    capacity = len(demand) - 1
    is_unpacked = demand > 0
    sizes = basis.sizes
    while is_unpacked.any():
        is_unpacked[sizes[basis.enter(_fill_bin_greedily(is_unpacked * capacity))]] = (
            False
        )

    lower_bound = (sizes * demand[sizes]).sum() / capacity
    candidates = basis.patterns[:0]
    for _ in range(MAX_PIVOTS_PER_SIZE * len(sizes)):
        values = basis.worth(candidates)
        if values.max(initial=0) <= 1 + OPTIMALITY_GAP:
            candidates = solve_knapsacks(basis.prices)[capacity - sizes]
            candidates[np.arange(len(sizes)), sizes] += 1
            values = basis.worth(candidates)
            lower_bound = max(lower_bound, basis.amounts.sum() / values.max())
        if basis.amounts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            break
        basis.enter(candidates[values.argmax()])
    return basis.patterns.astype(np.int64), basis.amounts


def plan_cuts(demand: np.ndarray) -> list[CuttingPattern]:
    """Build an integer plan that meets demand exactly: round the LP relaxation down, then pack the rest largest first."""
    remaining, plan = demand.astype(np.int64), []

    def apply_pattern(pattern: np.ndarray, max_bins: int) -> None:
        used_sizes = np.flatnonzero(pattern)
        if n_bins := int(
            min(max_bins, *(remaining[used_sizes] // pattern[used_sizes]))
        ):
            plan.append(CuttingPattern(pattern, n_bins))
            remaining[used_sizes] -= n_bins * pattern[used_sizes]

    if remaining.any():
        for pattern, amount in zip(*solve_relaxation(demand)):
            apply_pattern(pattern, int(amount + _TOLERANCE))
    while remaining.any():
        apply_pattern(_fill_bin_greedily(remaining), remaining.max())
    return plan
