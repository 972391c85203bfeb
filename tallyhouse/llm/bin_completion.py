"""Bin completion search, which each packing task runs on its own subset of the items.

Uses branch and bound over whole bins (Korf, "A new algorithm for optimal bin packing", 2002). Each
step opens a bin with the largest remaining item and branches on its undominated completions. A
branch is pruned when its waste plus a lower bound on the remaining waste cannot beat the incumbent.
Incumbents come from best fit decreasing, run first on all items and then on the items remaining at
each dead end.

Items of equal size are interchangeable, so the state is a histogram: ``counts[size]``.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np

Bin = tuple[int, ...]

# Completions are ordered by waste plus a per-item penalty, given as a fraction of the capacity.
# Without the penalty, early bins would use up the small items that later bins need.
_ITEM_PENALTIES = (1 / 128, 1 / 40, 1 / 512)
# Bins with more items than this fall back to best fit, which packs such small items tightly.
_MAX_ITEMS = 200


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[Bin]:
    """Pack items in decreasing size order, placing each in the fullest bin it fits."""
    bins_by_residual: dict[int, list[Bin]] = {}
    residuals: list[int] = []
    for size in np.repeat(np.arange(len(counts)), counts)[::-1].tolist():
        idx = bisect_left(residuals, size)
        residual, items = capacity, ()
        if idx < len(residuals):
            residual = residuals[idx]
            items = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        if not bins_by_residual.setdefault(residual - size, []):
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append((*items, size))
    return [items for bins in bins_by_residual.values() for items in bins]


def waste_lower_bound(counts: np.ndarray, capacity: int) -> int:
    """Return the minimum waste in bins with an item over half capacity, if others were splittable."""
    gaps = np.arange((capacity + 1) // 2)
    surplus = np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps]))
    return max(int(surplus.max()), 0)


def bin_completion(counts: np.ndarray, capacity: int, max_steps: int) -> list[Bin]:
    """Return the best packing found within ``max_steps``, never worse than best fit decreasing.

    ``counts`` must have ``capacity + 1`` entries and no items of size zero. If a search exhausts
    its share of the step budget, it restarts with a different branching order.
    """
    best = best_fit_decreasing(counts, capacity)
    for penalty in _ITEM_PENALTIES:
        search = _BinCompletionSearch(
            counts,
            capacity,
            ceil(penalty * capacity),
            max_steps // len(_ITEM_PENALTIES),
        )
        best = search.improve(best)
        if search.steps > 0:
            break
    return best


class _BinCompletionSearch:
    def __init__(
        self, counts: np.ndarray, capacity: int, item_penalty: int, max_steps: int
    ) -> None:
        self.counts = counts.astype(np.int64)
        self.capacity = capacity
        self.item_price = item_penalty
        self.steps = max_steps
        self.total = int(self.counts @ np.arange(capacity + 1))

    def improve(self, best: list[Bin]) -> list[Bin]:
        min_bins = -(
            -(self.total + waste_lower_bound(self.counts, self.capacity))
            // self.capacity
        )
        bins: list[Bin] = []
        packed_size = 0
        branches = [self._bins_around_largest(self._spare(best))]
        descending = True
        while branches and len(best) > min_bins:
            candidate = next(branches[-1], None) if self.steps > 0 else None
            if candidate is None:
                if descending:
                    self.steps -= int(self.counts.sum())
                    best = min(
                        best,
                        bins + best_fit_decreasing(self.counts, self.capacity),
                        key=len,
                    )
                if self.steps <= 0:
                    break
                descending = False
                branches.pop()
                packed_size -= sum(bins.pop()) if bins else 0
                continue
            waste = (len(bins) + 1) * self.capacity - packed_size - sum(candidate)
            descending = waste + waste_lower_bound(
                self.counts, self.capacity
            ) <= self._spare(best)
            if descending:
                bins.append(candidate)
                packed_size += sum(candidate)
                branches.append(self._bins_around_largest(self._spare(best) - waste))
        return best

    def _spare(self, incumbent: list[Bin]) -> int:
        """Return the waste budget for a packing with one fewer bin than the incumbent."""
        return (len(incumbent) - 1) * self.capacity - self.total

    def _bins_around_largest(self, max_waste: int) -> Iterator[Bin]:
        """Yield the undominated bins that contain the largest item, in order of increasing cost.

        A yielded bin's items stay subtracted from ``counts`` until the generator resumes.
        """
        sizes = np.flatnonzero(self.counts)
        if not len(sizes):
            return
        largest = int(sizes[-1])
        self.counts[largest] -= 1
        residual = self.capacity - largest
        max_waste = min(max_waste, residual)
        penalty = self.item_price
        max_items = min(residual // int(sizes[0]), _MAX_ITEMS)
        for cost in range(max_waste + penalty * max_items + 1):
            min_items = max(-(-(cost - max_waste) // penalty), 0)
            for n_items in range(min_items, min(cost // penalty, max_items) + 1):
                waste = cost - n_items * penalty
                for completion in self._fillings(residual - waste, n_items, largest):
                    if not self._is_dominated(completion, waste):
                        yield largest, *completion
            if self.steps <= 0:
                break
        self.counts[largest] += 1

    def _fillings(self, total: int, n_items: int, max_size: int) -> Iterator[Bin]:
        """Yield combinations of ``n_items`` items up to ``max_size`` that sum to ``total``.

        Each lists its items largest first. The most frequent sizes are tried first, which leaves
        the most options for later bins.
        """
        if not n_items or not total:
            if not n_items and not total:
                yield ()
            return
        if n_items == 1 and not self.counts[total]:
            return
        self.steps -= 1
        sizes = np.arange(-(-total // n_items), min(max_size, total - n_items + 1) + 1)
        freqs = self.counts[sizes]
        if n_items == 2:
            freqs = freqs * self.counts[total - sizes]
        for size in sizes[
            np.argsort(-freqs, kind="stable")[: np.count_nonzero(freqs)]
        ].tolist():
            if self.steps <= 0:
                return
            self.counts[size] -= 1
            for rest in self._fillings(total - size, n_items - 1, size):
                yield size, *rest
            self.counts[size] += 1

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Check if an unused item could be added or replace one, two or all completion items."""
        size_ranges = [(1, waste), *[(size + 1, size + waste) for size in completion]]
        sums = {
            *map(sum, combinations(completion, 2)),
            *([sum(completion)] if len(completion) > 2 else []),
        }
        size_ranges += [(total, total + waste) for total in sums]
        return any(
            self.counts[low : high + 1].any()
            for low, high in size_ranges
            if low <= high
        )
