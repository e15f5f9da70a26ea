"""Bin packing over a histogram of item sizes. Runtime depends on the bin capacity, not on the number of items.

Martello and Toth's reduction ("Lower bounds and reduction procedures for the bin packing problem", 1990) first
fixes bins of up to three items that provably belong to an optimal packing. Best-fit decreasing packs the remaining
items. Items of the same size are interchangeable, so both steps process identical bins in bulk.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of identical bins: the number of bins, and the (size, count) pairs that each one contains."""

    bins: int
    items: tuple[tuple[int, int], ...]


def pack_sizes(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack items into bins. `histogram` maps each item size, from 1 to `capacity`, to its count."""
    fixed, remaining = fix_dominant_bins(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return the bins guaranteed to be in some optimal packing, and the histogram of the remaining items.

    A dominant set stays dominant as items are removed, so it is fixed as many times as the item counts allow.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    fixed: list[BinPattern] = []
    prev_fixed_count = -1
    while len(fixed) > prev_fixed_count:
        prev_fixed_count = len(fixed)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while (
                remaining[size]
                and (dominant_items := _find_dominant_items(size, remaining))
                is not None
            ):
                items = Counter([size, *dominant_items])
                num_bins = min(
                    int(remaining[item_size]) // count
                    for item_size, count in items.items()
                )
                for item_size, count in items.items():
                    remaining[item_size] -= num_bins * count
                fixed.append(BinPattern(num_bins, tuple(items.items())))
    return fixed, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_items(size: int, remaining: np.ndarray) -> list[int] | None:
    """Find up to two items that dominate all other ways to fill a bin holding an item of `size`, or return None."""
    residual = len(remaining) - 1 - size
    available = remaining[: residual + 1].copy()
    if size <= residual:
        available[size] -= 1
    # The dominance checks need at most three items of each size.
    candidates = np.repeat(np.arange(residual + 1), np.minimum(available, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    rest = candidates[:-1]

    def can_fit(items: np.ndarray, count: int) -> bool:
        return len(items) >= count and items[:count].sum() <= residual

    if largest == residual or not can_fit(candidates, 2):
        return [largest]
    if can_fit(candidates, 3):
        return None
    pair_idx = (
        np.minimum(
            np.searchsorted(candidates, residual - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    if largest >= (candidates + candidates[pair_idx])[pair_idx >= 0].max():
        return [largest]
    if pair_idx[-1] < 0:
        return None
    second = int(rest[pair_idx[-1]])
    return None if can_fit(candidates[candidates > second], 2) else [largest, second]


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin that can hold it.

    The chosen bin remains the best fit for items of the same size until no more of them fit.
    """
    by_residual = [(capacity, BinPattern(sum(histogram.values()), ()))]
    for size, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            residual, pattern = by_residual.pop(bisect_left(by_residual, (size,)))
            per_bin = min(residual // size, remaining)
            num_bins = min(pattern.bins, remaining // per_bin)
            remaining -= num_bins * per_bin
            insort(
                by_residual,
                (
                    residual - per_bin * size,
                    BinPattern(num_bins, (*pattern.items, (size, per_bin))),
                ),
            )
            if num_bins < pattern.bins:
                insort(
                    by_residual,
                    (residual, BinPattern(pattern.bins - num_bins, pattern.items)),
                )
    return [pattern for _, pattern in by_residual if pattern.items]
