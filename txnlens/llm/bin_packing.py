"""Bin packing on a histogram of lengths, so that its cost doesn't depend on the number of items.

A *pattern* is the ordered item lengths in one bin; a *plan* maps each pattern to its bin count.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np

Pattern = tuple[int, ...]


def plan_bins(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Pack ``counts[length]`` items of each length from 1 to ``capacity``."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts, capacity)
    return fixed_bins + best_fit_decreasing(remaining_counts, capacity)


def reduce_by_dominance(
    counts: np.ndarray, capacity: int
) -> tuple[Counter[Pattern], np.ndarray]:
    """Return bins that belong to some optimal packing, and the remaining item counts.

    Uses the reduction of Martello and Toth (1990). Bin A dominates bin B if B's items can be
    partitioned into groups that are each no longer than a corresponding item of A. A bin that
    dominates all other feasible bins for an item can be fixed without losing optimality. Removing
    items only eliminates alternatives, so all copies of that bin are fixed at once. The search
    repeats until no further reduction is found.
    """
    counts, fixed_bins = counts.copy(), Counter()
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                pattern := _find_dominant_bin(counts, length, capacity)
            ):
                num_bins = min(
                    int(counts[item]) // pattern.count(item) for item in pattern
                )
                np.subtract.at(counts, list(pattern), num_bins)
                fixed_bins[pattern] += num_bins
                changed = True
    return fixed_bins, counts


def _find_dominant_bin(
    counts: np.ndarray, length: int, capacity: int
) -> Pattern | None:
    """Find a bin of up to three items that dominates every bin with an item of this length."""
    free_space = capacity - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    if free_space and other_counts[free_space]:
        return (length, free_space)
    # The other items that fit, shortest first; at most three of each length can affect the result.
    items = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(items):
        return (length,)
    if len(items) >= 3 and items[:3].sum() <= free_space:
        return None

    longest = int(items[-1])
    # Pair each item with the longest preceding item that still fits in the bin.
    pair_idx = (
        np.minimum(
            items.searchsorted(free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_idx >= 0]
    smaller = items[pair_idx[pair_idx >= 0]]
    exceeds_longest = larger + smaller > longest
    if not exceeds_longest.any():
        return (length, longest)
    if pair_idx[-1] >= 0 and smaller[exceeds_longest].max() <= items[pair_idx[-1]]:
        return (length, longest, int(items[pair_idx[-1]]))
    return None


def best_fit_decreasing(counts: np.ndarray, capacity: int) -> Counter[Pattern]:
    """Assign each item, longest first, to the fullest bin with enough free space.

    A chosen bin remains the best fit for the next item of the same length while it has space, so
    identical bins fill identically and can be processed as a group in one step.
    """
    bin_groups = [(capacity, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, pattern, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            per_bin = min(free_space // length, remaining)
            num_used = min(num_bins, remaining // per_bin)
            insort(
                bin_groups,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    num_used,
                ),
            )
            if num_used < num_bins:
                insort(bin_groups, (free_space, pattern, num_bins - num_used))
            remaining -= num_used * per_bin
    plan = Counter()
    for _, pattern, num_bins in bin_groups:
        if pattern:
            plan[pattern] += num_bins
    return plan
