"""Choose how many documents of each length to select for a word budget."""

import numpy as np

# Word budget reserved for the exact search, as a multiple of the maximum document length so that any length can fit.
_RESERVE = 2


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of each positive length to select, up to its count, so the sum is closest to the budget.

    Ties go to the smaller sum. Uses bounded-knapsack dynamic programming: counts are split into bundles of
    1, 2, 4..., which are tried in random order. The first bundle to reach each sum is recorded for backtracking.
    """
    max_sum = min(2 * budget, budget + int(lengths.max(initial=0)))
    bundles = []
    for length_idx, max_count in enumerate(
        np.minimum(counts, max_sum // lengths).tolist()
    ):
        for power in range(max_count.bit_length()):
            bundles.append((length_idx, min(1 << power, max_count - (1 << power) + 1)))

    reachable = np.arange(max_sum + 1) == 0
    last_bundle = np.zeros(max_sum + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        length_idx, count = bundles[bundle_idx]
        weight = lengths[length_idx] * count
        new_sums = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_sums], last_bundle[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros_like(counts)
    total = sums[np.argmin(np.abs(sums - budget))]
    while total:
        length_idx, count = bundles[last_bundle[total]]
        selected_counts[length_idx] += count
        total -= lengths[length_idx] * count
    return selected_counts


def fit_to_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each length to select. ``lengths`` must be positive and ascending.

    Most of the budget is filled by sampling the same fraction of each length, with systematic rounding so rare
    lengths can be selected. ``nearest_subset_sum`` fills the remainder, which is a few documents at any scale.
    """
    fraction = max(0, budget - _RESERVE * int(lengths[-1])) / int(lengths @ counts)
    base_counts = np.diff(
        np.floor(np.cumsum(counts) * fraction + rng.random()).astype(np.int64),
        prepend=0,
    )
    return base_counts + nearest_subset_sum(
        lengths, counts - base_counts, budget - int(lengths @ base_counts), rng
    )
