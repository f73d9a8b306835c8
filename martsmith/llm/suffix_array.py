"""Suffix array construction and repeated substring detection over integer symbols."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) length with its predecessor.

    The last symbol must be a unique sentinel. Prefix doubling ranks suffixes by their first 1, 2, 4... symbols,
    sorting only the remaining ties in each round. The saved ranks then give the LCP lengths bit by bit.
    """
    size = len(symbols)
    order = np.arange(size, dtype=np.int32)
    rank = np.zeros(size, np.int32)
    tied, keys = order.copy(), symbols
    rounds = []
    while len(tied):
        by_key = np.argsort(keys)
        keys, order[tied] = keys[by_key], order[tied][by_key]
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        width = 1 << len(rounds)
        rounds.append((width, rank.copy(), tied[~is_group_start]))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        keys = rank[order[tied]].astype(np.int64) * size + rank[order[tied] + width]

    lcp = np.zeros(size, np.int32)
    for width, rank, tie_indices in reversed(rounds):
        prefix_len = lcp[tie_indices]
        lcp[tie_indices] += width * (
            rank[order[tie_indices] + prefix_len]
            == rank[order[tie_indices - 1] + prefix_len]
        )
    return order, lcp


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    This is the depth of the innermost LCP interval that contains the position's suffix.
    """
    order, lcp = suffix_array(symbols)
    lengths = np.empty_like(lcp)
    lengths[order] = np.maximum(lcp, np.append(lcp[1:], 0))
    return lengths


def repeated_spans(
    lengths: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the union of all maximal repeats of at least ``min_length`` symbols."""
    is_suffix_of_longer = np.concatenate([[0], lengths[:-1]]) > lengths
    starts = np.flatnonzero((lengths >= min_length) & ~is_suffix_of_longer)
    ends = starts + lengths[starts]
    # No maximal repeat is nested in another, so the ends are sorted in the same order as the starts.
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
