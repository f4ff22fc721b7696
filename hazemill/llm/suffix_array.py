"""Suffix arrays over word ids. Id 0 is an end-of-text sentinel that matches nothing, including itself."""

from collections.abc import Iterator

import numpy as np


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of non-zero tokens, sorted by their suffixes up to the next 0. `tokens` must end in 0.

    Uses prefix doubling; each pass sorts only the suffixes that are still tied.
    """
    suffix_array = np.flatnonzero(tokens)
    ends = np.flatnonzero(tokens == 0)
    lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(tokens))
    ranks = np.zeros(len(tokens), np.int64)
    tied = np.arange(len(suffix_array))
    keys = tokens[suffix_array].astype(np.int64) << 32 | tokens[suffix_array + 1]
    prefix_length = 2
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = positions = suffix_array[tied[sort_order]]
        is_group_start = np.diff(keys[sort_order], prepend=-1) != 0
        ranks[positions] = np.maximum.accumulate(np.where(is_group_start, tied + 1, 0))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True)) & (
            lengths[positions] >= prefix_length
        )
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] << 32 | ranks[positions + prefix_length]
        prefix_length = 2 * prefix_length
    return suffix_array


def _find_lower_bounds(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Binary search each range for the first suffix whose token is greater than or equal to its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) >> 1
        below_target = tokens[suffix_array[middle]] < targets[active]
        low[active[below_target]] = middle[below_target] + 1
        high[active[~below_target]] = middle[~below_target]
        active = active[low[active] < high[active]]
    return low


def iter_matching_ranges(
    tokens: np.ndarray, suffix_array: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for all suffixes of `queries` at once, extending the matches by one word per step until none remain.

    Each step yields the match length, the query suffixes that still match, and their ranges in `suffix_array`.
    """
    suffixes, length = np.flatnonzero(queries), 0
    low = np.zeros(len(suffixes), np.int64)
    high = np.full(len(suffixes), len(suffix_array))
    while len(suffixes):
        targets = queries[suffixes + length]
        low = _find_lower_bounds(tokens[length:], suffix_array, targets, low, high)
        high = _find_lower_bounds(tokens[length:], suffix_array, targets + 1, low, high)
        has_match = (low < high) & (targets != 0)
        suffixes = suffixes[has_match]
        low = low[has_match]
        high = high[has_match]
        length = length + 1
        yield length, suffixes, low, high
