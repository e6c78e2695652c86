"""Compute a longest common prefix (LCP) array, capped at a threshold, from the Burrows-Wheeler transform (BWT).

See Beller et al., "Computing the longest common prefix array based on the Burrows-Wheeler transform"
(2013). Suffixes that share a prefix form an interval of the suffix array. Extending all intervals backwards
by one byte, breadth first, visits the boundaries between adjacent suffixes in order of increasing LCP.
Boundaries that are still unvisited when the threshold is reached lie inside a repeat.

Suffixes wrap around from the end of the data to its start, so no sentinel byte has to be reserved.
"""

import numpy as np

from viewtally.llm.arrays import sliding_uint64_view, run_start_mask


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions sorted by at least their first `depth` bytes, using prefix doubling."""
    keys = sliding_uint64_view(np.resize(data, len(data) + 7), ">").astype(np.uint64)
    order, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        ranks = np.empty(len(data), np.uint64)
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint64)
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return order


class BackwardSearch:
    """A wavelet matrix over the BWT that extends many intervals by all their preceding bytes at once."""

    def __init__(self, bwt: np.ndarray):
        is_present = np.bincount(bwt, minlength=256) > 0
        symbols = (np.cumsum(is_present) - 1).astype(np.uint8)[bwt]
        self._zeros_before = []
        for bit in range(int(is_present.sum() - 1).bit_length()):
            is_zero = symbols & (1 << bit) == 0
            zeros_before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._zeros_before.append(zeros_before)
            symbols = np.concatenate(
                [symbols.compress(is_zero), symbols.compress(~is_zero)]
            )

    def extend(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the non-empty suffix array intervals of all one-byte left extensions of the given intervals.

        The levels stably sort the BWT by byte, least significant bit first, which is the order of the extended suffixes.
        """
        for zeros_before in self._zeros_before:
            low = zeros_before.take(starts)
            high = zeros_before.take(ends)
            num_zeros = zeros_before[-1]
            starts = np.concatenate([low, starts - low + num_zeros])
            ends = np.concatenate([high, ends - high + num_zeros])
            non_empty = np.flatnonzero(starts < ends)
            starts = starts.take(non_empty)
            ends = ends.take(non_empty)
        return starts, ends


def lcp_array(data: np.ndarray, order: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each suffix in `order` with its predecessor, capped at `threshold`. The first is 0."""
    search = BackwardSearch(data[order - 1])
    lcp = np.full(len(data) + 1, threshold, np.int32)
    lcp[[0, -1]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([len(data)], np.int32)
    for length in range(threshold):
        starts, ends = search.extend(starts, ends)
        unvisited = np.flatnonzero(lcp.take(ends) == threshold)
        starts = starts.take(unvisited)
        ends = ends.take(unvisited)
        lcp[ends] = length
    return lcp[:-1]


def min_over_equal_windows(
    data: np.ndarray, values: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum of `values` over all positions starting with the same `window_size` bytes."""
    order = suffix_array(data, window_size)
    is_group_start = lcp_array(data, order, window_size) < window_size
    minima = np.empty_like(values)
    minima[order] = np.minimum.reduceat(values[order], np.flatnonzero(is_group_start))[
        np.cumsum(is_group_start) - 1
    ]
    return minima
