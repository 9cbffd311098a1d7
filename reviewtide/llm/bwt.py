"""Computes a capped longest common prefix (LCP) array from the BWT of one task's text.

Implements the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger, "Computing the
longest common prefix array based on the Burrows-Wheeler transform" (2013), vectorized per level.
The text is treated as cyclic, so no byte has to be reserved as a sentinel.
"""

import numpy as np

from reviewtide.llm.arrays import concat_ranges, find_run_bounds


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the offsets of all rotations of ``data``, sorted by at least the first ``depth`` bytes.

    A partial sort is enough for backward search of strings of up to ``depth`` bytes.
    """
    size = len(data)
    keys = np.ndarray(size, ">u8", np.resize(data, size + 7), strides=1).astype(
        np.uint64
    )
    suffix_array, sorted_depth = np.argsort(keys), 8
    while sorted_depth < depth:
        starts, ends = find_run_bounds(keys[suffix_array])
        ranks = np.empty(size, np.uint64)
        ranks[suffix_array] = np.repeat(
            np.arange(len(starts), dtype=np.uint64), ends - starts
        )
        rank_bits = len(starts).bit_length()
        keys = ranks
        for i in range(1, 64 // rank_bits):
            keys = keys << np.uint64(rank_bits) | np.roll(ranks, -i * sorted_depth)
        suffix_array = np.argsort(keys)
        sorted_depth = sorted_depth * (64 // rank_bits)
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted rotation and its predecessor, capped at ``max_lcp``.

    Level ``n`` holds intervals of rotations that share an ``n``-byte prefix. Each interval is
    extended backwards by every byte that precedes one of its rotations. If an extension ends at an
    unvisited boundary, the LCP at that boundary is ``n`` and the extension is queued for the next
    level. Boundaries that are never visited lie within repeats of at least ``max_lcp`` bytes.
    """
    size = len(bwt)
    lf_mapping = np.empty(size, np.int64)
    lf_mapping[np.argsort(bwt, kind="stable")] = np.arange(size)
    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[0] = 0
    starts, ends = np.array([0]), np.array([size])
    for level in range(max_lcp):
        rows = concat_ranges(starts, ends)
        symbols = bwt[rows]
        symbol_order = np.argsort(symbols, kind="stable")
        interval_ids = np.repeat(np.arange(len(starts), dtype=np.int32), ends - starts)
        run_starts, run_ends = find_run_bounds(
            symbols[symbol_order], interval_ids[symbol_order]
        )
        ends = lf_mapping[rows[symbol_order[run_ends - 1]]] + 1
        unvisited = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(unvisited):
            break
        starts = lf_mapping[rows[symbol_order[run_starts[unvisited]]]]
        ends = ends[unvisited]
        lcp[ends] = level
    return lcp[:size]


def min_label_per_window(
    data: np.ndarray, labels: np.ndarray, window_size: int
) -> np.ndarray:
    """For each position, return the minimum label among those that start an identical window."""
    suffix_array = build_suffix_array(data, window_size)
    group_starts = np.flatnonzero(
        compute_lcp_array(data[suffix_array - 1], window_size) < window_size
    )
    min_labels = np.empty_like(labels)
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return min_labels
