"""Anchor hashes (minimizers) for sliding byte windows.

A window's anchor is the minimum hash of its k-grams (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Identical windows always share an anchor, and adjacent windows usually do.
"""

from typing import NamedTuple

import numpy as np

from reviewtide.llm.arrays import SPREADER, mix_hashes, concat_ranges, find_run_bounds

# Longer anchors produce fewer chance matches; shorter ones cover more consecutive windows.
ANCHOR_LENGTH_RATIO = 0.56
# Number of windows hashed per batch, chosen so that the working arrays fit in the CPU cache.
WINDOWS_PER_BATCH = 16_000


class AnchorRuns(NamedTuple):
    """Run-length encoded anchors: windows starting in ``[starts[i], ends[i])`` have ``anchors[i]``."""

    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def valid_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Flag each position in the concatenated texts where a ``length``-byte window fits one text."""
    is_valid = np.ones(offsets[-1], bool)
    is_valid[
        concat_ranges(np.maximum(offsets[:-1], offsets[1:] - length + 1), offsets[1:])
    ] = False
    return is_valid


def hash_byte_windows(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every full sliding window of ``length`` bytes in ``data``."""
    span = min(length, 8)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    words = np.ndarray(len(data) - span + 1, "<u8", padded, strides=1)
    hashes = mix_hashes(words & np.uint64(256**span - 1))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * (SPREADER + np.uint64(2 * span)) + hashes[step:]
        span += step
    return hashes


def find_anchor_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> AnchorRuns:
    """Group the ``length``-byte windows within each text into runs that share an anchor."""
    is_valid = valid_window_mask(offsets, length)
    anchor_length = max(1, int(length * ANCHOR_LENGTH_RATIO))
    runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
    for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
        hashes = hash_byte_windows(
            data[batch_start : batch_start + WINDOWS_PER_BATCH + length - 1],
            anchor_length,
        )
        anchors = _sliding_minimum(hashes, length - anchor_length + 1)
        batch_mask = is_valid[batch_start : batch_start + len(anchors)]
        starts, ends = find_run_bounds(anchors, batch_mask)
        starts, ends = starts[batch_mask[starts]], ends[batch_mask[starts]]
        runs.append(
            (starts + batch_start, ends + batch_start, mix_hashes(anchors[starts]))
        )
    return AnchorRuns(*map(np.concatenate, zip(*runs)))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
