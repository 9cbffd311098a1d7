"""Parity sketches of shingle sets, and an in-task similarity join over a few hundred sets.

A set's sketch is a 2**64-bit vector in which each shingle flips the bit indexed by its hash.
Shared shingles cancel out, so under any XOR folding the Hamming distance between two sketches is
at most the size of the sets' symmetric difference. Two foldings are used:

* Block signatures: each block is folded into one word. If similar sets differ in at most ``d``
  shingles, at least one of any ``d + 1`` blocks matches, so an equi-join finds candidate pairs.
* Bitmaps with a few bits per shingle: their Hamming distance prunes most candidate pairs.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewtide.llm.arrays import (
    mix_hashes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    find_run_bounds,
    split_batches_by_size,
)
from reviewtide.llm.words import split_words, hash_windows

# Band ``j`` holds sets of up to ``FIRST_BAND * 2**j`` shingles that are too large for lower bands.
FIRST_BAND = 128
# Extra blocks let a set skip high-frequency blocks that it shares with many other sets.
BLOCKS_PER_DIFFERENCE = 1.75
BITMAP_BITS_PER_SHINGLE = 8
# Sketch text in batches small enough for the working arrays to stay in the CPU cache.
BYTES_PER_BATCH = 1024 * 1024


class ShingleSets(NamedTuple):
    """Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``, sorted in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray


class Sketches(NamedTuple):
    """Sketch ``i``, of set ``sets[i]``, has the blocks ``signatures[offsets[i]:offsets[i + 1]]``.

    At most ``allowance[i]`` of them are missing from the sketch of a similar set in the same band.
    """

    sets: np.ndarray
    allowance: np.ndarray
    signatures: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity over ``width``-word shingles; texts match at or above ``threshold``."""

    width: int = 5
    threshold: Fraction = Fraction(3, 4)

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        object.__setattr__(
            self, "threshold", Fraction(self.threshold).limit_denominator(10**6)
        )

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Return each text's distinct shingles as 64-bit hashes; a short text is one shingle."""
        words = split_words(pc.ascii_lower(texts))
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(self.width - n_words, 0), 0)
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
        windows = mix_hashes(hash_windows(padded, self.width))
        sizes = np.maximum(n_words + padding - self.width + 1, 0)
        starts = words.offsets + sizes_to_offsets(padding)
        hashes = np.concatenate(
            [np.sort(windows[start : start + n]) for start, n in zip(starts, sizes)]
        )
        distinct_indices, _ = find_run_bounds(
            hashes, offsets_to_parent_indices(sizes_to_offsets(sizes))
        )
        return ShingleSets(
            hashes[distinct_indices],
            distinct_indices.searchsorted(sizes_to_offsets(sizes)),
        )

    def allowed_difference(self, size_sum: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum symmetric difference of two similar sets of total size ``size_sum``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return size_sum * (denominator - numerator) // (denominator + numerator)

    def sketch_texts(self, docs: pa.Table) -> tuple[np.ndarray, Sketches]:
        """Return the size of each document's shingle set and the sketches of all sets."""
        empty = np.empty(0, np.int64)
        parts = [(empty, empty, empty, empty.view(np.uint64), empty)]
        row_offset = 0
        for batch in split_batches_by_size(docs.to_batches(), size=BYTES_PER_BATCH):
            sets = self.shingle_sets(batch["text"])
            set_indices, allowance, signatures, offsets = self.sketches(sets)
            sizes = np.diff(sets.offsets)
            counts = np.diff(offsets)
            parts.append(
                (sizes, set_indices + row_offset, allowance, signatures, counts)
            )
            row_offset += len(batch)
        sizes, set_indices, allowance, signatures, counts = map(
            np.concatenate, zip(*parts)
        )
        return sizes, Sketches(
            set_indices, allowance, signatures, sizes_to_offsets(counts)
        )

    def sketches(self, sets: ShingleSets) -> Sketches:
        """Sketch each set for every band it may match in; pairs join in the larger set's band."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sizes = np.diff(sets.offsets)
        max_match_size = sizes * denominator // numerator
        parts = []
        lower_bound = 0
        upper_bound = FIRST_BAND
        while not parts or lower_bound < max_match_size.max():
            in_band = (sizes <= upper_bound) & (max_match_size > lower_bound)
            allowance = self.allowed_difference(
                sizes + np.minimum(max_match_size, upper_bound)
            )[in_band]
            band_sets = ShingleSets(
                sets.hashes[np.repeat(in_band, sizes)], sizes_to_offsets(sizes[in_band])
            )
            blocks = self._blocks(band_sets, allowance, upper_bound)
            parts.append((np.flatnonzero(in_band), allowance, *blocks))
            lower_bound = upper_bound
            upper_bound = 2 * upper_bound
        set_indices, allowance, signatures, counts = map(np.concatenate, zip(*parts))
        return Sketches(set_indices, allowance, signatures, sizes_to_offsets(counts))

    def _blocks(
        self, sets: ShingleSets, allowance: np.ndarray, upper_bound: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures of the non-empty blocks in one band and their count per set."""
        min_blocks = max(
            64, self.allowed_difference(2 * upper_bound) * BLOCKS_PER_DIFFERENCE
        )
        block_ids = sets.hashes >> np.uint64(64 - math.ceil(math.log2(min_blocks)))
        starts, _ = find_run_bounds(block_ids, offsets_to_parent_indices(sets.offsets))
        folded = np.bitwise_xor.reduceat(sets.hashes, starts)
        offsets = starts.searchsorted(sets.offsets)
        # Two sets with this few blocks might match only on an empty block, so emit one for them.
        is_sparse = np.diff(offsets) <= allowance
        folded = np.insert(folded, offsets[1:][is_sparse], 0)
        return mix_hashes(folded + np.uint64(upper_bound)), np.diff(offsets) + is_sparse

    def connect(self, sets: ShingleSets, labels: np.ndarray) -> np.ndarray:
        """Merge the components in ``labels`` that contain similar sets, keeping the smallest label."""
        sizes = np.diff(sets.offsets)
        labels = labels.copy()
        bitmaps = _fold_to_bitmaps(sets)
        shingles = np.split(sets.hashes, sets.offsets[1:-1])
        for i in np.flatnonzero(sizes):
            candidates = np.flatnonzero(labels[:i] != labels[i])
            max_diffs = self.allowed_difference(sizes[candidates] + sizes[i])
            distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
                axis=1, dtype=np.int64
            )
            may_match = distance <= max_diffs
            for j, max_diff in zip(candidates[may_match], max_diffs[may_match]):
                low, high = sorted((labels[i], labels[j]))
                if (
                    low != high
                    and len(np.setxor1d(shingles[i], shingles[j], True)) <= max_diff
                ):
                    labels[labels == high] = low
        return labels


def _fold_to_bitmaps(sets: ShingleSets) -> np.ndarray:
    """XOR-fold each set into a bitmap, returning one row of 64-bit words per set."""
    n_words = np.diff(sets.offsets).max() * BITMAP_BITS_PER_SHINGLE // 64 + 1
    bitmaps = np.zeros((len(sets.offsets) - 1) * n_words, np.uint64)
    word_indices = (
        offsets_to_parent_indices(sets.offsets) * n_words
        + (sets.hashes >> np.uint64(6)).view(np.int64) % n_words
    )
    np.bitwise_xor.at(
        bitmaps, word_indices, np.uint64(1) << (sets.hashes & np.uint64(63))
    )
    return bitmaps.reshape(-1, n_words)
