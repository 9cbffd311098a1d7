"""Pack several features' bins into one code, so one addition per row updates their histograms."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from reviewtide.models.trees import MAX_BINS

# Sized so that a histogram over all codes fits in the CPU cache.
NUM_CODES = 2 * MAX_BINS**2


class BinSlot(NamedTuple):
    """A feature's bit field: its bin is ``code // unit % bins``; both sizes are powers of two."""

    bundle: int
    unit: int
    bins: int


class FeatureBundles:
    """Bit layout of the feature bins in a row's codes. The lowest bit of each code is the label."""

    def __init__(self, edges: Sequence[np.ndarray]) -> None:
        self.digits, bundle_sizes = [], [2]
        for num_bins in (
            2 ** len(feature_edges).bit_length() for feature_edges in edges
        ):
            if min(bundle_sizes) * num_bins > NUM_CODES:
                bundle_sizes.append(2)
            bundle = next(
                i for i, size in enumerate(bundle_sizes) if size * num_bins <= NUM_CODES
            )
            self.digits.append(BinSlot(bundle, bundle_sizes[bundle], num_bins))
            bundle_sizes[bundle] *= num_bins
        self.count = len(bundle_sizes)

    def encode(self, cells: np.ndarray) -> np.ndarray:
        """Encode a block's cells as codes, indexed by bundle and row."""
        codes = np.tile(cells[0] & 1, (self.count, 1)).astype(np.uint16)
        for (bundle, stride, _), feature_cells in zip(self.digits, cells, strict=True):
            codes[bundle] += (feature_cells >> 1) * np.uint16(stride)
        return codes

    def goes_left(
        self, codes: np.ndarray, feature: int, last_left_bin: int
    ) -> np.ndarray:
        """Return a mask of the rows whose bin for ``feature`` is at most ``last_left_bin``."""
        bundle, stride, num_bins = self.digits[feature]
        return (codes[bundle] & (num_bins - 1) * stride) <= last_left_bin * stride

    def by_input(self, sums: np.ndarray) -> np.ndarray:
        """Convert sums by node, bundle and code into sums by node, feature, bin and label."""
        sums_by_code = np.ascontiguousarray(np.moveaxis(sums, 0, -1))
        histograms = np.zeros((len(self.digits), MAX_BINS, 2, len(sums)), sums.dtype)
        for histogram, (bundle, stride, num_bins) in zip(
            histograms, self.digits, strict=True
        ):
            unpacked = sums_by_code[bundle].reshape(
                -1, num_bins, stride // 2, 2, len(sums)
            )
            histogram[:num_bins] = unpacked.sum(axis=0).sum(axis=1)
        return np.moveaxis(histograms, -1, 0)
