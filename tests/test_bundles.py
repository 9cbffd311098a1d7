"""Tests for histograms and splits computed from bundled feature codes, using synthetic bins."""

import numpy as np
import pytest

from reviewtide.models.bundles import NUM_CODES, FeatureBundles
from reviewtide.models.trees import MAX_BINS

BIN_COUNTS = [32, 32, 14, 2, 1, 2, 7, 24, 17, 2]
BUNDLES = FeatureBundles([np.arange(count - 1) for count in BIN_COUNTS])


@pytest.fixture
def cells():
    rng = np.random.default_rng(0)
    bins = np.array([rng.integers(count, size=5_000) for count in BIN_COUNTS])
    return (2 * bins + rng.integers(2, size=5_000)).astype(np.uint8)


def test_bundled_sums_recover_exact_per_feature_histograms(cells):
    codes = BUNDLES.encode(cells)
    assert len(codes) == 3
    targets = np.arange(2.0 * cells.shape[1]).reshape(2, -1)
    sums = np.array(
        [[np.bincount(code, target, NUM_CODES) for code in codes] for target in targets]
    )
    expected = [
        [np.bincount(cell, target, 2 * MAX_BINS) for cell in cells]
        for target in targets
    ]
    assert np.array_equal(
        BUNDLES.by_input(sums), np.reshape(expected, (2, -1, MAX_BINS, 2))
    )


def test_splits_on_bundled_codes_match_splits_on_bins(cells):
    codes = BUNDLES.encode(cells)
    for feature_index, bin_count in enumerate(BIN_COUNTS):
        for split_bin in range(bin_count):
            expected = cells[feature_index] // 2 <= split_bin
            assert np.array_equal(
                BUNDLES.goes_left(codes, feature_index, split_bin), expected
            )
