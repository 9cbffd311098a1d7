"""Tests for tree models trained on binned features, using MLlib's trainers as the reference."""

import numpy as np
import pytest

from reviewtide.cluster import materialize
from reviewtide.models.forest import compute_bootstrap_counts
from tests.support import values
from tests.training_rows import make_training_df


@pytest.fixture(scope="module")
def rows(spark):
    return materialize(make_training_df(spark, 3_000))


def predict_probabilities(model, df):
    return [
        row[1] for row in values(model.predict(df), "recommendation_id", "probability")
    ]


def test_bootstrap_counts_are_poisson_distributed_and_uncorrelated():
    rng = np.random.default_rng(0)
    keys, salts = (
        rng.integers(2**64, size=size, dtype=np.uint64) for size in (200_000, 5)
    )
    counts = np.array([compute_bootstrap_counts(keys, salt | 1) for salt in salts])
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.01)
    assert (counts == 0).mean(axis=1) == pytest.approx(1 / np.e, abs=0.01)
    assert np.cov(counts) == pytest.approx(np.eye(5), abs=0.02)
