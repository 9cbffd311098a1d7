"""Random forest training over binned rows, with one pass and one histogram shuffle per level.

Bootstrap counts are recomputed from each row's key in every pass, so no state is stored per row
and tree, and the forest does not depend on how the rows are partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from reviewtide.models.binning import BinnedRows, BinnedBlock
from reviewtide.models.ensembles import to_mllib_model
from reviewtide.models.trees import MAX_BINS, ROOT_NODE_ID, Tree

HISTOGRAM_CELLS = 2 * MAX_BINS
# Rows are routed through a tree in chunks that fit in the CPU cache.
CHUNK_ROWS = 20_000
BOOTSTRAP_HASH_BITS = 16
# Evenly spaced quantiles of the Poisson distribution with mean 1, used for bootstrap sampling.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(2**BOOTSTRAP_HASH_BITS) + 0.5) / 2**BOOTSTRAP_HASH_BITS,
).astype(np.uint8)


def fit_random_forest(
    estimator: RandomForestClassifier, dataset: BinnedRows
) -> RandomForestClassificationModel:
    """Train a random forest in which each node considers sqrt(num_features) random features."""
    num_trees = estimator.getNumTrees()
    max_depth = estimator.getMaxDepth()
    num_features = len(dataset.edges)
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    permutations = (
        rng.random((2**max_depth, num_features)).argsort() for _ in range(num_trees)
    )
    candidate_features = (
        np.sort(order[:, : math.ceil(math.sqrt(num_features))])
        for order in permutations
    )
    trees = dict(enumerate(map(Tree, candidate_features)))
    salts = rng.integers(2**64, size=num_trees, dtype=np.uint64) | 1
    num_reducers = min(num_trees, dataset.blocks.getNumPartitions())
    for _ in range(max_depth):
        active_trees = {tree_id: tree for tree_id, tree in trees.items() if tree.open}
        compute_histograms = partial(
            _counts, active_trees, salts if estimator.getBootstrap() else None
        )
        trees |= (
            dataset.blocks.mapPartitions(compute_histograms)
            .reduceByKey(partial(np.add, dtype=float), num_reducers)
            .map(partial(_split_nodes, active_trees, dataset.weights))
            .collectAsMap()
        )
    return to_mllib_model(
        RandomForestClassificationModel,
        estimator,
        dataset,
        trees.values(),
        [1.0] * num_trees,
    )


def compute_bootstrap_counts(keys: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Return each row's count in the bootstrap sample for a tree's ``salt``, which must be odd."""
    return POISSON_LOOKUP.take(
        (keys * salt >> (64 - BOOTSTRAP_HASH_BITS)).view(np.int64)
    )


def _counts(
    trees: Mapping[int, Tree], salts: np.ndarray | None, blocks: Iterable[BinnedBlock]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each tree's sampled row counts by open node, candidate feature, bin and label."""
    chunks = [
        (
            cells[:, start : start + CHUNK_ROWS].T.copy(),
            keys[start : start + CHUNK_ROWS],
        )
        for cells, keys in blocks
        for start in range(0, len(keys), CHUNK_ROWS)
    ]
    for tree_id, tree in trees.items() if chunks else ():
        # A row's node offset is HISTOGRAM_CELLS * node; offset + cell indexes the arrays below.
        level = tree.open[0].bit_length() - 1
        nodes = np.arange(2 ** (level + 1)).repeat(HISTOGRAM_CELLS)
        goes_right = (
            np.arange(len(nodes)) % HISTOGRAM_CELLS // 2 > tree.last_left_bin[nodes]
        )
        next_offsets = HISTOGRAM_CELLS * np.where(
            tree.input[nodes] < 0, nodes, 2 * nodes + goes_right
        )
        split_features = tree.input[nodes].clip(0).astype(np.intp)
        candidates = np.ascontiguousarray(tree.candidates[nodes].T, np.intp)
        counts = np.zeros(candidates.shape)
        for cells, keys in chunks:
            sample_counts = (
                np.ones(len(keys))
                if salts is None
                else compute_bootstrap_counts(keys, salts[tree_id])
            )
            in_bag = (sample_counts > 0).nonzero()[0]
            sample_counts = sample_counts.take(in_bag).astype(float)
            row_starts = in_bag * cells.shape[1]
            offsets = np.full(len(in_bag), HISTOGRAM_CELLS * ROOT_NODE_ID)
            for _ in range(level):
                offsets = next_offsets.take(
                    offsets + cells.take(row_starts + split_features.take(offsets))
                )
            for histogram, candidate in zip(counts, candidates, strict=True):
                feature_cells = cells.take(row_starts + candidate.take(offsets))
                histogram += np.bincount(
                    offsets + feature_cells, sample_counts, len(histogram)
                )
        counts = counts.reshape(len(candidates), -1, MAX_BINS, 2).swapaxes(0, 1)[
            tree.open
        ]
        yield tree_id, counts.astype(np.min_scalar_type(int(counts.max())))


def _split_nodes(
    trees: Mapping[int, Tree], weights: np.ndarray, counted: tuple[int, np.ndarray]
) -> tuple[int, Tree]:
    """Split a tree's open nodes by variance reduction.

    Gini impurity is twice the variance of a 0/1 target, so both criteria choose the same splits.
    """
    tree_id, counts = counted
    histograms = np.stack([counts, counts * [0.0, 1.0]], axis=-2)
    return tree_id, trees[tree_id].split(histograms, weights)
