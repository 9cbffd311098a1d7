"""Gradient boosting with log loss over binned rows, in one pass per level of each tree.

As in MLlib, the first tree fits the label encoded as -1 or 1 and has weight 1. Each later tree
fits the negative gradient and is weighted by the step size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier

from reviewtide.models.binning import BinnedRows
from reviewtide.models.bundles import NUM_CODES, FeatureBundles
from reviewtide.models.ensembles import to_mllib_model
from reviewtide.models.trees import ROOT_NODE_ID, Tree, compute_weight_and_mean

# Recompute margins after this many iterations to truncate the RDD lineage without a checkpoint.
MAX_LINEAGE_DEPTH = 30
# Targets are rounded to multiples of this so sums are exact and trees don't depend on partitioning.
TARGET_UNIT = 2.0**-26

# A block's bundle codes and per-row margins (None until the first tree is trained).
ScoredBlock = tuple[np.ndarray, np.ndarray | None]


def fit_gbt(estimator: GBTClassifier, dataset: BinnedRows) -> GBTClassificationModel:
    """Train gradient-boosted trees, fitting each to the pseudo-residuals of the previous ones."""
    tree_weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    candidate_features = np.tile(
        np.arange(len(dataset.edges)), (2 ** estimator.getMaxDepth(), 1)
    )
    bundles = FeatureBundles(dataset.edges)
    unscored_rdd = dataset.blocks.map(lambda block: (bundles.encode(block.cells), None))
    previous_rdd = scored_rdd = unscored_rdd
    steps = []
    try:
        for tree_weight in tree_weights:
            if steps:
                reset_lineage = len(steps) % MAX_LINEAGE_DEPTH == 0
                base_rdd, pending_steps = (
                    (unscored_rdd, steps[:])
                    if reset_lineage
                    else (scored_rdd, steps[-1:])
                )
                previous_rdd, scored_rdd = scored_rdd, base_rdd.map(
                    partial(_update_margins, bundles, pending_steps)
                )
                scored_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            tree = _grow_tree(
                Tree(candidate_features),
                estimator.getMaxDepth(),
                scored_rdd,
                bundles,
                dataset.weights,
            )
            steps.append(
                (
                    tree,
                    tree_weight
                    * compute_weight_and_mean(tree.sums, dataset.weights)[1],
                )
            )
            previous_rdd.unpersist()
    finally:
        previous_rdd.unpersist()
        scored_rdd.unpersist()
    return to_mllib_model(
        GBTClassificationModel,
        estimator,
        dataset,
        (tree for tree, _ in steps),
        tree_weights,
    )


def _grow_tree(
    tree: Tree,
    max_depth: int,
    scored_rdd: RDD[ScoredBlock],
    bundles: FeatureBundles,
    class_weights: np.ndarray,
) -> Tree:
    """Grow a tree level by level using histogram subtraction.

    Only the smaller sibling is aggregated; the other's histogram is the parent's minus that one.
    """
    histograms, nodes = {}, [ROOT_NODE_ID]
    for _ in range(max_depth):
        sums = scored_rdd.mapPartitions(
            partial(_compute_histograms, bundles, tree, nodes)
        ).reduce(np.add)
        for node, histogram in zip(nodes, sums, strict=True):
            histograms[node] = histogram
            if node != ROOT_NODE_ID:
                histograms[node ^ 1] = histograms[node // 2] - histogram
        tree.split(np.array([histograms[node] for node in tree.open]), class_weights)
        if not tree.open:
            break
        row_counts = tree.sums[:, 0].sum(axis=1)
        nodes = [min(left, left + 1, key=row_counts.item) for left in tree.open[::2]]
    return tree


def _compute_histograms(
    bundles: FeatureBundles,
    tree: Tree,
    nodes: Sequence[int],
    blocks: Iterable[ScoredBlock],
) -> Iterator[np.ndarray]:
    """Compute a partition's histograms, accumulating count and target as one complex number."""
    sums = np.zeros((len(nodes), bundles.count, NUM_CODES), complex)
    for codes, margins in blocks:
        for node, mask in _assign_leaves(bundles, tree, codes):
            if node not in nodes:
                continue
            row_indices = mask.nonzero()[0]
            node_codes = (
                codes if node == ROOT_NODE_ID else codes.take(row_indices, axis=1)
            )
            target = 2.0 * (node_codes[0] & 1) - 1
            if margins is not None:
                negative_gradient = 2 * (target - np.tanh(margins.take(row_indices)))
                target = np.rint(negative_gradient / TARGET_UNIT) * TARGET_UNIT
            row_stats = np.ones(len(row_indices), complex)
            row_stats.imag = target
            for bundle_sums, bundle_codes in zip(
                sums[nodes.index(node)], node_codes, strict=True
            ):
                np.add.at(bundle_sums, bundle_codes.astype(np.intp), row_stats)
    histograms = bundles.by_input(sums)
    yield np.stack([histograms.real, histograms.imag], axis=-2)


def _update_margins(
    bundles: FeatureBundles,
    steps: Sequence[tuple[Tree, np.ndarray]],
    block: ScoredBlock,
) -> ScoredBlock:
    """Add each tree's leaf value to the margin of every row."""
    codes, margins = block
    for tree, node_values in steps:
        leaf_ids = np.zeros(codes.shape[1], np.min_scalar_type(len(node_values) - 1))
        for node, mask in _assign_leaves(bundles, tree, codes):
            leaf_ids += mask.view(np.uint8) * leaf_ids.dtype.type(node)
        margins = (
            node_values.take(leaf_ids)
            if margins is None
            else margins + node_values.take(leaf_ids)
        )
    return codes, margins


def _assign_leaves(
    bundles: FeatureBundles, tree: Tree, codes: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    return tree.leaves(partial(bundles.goes_left, codes), np.ones(codes.shape[1], bool))
