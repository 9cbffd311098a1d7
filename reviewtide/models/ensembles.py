"""Hand grown trees to MLlib in its saved-model format, so that it ranks and saves them."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.sql import SparkSession

from reviewtide.cluster import new_scratch_path, create_local_df
from reviewtide.models.binning import BinnedRows
from reviewtide.models.trees import ROOT_NODE_ID, Tree, compute_weight_and_mean

TREE_MODEL_CLASSES = {
    "gini": "classification.DecisionTreeClassificationModel",
    "variance": "regression.DecisionTreeRegressionModel",
}
TREE_METADATA_SCHEMA = "treeID INT, metadata STRING, weights DOUBLE"
NODE_DATA_SCHEMA = (
    "treeID INT, nodeData STRUCT<id INT, prediction DOUBLE, impurity DOUBLE, "
    "impurityStats ARRAY<DOUBLE>, rawCount BIGINT, gain DOUBLE, leftChild INT, rightChild INT, "
    "split STRUCT<featureIndex INT, leftCategoriesOrThreshold ARRAY<DOUBLE>, numCategories INT>>"
)
LEAF_SPLIT_FIELDS = (-1.0, -1, -1, (-1, [], -1))


def to_mllib_model[M: Model](
    kind: type[M],
    estimator: Estimator,
    rows: BinnedRows,
    trees: Iterable[Tree],
    shares: Sequence[float],
) -> M:
    """An ensemble of this ``kind`` with the estimator's settings; each tree counts by its share."""
    spark = SparkSession.active()

    def described(name: str, settings: Mapping[str, object]) -> str:
        origin = {"uid": estimator.uid, "timestamp": 0, "sparkVersion": spark.version}
        sizes = {
            "numFeatures": len(rows.edges),
            "numClasses": 2,
            "numTrees": len(shares),
        }
        params = {"paramMap": settings, "defaultParamMap": {}}
        return json.dumps(
            {"class": f"org.apache.spark.ml.{name}", **origin, **sizes, **params}
        )

    settings = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    impurity = settings["impurity"]
    by_gini = impurity == "gini"
    metadata = described(f"classification.{kind.__name__}", settings)
    member = described(
        TREE_MODEL_CLASSES[impurity],
        {"impurity": impurity, "maxDepth": settings["maxDepth"]},
    )
    members = [(number, member, share) for number, share in enumerate(shares)]
    nodes = [
        (number, node)
        for number, tree in enumerate(trees)
        for node in _serialize_nodes(tree, rows, by_gini)
    ]
    path = new_scratch_path(spark, "trees")
    create_local_df(spark, [(metadata,)], "value STRING").coalesce(1).write.text(
        f"{path}/metadata"
    )
    create_local_df(spark, members, TREE_METADATA_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    create_local_df(spark, nodes, NODE_DATA_SCHEMA).write.parquet(f"{path}/data")
    return kind.load(path)


def _serialize_nodes(tree: Tree, rows: BinnedRows, by_gini: bool) -> Iterator[tuple]:
    """A tree's nodes from the root down. As in MLlib, sibling leaves that agree become one."""
    weights, means = compute_weight_and_mean(tree.sums, rows.weights)
    predictions = (means > 0.5).astype(float) if by_gini else means
    is_split = tree.input >= 0
    for node in is_split.nonzero()[0][::-1]:
        left, right = 2 * node, 2 * node + 1
        if (
            not (is_split[left] or is_split[right])
            and predictions[left] == predictions[right]
        ):
            is_split[node] = False
    queue = [ROOT_NODE_ID]
    for number, node in enumerate(queue):
        weight = weights[node]
        mean = means[node]
        counts = tree.sums[node, 0]
        if by_gini:
            impurity = 2 * mean * (1 - mean), (counts * rows.weights).tolist()
        else:
            # Squared targets are not summed: no split, prediction or importance needs them.
            impurity = math.nan, [weight, weight * mean, math.nan]
        below = LEAF_SPLIT_FIELDS
        if is_split[node]:
            chosen = int(tree.input[node])
            gain = tree.gain[node] * (2 if by_gini else 1)
            edge = rows.edges[chosen][tree.last_left_bin[node]]
            below = gain, len(queue), len(queue) + 1, (chosen, [edge], -1)
            queue += [2 * node, 2 * node + 1]
        yield number, predictions[node], *impurity, int(counts.sum()), *below
