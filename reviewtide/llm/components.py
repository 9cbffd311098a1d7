"""Connected components by iterative graph contraction, for graphs of any size or shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize_as_parquet
from reviewtide.operators.skew import look_up


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (``node``, ``root``) edges, map each ``node`` to its component's minimum as ``root``.

    Nodes that are their own root are omitted. Each round attaches every node to its smallest
    neighbour, contracts the resulting trees to their roots, and recurses on the remaining edges.
    Every two rounds at least halve the node count, so even a long chain converges quickly.
    """
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    edges = materialize_as_parquet(
        edges.filter(F.col("node") != F.col("root")).select(*endpoints), "links"
    )
    if edges.isEmpty():
        return edges
    trees = _compress_paths(
        materialize_as_parquet(
            edges.groupBy("node").agg(F.min("root").alias("root")), "parents"
        )
    )
    contracted_edges = resolve_roots(
        resolve_roots(edges, "node", trees, "root"), "root", trees, "node"
    )
    return merge_components(trees, connected_components(contracted_edges))


def merge_components(components: DataFrame, root_components: DataFrame) -> DataFrame:
    """Merge ``components`` with ``root_components``, the components found among their roots."""
    if root_components.isEmpty():
        return components
    return materialize_as_parquet(
        resolve_roots(components, "root", root_components, "node").unionByName(
            root_components
        ),
        "components",
    )


def resolve_roots(
    df: DataFrame, node_col: str, components: DataFrame, salt_col: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its root. ``salt_col`` spreads the rows of hot keys."""
    roots = components.select(
        F.col("node").alias(node_col), F.col("root").alias("_root")
    )
    joined = look_up(df, roots, node_col, salt_col, "left")
    return joined.withColumn(node_col, F.coalesce("_root", node_col)).select(
        *df.columns
    )


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Point every node at its tree's root by pointer jumping, which halves the depth each pass."""
    while True:
        grandparents = resolve_roots(
            parents.withColumn("parent", F.col("root")), "root", parents, "node"
        )
        if grandparents.filter(F.col("parent") != F.col("root")).isEmpty():
            return parents
        parents = materialize_as_parquet(grandparents.drop("parent"), "parents")
