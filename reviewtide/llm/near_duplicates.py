"""Group near-duplicate documents using an exact Jaccard similarity join on shingle sets.

1. Remove exact duplicates, keeping the document with the smallest id as the representative.
2. Count the signatures (blocks) of all parity sketches and apply a prefix filter: each sketch posts
   just enough of its rarest signatures that any similar sketch must post one of them too. Most
   documents have enough unique signatures that they produce no postings.
3. Group documents that share a posted signature into families around the most representative one.
   Families are split into bounded-size tiles that each verify their own pairs, so even a very large
   group is connected in linear work.
4. Use signatures that still span multiple tiles and components to find the tile pairs left to verify.

Document pairs are never materialized as rows: a task emits one edge per document it connects.
The full corpus is shuffled once, to count signatures. Later steps only read the texts of documents
with postings.
"""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.cluster import (
    broadcast_if_small,
    get_shuffle_partitions,
    materialize_as_parquet,
)
from reviewtide.llm.arrays import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_bounds,
)
from reviewtide.llm.census import Census, lookup_replies
from reviewtide.llm.components import (
    connected_components,
    resolve_roots,
    merge_components,
)
from reviewtide.llm.parity import Similarity
from reviewtide.llm.sizes import estimate_row_bytes
from reviewtide.operators.fetching import anti_join
from reviewtide.operators.skew import find_hot_keys, look_up, salted_join

TILE_SHINGLES = 256 * 1024
TILE_DOCS = 128
SKETCHED = "doc_id long, digest binary, n_shingles long, reach long, signatures array<long>, text string"


def find_near_duplicate_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id).

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than
    the shingle size forms a single shingle. Null texts and texts with no words have no shingles and
    match nothing. Rows with a null id belong to no component. Rows with duplicate ids each get a
    result and may merge the groups of their texts. Other columns are ignored.
    """
    digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    texts = docs.select(F.col("doc_id").cast("long"), "text", digest.alias("digest"))
    digests = materialize_as_parquet(
        texts.select("doc_id", "digest", estimate_row_bytes().alias("bytes")), "digests"
    )
    census = replace(Census.of(digests, F.col("bytes")), dealt_by=("doc_id", "digest"))
    texts_with_markers = texts.unionByName(
        _find_exact_duplicates(digests), allowMissingColumns=True
    )
    sketches = materialize_as_parquet(
        _select_rarest_signatures(texts_with_markers, census, similarity), "sketches"
    )
    candidates = sketches.filter(
        F.col("text").isNotNull() & F.col("doc_id").isNotNull()
    )
    components = _cluster_by_signature(
        candidates.drop("digest", "text"), candidates["doc_id", "text"], similarity
    )

    by_digest = sketches.groupBy("digest").agg(
        F.max("n_shingles").alias("n_shingles"), F.min("doc_id").alias("component_id")
    )
    labeled = _salted_inner_join(
        digests,
        resolve_roots(by_digest, "component_id", components, "digest"),
        "digest",
    )
    is_linkable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    component_id = F.when(is_linkable, F.col("component_id")).otherwise(F.col("doc_id"))
    return labeled.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each group and all rows with a null id."""
    duplicates = find_near_duplicate_groups(docs, similarity).filter(
        F.col("doc_id") > F.col("component_id")
    )
    return anti_join(
        docs,
        materialize_as_parquet(duplicates.select("doc_id"), "duplicates"),
        [docs["doc_id"]],
    )


def _salted_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    return salted_join(df, lookup_df, key, "inner", find_hot_keys(df, key), "doc_id")


def _filter_repeated_keys(df: DataFrame, key: str, agg_expr: Column) -> DataFrame:
    """Return rows whose ``key`` occurs more than once, with ``agg_expr`` computed per key."""
    key_stats = df.groupBy(key).agg(agg_expr, F.count("*").alias("rows"))
    return _salted_inner_join(df, key_stats.filter(F.col("rows") > 1).drop("rows"), key)


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Return a marker row per exact duplicate: ``doc_id``, ``digest`` and the ``first`` id.

    Each marker is partitioned into the same block as its duplicate, avoiding a join on the texts.
    """
    repeated = _filter_repeated_keys(
        digests["doc_id", "digest"], "digest", F.min("doc_id").alias("first")
    )
    return materialize_as_parquet(
        repeated.filter(F.col("doc_id") > F.col("first")), "copies"
    )


def _drop_exact_duplicates(block: pa.Table) -> pa.Table:
    """Remove marker rows and the duplicates they identify from a block."""
    markers = block.filter(block["first"].is_valid())
    first_ids = markers["first"].take(pc.index_in(block["digest"], markers["digest"]))
    return block.filter(pc.less_equal(block["doc_id"], first_ids).fill_null(True))


def _select_rarest_signatures(
    docs: DataFrame, census: Census, similarity: Similarity
) -> DataFrame:
    """Return each deduplicated document with its prefix ``signatures`` that also occur elsewhere.

    ``reach`` counts those other occurrences and is highest for the source of many near-duplicates.
    ``text`` is null for documents with no such signatures, since they cannot match any other.
    """

    def count_signatures(block: pa.Table) -> tuple[np.ndarray, dict]:
        _, sketches = similarity.sketch_texts(_drop_exact_duplicates(block))
        keys = np.sort(census.keys(sketches.signatures))
        starts, ends = find_run_bounds(keys)
        return keys[starts], {
            "count": np.minimum(ends - starts, np.iinfo(np.uint8).max)
        }

    def count_other_occurrences(
        records: np.ndarray, _blocks: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        return np.add.reduceat(records["count"].astype(np.int64), starts) - 1

    def select_signatures(block: pa.Table, replies: pa.Table) -> pa.Table:
        block = _drop_exact_duplicates(block)
        sizes, sketches = similarity.sketch_texts(block)
        other_counts = lookup_replies(replies, census.keys(sketches.signatures))
        shared = np.flatnonzero(other_counts)
        sketch_ids = offsets_to_parent_indices(sketches.offsets)[shared]
        shared_offsets = shared.searchsorted(sketches.offsets)
        n_unique = np.diff(sketches.offsets) - np.diff(shared_offsets)
        n_selected = np.clip(
            sketches.allowance + 1 - n_unique, 0, np.diff(shared_offsets)
        )
        by_rarity = np.lexsort(
            (sketches.signatures[shared], other_counts[shared], sketch_ids)
        )
        selected = by_rarity[
            concat_ranges(shared_offsets[:-1], shared_offsets[:-1] + n_selected)
        ]
        row_indices = sketches.sets[sketch_ids[selected]]
        n_signatures = np.bincount(row_indices, minlength=len(block))
        signatures = pa.ListArray.from_arrays(
            sizes_to_offsets(n_signatures),
            sketches.signatures[shared[selected[np.argsort(row_indices)]]].view(
                np.int64
            ),
        )
        reach = np.bincount(
            row_indices, other_counts[shared[selected]], len(block)
        ).astype(np.int64)
        text = block["text"].take(
            pa.array(np.arange(len(block)), mask=n_signatures == 0)
        )
        return pa.table(
            [block["doc_id"], block["digest"], sizes, reach, signatures, text],
            names=["doc_id", "digest", "n_shingles", "reach", "signatures", "text"],
        )

    counts = census.take(
        docs, [("count", "u1")], count_signatures, count_other_occurrences
    )
    return census.blocks(docs).cogroup(counts).applyInArrow(select_signatures, SKETCHED)


def _cluster_by_signature(
    candidates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the connected components of similar documents that share a posted signature."""
    families = _assign_families(candidates)
    components = _verify(texts, similarity, _assign_family_cells(families))
    tiled = _reassign_tiles(families, components).join(
        candidates["doc_id", "signatures"], "doc_id"
    )
    unresolved = _find_unresolved_postings(materialize_as_parquet(tiled, "tiles"))
    if unresolved.isEmpty():
        return components
    return merge_components(
        components, _verify(texts, similarity, _meetings(unresolved))
    )


def _assign_families(candidates: DataFrame) -> DataFrame:
    """Set each document's ``family`` to the highest-reach document it shares a signature with."""
    leader = F.max(F.struct("reach", "doc_id")).alias("leader")
    with_leader = _filter_repeated_keys(
        _explode_postings(candidates), "signature", leader
    )
    families = with_leader.groupBy("doc_id", "n_shingles").agg(
        F.max("leader")["doc_id"].alias("family")
    )
    return _with_tile_count(materialize_as_parquet(families, "families")).withColumn(
        "first_tile", _tile_id(0)
    )


def _assign_family_cells(families: DataFrame) -> DataFrame:
    """Assign each document to two of its family's tiles, and the leader to all, so they overlap."""
    assigned = families.withColumn("cell", F.explode(F.array(_tile_id(0), _tile_id(1))))
    members = assigned.select(
        "cell", F.explode(F.array("doc_id", "family")).alias("doc_id")
    )
    return materialize_as_parquet(members.distinct(), "cells").withColumn(
        "label", F.col("doc_id")
    )


def _reassign_tiles(families: DataFrame, components: DataFrame) -> DataFrame:
    """Return each document's current component ``label``, new ``tile`` and that tile's ``load``."""
    labeled = resolve_roots(
        families.withColumn("label", F.col("doc_id")), "label", components, "doc_id"
    )
    resolved = resolve_roots(labeled.drop("n_tiles"), "family", components, "doc_id")
    # Documents outside their leader's component get separate tiles, to limit the pairs to verify.
    family = F.xxhash64("family", F.col("label") == F.col("family"))
    tiled = _with_tile_count(resolved.withColumn("family", family)).withColumn(
        "tile", _tile_id(0)
    )
    load = F.sum(_doc_load()).over(Window.partitionBy("tile")).alias("load")
    return tiled.select("doc_id", "label", "first_tile", "tile", load)


def _explode_postings(docs: DataFrame) -> DataFrame:
    return docs.withColumn("signature", F.explode("signatures")).drop("signatures")


def _doc_load() -> Column:
    return F.greatest("n_shingles", F.lit(TILE_SHINGLES // TILE_DOCS))


def _with_tile_count(docs: DataFrame) -> DataFrame:
    counts = docs.groupBy("family").agg(
        F.ceil(F.sum(_doc_load()) / TILE_SHINGLES).alias("n_tiles")
    )
    large_families = materialize_as_parquet(
        counts.filter(F.col("n_tiles") > 1), "large-families"
    )
    return look_up(docs, large_families, "family", "doc_id", "left").fillna(
        {"n_tiles": 1}
    )


def _tile_id(seed: int) -> Column:
    return F.xxhash64(
        "family", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_tiles"))
    )


def _find_unresolved_postings(docs: DataFrame) -> DataFrame:
    """Return postings of signatures shared by documents not yet connected or compared."""
    postings = _explode_postings(docs)
    is_unresolved = (F.min("label") < F.max("label")) & (
        F.min("first_tile") < F.max("first_tile")
    )
    unresolved = (
        postings.groupBy("signature")
        .agg(is_unresolved.alias("varied"))
        .filter("varied")
    )
    signatures = materialize_as_parquet(
        unresolved.select("signature"), "open-signatures"
    )
    return materialize_as_parquet(
        look_up(postings, signatures, "signature", "doc_id"), "open-postings"
    )


def _find_tile_pairs(postings: DataFrame) -> DataFrame:
    """Pair tiles where different components share a signature: a ``host`` and smaller ``guest``."""
    # Any pair includes a component other than the signature's largest, so only those drive the join.
    sizes = postings.groupBy("signature", "label").count()
    main_labels = sizes.groupBy("signature").agg(
        F.max(F.struct("count", "label"))["label"].alias("main")
    )
    has_minority_label = F.bool_or(F.col("label") != F.col("main")).alias("has_strays")
    by_tile = _salted_inner_join(postings, main_labels, "signature").groupBy(
        "signature", "tile", "load"
    )
    signature_tiles = materialize_as_parquet(
        by_tile.agg(has_minority_label), "open-tiles"
    )
    tile_key = F.struct("load", "tile")
    minority_tiles = signature_tiles.filter("has_strays").select(
        "signature", tile_key.alias("stray")
    )
    return (
        salted_join(
            signature_tiles,
            minority_tiles,
            "signature",
            "inner",
            find_hot_keys(signature_tiles, "signature"),
            "tile",
        )
        .select(
            F.greatest(tile_key, "stray").alias("host"),
            F.least(tile_key, "stray").alias("guest"),
        )
        .distinct()
    )


def _meetings(postings: DataFrame) -> DataFrame:
    """Return the documents of each ``cell``: a host tile plus about one tile's load of guests."""
    n_cells = F.ceil(
        F.sum("guest.load").over(Window.partitionBy("host")) / TILE_SHINGLES
    )
    cell = F.xxhash64("host.tile", F.pmod("guest.tile", n_cells))
    tiles = F.explode(F.array("host.tile", "guest.tile")).alias("tile")
    cells = (
        _find_tile_pairs(postings)
        .withColumn("cell", cell)
        .select("cell", tiles)
        .distinct()
    )
    members = postings.select("doc_id", "label", "tile").distinct()
    return materialize_as_parquet(members.join(cells, "tile").drop("tile"), "cells")


def _verify(texts: DataFrame, similarity: Similarity, members: DataFrame) -> DataFrame:
    """Compare documents within each ``cell`` and return the connected components of their labels."""

    def find_edges(cell: pa.Table) -> pa.Table:
        labels = cell["label"].to_numpy()
        roots = similarity.connect(
            similarity.shingle_sets(cell["text"].combine_chunks()), labels
        )
        _, first_indices = np.unique(labels, return_index=True)
        changed = first_indices[labels[first_indices] != roots[first_indices]]
        return pa.table({"node": labels[changed], "root": roots[changed]})

    cell_texts = texts.join(broadcast_if_small(members), "doc_id").drop("doc_id")
    # Repartition explicitly: duplicates compress so well that Spark, which sizes tasks by bytes,
    # would create too few tasks.
    cells = cell_texts.repartition(
        get_shuffle_partitions(texts.sparkSession), "cell"
    ).groupBy("cell")
    return connected_components(cells.applyInArrow(find_edges, "node long, root long"))
