import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.llm import near_duplicates, queries
from reviewtide.llm.components import connected_components
from reviewtide.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reviewtide.llm.parity import ShingleSets, Similarity
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def find_connected_components(edges):
    parent = {}

    def find_root(node):
        while node in parent:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        if min_root != max_root:
            parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def cluster_by_brute_force(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        for shingle in shingle_sets[i] if doc_id is not None else ():
            inverted_index[shingle].append(i)
    candidate_pairs = {
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    }
    roots = find_connected_components(
        (rows[i][0], rows[j][0])
        for i, j in candidate_pairs
        if 4 * len(shingle_sets[i] & shingle_sets[j])
        >= 3 * len(shingle_sets[i] | shingle_sets[j])
    )
    return [
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]


def make_borderline_corpus():
    base_text = generate_text(1, 160)
    words = [f"w{i}" for i in range(3000)]
    texts = [
        replace_random_words(base_text, seed, 2 + seed % 5) for seed in range(120)
    ] + [base_text.upper()] * 20
    texts += [" ".join(words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [" ".join(words[start : start + 74]) for start in range(500, 700, 11)]
    nested_set_sizes = {
        1000: (120, 160),
        1300: (119, 160),
        1600: (384, 512, 683),
        2500: (3, 4),
    }
    for start, sizes in nested_set_sizes.items():
        texts += [" ".join(words[start : start + size + 4]) for size in sizes]
    texts += [
        f"{generate_text(2, 60)} {generate_text(seed, seed % 30)}"
        for seed in range(200, 260)
    ]
    texts += ["a b", "A\tB ", "a b c", "É", "é", "x " * 9, "x " * 5]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("broadcast_bytes", [cluster.BROADCAST_BYTES, -1])
def test_matches_brute_force_on_skewed_groups_chains_and_borderline_pairs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 8)
    rows = make_borderline_corpus()
    actual = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(cluster_by_brute_force(rows))


def test_skips_second_pass_when_copies_match_only_their_source(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_DOCS", 8)
    monkeypatch.setattr(
        near_duplicates, "_meetings", lambda _: pytest.fail("tiles had to meet")
    )
    rows = [
        (
            seed,
            replace_random_words(generate_text(1, 300), seed, 0 if seed == 77 else 6),
        )
        for seed in range(200)
    ]
    actual = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert [row.component_id for row in actual] == [0] * 200


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (9, replace_random_words(EDGE_CASE_ROWS[-1][1], 0, 300))], []],
)
def test_handles_edge_case_rows(spark, rows):
    docs_df = make_documents_df(spark, rows).withColumns(
        {"digest": F.lit(1), "block": F.lit("other")}
    )
    assert to_sorted_tuples(
        find_near_duplicate_groups(docs_df).collect()
    ) == to_sorted_tuples(cluster_by_brute_force(rows))


def test_handles_blocks_containing_only_exact_duplicates(spark):
    rows = [(doc_id, generate_text(1, 500)) for doc_id in range(60)] + [
        (60, replace_random_words(generate_text(1, 500), 0, 2))
    ]
    actual = find_near_duplicate_groups(make_documents_df(spark, rows)).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(cluster_by_brute_force(rows))


def test_verifies_only_candidate_duplicates(spark, monkeypatch):
    original_verify = near_duplicates._verify
    candidate_ids = set()

    def verify_spy(texts_df, *args):
        candidate_ids.update(row.doc_id for row in texts_df.collect())
        return original_verify(texts_df, *args)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    texts = [
        *(generate_text(seed, 200) for seed in range(50)),
        replace_random_words(generate_text(7, 200), 0, 2),
        generate_text(8, 200),
    ]
    find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    assert candidate_ids == {7, 50}


@pytest.mark.parametrize("broadcast_bytes", [cluster.BROADCAST_BYTES, -1])
def test_deduplication_keeps_smallest_id_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (3, generate_text(1, 99)),
        (2, replace_random_words(generate_text(1, 99), 0, 1)),
        (4, ""),
        (5, ""),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("component_id", F.lit("mine"))
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert to_sorted_tuples(deduplicated_rows) == to_sorted_tuples(
        (*row, "mine") for row in rows[1:]
    )


@settings(deadline=None)
@given(
    st.integers(1, 600),
    st.integers(0, 600),
    st.integers(0, 99),
    st.sampled_from([0.3, 0.75, 1]),
)
def test_similar_sets_have_block_mismatches_within_allowance(
    n_shared, n_left_only, n_right_only, threshold
):
    similarity = Similarity(1, threshold)
    words = [str(i) for i in range(1300)]
    token_lists = [
        words[: n_shared + n_left_only],
        words[:n_shared] + words[1200 : 1200 + n_right_only],
    ]
    shingle_sets = similarity.shingle_sets(
        pa.array([" ".join(tokens) for tokens in token_lists])
    )
    is_similar = (
        Fraction(n_shared, n_shared + n_left_only + n_right_only)
        >= similarity.threshold
    )
    assert similarity.connect(shingle_sets, np.array([1, 2])).tolist() == [
        1,
        2 - is_similar,
    ]
    sketches = similarity.sketches(shingle_sets)
    blocks = [
        set(signatures)
        for signatures in np.split(sketches.signatures, sketches.offsets[1:-1])
    ]
    assert not is_similar or any(
        blocks[i] & blocks[j]
        and len(blocks[i] - blocks[j]) <= sketches.allowance[i]
        and len(blocks[j] - blocks[i]) <= sketches.allowance[j]
        for i, j in combinations(range(len(blocks)), 2)
    )


def test_sets_matching_only_in_empty_blocks_share_a_signature():
    skewed_sets = ShingleSets(
        np.array([1, 2, 4, 1, 2, 4, 8], np.uint64), np.array([0, 3, 7])
    )
    sketches = Similarity().sketches(skewed_sets)
    assert (
        np.intersect1d(*np.split(sketches.signatures, sketches.offsets[1:-1])).size == 1
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 200)),
        (7, 7),
        (999, 100),
    ]
    components_df = connected_components(
        make_documents_df(spark, edges, "node long, root long")
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        find_connected_components(edges).items()
    )


def test_query_matches_brute_force_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicates(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(cluster_by_brute_force(rows))
