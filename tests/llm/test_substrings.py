import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide.llm import queries, substrings
from reviewtide.llm.bwt import compute_lcp_array, build_suffix_array
from reviewtide.llm.substrings import find_repeats, remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)


def deduplicate_by_brute_force(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for pos in range(len(data) - length + 1):
            first_doc_by_substring.setdefault(data[pos : pos + length], doc_id)
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[data[pos : pos + length]] < doc_id
            ):
                removal_mask[pos : pos + length] = b"\1" * length
        removed_runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            (run[0], run[-1] + 1) for run in removed_runs
        ], kept_bytes


def assert_matches_brute_force(spark, rows, length):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), bytes(row.kept))
        for row in find_repeats(make_documents_df(spark, rows), length).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        deduplicate_by_brute_force(rows, length)
    )


def make_repetitive_corpus():
    base_text = generate_text(1, 900)
    shared_line = generate_text(2, 14)
    texts = [replace_random_words(base_text, seed, seed % 9) for seed in range(30)]
    texts += [
        f"{generate_text(seed, 9)}\n{shared_line}\n{generate_text(-seed, seed % 5)}"
        for seed in range(100, 220)
    ]
    texts += ["ab" * size for size in (20, 25, 26, 400)] + [
        "x" * 49,
        "x" * 50,
        "x" * 51,
        "x" * 50,
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=90),
    st.integers(1, 30),
)
def test_lcp_array_matches_common_prefixes_of_sorted_rotations(symbols, limit):
    data = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(data, limit)
    rotations = [
        (bytes(symbols) * (limit + 1))[pos : pos + limit] for pos in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(data[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("length", [2, 13, 50])
def test_finds_repeats_in_duplicates_near_duplicates_and_shared_lines(spark, length):
    assert_matches_brute_force(spark, make_repetitive_corpus(), length)


@pytest.mark.parametrize(("light", "heavy"), [(0, 0), (0, 10**6), (256, 2048)])
def test_result_is_independent_of_routing_thresholds(spark, monkeypatch, light, heavy):
    monkeypatch.setattr(substrings, "LIGHT_BYTES", light)
    monkeypatch.setattr(substrings, "HEAVY_BYTES", heavy)
    monkeypatch.setattr(substrings, "INDEX_BYTES", 4096)
    assert_matches_brute_force(spark, make_repetitive_corpus(), 50)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, (6, generate_text(8, 30))], [(1, None)], []]
)
def test_handles_edge_case_rows(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(40, 120)))
    repeats_df = find_repeats(
        make_documents_df(spark, [(1, text[:40]), (2, text[40:]), (3, text)])
    )
    assert [row.removed for row in repeats_df.collect()] == [[], [], []]


def test_remove_repeats_preserves_other_columns_and_utf8_boundaries(spark):
    shared = "s" * 60
    docs_df = make_documents_df(
        spark, [(1, f"ã{shared}é"), (2, f"<ģ{shared}è>"), (3, None)]
    ).withColumns({name: F.lit(name) for name in ("block", "kept", "others", "a.b")})
    cleaned_df = remove_repeats(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted(map(tuple, cleaned_df.collect())) == [
        (doc_id, text, "block", "kept", "others", "a.b")
        for doc_id, text in [(1, f"ã{shared}é"), (2, "<>"), (3, None)]
    ]


def test_query_on_sample_documents(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in deduplicate_by_brute_force(rows, 50)
    ]
    actual = queries.repeated_passages(spark, sample_dir).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
