from itertools import cycle

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewtide import cluster
from reviewtide.llm import hash_filter, queries
from reviewtide.llm.alignment import smith_waterman
from reviewtide.llm.decontamination import (
    MatchConfig,
    assess_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    to_sorted_tuples,
    generate_text,
)

BENCHMARK_ITEMS = [
    (item_id, generate_text(1000 + item_id, 20 + 4 * item_id)) for item_id in range(10)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_documents_df(spark, items, "item_id long, text string")


def compute_reference_score(item, passage):
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (2 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[j + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


def words(text):
    return text.lower().replace(".", "").replace("—", " ").split()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference_implementation(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("small_benchmark", [True, False])
def test_find_leaks_matches_brute_force_on_edited_copies(
    spark, monkeypatch, small_benchmark
):
    if not small_benchmark:
        monkeypatch.setattr(cluster, "BROADCAST_BYTES", -1)
        monkeypatch.setattr(hash_filter, "MAX_BITS", 64)
    copies = []
    for seed, item in BENCHMARK_ITEMS:
        tokens = item.split()
        copies += [
            item.upper().replace(" ", "—", 3).replace(" ", "\n", 3),
            replace_random_words(item, seed, len(tokens) // 5),
            " ".join([*tokens[:6], "added", "words", *tokens[6:12], *tokens[14:]]),
            " ".join(tokens[:5]),
            "",
        ]
    rows = [
        (n, f"{generate_text(n, 40)} {copy} {generate_text(-n, n % 3 * 20)}")
        for n, copy in enumerate(copies)
    ]
    rows += [
        (n, f"{BENCHMARK_ITEMS[0][1]} {generate_text(n, 9)} {BENCHMARK_ITEMS[1][1]}")
        for n in range(100, 125)
    ]
    expected = [
        (doc_id, item_id, score)
        for doc_id, text in rows
        for item_id, item in BENCHMARK_ITEMS
        if (score := compute_reference_score(words(item), words(text)))
        >= MatchConfig().needed_score(len(words(item)))
    ]
    actual = find_leaks(make_documents_df(spark, rows), benchmark(spark)).collect()
    assert len(expected) == 3 * len(BENCHMARK_ITEMS) + 2 * 25
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(expected)
    assert min(actual) == (0, 0, 40, 1.0, 40, 60)


def test_detects_copies_without_shared_trigrams(spark):
    # Synthetic edits, cycled over the words: keep (k), change (c), delete (d) or insert after (f).
    edits = {"k": "{}", "c": "changed", "d": "", "f": "{} added"}
    item = generate_text(2000, 150)
    copies = [
        " ".join(
            edits[edit].format(word) for word, edit in zip(item.split(), cycle(pattern))
        )
        for pattern in (
            "kkc",
            "kkd",
            "kf",
            "kc",
            "kd",
            "f",
            "kkcc",
            "kkccc",
            "kckcc",
            "kfkd",
        )
    ]
    scores = [compute_reference_score(words(item), words(copy)) for copy in copies]
    assert min(scores) >= MatchConfig().needed_score(150)
    actual = find_leaks(
        make_documents_df(spark, enumerate(copies)), benchmark(spark, [(1, item)])
    ).collect()
    assert {row.doc_id: row.score for row in actual} == dict(enumerate(scores))


@pytest.mark.parametrize("broadcast_bytes", [cluster.BROADCAST_BYTES, -1])
def test_handles_edge_case_rows_and_benchmark_items(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(cluster, "BROADCAST_BYTES", broadcast_bytes)
    items = [
        (1, generate_text(5, 30)),
        (1, generate_text(5, 30)),
        (None, generate_text(77, 30)),
        (2, None),
        (3, "word"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        (5, "clean"),
        (9, f"{EDGE_CASE_ROWS[-1][1]} {generate_text(77, 30)}"),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"row": F.lit(1), "item_id": F.lit(2)}
    )
    expected_flags = [
        generate_text(5, 30) in (text or "") or doc_id == 9 for doc_id, text in rows
    ]
    actual = assess_contamination(docs_df, benchmark(spark, items)).collect()
    assert to_sorted_tuples(row[:3] for row in actual) == to_sorted_tuples(
        (doc_id, is_contaminated, int(is_contaminated))
        for (doc_id, _), is_contaminated in zip(rows, expected_flags)
    )
    assert to_sorted_tuples(
        drop_contaminated(docs_df, benchmark(spark, items)).collect()
    ) == to_sorted_tuples(
        (*row, 1, 2)
        for row, is_contaminated in zip(rows, expected_flags)
        if not is_contaminated
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_handles_empty_tables(spark, rows, items):
    actual = assess_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    ).collect()
    assert [row.contaminated for row in actual] == [False] * len(rows)


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, sample_dir
):
    items = [
        row.text for row in queries.read_table(spark, sample_dir, "benchmark").collect()
    ]
    docs_df = queries.read_table(spark, sample_dir, "documents")
    for row in (
        queries.benchmark_leaks(spark, sample_dir).join(docs_df, "doc_id").collect()
    ):
        text = " ".join(row.text.split())
        assert row.contaminated == any(" ".join(item.split()) in text for item in items)
