import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from reviewtide.llm import arrays, queries, word_table
from reviewtide.llm.packing import OpenWindows, assemble_sequences, pack_documents
from reviewtide.llm.token_counts import (
    compute_length_histogram,
    compute_length_profile,
    compute_length_quantiles,
    compute_truncated_totals,
)
from reviewtide.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

COUNTING_TOKENIZER_PATH = resolve_tokenizer_path(queries.COUNTING_TOKENIZER)
PACKING_TOKENIZER_PATH = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
ROWS = [
    *EDGE_CASE_ROWS[:-1],
    *((100 + seed, generate_text(seed, seed * 7 % 150)) for seed in range(200)),
]
WHITESPACE_CHARS = [
    chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
]
CHARACTERS = "    \n\n..,,''sΣéßÿİ語7\N{COMBINING ACUTE ACCENT}"
FRAGMENTS = [*WHITESPACE_CHARS, *CHARACTERS, "the", "The", "<|endoftext|>"]


def encode_with_reference_tokenizer(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_to_id_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("path", [COUNTING_TOKENIZER_PATH, PACKING_TOKENIZER_PATH])
def test_per_word_encoding_matches_full_text_encoding(spark, path):
    encoder = Encoder(spark, path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=400, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
        )
    )
    def assert_encodings_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode_to_id_lists(encoder, texts) == expected

    assert_encodings_match()


def test_encoding_is_unchanged_when_word_table_is_full(spark, monkeypatch):
    for name, value in {"SLOTS": 256, "MAX_WORDS": 200, "MAX_IDS": 500}.items():
        monkeypatch.setattr(word_table, name, value)
    encoder = Encoder(spark, COUNTING_TOKENIZER_PATH)
    texts = [text for _, text in ROWS]
    unbatched_ids = [encode_to_id_lists(encoder, [text])[0] for text in texts]
    assert (
        unbatched_ids
        == encode_to_id_lists(encoder, texts)
        == encode_with_reference_tokenizer(COUNTING_TOKENIZER_PATH, texts)
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(COUNTING_TOKENIZER_PATH)
    path = str(tmp_path / "stripping.json")
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(path)
    texts = [text for _, text in ROWS]
    assert encode_to_id_lists(
        Encoder(spark, path), texts
    ) == encode_with_reference_tokenizer(path, texts)


def test_length_profile_computes_totals_quantiles_and_truncated_totals(spark):
    rows = [*ROWS, EDGE_CASE_ROWS[-1]]
    lengths = sorted(
        map(
            len,
            encode_with_reference_tokenizer(
                COUNTING_TOKENIZER_PATH, [text for _, text in rows]
            ),
        )
    )
    docs_df = make_documents_df(spark, rows).withColumn("length", F.lit("other"))
    profile_df = compute_length_profile(
        compute_length_histogram(docs_df, COUNTING_TOKENIZER_PATH)
    )

    def compute_truncation_stats(limit):
        return sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths)

    profile_rows = profile_df.collect()
    assert {row.length: row.n_docs for row in profile_rows} == Counter(lengths)
    for row in profile_rows:
        assert (row.docs_longer, row.truncated_total) == compute_truncation_stats(
            row.length
        )
        assert (row.total_docs, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.quantile == sum(n <= row.length for n in lengths) / len(lengths)
    limits = [0, 1, 100, 2048, 10**9]
    assert sorted(
        map(tuple, compute_truncated_totals(profile_df, limits).collect())
    ) == [(limit, *compute_truncation_stats(limit)) for limit in limits]
    quantiles = [0.0, 0.1, 0.5, 0.99, 1.0]
    assert sorted(
        map(tuple, compute_length_quantiles(profile_df, quantiles).collect())
    ) == [
        (quantile, lengths[max(0, math.ceil(quantile * len(lengths)) - 1)])
        for quantile in quantiles
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        compute_length_profile(
            compute_length_histogram(
                make_documents_df(spark, []), COUNTING_TOKENIZER_PATH
            )
        ).count()
        == 0
    )
    assert (
        pack_documents(make_documents_df(spark, []), PACKING_TOKENIZER_PATH, 1).count()
        == 0
    )


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimises_the_sum_of_squares(sizes):
    def sum_of_squares(fill_levels):
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 12
        )

    windows = OpenWindows(12)
    fill_levels = [0] * len(sizes)
    for size in sizes:
        min_cost = min(
            sum_of_squares(
                [*fill_levels[:index], level + size, *fill_levels[index + 1 :]]
            )
            for index, level in enumerate(fill_levels)
            if level + size <= 12
        )
        window, offset = windows.place(size)
        assert offset == fill_levels[window]
        fill_levels[window] += size
        assert fill_levels[window] <= 12 and sum_of_squares(fill_levels) == min_cost


@pytest.mark.parametrize("slack", [0.03, 1])
def test_documents_round_trip_through_padded_sequences(spark, monkeypatch, slack):
    monkeypatch.setattr(arrays, "SLICE_BYTES", 2000)
    docs_df = make_documents_df(spark, ROWS).withColumns(
        {"lane": F.lit(0), "turn": F.lit("other")}
    )
    chunks_df = pack_documents(
        docs_df, PACKING_TOKENIZER_PATH, 1, 100, slack, lane_tokens=3000
    )
    sequences = {}
    for row in assemble_sequences(chunks_df, pad_id=7, capacity=100).collect():
        ids = sequences[row.sequence_id] = np.frombuffer(row.ids, "<u4").tolist()
        padding = 0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        assert row.n_tokens <= 100 and ids[row.n_tokens :] == [7] * padding
    chunk_rows = chunks_df.collect()
    actual = Counter(
        (row.doc_id, row.start + i, sequences[row.sequence_id][row.offset + i])
        for row in chunk_rows
        for i in range(row.length)
    )
    assert actual == Counter(
        (doc_id, pos, token)
        for (doc_id, _), ids in zip(
            ROWS,
            encode_with_reference_tokenizer(
                PACKING_TOKENIZER_PATH, [text for _, text in ROWS]
            ),
        )
        for pos, token in enumerate([*ids, 1])
    )
    assert slack < 1 or all(row.start % 100 == 0 for row in chunk_rows)
    reordered_df = docs_df.sortWithinPartitions("text").checkpoint()
    repacked_df = pack_documents(
        reordered_df, PACKING_TOKENIZER_PATH, 1, 100, slack, lane_tokens=3000
    )
    assert to_sorted_tuples(repacked_df.coalesce(1).collect()) == to_sorted_tuples(
        chunk_rows
    )


def test_queries_on_sample_documents(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    ids_by_doc = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            texts,
            encode_with_reference_tokenizer(PACKING_TOKENIZER_PATH, texts.values()),
        )
    }
    sequence_lengths = defaultdict(int)
    for row in queries.packed_sequences(spark, sample_dir).orderBy("offset").collect():
        chunk = np.array(
            ids_by_doc[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(chunk),
            len(ids_by_doc[row.doc_id]),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) == sum(map(len, ids_by_doc.values()))
    assert sum(sequence_lengths.values()) / (2048 * len(sequence_lengths)) > 0.97
    expected_total = sum(
        map(
            len,
            encode_with_reference_tokenizer(COUNTING_TOKENIZER_PATH, texts.values()),
        )
    )
    assert (
        queries.token_lengths(spark, sample_dir).first().total_tokens == expected_total
    )
