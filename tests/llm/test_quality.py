import math
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from reviewtide.llm import queries
from reviewtide.llm.quality import (
    assess_quality,
    filter_by_quality,
    fit_language_profiles,
)
from reviewtide.llm.queries_sql import BASE_QUALITY_COUNTS_SQL
from reviewtide.llm.text_measures import CHARACTER_CLASSES, character_class
from tests.llm.corpora import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    make_documents_df,
    to_sorted_tuples,
    generate_text,
)

TO_GREEK = str.maketrans("abdefghiklmnorstuz", "αβδεφγηικλμνορστυζ")
LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
WORDS = generate_text(99, 300).split()
# Synthetic low-quality documents.
LOW_QUALITY_TEXTS = [
    " ".join(WORDS).upper(),
    " | ".join(WORDS),
    " ".join(f"{word}$$$" for word in WORDS),
    " ".join(word for word in WORDS if word not in COMMON_WORDS),
    " ".join(str(i**3) for i in range(200)),
    " ".join(WORDS[:40] * 3),
    " ".join(WORDS[:49]),
]
HIGH_QUALITY_TEXTS = [
    " ".join(WORDS),
    " ".join(WORDS[:50]),
    generate_text(98, 200).translate(TO_GREEK),
]


@pytest.fixture(scope="module")
def references(spark):
    rows = [(generate_text(seed, 200), "xx") for seed in range(30)] + [
        (text, "xx") for text in LOW_QUALITY_TEXTS
    ]
    rows += [(generate_text(seed, 200).translate(TO_GREEK), None) for seed in range(12)]
    rows += [(LOW_QUALITY_TEXTS[0], "rare"), (None, "xx")]
    return fit_language_profiles(
        make_documents_df(spark, rows, "text string, lang string")
    )


def compute_jensen_shannon_distance(observed, reference):
    def kl_divergence_to_mixture(distribution):
        return sum(
            p * math.log2(2 * p / (a + b))
            for p, a, b in zip(distribution, observed, reference)
            if p
        )

    return math.sqrt(
        (kl_divergence_to_mixture(observed) + kl_divergence_to_mixture(reference)) / 2
    )


def test_language_profiles_ignore_low_quality_outliers(references):
    assert [profile.lang for profile in references] == ["xx", "und"]
    assert set(COMMON_WORDS) <= set(references[0].word_shares)
    assert "|" not in references[0].word_shares
    class_freqs = dict(zip(CHARACTER_CLASSES, references[0].class_shares))
    assert class_freqs["upper"] == class_freqs["other"] == 0


def test_filter_keeps_only_high_quality_documents(spark, references):
    docs_df = make_documents_df(
        spark, enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)
    ).withColumn("kept", F.lit("mine"))
    actual = filter_by_quality(docs_df, references).collect()
    assert sorted(actual) == [(*row, "mine") for row in enumerate(HIGH_QUALITY_TEXTS)]


def test_distances_use_nearest_language_profile(spark, references):
    latin_row, _, greek_row = sorted(
        assess_quality(
            make_documents_df(spark, enumerate(HIGH_QUALITY_TEXTS)), references
        ).collect()
    )
    assert (latin_row.nearest_lang, greek_row.nearest_lang) == ("xx", "und")
    class_counts = Counter(map(character_class, HIGH_QUALITY_TEXTS[0]))
    profile = references[0]
    class_freqs = [
        class_counts[name] / len(HIGH_QUALITY_TEXTS[0]) for name in CHARACTER_CLASSES
    ]
    assert latin_row.char_distance == pytest.approx(
        compute_jensen_shannon_distance(class_freqs, profile.class_shares)
    )
    word_counts = Counter(word.strip(".") for word in WORDS)
    doc_freqs = [word_counts[word] / 300 for word in profile.word_shares]
    profile_freqs = profile.word_shares.values()
    expected = compute_jensen_shannon_distance(
        [*doc_freqs, 1 - sum(doc_freqs)], [*profile_freqs, 1 - sum(profile_freqs)]
    )
    assert latin_row.word_distance == pytest.approx(expected)


def test_applies_only_base_rules_to_languages_too_small_to_profile(spark):
    rows = [(seed, generate_text(seed, 200), "xx") for seed in range(12)]
    rows += [
        (20, HIGH_QUALITY_TEXTS[2], "el"),
        (21, HIGH_QUALITY_TEXTS[2], None),
        (22, LOW_QUALITY_TEXTS[0], "xx"),
        (23, LOW_QUALITY_TEXTS[-1], "el"),
    ]
    docs_df = make_documents_df(spark, rows, LABELLED_DOCUMENT_SCHEMA)
    profiles = fit_language_profiles(docs_df)
    assert {row.doc_id for row in filter_by_quality(docs_df, profiles).collect()} == {
        *range(12),
        20,
        21,
    }
    unscored_rows = (
        assess_quality(docs_df, profiles).filter("nearest_lang IS NULL").collect()
    )
    assert {row.doc_id for row in unscored_rows} == {20, 21, 23}


def test_fits_profiles_for_hundreds_of_languages(spark):
    rows = [(seed, generate_text(seed, 100), f"l{seed % 300}") for seed in range(3300)]
    greek_texts = [generate_text(seed, 200).translate(TO_GREEK) for seed in range(10)]
    rows += [(-i, text, "zz") for i, text in enumerate(greek_texts, start=1)]
    rows += [
        (-11, HIGH_QUALITY_TEXTS[2], "l0"),
        (-12, HIGH_QUALITY_TEXTS[2].upper(), "zz"),
    ]
    docs_df = make_documents_df(spark, rows, LABELLED_DOCUMENT_SCHEMA)
    profiles = fit_language_profiles(docs_df)
    passing_rows = (
        assess_quality(docs_df.filter("doc_id < 0"), profiles).filter("kept").collect()
    )
    assert {row.doc_id: row.nearest_lang for row in passing_rows} == dict.fromkeys(
        range(-11, 0), "zz"
    )
    assert len(profiles) == 301


def test_base_counts_match_reference_sql(spark, sample_dir):
    repetitive_texts = ["a\n\na\n \n \na \r\na \r\na", "x x x x", "x x x"]
    texts = [text for _, text in EDGE_CASE_ROWS] + LOW_QUALITY_TEXTS + repetitive_texts
    edge_cases_df = make_documents_df(
        spark, [(-i, text) for i, text in enumerate(texts, start=1)]
    )
    docs_df = edge_cases_df.union(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"]
    )
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.toArrow())
        expected = connection.sql(BASE_QUALITY_COUNTS_SQL).fetchall()
    actual = assess_quality(docs_df, []).collect()
    assert to_sorted_tuples(row[:7] for row in actual) == to_sorted_tuples(expected)
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in actual
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_assesses_every_edge_case_row(spark, references, rows):
    docs_df = make_documents_df(spark, rows).withColumn("lang", F.lit(None))
    assert fit_language_profiles(docs_df) == []
    actual = assess_quality(docs_df, references).select("doc_id", "kept").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, len(text or "") > 99) for doc_id, text in rows
    )


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assessed_df = queries.document_quality(spark, sample_dir)
    labelled_df = assessed_df.filter("NOT base_failed").join(labels_df, "doc_id")
    pass_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.99 and pass_rate_by_label[0] < 0.1
