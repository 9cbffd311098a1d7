"""Quality rules that compare each document against per-language reference profiles.

A text is described by two histograms: its character classes and its use of a language's most
frequent words. Menus, all-caps text, symbol noise and keyword lists are far from every language in
at least one of them. Profiles are fitted from a corpus, so no language needs a stop word list.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize_as_parquet
from reviewtide.llm.arrays import offsets_to_parent_indices, split_batches_by_size
from reviewtide.llm.text_measures import (
    CHARACTER_CLASSES,
    normalize_words,
    compute_base_counts,
    count_character_classes,
    jensen_shannon_distance,
    count_listed_words,
)
from reviewtide.llm.words import split_words
from reviewtide.operators.ordering import salted_top_n_per_group

ASSESSMENT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, nearest_lang string, char_distance double, "
    "word_distance double"
)
UNDETERMINED_LANGUAGE = "und"


@dataclass(frozen=True)
class DistanceRule:
    """Limit an ``n``-item histogram's distance from its profile to ``sqrt(limit**2 + noise / n)``.

    ``noise`` allows for sampling error in small samples. The rule is skipped below ``min_items``.
    """

    limit: float
    noise: float
    min_items: int

    def strain(self, distance: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return each distance as a ratio of the maximum allowed distance."""
        max_distance = np.sqrt(self.limit**2 + self.noise / np.maximum(n, 1))
        return np.where(n >= self.min_items, distance / max_distance, 0)


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 50
    max_repeat_percent: int = 50
    characters: DistanceRule = DistanceRule(limit=0.17, noise=15, min_items=200)
    common_words: DistanceRule = DistanceRule(limit=0.2, noise=5, min_items=60)


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of character classes and common words in one language."""

    lang: str
    class_shares: tuple[float, ...]
    word_shares: dict[str, float]


def fit_language_profiles(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    n_common_words: int = 20,
    min_docs: int = 10,
) -> list[LanguageProfile]:
    """Fit one profile per ``lang`` from all documents that meet the minimum word count.

    Every language with at least ``min_docs`` such documents gets a profile, whose size does not
    grow with the corpus. A null ``lang`` is treated as the language ``und``. Character classes use
    the median share, so a minority of junk documents does not bias the profile.
    """
    texts = docs.select(
        _language_column().alias("lang"), _valid_utf8_text().alias("text")
    )

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield from _count_by_language(batch, rules.min_words)

    term_counts = texts.mapInArrow(
        count_terms, "lang string, term string, permille long, n long"
    )
    aggregated = term_counts.groupBy("lang", "term", "permille").agg(
        F.sum("n").alias("n")
    )
    term_counts = materialize_as_parquet(aggregated, "terms")
    is_word = F.col("permille").isNull()
    medians = [
        F.percentile(F.when(F.col("term") == name, F.col("permille")), 0.5, F.col("n"))
        for name in CHARACTER_CLASSES
    ]
    languages = (
        term_counts.groupBy("lang")
        .agg(
            (F.sum(F.when(~is_word, F.col("n"))) / len(CHARACTER_CLASSES)).alias(
                "n_docs"
            ),
            F.sum(F.when(is_word, F.col("n"))).alias("n_words"),
            F.array(*medians).alias("medians"),
        )
        .filter(F.col("n_docs") >= min_docs)
    )
    words = term_counts.filter(is_word & F.col("term").rlike(r"^[\p{L}\p{M}]+$"))
    languages = materialize_as_parquet(languages, "languages")
    words = words.join(languages, "lang", "left_semi")
    top_words = defaultdict(dict)
    for row in salted_top_n_per_group(
        words, ["lang"], [F.desc("n"), "term"], n_common_words
    ).collect():
        top_words[row.lang][row.term] = row.n
    return [
        LanguageProfile(
            row.lang,
            tuple(median / max(sum(row.medians), 1) for median in row.medians),
            {word: n / row.n_words for word, n in sorted(top_words[row.lang].items())},
        )
        for row in sorted(languages.collect(), key=lambda row: (-row.n_docs, row.lang))
    ]


def assess_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each ``doc_id`` with counts, distances and quality flags from ``text`` and ``lang``.

    Words are split on ASCII whitespace; a null text has none. ``word_chars`` counts their
    characters, ``n_symbols`` the characters in ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines
    that duplicate an earlier line, and ``n_repeat_words`` the words in repeated word trigrams.
    ``base_failed`` flags texts with too few words or too many repeated words.

    Any other text is ``kept`` if it passes both distance rules for some language, regardless of its
    label. Distances are reported for that ``nearest_lang``. They are null if the text has no words
    or its ``lang`` has no profile; then only the base rules apply, because other languages' profiles
    are not a valid baseline. Without a ``lang`` column, every text is assumed to be in one of the
    profiled languages, if there are any. Other columns are ignored.
    """
    assessed = docs.select(
        "doc_id", _assessment_column(docs, profiles, rules).alias("assessment")
    )
    return assessed.select("doc_id", "assessment.*")


def filter_by_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with all columns and without a shuffle."""
    return docs.filter(_assessment_column(docs, profiles, rules)["kept"])


def _language_column() -> Column:
    return F.make_valid_utf8(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANGUAGE))
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def _count_by_language(
    batch: pa.RecordBatch, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield per-language word counts and document counts for each character class share."""
    words = normalize_words(split_words(batch["text"]))
    long_enough = np.diff(words.offsets) >= max(1, min_words)
    languages = batch["lang"].dictionary_encode()
    doc_lang_ids = languages.indices.to_numpy().astype(np.int64)

    def build_batch(
        lang_ids: np.ndarray, terms: pa.Array, permille, counts: np.ndarray
    ) -> pa.RecordBatch:
        columns = [languages.dictionary.take(lang_ids), terms, permille, counts]
        return pa.record_batch(columns, names=["lang", "term", "permille", "n"])

    doc_indices = offsets_to_parent_indices(words.offsets)
    vocab_size = max(1, len(words.vocabulary))
    keys = (doc_lang_ids[doc_indices] * vocab_size + words.codes)[
        long_enough[doc_indices]
    ]
    keys, counts = np.unique(keys, return_counts=True)
    terms = words.vocabulary.take(keys % vocab_size)
    yield build_batch(
        keys // vocab_size, terms, pa.nulls(len(keys), pa.int64()), counts
    )

    class_counts = count_character_classes(batch["text"])[long_enough]
    permille = np.rint(
        1000 * class_counts / class_counts.sum(axis=1, keepdims=True)
    ).astype(np.int64)
    for name, shares in zip(CHARACTER_CLASSES, permille.T):
        keys, counts = np.unique(
            doc_lang_ids[long_enough] * 1001 + shares, return_counts=True
        )
        yield build_batch(
            keys // 1001, pa.array([name] * len(keys), terms.type), keys % 1001, counts
        )


def _assessment_column(
    docs: DataFrame, profiles: Sequence[LanguageProfile], rules: QualityRules
) -> Column:
    @F.arrow_udf(ASSESSMENT_SCHEMA)
    def assessment(texts: pa.Array, langs: pa.Array) -> pa.Array:
        batches = split_batches_by_size(
            [pa.record_batch({"text": texts, "lang": langs})]
        )
        return pa.concat_arrays(
            [_assess_batch(*batch.columns, profiles, rules) for batch in batches]
        )

    has_lang_column = "lang" in map(str.lower, docs.columns)
    return assessment(
        _valid_utf8_text(),
        _language_column() if has_lang_column else F.lit(None).cast("string"),
    )


def _assess_batch(
    texts: pa.Array,
    langs: pa.Array,
    profiles: Sequence[LanguageProfile],
    rules: QualityRules,
) -> pa.StructArray:
    words = split_words(texts)
    counts = compute_base_counts(texts, words)
    n_words = counts["n_words"]
    is_repetitive = 100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive

    class_counts = count_character_classes(texts)
    counts_by_profile = count_listed_words(
        normalize_words(words), [list(profile.word_shares) for profile in profiles]
    )
    nearest_index = np.zeros(len(texts), np.int64)
    best_score = np.full(len(texts), np.inf)
    char_distance, word_distance = np.zeros((2, len(texts)))
    for index, (profile, word_counts) in enumerate(zip(profiles, counts_by_profile)):
        shares = list(profile.word_shares.values())
        word_js_distance = jensen_shannon_distance(
            np.column_stack([word_counts, n_words - word_counts.sum(axis=1)]),
            np.array([*shares, max(0, 1 - sum(shares))]),
        )
        char_js_distance = jensen_shannon_distance(
            class_counts, np.array(profile.class_shares)
        )
        max_ratio = np.maximum(
            rules.characters.strain(char_js_distance, class_counts.sum(axis=1)),
            rules.common_words.strain(word_js_distance, n_words),
        )
        # If a text passes both rules for several languages, choose the smallest word distance.
        score = np.where(max_ratio <= 1, np.minimum(word_js_distance, 1), max_ratio)
        is_nearer = score < best_score
        nearest_index[is_nearer], best_score[is_nearer] = index, score[is_nearer]
        char_distance[is_nearer], word_distance[is_nearer] = (
            char_js_distance[is_nearer],
            word_js_distance[is_nearer],
        )

    profile_langs = pa.array([profile.lang for profile in profiles], pa.string())
    is_supported = pc.or_(langs.is_null(), pc.is_in(langs, profile_langs)).to_numpy(
        zero_copy_only=False
    )
    is_unscored = (n_words == 0) | ~is_supported | (not profiles)
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (is_unscored | (best_score <= 1)),
        "nearest_lang": profile_langs.take(pa.array(nearest_index, mask=is_unscored)),
        "char_distance": pa.array(char_distance, mask=is_unscored),
        "word_distance": pa.array(word_distance, mask=is_unscored),
    }
    return pa.record_batch(counts | result_columns).to_struct_array()
