"""Detect license notices using the Dice coefficient of word bigrams, without Python UDFs.

Each sentence, line and paragraph, as well as the full document, is compared against templates.
Two filters prune most comparisons without false negatives. Size filter: to reach a threshold ``t``,
a passage needs between ``t / (2 - t)`` and ``(2 - t) / t`` times as many bigrams as the template.
Keyword filter: it must also contain at least ``t / (2 - t)`` of the template's bigrams, so it must
contain at least one of the template's longest words.

A notice may also be part of a passage or span several. Each template is therefore also compared
against every sliding window of the same length that starts with one of its bigrams, regardless of
passage boundaries.
"""

import json
import math
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewtide.cluster import broadcast_if_small
from reviewtide.llm.license_texts import build_standard_templates

# Matches a copyright statement in lowercased text. The end of the holder's name is ambiguous, so a
# match may include a license notice too. Texts are therefore scanned with and without the match.
COPYRIGHT_PATTERN = r"(?:\bcopyright|©)[ ©(c)]*\d{4}[^\n]*?(?:\. |(?=\n| all rights|$))"
# Sentence, line and paragraph delimiters. A line with no words separates paragraphs.
PASSAGE_DELIMITERS = (r"[.!?]\s", r"[.!?]\s|\n", r"\n", r"\n[^\p{L}\p{N}\n]*\n")
# English words that are too common to be selective keywords.
STOP_WORDS = frozenset("a and by for in is it of or that the this to with".split())
TOLERANCE = 1e-9
# Stride, in words, of the overlapping blocks that windows are sliced from. Keeps rows small.
BLOCK_WORDS = 256


def find_notices(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return the best ``license`` and ``dice`` score per ``doc_id`` and normalized ``notice``.

    Only whole passages are matched; use :func:`find_embedded_notices` for other notices.

    ``templates`` holds ``(license, text)`` pairs and defaults to the standard templates. Case and
    punctuation are ignored, and copyright statements never lower a text's best ``dice``. Ties are
    broken by license name in ascending order. Null and single-word texts produce no
    matches.
    """
    min_overlap = _min_overlap_ratio(threshold)
    templates_df = _tokenize_templates(docs.sparkSession, templates)
    pattern = _build_keyword_pattern(
        [row.words for row in templates_df.collect()], min_overlap
    )

    parts = F.concat(
        F.array("text"), *(F.split("text", sep) for sep in PASSAGE_DELIMITERS)
    )
    candidates = F.filter(F.array_distinct(parts), lambda part: part.rlike(pattern))
    passages = (
        _filter_texts_by_keyword(docs, pattern)
        .select("doc_id", F.explode(F.transform(candidates, _tokenize)).alias("words"))
        .filter(F.size("words") > 1)
        .withColumn("bigrams", _distinct_bigrams(F.col("words")))
        .withColumn("band", _size_band(F.size("bigrams")))
    )
    size = F.size("bigrams")
    template_size = F.size("template")
    dice = 2 * F.size(F.array_intersect("bigrams", "template")) / (size + template_size)
    return (
        passages.join(
            broadcast_if_small(_explode_by_size_band(templates_df, min_overlap)), "band"
        )
        .filter(size.between(F.col("min_size"), F.col("max_size")))
        .select(
            "doc_id",
            F.array_join("words", " ").alias("notice"),
            "license",
            dice.alias("dice"),
        )
        .filter(F.col("dice") >= threshold - TOLERANCE)
        .groupBy("doc_id", "notice")
        .agg(*_best_match_aggs())
    )


def find_embedded_notices(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``doc_id``, ``license`` and ``dice`` for each sliding window that matches a template.

    Related licenses share most of their text, so a window is dropped if at least half of it
    overlaps a better match. Takes the same arguments as :func:`find_notices`.
    """
    min_overlap = _min_overlap_ratio(threshold)
    templates_df = _tokenize_templates(docs.sparkSession, templates).filter(
        F.size("words") > 1
    )
    template_words = [row.words for row in templates_df.collect()]
    templates_by_length = templates_df.select(
        "license",
        (F.size("words") - 1).alias("length"),
        _distinct_bigrams(F.col("words")).alias("template"),
    )
    texts = _filter_texts_by_keyword(
        docs, _build_keyword_pattern(template_words, min_overlap)
    )
    n_shared = F.size(F.array_intersect("bigrams", "template"))
    first_bigram_matches = F.array_contains("template", F.col("bigrams")[0])
    dice = F.when(
        first_bigram_matches, 2 * n_shared / (F.col("size") + F.size("template"))
    )
    matches = (
        _find_candidate_windows(texts, template_words, min_overlap)
        .join(broadcast_if_small(templates_by_length), "length")
        .withColumn("dice", dice)
        .filter(F.col("dice") >= threshold - TOLERANCE)
        .groupBy("doc_id", "row", "start", "length")
        .agg(*_best_match_aggs())
    )
    return _suppress_overlapping_matches(matches).select("doc_id", "license", "dice")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Return each row's ``doc_id``, best ``license`` and ``dice``, and sorted ``licenses``.

    With no match, the last three are null, null and empty. Rows with the same id (including null)
    are treated as one document and all get the same result. Other columns are ignored.
    """
    matches_by_doc = (
        find_notices(docs, templates, threshold)
        .drop("notice")
        .unionByName(find_embedded_notices(docs, templates, threshold))
        .groupBy(F.col("doc_id").alias("holder"))
        .agg(
            *_best_match_aggs(),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    licenses = F.coalesce("licenses", F.array().cast("array<string>"))
    return (
        docs.select("doc_id")
        .join(matches_by_doc, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
        .select("doc_id", "license", "dice", licenses.alias("licenses"))
    )


def _min_overlap_ratio(threshold: float) -> float:
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    return threshold / (2 - threshold) - TOLERANCE


def _filter_texts_by_keyword(docs: DataFrame, pattern: str) -> DataFrame:
    candidates = docs.filter(F.lower("text").rlike(pattern))
    return candidates.select(
        "doc_id", F.explode(_normalized_variants("text")).alias("text")
    )


def _blocks(texts: DataFrame, overlap: int) -> DataFrame:
    """Split each text (``row``) into blocks of ordered bigrams (``pairs``), each at ``offset``."""
    words = F.col("words")
    last_index = F.size(words) - 2

    def build_block(offset: Column) -> Column:
        positions = F.sequence(
            offset, F.least(offset + BLOCK_WORDS + overlap, last_index)
        )
        bigrams = F.transform(
            positions, lambda pos: F.concat_ws(" ", words[pos], words[pos + 1])
        )
        return F.struct(offset.alias("offset"), bigrams.alias("pairs"))

    offsets = F.when(
        last_index >= 0, F.sequence(F.lit(0), last_index, F.lit(BLOCK_WORDS))
    )
    tokenized = texts.select(
        "doc_id", F.xxhash64("text").alias("row"), _tokenize("text").alias("words")
    )
    return tokenized.select(
        "doc_id", "row", F.inline(F.transform(offsets, build_block))
    )


def _find_candidate_windows(
    texts: DataFrame, template_words: list[list[str]], min_overlap: float
) -> DataFrame:
    """Return windows of each template ``length`` that contain enough template bigrams to match.

    ``size`` is the number of ``bigrams`` plus the number of positions past the end of the text.
    """
    vocabulary, min_hits_by_length = set(), {}
    for words in template_words:
        bigrams, length = {" ".join(pair) for pair in zip(words, words[1:])}, len(
            words
        ) - 1
        min_hits_by_length[length] = min(
            min_hits_by_length.get(length, length),
            max(1, math.ceil(min_overlap * len(bigrams))),
        )
        vocabulary |= bigrams
    window_specs = F.from_json(
        F.lit(json.dumps(list(min_hits_by_length.items()))), "array<array<int>>"
    )
    hit_positions = F.transform(
        "pairs", lambda pair, pos: F.when(pair.isin(sorted(vocabulary)), pos)
    )

    def find_window_starts(spec: Column) -> Column:
        length, min_hits = spec[0], spec[1]

        def has_enough_hits(pos: Column, hit_index: Column) -> Column:
            return (pos < BLOCK_WORDS) & (
                F.get("hits", hit_index + min_hits - 1) < pos + length
            )

        starts = F.filter("hits", has_enough_hits)
        return F.transform(
            starts, lambda pos: F.struct(pos.alias("at"), length.alias("length"))
        )

    pos, length = F.col("at"), F.col("length")
    n_past_end = F.greatest(pos + length - F.size("pairs"), F.lit(0))
    return (
        _blocks(texts, max(min_hits_by_length, default=0))
        .withColumn("hits", F.array_compact(hit_positions))
        .select("*", F.inline(F.flatten(F.transform(window_specs, find_window_starts))))
        .withColumn("bigrams", F.array_distinct(F.slice("pairs", pos + 1, length)))
        .withColumns(
            {"start": F.col("offset") + pos, "size": F.size("bigrams") + n_past_end}
        )
        .select("doc_id", "row", "start", "length", "bigrams", "size")
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Keep matches by descending Dice and length, unless a kept match covers half or more."""
    by_start = Window.partitionBy("doc_id", "row").orderBy("start", "length")
    prev_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = F.struct(-F.col("dice"), -F.col("length")).alias("rank")
    ranked = F.sort_array(
        F.collect_set(F.struct(rank, "license", "start", "end", "dice"))
    )

    def append_unless_covered(acc: Column, match: Column) -> Column:
        def covers_match(other: Column) -> Column:
            overlap = F.least(match.end, other.end) - F.greatest(
                match.start, other.start
            )
            return 2 * overlap >= match.end - match.start

        return F.when(F.exists(acc, covers_match), acc).otherwise(
            F.concat(acc, F.array(match))
        )

    return (
        matches.withColumn("end", F.col("start") + F.col("length"))
        .withColumn("is_apart", F.col("start") >= prev_max_end)
        .withColumn("chain", F.count_if("is_apart").over(by_start))
        .groupBy("doc_id", "row", "chain")
        .agg(ranked.alias("ranked"))
        .select(
            "doc_id",
            F.inline(
                F.aggregate("ranked", F.slice("ranked", 1, 1), append_unless_covered)
            ),
        )
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]] | None
) -> DataFrame:
    resolved_templates = build_standard_templates() if templates is None else templates
    pairs = F.from_json(
        F.lit(json.dumps(list(resolved_templates))), "array<array<string>>"
    )
    pairs_df = spark.range(1, numPartitions=1).select(F.explode(pairs))
    pair = F.col("col")
    normalized = pairs_df.select(
        pair[0].alias("license"), F.explode(_normalized_variants(pair[1])).alias("text")
    )
    return normalized.select("license", _tokenize("text").alias("words"))


def _normalized_variants(column: Column | str) -> Column:
    """Return the text with case and spelling normalized, with and without copyright statements."""
    text = F.regexp_replace(F.lower(column), "licence", "license")
    return F.array_distinct(
        F.array(text, F.regexp_replace(text, COPYRIGHT_PATTERN, " "))
    )


def _tokenize(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def _distinct_bigrams(words: Column) -> Column:
    n_bigrams = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, n_bigrams)
    right_words = F.slice(words, 2, n_bigrams)
    bigrams = F.zip_with(
        left_words, right_words, lambda left, right: F.concat_ws(" ", left, right)
    )
    return F.array_distinct(bigrams)


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size))


def _explode_by_size_band(templates: DataFrame, min_overlap: float) -> DataFrame:
    """Return each template's bigrams once per size band that could hold a matching passage."""
    size = F.size("template")
    min_size = F.ceil(size * min_overlap)
    max_size = F.floor(size / min_overlap)
    return (
        templates.filter(F.size("words") > 1)
        .select("license", _distinct_bigrams(F.col("words")).alias("template"))
        .withColumns({"min_size": min_size, "max_size": max_size})
        .withColumn(
            "band", F.explode(F.sequence(_size_band(min_size), _size_band(max_size)))
        )
    )


def _select_keywords(words: list[str], min_overlap: float) -> Iterator[str]:
    """Yield a template's longest words until the bigrams without them are too few to match."""
    remaining = set(zip(words, words[1:]))
    min_bigrams = max(1, min_overlap * len(remaining))
    for word in sorted(
        set(words), key=lambda word: (word in STOP_WORDS, -len(word), word)
    ):
        if len(remaining) < min_bigrams:
            return
        remaining = {bigram for bigram in remaining if word not in bigram}
        yield word


def _build_keyword_pattern(template_words: list[list[str]], min_overlap: float) -> str:
    """Build a regex that matches any keyword, accepting both "license" and "licence".

    Alternatives are grouped by first letter so that each letter is tested only once.
    """
    keywords = sorted(
        {
            word
            for words in template_words
            for word in _select_keywords(words, min_overlap)
        }
    )
    branches = (
        f"{initial}(?:{'|'.join(word[1:] for word in words)})"
        for initial, words in groupby(keywords, itemgetter(0))
    )
    return f"(?<![a-z])(?:{'|'.join(branches)})(?![a-z])".replace("icense", "icen[cs]e")


def _best_match_aggs() -> list[Column]:
    best_license = F.min_by("license", F.struct(-F.col("dice"), "license"))
    return [best_license.alias("license"), F.max("dice").alias("dice")]
