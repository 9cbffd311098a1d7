"""Detects benchmark items in training documents, including edited copies.

Uses seed-and-extend matching, with the items' rare word n-grams as seeds. Document n-grams are
joined to the seeds, and the passage around each hit is aligned with its item. Rarity is based on
the probability that an n-gram's words co-occur by chance, given their corpus frequencies. N-gram
frequencies would not work: an item that leaked a million times would look common.

Matching ignores case and punctuation. The benchmark needs ``item_id`` and ``text`` columns.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewtide.cluster import materialize_as_parquet
from reviewtide.llm.alignment import MATCH, Alignment, smith_waterman
from reviewtide.llm.arrays import (
    mix_hashes,
    sizes_to_offsets,
    offsets_to_parent_indices,
    split_batches_by_size,
)
from reviewtide.llm.hash_filter import HashFilter
from reviewtide.llm.words import split_normalized_words
from reviewtide.operators.fetching import lookup_join, anti_join
from reviewtide.operators.skew import look_up

Batches = Iterable[pa.RecordBatch]
NgramShape = tuple[int, ...]

SCORES_SCHEMA = (
    "item long, score long, similarity double, start_word long, end_word long"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and alignment scoring.

    A seed has ``seed_words`` words. It is rare if its surprisal is at least ``rare_bits`` and it
    occurs in at most ``rare_items`` items. The rarest ``sure_share`` of each item's n-grams are
    always used as well, so that every item has seeds.

    A seed may skip up to ``skipped_words`` words, in both the item and the document. Every
    alignment that scores over 4 has three matching words with at most three others between them,
    so by default a copy is missed only if none of those skip-grams is rare enough to be a seed.

    A matching word scores 2, and a substitution, insertion or deletion costs 1. A match must reach
    ``min_similarity`` of the item's maximum score. That threshold is at least the score of
    ``min_words`` words (or of the whole item, if shorter) and at most that of ``sure_words`` words.
    """

    seed_words: int = 3
    rare_bits: float = 28
    rare_items: int = 8
    sure_share: float = 1 / 3
    min_similarity: float = 0.5
    min_words: int = 8
    sure_words: int = 13
    skipped_words: int = 3

    def shapes(self) -> list[NgramShape]:
        """Return every skip-gram shape of a seed, as word offsets from its first word."""
        tail_offsets = combinations(
            range(1, self.seed_words + self.skipped_words), self.seed_words - 1
        )
        return [(0, *offsets) for offsets in tail_offsets]

    def needed_score(self, item_length: int) -> int:
        required_words = max(
            self.min_similarity * item_length, min(self.min_words, item_length)
        )
        return math.ceil(MATCH * min(required_words, self.sure_words))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document and benchmark item, with their best alignment.

    The alignment has a ``score``, a ``similarity`` of up to 1, and spans the document's words from
    ``start_word`` to ``end_word`` (exclusive). Null texts and items shorter than a seed never
    match. Rows with the same id and text are deduplicated. Other columns are ignored.
    """
    return _compute_leaks(docs, benchmark, config).drop("row")


def assess_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, match count ``n_items`` and best match."""
    leak = F.struct("similarity", "score", "item_id", "start_word", "end_word")
    summary = (
        _compute_leaks(docs, benchmark, config)
        .groupBy(F.struct("doc_id", "row").alias("key"))
        .agg(F.count("*").alias("n_items"), F.max(leak).alias("best"))
    )
    doc_keys = docs.select(F.struct("doc_id", _row_key(docs).alias("row")).alias("key"))
    return doc_keys.join(summary, "key", "left").select(
        "key.doc_id",
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.*",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark item, preserving all columns."""
    leaks = _compute_leaks(docs, benchmark, config).select("doc_id", "row")
    return anti_join(docs, leaks, [docs["doc_id"], _row_key(docs)])


def _row_key(docs: DataFrame) -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    valid_text = F.make_valid_utf8("text").alias("text")
    texts = docs.select("doc_id", _row_key(docs).alias("row"), valid_text)
    keyed_items = benchmark.select(
        F.xxhash64("item_id", "text").alias("item"), "item_id", valid_text
    )
    items = materialize_as_parquet(_hash_item_words(keyed_items.distinct()), "items")
    seeds = materialize_as_parquet(
        _select_rare_seeds(items, _compute_word_surprisal(texts, items), config),
        "seeds",
    )

    hits = look_up(
        _find_candidate_hits(texts, seeds, config.shapes()), seeds, "seed", "row"
    )
    pairs = hits.groupBy("row", "item").agg(
        F.collect_set(F.col("position") - F.col("item_position")).alias("origins")
    )
    candidates = (
        look_up(pairs, items.select("item", "words"), "item", "row")
        .groupBy("row")
        .agg(F.collect_list(F.struct("item", "words", "origins")).alias("candidates"))
    )
    candidate_docs = lookup_join(
        texts, materialize_as_parquet(candidates, "candidates"), ["row"]
    )
    alignments = materialize_as_parquet(
        _align_candidates(candidate_docs, config).distinct(), "alignments"
    )
    leaks = look_up(alignments, items.select("item", "item_id"), "item", "row")
    return leaks.select("doc_id", "item_id", *alignments.drop("doc_id", "item").columns)


def _hash_item_words(items: DataFrame) -> DataFrame:
    """Replace each item's ``text`` with a ``words`` array of word hashes."""

    def hash_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            hashes = pa.ListArray.from_arrays(words.offsets, words.hashes().view("i8"))
            yield batch.drop_columns("text").append_column("words", hashes)

    words_schema = StructType.fromDDL("words array<long>")
    return items.mapInArrow(
        hash_words, StructType([*items.drop("text").schema, *words_schema])
    )


def _hash_ngrams(hashes: np.ndarray, shape: NgramShape) -> np.ndarray:
    """Hash the n-gram at each position. The same words give the same hash regardless of shape."""
    count = max(0, len(hashes) - shape[-1])
    combined = hashes[:count]
    for offset in shape[1:]:
        combined = mix_hashes(combined) + hashes[offset : offset + count]
    return combined.view(np.int64)


def _extract_item_ngrams(items: DataFrame, shapes: list[NgramShape]) -> DataFrame:
    """Explode the items into n-grams of every ``shape``, with one row per ``word`` of each."""

    def explode_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "words"):
            words = batch["words"].flatten().to_numpy()
            offsets = sizes_to_offsets(np.diff(batch["words"].offsets))
            item_indices = offsets_to_parent_indices(offsets)
            for shape_id, shape in enumerate(shapes):
                starts = np.flatnonzero(
                    np.arange(len(words)) + shape[-1] < offsets[item_indices + 1]
                )
                ngram_columns = {
                    "item": batch["item"].take(item_indices[starts]),
                    "item_position": starts - offsets[item_indices[starts]],
                    "shape": np.full(len(starts), shape_id),
                    "seed": _hash_ngrams(words.view(np.uint64), shape)[starts],
                }
                for word_offset in shape:
                    yield pa.record_batch(
                        ngram_columns | {"word": words[starts + word_offset]}
                    )

    schema = "item long, item_position long, shape long, seed long, word long"
    return items.select("item", "words").mapInArrow(explode_ngrams, schema)


def _compute_word_surprisal(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of each benchmark ``word`` that occurs in the corpus."""
    word_filter = HashFilter(items.select(F.explode("words").alias("word")), "word")

    def count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            hashes = words.vocabulary_hashes().view(np.int64)
            candidate_indices = word_filter.admitted(hashes)
            counts = np.bincount(words.codes, minlength=len(hashes))
            yield pa.record_batch(
                {"word": hashes[candidate_indices], "n": counts[candidate_indices]}
            )
            yield pa.record_batch(
                {"word": pa.nulls(1, pa.int64()), "n": [len(words.codes)]}
            )

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    word_counts = materialize_as_parquet(
        partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "word-counts"
    )
    total_words = sum(
        row.n for row in word_counts.filter(F.col("word").isNull()).collect()
    )
    return word_counts.dropna().select(
        "word", F.log2(F.try_divide(F.lit(total_words), "n")).alias("bits")
    )


def _select_rare_seeds(
    items: DataFrame, surprisal: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select as seeds the n-grams that are rare among those of the same shape."""
    # An n-gram with a word missing from the corpus can never match, so drop it before ranking.
    scored_ngrams = materialize_as_parquet(
        look_up(_extract_item_ngrams(items, config.shapes()), surprisal, "word", "seed")
        .groupBy("item", "item_position", "shape", "seed")
        .agg(F.round(F.sum("bits"), 6).alias("bits"), F.count("bits").alias("n_seen"))
        .filter(F.col("n_seen") == config.seed_words)
        .withColumn("phrase", F.xxhash64("shape", "seed")),
        "n-grams",
    )
    items_per_phrase = scored_ngrams.groupBy("phrase").agg(
        F.count_distinct("item").alias("n_items")
    )
    common_phrases = materialize_as_parquet(
        items_per_phrase.filter(F.col("n_items") > config.rare_items), "stock-phrases"
    )
    item_shape_window = Window.partitionBy("item", "shape")
    rarity_window = item_shape_window.orderBy(
        F.asc_nulls_first("n_items"), F.desc("bits")
    )
    is_rare = F.col("n_items").isNull() & (F.col("bits") >= config.rare_bits)
    return (
        look_up(scored_ngrams, common_phrases, "phrase", "item", "left")
        .withColumn("rank", F.percent_rank().over(rarity_window))
        .filter(is_rare | (F.col("rank") <= config.sure_share))
        .select("seed", "item", "item_position")
    )


def _find_candidate_hits(
    texts: DataFrame, seeds: DataFrame, shapes: list[NgramShape]
) -> DataFrame:
    """Return the ``position`` of each corpus n-gram that may match a ``seed``."""
    seed_filter = HashFilter(seeds, "seed")

    def scan_ngrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            hashes = words.hashes()
            for shape in shapes:
                ngram_hashes = _hash_ngrams(hashes, shape)
                starts = seed_filter.admitted(ngram_hashes)
                row_indices = words.offsets.searchsorted(starts, "right") - 1
                hits = {
                    "row": batch["row"].take(row_indices),
                    "position": starts - words.offsets[row_indices],
                }
                yield pa.record_batch(hits | {"seed": ngram_hashes[starts]}).filter(
                    starts + shape[-1] < words.offsets[row_indices + 1]
                )

    return texts.select("row", "text").mapInArrow(
        scan_ngrams, "row long, position long, seed long"
    )


def _align_candidates(candidate_docs: DataFrame, config: MatchConfig) -> DataFrame:
    def align_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = split_normalized_words(batch["text"])
            doc_words = np.split(words.hashes().view(np.int64), words.offsets[1:-1])
            matches = []
            for row_index, candidates in enumerate(batch["candidates"]):
                for candidate in candidates:
                    item_words = candidate["words"].values.to_numpy()
                    best = _find_best_alignment(
                        item_words,
                        doc_words[row_index],
                        candidate["origins"].values.to_numpy(),
                    )
                    if best.score >= config.needed_score(len(item_words)):
                        similarity = best.score / (MATCH * len(item_words))
                        item_key = candidate["item"].as_py()
                        matches.append(
                            (
                                row_index,
                                item_key,
                                best.score,
                                similarity,
                                best.start,
                                best.end,
                            )
                        )
            if matches:
                row_indices, *score_columns = map(pa.array, zip(*matches))
                doc_keys = batch.select(["doc_id", "row"]).take(row_indices)
                yield pa.record_batch(
                    [*doc_keys.columns, *score_columns], names=schema.names
                )

    schema = StructType(
        [
            *candidate_docs.select("doc_id", "row").schema,
            *StructType.fromDDL(SCORES_SCHEMA),
        ]
    )
    return candidate_docs.mapInArrow(align_batches, schema)


def _find_best_alignment(
    item_words: np.ndarray, doc_words: np.ndarray, candidate_starts: np.ndarray
) -> Alignment:
    """Return the item's best local alignment near the start positions implied by its seed hits."""
    candidate_starts = np.sort(candidate_starts)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        candidate_starts,
        np.flatnonzero(np.diff(candidate_starts) > 3 * len(item_words)) + 1,
    ):
        window_start = max(0, int(cluster[0]) - len(item_words))
        score, start, end = smith_waterman(
            item_words, doc_words[window_start : cluster[-1] + 2 * len(item_words)]
        )
        if score > best.score:
            best = Alignment(score, window_start + start, window_start + end)
    return best
