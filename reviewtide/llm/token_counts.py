"""Exact token statistics for a corpus, derived from a single histogram of document lengths.

The corpus is tokenized once. ``n`` tokens allow at most ``sqrt(2 n) + 1`` distinct lengths, so the
histogram is tiny, and all other statistics come from its suffix sums without rescanning the text.
"""

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize
from reviewtide.llm.arrays import split_batches_by_size
from reviewtide.llm.tokens import Encoder
from reviewtide.operators.ordering import SLICE_COL, add_running_totals

LENGTHS_PER_SLICE = 256


def compute_length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the rows (``n_docs``) for each ``length`` in tokens.

    Null and empty texts have length 0, and duplicate rows are all counted. Only ``text`` is read.
    Histograms of several corpora can be unioned and passed to :func:`compute_length_profile`.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def count_lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            _, offsets = encoder.encode(batch["text"])
            lengths, counts = np.unique(np.diff(offsets), return_counts=True)
            yield pa.record_batch({"length": lengths, "n_docs": counts})

    return _sum_by_length(
        docs.select("text").mapInArrow(count_lengths, "length long, n_docs long")
    )


def compute_length_profile(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for each distinct ``length``, treated as a context limit.

    ``docs_longer`` counts the documents over the limit and ``tokens_in_longer`` their tokens.
    Truncating them leaves ``truncated_total`` of the corpus's ``total_tokens``. ``quantile`` is the
    fraction of ``total_docs`` within the limit. An empty corpus produces no rows.
    """
    counts_df = materialize(_sum_by_length(histogram)).withColumns(
        {
            "tokens": F.col("length") * F.col("n_docs"),
            SLICE_COL: -F.floor(F.col("length") / LENGTHS_PER_SLICE),
        }
    )
    running_totals_df = add_running_totals(
        counts_df, [], [F.desc("length")], ["n_docs", "tokens"]
    )
    docs_longer = F.col("n_docs_before")
    total_docs = F.col("n_docs_total")
    excess_tokens = F.col("tokens_before") - F.col("length") * docs_longer
    return running_totals_df.select(
        "length",
        "n_docs",
        docs_longer.alias("docs_longer"),
        F.col("tokens_before").alias("tokens_in_longer"),
        (F.col("tokens_total") - excess_tokens).alias("truncated_total"),
        ((total_docs - docs_longer) / total_docs).alias("quantile"),
        total_docs.alias("total_docs"),
        F.col("tokens_total").alias("total_tokens"),
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` that covers at least each ``share`` (0 to 1) of documents."""
    decimal_probabilities = F.array(
        *(F.lit(Decimal(str(probability))) for probability in probabilities)
    )
    docs_within_limit = F.col("total_docs") - F.col("docs_longer")
    return (
        profile.withColumn("share", F.explode(decimal_probabilities))
        .filter(docs_within_limit >= F.col("share") * F.col("total_docs"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )


def compute_truncated_totals(profile: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_longer`` and ``truncated_total`` for each given ``context_limit``."""
    limit = F.col("context_limit")
    length = F.col("length")

    def total_above_limit(suffix_sum):
        return F.max(F.when(length > limit, suffix_sum).otherwise(0))

    docs_longer = total_above_limit(F.col("docs_longer") + F.col("n_docs"))
    tokens_in_longer = total_above_limit(
        F.col("tokens_in_longer") + length * F.col("n_docs")
    )
    return (
        profile.withColumn(
            "context_limit", F.explode(F.lit(list(limits)).cast("array<long>"))
        )
        .groupBy(limit)
        .agg(
            docs_longer.alias("docs_longer"),
            (F.max("total_tokens") - tokens_in_longer + limit * docs_longer).alias(
                "truncated_total"
            ),
        )
    )


def _sum_by_length(histogram: DataFrame) -> DataFrame:
    return histogram.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
