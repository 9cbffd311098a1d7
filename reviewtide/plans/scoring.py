"""Compute sentiment scores for the reviews in the store."""

import logging
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, new_scratch_path
from reviewtide.functions.times import resolve_run_timestamp
from reviewtide.models.sentiment import (
    SentimentModel,
    select_scorable_texts,
    find_unscored_reviews,
)
from reviewtide.sources.store import Store

log = logging.getLogger(__name__)

# Maximum reviews per staged backlog file, and files per core in each scoring batch. Batches are
# large enough to keep every executor busy, but small enough that a failure loses little work.
REVIEWS_PER_FILE = 100_000
FILES_PER_CORE = 4


def score_new_reviews(
    store: Store,
    model: SentimentModel,
    now: datetime | None = None,
    reviews_per_file: int = REVIEWS_PER_FILE,
) -> None:
    """Score the reviews that have no score yet, leaving the store unchanged if there are none.

    Inference is expensive, so a large backlog is scored and committed in batches. An interruption
    loses at most the current batch, and the next run scores only the remaining reviews.
    """
    spark = store.spark
    now = resolve_run_timestamp(now)
    backlog_df = find_unscored_reviews(store.reviews.read(), store.review_scores.read())
    staging_path = new_scratch_path(spark, "backlog")
    backlog_df.write.option("maxRecordsPerFile", reviews_per_file).parquet(staging_path)
    staged_df = spark.read.schema(backlog_df.schema).parquet(staging_path)
    if staged_df.isEmpty():
        log.info("nothing is left to score")
        return
    num_cores = spark.sparkContext.defaultParallelism
    batches = list(batched(sorted(staged_df.inputFiles()), FILES_PER_CORE * num_cores))
    for batch_number, batch_files in enumerate(batches, start=1):
        texts_df = spark.read.schema(backlog_df.schema).parquet(*batch_files)
        store.review_scores.append(build_score_rows(texts_df, model, now))
        log.info("scored instalment %d of %d", batch_number, len(batches))


def rescore_reviews(
    store: Store, model: SentimentModel, now: datetime | None = None
) -> None:
    """Rescore all reviews, e.g. after a model change. Scores for other ids are preserved."""
    new_scores_df = materialize(
        build_score_rows(
            select_scorable_texts(store.reviews.read()),
            model,
            resolve_run_timestamp(now),
        )
    )
    retained_df = store.review_scores.read().join(
        new_scores_df, "recommendation_id", "left_anti"
    )
    store.review_scores.replace(retained_df.unionByName(new_scores_df))


def build_score_rows(
    texts_df: DataFrame, model: SentimentModel, now: datetime
) -> DataFrame:
    """Score the texts and add ``scored_at`` to match the schema of the scores table."""
    return model.score(texts_df).withColumn("scored_at", F.lit(now))
