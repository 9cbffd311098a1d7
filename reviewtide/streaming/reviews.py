"""Streaming jobs over new reviews. Each review arrives once, in any order and arbitrarily late."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, prefilter_by_batch_keys
from reviewtide.functions.times import resolve_run_timestamp
from reviewtide.models.classifiers import Classifier
from reviewtide.models.sentiment import SentimentModel, find_unscored_reviews
from reviewtide.operators.features import build_feature_matrix
from reviewtide.operators.highlights import (
    POOL_SIZE,
    helpfulness_order,
    select_most_helpful,
    filter_quotable_reviews,
)
from reviewtide.operators.ordering import top_n_per_group
from reviewtide.operators.tallies import (
    review_count,
    sentiment_sums,
    build_tallies,
    verdict_sums,
)
from reviewtide.plans.scoring import build_score_rows
from reviewtide.plans.training import predict_recommendations
from reviewtide.schemas import REVIEWS
from reviewtide.sources.store import Store
from reviewtide.streaming.inbox import BatchId, FileStreamSource


def stream_scoring(
    inbox: FileStreamSource,
    store: Store,
    model: SentimentModel,
    now: datetime | None = None,
) -> None:
    """Append a sentiment score for each incoming review that does not have one."""
    scores_table = store.review_scores

    def process_batch(reviews_df: DataFrame, _: BatchId) -> None:
        unscored_df = find_unscored_reviews(
            reviews_df, scores_table.read_for(reviews_df)
        )
        scores_table.append(
            build_score_rows(unscored_df, model, resolve_run_timestamp(now))
        )

    inbox.drain(inbox.read(REVIEWS), process_batch)


def stream_daily_activity(inbox: FileStreamSource, store: Store) -> None:
    """Incrementally update each game's daily metrics from incoming reviews.

    Each micro-batch looks up only its own reviews' scores and adds to the stored sums of the
    affected days. Each row records the last batch applied to it, so replays are idempotent. A
    stream with a new checkpoint rereads its source from the start and rebuilds each day's sums.
    """
    table = store.daily_activity
    sum_cols = (
        "review_count",
        "recommend_count",
        "verdict_count",
        "sentiment_sum",
        "sentiment_count",
    )
    agg_exprs = review_count(), *verdict_sums(), *sentiment_sums()
    aliased_aggs = [
        expr.alias(name) for expr, name in zip(agg_exprs, sum_cols, strict=True)
    ]
    derived_metrics = {
        "recommend_rate": F.try_divide("recommend_count", "verdict_count"),
        "avg_sentiment": F.try_divide("sentiment_sum", "sentiment_count"),
    }

    def process_batch(reviews_df: DataFrame, batch_id: BatchId) -> None:
        tallies_df = build_tallies(reviews_df, store.review_scores.read_for(reviews_df))
        incoming_df = materialize(tallies_df.groupBy(*table.key).agg(*aliased_aggs))
        existing_df = table.read_for(incoming_df).filter(
            F.col("stream_id") == batch_id.stream_id
        )
        is_incoming = F.isnull("batch_no")
        is_replay = F.col("batch_no").eqNullSafe(batch_id.batch_no)
        merged_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*table.key)
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                (F.bool_or(is_incoming) & ~F.bool_or(is_replay)).alias("changed"),
            )
        )
        batch_id_cols = {
            name: F.lit(value) for name, value in batch_id._asdict().items()
        }
        table.upsert(
            merged_df.filter("changed").withColumns(derived_metrics | batch_id_cols)
        )

    stream_df = inbox.read(REVIEWS)[
        "recommendation_id", "appid", "voted_up", "timestamp_created"
    ]
    inbox.drain(stream_df, process_batch)


def stream_helpful_reviews(
    inbox: FileStreamSource, store: Store, size: int = POOL_SIZE
) -> None:
    """Merge incoming reviews into each game's pool of the top ``size`` most helpful reviews.

    Stored votes never change, so a review outside the pool never needs to be read again.
    """
    table = store.helpful_pools
    review_cols = [name for name in table.schema.names if name != "position"]

    def process_batch(reviews_df: DataFrame, _: BatchId) -> None:
        incoming_df = materialize(
            select_most_helpful(
                filter_quotable_reviews(reviews_df).select(*review_cols), size
            )
        )
        existing_df = prefilter_by_batch_keys(table.read(), incoming_df, ["appid"])
        candidates_df = (
            incoming_df.unionByName(existing_df).select(*review_cols).distinct()
        )
        table.upsert(
            top_n_per_group(candidates_df, ["appid"], helpfulness_order(), size)
        )

    inbox.drain(inbox.read(REVIEWS), process_batch)


def stream_predictions(
    inbox: FileStreamSource,
    store: Store,
    classifier: Classifier | None,
    since: datetime | None = None,
) -> None:
    """Predict recommendations for incoming labelled reviews created at or after ``since``."""
    table = store.predictions

    def process_batch(reviews_df: DataFrame, _: BatchId) -> None:
        features_df = build_feature_matrix(
            reviews_df.join(
                table.read_for(reviews_df), "recommendation_id", "left_anti"
            ),
            store.reviewers.read_for(reviews_df),
            store.review_scores.read_for(reviews_df),
        )
        table.append(predict_recommendations(features_df, classifier))

    stream_df = inbox.read(REVIEWS).drop("review_text")
    if since is not None:
        stream_df = stream_df.filter(
            F.col("timestamp_created") >= F.lit(resolve_run_timestamp(since))
        )
    inbox.drain(stream_df, process_batch)
