"""Streaming jobs backfilled from stored tables. Each job is restarted for every input batch."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import new_scratch_path, materialize_as_parquet
from reviewtide.models.classifiers import load_forest
from reviewtide.operators.features import filter_known_verdicts
from reviewtide.operators.merging import build_counter_report
from reviewtide.plans.features import build_features_from_store
from reviewtide.plans.training import train_and_save_forest
from reviewtide.queries.inputs import DEPLOYED_AT, NOW, sandbox, load_sentiment_model
from reviewtide.sources.landing import read_game_details, read_review_pages
from reviewtide.sources.store import Store
from reviewtide.streaming import pages as page_jobs
from reviewtide.streaming import reviews as review_jobs
from reviewtide.streaming.backfill import (
    assign_waves_by_range,
    land_in_waves,
    assign_waves_by_hash,
)
from reviewtide.streaming.inbox import FileStreamSource


def stream_ingest(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Stream the landed runs into an empty store, oldest first, and return its reviews."""
    store = Store(spark, new_scratch_path(spark, "store"))
    pages_df = read_review_pages(spark, data_dir)
    details_df = read_game_details(spark, data_dir)
    for source in land_in_waves(pages_df, assign_waves_by_range(pages_df, "run_id")):
        page_jobs.stream_ingest(source, store, details_df, now)
    return store.reviews.read()


def stream_reviewer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each reviewer's latest profile counters from runs that arrive out of order."""
    store = Store(spark, new_scratch_path(spark, "store"))
    for source in land_in_waves(
        read_review_pages(spark, data_dir), assign_waves_by_hash("run_id")
    ):
        page_jobs.stream_reviewer_counters(source, store)
    return build_counter_report(store.reviewer_counters.read())


def _land_review_batches(store: Store, *columns: str) -> Iterator[FileStreamSource]:
    reviews_df = store.reviews.read().select("recommendation_id", *columns)
    return land_in_waves(reviews_df, assign_waves_by_hash("recommendation_id"))


def stream_scoring(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score incoming reviews that have no sentiment score and return only the new scores."""
    store = sandbox(spark, data_dir)
    model = load_sentiment_model(spark, data_dir)
    existing_scores_df = store.review_scores.read()
    for source in _land_review_batches(store, "review_text"):
        review_jobs.stream_scoring(source, store, model, now)
    return (
        store.review_scores.read()
        .join(existing_scores_df, "recommendation_id", "left_anti")
        .join(store.reviews.read(), "recommendation_id")
        .select("recommendation_id", "appid", "sentiment_label", "sentiment_score")
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each game's daily volume, recommend rate and sentiment."""
    store = sandbox(spark, data_dir)
    for source in _land_review_batches(store, "appid", "voted_up", "timestamp_created"):
        review_jobs.stream_daily_activity(source, store)
    daily_df = store.daily_activity.read()
    return daily_df.select(
        "appid", "day", "review_count", "recommend_rate", "avg_sentiment"
    )


def stream_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each game's 200 most helpful reviews without rescanning its history."""
    store = sandbox(spark, data_dir)
    for source in _land_review_batches(
        store, "appid", "review_text", "votes_up", "voted_up"
    ):
        review_jobs.stream_helpful_reviews(source, store)
    return store.helpful_pools.read()


def stream_predictions(
    spark: SparkSession, data_dir: str, deployed_at: datetime = DEPLOYED_AT
) -> DataFrame:
    """Train a random forest on reviews before ``deployed_at`` and predict later ones on arrival."""
    store = sandbox(spark, data_dir)
    model_path = new_scratch_path(spark, "forest")
    history_df = build_features_from_store(store).filter(
        F.col("timestamp_created") < F.lit(deployed_at)
    )
    train_and_save_forest(
        materialize_as_parquet(filter_known_verdicts(history_df), "model-rows"),
        model_path,
    )
    forest = load_forest(spark, model_path)
    incoming_df = store.reviews.read().drop("review_text")
    for source in land_in_waves(incoming_df, assign_waves_by_hash("recommendation_id")):
        review_jobs.stream_predictions(source, store, forest, deployed_at)
    return store.predictions.read()
