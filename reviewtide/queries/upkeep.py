"""Store maintenance: sentiment scoring, data quality checks, type normalization and refreshes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import new_scratch_path
from reviewtide.models import sentiment
from reviewtide.operators import quality
from reviewtide.plans import dashboard, ingest, refresh, scoring, warehouse
from reviewtide.queries.inputs import (
    EARLIEST_VALID_TIME,
    NOW,
    sandbox,
    load_sentiment_model,
    tables,
)
from reviewtide.schemas import REVIEWS
from reviewtide.sources.landing import (
    read_review_pages,
    read_untyped_store,
    read_untyped_table,
)
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish


def unscored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog of reviews that still need a sentiment score."""
    return sentiment.find_unscored_reviews(
        *tables(spark, data_dir, "reviews", "review_scores")
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the current model's score for each review text without overwriting stored scores."""
    texts_df = sentiment.select_scorable_texts(*tables(spark, data_dir, "reviews"))
    return load_sentiment_model(spark, data_dir).score(texts_df)


def incremental_scoring(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Score the backlog and return the scores table. Existing scores are unchanged."""
    store = sandbox(spark, data_dir)
    scoring.score_new_reviews(store, load_sentiment_model(spark, data_dir), now)
    return store.review_scores.read()


def replace_scores(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Rescore all reviews with the current model and return the scores table."""
    store = sandbox(spark, data_dir)
    scoring.rescore_reviews(store, load_sentiment_model(spark, data_dir), now)
    return store.review_scores.read()


def store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned or inconsistent rows that would skew reports. Empty if the store is valid."""
    return quality.check_store_integrity(**Store.open(spark, data_dir).read_all())


def implausible_times(
    spark: SparkSession,
    data_dir: str,
    earliest: datetime = EARLIEST_VALID_TIME,
    now: datetime = NOW,
) -> DataFrame:
    """Find reviews created before ``earliest``, dated in the future or updated before creation."""
    findings_df = quality.find_invalid_timestamps(
        *tables(spark, data_dir, "reviews"), earliest, now
    )
    return publish(findings_df, new_scratch_path(spark, "implausible-times"))


def normalize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the untyped store's reviews with boolean and timestamp columns cast to their types."""
    return quality.normalize_types(
        read_untyped_table(spark, data_dir, "reviews"), REVIEWS
    )


def sync_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the untyped store into a typed warehouse and return a load summary per table."""
    target = Store(spark, new_scratch_path(spark, "warehouse"))
    return warehouse.sync_tables(read_untyped_store(spark, data_dir), target)


def refresh_tables(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Ingest, score, rebuild the features and retrain, then return row count changes per table."""
    model = load_sentiment_model(spark, data_dir)
    return refresh.refresh_tables(sandbox(spark, data_dir), data_dir, model, now=now)


def reconcile_warehouse(
    spark: SparkSession, data_dir: str, file_format: str = "orc", now: datetime = NOW
) -> DataFrame:
    """Copy the store to a warehouse, ingest landed pages into the store and return the row diff."""
    store = sandbox(spark, data_dir)
    warehouse_copy = warehouse.copy_store(
        store, new_scratch_path(spark, "warehouse"), file_format
    )
    ingest.ingest_reviews(store, data_dir, now)
    return warehouse.reconcile(
        store, warehouse_copy, new_scratch_path(spark, "differences")
    )


def top_up_games(
    spark: SparkSession,
    data_dir: str,
    language: str = "english",
    feed: str = "recent",
    now: datetime = NOW,
) -> DataFrame:
    """Refresh the stored games and return a summary per game. Runs for new games stay pending."""
    store = sandbox(spark, data_dir)
    output_dir = new_scratch_path(spark, "dashboard")
    selected_games_df = store.games.read().select("appid")
    reviews_before_df = store.reviews.read()
    model = load_sentiment_model(spark, data_dir)
    refresh.refresh_games(
        store, data_dir, output_dir, model, selected_games_df, language, feed, now=now
    )

    def count_by_game(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("appid").agg(F.count("*").alias(alias))

    audit_df = store.run_audit.read().join(selected_games_df, "appid", "left_semi")
    overview_df = dashboard.read_panel(spark, output_dir, "game_overview")
    count_columns = ("pulled", "reviews_before", "reviews_after", "feed_size")
    return (
        selected_games_df.withColumn("chosen", F.lit(True))
        .join(
            read_review_pages(spark, data_dir).select("appid").distinct(),
            "appid",
            "full",
        )
        .join(
            audit_df.groupBy("appid").agg(F.sum("pulled").alias("pulled")),
            "appid",
            "left",
        )
        .join(count_by_game(reviews_before_df, "reviews_before"), "appid", "full")
        .join(count_by_game(store.reviews.read(), "reviews_after"), "appid", "left")
        .join(
            count_by_game(dashboard.read_feed(spark, output_dir, feed), "feed_size"),
            "appid",
            "left",
        )
        .join(
            overview_df.select("appid", "recommend_rate", "avg_sentiment"),
            "appid",
            "left",
        )
        .fillna({"chosen": False} | dict.fromkeys(count_columns, 0))
    )
