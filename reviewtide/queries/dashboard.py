"""Named queries for the dashboard panels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reviewtide.cluster import new_scratch_path
from reviewtide.operators import details, highlights, panels
from reviewtide.plans.dashboard import publish_dashboard
from reviewtide.queries.inputs import (
    PIVOT_DATE,
    load_scored_tallies,
    tables,
    load_tallies,
)
from reviewtide.schemas import REVIEW_SCORES, REVIEWERS
from reviewtide.sources.landing import read_game_details
from reviewtide.sources.store import Store


def game_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stored games by name, with review counts and labels for the game picker."""
    return panels.game_catalog(
        *tables(spark, data_dir, "games"), load_tallies(spark, data_dir)
    )


def review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per reviewed game, including games missing from the ``games`` table."""
    return panels.count_reviews_by_game(load_tallies(spark, data_dir))


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every review with its date and sentiment, as the base table for game analysis."""
    return panels.enrich_reviews(*tables(spark, data_dir, "reviews", "review_scores"))


def scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sentiment scores to review text and ``voted_up``, for spot-checking a model."""
    joined_df = panels.join_scores(*tables(spark, data_dir, "reviews", "review_scores"))
    return joined_df.select(*REVIEW_SCORES.names, "appid", "voted_up", "review_text")


def reviews_with_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review's ``voted_up`` and votes to its reviewer profile, for audience analysis."""
    joined_df = panels.join_reviewers(*tables(spark, data_dir, "reviews", "reviewers"))
    return joined_df.select(
        "recommendation_id", "appid", "voted_up", "votes_up", *REVIEWERS.names
    )


def game_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for each game."""
    return panels.game_overview(load_scored_tallies(spark, data_dir))


def game_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the header image and first thumbnails of each stored game."""
    return details.game_media(
        *tables(spark, data_dir, "games"), read_game_details(spark, data_dir)
    )


def compare_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored games by review volume, recommend rate and sentiment."""
    return panels.compare_games(
        *tables(spark, data_dir, "games"), load_scored_tallies(spark, data_dir)
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume, its rolling mean, sentiment and recommend rate per game and day."""
    return panels.daily_activity(load_scored_tallies(spark, data_dir))


def pivot_summary_signed(
    spark: SparkSession, data_dir: str, pivot_date: date = PIVOT_DATE
) -> DataFrame:
    """Compare each game's signed sentiment and recommend rate before and since ``pivot_date``."""
    return panels.pivot_summary_signed(load_scored_tallies(spark, data_dir), pivot_date)


def playtime_recommend_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommend rate per right-closed playtime bucket, excluding zero playtime."""
    return panels.playtime_recommend_right(*tables(spark, data_dir, "reviews"))


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's reviews by sentiment label and ``voted_up``."""
    return panels.sentiment_crosstab(load_scored_tallies(spark, data_dir))


def helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most helpful reviews per game, excluding short ones."""
    return highlights.build_helpful_reviews(
        *tables(spark, data_dir, "reviews", "review_scores")
    )


def sample_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return excerpts of the three most helpful reviews per game and ``voted_up`` value."""
    return highlights.sample_reviews(*tables(spark, data_dir, "reviews"))


def review_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's longest, funniest, most dedicated and most conflicted review."""
    return highlights.review_records(
        *tables(spark, data_dir, "reviews", "review_scores")
    )


def select_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's 2,000 latest English reviews, by creation time and by update time."""
    return highlights.select_feed(*tables(spark, data_dir, "reviews"))


def dashboard_tables(
    spark: SparkSession, data_dir: str, pivot_date: date = PIVOT_DATE
) -> DataFrame:
    """Publish all panels and return the row count and game count of each."""
    store = Store.open(spark, data_dir)
    output_path = new_scratch_path(spark, "dashboard")
    return publish_dashboard(store, data_dir, output_path, pivot_date)
