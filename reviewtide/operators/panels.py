"""Queries for the dashboard's selectors, summary metrics and charts."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.numbers import round_half_even, null_to_zero
from reviewtide.functions.playtime import bucket_label, playtime_bucket_right
from reviewtide.functions.sentiment import sentiment_word, signed_sentiment
from reviewtide.functions.text import name_or_placeholder
from reviewtide.functions.times import pivot_period, utc_day
from reviewtide.operators.ordering import number_rows
from reviewtide.operators.reports import rolling_mean, verdict_pct
from reviewtide.operators.skew import find_hot_keys, salted_join
from reviewtide.operators.tallies import (
    filter_games,
    mean_sentiment,
    recommend_pct,
    recommend_rate,
    review_count,
)


def enrich_reviews(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Return all reviews without their text, adding the UTC day and, if scored, the sentiment."""
    signed_score = signed_sentiment(F.col("sentiment_label"), F.col("sentiment_score"))
    return reviews.join(scores, "recommendation_id", "left").select(
        "recommendation_id",
        "appid",
        "voted_up",
        "votes_up",
        "review_length",
        "playtime_at_review",
        "timestamp_created",
        utc_day("timestamp_created").alias("day"),
        "sentiment_label",
        "sentiment_score",
        signed_score.alias("sentiment_signed"),
    )


def join_scores(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Inner join reviews to their scores."""
    return reviews.join(scores, "recommendation_id")


def join_reviewers(reviews: DataFrame, reviewers: DataFrame) -> DataFrame:
    """Inner join reviews to their reviewer profiles, salting hot keys."""
    return salted_join(
        reviews,
        reviewers,
        "reviewer_id",
        "inner",
        find_hot_keys(reviews, "reviewer_id"),
    )


def count_reviews_by_game(tallies: DataFrame) -> DataFrame:
    """Return the review count of each game that has reviews."""
    return tallies.groupBy("appid").agg(review_count().alias("review_count"))


def game_catalog(games: DataFrame, tallies: DataFrame) -> DataFrame:
    """Return all stored games numbered in name order, with review counts and selector labels."""
    num_reviews = null_to_zero("review_count")
    label = F.format_string(
        "%s (%d) - %s reviews",
        name_or_placeholder(F.col("name"), F.col("appid")),
        "appid",
        F.format_number(num_reviews, 0),
    )
    labeled_games = games.join(count_reviews_by_game(tallies), "appid", "left").select(
        "appid", "name", num_reviews.alias("review_count"), label.alias("label")
    )
    catalog, _ = number_rows(labeled_games, ["name", "appid"])
    return catalog


def game_overview(tallies: DataFrame) -> DataFrame:
    """Summarize each game's review count, recommend rate, overall sentiment and date range."""
    return tallies.groupBy("appid").agg(
        review_count().alias("review_count"),
        recommend_rate().alias("recommend_rate"),
        mean_sentiment().alias("avg_sentiment"),
        sentiment_word(mean_sentiment()).alias("sentiment_word"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )


def _comparison_metrics() -> list[Column]:
    return [
        review_count().alias("review_count"),
        round_half_even(recommend_pct(), 1).alias("recommend_pct"),
        round_half_even(mean_sentiment(), 3).alias("avg_sentiment"),
    ]


def compare_games(
    games: DataFrame, tallies: DataFrame, appids: Collection[int] | None = None
) -> DataFrame:
    """Compare volume, recommend rate and signed sentiment of selected stored games with reviews."""
    metrics = filter_games(tallies, appids).groupBy("appid").agg(*_comparison_metrics())
    return games.select("appid", "name").join(metrics, "appid")


def pivot_summary_signed(tallies: DataFrame, pivot_date: date) -> DataFrame:
    """Compare each game's volume, recommend rate and signed sentiment before and from a date."""
    period = pivot_period(F.col("day"), pivot_date).alias("period")
    return tallies.groupBy("appid", period).agg(*_comparison_metrics())


def compute_daily_metrics(tallies: DataFrame) -> DataFrame:
    """Compute volume, signed sentiment and recommend rate per game and active day."""
    return tallies.groupBy("appid", "day").agg(
        review_count().alias("review_count"),
        mean_sentiment().alias("avg_sentiment"),
        recommend_rate().alias("recommend_rate"),
    )


def daily_activity(tallies: DataFrame) -> DataFrame:
    """Return the daily metrics with a rolling mean of volume over the last seven active days."""
    return compute_daily_metrics(tallies).withColumn(
        "rolling_7d_volume", rolling_mean("review_count")
    )


def playtime_recommend_right(reviews: DataFrame) -> DataFrame:
    """Compute the recommend rate per game and playtime bucket, for reviews with playtime > 0."""
    buckets = (
        reviews.withColumn(
            "bucket_order", playtime_bucket_right(F.col("playtime_at_review"))
        )
        .filter(F.col("playtime_at_review") > 0)
        .groupBy("appid", "bucket_order")
        .agg(F.count("*").alias("review_count"), verdict_pct().alias("recommend_pct"))
    )
    label = bucket_label(F.col("bucket_order")).alias("playtime_bucket")
    return buckets.select("appid", label, *buckets.columns[1:])


def sentiment_crosstab(tallies: DataFrame) -> DataFrame:
    """Count each game's reviews by sentiment label and ``voted_up``, excluding nulls in either."""
    return (
        tallies.filter(
            F.col("sentiment_label").isNotNull() & F.col("voted_up").isNotNull()
        )
        .groupBy("appid", "sentiment_label", "voted_up")
        .agg(review_count().alias("review_count"))
    )
