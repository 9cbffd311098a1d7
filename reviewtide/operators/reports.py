"""Standard reports on review volume, recommendations, helpfulness and playtime for all games."""

import calendar
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.cluster import broadcast_if_small, materialize
from reviewtide.functions.numbers import round_half_up, divide_or_zero
from reviewtide.functions.playtime import bucket_label, playtime_bucket
from reviewtide.functions.times import pivot_period, week_start
from reviewtide.operators.ordering import (
    ROW_INDEX_COL,
    SLICE_COL,
    add_running_totals,
    materialize_sorted_slices,
    spans,
)
from reviewtide.operators.tallies import mean_confidence, recommend_pct, review_count

ROLLING_DAYS = 7
# Floating-point tolerance, so a mean of daily percentages just below a midpoint still rounds up.
ROUNDING_TOLERANCE = 1e-9
QUARTILES = 4
HELPFULNESS_PERCENTILES = (25, 50, 75, 90, 99)
# Accuracy for percentile_approx; the relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 500


def rolling_mean(value: Column | str) -> Column:
    """Average ``value`` over a game's last seven active days. Expects one row per game and day."""
    rolling_window = (
        Window.partitionBy("appid").orderBy("day").rowsBetween(1 - ROLLING_DAYS, 0)
    )
    return F.avg(value).over(rolling_window)


def verdict_pct() -> Column:
    """Return the percentage of non-null ``voted_up`` that are true. Expects one row per review."""
    return F.try_divide(100 * F.count_if("voted_up"), F.count("voted_up"))


def pivot_comparison(tallies: DataFrame, pivot_date: date) -> DataFrame:
    """Compare each game's volume, recommend rate and sentiment before and from a date."""
    period = pivot_period(F.col("day"), pivot_date).alias("period")
    label = F.col("sentiment_label")
    return tallies.groupBy("appid", period).agg(
        review_count().alias("review_count"),
        round_half_up(recommend_pct(), 1).alias("recommend_pct"),
        round_half_up(mean_confidence(), 3).alias("avg_sentiment_confidence"),
        review_count(label == "positive").alias("positive_count"),
        review_count(label == "negative").alias("negative_count"),
    )


def rolling_trend(tallies: DataFrame) -> DataFrame:
    """Compute daily volume and recommend rate, with rolling means over seven active days."""
    daily = tallies.groupBy("appid", "day").agg(
        review_count().alias("review_count"), recommend_pct().alias("pct")
    )
    return daily.select(
        "appid",
        "day",
        "review_count",
        round_half_up(rolling_mean("review_count"), 1).alias("rolling_7d_avg_reviews"),
        round_half_up(F.col("pct"), 1).alias("recommend_pct"),
        round_half_up(rolling_mean("pct") + ROUNDING_TOLERANCE, 1).alias(
            "rolling_7d_recommend_pct"
        ),
    )


def day_over_day(tallies: DataFrame) -> DataFrame:
    """Compute the change in daily volume from each game's previous active day."""
    daily = tallies.groupBy("appid", "day").agg(review_count().alias("review_count"))
    previous_count = F.lag("review_count").over(
        Window.partitionBy("appid").orderBy("day")
    )
    change = F.col("review_count") - F.col("previous")
    return daily.withColumn("previous", previous_count).select(
        "appid",
        "day",
        "review_count",
        change.alias("change_from_prev_day"),
        round_half_up(100 * change / F.col("previous"), 1).alias("pct_change"),
    )


def weekly_trend(tallies: DataFrame, first_weekday: int = calendar.MONDAY) -> DataFrame:
    """Compute volume, recommend rate and sentiment confidence per game and week."""
    week = week_start("day", first_weekday).alias("week_start")
    return tallies.groupBy("appid", week).agg(
        review_count().alias("review_count"),
        round_half_up(recommend_pct(), 1).alias("recommend_pct"),
        round_half_up(mean_confidence(), 3).alias("avg_sentiment_confidence"),
    )


def sentiment_vs_verdict(tallies: DataFrame) -> DataFrame:
    """Break down scored reviews by ``voted_up`` within each game and sentiment label."""
    counts = (
        tallies.filter("scored")
        .groupBy("appid", "sentiment_label", "voted_up")
        .agg(review_count().alias("review_count"))
    )
    sentiment_total = F.sum("review_count").over(
        Window.partitionBy("appid", "sentiment_label")
    )
    return counts.withColumn(
        "pct_within_sentiment",
        round_half_up(100 * F.col("review_count") / sentiment_total, 1),
    )


def playtime_recommend(reviews: DataFrame) -> DataFrame:
    """Compute recommend rate and mean helpful votes per game and playtime-at-review bucket."""
    bucket = playtime_bucket(F.col("playtime_at_review")).alias("bucket_order")
    buckets = reviews.groupBy("appid", bucket).agg(
        F.count("*").alias("review_count"),
        round_half_up(verdict_pct(), 1).alias("recommend_pct"),
        round_half_up(F.avg("votes_up"), 1).alias("avg_helpfulness_votes"),
    )
    label = bucket_label(F.col("bucket_order")).alias("playtime_bucket")
    return buckets.select("appid", label, *buckets.columns[1:])


def prolific_reviewers(
    reviews: DataFrame, reviewers: DataFrame, limit: int = 50, min_reviews: int = 1
) -> DataFrame:
    """Return the stored reviewers with the most reviews overall, breaking ties by helpfulness."""
    reviewer_stats = reviews.groupBy("reviewer_id").agg(
        F.count("*").alias("reviews_in_dataset"),
        verdict_pct().alias("pct"),
        round_half_up(F.avg("votes_up"), 1).alias("avg_helpfulness_votes"),
    )
    order = [
        F.desc("reviews_in_dataset"),
        F.desc("avg_helpfulness_votes"),
        "reviewer_id",
    ]
    top_n = (
        reviewer_stats.filter(F.col("reviews_in_dataset") >= min_reviews)
        .join(reviewers, "reviewer_id")
        .orderBy(*order)
        .limit(limit)
    )
    return top_n.select(
        "reviewer_id",
        F.row_number().over(Window.orderBy(*order)).alias("position"),
        "num_games_owned",
        "reviews_in_dataset",
        round_half_up(F.col("pct"), 1).alias("recommend_pct"),
        "avg_helpfulness_votes",
    )


def helpfulness_rank(reviews: DataFrame) -> DataFrame:
    """Compute each review's quartile (1 is the most helpful) and percentile rank within its game.

    Most of a game's reviews tie at zero votes. The range partitioning key includes the review ID,
    so neither a game nor a group of ties has to fit in one task.
    """
    columns = ["recommendation_id", "appid", "votes_up", "voted_up"]
    slices = materialize_sorted_slices(
        reviews.select(*columns), ["appid", F.desc("votes_up"), "recommendation_id"]
    )
    tie_groups = add_running_totals(
        spans(slices, ["appid", "votes_up"]), ["appid"], [F.desc("votes_up")], ["_size"]
    )
    preceding_count = F.col("_size_before")
    total = F.col("_size_total")
    less_helpful_count = total - F.max(preceding_count + F.col("_size")).over(
        Window.partitionBy("appid", "votes_up")
    )
    join_key = F.struct("appid", "votes_up", SLICE_COL).alias("tie")
    rank_lookup = tie_groups.select(
        join_key,
        total,
        (preceding_count - F.col("_first")).alias("_shift"),
        round_half_up(divide_or_zero(less_helpful_count, total - 1), 3).alias(
            "percentile_rank"
        ),
    )
    ranked = slices.select("*", join_key).join(
        broadcast_if_small(materialize(rank_lookup)), "tie"
    )
    quartile = _ntile(F.col(ROW_INDEX_COL) + F.col("_shift"), total, QUARTILES)
    return ranked.select(
        *columns, quartile.alias("helpfulness_quartile"), "percentile_rank"
    )


def _ntile(row_index: Column, total: Column, num_tiles: int) -> Column:
    """Compute SQL ``NTILE`` from a zero-based row index: near-equal tiles, larger ones first."""
    boundaries = (
        tile * F.floor(total / num_tiles) + F.least(F.lit(tile), total % num_tiles)
        for tile in range(1, num_tiles)
    )
    return sum(
        ((row_index >= boundary).cast("int") for boundary in boundaries), F.lit(1)
    )


def approx_helpfulness_percentiles(
    reviews: DataFrame, percentiles: Sequence[int] = HELPFULNESS_PERCENTILES
) -> DataFrame:
    """Approximate each game's helpful vote percentiles with mergeable sketches, avoiding a sort."""
    probabilities = [percentile / 100 for percentile in percentiles]
    game_quantiles = (
        reviews.filter(F.col("votes_up").isNotNull())
        .groupBy("appid")
        .agg(
            F.count("*").alias("review_count"),
            F.percentile_approx("votes_up", probabilities, PERCENTILE_ACCURACY).alias(
                "votes"
            ),
        )
    )
    exploded_percentiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "votes")
    )
    return game_quantiles.select(
        "*", exploded_percentiles.alias("percentile", "votes_up")
    ).select("appid", "percentile", "review_count", "votes_up")
