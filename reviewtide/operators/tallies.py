"""Additive review aggregates (tallies), from which all per-day and per-game metrics are computed.

A tally row represents ``review_count`` reviews with the same game, day, vote and sentiment label.
:func:`build_tallies` returns one row per review and :func:`roll_up` aggregates them. The metrics
below work at either grain, so a job with many outputs can scan and join the reviews once and reuse
the roll-up.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.functions.sentiment import label_sign
from reviewtide.functions.times import utc_day
from reviewtide.operators.skew import look_up

# The games to select: their ids, a stored table with an ``appid`` column, or None for all games.
GameFilter = Collection[int] | DataFrame | None

COUNTER_COLUMNS = ("review_count", "score_count", "score_sum")


def filter_games(df: DataFrame, games: GameFilter) -> DataFrame:
    """Return the rows for the selected games, or all rows if ``games`` is None."""
    if isinstance(games, DataFrame):
        row_id = df.drop("appid").columns[0]
        return look_up(df, games.select("appid"), "appid", row_id, "left_semi")[
            df.columns
        ]
    return df if games is None else df.filter(F.col("appid").isin(list(games)))


def exclude_games(df: DataFrame, games: Collection[int] | DataFrame) -> DataFrame:
    """Return the rows that :func:`filter_games` drops. Meant for tables with few rows per game."""
    if isinstance(games, DataFrame):
        return df.join(games, "appid", "left_anti")[df.columns]
    return df.filter(~F.col("appid").isin(list(games)))


def build_tallies(
    reviews_df: DataFrame, scores_df: DataFrame | None = None
) -> DataFrame:
    """Return one tally row per review. Omit ``scores_df`` if no sentiment metric is needed."""
    base_columns = [
        "appid",
        utc_day("timestamp_created").alias("day"),
        "voted_up",
        F.lit(1).cast("long").alias("review_count"),
    ]
    if scores_df is None:
        return reviews_df.select(*base_columns)
    flagged_scores_df = scores_df.withColumn("scored", F.lit(True))
    return reviews_df.join(flagged_scores_df, "recommendation_id", "left").select(
        *base_columns,
        F.col("scored").isNotNull().alias("scored"),
        "sentiment_label",
        F.col("sentiment_score").isNotNull().cast("long").alias("score_count"),
        F.col("sentiment_score").alias("score_sum"),
    )


def roll_up(tallies_df: DataFrame) -> DataFrame:
    """Sum the counter columns, grouping by all other columns."""
    group_keys = [name for name in tallies_df.columns if name not in COUNTER_COLUMNS]
    sums = [
        F.sum(name).alias(name)
        for name in tallies_df.columns
        if name in COUNTER_COLUMNS
    ]
    return tallies_df.groupBy(*group_keys).agg(*sums)


def _sum_if(column_name: str, condition: Column | None) -> Column:
    if condition is None:
        return F.sum(column_name)
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))


def review_count(condition: Column | None = None) -> Column:
    """Count all reviews, or only those matching ``condition``."""
    return _sum_if("review_count", condition)


def verdict_sums(condition: Column | None = None) -> tuple[Column, Column]:
    """Return the number of positive votes and the number of non-null votes in ``voted_up``."""
    vote = (
        F.col("voted_up") if condition is None else F.when(condition, F.col("voted_up"))
    )
    return review_count(vote), review_count(vote.isNotNull())


def recommend_rate(condition: Column | None = None) -> Column:
    """Return the fraction (0 to 1) of non-null votes that are positive; null if there are none."""
    return F.try_divide(*verdict_sums(condition))


def recommend_pct(condition: Column | None = None) -> Column:
    """Return the percentage of non-null votes that are positive; null if there are none."""
    positive_count, vote_count = verdict_sums(condition)
    return F.try_divide(100 * positive_count, vote_count)


def mean_confidence(condition: Column | None = None) -> Column:
    """Return the mean confidence score across all sentiment labels; null if there are no scores."""
    return F.try_divide(
        _sum_if("score_sum", condition), _sum_if("score_count", condition)
    )


def sentiment_sums() -> tuple[Column, Column]:
    """Return the sum and count of the signed sentiment scores."""
    sign = label_sign(F.col("sentiment_label"))
    return F.sum(sign * F.col("score_sum")), _sum_if("score_count", sign.isNotNull())


def mean_sentiment() -> Column:
    """Return the mean signed sentiment (-1 to 1); null if there are no signed scores."""
    return F.try_divide(*sentiment_sums())
