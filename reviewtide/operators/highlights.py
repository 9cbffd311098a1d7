"""Select reviews to highlight: the newest, the most helpful and the top review per metric.

Ranking uses only IDs and numeric columns. Text is joined once at the end, for selected reviews only.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize
from reviewtide.functions.playtime import minutes_to_hours
from reviewtide.functions.text import truncate_text, verdict_label
from reviewtide.operators.fetching import lookup_join
from reviewtide.operators.ordering import top_n_per_group, salted_top_n_per_group

FEED_SIZE = 2_000
# The timestamp column that each feed is sorted by.
FEED_TIMES = {"recent": "timestamp_created", "updated": "timestamp_updated"}

POOL_SIZE = 200
# Review text must be longer than this to be quoted.
MIN_QUOTABLE_LENGTH = 100
SAMPLES_PER_SIDE = 3
SAMPLE_EXCERPT_LENGTH = 1_500
RECORD_EXCERPT_LENGTH = 2_000


def select_feed(
    reviews: DataFrame,
    language: str = "english",
    size: int = FEED_SIZE,
    names: Collection[str] = tuple(FEED_TIMES),
) -> DataFrame:
    """Return each game's latest reviews in one language, by creation time, update time or both."""
    feeds = F.array(
        *(
            F.struct(
                F.lit(name).alias("feed"), F.col(FEED_TIMES[name]).alias("feed_time")
            )
            for name in names
        )
    )
    candidates_df = reviews.filter(F.col("language") == language).select(
        "appid", "recommendation_id", F.inline(feeds)
    )
    newest_first = [F.desc("feed_time"), "recommendation_id"]
    return salted_top_n_per_group(
        candidates_df, ["appid", "feed"], newest_first, size
    ).select("appid", "feed", "position", "recommendation_id", "feed_time")


def filter_quotable_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose text is long enough to quote, ignoring the stored ``review_length``."""
    return reviews.filter(F.length("review_text") > MIN_QUOTABLE_LENGTH)


def helpfulness_order() -> list[Column]:
    """Return the sort order: helpful votes descending, nulls last, ties broken by lowest ID."""
    return [F.desc("votes_up"), F.asc("recommendation_id")]


def select_most_helpful(reviews: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """Return each game's top ``size`` reviews by helpful votes, with their ``position``."""
    return salted_top_n_per_group(reviews, ["appid"], helpfulness_order(), size)


def _select_helpful_pool(
    reviews: DataFrame, size: int, *extra_cols: Column
) -> DataFrame:
    candidates_df = filter_quotable_reviews(reviews).select(
        "appid", "recommendation_id", "votes_up", *extra_cols
    )
    return select_most_helpful(candidates_df, size)


def _join_full_reviews(selected_df: DataFrame, reviews: DataFrame) -> DataFrame:
    return lookup_join(
        reviews,
        materialize(selected_df.drop("appid", "votes_up")),
        ["recommendation_id"],
    )


def build_helpful_reviews(
    reviews: DataFrame, scores: DataFrame, size: int = POOL_SIZE
) -> DataFrame:
    """Return each game's most helpful quotable reviews, with their sentiment label if scored."""
    review_cols = [
        "recommendation_id",
        "review_text",
        "voted_up",
        "votes_up",
        "playtime_at_review",
        "timestamp_created",
    ]
    labels_df = scores.select("recommendation_id", "sentiment_label")
    pool_df = _select_helpful_pool(reviews, size).join(
        labels_df, "recommendation_id", "left"
    )
    return _join_full_reviews(pool_df, reviews).select(
        "appid", "position", *review_cols, "sentiment_label"
    )


def sample_reviews(
    reviews: DataFrame, per_side: int = SAMPLES_PER_SIDE, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Return excerpts of each game's most helpful positive and negative reviews.

    Only the top ``pool_size`` quotable reviews are considered, so a verdict may have fewer than
    ``per_side`` samples.
    """
    verdict = verdict_label(F.col("voted_up")).alias("verdict")
    pool_df = _select_helpful_pool(reviews, pool_size, verdict).withColumnRenamed(
        "position", "pool_position"
    )
    samples_df = top_n_per_group(
        pool_df.filter(F.col("verdict").isNotNull()),
        ["appid", "verdict"],
        ["pool_position"],
        per_side,
    )
    return _join_full_reviews(samples_df, reviews).select(
        "appid",
        "verdict",
        "position",
        "recommendation_id",
        "votes_up",
        minutes_to_hours(F.col("playtime_at_review")).alias("hours"),
        truncate_text(F.col("review_text"), SAMPLE_EXCERPT_LENGTH).alias("excerpt"),
    )


def review_records(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each game's longest, funniest, most dedicated and most conflicted review.

    "Most dedicated" is the review with the highest playtime. "Most conflicted" is the most upvoted
    review that recommends the game but has negative sentiment.
    """
    negative_df = scores.filter(F.col("sentiment_label") == "negative")
    conflicted_df = reviews.filter("voted_up").join(
        negative_df, "recommendation_id", "left_semi"
    )
    top_reviews_df = _top_review_per_measure(
        reviews.filter(F.col("review_text").isNotNull()),
        longest="review_length",
        funniest="votes_funny",
        most_dedicated="playtime_at_review",
    ).unionByName(_top_review_per_measure(conflicted_df, most_conflicted="votes_up"))
    return _join_full_reviews(top_reviews_df, reviews).select(
        "appid",
        "record",
        "recommendation_id",
        "record_value",
        "voted_up",
        minutes_to_hours(F.col("playtime_at_review")).alias("hours"),
        truncate_text(F.col("review_text"), RECORD_EXCERPT_LENGTH).alias("excerpt"),
    )


def _top_review_per_measure(reviews: DataFrame, **measures: str) -> DataFrame:
    """Return each game's top review per measure, with nulls last and ties broken by lowest ID."""

    def build_top_review_agg(record_name: str, measure_col: str) -> Column:
        sort_key = F.struct(
            F.isnull(measure_col).alias("unknown"),
            F.bitwise_not(measure_col).alias("descending"),
            "recommendation_id",
            F.col(measure_col).alias("record_value"),
        )
        return F.min(sort_key).withField("record", F.lit(record_name))

    top_reviews = F.array(*(build_top_review_agg(*item) for item in measures.items()))
    games_df = reviews.groupBy("appid").agg(top_reviews.alias("holders"))
    return games_df.select("appid", F.inline("holders")).drop("unknown", "descending")
