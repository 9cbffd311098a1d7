"""Feature engineering and preprocessing for the models that predict ``voted_up``."""

from collections.abc import Collection, Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewtide.functions.numbers import null_to_zero
from reviewtide.functions.playtime import log_playtime
from reviewtide.functions.sentiment import sentiment_one_hot, signed_sentiment
from reviewtide.functions.times import utc_day, utc_hour
from reviewtide.operators.skew import find_hot_keys, salted_join
from reviewtide.schemas import FEATURES

# Feature columns, in the order the models expect them.
MODEL_INPUTS = (
    "review_length",
    "votes_up",
    "votes_funny",
    "weighted_vote_score",
    "comment_count",
    "log_playtime_at_review",
    "num_games_owned",
    "reviewer_num_reviews",
    "sentiment_signed",
    "sentiment_negative",
    "sentiment_neutral",
    "sentiment_positive",
    "day_of_week",
    "hour_of_day",
    "store_purchase",
    "received_for_free",
    "written_during_early_access",
)


def join_sentiment_labels(reviews_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return reviews that have a sentiment label, with their score and signed sentiment."""
    label = F.col("sentiment_label")
    return reviews_df.join(
        scores_df.filter(label.isNotNull()), "recommendation_id"
    ).withColumn("sentiment_signed", signed_sentiment(label, F.col("sentiment_score")))


def filter_known_verdicts(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``voted_up`` label, as required for training and evaluation."""
    return df.filter(F.col("voted_up").isNotNull())


def build_feature_matrix(
    reviews_df: DataFrame, reviewers_df: DataFrame, scores_df: DataFrame
) -> DataFrame:
    """Build one feature row, including ``appid``, for each review with a sentiment label.

    Reviewer features default to 0 for unknown reviewers.
    """
    engagement_cols = (
        "votes_up",
        "votes_funny",
        "weighted_vote_score",
        "comment_count",
    )
    derived_cols = {
        **{name: null_to_zero(name) for name in engagement_cols},
        "num_games_owned": null_to_zero("num_games_owned"),
        "reviewer_num_reviews": null_to_zero("num_reviews"),
        **sentiment_one_hot(F.col("sentiment_label")),
        "day_of_week": F.weekday(utc_day("timestamp_created")),
        "hour_of_day": utc_hour("timestamp_created"),
        "log_playtime_at_review": log_playtime(F.col("playtime_at_review")),
    }
    hot_keys = find_hot_keys(reviews_df, "reviewer_id")
    labelled_df = join_sentiment_labels(reviews_df, scores_df)
    joined_df = salted_join(labelled_df, reviewers_df, "reviewer_id", "left", hot_keys)
    return joined_df.withColumns(derived_cols).select(*FEATURES.names, "appid")


def summarize_features(features_df: DataFrame) -> DataFrame:
    """Rank sentiment labels by descending row count, with the overall total and base rate."""
    label_counts_df = features_df.groupBy("sentiment_label").agg(
        F.count("*").alias("label_count"),
        F.count_if("voted_up").alias("recommended"),
        F.count("voted_up").alias("verdicts"),
    )
    # An unpartitioned window is safe here because there is only one row per label.
    rank_window = Window.orderBy(F.desc("label_count"), "sentiment_label")
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    base_rate = F.try_divide(
        F.sum("recommended").over(total_window), F.sum("verdicts").over(total_window)
    )
    return label_counts_df.select(
        "sentiment_label",
        F.row_number().over(rank_window).alias("position"),
        "label_count",
        F.sum("label_count").over(total_window).alias("total_rows"),
        base_rate.alias("base_rate"),
    )


def resolve_input_columns(
    features_df: DataFrame, exclude: Collection[str] = ()
) -> list[str]:
    """Return the feature columns that are present and not excluded, ignoring unknown exclusions."""
    input_cols = [
        name
        for name in MODEL_INPUTS
        if name in features_df.columns and name not in exclude
    ]
    if not input_cols:
        raise ValueError("no model input is left")
    return input_cols


def input_value(name: str) -> Column:
    """Cast a feature column to double, mapping true to 1 and null to 0."""
    return null_to_zero(F.col(name).cast("double"))


def select_features(features_df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Select each review's ID, label and unscaled features, omitting those in ``exclude``."""
    input_cols = (
        input_value(name).alias(name)
        for name in resolve_input_columns(features_df, exclude)
    )
    return features_df.select("recommendation_id", "voted_up", *input_cols)


def input_vector(input_cols: Sequence[str]) -> Column:
    """Assemble the feature columns into a single array column."""
    return F.array(*map(input_value, input_cols))


def scaling_statistics(values: Column) -> list[Column]:
    """Aggregate feature arrays to ``center`` (means) and ``scale`` (population std deviations).

    Constant features are detected by their range, since floating-point error can give them a tiny
    nonzero deviation. They are centered on their value and given a scale of 1.
    """
    metrics = ("min", "max", "mean", "variance")
    summary = Summarizer.metrics(*metrics).summary(array_to_vector(values))
    feature_stats = F.arrays_zip(
        *(vector_to_array(summary[name]).alias(name) for name in metrics)
    )
    population_correction = 1 - 1 / F.count("*")

    def compute_center(stats: Column) -> Column:
        return F.when(stats["min"] < stats["max"], stats["mean"]).otherwise(
            stats["min"]
        )

    def compute_scale(stats: Column) -> Column:
        stddev = F.sqrt(stats["variance"] * population_correction)
        return F.when((stats["min"] < stats["max"]) & (stddev > 0), stddev).otherwise(
            1.0
        )

    return [
        F.transform(feature_stats, compute_center).alias("center"),
        F.transform(feature_stats, compute_scale).alias("scale"),
    ]


def build_z_score_columns(
    train_df: DataFrame, input_cols: Sequence[str]
) -> dict[str, Column]:
    """Build a z-score expression per feature from the materialized training set's statistics.

    The expressions are null if the training set is empty.
    """
    if train_df.isEmpty():
        return dict.fromkeys(input_cols, F.lit(None).cast("double"))
    centers, scales = train_df.agg(
        *scaling_statistics(input_vector(input_cols))
    ).first()
    return {
        name: (input_value(name) - center) * (1 / scale)
        for name, center, scale in zip(input_cols, centers, scales, strict=True)
    }


def standardize(df: DataFrame, input_cols: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Standardize features to z-scores using statistics from the training split only."""
    z_scores = build_z_score_columns(df.filter(F.col("split") == "train"), input_cols)
    return df.withColumns(z_scores).select("recommendation_id", "split", *input_cols)
