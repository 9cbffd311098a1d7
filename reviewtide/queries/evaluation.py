"""Named queries that evaluate single-feature baselines for predicting ``voted_up``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, new_scratch_path, create_local_df
from reviewtide.functions.numbers import null_to_zero
from reviewtide.functions.sentiment import signed_sentiment
from reviewtide.models import evaluation
from reviewtide.operators import metrics
from reviewtide.operators.features import filter_known_verdicts
from reviewtide.operators.splits import filter_split, stratified_split, temporal_split
from reviewtide.queries.inputs import load_labelled_reviews, tables

# Maps each baseline scorer to the column it ranks reviews by.
SCORERS = {
    "sentiment": "sentiment_signed",
    "helpfulness": "weighted_vote_score",
    "playtime": "playtime_at_review",
}


def _sentiment_predictor_columns(score: Column) -> list[Column]:
    return [
        F.col("voted_up").alias("label"),
        score.alias("score"),
        (score > 0).alias("prediction"),
    ]


def _load_sentiment_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_reviews(spark, data_dir).select(
        "appid", *_sentiment_predictor_columns(F.col("sentiment_signed"))
    )


def _load_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews_df, scores_df = tables(spark, data_dir, "reviews", "review_scores")
    signed_score = signed_sentiment(F.col("sentiment_label"), F.col("sentiment_score"))
    return reviews_df.join(
        scores_df.withColumn("sentiment_signed", signed_score),
        "recommendation_id",
        "left",
    )


def _unpivot_signals(df: DataFrame) -> DataFrame:
    score_columns = [
        F.col(column).cast("double").alias(name) for name, column in SCORERS.items()
    ]
    return df.unpivot(
        F.col("voted_up").alias("label"), score_columns, "scorer", "score"
    )


def _compute_auc_by_scorer(
    spark: SparkSession,
    data_dir: str,
    auc_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    scores_df = _unpivot_signals(_load_signals(spark, data_dir))
    scorers_df = create_local_df(spark, [(name,) for name in SCORERS], "scorer STRING")
    auc_df = scorers_df.join(auc_fn(scores_df, ["scorer"]), "scorer", "left")
    return auc_df.fillna(0, [metrics.POSITIVES, metrics.NEGATIVES])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of the sentiment, helpfulness and playtime baselines."""
    return _compute_auc_by_scorer(spark, data_dir, metrics.roc_auc)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each baseline's ROC AUC to within 0.001; cheap enough for frequent monitoring."""
    return _compute_auc_by_scorer(spark, data_dir, metrics.approx_roc_auc)


def split_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each baseline's ROC AUC on the random and temporal holdouts to detect drift."""
    columns = ["recommendation_id", "timestamp_created", "voted_up", *SCORERS.values()]
    labelled_df = materialize(
        filter_known_verdicts(load_labelled_reviews(spark, data_dir)).select(*columns)
    )
    random_df, temporal_df = (
        _unpivot_signals(filter_split(split_fn(labelled_df), "test")).withColumn(
            "split", F.lit(name)
        )
        for name, split_fn in {
            "random": stratified_split,
            "temporal": temporal_split,
        }.items()
    )
    auc_df = metrics.roc_auc(random_df.unionByName(temporal_df), ["scorer", "split"])
    return metrics.compare_splits(auc_df.select("scorer", "split", "roc_auc"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for predicting ``voted_up`` from positive sentiment."""
    return metrics.confusion_matrix(_load_sentiment_cases(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for the sentiment baseline."""
    return metrics.classification_report(_load_sentiment_cases(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sentiment baseline's ROC curve, downsampled for plotting."""
    return metrics.roc_curve(_load_sentiment_cases(spark, data_dir))


def evaluation_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the sentiment baseline per game against a majority-class baseline."""
    return metrics.evaluate_by_game(_load_sentiment_cases(spark, data_dir))


def export_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sentiment baseline's evaluation as JSON and read back its main metrics.

    The test set is the temporal holdout: the latest 25% of reviews.
    """
    labelled_df = filter_known_verdicts(load_labelled_reviews(spark, data_dir))
    split_df = temporal_split(
        labelled_df.select(
            "recommendation_id", "timestamp_created", "voted_up", "sentiment_signed"
        )
    )
    predictions_df = filter_split(split_df, "test").select(
        *_sentiment_predictor_columns(null_to_zero("sentiment_signed"))
    )
    base_rate = split_df.agg(F.avg(F.col("voted_up").cast("int"))).first()[0]
    path = new_scratch_path(spark, "evaluation")
    document = evaluation.build_evaluation_document(
        "sentiment", predictions_df, base_rate
    )
    evaluation.export_evaluation(document, path)
    return evaluation.read_evaluation(spark, path).select(
        "model", "n_test", "base_rate", "confusion_matrix.*", "accuracy", "roc_auc"
    )
