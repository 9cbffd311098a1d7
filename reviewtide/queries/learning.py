"""Feature engineering, train/test splits and models that predict whether a review recommends."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import new_scratch_path, create_local_df
from reviewtide.models import classifiers
from reviewtide.models.classifiers import Classifier, TrainingSet
from reviewtide.models.game_models import fit_logistic_by_game
from reviewtide.operators import features, splits
from reviewtide.plans import training
from reviewtide.plans.dashboard import read_panel
from reviewtide.plans.features import rebuild_features
from reviewtide.plans.model_panels import publish_model_panels
from reviewtide.queries import inputs
from reviewtide.sources.store import Store

MODEL_SUMMARY_SCHEMA = (
    "evaluation STRING, model STRING, n_test BIGINT, base_rate DOUBLE, random_auc DOUBLE, "
    "temporal_auc DOUBLE, auc_drop DOUBLE, tn BIGINT, fp BIGINT, fn BIGINT, tp BIGINT, "
    "fpr ARRAY<DOUBLE>, tpr ARRAY<DOUBLE>, top_inputs ARRAY<STRING>, top_importances ARRAY<DOUBLE>"
)


def _load_model_rows(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    reviews_df = features.filter_known_verdicts(
        inputs.load_labelled_reviews(spark, data_dir)
    )
    return reviews_df.select("recommendation_id", *columns)


def _load_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.filter_known_verdicts(inputs.features(spark, data_dir))


def _load_model_inputs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    features_df = _load_model_features(spark, data_dir)
    return features_df.select(
        "recommendation_id", "voted_up", *features.MODEL_INPUTS, *columns
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the feature file from reviews, reviewers and sentiment scores, and read it back."""
    return rebuild_features(
        Store.open(spark, data_dir), new_scratch_path(spark, "features")
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature set's row count, base rate and sentiment label distribution."""
    return features.summarize_features(inputs.load_labelled_reviews(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 17 features of each labelled review exactly as passed to the tree models."""
    return features.select_features(inputs.features(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a random 25% of the labelled reviews, stratified by ``voted_up``."""
    return splits.stratified_split(_load_model_rows(spark, data_dir, "voted_up"))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the most recent 25% of the labelled reviews."""
    return splits.temporal_split(
        _load_model_rows(spark, data_dir, "timestamp_created", "voted_up")
    )


def approx_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out roughly the most recent 25%, avoiding the sort that exact split sizes require."""
    return splits.approx_temporal_split(
        _load_model_rows(spark, data_dir, "timestamp_created")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the features to z-scores using statistics from the temporal training set only."""
    return features.standardize(
        splits.temporal_split(_load_model_features(spark, data_dir))
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weights that balance the minority and majority classes in the training set."""
    weighted_df = splits.add_class_weights(
        splits.filter_split(temporal_split(spark, data_dir), "train")
    )
    return weighted_df.select(
        "recommendation_id", "voted_up", "balanced_weight", "boost_weight"
    )


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline on the temporal training set and return its coefficients."""
    split_df = splits.temporal_split(_load_model_features(spark, data_dir))
    return classifiers.logistic_coefficients(splits.filter_split(split_df, "train"))


def train_logistic_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic baseline per game to compare base rates and predictability."""
    return fit_logistic_by_game(_load_model_features(spark, data_dir))


def _predict_latest_quarter(
    spark: SparkSession, data_dir: str, fit_fn: Callable[[TrainingSet], Classifier]
) -> DataFrame:
    split_df = splits.temporal_split(
        _load_model_inputs(spark, data_dir, "timestamp_created")
    )
    train, test = training.HoldOut.of(split_df)
    predictions_df = classifiers.predict(fit_fn(train) if train else None, test)
    return predictions_df.select(
        "recommendation_id", "voted_up", "probability", "prediction"
    )


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on the earlier reviews and predict the most recent 25%."""
    return _predict_latest_quarter(spark, data_dir, classifiers.fit_forest)


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees on the earlier reviews and predict the most recent 25%."""
    return _predict_latest_quarter(spark, data_dir, classifiers.fit_boosted)


def _save_and_reload_forest(spark: SparkSession, data_dir: str) -> Classifier | None:
    split_df = splits.stratified_split(_load_model_inputs(spark, data_dir))
    model_path = new_scratch_path(spark, "forest")
    training.train_and_save_forest(splits.filter_split(split_df, "train"), model_path)
    return classifiers.load_forest(spark, model_path)


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the saved random forest."""
    return classifiers.feature_importances(
        spark, _save_and_reload_forest(spark, data_dir)
    )


def predict_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ``voted_up`` for every labelled review with the saved random forest."""
    forest = _save_and_reload_forest(spark, data_dir)
    return training.predict_recommendations(inputs.features(spark, data_dir), forest)


def train_recommendation_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three classifiers on a random and a temporal hold-out, and save the forest."""
    return training.train_models(
        inputs.features(spark, data_dir), new_scratch_path(spark, "models")
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much performance depends on the helpfulness score, which may leak the target."""
    return training.run_ablation(
        inputs.features(spark, data_dir), new_scratch_path(spark, "models")
    )


def model_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the ablation's two evaluations, publish their panels and summarize them by model."""
    models_dir = new_scratch_path(spark, "models")
    output_dir = new_scratch_path(spark, "model-panels")
    training.run_ablation(inputs.features(spark, data_dir), models_dir)
    panel_names = publish_model_panels(spark, models_dir, output_dir)
    if not panel_names:
        return create_local_df(spark, [], MODEL_SUMMARY_SCHEMA)
    panels = {name: read_panel(spark, output_dir, name) for name in panel_names}
    join_keys = ["evaluation", "model"]

    def collect_ordered_arrays(panel_name: str, **columns: str) -> DataFrame:
        sorted_structs = F.sort_array(
            F.collect_list(F.struct("position", *columns.values()))
        )
        array_columns = (
            sorted_structs[column].alias(alias) for alias, column in columns.items()
        )
        return panels[panel_name].groupBy(*join_keys).agg(*array_columns)

    return (
        panels["roc_areas"]
        .join(panels["ablation"].select(*join_keys, "auc_drop"), join_keys)
        .join(panels["confusion_matrix"], join_keys, "left")
        .join(
            collect_ordered_arrays("roc_curve", fpr="fpr", tpr="tpr"), join_keys, "left"
        )
        .join(
            collect_ordered_arrays(
                "top_inputs", top_inputs="input", top_importances="importance"
            ),
            join_keys,
            "left",
        )
    )
