"""Train the recommendation classifiers, compare them on two holdouts, and save the random forest.

The random holdout tests whether the features predict the label at all. The temporal holdout is
stricter: it tests whether a model trained on older reviews generalizes to newer ones.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import (
    run_concurrently,
    create_local_df,
    repartition_by_row_count,
    materialize_as_parquet,
)
from reviewtide.models import classifiers
from reviewtide.models.classifiers import Classifier, Model, TrainingSet
from reviewtide.models.evaluation import build_evaluation_document, export_evaluation
from reviewtide.operators import metrics
from reviewtide.operators.features import (
    MODEL_INPUTS,
    resolve_input_columns,
    filter_known_verdicts,
)
from reviewtide.operators.splits import (
    ClassCounts,
    filter_split,
    stratified_split,
    temporal_split,
)
from reviewtide.sources.tables import publish

log = logging.getLogger(__name__)

ModelTrainers = Mapping[str, Callable[[TrainingSet, Sequence[str]], Model]]

LOGISTIC = "logistic_regression"
FOREST = "random_forest"
CORE_MODELS = {LOGISTIC: classifiers.fit_logistic, FOREST: classifiers.fit_forest}
ALL_MODELS = {**CORE_MODELS, "boosted_trees": classifiers.fit_boosted}

# Possible target leakage: votes are cast after a review is written and may depend on its label.
POSSIBLY_CIRCULAR = ("weighted_vote_score",)

TEST_ROWS_PER_TASK = 250_000

AREAS = "model STRING, split STRING, roc_auc DOUBLE, n_test BIGINT, base_rate DOUBLE"
ABLATION = (
    "model STRING, split STRING, excluded STRING, input_count INT, n_test BIGINT, "
    "full_auc DOUBLE, ablated_auc DOUBLE"
)


def build_model_trainers(
    boosted: bool, max_train_rows: int | None = classifiers.MAX_TRAIN_ROWS
) -> ModelTrainers:
    """Return fit functions by model name, capping the training rows of tree-based models."""
    return {
        name: fit if name == LOGISTIC else partial(fit, max_train_rows=max_train_rows)
        for name, fit in (ALL_MODELS if boosted else CORE_MODELS).items()
    }


class HoldOut(NamedTuple):
    """The train and test sets of a split; ``train`` is None if it is missing a class."""

    train: TrainingSet | None
    test: DataFrame

    @classmethod
    def of(cls, split: DataFrame) -> Self:
        """Build the train and test sets from rows already assigned to a split.

        Test rows cluster at the ends of the split's sort order, so they are repartitioned to
        avoid running all predictions in a few tasks.
        """
        test_df = materialize_as_parquet(
            repartition_by_row_count(filter_split(split, "test"), TEST_ROWS_PER_TASK),
            "test-rows",
        )
        return cls(TrainingSet.of(filter_split(split, "train")), test_df)


@dataclass(frozen=True)
class Experiment:
    """Features and their holdouts, split once so that every model is tested on the same rows."""

    features: DataFrame
    hold_outs: Mapping[str, HoldOut]
    n_test: int
    base_rate: float | None

    @classmethod
    def on(cls, features: DataFrame) -> Self:
        """Build a stratified random split, plus a temporal one if ``timestamp_created`` exists."""
        selected_names = {
            "recommendation_id",
            "voted_up",
            "timestamp_created",
            *MODEL_INPUTS,
        }
        columns = [name for name in features.columns if name in selected_names]
        labelled_df = materialize_as_parquet(
            filter_known_verdicts(features).select(*columns), "model-rows"
        )
        splitters = {"random": stratified_split}
        if "timestamp_created" in labelled_df.columns:
            splitters["temporal"] = temporal_split

        def build_hold_out(name: str) -> HoldOut:
            return HoldOut.of(splitters[name](labelled_df))

        results = run_concurrently(partial(build_hold_out, name) for name in splitters)
        hold_outs = dict(zip(splitters, results, strict=True))
        counts = ClassCounts.of(labelled_df)
        base_rate = counts.positives / counts.total if counts.total else None
        return cls(labelled_df, hold_outs, hold_outs["random"].test.count(), base_rate)

    def run(
        self, models: ModelTrainers, output: str, exclude: Collection[str]
    ) -> dict[tuple[str, str], float | None]:
        """Fit all models on all splits, save the results and return ROC AUC by (model, split)."""
        input_columns = resolve_input_columns(self.features, exclude)
        trials = [(model, split) for model in models for split in self.hold_outs]
        results = run_concurrently(
            partial(self._trial, models, *trial, input_columns) for trial in trials
        )
        predictions_df = reduce(DataFrame.unionByName, (df for _, df in results))

        auc_by_trial = dict.fromkeys(trials)
        for row in metrics.roc_auc(predictions_df, ["model", "split"]).collect():
            auc_by_trial[row.model, row.split] = row.roc_auc
            log.info(
                "%s on the %s split: ROC area %s", row.model, row.split, row.roc_auc
            )
        report_df = metrics.classification_report(predictions_df, ["model", "split"])
        publish(report_df, report_path(output, exclude))

        forest, forest_predictions_df = results[trials.index((FOREST, "random"))]
        importances = None
        if forest:
            classifiers.save_forest(
                predictions_df.sparkSession, forest, model_path(output, exclude)
            )
            importances = classifiers.ranked_importances(forest)
        export_evaluation(
            build_evaluation_document(
                FOREST,
                forest_predictions_df,
                self.base_rate,
                exclude,
                importances,
                auc_by_trial,
            ),
            evaluation_path(output, exclude),
        )
        return auc_by_trial

    def _trial(
        self,
        models: ModelTrainers,
        model: str,
        split: str,
        input_columns: Sequence[str],
    ) -> tuple[Model | None, DataFrame]:
        training_set, test_df = self.hold_outs[split]
        fitted_model = (
            models[model](training_set, input_columns) if training_set else None
        )
        predictions_df = classifiers.predict(fitted_model, test_df).select(
            F.lit(model).alias("model"),
            F.lit(split).alias("split"),
            F.col("voted_up").alias("label"),
            F.col("probability").alias("score"),
            "prediction",
        )
        return fitted_model, materialize_as_parquet(predictions_df, "cases")


def model_path(output: str, exclude: Collection[str] = ()) -> str:
    """Return the path of the random forest trained without the ``exclude`` features."""
    suffix = "_".join(["_minus", *sorted(set(exclude))]) if exclude else ""
    return f"{output}/forest{suffix}"


def evaluation_path(output: str, exclude: Collection[str] = ()) -> str:
    """Return the path of the random forest's evaluation document."""
    return f"{model_path(output, exclude)}_eval"


def report_path(output: str, exclude: Collection[str] = ()) -> str:
    """Return the path of the precision, recall and F1 report for all models in the run."""
    return f"{model_path(output, exclude)}_report"


def train_models(
    features: DataFrame,
    output: str,
    exclude: Collection[str] = (),
    models: ModelTrainers = ALL_MODELS,
) -> DataFrame:
    """Train the models and compare their ROC AUC on both holdouts.

    A small ``gap`` means that a model generalizes well over time. Saves the random-split forest,
    its evaluation document, and the precision, recall and F1 of every model and split under
    ``output``.
    """
    experiment = Experiment.on(features)
    auc_by_trial = experiment.run(models, output, exclude)
    rows = [
        (*trial, auc_by_trial[trial], experiment.n_test, experiment.base_rate)
        for trial in auc_by_trial
    ]
    return metrics.compare_splits(create_local_df(features.sparkSession, rows, AREAS))


def run_ablation(
    features: DataFrame,
    output: str,
    exclude: Collection[str] = POSSIBLY_CIRCULAR,
    models: ModelTrainers = CORE_MODELS,
) -> DataFrame:
    """Train with and without the ``exclude`` features, save both runs and report the AUC drop."""
    ablation_fields = (
        ",".join(sorted(set(exclude))),
        len(resolve_input_columns(features, exclude)),
    )
    experiment = Experiment.on(features)
    variants = [(), exclude] if exclude else [()]
    results = run_concurrently(
        partial(experiment.run, models, output, excluded) for excluded in variants
    )
    full_aucs, ablated_aucs = results[0], results[-1]
    rows = [
        (
            *trial,
            *ablation_fields,
            experiment.n_test,
            full_aucs[trial],
            ablated_aucs[trial],
        )
        for trial in full_aucs
    ]
    auc_drop = F.col("full_auc") - F.col("ablated_auc")
    return create_local_df(features.sparkSession, rows, ABLATION).withColumn(
        "auc_drop", auc_drop
    )


def train_and_save_forest(train: DataFrame, path: str) -> None:
    """Fit and save the random forest on stored or materialized rows, unless a class is missing."""
    if training_set := TrainingSet.of(train):
        forest = classifiers.fit_forest(training_set, resolve_input_columns(train))
        classifiers.save_forest(train.sparkSession, forest, path)


def load_required_forest(spark: SparkSession, path: str) -> Classifier:
    """Load the random forest at ``path``, raising ``FileNotFoundError`` if there is none."""
    forest = classifiers.load_forest(spark, path)
    if forest is None:
        raise FileNotFoundError(f"no model was saved at {path}")
    return forest


def predict_recommendations(
    features: DataFrame, forest: Classifier | None
) -> DataFrame:
    """Return the predicted and actual label of each review, without retraining."""
    return classifiers.predict(forest, features).select(
        "recommendation_id", "appid", "voted_up", "probability", "prediction"
    )
