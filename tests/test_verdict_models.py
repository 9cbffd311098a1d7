"""Splits and classifiers, checked against NumPy references and by their AUC on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewtide.cluster import materialize
from reviewtide.models.evaluation import read_evaluation
from reviewtide.models.game_models import fit_logistic_by_game
from reviewtide.operators import splits
from reviewtide.operators.features import MODEL_INPUTS, filter_known_verdicts
from reviewtide.plans.dashboard import read_panel
from reviewtide.queries import evaluation, inputs, learning
from reviewtide.queries.learning_sql import SPLIT_FEATURES
from tests.support import (
    compute_pairwise_auc,
    review,
    run_sql,
    score,
    values,
    write_tables,
)


def load_model_rows(data_dir):
    """Load the labelled rows in chronological order, with their appid and unscaled features."""
    feature_exprs = ", ".join(
        f"coalesce(f.{name}::DOUBLE, 0) AS {name}" for name in MODEL_INPUTS
    )
    query = f"""
        SELECT recommendation_id, appid, f.voted_up, split, {feature_exprs}
        FROM {SPLIT_FEATURES} f JOIN reviews USING (recommendation_id) ORDER BY position
    """
    return run_sql(query, data_dir).to_pandas()


class ReferenceLogisticRegression:
    """Class-balanced, L2-regularized logistic regression fit by iteratively reweighted least squares."""

    def __init__(self, train):
        raw_features = train[list(MODEL_INPUTS)].to_numpy()
        self.labels = train.voted_up.to_numpy(float)
        self.center = raw_features.mean(axis=0)
        self.scale = np.where(
            np.ptp(raw_features, axis=0) > 0, raw_features.std(axis=0), 1
        )
        self.design = self.terms(train)
        positive_rate = self.labels.mean()
        self.weights = 0.5 / np.where(self.labels, positive_rate, 1 - positive_rate)
        self.solution = np.zeros(18)
        for _ in range(200):
            log_odds = self.design @ self.solution
            probability = (1 + np.tanh(log_odds / 2)) / 2
            irls_weights = self.weights * probability * (1 - probability)
            hessian = self.design.T * irls_weights @ self.design + np.diag(
                [1] * 17 + [0]
            )
            rhs = self.design.T @ (
                irls_weights * log_odds + self.weights * (self.labels - probability)
            )
            self.solution += (np.linalg.solve(hessian, rhs) - self.solution) / 4

    def terms(self, pdf):
        z_scores = (pdf[list(MODEL_INPUTS)].to_numpy() - self.center) / self.scale
        return np.column_stack([z_scores, np.ones(len(pdf))])

    def objective(self, coefficients):
        losses = np.logaddexp(0, (1 - 2 * self.labels) * (self.design @ coefficients))
        return self.weights @ losses + np.sum(coefficients[:-1] ** 2) / 2


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return materialize(filter_known_verdicts(inputs.features(spark, sample_dir)))


def test_stratified_split_has_exact_class_counts(spark, data_dir):
    split_pdf = learning.stratified_split(spark, data_dir).toPandas()
    expected_pdf = load_model_rows(data_dir)
    assert sorted(split_pdf.recommendation_id) == sorted(expected_pdf.recommendation_id)
    test_pdf = split_pdf[split_pdf.split == "test"]
    assert len(test_pdf) == math.ceil(len(split_pdf) / 4)
    assert test_pdf.voted_up.sum() == int(
        len(test_pdf) * split_pdf.voted_up.sum() / max(len(split_pdf), 1) + 0.5
    )
    for label, group in split_pdf.groupby("voted_up"):
        assert set(group.class_test_rows) == {(test_pdf.voted_up == label).sum()}


def test_stratified_split_depends_only_on_ids_and_seed(features):
    def get_test_ids(df, **options):
        split_df = splits.stratified_split(df, **options)
        return set(values(splits.filter_split(split_df, "test"), "recommendation_id"))

    test_ids = get_test_ids(features)
    assert get_test_ids(features.repartition(3, "appid")) == test_ids
    assert len(get_test_ids(features, seed=7) & test_ids) == pytest.approx(
        len(test_ids) / 4, rel=0.2
    )
    for column in ("recommendation_id", "timestamp_created", "appid"):
        sorted_rows = values(features, F.col(column).alias("by"), "recommendation_id")
        first_half_ids = {key for _, key in sorted_rows[: len(sorted_rows) // 2]}
        assert len(first_half_ids & test_ids) == pytest.approx(
            len(test_ids) / 2, rel=0.1
        )


@pytest.mark.parametrize("split", [splits.stratified_split, splits.temporal_split])
@pytest.mark.parametrize(
    ("total", "held_out"), [(1, 1), (2, 1), (5, 2), (65_102, 16_276)]
)
def test_split_holds_out_a_quarter_rounded_up(spark, split, total, held_out):
    df = spark.range(total).selectExpr(
        "string(id) AS recommendation_id",
        "id % 5 > 0 AS voted_up",
        "timestamp_seconds(0) AS timestamp_created",
    )
    assert splits.filter_split(split(df), "test").count() == held_out


def test_split_comparison_computes_scorer_auc_on_both_test_sets(spark, data_dir):
    labelled_df = inputs.load_labelled_reviews(spark, data_dir)
    scores_pdf = labelled_df.select(
        "recommendation_id", "voted_up", *evaluation.SCORERS.values()
    ).toPandas()
    results_by_scorer = {
        row.scorer: row
        for row in evaluation.split_comparison(spark, data_dir).collect()
    }
    assert len(results_by_scorer) == (3 if len(scores_pdf) else 0)
    splits_by_auc_col = {
        "random_auc": learning.stratified_split,
        "temporal_auc": learning.temporal_split,
    }
    for auc_col, split in splits_by_auc_col.items():
        test_ids = values(
            splits.filter_split(split(spark, data_dir), "test"), "recommendation_id"
        )
        for scorer, row in results_by_scorer.items():
            score_col = evaluation.SCORERS[scorer]
            test_pdf = scores_pdf[scores_pdf.recommendation_id.isin(test_ids)].dropna(
                subset=score_col
            )
            assert row[auc_col] == pytest.approx(
                compute_pairwise_auc(test_pdf.voted_up, test_pdf[score_col])
            )


def test_approx_temporal_split_cuts_near_75th_percentile_and_keeps_ties_together(
    spark, data_dir
):
    split_pdf = learning.approx_temporal_split(spark, data_dir).toArrow().to_pandas()
    assert len(split_pdf) == len(load_model_rows(data_dir))
    assert (
        split_pdf.cut_time.nunique() <= 1
        and split_pdf.cut_time.isin(split_pdf.timestamp_created).all()
    )
    assert (split_pdf.timestamp_created < split_pdf.cut_time).sum() <= 0.751 * len(
        split_pdf
    ) + 1
    assert (split_pdf.timestamp_created <= split_pdf.cut_time).sum() >= 0.749 * len(
        split_pdf
    ) - 1
    assert (
        (split_pdf.split == "train")
        == (split_pdf.timestamp_created <= split_pdf.cut_time)
    ).all()


@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_logistic_coefficients_minimize_objective(spark, data_dir):
    train_pdf = load_model_rows(data_dir).query("split == 'train'")
    reference = ReferenceLogisticRegression(train_pdf)
    fitted_pdf = learning.train_logistic(spark, data_dir).toPandas().set_index("term")
    coefficients = fitted_pdf.coefficient[[*MODEL_INPUTS, "intercept"]].to_numpy()
    assert len(fitted_pdf) == 18 and set(fitted_pdf.train_rows) == {len(train_pdf)}
    assert list(fitted_pdf.objective) == pytest.approx(
        [reference.objective(coefficients)] * 18, rel=1e-12
    )
    assert reference.objective(coefficients) == pytest.approx(
        reference.objective(reference.solution), rel=1e-8
    )


@pytest.mark.parametrize(
    "rows_per_task", [100_000, 100], ids=["within_tasks", "across_tasks"]
)
def test_per_game_models_match_reference_fits(spark, data_dir, rows_per_task):
    labelled_df = filter_known_verdicts(inputs.features(spark, data_dir))
    models_df = fit_logistic_by_game(labelled_df, rows_per_task=rows_per_task)
    models_by_game = {row.appid: row for row in models_df.collect()}
    rows_by_game = dict(list(load_model_rows(data_dir).groupby("appid")))
    assert models_by_game.keys() == rows_by_game.keys()
    for appid, game_pdf in rows_by_game.items():
        train_pdf = game_pdf[: 3 * len(game_pdf) // 4]
        test_pdf = game_pdf[3 * len(game_pdf) // 4 :]
        objective = auc = None
        if train_pdf.voted_up.nunique() == 2:
            reference = ReferenceLogisticRegression(train_pdf)
            objective = reference.objective(reference.solution)
            auc = compute_pairwise_auc(
                test_pdf.voted_up, reference.terms(test_pdf) @ reference.solution
            )
        expected = (
            appid,
            len(train_pdf),
            len(test_pdf),
            game_pdf.voted_up.mean(),
            objective,
            auc,
        )
        assert tuple(models_by_game[appid]) == pytest.approx(expected, abs=1e-8)


def test_stddev_underflow_does_not_cause_division_by_zero(spark, tmp_path):
    reviews = [
        review(n, voted_up=n > 0, weighted_vote_score=n * 1e-300) for n in range(4)
    ]
    data_dir = write_tables(
        tmp_path, reviews=reviews, review_scores=map(score, range(4))
    )
    models_df = learning.train_logistic_by_game(spark, data_dir)
    assert values(models_df, "objective") == pytest.approx([3 * math.log(2)])


def test_random_forest_auc_meets_sentiment_baseline(spark, sample_dir):
    assert_auc_meets_sentiment_baseline(
        learning.train_forest(spark, sample_dir), sample_dir, slack=0.02
    )


@pytest.mark.slow
def test_full_boosted_ensemble_auc_meets_sentiment_baseline(spark, sample_dir):
    assert_auc_meets_sentiment_baseline(
        learning.train_boosted(spark, sample_dir), sample_dir, slack=0.05
    )


def test_model_panels_compare_full_and_ablated_evaluations(spark, awkward_dir):
    panels_df = learning.model_panels(spark, awkward_dir)
    assert (
        panels_df.dtypes
        == spark.createDataFrame([], learning.MODEL_SUMMARY_SCHEMA).dtypes
    )
    rows = {(row.evaluation, row.model): row for row in panels_df.collect()}
    assert len(rows) == 4
    for (_, model), row in rows.items():
        assert row.auc_drop == rows["full", model].random_auc - row.random_auc
    ablated = rows["minus_weighted_vote_score", "random_forest"]
    assert ablated.tn + ablated.fp + ablated.fn + ablated.tp == ablated.n_test
    assert (
        len(ablated.top_inputs) == 10
        and "weighted_vote_score" not in ablated.top_inputs
    )
    assert rows["full", "logistic_regression"][7:] == (None,) * 8


def assert_auc_meets_sentiment_baseline(predictions_df, sample_dir, slack):
    predictions_pdf = predictions_df.toPandas()
    test_pdf = load_model_rows(sample_dir).query("split == 'test'")
    assert sorted(predictions_pdf.recommendation_id) == sorted(
        test_pdf.recommendation_id
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert (predictions_pdf.prediction == (predictions_pdf.probability > 0.5)).all()
    baseline_auc = compute_pairwise_auc(test_pdf.voted_up, test_pdf.sentiment_signed)
    assert (
        compute_pairwise_auc(predictions_pdf.voted_up, predictions_pdf.probability)
        >= baseline_auc - slack
    )


def test_saved_forest_predicts_every_labelled_review(spark, sample_dir):
    predictions_pdf = learning.predict_recommendations(spark, sample_dir).toPandas()
    assert (
        len(predictions_pdf) == inputs.load_labelled_reviews(spark, sample_dir).count()
    )
    non_null_pdf = predictions_pdf.dropna()
    model_rows_pdf = load_model_rows(sample_dir)
    assert len(non_null_pdf) == len(model_rows_pdf) < len(predictions_pdf)
    baseline_auc = compute_pairwise_auc(
        model_rows_pdf.voted_up, model_rows_pdf.sentiment_signed
    )
    assert (
        compute_pairwise_auc(non_null_pdf.voted_up, non_null_pdf.probability)
        >= baseline_auc
    )


def test_importances_are_ranked_normalized_and_zero_for_constant_feature(
    spark, awkward_dir
):
    ranked_pdf = (
        learning.feature_importances(spark, awkward_dir)
        .toPandas()
        .sort_values("position")
    )
    assert sorted(ranked_pdf.feature) == sorted(MODEL_INPUTS)
    assert (
        ranked_pdf.importance.sum() == pytest.approx(1)
        and ranked_pdf.importance.is_monotonic_decreasing
    )
    assert list(ranked_pdf.top_ten) == [True] * 10 + [False] * 7
    assert list(ranked_pdf.iloc[-1][:3]) == ["written_during_early_access", 0, 17]


@pytest.mark.parametrize("size", [0, 8])
def test_training_is_skipped_without_both_classes(spark, tmp_path, size):
    data_dir = write_tables(
        tmp_path,
        reviews=map(review, range(size)),
        review_scores=map(score, range(size)),
    )
    for query in (
        learning.train_logistic,
        learning.train_forest,
        learning.train_boosted,
        learning.feature_importances,
        learning.predict_recommendations,
        learning.model_panels,
    ):
        assert query(spark, data_dir).collect() == []
    comparison_df = learning.train_recommendation_models(spark, data_dir)
    assert (
        values(comparison_df, "n_test", "random_auc", "gap")
        == [(size // 4, None, None)] * 3
    )
    assert values(learning.feature_ablation(spark, data_dir), "auc_drop") == [None] * 4
