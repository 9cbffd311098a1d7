"""Test evaluation metrics and approximations against their definitions and error bounds."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewtide.cluster import create_local_df
from reviewtide.models.evaluation import (
    build_evaluation_document,
    export_evaluation,
    read_evaluation,
)
from reviewtide.operators import metrics
from reviewtide.operators.reports import approx_helpfulness_percentiles
from reviewtide.queries import evaluation, reports
from reviewtide.queries.inputs import tables
from tests.support import compute_pairwise_auc, values

pytestmark = pytest.mark.usefixtures("many_partitions")

PREDICTION_SCHEMA = "label BOOLEAN, score DOUBLE, prediction BOOLEAN"
SCORE_STRATEGY = st.none() | st.sampled_from([0.0, -0.0, 1.0]) | st.floats(-1e9, 1e9)


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.none() | st.booleans(), SCORE_STRATEGY), max_size=60))
def test_roc_auc_matches_pairwise_definition(spark, rows):
    non_null_rows = [row for row in rows if None not in row]
    expected = compute_pairwise_auc(
        [label for label, _ in non_null_rows], [score for _, score in non_null_rows]
    )
    actual = metrics.roc_auc(
        create_local_df(spark, rows, "label BOOLEAN, score DOUBLE")
    ).first()
    assert actual.roc_auc == pytest.approx(expected)
    assert actual.positives + actual.negatives == len(non_null_rows)


def assert_estimates_close(approx_df, exact_df):
    for approx_row, exact_row in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert tuple(approx_row) == pytest.approx(tuple(exact_row), abs=0.001)


def test_approx_roc_auc_within_error_bound_for_all_signals(spark, data_dir):
    assert_estimates_close(
        evaluation.approx_roc_auc(spark, data_dir), evaluation.roc_auc(spark, data_dir)
    )


def test_approx_roc_auc_within_error_bound_for_skewed_tied_and_sparse_data(spark):
    rng, size = np.random.default_rng(0), 120_000
    label = rng.random(size) < 0.8
    signal = rng.normal(size=size) + label
    distributions = {
        "heavy_tail": (label, np.exp(30 * signal)),
        "narrow": (label, 1 + 1e-12 * signal),
        "mostly_tied": (label, np.maximum(signal, 2.5)),
        "few_positives": (np.arange(size) % 40_000 == 0, signal),
        "three_cases": ([True, False, True], [1.0, 2.0, 3.0]),
    }
    pdfs = [
        pd.DataFrame({"shape": name, "label": labels, "score": scores})
        for name, (labels, scores) in distributions.items()
    ]
    rows = pd.concat(pdfs).itertuples(index=False)
    scores_df = create_local_df(
        spark, rows, "shape STRING, label BOOLEAN, score DOUBLE"
    ).checkpoint()
    assert_estimates_close(
        metrics.approx_roc_auc(scores_df.coalesce(2), ["shape"]),
        metrics.roc_auc(scores_df, ["shape"]),
    )


def assert_percentiles_within_one_point(approx_df, reviews_df):
    reviews_by_game = dict(
        list(
            reviews_df.select("appid", "votes_up").dropna().toPandas().groupby("appid")
        )
    )
    approx_pdf = approx_df.toPandas().sort_values("percentile")
    assert set(approx_pdf.appid) == set(reviews_by_game)
    for appid, game_pdf in approx_pdf.groupby("appid"):
        votes = reviews_by_game[appid].votes_up
        assert list(game_pdf.percentile) == [25, 50, 75, 90, 99]
        assert (
            game_pdf.votes_up.is_monotonic_increasing
            and game_pdf.votes_up.isin(votes).all()
        )
        for row in game_pdf.itertuples():
            assert row.review_count == len(votes)
            assert (votes < row.votes_up).sum() <= (row.percentile + 1) / 100 * len(
                votes
            ) + 1
            assert (votes <= row.votes_up).sum() >= (row.percentile - 1) / 100 * len(
                votes
            ) - 1


def test_approx_percentiles_of_stored_votes(spark, data_dir):
    approx_df = reports.approx_helpfulness_percentiles(spark, data_dir)
    assert_percentiles_within_one_point(approx_df, *tables(spark, data_dir, "reviews"))


def test_approx_percentiles_of_distinct_votes_across_many_partitions(spark):
    reviews_df = spark.range(200_000, numPartitions=40).selectExpr(
        "id % 2 AS appid", "bigint(hash(id)) AS votes_up"
    )
    assert_percentiles_within_one_point(
        approx_helpfulness_percentiles(reviews_df), reviews_df
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((2646, 436, 1750, 11444), (0.601911, 0.858533, 0.707676, 3082, 0.865692)),
        ((2619, 463, 1949, 11245), (0.573336, 0.849773, 0.684706, 3082, 0.851806)),
        ((0, 0, 0, 5), (0, 0, 0, 0, 1)),
    ],
)
def test_confusion_matrix_and_classification_report_match_known_values(
    spark, cells, expected
):
    outcomes = [(False, 0, False), (False, 0, True), (True, 0, False), (True, 0, True)]
    rows = [outcome for outcome, count in zip(outcomes, cells) for _ in range(count)]
    predictions_df = create_local_df(spark, rows, PREDICTION_SCHEMA)
    matrix = values(
        metrics.confusion_matrix(predictions_df), "actual", "predicted", "review_count"
    )
    assert tuple(count for *_, count in matrix) == cells
    report_row = (
        metrics.classification_report(predictions_df)
        .where("line = 'not_recommended'")
        .first()
    )
    assert report_row[1:] == pytest.approx(expected, abs=1e-6)


def test_roc_curve_drops_intermediate_points_across_partitions(spark):
    scores_df = spark.range(100).selectExpr("id >= 50 AS label", "id AS score")
    assert values(
        metrics.roc_curve(scores_df), "point_no", "threshold", "fpr", "tpr"
    ) == [
        (0, None, 0, 0),
        (1, 99, 0, 0.02),
        (2, 50, 0, 1),
        (3, 0, 1, 1),
    ]


def test_downsampling_400_point_roc_curve_drops_last_point(spark):
    scores_df = spark.range(399).selectExpr("id % 2 = 0 AS label", "id AS score")
    assert values(metrics.roc_curve(scores_df), "point_no") == list(range(0, 400, 2))


def test_evaluation_round_trips_and_overwrites_previous_export(spark, tmp_path):
    path = str(tmp_path / "evaluation")
    assert read_evaluation(spark, path) is None
    predictions_df = create_local_df(
        spark,
        [(True, 0.9, True), (False, 0.6, True), (True, 0.1, False)],
        PREDICTION_SCHEMA,
    )
    for model_name, df in (
        ("first", predictions_df),
        ("second", predictions_df.where("label")),
    ):
        document_df = build_evaluation_document(
            model_name, df, 1 / 3, ["b", "a"], {"x": 0.1}
        )
        export_evaluation(document_df, path)
        stored_df = read_evaluation(spark, path)
        assert (
            stored_df.collect() == document_df.collect()
            and len(stored_df.inputFiles()) == 1
        )
    assert (
        stored_df.first().excluded_features == ["a", "b"]
        and stored_df.first().roc_auc is None
    )
