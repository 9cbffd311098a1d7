"""Test that ONNX inference matches the linear model encoded in the network."""

import pytest

from reviewtide.models.network import OnnxSentimentModel
from reviewtide.models.sentiment import select_scorable_texts
from reviewtide.queries.inputs import tables
from reviewtide.queries.upkeep_sql import MODEL_SCORES
from reviewtide.sources.landing import read_sentiment_weights
from tests.support import (
    assert_matches_sql,
    make_df,
    review,
    values,
    make_sentiment_weight,
)
from tests.tiny_network import write_onnx_model


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    weights = [
        make_sentiment_weight("good", positive=900),
        make_sentiment_weight("bad", negative=2_000),
    ]
    return write_onnx_model(weights, tmp_path_factory.mktemp("network"))


def test_onnx_scores_match_linear_model(spark, sample_dir, tmp_path):
    weights = read_sentiment_weights(spark, sample_dir).collect()
    model = OnnxSentimentModel(write_onnx_model(weights, tmp_path))
    texts_df = select_scorable_texts(*tables(spark, sample_dir, "reviews"))
    assert_matches_sql(model.score(texts_df), MODEL_SCORES, sample_dir)


def test_ignores_padding_and_truncates_long_inputs(spark, folder):
    expected_labels = {
        "GOOD!": "positive",
        "123": "neutral",
        "good " + "a " * 500 + "bad": "negative",
        "good " + "a " * 512 + "bad": "positive",
        "good" + " " * 2_000 + "bad": "positive",
    }
    texts = list(expected_labels) * 40
    reviews_df = make_df(
        spark, [review(f"{i:03d}", review_text=text) for i, text in enumerate(texts)]
    )
    actual = values(
        OnnxSentimentModel(folder).score(reviews_df),
        "recommendation_id",
        "sentiment_label",
    )
    assert [label for _, label in actual] == [expected_labels[text] for text in texts]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_batches_with_no_rows_or_no_tokens(spark, folder, count):
    reviews_df = make_df(spark, [review(1, review_text="10/10")] * count)
    assert (
        values(OnnxSentimentModel(folder).score(reviews_df), "sentiment_score")
        == [1 / 3] * count
    )


def test_rejects_oversized_model(spark, folder):
    with pytest.raises(ValueError, match="too large"):
        OnnxSentimentModel(folder, max_model_bytes=10).score(make_df(spark, []))
