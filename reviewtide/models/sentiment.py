"""Sentiment models and selection of the reviews to score."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import broadcast_if_small, materialize
from reviewtide.functions.numbers import null_to_zero
from reviewtide.functions.text import is_scorable
from reviewtide.operators.fetching import lookup_join

# Maximum input length for sentiment models, in code points and in tokens.
MAX_CHARACTERS = 2_000
MAX_TOKENS = 512

# Labels in tie-break order, highest priority first.
TIE_BREAK_ORDER = ("neutral", "negative", "positive")
WEIGHT_UNIT = 1_000
TOKEN_PATTERN = r"\p{L}+"


class SentimentModel(Protocol):
    """Interface for models that label review texts. Scoring jobs take one as an argument."""

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Predict ``sentiment_label`` and its confidence ``sentiment_score`` from ``review_text``.

        The input and output both have one row per ``recommendation_id``.
        """


def select_scorable_texts(reviews_df: DataFrame) -> DataFrame:
    """Return the ID and text of reviews with scorable text."""
    return reviews_df.filter(is_scorable(F.col("review_text"))).select(
        "recommendation_id", "review_text"
    )


def find_unscored_reviews(reviews_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return the ID and text of scorable reviews that have no score row.

    A row with null scores counts as scored. The anti join uses IDs only, and texts are joined in
    afterwards.
    """
    join_keys = ["recommendation_id"]
    unscored_ids_df = reviews_df.select(*join_keys).join(
        scores_df, join_keys, "left_anti"
    )
    return lookup_join(
        select_scorable_texts(reviews_df), materialize(unscored_ids_df), join_keys
    )


@dataclass(frozen=True)
class TokenWeightModel:
    """A linear bag-of-words classifier that sums token weights per label and applies softmax.

    Scoring joins the tokens with ``weights``, so the vocabulary can be of any size.
    """

    weights: DataFrame
    max_characters: int = MAX_CHARACTERS
    max_tokens: int = MAX_TOKENS

    def score(self, texts_df: DataFrame) -> DataFrame:
        """Label each text. Texts with no known tokens are neutral with a confidence of 1/3."""
        truncated_text = F.substring("review_text", 1, self.max_characters)
        words = F.slice(
            F.regexp_extract_all(truncated_text, F.lit(TOKEN_PATTERN), 0),
            1,
            self.max_tokens,
        )
        logits_df = (
            texts_df.select("recommendation_id", F.explode_outer(words).alias("word"))
            .withColumn("token", F.lower("word"))
            .join(broadcast_if_small(self.weights), "token", "left")
            .groupBy("recommendation_id")
            .agg(
                *(
                    null_to_zero(F.sum(f"{label}_weight")).alias(label)
                    for label in TIE_BREAK_ORDER
                )
            )
        )
        max_logit = F.greatest(*TIE_BREAK_ORDER)
        label = F.coalesce(
            *(F.when(F.col(name) == max_logit, name) for name in TIE_BREAK_ORDER)
        )
        softmax_denominator = sum(
            F.exp((F.col(name) - max_logit) / WEIGHT_UNIT) for name in TIE_BREAK_ORDER
        )
        return logits_df.select(
            "recommendation_id",
            label.alias("sentiment_label"),
            (1 / softmax_denominator).alias("sentiment_score"),
        )
