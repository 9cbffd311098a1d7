"""Column expressions for encoding and summarizing the three sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign applied to the confidence score for each label.
LABEL_SIGNS = {"negative": -1, "neutral": 0, "positive": 1}
# Mean signed sentiment is classified as mixed if its absolute value is at most this threshold.
MIXED_SENTIMENT_THRESHOLD = 0.15


def label_sign(label: Column) -> Column:
    """Map the three sentiment labels to -1, 0 or 1 by exact match, and any other value to null."""
    return F.coalesce(
        *(F.when(label == name, sign) for name, sign in LABEL_SIGNS.items())
    )


def signed_sentiment(label: Column, confidence: Column) -> Column:
    """Return a sentiment score from -1 to 1: the confidence multiplied by the label's sign."""
    return label_sign(label) * confidence


def sentiment_one_hot(label: Column) -> dict[str, Column]:
    """One-hot encode the label, returning all three columns even if a label never occurs."""
    return {
        f"sentiment_{name}": label.eqNullSafe(name).cast("int") for name in LABEL_SIGNS
    }


def sentiment_word(mean: Column) -> Column:
    """Classify a mean signed sentiment as 'positive', 'negative' or 'mixed'; null is 'mixed'."""
    return (
        F.when(mean > MIXED_SENTIMENT_THRESHOLD, "positive")
        .when(mean < -MIXED_SENTIMENT_THRESHOLD, "negative")
        .otherwise("mixed")
    )
