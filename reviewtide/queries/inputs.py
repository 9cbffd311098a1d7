"""Shared input loaders and default parameters for the named queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from reviewtide.models.sentiment import TokenWeightModel
from reviewtide.operators.features import join_sentiment_labels
from reviewtide.operators.tallies import build_tallies
from reviewtide.plans.features import build_features_from_store
from reviewtide.sources.landing import read_sentiment_weights
from reviewtide.sources.store import Store

# Fixed defaults keep the queries deterministic: the date for before/after comparisons, the load
# timestamp for new rows, and the cutoff from which reviews count as unseen by a model.
PIVOT_DATE = date(2024, 3, 15)
NOW = datetime(2024, 9, 15, tzinfo=UTC)
DEPLOYED_AT = datetime(2024, 6, 1, tzinfo=UTC)
# Lower bound for valid review timestamps.
EARLIEST_VALID_TIME = datetime(2023, 9, 1, tzinfo=UTC)


def tables(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    """Read the given tables from the store in ``data_dir``."""
    store = Store.open(spark, data_dir)
    return [getattr(store, name).read() for name in table_names]


def load_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate all reviews, for metrics that do not need sentiment."""
    return build_tallies(*tables(spark, data_dir, "reviews"))


def load_scored_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-aggregate all reviews with their sentiment scores."""
    return build_tallies(*tables(spark, data_dir, "reviews", "review_scores"))


def load_labelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews that have a sentiment label."""
    return join_sentiment_labels(*tables(spark, data_dir, "reviews", "review_scores"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the reviews that have a sentiment label."""
    return build_features_from_store(Store.open(spark, data_dir))


def sandbox(spark: SparkSession, data_dir: str) -> Store:
    """Create a writable sandbox store seeded from the store in ``data_dir``."""
    return Store.open(spark, data_dir).sandbox()


def load_sentiment_model(spark: SparkSession, data_dir: str) -> TokenWeightModel:
    """Load the current sentiment model."""
    return TokenWeightModel(read_sentiment_weights(spark, data_dir))
