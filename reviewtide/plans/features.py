"""Rebuild the feature file from the store."""

import logging

from pyspark.sql import DataFrame

from reviewtide.operators.features import build_feature_matrix, summarize_features
from reviewtide.sources.feature_file import export_features, read_features
from reviewtide.sources.store import Store

log = logging.getLogger(__name__)


def build_features_from_store(store: Store) -> DataFrame:
    """Build the feature matrix for all labelled reviews in the store."""
    return build_feature_matrix(
        store.reviews.read(), store.reviewers.read(), store.review_scores.read()
    )


def rebuild_features(store: Store, output_path: str) -> DataFrame:
    """Export the features for all games, then read the export back, log a summary and return it."""
    export_features(build_features_from_store(store), output_path)
    features_df = read_features(store.spark, output_path)
    for row in summarize_features(features_df).toLocalIterator():
        if row.position == 1:
            log.info(
                "%d feature rows, share recommended: %s", row.total_rows, row.base_rate
            )
        log.info("%d rows labelled %s", row.label_count, row.sentiment_label)
    return features_df
