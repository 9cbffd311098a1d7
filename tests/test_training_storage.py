"""Tests for the size and partition skew of the data that training writes to the shared directory."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from reviewtide.operators import splits
from reviewtide.plans import training
from reviewtide.queries import streams
from tests.training_rows import make_training_df, run_and_measure_storage

NUM_ROWS = 20_000


def test_experiment_prunes_unused_columns_and_compresses_features(spark):
    features_df = make_training_df(spark, NUM_ROWS).withColumn(
        "unused", F.sha2("recommendation_id", 512)
    )
    split_patches = dict.fromkeys(
        ["stratified_split", "temporal_split", "HoldOut"], mock.DEFAULT
    )
    with mock.patch.multiple(training, **split_patches):
        experiment, stored_bytes = run_and_measure_storage(
            spark, lambda: training.Experiment.on(features_df)
        )
    assert experiment.features.count() == NUM_ROWS
    assert stored_bytes < 30 * NUM_ROWS


@pytest.mark.parametrize("split", [splits.stratified_split, splits.temporal_split])
def test_split_is_stored_compressed(spark, split):
    split_df, stored_bytes = run_and_measure_storage(
        spark, lambda: split(make_training_df(spark, NUM_ROWS))
    )
    assert split_df.count() == NUM_ROWS
    assert stored_bytes < 30 * NUM_ROWS


def test_stream_training_data_is_stored_compressed(spark, sample_dir):
    with (
        mock.patch.object(streams, "train_and_save_forest") as mock_train,
        mock.patch.object(streams, "land_in_waves", return_value=[]),
    ):
        _, stored_bytes = run_and_measure_storage(
            spark, lambda: streams.stream_predictions(spark, sample_dir)
        )
    assert stored_bytes < 100 * mock_train.call_args.args[0].count()


def test_temporal_test_set_is_evenly_partitioned(spark):
    test_df = training.HoldOut.of(
        splits.temporal_split(make_training_df(spark, NUM_ROWS))
    ).test
    partition_sizes = [
        size for _, size in test_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS / 4
    assert (
        max(partition_sizes)
        < 2.5 * sum(partition_sizes) / spark.sparkContext.defaultParallelism
    )
