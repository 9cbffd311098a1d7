"""Test the stratified train/test split against a full sort of synthetic data."""

import math
from collections import Counter
from fractions import Fraction
from unittest import mock

import pytest
from pyspark.sql import functions as F

from reviewtide.operators import splits
from tests.training_rows import make_training_df


def test_sorts_only_rows_near_split_boundaries(spark):
    with mock.patch.object(
        splits, "number_rows", wraps=splits.number_rows
    ) as number_rows_spy:
        split_df = splits.stratified_split(make_training_df(spark, 20_000))
    assert dict(split_df.groupBy("split").count().collect()) == {
        "train": 15_000,
        "test": 5_000,
    }
    assert number_rows_spy.call_args.args[0].count() < 200


@pytest.mark.parametrize(
    ("key", "verdict", "share"),
    [
        ("id", "id % 3 > 0", Fraction(1, 4)),
        ("nullif(id % 7, 0)", "nullif(id % 5, 0) > 1", Fraction(2, 3)),
        ("1", "true", Fraction(1, 4)),
        ("id", "false", Fraction(0)),
        ("id", "id % 3 > 0", Fraction(1)),
    ],
)
def test_holdout_is_head_and_tail_of_global_sort(spark, key, verdict, share):
    row_count = 9_001
    df = spark.range(row_count).selectExpr(
        f"string({key}) AS recommendation_id", f"{verdict} AS voted_up"
    )
    id_hash = F.xxhash64(F.lit(splits.SEED), "recommendation_id")
    sorted_rows = df.orderBy("voted_up", id_hash, "recommendation_id").collect()
    test_size = math.ceil(row_count * share)
    base_rate = Fraction(sum(row.voted_up is True for row in sorted_rows), row_count)
    test_positives = math.floor(test_size * base_rate + Fraction(1, 2))
    train_indices = range(test_size - test_positives, row_count - test_positives)
    expected = [
        (*row, "train" if i in train_indices else "test")
        for i, row in enumerate(sorted_rows)
    ]
    actual = splits.stratified_split(df, share).select(*df.columns, "split").collect()
    assert Counter(map(tuple, actual)) == Counter(expected)
