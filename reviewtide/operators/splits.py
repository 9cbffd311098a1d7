"""Exact-size train/test splits, and class weights for the training set.

Each split takes rows with a non-null ``voted_up`` label and adds a ``split`` column, either 'train'
or 'test'. Results are materialized, so repeated reads return the same assignment.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, materialize_as_parquet
from reviewtide.operators.ordering import number_rows

TEST_SHARE = Fraction(1, 4)
SEED = 42
# Relative error of the approximate quantile used as the cutoff, as a fraction of all rows.
CUT_ERROR = 0.0002
# Rows of the same class share a band (hash bucket) if this many leading hash bits match.
BAND_BITS = 10


class ClassCounts(NamedTuple):
    """Row counts of the positive (recommended) and negative classes."""

    positives: int
    negatives: int

    @classmethod
    def of(cls, rows: DataFrame) -> Self:
        """Count the positive and negative labels in ``rows``."""
        return cls(
            *rows.agg(F.count_if("voted_up"), F.count_if(~F.col("voted_up"))).first()
        )

    @property
    def total(self) -> int:
        """The total row count of both classes."""
        return self.positives + self.negatives

    def balanced_weight(self) -> Column:
        """Return weights with a mean of 1 that give each class half of the total weight."""
        return balanced_weight(F.lit(self.positives), F.lit(self.total))

    def boost_weight(self) -> Column:
        """Return weights that keep negatives at 1 and scale positives to the same total weight."""
        return F.when(
            F.col("voted_up"), self.negatives / max(self.positives, 1)
        ).otherwise(1.0)


def balanced_weight(positives: Column, total: Column) -> Column:
    """Return each row's balanced class weight, ``total / (2 * class_count)``."""
    return total / 2 / F.when(F.col("voted_up"), positives).otherwise(total - positives)


def filter_split(rows: DataFrame, name: str) -> DataFrame:
    """Return the 'train' or 'test' rows of a split."""
    return rows.filter(F.col("split") == name)


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, "train").otherwise("test")


def stratified_split(
    rows: DataFrame, test_share: Fraction = TEST_SHARE, seed: int = SEED
) -> DataFrame:
    """Hold out a pseudo-random test set, stratified by ``voted_up``.

    Rows are ordered by label and then by a seeded hash of their id, and test rows are taken from
    both ends of that order. The split is therefore deterministic for given ids and seed. Row counts
    per hash band identify the two bands that contain the cutoffs, so only those need sorting.
    """
    id_hash = F.xxhash64(F.lit(seed), "recommendation_id")
    label = F.coalesce(F.col("voted_up").cast("int"), F.lit(-1))
    band = (
        label * 2**BAND_BITS
        + F.shiftright(id_hash, 64 - BAND_BITS)
        + 2 ** (BAND_BITS - 1)
    )
    rows = materialize_as_parquet(rows, "split-rows")
    bands, band_sizes = zip(
        *sorted(rows.groupBy(band).count().collect() or [(0, 0)]), strict=True
    )

    total = sum(band_sizes)
    base_rate = Fraction(
        sum(band_sizes[bisect_left(bands, 2**BAND_BITS) :]), max(total, 1)
    )
    test_count = math.ceil(total * test_share)
    test_positives = math.floor(test_count * base_rate + Fraction(1, 2))
    test_negatives = test_count - test_positives

    cumulative_sizes = list(accumulate(band_sizes[:-1]))
    low_idx, high_idx = (
        bisect_left(cumulative_sizes, cutoff)
        for cutoff in (test_negatives, total - test_positives)
    )
    is_boundary_band = band.isin(bands[low_idx], bands[high_idx])
    sort_keys = ["voted_up", id_hash, "recommendation_id"]
    boundary_df, boundary_count = number_rows(
        rows.filter(is_boundary_band), sort_keys, compressed=True
    )
    train_start = test_negatives - sum(band_sizes[:low_idx]) + 1
    train_end = boundary_count - test_positives + sum(band_sizes[high_idx + 1 :])
    class_test_count = F.when(F.col("voted_up"), test_positives).otherwise(
        test_negatives
    )

    def assign_split(df: DataFrame, is_train: Column) -> DataFrame:
        split_columns = _split_label(is_train).alias("split"), class_test_count.cast(
            "long"
        ).alias("class_test_rows")
        return df.select(*rows.columns, *split_columns)

    non_boundary_df = assign_split(
        rows.filter(~is_boundary_band), band.between(bands[low_idx], bands[high_idx])
    )
    return non_boundary_df.union(
        assign_split(boundary_df, F.col("position").between(train_start, train_end))
    )


def temporal_split(rows: DataFrame, test_share: Fraction = TEST_SHARE) -> DataFrame:
    """Train on the earliest rows and test on the latest; ``position`` is the chronological rank."""
    numbered_df, total = number_rows(
        rows, ["timestamp_created", "recommendation_id"], compressed=True
    )
    train_count = math.floor(total * (1 - test_share))
    return numbered_df.withColumn(
        "split", _split_label(F.col("position") <= train_count)
    )


def approx_temporal_split(
    rows: DataFrame, test_share: Fraction = TEST_SHARE
) -> DataFrame:
    """Split at an approximate timestamp quantile, ``cut_time``, to avoid sorting the rows."""
    rows = materialize(rows)
    timestamps_df = rows.select(F.unix_micros("timestamp_created").alias("micros"))
    quantiles = timestamps_df.approxQuantile(
        "micros", [float(1 - test_share)], CUT_ERROR
    )
    cutoff = F.timestamp_micros(F.lit(int(quantiles[0]) if quantiles else 0))
    return rows.withColumns(
        {
            "cut_time": cutoff,
            "split": _split_label(F.col("timestamp_created") <= cutoff),
        }
    )


def add_class_weights(train: DataFrame) -> DataFrame:
    """Add the ``balanced_weight`` and ``boost_weight`` columns, which offset class imbalance."""
    class_counts = ClassCounts.of(train)
    return train.withColumns(
        {
            "balanced_weight": class_counts.balanced_weight(),
            "boost_weight": class_counts.boost_weight(),
        }
    )
