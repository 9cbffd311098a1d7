"""Joins that handle skewed join keys, such as a game or author id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import fits_broadcast, create_local_df

# Fraction of rows sampled to detect hot keys. A missed key affects performance, not correctness.
SAMPLE_FRACTION = 0.002
# Target number of rows in each salt bucket of a hot key.
ROWS_PER_SALT_BUCKET = 50_000
MAX_SALT_BUCKETS = 10_000
# Any key outside the top 1,000 accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000


def find_hot_keys(
    df: DataFrame, key: str, rows_per_part: int = ROWS_PER_SALT_BUCKET
) -> DataFrame:
    """Return the most frequent values of ``key``, each with its salt bucket count in ``_parts``."""
    num_buckets = F.least(
        F.ceil(F.count("*") / SAMPLE_FRACTION / rows_per_part), F.lit(MAX_SALT_BUCKETS)
    )
    bucket_counts_df = (
        df.select(key)
        .sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key)
        .agg(num_buckets.alias("_parts"))
    )
    hot_keys_df = (
        bucket_counts_df.filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"))
        .limit(MAX_HOT_KEYS)
    )
    # Collect to the driver so that both sides of a join use exactly the same hot keys.
    return create_local_df(df.sparkSession, hot_keys_df.collect(), hot_keys_df.schema)


def salted_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str,
    hot_keys_df: DataFrame,
    row_id: str = "recommendation_id",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys with a hash of ``row_id``.

    Dimension rows for a hot key are replicated once per salt bucket. Fact rows with a null key
    never match, so they are always salted.
    """
    num_buckets = F.coalesce("_parts", F.lit(1))
    fact_salt = F.pmod(
        F.xxhash64(row_id),
        F.when(F.col(key).isNull(), MAX_SALT_BUCKETS).otherwise(num_buckets),
    )
    dimension_salt = F.explode(F.sequence(F.lit(0), num_buckets - 1))
    left_df, right_df = (
        df.join(F.broadcast(hot_keys_df), key, "left").select(
            *df.columns, salt.alias("_part")
        )
        for df, salt in ((fact_df, fact_salt), (dimension_df, dimension_salt))
    )
    return left_df.join(right_df, [key, "_part"], how).drop("_part")


def look_up(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join on a possibly skewed key: broadcast ``dimension_df`` if it fits, else use a salted join.

    The size check executes the query plan, so pass a stored or materialized dimension.
    """
    if fits_broadcast(dimension_df):
        return fact_df.join(F.broadcast(dimension_df), key, how)
    return salted_join(
        fact_df, dimension_df, key, how, find_hot_keys(fact_df, key), row_id
    )
