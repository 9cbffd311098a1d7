"""Compute the rows to insert or upsert into the store for a batch of fetched reviews.

Each function returns only the rows to write, so reprocessing a stored batch yields no rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize
from reviewtide.operators.details import extract_game_names
from reviewtide.operators.entries import ARRIVAL, PROFILE_COUNTERS
from reviewtide.operators.fetching import lookup_join
from reviewtide.operators.ordering import deduplicate_by_key
from reviewtide.schemas import REVIEWS


def find_new_games(
    stored: DataFrame, incoming: DataFrame, details: DataFrame, now: datetime
) -> DataFrame:
    """Return the incoming games that are not stored yet. Stored game names are never updated."""
    new_appids = incoming.select("appid").distinct().join(stored, "appid", "left_anti")
    return extract_game_names(new_appids, details).withColumn(
        "first_seen_at", F.lit(now)
    )


def find_new_reviews(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the first fetched version of each review not stored yet. Later edits are ignored.

    Deduplication uses only ID columns, so the text of discarded versions is never shuffled.
    """
    key = ["recommendation_id"]
    first_versions = deduplicate_by_key(incoming.select(*key, *ARRIVAL), key, ARRIVAL)
    new_arrival_keys = first_versions.join(stored, key, "left_anti").select(*ARRIVAL)
    return lookup_join(incoming, materialize(new_arrival_keys), ARRIVAL).select(
        *REVIEWS.names
    )


def get_latest_counters(incoming: DataFrame) -> DataFrame:
    """Return each reviewer's latest profile counters, with their first and last run IDs."""
    position_in_run = F.struct("page_no", "position")
    run_columns = {
        "first_run_id": F.col("run_id"),
        "last_run_id": F.col("run_id"),
        "last_place": position_in_run,
    }
    return _aggregate_latest_counters(incoming.withColumns(run_columns))


def merge_counters(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest counters across both inputs for each reviewer in ``incoming``."""
    combined = incoming.withColumn("arrived", F.lit(True)).unionByName(
        stored, allowMissingColumns=True
    )
    return (
        _aggregate_latest_counters(combined, F.max("arrived").alias("arrived"))
        .filter("arrived")
        .drop("arrived")
    )


def _aggregate_latest_counters(counters: DataFrame, *extra_aggs: Column) -> DataFrame:
    per_reviewer = counters.groupBy("reviewer_id").agg(
        F.min("first_run_id").alias("first_run_id"),
        F.max(F.struct("last_run_id", "last_place", *PROFILE_COUNTERS)).alias("last"),
        *extra_aggs,
    )
    return per_reviewer.select("*", "last.*").drop("last")


def build_counter_report(counters: DataFrame) -> DataFrame:
    """Return the latest counters without ``last_place``, which is only needed for merging."""
    return counters.select(
        "reviewer_id", *PROFILE_COUNTERS, "first_run_id", "last_run_id"
    )


def find_changed_reviewers(
    stored: DataFrame, counters: DataFrame, now: datetime
) -> DataFrame:
    """Return new and changed reviewers to upsert. Existing ones keep their ``first_seen_at``."""
    existing = stored.select(
        "reviewer_id", F.struct(*PROFILE_COUNTERS).alias("before"), "first_seen_at"
    )
    first_seen = F.when(F.col("before").isNull(), F.lit(now)).otherwise(
        F.col("first_seen_at")
    )
    return (
        counters.join(existing, "reviewer_id", "left")
        .filter(~F.col("before").eqNullSafe(F.struct(*PROFILE_COUNTERS)))
        .select("reviewer_id", *PROFILE_COUNTERS, first_seen.alias("first_seen_at"))
    )
