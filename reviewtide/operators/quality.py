"""Types and integrity of stored rows."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reviewtide.functions.times import as_moment, parse_instant
from reviewtide.operators.skew import hot_keys, salted_join
from reviewtide.schemas import FLAG, INSTANT, TEXT


def normalize_types(rows: DataFrame, schema: StructType) -> DataFrame:
    """Give rows their declared types: numbers become flags and text becomes instants.

    An unreadable time becomes null and its row stays. Columns that are typed already pass through.
    """

    def typed(field: StructField) -> Column:
        actual = rows.schema[field.name].dataType
        if field.dataType == INSTANT and actual == TEXT:
            return parse_instant(field.name)
        if field.dataType == FLAG and actual != FLAG:
            return F.col(field.name) != 0
        return F.col(field.name).cast(field.dataType)

    return rows.select(*(typed(field).alias(field.name) for field in schema))


def store_integrity(
    games: DataFrame, reviewers: DataFrame, reviews: DataFrame, review_scores: DataFrame
) -> DataFrame:
    """Rows that point at nothing, games without reviews, and lengths that belie their text."""

    def orphans(dimension: DataFrame, key: str) -> DataFrame:
        keyed = reviews.filter(F.col(key).isNotNull())
        return salted_join(keyed, dimension, key, "left_anti", hot_keys(keyed, key))

    reviewed_games = reviews.select("appid").distinct()
    faulty_reviews = {
        "review_without_game": orphans(games, "appid"),
        "review_without_reviewer": orphans(reviewers, "reviewer_id"),
        "score_without_review": review_scores.join(
            reviews, "recommendation_id", "left_anti"
        ),
        "wrong_length": reviews.filter(
            F.length("review_text") != F.col("review_length")
        ),
    }

    def findings(finding: str, rows: DataFrame, key: str) -> DataFrame:
        row_key = F.col(key).cast("string")
        return rows.select(F.lit(finding).alias("finding"), row_key.alias("row_key"))

    return reduce(
        DataFrame.unionByName,
        (
            findings(name, rows, "recommendation_id")
            for name, rows in faulty_reviews.items()
        ),
        findings(
            "game_without_reviews",
            games.join(reviewed_games, "appid", "left_anti"),
            "appid",
        ),
    )


def implausible_times(
    reviews: DataFrame, earliest: datetime, now: datetime | None
) -> DataFrame:
    """One row per review and way in which its times cannot be right, with the ``seconds_off``.

    A single review dated decades away stretches its game's daily series over all those years.
    """
    created = F.col("timestamp_created")
    updated = F.col("timestamp_updated")
    first = F.lit(as_moment(earliest))
    last = F.lit(as_moment(now))
    # Each finding with the two instants that should be in this order.
    orders = {
        "created_too_early": (first, created),
        "created_in_future": (created, last),
        "updated_in_future": (updated, last),
        "updated_before_created": (created, updated),
    }

    def excess(finding: str, before: Column, after: Column) -> Column:
        # Two instants can be further apart than 64 bits of microseconds.
        micros = F.unix_micros(before).cast("decimal(20)") - F.unix_micros(after)
        return F.struct(F.lit(finding).alias("finding"), micros.alias("micros"))

    suspects = reviews.filter(
        F.greatest(*(before > after for before, after in orders.values()))
    )
    checks = F.inline(
        F.array(*(excess(finding, *pair) for finding, pair in orders.items()))
    )
    seconds = F.expr("micros div 1000000").alias("seconds_off")
    return (
        suspects.select("recommendation_id", "appid", checks)
        .filter(F.col("micros") > 0)
        .select("recommendation_id", "finding", "appid", seconds)
    )


def row_differences(store: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Where two editions of a table, whose first column is its key, disagree in any value."""
    key, *columns = store.columns
    ours, theirs = F.col("ours"), F.col("theirs")
    paired = store.select(key, F.struct(*columns).alias("ours")).join(
        warehouse.select(key, F.struct(*columns).alias("theirs")), key, "full"
    )
    lone = F.when(theirs.isNull(), "only_in_store").when(
        ours.isNull(), "only_in_warehouse"
    )
    changed = (F.when(~ours[name].eqNullSafe(theirs[name]), name) for name in columns)
    return paired.filter(~ours.eqNullSafe(theirs)).select(
        F.col(key).cast("string").alias("row_key"),
        F.coalesce(lone, F.lit("changed")).alias("difference"),
        F.when(lone.isNull(), F.concat_ws(",", *changed)).alias("changed_columns"),
    )
