"""Parse landed pages into typed reviews, rejected entries and per-run audit records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import broadcast_if_small, materialize_as_parquet
from reviewtide.functions.numbers import null_to_zero, parse_number
from reviewtide.functions.times import from_epoch_seconds
from reviewtide.operators.paging import (
    PAGE_KEY,
    PAGE_STATE_COLUMNS,
    RUN_KEY,
    parse_page_deliveries,
)
from reviewtide.schemas import PAGE_ENTRY, QUARANTINE, REVIEWS

# Columns that sort entries in ingestion order.
ARRIVAL = [*PAGE_KEY, "position"]
PROFILE_COUNTERS = ["num_games_owned", "num_reviews"]
# Maps each required source field to its output column.
REQUIRED = {
    "recommendationid": "recommendation_id",
    "reviewer_id": "reviewer_id",
    "timestamp_created": "timestamp_created",
    "timestamp_updated": "timestamp_updated",
}


def parse_entries(pages: DataFrame) -> DataFrame:
    """Stage one row per entry of each page ``delivery``, or a single row for an empty page.

    Response bodies are read only here and are never shuffled. Entries are parsed and values are
    cast independently, so a malformed one is treated as missing without affecting the others.
    """
    entries = (
        parse_page_deliveries(pages)
        .withColumn("delivery", F.monotonically_increasing_id())
        .select(
            *PAGE_STATE_COLUMNS,
            "delivery",
            F.posexplode_outer("contents").alias("index", "content")
        )
        .withColumn("entry", F.from_json("content", PAGE_ENTRY))
        .withColumns(
            {"position": F.col("index") + 1, **_review_columns(F.col("entry"))}
        )
    )
    missing_fields = (
        F.when(F.isnull(column), field) for field, column in REQUIRED.items()
    )
    validated_df = entries.withColumn(
        "missing_fields", F.concat_ws(",", *missing_fields)
    )
    rejected_content = F.when(F.col("missing_fields") != "", F.col("content"))
    return materialize_as_parquet(
        validated_df.withColumn("content", rejected_content).drop("index", "entry"),
        "entries",
    )


def _review_columns(entry: Column) -> dict[str, Column]:
    """Map an entry to typed review and author counter columns, with defaults for missing values."""
    author = entry["author"]
    text = F.coalesce(entry["review"], F.lit(""))
    numeric_fields = {
        name: entry[name] for name in ("votes_up", "votes_funny", "comment_count")
    } | {
        name: author[name]
        for name in ("playtime_forever", "playtime_at_review", *PROFILE_COUNTERS)
    }
    boolean_fields = (
        "voted_up",
        "store_purchase",
        "received_for_free",
        "written_during_early_access",
    )
    timestamp_fields = ("timestamp_created", "timestamp_updated")
    return {
        "recommendation_id": entry["recommendationid"],
        "reviewer_id": author["reviewer_id"],
        "review_text": text,
        "review_length": F.length(text).cast("long"),
        "language": entry["language"],
        "weighted_vote_score": null_to_zero(parse_number(entry["weighted_vote_score"])),
        **{
            name: null_to_zero(value.try_cast("long"))
            for name, value in numeric_fields.items()
        },
        **{
            name: F.coalesce(entry[name].try_cast("boolean"), F.lit(False))
            for name in boolean_fields
        },
        **{
            name: from_epoch_seconds(entry[name].try_cast("long"))
            for name in timestamp_fields
        },
    }


def summarize_pages(entries: DataFrame) -> DataFrame:
    """Return each distinct page's state, its lowest ``delivery`` ID and its entry ``outcomes``."""
    is_rejected = (F.col("missing_fields") != "").alias("rejected")
    outcome = F.struct(
        "position", is_rejected, F.col("timestamp_created").alias("created")
    )
    return entries.groupBy(*PAGE_STATE_COLUMNS).agg(
        F.min("delivery").alias("delivery"),
        F.sort_array(F.collect_set(F.when(F.col("position") > 0, outcome))).alias(
            "outcomes"
        ),
    )


def select_pulled_entries(entries: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the entries that a materialized ledger records as pulled, without duplicates."""
    pulled_counts_df = ledger_df.filter(F.col("entries_pulled") > 0).select(
        "delivery", "entries_pulled"
    )
    is_pulled = F.col("position") <= F.col("entries_pulled")
    return entries.join(broadcast_if_small(pulled_counts_df), "delivery").filter(
        is_pulled
    )


def flatten_reviews(pulled: DataFrame) -> DataFrame:
    """Return entries that have all required fields as typed reviews with author counters."""
    valid_df = pulled.filter(F.col("missing_fields") == "")
    return valid_df.select(*ARRIVAL, *REVIEWS.names, *PROFILE_COUNTERS)


def select_rejected_entries(pulled: DataFrame) -> DataFrame:
    """Return entries missing a required field, with the rejection reason and raw JSON."""
    return pulled.filter(F.col("missing_fields") != "").select(*QUARANTINE.names)


def audit_runs(ledger_df: DataFrame) -> DataFrame:
    """Summarize each run. A run that pulled no entries is marked failed, even if no page failed."""
    pulled_outcomes = F.slice("outcomes", 1, F.col("entries_pulled").cast("int"))
    runs_df = ledger_df.groupBy(*RUN_KEY).agg(
        F.count_if(F.col("entries_pulled") > 0).alias("pages_used"),
        F.sum("entries_pulled").alias("pulled"),
        F.sum(
            F.size(F.filter(pulled_outcomes, lambda outcome: outcome["rejected"]))
        ).alias("rejected"),
        F.min(F.array_min(pulled_outcomes["created"])).alias("earliest_created"),
        F.max(F.array_max(pulled_outcomes["created"])).alias("latest_created"),
    )
    return runs_df.withColumn(
        "status", F.when(F.col("pulled") > 0, "ok").otherwise("failed")
    )
