"""Named queries for ingesting API responses from the landing zone into the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reviewtide.cluster import materialize
from reviewtide.operators import details, entries, merging, paging
from reviewtide.plans import ingest
from reviewtide.queries.inputs import NOW, sandbox
from reviewtide.sources import landing


def _load_entries_and_ledger(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries_df = entries.parse_entries(landing.read_review_pages(spark, data_dir))
    return entries_df, materialize(
        paging.build_page_ledger(entries.summarize_pages(entries_df))
    )


def _load_pulled_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return entries.select_pulled_entries(*_load_entries_and_ledger(spark, data_dir))


def read_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the contents of each landed page, including malformed pages."""
    return paging.summarize_page_contents(landing.read_review_pages(spark, data_dir))


def accept_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's pagination state and pulled entry count, with a running total per run."""
    return paging.build_cumulative_ledger(landing.read_review_pages(spark, data_dir))


def flatten_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every pulled version of each review into a typed row."""
    return entries.flatten_reviews(_load_pulled_entries(spark, data_dir))


def extract_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pulled reviewer's latest profile counters and first and last run IDs."""
    return merging.build_counter_report(
        merging.get_latest_counters(flatten_reviews(spark, data_dir))
    )


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the pulled entries that are missing a required field."""
    store = sandbox(spark, data_dir)
    ingest.quarantine_entries(store, _load_pulled_entries(spark, data_dir))
    return store.quarantine.read().drop("content")


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ingestion run, marking runs that silently pulled no entries as failed."""
    _, ledger_df = _load_entries_and_ledger(spark, data_dir)
    return entries.audit_runs(ledger_df)


def game_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the name to store for each game that has a details response."""
    responses_df = landing.read_game_details(spark, data_dir)
    return details.extract_game_names(
        responses_df.select("appid").distinct(), responses_df
    )


def insert_games(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Insert newly pulled games and return the resulting games table."""
    store = sandbox(spark, data_dir)
    pages_df = landing.read_review_pages(spark, data_dir)
    ingest.insert_games(
        store, pages_df, landing.read_game_details(spark, data_dir), now
    )
    return store.games.read()


def upsert_reviewers(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Upsert the pulled reviewers' latest counters and return the resulting reviewers table."""
    store = sandbox(spark, data_dir)
    ingest.upsert_reviewers(store, flatten_reviews(spark, data_dir), now)
    return store.reviewers.read()


def ingest_reviews(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Run a full load and return the reviews table, deduplicated across overlapping pulls."""
    store = sandbox(spark, data_dir)
    ingest.ingest_reviews(store, data_dir, now)
    return store.reviews.read()
