"""Incrementally load pages from the landing zone into the store.

The store tracks loaded pages in a ledger. Each load parses only new pages and evaluates them
together with previously loaded pages from the same runs, so a run may arrive in any number of
batches. The ledger is written last, which makes the load resumable and idempotent: a rerun
completes an interrupted load, and further reruns change nothing.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, run_concurrently
from reviewtide.functions.times import resolve_run_timestamp
from reviewtide.operators import entries
from reviewtide.operators.fetching import lookup_join
from reviewtide.operators.merging import (
    find_changed_reviewers,
    get_latest_counters,
    merge_counters,
    find_new_games,
    find_new_reviews,
)
from reviewtide.operators.paging import PAGE_KEY, RUN_KEY, build_page_ledger
from reviewtide.operators.tallies import GameFilter, filter_games
from reviewtide.sources.landing import read_game_details, read_review_pages
from reviewtide.sources.store import Store
from reviewtide.sources.tables import VersionedTable


class NothingPulledError(RuntimeError):
    """Raised when no run pulled any entries, which suggests a failed pull, not low activity."""


@dataclass(frozen=True)
class IngestBatch:
    """A batch of new pages: the full ``ledger`` of their runs, ``pulled`` entries and ``reviews``.

    Stored reviews are never updated or deleted. If a late-arriving page ends its run before pages
    that were already loaded, the ledger is corrected, but the reviews from those pages remain.
    """

    ledger: DataFrame
    pulled: DataFrame
    reviews: DataFrame

    @classmethod
    def of(
        cls,
        pages_df: DataFrame,
        ledger_table: VersionedTable,
        language: str | None = None,
    ) -> Self | None:
        """Parse the pages not yet processed for ``language``, or return None if there are none."""
        stored_ledger_df = ledger_table.read()
        processed_df = stored_ledger_df.filter(
            F.isnull("language") | (F.col("language") == F.lit(language))
        )
        pending_df = materialize(
            pages_df.select(*PAGE_KEY)
            .distinct()
            .join(processed_df, PAGE_KEY, "left_anti")
        )
        min_run_id = pending_df.agg(F.min("run_id")).first()[0]
        if min_run_id is None:
            return None
        # Run ids increase over time, so this filter lets scans skip old data using file statistics.
        is_recent = F.col("run_id") >= min_run_id
        parsed_df = entries.parse_entries(
            lookup_join(pages_df.filter(is_recent), pending_df, PAGE_KEY)
        )
        new_pages_df = entries.summarize_pages(parsed_df).withColumn(
            "language", F.lit(language)
        )
        existing_pages_df = (
            stored_ledger_df.filter(is_recent)
            .join(pending_df.select("run_id").distinct(), "run_id", "left_semi")
            .join(pending_df, PAGE_KEY, "left_anti")
        )
        ledger_df = materialize(
            build_page_ledger(
                new_pages_df.unionByName(existing_pages_df, allowMissingColumns=True)
            )
        )
        pulled_df = entries.select_pulled_entries(parsed_df, ledger_df)
        reviews_df = entries.flatten_reviews(pulled_df)
        if language is not None:
            reviews_df = reviews_df.filter(F.col("language") == language)
        return cls(ledger_df, pulled_df, reviews_df)

    @property
    def new_pages(self) -> DataFrame:
        return self.ledger.filter(F.col("delivery").isNotNull())


def ingest_reviews(
    store: Store,
    landing_path: str,
    now: datetime | None = None,
    games: GameFilter = None,
    language: str | None = None,
) -> DataFrame:
    """Load the selected games' runs from the landing zone and return their audit records.

    If ``language`` is set, entries in other languages count as pulled but are not stored. A later
    load can still ingest anything that was skipped. Raises :class:`NothingPulledError` if no entries
    were pulled, so that downstream steps do not run on stale data; the games and audit records are
    still written in that case.
    """
    pages_df = filter_games(read_review_pages(store.spark, landing_path), games)
    load_pages(
        store,
        pages_df,
        read_game_details(store.spark, landing_path),
        resolve_run_timestamp(now),
        language,
    )
    audit_df = store.run_audit.read().join(
        pages_df.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi"
    )
    if audit_df.filter(F.col("pulled") > 0).isEmpty():
        raise NothingPulledError(f"no run in {landing_path} pulled a review")
    return audit_df


def load_pages(
    store: Store,
    pages_df: DataFrame,
    details_df: DataFrame,
    now: datetime,
    language: str | None = None,
) -> None:
    """Merge pages that have not been loaded yet into the store."""
    batch = IngestBatch.of(pages_df, store.loaded_pages, language)
    if batch is None:
        return
    run_concurrently(
        [
            lambda: insert_games(store, batch.ledger, details_df, now),
            lambda: upsert_reviewers(store, batch.reviews, now),
            lambda: insert_reviews(store, batch.reviews),
            lambda: quarantine_entries(store, batch.pulled),
            lambda: store.run_audit.upsert(entries.audit_runs(batch.ledger)),
        ]
    )
    store.loaded_pages.upsert(batch.new_pages)


def load_counters(store: Store, pages_df: DataFrame) -> None:
    """Upsert only the reviewer counters, from pages not yet recorded in ``counted_pages``."""
    if batch := IngestBatch.of(pages_df, store.counted_pages):
        store.reviewer_counters.upsert(_resolve_latest_counters(store, batch.reviews))
        store.counted_pages.upsert(batch.new_pages)


def insert_games(
    store: Store, pages_df: DataFrame, details_df: DataFrame, now: datetime
) -> None:
    """Insert the new games found in the pages, even if their run pulled no entries."""
    store.games.append(find_new_games(store.games.read(), pages_df, details_df, now))


def _resolve_latest_counters(store: Store, reviews_df: DataFrame) -> DataFrame:
    """Return the latest counters for the reviews' authors, across this batch and earlier ones."""
    return merge_counters(
        store.reviewer_counters.read_for(reviews_df), get_latest_counters(reviews_df)
    )


def upsert_reviewers(store: Store, reviews_df: DataFrame, now: datetime) -> None:
    """Upsert each reviewer's latest counters. Late-arriving pages never overwrite newer values."""
    counters_df = materialize(_resolve_latest_counters(store, reviews_df))

    def update_reviewers() -> None:
        store.reviewers.upsert(
            find_changed_reviewers(
                store.reviewers.read_for(counters_df), counters_df, now
            )
        )

    run_concurrently(
        [update_reviewers, partial(store.reviewer_counters.upsert, counters_df)]
    )


def insert_reviews(store: Store, reviews_df: DataFrame) -> None:
    """Insert the reviews whose ids are not already in the store."""
    store.reviews.append(
        find_new_reviews(store.reviews.read_for(reviews_df), reviews_df)
    )


def quarantine_entries(store: Store, pulled_df: DataFrame) -> None:
    """Quarantine incomplete entries for inspection, recording their payload and missing fields."""
    table = store.quarantine
    table.append(
        entries.select_rejected_entries(pulled_df).join(
            table.read(), list(table.key), "left_anti"
        )
    )
