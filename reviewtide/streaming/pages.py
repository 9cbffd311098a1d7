"""Streaming jobs over landed pages. A run may span any number of files and micro-batches."""

from datetime import datetime

from pyspark.sql import DataFrame

from reviewtide.functions.times import resolve_run_timestamp
from reviewtide.plans.ingest import load_counters, load_pages
from reviewtide.schemas import REVIEW_PAGES
from reviewtide.sources.store import Store
from reviewtide.streaming.inbox import FileStreamSource


def stream_ingest(
    inbox: FileStreamSource,
    store: Store,
    details: DataFrame,
    now: datetime | None = None,
) -> None:
    """Load newly landed pages into the store, skipping redelivered pages."""
    pages_df = inbox.read(REVIEW_PAGES)
    inbox.drain(
        pages_df,
        lambda batch_df, _: load_pages(
            store, batch_df, details, resolve_run_timestamp(now)
        ),
    )


def stream_reviewer_counters(inbox: FileStreamSource, store: Store) -> None:
    """Update each author's latest counters. Runs may arrive out of order."""
    inbox.drain(
        inbox.read(REVIEW_PAGES), lambda batch_df, _: load_counters(store, batch_df)
    )
