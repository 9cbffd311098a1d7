"""Parse raw review pages and determine how many entries of each page to ingest.

A *run* is one paginated fetch of one game's reviews. Its pages may be delivered more than once,
and extra pages may follow the point at which pagination should have stopped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewtide.cluster import materialize
from reviewtide.functions.bodies import parse_strict_json_object
from reviewtide.functions.numbers import null_to_zero
from reviewtide.functions.times import from_epoch_seconds
from reviewtide.operators.ordering import SLICE_COL, add_running_totals
from reviewtide.schemas import STRING, record

RUN_KEY = ["run_id", "appid"]
PAGE_KEY = ["run_id", "page_no"]
PAGE_STATE_COLUMNS = [*PAGE_KEY, "appid", "max_reviews", "page_state", "entries"]
# Review limit for runs that do not specify max_reviews.
DEFAULT_MAX_REVIEWS = 2_000
# Maximum number of pages of one run that are sorted in a single task.
PAGES_PER_SLICE = 50_000


def _parse_page_body() -> Column:
    """Parse a page body, leaving each entry as a JSON string; null if the body is malformed."""
    return parse_strict_json_object(
        "body", record(success=STRING, cursor=STRING, reviews=ArrayType(STRING))
    )


def _parse_created_time(content: Column) -> Column:
    seconds = F.from_json(content, record(timestamp_created=STRING))[
        "timestamp_created"
    ]
    return from_epoch_seconds(seconds.try_cast("long"))


def summarize_page_contents(pages: DataFrame) -> DataFrame:
    """Summarize each distinct page and count its deliveries, without shuffling page bodies."""
    page = F.col("page")
    created_times = F.transform(page["reviews"], _parse_created_time)
    summaries = pages.withColumn("page", _parse_page_body()).select(
        *PAGE_KEY,
        "appid",
        page.isNotNull().alias("readable"),
        page["success"].try_cast("int").alias("success"),
        page["cursor"].alias("next_cursor"),
        F.when(page.isNotNull(), null_to_zero(F.array_size(page["reviews"]))).alias(
            "entry_count"
        ),
        F.array_max(created_times).alias("newest_created"),
    )
    delivery_counts = summaries.groupBy(*summaries.columns).agg(
        F.count("*").alias("deliveries")
    )
    return delivery_counts.select(
        *PAGE_KEY, "appid", "deliveries", *summaries.columns[3:]
    )


def parse_page_deliveries(pages: DataFrame) -> DataFrame:
    """Parse each delivery into ``PAGE_STATE_COLUMNS`` and its raw entries, ``contents``.

    ``page_state`` indicates whether pagination continues after the page.
    """
    page = F.col("page")
    entry_count = null_to_zero(F.array_size(page["reviews"]))
    cursor_advances = (page["cursor"] != "") & (
        page["cursor"] != F.col("request_cursor")
    )
    state = (
        F.when(page.isNull(), "unreadable")
        .when(~page["success"].try_cast("int").eqNullSafe(1), "failed")
        .when(entry_count == 0, "empty")
        .when(cursor_advances, "open")
        .otherwise("last")
    )
    return pages.withColumn("page", _parse_page_body()).select(
        *PAGE_KEY,
        "appid",
        F.coalesce("max_reviews", F.lit(DEFAULT_MAX_REVIEWS)).alias("max_reviews"),
        state.alias("page_state"),
        entry_count.alias("entries"),
        page["reviews"].alias("contents"),
    )


def build_page_ledger(page_states: DataFrame) -> DataFrame:
    """Add ``entries_pulled``, the number of entries to ingest, to each distinct page's state.

    A run ends before its first unreadable, failed or empty page, after the first page whose
    cursor does not advance, or when it reaches ``max_reviews`` entries.
    """
    state = F.col("page_state")
    sliced = materialize(page_states).withColumns(
        {
            SLICE_COL: F.floor(F.col("page_no") / PAGES_PER_SLICE),
            "stops": (state != "open").cast("int"),
        }
    )
    is_usable = state.isin("open", "last") & (F.col("stops_before") == 0)
    remaining_quota = F.greatest(
        F.col("max_reviews") - F.col("entries_before"), F.lit(0)
    )
    entries_pulled = F.when(is_usable, F.least("entries", remaining_quota)).otherwise(0)
    return add_running_totals(
        sliced, RUN_KEY, ["page_no"], ["stops", "entries"]
    ).select(*page_states.columns, SLICE_COL, entries_pulled.alias("entries_pulled"))


def build_cumulative_ledger(pages: DataFrame) -> DataFrame:
    """Build the page ledger with each run's running total of ``entries_pulled``."""
    ledger = build_page_ledger(
        parse_page_deliveries(pages).select(*PAGE_STATE_COLUMNS).distinct()
    )
    totals = add_running_totals(
        materialize(ledger), RUN_KEY, ["page_no"], ["entries_pulled"]
    )
    run_total = F.col("entries_pulled_before") + F.col("entries_pulled")
    return totals.select(
        *PAGE_KEY, "appid", "page_state", "entries_pulled", run_total.alias("run_total")
    )
