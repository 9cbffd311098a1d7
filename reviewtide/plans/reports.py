"""Run the standard reports in one call and publish each as a table."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, run_concurrently, create_local_df
from reviewtide.functions.numbers import null_to_zero
from reviewtide.functions.times import parse_date
from reviewtide.operators import reports
from reviewtide.operators.tallies import filter_games, roll_up, build_tallies
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish

log = logging.getLogger(__name__)

REPORT_STATUS_SCHEMA = (
    "report STRING, report_no INT, status STRING, row_count BIGINT, reviews_covered BIGINT, "
    "error STRING"
)


def get_report_builders(
    store: Store,
    appids: Collection[int] | None = None,
    pivot_date: date | str | None = None,
) -> dict[str, Callable[[], DataFrame] | None]:
    """Map each report name, in order, to its builder, or to None if its parameter is missing.

    Reports that need sentiment share one join of reviews and scores, materialized on first use.
    The ``prolific_reviewers`` report always covers all games.
    """
    pivot = None if pivot_date is None else parse_date(pivot_date)
    all_reviews_df = store.reviews.read()
    reviewers_df = store.reviewers.read()
    reviews_df = filter_games(all_reviews_df, appids)
    build_cached_tallies = cache(
        lambda: materialize(
            roll_up(build_tallies(reviews_df, store.review_scores.read()))
        )
    )
    cache_lock = Lock()

    def get_scored_tallies() -> DataFrame:
        with cache_lock:
            return build_cached_tallies()

    def build_pivot_comparison() -> DataFrame:
        return reports.pivot_comparison(get_scored_tallies(), pivot)

    return {
        "pivot_comparison": build_pivot_comparison if pivot else None,
        "rolling_trend": lambda: reports.rolling_trend(build_tallies(reviews_df)),
        "helpfulness_rank": lambda: reports.helpfulness_rank(reviews_df),
        "day_over_day": lambda: reports.day_over_day(build_tallies(reviews_df)),
        "playtime_recommend": lambda: reports.playtime_recommend(reviews_df),
        "prolific_reviewers": lambda: reports.prolific_reviewers(
            all_reviews_df, reviewers_df
        ),
        "sentiment_vs_verdict": lambda: reports.sentiment_vs_verdict(
            get_scored_tallies()
        ),
        "weekly_trend": lambda: reports.weekly_trend(get_scored_tallies()),
    }


def run_reports(
    store: Store,
    output: str,
    appids: Collection[int] | None = None,
    pivot_date: date | str | None = None,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the selected reports (default: all) under ``output`` and return their statuses.

    A failed report is recorded with its error and does not stop the others.
    """
    builders = get_report_builders(store, appids, pivot_date)
    if unknown_names := set(names or ()) - set(builders):
        raise ValueError(f"unknown reports: {', '.join(sorted(unknown_names))}")

    def run_report(report_no: int, name: str) -> tuple:
        if builders[name] is None or (names is not None and name not in names):
            return name, report_no, "skipped", 0, 0, None
        try:
            counts = _size(publish(builders[name](), f"{output}/{name}"))
        except Exception as error:
            log.exception("report %s failed", name)
            return name, report_no, "failed", 0, 0, str(error)
        return name, report_no, "written", *counts, None

    statuses = run_concurrently(
        partial(run_report, *args) for args in enumerate(builders, start=1)
    )
    return create_local_df(store.spark, statuses, REPORT_STATUS_SCHEMA)


def _size(report_df: DataFrame) -> tuple[int, int]:
    """Count a report's rows and the reviews covered (one per row if there is no count column)."""
    count_columns = [
        name
        for name in ("review_count", "reviews_in_dataset")
        if name in report_df.columns
    ]
    reviews_covered = (
        null_to_zero(F.sum(count_columns[0])) if count_columns else F.count("*")
    )
    return tuple(report_df.agg(F.count("*"), reviews_covered).first())
