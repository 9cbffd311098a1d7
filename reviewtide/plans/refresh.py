"""End-to-end refresh pipeline: ingest, score, rebuild features, retrain and sync."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import run_concurrently, create_local_df
from reviewtide.functions.times import parse_date, resolve_run_timestamp
from reviewtide.models.sentiment import SentimentModel
from reviewtide.operators.highlights import FEED_TIMES
from reviewtide.operators.tallies import GameFilter
from reviewtide.plans.dashboard import publish_dashboard, publish_feed
from reviewtide.plans.features import rebuild_features
from reviewtide.plans.ingest import ingest_reviews
from reviewtide.plans.scoring import score_new_reviews
from reviewtide.plans.training import CORE_MODELS, ModelTrainers, run_ablation
from reviewtide.plans.warehouse import sync_tables
from reviewtide.sources.store import Store

TABLE_SIZES_SCHEMA = "table_name STRING, rows_before BIGINT, rows_after BIGINT"


def refresh_tables(
    store: Store,
    landing_path: str,
    sentiment_model: SentimentModel,
    *,
    games: GameFilter = None,
    language: str | None = None,
    train: bool = True,
    models: ModelTrainers = CORE_MODELS,
    warehouse: Store | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Update the store from the landing zone and return each table's before and after row counts.

    Features and models are written to the store's ``features`` and ``models`` directories. The
    refresh stops at the first failed step; the next one resumes without duplicating rows.
    ``games`` and ``language`` only filter ingestion; downstream steps process the whole store.
    """
    now = resolve_run_timestamp(now)
    counts_before = _count_table_rows(store.read_all())
    ingest_reviews(store, landing_path, now, games, language)
    score_new_reviews(store, sentiment_model, now)
    features_df = rebuild_features(store, f"{store.root}/features")
    if train:
        run_ablation(features_df, f"{store.root}/models", models=models)
    if warehouse is not None:
        sync_tables(store.read_all(), warehouse)
    counts_after = _count_table_rows({**store.read_all(), "features": features_df})
    table_sizes = [
        (name, counts_before.get(name, 0), count)
        for name, count in counts_after.items()
    ]
    rows_added = F.col("rows_after") - F.col("rows_before")
    return create_local_df(store.spark, table_sizes, TABLE_SIZES_SCHEMA).withColumn(
        "rows_added", rows_added
    )


def refresh_games(
    store: Store,
    landing_path: str,
    output_path: str,
    sentiment_model: SentimentModel,
    games: GameFilter,
    language: str = "english",
    feed: str = "recent",
    pivot_date: date | str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Refresh the selected games in one language and publish their feed and panels; skip training.

    Data for other games and languages is left for a later load, and published rows for other games
    are preserved. Returns each table's before and after row counts.
    """
    if feed not in FEED_TIMES:
        raise ValueError(f"the feeds are: {', '.join(FEED_TIMES)}")
    pivot = None if pivot_date is None else parse_date(pivot_date)
    table_sizes_df = refresh_tables(
        store,
        landing_path,
        sentiment_model,
        games=games,
        language=language,
        train=False,
        now=now,
    )
    publish_feed(store, output_path, games, language, feed)
    publish_dashboard(store, landing_path, output_path, pivot, games)
    return table_sizes_df


def _count_table_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    return dict(
        zip(tables, run_concurrently(df.count for df in tables.values()), strict=True)
    )
