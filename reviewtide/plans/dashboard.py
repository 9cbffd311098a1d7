"""Precompute the dashboard panels so that serving a page only requires a lookup."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, run_concurrently, create_local_df
from reviewtide.functions.times import parse_date
from reviewtide.operators import highlights, panels
from reviewtide.operators.details import game_media
from reviewtide.operators.ordering import number_rows
from reviewtide.operators.tallies import (
    GameFilter,
    filter_games,
    exclude_games,
    roll_up,
    build_tallies,
)
from reviewtide.sources import files
from reviewtide.sources.landing import read_game_details
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish, read_published
from reviewtide.sources.versions import VersionLog

PANEL_SIZES_SCHEMA = "panel STRING, row_count BIGINT, game_count BIGINT"
PIVOT_PANEL = "pivot_summary_signed"


def publish_dashboard(
    store: Store,
    landing_path: str,
    output_path: str,
    pivot_date: date | str | None = None,
    games: GameFilter = None,
) -> DataFrame:
    """Atomically replace the selected games' rows in all panels and return each panel's size.

    Published rows for other games are preserved. Without a pivot date, the selected games have no
    rows in the pivot panel; if ``games`` is also None, that panel is omitted.
    """
    pivot = None if pivot_date is None else parse_date(pivot_date)
    games_df = filter_games(store.games.read(), games)
    reviews_df = filter_games(store.reviews.read(), games)
    scores_df = (
        store.review_scores.read()
        if games is None
        else store.review_scores.read_for(reviews_df)
    )
    details_df = read_game_details(store.spark, landing_path)
    tallies_df = materialize(roll_up(build_tallies(reviews_df, scores_df)))
    builders = {
        "game_catalog": partial(panels.game_catalog, games_df, tallies_df),
        "game_overview": partial(panels.game_overview, tallies_df),
        "game_media": partial(game_media, games_df, details_df),
        "compare_games": partial(panels.compare_games, games_df, tallies_df),
        "daily_activity": partial(panels.daily_activity, tallies_df),
        "sample_reviews": partial(highlights.sample_reviews, reviews_df),
        "review_records": partial(highlights.review_records, reviews_df, scores_df),
        "playtime_recommend_right": partial(
            panels.playtime_recommend_right, reviews_df
        ),
        "sentiment_crosstab": partial(panels.sentiment_crosstab, tallies_df),
    }
    if pivot:
        builders[PIVOT_PANEL] = partial(panels.pivot_summary_signed, tallies_df, pivot)
    if games is not None:
        for name in dict.fromkeys([*builders, PIVOT_PANEL]):
            if (existing_df := read_panel(store.spark, output_path, name)) is not None:
                retained_df = exclude_games(existing_df, games)
                builders[name] = partial(
                    _merge_panel, name, retained_df, builders.get(name)
                )
    with VersionLog(store.spark, output_path).write() as version_path:
        panel_sizes = run_concurrently(
            partial(_write_panel, version_path, *panel) for panel in builders.items()
        )
    return create_local_df(store.spark, panel_sizes, PANEL_SIZES_SCHEMA)


def _merge_panel(
    name: str, kept: DataFrame, build: Callable[[], DataFrame] | None
) -> DataFrame:
    merged_df = kept.unionByName(build()) if build else kept
    if name == "game_catalog":
        merged_df, _ = number_rows(merged_df.drop("position"), ["name", "appid"])
    return merged_df


def publish_feed(
    store: Store, output_path: str, games: GameFilter, language: str, feed: str
) -> DataFrame:
    """Replace the selected games' rows in a feed under ``output_path`` and return the full feed."""
    feed_path = f"{output_path}/feed_{feed}"
    reviews_df = filter_games(store.reviews.read(), games)
    feed_df = highlights.select_feed(reviews_df, language, names=[feed])
    if (
        games is not None
        and (existing_df := read_published(store.spark, feed_path)) is not None
    ):
        feed_df = feed_df.unionByName(exclude_games(existing_df, games))
    return publish(feed_df.orderBy("appid", "position"), feed_path)


def read_feed(
    spark: SparkSession,
    output_path: str,
    feed: str,
    appids: Collection[int] | None = None,
) -> DataFrame | None:
    """Read a published feed for the selected games, or return None if it does not exist."""
    feed_df = read_published(spark, f"{output_path}/feed_{feed}")
    return None if feed_df is None else filter_games(feed_df, appids)


def _write_panel(
    edition: str, name: str, build: Callable[[], DataFrame]
) -> tuple[str, int, int]:
    """Write a panel sorted by ``appid``, so that lookups benefit from data skipping."""
    panel_df, path = build(), f"{edition}/{name}"
    panel_df.orderBy("appid").write.parquet(path)
    written_df = panel_df.sparkSession.read.schema(panel_df.schema).parquet(path)
    return name, *written_df.agg(F.count("*"), F.count_distinct("appid")).first()


def read_panel(
    spark: SparkSession,
    output_path: str,
    name: str,
    appids: Collection[int] | None = None,
) -> DataFrame | None:
    """Read a published panel for the selected games, or return None if it does not exist."""
    version_path = VersionLog(spark, output_path).latest()
    if version_path is None or not files.exists(spark, f"{version_path}/{name}"):
        return None
    return filter_games(spark.read.parquet(f"{version_path}/{name}"), appids)
