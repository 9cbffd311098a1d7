"""Run the review analytics jobs from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewtide.models.classifiers import MAX_TRAIN_ROWS
from reviewtide.models.network import MAX_MODEL_BYTES, OnnxSentimentModel
from reviewtide.models.sentiment import SentimentModel, TokenWeightModel
from reviewtide.operators.highlights import FEED_TIMES
from reviewtide.operators.quality import find_invalid_timestamps, check_store_integrity
from reviewtide.plans import (
    dashboard,
    features,
    ingest,
    refresh,
    reports,
    scoring,
    training,
)
from reviewtide.plans.model_panels import publish_model_panels
from reviewtide.plans.time_series import analyse_time_series
from reviewtide.plans.warehouse import (
    copy_store,
    reconcile,
    register_tables,
    sync_tables,
)
from reviewtide.queries.series import forecast_backtest
from reviewtide.session import build_session
from reviewtide.sources import landing
from reviewtide.sources.feature_file import read_features
from reviewtide.sources.formats import TABLE_FORMAT_OPTIONS
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish
from reviewtide.streaming import pages as page_streams
from reviewtide.streaming import reviews as review_streams
from reviewtide.streaming.inbox import FileStreamSource

MAX_DISPLAY_ROWS = 50

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

# The argparse settings for each argument, shared by all commands.
ARGUMENTS = {
    "store": {"help": "folder of the store"},
    "landing": {"help": "folder that holds review_pages and game_details"},
    "output": {"help": "folder to publish the results in"},
    "features": {"help": "folder of an exported feature file"},
    "model": {"help": "folder of a saved forest"},
    "models": {"help": "folder in which training saved its models and evaluations"},
    "earliest": {
        "type": datetime.fromisoformat,
        "help": "first plausible time of a review",
    },
    "target": {"help": "folder of the warehouse"},
    "inbox": {"help": "folder in which the stream's files land"},
    "checkpoint": {"help": "folder in which this job remembers the files it has seen"},
    "statement": {"help": "Spark SQL over games, reviewers, reviews and review_scores"},
    "--format": {
        "choices": landing.LANDING_FORMAT_OPTIONS,
        "default": "parquet",
        "help": "of the landed files",
    },
    "--games": {
        "type": int,
        "nargs": "+",
        "metavar": "APPID",
        "help": "default: all games",
    },
    "--pivot-date": {
        "type": date.fromisoformat,
        "help": "date to compare opinion around",
    },
    "--only": {"nargs": "+", "metavar": "REPORT", "help": "default: all reports"},
    "--exclude": {
        "nargs": "+",
        "default": (),
        "metavar": "INPUT",
        "help": "inputs to leave out",
    },
    "--boosted": {
        "action": "store_true",
        "help": "also train boosted trees, which is slow",
    },
    "--all": {"action": "store_true", "help": "replace existing scores too"},
    "--untyped": {
        "action": "store_true",
        "help": "read the untyped local_<table> data sets",
    },
    "--namespace": {
        "help": "also publish the tables as views in this catalog namespace"
    },
    "--skip-training": {"action": "store_true", "help": "keep the saved models"},
    "--warehouse": {
        "metavar": "FOLDER",
        "help": "also replace the warehouse copy there",
    },
    "--weights": {
        "metavar": "FOLDER",
        "help": "holds sentiment_weights; default: the store",
    },
    "--network": {
        "metavar": "FOLDER",
        "help": "score with this ONNX classifier instead",
    },
    "--network-bytes": {
        "type": int,
        "default": MAX_MODEL_BYTES,
        "help": "largest network to load",
    },
    "--max-train-rows": {
        "type": int,
        "default": MAX_TRAIN_ROWS,
        "help": "that trees learn from",
    },
    "--output": {"metavar": "FOLDER", "help": "publish the whole result there"},
    "--table-format": {
        "choices": TABLE_FORMAT_OPTIONS,
        "default": "parquet",
        "help": "of the warehouse",
    },
    "--language": {"default": "english", "help": "of the reviews to take"},
    "--feed": {
        "choices": FEED_TIMES,
        "default": "recent",
        "help": "the feed to publish",
    },
}


def _load_sentiment_model(
    spark: SparkSession, options: argparse.Namespace
) -> SentimentModel:
    if options.network:
        return OnnxSentimentModel(
            options.network, max_model_bytes=options.network_bytes
        )
    return TokenWeightModel(
        landing.read_sentiment_weights(spark, options.weights or options.store)
    )


def _build_model_candidates(options: argparse.Namespace) -> training.ModelTrainers:
    return training.build_model_trainers(options.boosted, options.max_train_rows)


def _publish_if_requested(df: DataFrame, options: argparse.Namespace) -> DataFrame:
    return publish(df, options.output) if options.output else df


def _open_inbox_and_store(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[FileStreamSource, Store]:
    source = FileStreamSource(spark, options.inbox, options.checkpoint, options.format)
    return source, Store(spark, options.store)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Ingest, score, rebuild the features and retrain."""
    return refresh.refresh_tables(
        Store(spark, options.store),
        options.landing,
        _load_sentiment_model(spark, options),
        games=options.games,
        train=not options.skip_training,
        models=_build_model_candidates(options),
        warehouse=Store(spark, options.warehouse) if options.warehouse else None,
    )


def _refresh_games(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Refresh the selected games in one language, and publish their feed and panels."""
    return refresh.refresh_games(
        Store(spark, options.store),
        options.landing,
        options.output,
        _load_sentiment_model(spark, options),
        options.games,
        options.language,
        options.feed,
        options.pivot_date,
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load landed pages into the store."""
    return ingest.ingest_reviews(
        Store(spark, options.store), options.landing, games=options.games
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score the sentiment of unscored reviews."""
    job = scoring.rescore_reviews if options.all else scoring.score_new_reviews
    job(Store.open(spark, options.store), _load_sentiment_model(spark, options))


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the feature matrix as CSV."""
    features.rebuild_features(Store.open(spark, options.store), options.output)


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compare recommendation classifiers and save the random forest."""
    features_df = read_features(spark, options.features)
    return training.train_models(
        features_df, options.output, options.exclude, _build_model_candidates(options)
    )


def _predict(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict each review's recommendation with a saved random forest."""
    features_df = features.build_features_from_store(Store.open(spark, options.store))
    forest = training.load_required_forest(spark, options.model)
    return publish(
        training.predict_recommendations(features_df, forest), options.output
    )


def _time_series(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Test, decompose and forecast daily volume and sentiment."""
    return analyse_time_series(
        Store.open(spark, options.store), options.output, options.games
    )


def _backtest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backtest forecasts against the actual values for the last week of each series."""
    return publish(forecast_backtest(spark, options.store), options.output)


def _reports(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the eight standard reports."""
    store = Store.open(spark, options.store)
    status_df = reports.run_reports(
        store, options.output, options.games, options.pivot_date, options.only
    )
    if failed := status_df.filter(F.col("status") == "failed").collect():
        raise SystemExit(f"failed reports: {', '.join(row.report for row in failed)}")
    return status_df.drop("error")


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish the dashboard's panels."""
    store = Store.open(spark, options.store)
    return dashboard.publish_dashboard(
        store, options.landing, options.output, options.pivot_date, options.games
    )


def _feed(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish each game's newest reviews in one language."""
    store = Store.open(spark, options.store)
    return dashboard.publish_feed(
        store, options.output, options.games, options.language, options.feed
    )


def _model_panels(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish the dashboard's model panels from saved evaluations, and list them."""
    print(*publish_model_panels(spark, options.models, options.output), sep="\n")


def _sync(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Replace the warehouse copy of the four tables."""
    if options.untyped:
        source_tables = landing.read_untyped_store(spark, options.store)
    else:
        source_tables = Store.open(spark, options.store).read_all()
    warehouse = Store(spark, options.target, file_format=options.table_format)
    load_summary_df = sync_tables(source_tables, warehouse)
    if options.namespace:
        register_tables(warehouse, options.namespace)
    return load_summary_df


def _copy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mirror the four tables to a warehouse, including empty tables."""
    copy_store(Store.open(spark, options.store), options.target, options.table_format)


def _reconcile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish and count the rows that differ between the store and a warehouse."""
    store = Store.open(spark, options.store)
    warehouse = Store.open(spark, options.target)
    return (
        reconcile(store, warehouse, options.output)
        .groupBy("table_name", "difference")
        .count()
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count orphaned and inconsistent rows."""
    findings_df = check_store_integrity(**Store.open(spark, options.store).read_all())
    return _publish_if_requested(findings_df, options).groupBy("finding").count()


def _check_times(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count reviews with invalid timestamps."""
    reviews_df = Store.open(spark, options.store).reviews.read()
    findings_df = find_invalid_timestamps(reviews_df, options.earliest, now=None)
    return _publish_if_requested(findings_df, options).groupBy("finding").count()


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over the store."""
    return _publish_if_requested(
        Store.open(spark, options.store).sql(options.statement), options
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each table into a single version and list the superseded directories."""
    for table in Store.open(spark, options.store).tables():
        if len(table.versions.current()) > 1:
            table.compact()
        for path in table.versions.superseded():
            print(path)


def _stream_ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest the runs that have landed since the last checkpoint."""
    game_details_df = landing.read_game_details(spark, options.landing)
    page_streams.stream_ingest(*_open_inbox_and_store(spark, options), game_details_df)


def _stream_counters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update reviewer counters from runs that may arrive out of order."""
    page_streams.stream_reviewer_counters(*_open_inbox_and_store(spark, options))


def _stream_scores(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score newly arrived reviews."""
    model = _load_sentiment_model(spark, options)
    review_streams.stream_scoring(*_open_inbox_and_store(spark, options), model)


def _stream_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update each game's daily metrics with newly arrived reviews."""
    review_streams.stream_daily_activity(*_open_inbox_and_store(spark, options))


def _stream_helpful(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update each game's pool of helpful reviews with newly arrived ones."""
    review_streams.stream_helpful_reviews(*_open_inbox_and_store(spark, options))


def _stream_predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict recommendations for newly arrived reviews with a saved random forest."""
    forest = training.load_required_forest(spark, options.model)
    review_streams.stream_predictions(*_open_inbox_and_store(spark, options), forest)


SENTIMENT_FLAGS = "--weights --network --network-bytes"
TRAINING_FLAGS = "--boosted --max-train-rows"

# Maps each command name to its handler and the arguments it accepts.
COMMANDS: dict[str, tuple[Command, str]] = {
    "refresh": (
        _refresh,
        f"store landing --games {SENTIMENT_FLAGS} --skip-training {TRAINING_FLAGS} --warehouse",
    ),
    "top-up": (
        _refresh_games,
        f"store landing output --games --language --feed --pivot-date {SENTIMENT_FLAGS}",
    ),
    "ingest": (_ingest, "store landing --games"),
    "score": (_score, f"store {SENTIMENT_FLAGS} --all"),
    "features": (_features, "store output"),
    "train": (_train, f"features output --exclude {TRAINING_FLAGS}"),
    "predict": (_predict, "store model output"),
    "time-series": (_time_series, "store output --games"),
    "backtest": (_backtest, "store output"),
    "reports": (_reports, "store output --games --pivot-date --only"),
    "dashboard": (_dashboard, "store landing output --games --pivot-date"),
    "feed": (_feed, "store output --games --language --feed"),
    "model-panels": (_model_panels, "models output"),
    "sync": (_sync, "store target --table-format --untyped --namespace"),
    "copy": (_copy, "store target --table-format"),
    "reconcile": (_reconcile, "store target output"),
    "check": (_check, "store --output"),
    "check-times": (_check_times, "store earliest --output"),
    "sql": (_sql, "store statement --output"),
    "compact": (_compact, "store"),
    "stream-ingest": (_stream_ingest, "store inbox checkpoint landing --format"),
    "stream-counters": (_stream_counters, "store inbox checkpoint --format"),
    "stream-scores": (
        _stream_scores,
        f"store inbox checkpoint --format {SENTIMENT_FLAGS}",
    ),
    "stream-daily": (_stream_daily, "store inbox checkpoint --format"),
    "stream-helpful": (_stream_helpful, "store inbox checkpoint --format"),
    "stream-predict": (_stream_predict, "store inbox checkpoint model --format"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and show the first rows of its result. Exits non-zero on any failure."""
    parser = argparse.ArgumentParser(prog="reviewtide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, arg_names) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **ARGUMENTS[arg_name])
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reviewtide").setLevel(logging.INFO)
    result_df = options.command(spark or build_session(), options)
    if result_df is not None:
        result_df.show(MAX_DISPLAY_ROWS, truncate=60)
