"""Analyse the daily volume and sentiment of every game and publish the results."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import materialize, run_concurrently
from reviewtide.functions.numbers import null_to_zero
from reviewtide.models import arima
from reviewtide.models.stationarity import run_adf_test
from reviewtide.operators import series
from reviewtide.operators.tallies import filter_games, build_tallies
from reviewtide.sources.store import Store
from reviewtide.sources.tables import publish

SERIES_KEY = ["appid", "metric"]


def analyse_time_series(
    store: Store, output_path: str, appids: Collection[int] | None = None
) -> DataFrame:
    """Write one table per analysis under ``output_path`` and return one summary row per series.

    A series that is too short or has too little variance for an analysis is either excluded from
    it or flagged with a status.
    """
    reviews_df = filter_games(store.reviews.read(), appids)
    daily_df = materialize(
        series.daily_series(build_tallies(reviews_df, store.review_scores.read()))
    )
    observations_df = series.unpivot_daily_series(daily_df)
    series_values_df = series.collect_series_values(observations_df)
    fits_df = materialize(arima.fit_arima(series_values_df))
    results = {
        "daily_series": daily_df,
        "spike_days": series.spike_days(daily_df),
        "stationarity": run_adf_test(series_values_df),
        "decompositions": series.decompose_series(observations_df),
        "fits": arima.summarize_fits(fits_df),
        "parameters": arima.extract_parameter_estimates(fits_df),
        "diagnostics": arima.compute_residual_diagnostics(fits_df),
        "forecasts": arima.extract_forecasts(fits_df),
    }
    published_dfs = run_concurrently(
        partial(publish, df, f"{output_path}/{name}") for name, df in results.items()
    )
    return _summarize_series(
        series_values_df, dict(zip(results, published_dfs, strict=True))
    )


def _summarize_series(
    series_values_df: DataFrame, published_tables: dict[str, DataFrame]
) -> DataFrame:
    peak_days_df = published_tables["spike_days"].filter(F.col("position") == 1)
    seasonal_range_df = (
        published_tables["decompositions"]
        .groupBy(*SERIES_KEY)
        .agg((F.max("seasonal") - F.min("seasonal")).alias("seasonal_range"))
    )
    forecast_summary_df = (
        published_tables["forecasts"]
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("step").alias("steps"),
            F.max_by("forecast", "step").alias("week_ahead"),
        )
    )
    return (
        series_values_df.join(peak_days_df, "appid")
        .join(published_tables["stationarity"].drop("day_count"), SERIES_KEY)
        .join(seasonal_range_df, SERIES_KEY, "left")
        .join(forecast_summary_df, SERIES_KEY, "left")
        .select(
            *SERIES_KEY,
            "first_day",
            "last_day",
            "day_count",
            F.col("day").alias("peak_day"),
            F.col("p_value").alias("adf_p_value"),
            "stationary",
            "seasonal_range",
            null_to_zero("steps").alias("forecast_days"),
            "week_ahead",
        )
    )
