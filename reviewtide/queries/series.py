"""Time series queries for each game's review volume and sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reviewtide.cluster import new_scratch_path
from reviewtide.models import arima
from reviewtide.models import stationarity as unit_root
from reviewtide.operators import series
from reviewtide.plans.time_series import analyse_time_series
from reviewtide.queries.inputs import load_scored_tallies, load_tallies
from reviewtide.sources.store import Store


def _load_series_values(
    spark: SparkSession, data_dir: str, metrics: Sequence[str] = series.MODEL_METRICS
) -> DataFrame:
    return series.collect_series_values(
        series.unpivot_daily_series(daily_series(spark, data_dir), metrics)
    )


def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's daily volume and sentiment, with missing days filled in."""
    return series.daily_series(load_scored_tallies(spark, data_dir))


def model_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two modelled series in long format, one row per game, metric and day."""
    return series.unpivot_daily_series(daily_series(spark, data_dir))


def spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's five highest-volume days, for cross-checking against patches and news."""
    return series.spike_days(series.build_daily_counts(load_tallies(spark, data_dir)))


def spike_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, recommend rate and confidence before and after each game's largest spike."""
    return series.compute_spike_impact(load_scored_tallies(spark, data_dir))


def seasonal_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend, weekly seasonality and residual."""
    return series.decompose_series(model_series(spark, data_dir))


def stationarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for stationarity with the augmented Dickey-Fuller test."""
    return unit_root.run_adf_test(_load_series_values(spark, data_dir))


def arima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ARIMA(2,1,2) to each series and return the parameters and goodness of fit."""
    return arima.summarize_fits(arima.fit_arima(_load_series_values(spark, data_dir)))


def arima_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard error and statistical significance of each fitted parameter."""
    return arima.extract_parameter_estimates(
        arima.fit_arima(_load_series_values(spark, data_dir))
    )


def arima_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run residual diagnostics per fit, including raw counts to show the log transform's effect."""
    series_df = _load_series_values(spark, data_dir, list(series.METRIC_COLUMNS))
    return arima.compute_residual_diagnostics(arima.fit_arima(series_df))


def arima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each game's volume and sentiment for the next seven days, with 95% intervals."""
    return arima.extract_forecasts(
        arima.fit_arima(_load_series_values(spark, data_dir))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest forecast accuracy by holding out the last week of each series."""
    return arima.backtest(_load_series_values(spark, data_dir))


def time_series_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all time series analyses and return one summary row per series."""
    return analyse_time_series(
        Store.open(spark, data_dir), new_scratch_path(spark, "time-series")
    )
