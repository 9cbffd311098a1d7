"""Distributed ARIMA(2,1,2) fitting per series, and the result tables derived from the fits."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reviewtide.cluster import materialize, repartition_by_row_count
from reviewtide.functions.numbers import RELIABLE_DIGITS
from reviewtide.models.arma_kernel import (
    SeriesBatch,
    run_kalman_filter,
    forecast,
    has_converged,
    log_likelihood,
    maximize_likelihood,
    compute_standard_errors,
)
from reviewtide.schemas import DOUBLE, BOOLEAN, record

MIN_DAYS = 21
HORIZON = 7
# Iteration limit in case the optimizer never converges; slow fits take a few hundred steps.
MAX_STEPS = 10_000
# The half-width of a 95% interval, in standard deviations.
Z_95 = 1.959964
# Differences below this tolerance are floating-point error from averaging.
CONSTANT_SERIES_TOLERANCE = 2 * 10.0**-RELIABLE_DIGITS
SERIES_PER_TASK = 5_000
# Batch size (series x days): large enough to amortize array operations while bounding memory.
VALUES_PER_BATCH = 100_000

COEFFICIENTS = ("ar1", "ar2", "ma1", "ma2")
PARAMETERS = (*COEFFICIENTS, "sigma2")
FIT_SCHEMA = record(
    **dict.fromkeys(PARAMETERS, DOUBLE),
    **{f"{name}_std_error": DOUBLE for name in PARAMETERS},
    log_likelihood=DOUBLE,
    walk_log_likelihood=DOUBLE,
    converged=BOOLEAN,
    residuals=ArrayType(DOUBLE),
    changes=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
)


def fit_arima(
    histories_df: DataFrame, horizon: int = HORIZON, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return one row per series with its ``status`` and, if that is 'ok', its fit results.

    The optimizer runs while the likelihood improves. A fit stopped early by ``max_steps`` is not
    marked ``converged``.
    """

    @F.pandas_udf(FIT_SCHEMA)
    def fit_udf(values: pd.Series) -> pd.DataFrame:
        fits = [
            _fit_batch(batch, horizon, max_steps)
            for batch in _batch_by_length(values.dropna())
        ]
        fits_pdf = pd.concat(fits) if fits else pd.DataFrame(columns=FIT_SCHEMA.names)
        return fits_pdf.reindex(values.index).replace({np.nan: None})

    status = (
        F.when(F.col("day_count") < MIN_DAYS, "too_short")
        .when(
            F.array_max("values") - F.array_min("values") < CONSTANT_SERIES_TOLERANCE,
            "constant",
        )
        .otherwise("ok")
    )
    return (
        repartition_by_row_count(histories_df, SERIES_PER_TASK)
        .withColumns({"status": status, "last_value": F.element_at("values", -1)})
        .withColumn("fit", fit_udf(F.when(F.col("status") == "ok", F.col("values"))))
        .select(
            "appid", "metric", "day_count", "status", "last_day", "last_value", "fit.*"
        )
    )


def _batch_by_length(all_series: pd.Series) -> Iterator[pd.Series]:
    """Yield batches of similar-length series, each sorted by descending length."""
    remaining = all_series.sort_values(key=lambda rows: rows.map(len), ascending=False)
    while len(remaining):
        batch_size = max(1, VALUES_PER_BATCH // len(remaining.iloc[0]))
        yield remaining.iloc[:batch_size]
        remaining = remaining.iloc[batch_size:]


def _fit_batch(levels: pd.Series, horizon: int, max_steps: int) -> pd.DataFrame:
    # Round first: on a flat likelihood ridge, even summation error can change the optimum found.
    batch = SeriesBatch.of([series.round(RELIABLE_DIGITS) for series in levels])
    coefficients, met_tolerance = maximize_likelihood(batch, max_steps)
    errors, variances, states = run_kalman_filter(batch, coefficients[:, None])
    scaled_errors = (errors / np.sqrt(variances))[:, 0]
    sigma2 = np.nanmean(scaled_errors**2, axis=1)
    changes, unit_variances = forecast(coefficients, states[:, :, 0], horizon)
    residuals = scaled_errors / np.sqrt(sigma2[:, None])
    columns = [
        *coefficients.T,
        sigma2,
        *compute_standard_errors(batch, coefficients, sigma2).T,
        *log_likelihood(
            batch, np.stack([coefficients, np.zeros_like(coefficients)], axis=1)
        ).T,
        met_tolerance & has_converged(batch, coefficients),
        [row[:length] for row, length in zip(residuals, batch.lengths, strict=True)],
        list(changes),
        list(np.sqrt(unit_variances * sigma2[:, None])),
    ]
    return pd.DataFrame(
        dict(zip(FIT_SCHEMA.names, columns, strict=True)), index=levels.index
    )


def _filter_successful_fits(fits_df: DataFrame) -> DataFrame:
    return fits_df.where(F.col("status") == "ok")


def summarize_fits(fits_df: DataFrame) -> DataFrame:
    """Return parameters, model and random-walk log-likelihoods, and AIC/BIC/HQIC per series."""
    deviance = -2 * F.col("log_likelihood")
    log_days = F.log(F.col("day_count") - 1)
    return fits_df.select(
        "appid",
        "metric",
        "day_count",
        "status",
        *PARAMETERS,
        "log_likelihood",
        "walk_log_likelihood",
        (deviance + 2 * len(PARAMETERS)).alias("aic"),
        (deviance + len(PARAMETERS) * log_days).alias("bic"),
        (deviance + 2 * len(PARAMETERS) * F.log(log_days)).alias("hqic"),
        "converged",
    )


def extract_parameter_estimates(fits_df: DataFrame) -> DataFrame:
    """Return each parameter with its standard error, z-score and 95% interval, where defined."""
    terms = (
        F.struct(
            F.lit(name).alias("term"),
            F.col(name).alias("estimate"),
            F.col(f"{name}_std_error").alias("std_error"),
        )
        for name in PARAMETERS
    )
    estimate = F.col("estimate")
    std_error = F.col("std_error")
    return (
        _filter_successful_fits(fits_df)
        .select("appid", "metric", F.inline(F.array(*terms)))
        .withColumns(
            {
                "z_score": F.try_divide(estimate, std_error),
                "lower_bound": estimate - Z_95 * std_error,
                "upper_bound": estimate + Z_95 * std_error,
                "significant": F.abs(estimate) > Z_95 * std_error,
            }
        )
    )


def extract_forecasts(fits_df: DataFrame) -> DataFrame:
    """Return daily forecasts with 95% intervals, converting log volume back to review counts."""
    exploded_df = _filter_successful_fits(fits_df).select(
        "*", F.posexplode(F.arrays_zip("changes", "deviations")).alias("index", "ahead")
    )
    level = F.col("last_value") + F.col("ahead.changes")
    margin = Z_95 * F.col("ahead.deviations")
    is_volume = F.col("metric") == "volume"

    def back_transform_bound(value: Column) -> Column:
        return F.when(is_volume, F.greatest(F.expm1(value), F.lit(0.0))).otherwise(
            value
        )

    step = F.col("index") + 1
    return exploded_df.select(
        "appid",
        "metric",
        step.alias("step"),
        F.date_add("last_day", step).alias("day"),
        F.when(is_volume, F.expm1(level)).otherwise(level).alias("forecast"),
        back_transform_bound(level - margin).alias("lower_bound"),
        back_transform_bound(level + margin).alias("upper_bound"),
        *PARAMETERS,
    )


def backtest(histories_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Hold out the last ``horizon`` days of each series and compare forecasts with the actuals.

    ``mae`` is the forecasts' mean absolute error, and ``naive_mae`` that of a baseline repeating
    the previous ``horizon`` days. ``covered_days`` counts actuals within the prediction interval.
    Series whose training window cannot be fitted are omitted.
    """
    series_keys = ["appid", "metric"]
    eligible_df = histories_df.where(
        F.col("day_count") >= max(MIN_DAYS, horizon) + horizon
    )
    train_df = eligible_df.withColumns(
        {
            "values": F.slice("values", 1, F.size("values") - horizon),
            "day_count": F.col("day_count") - horizon,
            "last_day": F.date_sub("last_day", horizon),
        }
    )
    fits_df = materialize(
        _filter_successful_fits(fit_arima(train_df, horizon)).drop("residuals")
    )

    def get_observed(days_back: int) -> Column:
        value = F.element_at("values", F.col("step") - days_back - 1)
        return F.when(F.col("metric") == "volume", F.round(F.expm1(value))).otherwise(
            value
        )

    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    actuals_df = eligible_df.withColumn("step", steps).select(
        *series_keys,
        "step",
        get_observed(horizon).alias("actual"),
        get_observed(2 * horizon).alias("naive"),
    )
    actual = F.col("actual")
    errors_df = (
        extract_forecasts(fits_df)
        .join(actuals_df, [*series_keys, "step"])
        .groupBy(*series_keys)
        .agg(
            F.min("day").alias("first_test_day"),
            F.avg(F.abs(F.col("forecast") - actual)).alias("mae"),
            F.avg(F.abs(F.col("naive") - actual)).alias("naive_mae"),
            F.count_if(
                actual.between(F.col("lower_bound"), F.col("upper_bound"))
            ).alias("covered"),
        )
    )
    return errors_df.join(fits_df, series_keys).select(
        *series_keys,
        "first_test_day",
        F.col("day_count").alias("train_days"),
        "mae",
        "naive_mae",
        F.col("covered").cast("int").alias("covered_days"),
        *PARAMETERS,
        "converged",
    )


def compute_residual_diagnostics(fits_df: DataFrame) -> DataFrame:
    """Compute normality, autocorrelation and heteroskedasticity statistics for the residuals."""
    residuals = F.col("residuals")
    count = F.col("residual_count")
    third = F.round(count / 3).cast("int")

    def sum_powers(values: Column, power: int = 1) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + math.prod([x] * power)
        )

    def central_moment(power: int) -> Column:
        return sum_powers(F.col("centered"), power) / count

    lag1_products = F.zip_with(
        F.slice("centered", 1, (count - 1).cast("int")),
        F.slice("centered", 2, (count - 1).cast("int")),
        lambda previous, current: previous * current,
    )
    moments_df = (
        _filter_successful_fits(fits_df)
        .withColumn("residual_count", F.col("day_count") - 1)
        .withColumn(
            "means", F.array_repeat(sum_powers(residuals) / count, count.cast("int"))
        )
        .withColumn(
            "centered", F.zip_with(residuals, "means", lambda value, mean: value - mean)
        )
        .withColumn("variance", central_moment(2))
        .withColumns(
            {
                "skew": F.try_divide(central_moment(3), F.col("variance") ** 1.5),
                "kurtosis": F.try_divide(central_moment(4), F.col("variance") ** 2),
                "correlation": F.try_divide(
                    sum_powers(lag1_products) / count, "variance"
                ),
            }
        )
    )
    late_sse, early_sse = (
        sum_powers(F.slice(residuals, start, third), 2) for start in (-third, F.lit(1))
    )
    return moments_df.select(
        "appid",
        "metric",
        "residual_count",
        *COEFFICIENTS,
        "skew",
        "kurtosis",
        (count / 6 * (F.col("skew") ** 2 + (F.col("kurtosis") - 3) ** 2 / 4)).alias(
            "jarque_bera"
        ),
        (count * (count + 2) * F.col("correlation") ** 2 / (count - 1)).alias(
            "ljung_box"
        ),
        F.try_divide(late_sse, early_sse).alias("heteroskedasticity"),
    )
