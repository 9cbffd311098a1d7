"""Fitted time-series results, checked against dense linear algebra and known processes."""

import math
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from reviewtide.cluster import create_local_df
from reviewtide.models import arima
from reviewtide.models.stationarity import p_value, run_adf_test
from reviewtide.plans.time_series import analyse_time_series
from reviewtide.queries import series, series_sql
from reviewtide.sources.store import Store
from reviewtide.sources.tables import read_published
from tests.support import (
    assert_matches_sql,
    review,
    run_sql,
    score,
    values,
    write_tables,
)


def load_observed_series(data_dir, metrics=("volume", "sentiment")):
    levels_by_key = defaultdict(list)
    query = f"SELECT *, review_count AS raw_volume FROM ({series_sql.DAILY_SERIES})"
    for row in run_sql(query, data_dir).sort_by("day").to_pylist():
        for metric in metrics:
            levels_by_key[row["appid"], metric].append(row[metric])
    return {key: np.array(levels, dtype=float) for key, levels in levels_by_key.items()}


def get_fittable_keys(observed):
    return {
        key
        for key, levels in observed.items()
        if len(levels) >= 21 and np.ptp(levels) > 0
    }


def collect_by_series(df):
    return {(row.appid, row.metric): row for row in df.collect()}


def make_histories_df(spark, *histories):
    rows = [
        (
            appid,
            "sentiment",
            date(2024, 1, 1),
            len(levels),
            [float(level) for level in levels],
        )
        for appid, levels in enumerate(histories)
    ]
    schema = (
        "appid LONG, metric STRING, last_day DATE, day_count LONG, values ARRAY<DOUBLE>"
    )
    return create_local_df(spark, rows, schema)


def get_coefficients(row):
    return np.array([row[name] for name in arima.COEFFICIENTS])


def build_covariance_matrix(parameters, size):
    """Return the autocovariance matrix of an ARMA(2, 2) process with unit noise variance."""
    ar1, ar2, ma1, ma2 = parameters
    transition = np.array(
        [[ar1, ar2, ma1, ma2], [1, 0, 0, 0], [0, 0, 0, 0], [0, 0, 1, 0]]
    )
    noise_cov = np.outer([1, 0, 1, 0], [1, 0, 1, 0])
    state_cov = np.linalg.solve(
        np.eye(16) - np.kron(transition, transition), noise_cov.ravel()
    ).reshape(4, 4)
    autocovariances = []
    for _ in range(size):
        autocovariances.append(state_cov[0, 0])
        state_cov = transition @ state_cov
    return np.array(autocovariances)[abs(np.subtract.outer(range(size), range(size)))]


def compute_reference_log_likelihood(differences, parameters, sigma2=None):
    cholesky_factor = np.linalg.cholesky(
        build_covariance_matrix(parameters, len(differences))
    )
    squared_residuals = np.linalg.solve(cholesky_factor, differences) ** 2
    sigma2 = sigma2 or squared_residuals.mean()
    return (
        -np.sum(
            np.log(2 * np.pi * sigma2 * np.diag(cholesky_factor) ** 2)
            + squared_residuals / sigma2
        )
        / 2
    )


def is_admissible(parameters):
    ar1, ar2, ma1, ma2 = parameters
    return (
        max(abs(np.roots([1, -ar1, -ar2]))) < 1
        and max(abs(np.roots([1, ma1, ma2]))) <= 1
    )


def compute_reference_dickey_fuller(levels):
    num_days = len(levels)
    differences = np.diff(levels)
    if num_days < 4:
        return "too_short", None, None

    def fit_ols(lags, start):
        design = np.array(
            [
                [levels[t], 1, *differences[t - lags : t]]
                for t in range(start, num_days - 1)
            ]
        )
        coefficients = np.linalg.lstsq(design, differences[start:])[0]
        return (
            design,
            coefficients,
            np.sum((differences[start:] - design @ coefficients) ** 2),
        )

    max_lags = min(math.ceil(12 * (num_days / 100) ** 0.25), num_days // 2 - 2)
    design, _, rss = fit_ols(max_lags, max_lags)
    if np.linalg.matrix_rank(design) < design.shape[1] or rss < 1e-12:
        return "degenerate", None, None
    lags = min(
        range(max_lags + 1),
        key=lambda k: len(design) * math.log(fit_ols(k, max_lags)[2]) + 2 * k,
    )
    design, coefficients, rss = fit_ols(lags, lags)
    variance = (
        rss / (len(design) - design.shape[1]) * np.linalg.inv(design.T @ design)[0, 0]
    )
    return "ok", lags, coefficients[0] / math.sqrt(variance)


def test_stationarity_matches_reference_adf(spark, data_dir):
    observed = load_observed_series(data_dir)
    adf_results = collect_by_series(series.stationarity(spark, data_dir))
    assert adf_results.keys() == observed.keys()
    for key, row in adf_results.items():
        expected = compute_reference_dickey_fuller(observed[key])
        assert (row.status, row.lags, row.statistic) == pytest.approx(
            expected, abs=1e-7
        )
        assert row.day_count == len(observed[key])
        assert row.stationary == (row.p_value < 0.05 if row.status == "ok" else None)


def test_white_noise_is_stationary_and_random_walk_is_not(spark):
    noise = np.random.default_rng(0).normal(size=300)
    adf_df = run_adf_test(
        make_histories_df(spark, noise, noise.cumsum(), [1] * 30, [1, 2, 4])
    )
    assert values(adf_df, "appid", "status", "stationary") == [
        (0, "ok", True),
        (1, "ok", False),
        (2, "degenerate", None),
        (3, "too_short", None),
    ]


@pytest.mark.parametrize(
    ("statistic", "expected"),
    [(-19, 0), (-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.1), (3, 1)],
)
def test_p_values_match_published_critical_values(statistic, expected):
    assert p_value(statistic) == pytest.approx(expected, abs=0.001)


def test_fits_are_admissible_local_maxima_of_exact_likelihood(spark, data_dir):
    observed = load_observed_series(data_dir)
    fits = collect_by_series(series.arima_fit(spark, data_dir))
    assert fits.keys() == observed.keys()
    successful_fits = {key: fit for key, fit in fits.items() if fit.status == "ok"}
    assert successful_fits.keys() == get_fittable_keys(observed)
    assert all(
        set(fits[key][4:]) == {None} for key in fits.keys() - successful_fits.keys()
    )
    assert sum(fit.converged for fit in successful_fits.values()) >= 0.9 * len(
        successful_fits
    )
    for key, fit in successful_fits.items():
        differences, coefficients = np.diff(observed[key]), get_coefficients(fit)
        num_obs = len(differences)
        assert is_admissible(coefficients)
        expected = compute_reference_log_likelihood(
            differences, coefficients, fit.sigma2
        )
        assert fit.log_likelihood == pytest.approx(expected, abs=1e-4)
        assert fit.walk_log_likelihood == pytest.approx(
            compute_reference_log_likelihood(differences, np.zeros(4))
        )
        assert fit.log_likelihood >= fit.walk_log_likelihood
        penalties = np.array(
            [10, 5 * math.log(num_obs), 10 * math.log(math.log(num_obs))]
        )
        assert [fit.aic, fit.bic, fit.hqic] == pytest.approx(
            penalties - 2 * fit.log_likelihood
        )
        neighbors = filter(
            is_admissible, coefficients + 0.01 * np.vstack([np.eye(4), -np.eye(4)])
        )
        if fit.converged:
            assert all(
                compute_reference_log_likelihood(differences, neighbor)
                < expected + 0.05
                for neighbor in neighbors
            )


def test_fit_recovers_known_parameters_within_standard_errors(spark):
    true_params = {"ar1": 0.5, "ar2": -0.4, "ma1": 0.3, "ma2": 0.5, "sigma2": 4.0}
    noise = np.random.default_rng(1).normal(scale=2, size=3_000)
    differences = np.convolve(
        noise, [1, true_params["ma1"], true_params["ma2"]], "valid"
    )
    for day in range(2, len(differences)):
        differences[day] += differences[day - 2 : day] @ [
            true_params["ar2"],
            true_params["ar1"],
        ]
    fits_df = arima.fit_arima(make_histories_df(spark, differences.cumsum()))
    estimates = {
        row.term: row for row in arima.extract_parameter_estimates(fits_df).collect()
    }
    assert estimates.keys() == true_params.keys()
    for term, row in estimates.items():
        assert abs(row.estimate - true_params[term]) < 3 * row.std_error
        assert row.significant
    assert estimates["sigma2"].std_error == pytest.approx(
        4 * math.sqrt(2 / 3_000), rel=0.15
    )


def test_fit_is_independent_of_other_series_in_batch(spark, sample_dir):
    histories = list(load_observed_series(sample_dir).values())
    small_batch_fits, large_batch_fits = (
        values(
            arima.fit_arima(make_histories_df(spark, *batch)),
            "appid",
            *arima.COEFFICIENTS,
        )
        for batch in (histories[:8], histories * 3)
    )
    assert small_batch_fits == large_batch_fits[:8]


def test_slow_fits_converge_only_with_enough_steps(spark):
    noise = np.random.default_rng(0).normal(size=(60, 300))
    full_fits, truncated_fits = (
        collect_by_series(
            arima.fit_arima(make_histories_df(spark, *noise), max_steps=steps)
        )
        for steps in (arima.MAX_STEPS, 50)
    )
    slow_keys = [
        key
        for key in full_fits
        if full_fits[key].log_likelihood > truncated_fits[key].log_likelihood
    ]
    assert any(full_fits[key].converged for key in slow_keys)
    assert not any(truncated_fits[key].converged for key in slow_keys)


def test_fit_handles_short_constant_and_deterministic_series(spark):
    histories = [
        range(20),
        [3] * 40,
        range(21),
        [0, 1] * 20,
        [0] * 30 + [1],
        [1] + [0] * 30,
        [5],
    ]
    fits_df = arima.fit_arima(make_histories_df(spark, *histories))
    statuses = [status for _, status in values(fits_df, "appid", "status")]
    assert statuses == ["too_short", "constant", "ok", "ok", "ok", "ok", "too_short"]
    assert all(
        map(math.isfinite, values(arima.extract_forecasts(fits_df), "upper_bound"))
    )
    assert (
        dict(
            values(
                arima.compute_residual_diagnostics(fits_df),
                "appid",
                "heteroskedasticity",
            )
        )[4]
        is None
    )


def compute_reference_forecast(levels, fit):
    """Return a seven-day forecast with the lower and upper bounds of its 95% prediction interval."""
    num_obs = len(levels) - 1
    joint_cov = build_covariance_matrix(get_coefficients(fit), num_obs + 7) * fit.sigma2
    weights = np.linalg.solve(
        joint_cov[:num_obs, :num_obs], joint_cov[:num_obs, num_obs:]
    ).T
    conditional_cov = (
        joint_cov[num_obs:, num_obs:] - weights @ joint_cov[:num_obs, num_obs:]
    )
    forecast = levels[-1] + np.cumsum(weights @ np.diff(levels))
    margin = 1.959964 * np.sqrt(np.diag(conditional_cov.cumsum(axis=0).cumsum(axis=1)))
    expected = np.column_stack([forecast, forecast - margin, forecast + margin])
    if fit.metric == "volume":
        expected = np.maximum(np.expm1(expected), [-np.inf, 0, 0])
    return expected


def test_backtest_evaluates_forecasts_on_held_out_last_week(spark, data_dir):
    observed = load_observed_series(data_dir)
    backtests = collect_by_series(series.forecast_backtest(spark, data_dir))
    assert backtests.keys() == get_fittable_keys(
        {key: levels[:-7] for key, levels in observed.items()}
    )
    last_days = dict(values(series.daily_series(spark, data_dir), "appid", "day"))
    for key, row in backtests.items():
        levels = observed[key]
        actual = np.expm1(levels).round() if row.metric == "volume" else levels
        forecast, lower, upper = compute_reference_forecast(levels[:-7], row).T
        assert row.first_test_day == last_days[row.appid] - timedelta(6)
        assert row.train_days == len(levels) - 7
        assert row.mae == pytest.approx(
            abs(forecast - actual[-7:]).mean(), rel=1e-4, abs=1e-4
        )
        assert row.naive_mae == pytest.approx(abs(actual[-14:-7] - actual[-7:]).mean())
        assert (
            row.covered_days == ((lower <= actual[-7:]) & (actual[-7:] <= upper)).sum()
        )


def test_held_out_days_do_not_leak_into_fit(spark):
    train_levels = np.random.default_rng(1).normal(size=40)
    histories_df = make_histories_df(
        spark, *(np.append(train_levels, [test_level] * 7) for test_level in (0, 9))
    )
    first, second = values(arima.backtest(histories_df), *arima.PARAMETERS, "mae")
    assert first[:-1] == second[:-1] and first[-1] != second[-1]


def test_forecasts_match_conditional_normal_of_fitted_process(spark, data_dir):
    observed = load_observed_series(data_dir)
    forecasts = defaultdict(list)
    for row in series.arima_forecast(spark, data_dir).collect():
        forecasts[row.appid, row.metric].append(row)
    assert forecasts.keys() == get_fittable_keys(observed)
    last_days = dict(values(series.daily_series(spark, data_dir), "appid", "day"))
    for (appid, metric), rows in forecasts.items():
        expected = compute_reference_forecast(observed[appid, metric], rows[0])
        rows.sort(key=lambda row: row.step)
        assert [row.day for row in rows] == [
            last_days[appid] + timedelta(n) for n in range(1, 8)
        ]
        actual = np.array(
            [(row.forecast, row.lower_bound, row.upper_bound) for row in rows]
        )
        assert actual == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_residual_diagnostics_are_consistent_with_fitted_coefficients(spark, data_dir):
    observed = load_observed_series(data_dir, ("volume", "sentiment", "raw_volume"))
    diagnostics = collect_by_series(series.arima_diagnostics(spark, data_dir))
    assert diagnostics.keys() == get_fittable_keys(observed)
    for key, row in diagnostics.items():
        differences = np.diff(observed[key])
        num_obs = len(differences)
        segment_size = round(len(differences) / 3)
        cholesky_factor = np.linalg.cholesky(
            build_covariance_matrix(get_coefficients(row), num_obs)
        )
        residuals = np.linalg.solve(cholesky_factor, differences)
        z_scores = (residuals - residuals.mean()) / residuals.std()
        skew = np.mean(z_scores**3)
        kurtosis = np.mean(z_scores**4)
        early_rss = np.sum(residuals[:segment_size] ** 2)
        late_rss = np.sum(residuals[-segment_size:] ** 2)
        assert row.residual_count == num_obs
        expected = [
            skew,
            kurtosis,
            num_obs / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4),
            num_obs
            * (num_obs + 2)
            * (z_scores[1:] @ z_scores[:-1] / num_obs) ** 2
            / (num_obs - 1),
            late_rss / early_rss if differences[:segment_size].any() else np.nan,
        ]
        actual = np.array(row[-5:], dtype=float)
        assert actual == pytest.approx(expected, rel=1e-4, abs=1e-5, nan_ok=True)


def test_summary_matches_individual_analyses(spark, data_dir):
    summary = collect_by_series(series.time_series_analysis(spark, data_dir))
    observed = load_observed_series(data_dir)
    adf_results = collect_by_series(series.stationarity(spark, data_dir))
    week_ahead = collect_by_series(
        series.arima_forecast(spark, data_dir).filter("step = 7")
    )
    peak_days = dict(
        values(
            series.spike_days(spark, data_dir).filter("position = 1"), "appid", "day"
        )
    )
    seasonal_components = defaultdict(list)
    for row in run_sql(series_sql.SEASONAL_DECOMPOSITION, data_dir).to_pylist():
        seasonal_components[row["appid"], row["metric"]].append(row["seasonal"])
    assert summary.keys() == observed.keys()
    for key, row in summary.items():
        assert (
            row.day_count
            == len(observed[key])
            == (row.last_day - row.first_day).days + 1
        )
        assert row.peak_day == peak_days[row.appid]
        assert (row.adf_p_value, row.stationary) == pytest.approx(adf_results[key][-2:])
        assert row.seasonal_range == pytest.approx(
            np.ptp(seasonal_components[key]) if seasonal_components[key] else None
        )
        expected_forecast = (
            (7, week_ahead[key].forecast) if key in week_ahead else (0, None)
        )
        assert (row.forecast_days, row.week_ahead) == pytest.approx(
            expected_forecast, abs=1e-9
        )


def test_job_writes_each_analysis_for_series_meeting_minimum_length(spark, tmp_path):
    reviews = [
        review(f"{num_days}-{day}", f"2024-01-{day:02d}", appid=num_days)
        for num_days in (13, 14, 20, 21, 22)
        for day in (1, 2, 5, num_days)
    ]
    data_dir = write_tables(
        tmp_path / "in", reviews=reviews, review_scores=[score("22-2")]
    )
    summary_df = analyse_time_series(
        Store(spark, data_dir), f"{tmp_path}/out", [13, 14, 20, 21]
    )

    def read_output(name):
        return read_published(spark, f"{tmp_path}/out/{name}")

    assert set(values(summary_df, "appid")) == {13, 14, 20, 21}
    assert set(values(read_output("decompositions"), "appid")) == {14, 20, 21}
    for name in ("forecasts", "parameters", "diagnostics"):
        assert set(values(read_output(name), "appid", "metric")) == {(21, "volume")}
    assert read_output("fits").count() == read_output("stationarity").count() == 8
    for name, query in [
        ("daily_series", series_sql.DAILY_SERIES),
        ("spike_days", series_sql.SPIKE_DAYS),
    ]:
        assert_matches_sql(
            read_output(name), f"FROM ({query}) WHERE appid < 22", data_dir
        )
