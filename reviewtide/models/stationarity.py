"""The augmented Dickey-Fuller (ADF) test (Said and Dickey, 1984), run in parallel across series."""

import math

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewtide.cluster import repartition_by_row_count
from reviewtide.schemas import DOUBLE, INT, STRING, record

SIGNIFICANCE_LEVEL = 0.05
MIN_DAYS = 4
# A residual sum of squares below this indicates a perfect fit, for which the test is undefined.
MIN_RESIDUAL = 1e-12
SERIES_PER_TASK = 50_000

# MacKinnon's (1994) p-value approximation for a regression with a constant: the valid range of the
# statistic, the cutoff between the two polynomials, and their coefficients, lowest power first.
LOWEST_STATISTIC = -18.83
TAIL_END = -1.61
HIGHEST_STATISTIC = 2.74
TAIL_POLYNOMIAL = (2.1659, 1.4412, 0.038269)
BODY_POLYNOMIAL = (1.7339, 0.93202, -0.12745, -0.010368)

ADF_RESULT_SCHEMA = record(status=STRING, lags=INT, statistic=DOUBLE, p_value=DOUBLE)


def run_adf_test(series_df: DataFrame) -> DataFrame:
    """Test each series for a unit root. Untestable series get a status and null results."""

    @F.pandas_udf(ADF_RESULT_SCHEMA)
    def adf_udf(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(dickey_fuller, values), columns=ADF_RESULT_SCHEMA.names)

    return (
        repartition_by_row_count(series_df, SERIES_PER_TASK)
        .withColumn("outcome", adf_udf("values"))
        .select("appid", "metric", "day_count", "outcome.*")
        .withColumn("stationary", F.col("p_value") < SIGNIFICANCE_LEVEL)
    )


def dickey_fuller(
    levels: np.ndarray,
) -> tuple[str, int | None, float | None, float | None]:
    """Return the status, lag order (selected by AIC), ADF statistic and p-value of a series."""
    num_days = len(levels)
    if num_days < MIN_DAYS:
        return "too_short", None, None, None
    max_lags = min(math.ceil(12 * (num_days / 100) ** 0.25), num_days // 2 - 2)
    matrix = _build_regression_matrix(levels, max_lags)
    # A single QR decomposition gives the residual sums of squares of all the nested regressions.
    rss_increments = np.linalg.qr(matrix, mode="r")[2:, -1] ** 2
    rss_by_lag = np.cumsum(rss_increments[::-1])[::-1]
    if (
        np.linalg.matrix_rank(matrix[:, :-1]) < max_lags + 2
        or rss_by_lag[-1] < MIN_RESIDUAL
    ):
        return "degenerate", None, None, None
    lags = int(
        np.argmin(len(matrix) * np.log(rss_by_lag) + 2 * np.arange(max_lags + 1))
    )
    statistic = _adf_statistic(_build_regression_matrix(levels, lags))
    return "ok", lags, statistic, p_value(statistic)


def _build_regression_matrix(levels: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF regression matrix, with one row per usable day.

    The columns are a constant, the lagged level, ``lags`` lagged differences and the response
    (the current difference).
    """
    differences = sliding_window_view(np.diff(levels), lags + 1)[:, ::-1]
    ones = np.ones(len(differences))
    return np.column_stack(
        [ones, levels[lags:-1], differences[:, 1:], differences[:, 0]]
    )


def _adf_statistic(matrix: np.ndarray) -> float:
    """Return the t-statistic of the lagged level's least-squares coefficient."""
    r_factor = np.linalg.qr(matrix, mode="r")
    level_row = np.linalg.inv(r_factor[:-1, :-1])[1]
    residual_std = abs(r_factor[-1, -1]) / math.sqrt(len(matrix) - len(level_row))
    return float(
        level_row @ r_factor[:-1, -1] / (residual_std * np.linalg.norm(level_row))
    )


def p_value(statistic: float) -> float:
    """Return the approximate p-value of an ADF statistic under the unit-root null hypothesis."""
    if statistic < LOWEST_STATISTIC:
        return 0.0
    if statistic > HIGHEST_STATISTIC:
        return 1.0
    polynomial = TAIL_POLYNOMIAL if statistic <= TAIL_END else BODY_POLYNOMIAL
    z_score = sum(
        coefficient * statistic**power for power, coefficient in enumerate(polynomial)
    )
    return math.erfc(-z_score / math.sqrt(2)) / 2
