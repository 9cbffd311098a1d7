"""What a task does with its batch of series: exact maximum likelihood for ARMA(2, 2).

All series of a batch and all candidate parameters advance together, one array operation per day.
Parameter arrays have the shape (series, candidates, 4) and hold ar1, ar2, ma1 and ma2.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple, Self

import numpy as np

# A Newton step that gains less log-likelihood than this ends the search.
MIN_IMPROVEMENT = 1e-4
FINITE_DIFFERENCE_STEP = 2e-5
DAMPING_FACTORS = np.array([1e-6, 1e-3, 1e-2, 1e-1, 1.0, 1e1, 1e2, 1e3, 1e5])
# Beside a unit root, numerical derivatives overstate the curvature and steps come out far too
# short. So the least damped step is also tried at these lengths.
STEP_MULTIPLIERS = np.array([4.0, 16.0, 64.0])
# Bounds that keep the autoregressive and moving-average roots just off the unit circle.
MAX_SEARCH_AR, MAX_MA_ROOT = 5.0, 1 - 1e-6
# A fit has converged if moving any one coefficient by the first number gains less than the second.
PROBE_STEP, PROBE_GAIN = 0.01, 0.02
# Where the search may begin: a random walk, and noise around a more or less drifting level.
INITIAL_POINTS = np.array(
    [
        [0, 0, 0, 0],
        [0, 0, -0.5, 0],
        [0, 0, -0.8, 0],
        [0, 0, -0.97, 0],
        [0.3, 0, -0.9, 0],
    ]
)


class SeriesBatch(NamedTuple):
    """The daily differences of several series, longest first, padded with zeros."""

    differences: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, levels: list[np.ndarray]) -> Self:
        """Difference series that are ordered longest first."""
        lengths = np.array([len(series) - 1 for series in levels])
        padded = [
            np.pad(np.diff(series), (0, len(levels[0]) - len(series)))
            for series in levels
        ]
        return cls(np.array(padded), lengths)

    def only(self, rows: np.ndarray) -> Self:
        """Some of the series, in the same order."""
        return self._make((self.differences[rows], self.lengths[rows]))


def iter_kalman_steps(batch: SeriesBatch, parameters: np.ndarray) -> Iterator[tuple]:
    """Per day: prediction error, its variance and the next state of the series still running.

    This is the Kalman filter of Harvey and Phillips (1979) for unit noise, written out by hand:
    the state has two unknown means and its covariance three entries that change.
    """
    ar1, ar2, ma1, ma2 = np.ascontiguousarray(np.moveaxis(parameters, -1, 0))
    p11, p12, p22 = _stationary_covariance(ar1, ar2, ma1, ma2)
    noise12 = ma1 + ma1 * ma2
    noise22 = ma1**2 + ma2**2
    expected = carried = np.zeros_like(ar1)
    for day, running in enumerate(
        np.searchsorted(-batch.lengths, -np.arange(batch.lengths[0]))
    ):
        if running < len(ar1):
            everything = (
                ar1,
                ar2,
                ma2,
                noise12,
                noise22,
                expected,
                carried,
                p11,
                p12,
                p22,
            )
            ar1, ar2, ma2, noise12, noise22, expected, carried, p11, p12, p22 = (
                values[:running] for values in everything
            )
        observed = batch.differences[:running, day, None]
        error, variance = observed - expected, p11
        gain1, gain2 = p12 / variance, ma2 / variance
        expected = ar1 * observed + carried + gain1 * error
        carried = ar2 * observed + gain2 * error
        p11 = p22 - gain1 * p12 + 1
        p12 = noise12 - gain1 * ma2
        p22 = noise22 - gain2 * ma2
        yield error, variance, (expected, carried, p11, p12, p22)


def _stationary_covariance(ar1, ar2, ma1, ma2) -> tuple:
    """The state covariance before any observation, from the process's autocovariances."""
    rho1 = ar1 / (1 - ar2)
    rho2 = ar1 * rho1 + ar2
    rho3 = ar1 * rho2 + ar2 * rho1
    ar_variance = 1 / ((1 - rho1**2) * (1 - ar2**2))
    lag0, lag1 = 1 + ma1**2 + ma2**2, ma1 + ma1 * ma2
    variance = ar_variance * (lag0 + 2 * lag1 * rho1 + 2 * ma2 * rho2)
    covariance = ar_variance * (lag0 * rho1 + lag1 * (1 + rho2) + ma2 * (rho1 + rho3))
    p12 = covariance - ar1 * variance
    return variance, p12, variance * (1 - ar1**2) - 2 * ar1 * p12 - 1


def log_likelihood(batch: SeriesBatch, parameters: np.ndarray) -> np.ndarray:
    """Each candidate's log-likelihood at its best noise variance; -inf where there is none."""
    squares, log_variances = np.zeros((2, *parameters.shape[:2]))
    with np.errstate(all="ignore"):
        for error, variance, _ in iter_kalman_steps(batch, parameters):
            squares[: len(error)] += error * error / variance
            log_variances[: len(error)] += np.log(variance)
        days = batch.lengths[:, None]
        value = -(days * (np.log(2 * np.pi * squares / days) + 1) + log_variances) / 2
    return np.where(np.isfinite(value), value, -np.inf)


def maximize_likelihood(
    batch: SeriesBatch, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each series' best parameters by damped Newton steps, and whether its search has settled.

    The search moves partial autocorrelations through tanh (Monahan, 1984), so every point is
    stationary. Moving-average terms roam freely and are mirrored back, which costs no likelihood.
    """
    starts = np.broadcast_to(
        INITIAL_POINTS, (len(batch.lengths), *INITIAL_POINTS.shape)
    )
    points, values = _select_best_candidates(batch, starts)
    searching = np.arange(len(points))
    for _ in range(max_steps):
        part = batch.only(searching)
        candidates = points[searching, None] + _compute_newton_steps(
            part, points[searching]
        )
        candidates[..., :2] = candidates[..., :2].clip(-MAX_SEARCH_AR, MAX_SEARCH_AR)
        moved, reached = _select_best_candidates(part, candidates)
        gains = reached - values[searching]
        points[searching[gains > 0]] = _enforce_invertibility(moved[gains > 0])
        values[searching[gains > 0]] = reached[gains > 0]
        searching = searching[gains > MIN_IMPROVEMENT]
        if not len(searching):
            break
    return _to_arma_parameters(points), ~np.isin(np.arange(len(points)), searching)


def _to_arma_parameters(points: np.ndarray) -> np.ndarray:
    first = np.tanh(points[..., 0])
    second = np.tanh(points[..., 1])
    return np.stack(
        [first * (1 - second), second, points[..., 2], points[..., 3]], axis=-1
    )


def _select_best_candidates(
    batch: SeriesBatch, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    values = log_likelihood(batch, _to_arma_parameters(candidates))
    return candidates[np.arange(len(values)), values.argmax(axis=1)], values.max(axis=1)


def _compute_newton_steps(batch: SeriesBatch, points: np.ndarray) -> np.ndarray:
    """Uphill steps of at most unit length, by damping and stretch, from numerical derivatives."""
    axes = np.eye(4)
    rows, columns = np.array(list(combinations(range(4), 2))).T
    offsets = np.vstack([axes, axes[rows] + axes[columns]])
    stencil = np.vstack([np.zeros(4), offsets, -offsets])
    values = log_likelihood(
        batch, _to_arma_parameters(points[:, None] + FINITE_DIFFERENCE_STEP * stencil)
    )
    values[~np.isfinite(values).all(axis=1)] = 0
    above, below = np.split(values[:, 1:] - values[:, :1], 2, axis=1)
    gradient = (above - below)[:, :4] / (2 * FINITE_DIFFERENCE_STEP)
    straight, diagonal = np.split(
        (above + below) / FINITE_DIFFERENCE_STEP**2, [4], axis=1
    )
    hessian = straight[:, :, None] * axes
    hessian[:, columns, rows] = (
        diagonal - straight[:, rows] - straight[:, columns]
    ) / 2
    bends, directions = np.linalg.eigh(hessian, UPLO="L")
    slopes = np.einsum("sij,si->sj", directions, gradient)
    strides = slopes[:, None] / (np.abs(bends)[:, None] + DAMPING_FACTORS[:, None])
    steps = np.einsum("sij,sdj->sdi", directions, strides)
    steps = np.hstack([steps, steps[:, :1] * STEP_MULTIPLIERS[:, None]])
    return steps / np.maximum(1, np.linalg.norm(steps, axis=-1, keepdims=True))


def _enforce_invertibility(points: np.ndarray) -> np.ndarray:
    """The points with their moving-average roots mirrored to the invertible side.

    Complex arrays are avoided: the last digit of their products depends on the array's length,
    and with it a fit would depend on the other series in its batch.
    """
    middle = -points[:, 2] / 2
    discriminant = middle**2 - points[:, 3]
    real_parts = middle + np.array([[1], [-1]]) * np.sqrt(np.maximum(discriminant, 0))
    squared_sizes = real_parts**2 + np.maximum(-discriminant, 0)
    shrink = 1 / np.maximum(1, squared_sizes / MAX_MA_ROOT**2)
    ma1 = -(real_parts * shrink).sum(axis=0)
    ma2 = points[:, 3] * shrink.prod(axis=0)
    return np.column_stack([points[:, :2], ma1, ma2])


def has_converged(batch: SeriesBatch, parameters: np.ndarray) -> np.ndarray:
    """Whether no small stationary change of a single coefficient improves each fit noticeably."""
    probes = parameters[:, None] + PROBE_STEP * np.vstack(
        [np.zeros(4), np.eye(4), -np.eye(4)]
    )
    stationary = (np.abs(probes[..., 0]) < 1 - probes[..., 1]) & (probes[..., 1] > -1)
    values = np.where(stationary, log_likelihood(batch, probes), -np.inf)
    return values.max(axis=1) - values[:, 0] < PROBE_GAIN


def run_kalman_filter(
    batch: SeriesBatch, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Errors and variances by series, candidate and day (NaN past the end), and the last states."""
    errors, variances = np.full((2, *parameters.shape[:2], batch.lengths[0]), np.nan)
    states = np.empty((5, *parameters.shape[:2]))
    for day, (error, variance, state) in enumerate(
        iter_kalman_steps(batch, parameters)
    ):
        errors[: len(error), :, day], variances[: len(error), :, day] = error, variance
        states[:, : len(error)] = state
    return errors, variances, states


def compute_standard_errors(
    batch: SeriesBatch, parameters: np.ndarray, sigma2: np.ndarray
) -> np.ndarray:
    """Of the four coefficients and sigma2, by the outer product of gradients; NaN if undefined."""
    step, noise = 1e-6, sigma2[:, None, None]
    stencil = np.vstack([np.zeros(4), np.eye(4), -np.eye(4)])
    with np.errstate(all="ignore"):
        errors, variances, _ = run_kalman_filter(
            batch, parameters[:, None] + step * stencil
        )
        surprise = errors**2 / (variances * noise)
        daily = -(np.log(variances) + surprise) / 2
    gradients = np.hstack(
        [(daily[:, 1:5] - daily[:, 5:]) / (2 * step), (surprise[:, :1] - 1) / 2]
    )
    gradients = np.nan_to_num(gradients, posinf=0, neginf=0)
    strengths, directions = np.linalg.eigh(gradients @ gradients.transpose(0, 2, 1))
    strengths[strengths[:, 0] <= 1e-13 * strengths[:, -1]] = np.nan
    deviations = np.sqrt(np.einsum("sij,sj->si", directions**2, 1 / strengths))
    deviations[:, 4] *= sigma2
    return deviations


def forecast(parameters: np.ndarray, states: np.ndarray, horizon: int) -> tuple:
    """Expected change of level after each coming day, and its variance for unit noise."""
    ar1, ar2, ma1, ma2 = parameters.T
    expected, carried, p11, p12, p22 = states
    zero, one = np.zeros_like(ar1), np.ones_like(ar1)

    def per_series(rows: list[list]) -> np.ndarray:
        return np.moveaxis(np.array(rows), -1, 0)

    # The state gains a first entry: the change of level up to and including the coming day.
    mean = per_series([[expected], [expected], [carried], [zero]])
    covariance = per_series(
        [
            [p11, p11, p12, ma2],
            [p11, p11, p12, ma2],
            [p12, p12, p22, ma1 * ma2],
            [ma2, ma2, ma1 * ma2, ma2**2],
        ]
    )
    advance = per_series(
        [
            [one, ar1, one, zero],
            [zero, ar1, one, zero],
            [zero, ar2, zero, one],
            [zero] * 4,
        ]
    )
    shock = per_series([[one], [one], [ma1], [ma2]])
    changes, variances = [], []
    for _ in range(horizon):
        changes.append(mean[:, 0, 0])
        variances.append(covariance[:, 0, 0])
        mean = advance @ mean
        covariance = advance @ covariance @ advance.mT + shock @ shock.mT
    return np.column_stack(changes), np.column_stack(variances)
