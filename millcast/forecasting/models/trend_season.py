"""A piecewise-linear trend with Fourier seasonality over calendar time (Taylor and Letham, 2018)."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.forecasting.kernels import apply_blockwise, to_float32_array
from millcast.forecasting.models.base import SeriesModel
from millcast.forecasting.series import last_period
from millcast.functions.arrays import array_sum, bind_once

DAYS_PER_YEAR = 365.25
DAYS_PER_WEEK = 7

# Number of potential trend changepoints, and the fraction of the history they are spread over.
_N_CHANGEPOINTS = 25
_CHANGEPOINT_RANGE = 0.8

# Prior standard deviations of the level and slope, and of the seasonal terms, for tons scaled to at most 1.
_TREND_PRIOR_SCALE = 5.0
_SEASONALITY_PRIOR_SCALE = 10.0

# A series has converged when no coefficient used in its forecast changes by more than this, on the same scale.
_TOLERANCE = 1e-4
# Design matrices are processed in batches of about this many values, so that they fit in the CPU cache.
_MAX_VALUES_PER_PASS = 100_000
# Once this many series share a calendar, a precomputed product table is faster than per-series design matrices.
_MIN_SERIES_PER_CALENDAR = 8


class TrendSeason(SeriesModel):
    """Trend and seasonality model.

    ``changepoint_prior`` is the scale of a Laplace prior on each slope change; smaller values make the trend
    less flexible.
    """

    name = "trend_season"
    uncapped_holdout = True
    defaults = {
        "changepoint_prior": 0.3,
        "harmonics": 5,
        "seasonality_mode": "multiplicative",
        "weekly_harmonics": 0,
    }
    grid = {
        "changepoint_prior": (0.01, 0.05, 0.1, 0.3, 0.5),
        "harmonics": (3, 5, 10),
        "seasonality_mode": ("multiplicative", "additive"),
    }

    def fit(self, history: Column, settings: Column) -> Column:
        origin = last_period(history)
        is_multiplicative = settings.seasonality_mode == "multiplicative"
        curve = apply_blockwise(
            _fit,
            "level double, slope double, speeds array<double>, amplitudes array<double>, phases array<double>",
            tons=to_float32_array(history.tons),
            days=F.transform(history.period, lambda period: F.datediff(period, origin)),
            bend_prior=settings.changepoint_prior,
            yearly=settings.harmonics,
            weekly=settings.weekly_harmonics,
            multiplies=is_multiplicative,
        )
        return F.struct(
            origin.alias("origin"),
            is_multiplicative.alias("multiplies"),
            curve.alias("curve"),
        )

    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        days = F.transform(periods, lambda period: F.datediff(period, model.origin))
        return bind_once(
            model,
            lambda fitted: F.transform(days, lambda day: _predict_at(day, fitted)),
        )


def _predict_at(day: Column, model: Column) -> Column:
    curve = model.curve
    trend = curve.level + curve.slope * day
    harmonics = F.transform(
        curve.speeds,
        lambda omega, i: curve.amplitudes[i] * F.cos(omega * day - curve.phases[i]),
    )
    season = array_sum(harmonics) * F.when(model.multiplies, trend).otherwise(1.0)
    return F.greatest(trend + season, F.lit(0.0))


def _fit(
    tons: np.ndarray,
    days: np.ndarray,
    bend_prior: float,
    yearly: int,
    weekly: int,
    multiplies: bool,
) -> dict[str, np.ndarray]:
    """Fit the trend and seasonality of a block of series.

    ``days`` are offsets from the last period, so ``level`` and ``slope`` describe the trend from that period on.
    """
    scale = np.abs(tons).max(axis=1, keepdims=True).clip(1e-12)
    span = (-days[:, :1]).clip(1)
    freqs = np.concatenate(
        [
            np.arange(1, yearly + 1) / DAYS_PER_YEAR,
            np.arange(1, weekly + 1) / DAYS_PER_WEEK,
        ]
    )
    angular_freqs = 2 * np.pi * freqs
    unique_idx, calendar_ids = _find_unique_rows(days)
    angles = angular_freqs[:, None] * days[unique_idx, None]
    fourier_terms = np.concatenate([np.cos(angles), np.sin(angles)], axis=1)

    trend_terms = _trend_terms(days[unique_idx] / span[unique_idx])
    trend, season = _fit_posterior_mode(
        tons / scale, trend_terms, fourier_terms, bend_prior, multiplies, calendar_ids
    )
    cos_coefs, sin_coefs = np.split(season * (1 if multiplies else scale), 2, axis=1)
    return {
        "level": trend[:, 0] * scale[:, 0],
        "slope": trend[:, 1] * (scale / span)[:, 0],
        "speeds": np.tile(angular_freqs, (len(tons), 1)),
        "amplitudes": np.hypot(cos_coefs, sin_coefs),
        "phases": np.arctan2(sin_coefs, cos_coefs),
    }


def _find_unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct row's first occurrence, and the inverse mapping from rows to those indices."""
    seen = {}
    return np.unique(
        [seen.setdefault(row.tobytes(), i) for i, row in enumerate(matrix)],
        return_inverse=True,
    )


def _trend_terms(time: np.ndarray) -> np.ndarray:
    """Build the intercept, time and changepoint terms, with shape (series, term, period).

    Each changepoint term affects the periods before the changepoint.
    """
    indices = (
        np.linspace(0, _CHANGEPOINT_RANGE * (time.shape[1] - 1), _N_CHANGEPOINTS + 1)
        .round()
        .astype(int)
    )
    changepoint_terms = np.maximum(
        time[:, np.unique(indices)[1:], None] - time[:, None], 0
    )
    return np.concatenate(
        [np.ones_like(time)[:, None], time[:, None], changepoint_terms], axis=1
    )


def _fit_posterior_mode(
    target: np.ndarray,
    trend_terms: np.ndarray,
    fourier_terms: np.ndarray,
    bend_prior: float,
    multiplies: bool,
    calendar_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum a posteriori (MAP) coefficients of the trend and Fourier terms.

    Series with the same periods may share a row of ``trend_terms`` and ``fourier_terms``; ``calendar_ids`` then
    maps each series to its row.

    Each iteration is a ridge regression. Reweighting the changepoint penalties yields a Laplace prior, and
    multiplicative seasonality is linearised around the previous solution (a Gauss-Newton step). A series leaves the
    active set once it converges; its step size shrinks whenever the update reverses, to prevent endless oscillation.
    """
    n_trend = trend_terms.shape[1]
    solution = np.zeros((len(target), n_trend + fourier_terms.shape[1]))
    solution[:, 0] = target.mean(axis=1)
    precision = np.full(solution.shape, _SEASONALITY_PRIOR_SCALE**-2)
    precision[:, :2], precision[:, 2:n_trend] = _TREND_PRIOR_SCALE**-2, bend_prior**-2
    terms = np.concatenate([trend_terms, fourier_terms], axis=1)
    calendar_ids = np.arange(len(target)) if calendar_ids is None else calendar_ids
    solver = (_MultiplicativeRegression if multiplies else _AdditiveRegression)(
        target, terms, n_trend, calendar_ids
    )
    modes = np.empty_like(solution)
    updates = np.zeros_like(solution)
    step_sizes = np.ones((len(target), 1))
    active = np.arange(len(target))
    while len(active):
        step = solver.step(active, solution, precision)
        step_sizes[np.vecdot(step, updates) < 0] *= 0.8
        updates = step_sizes * step
        solution += updates
        precision[:, 2:n_trend] = 1 / (
            bend_prior * np.abs(solution[:, 2:n_trend]).clip(1e-6)
        )
        exceeds_tolerance = np.abs(updates) > _TOLERANCE
        exceeds_tolerance[:, 2:n_trend] = False
        if not (unconverged := exceeds_tolerance.any(axis=1)).all():
            modes[active] = solution
            state = active, solution, precision, updates, step_sizes
            active, solution, precision, updates, step_sizes = (
                array[unconverged] for array in state
            )
    return modes[:, :n_trend], modes[:, n_trend:]


class _AdditiveRegression:
    """Ridge steps for additive seasonality. The Gram matrix is constant, so no step iterates over the periods.

    The ratio between the priors of the linear and Fourier terms is fixed. One eigenbasis per calendar therefore
    decouples these terms at every step, leaving only the changepoint coefficients to solve for.
    """

    def __init__(
        self,
        target: np.ndarray,
        terms: np.ndarray,
        n_trend: int,
        calendar_ids: np.ndarray,
    ):
        self._calendars = calendar_ids
        self._bends = slice(2, n_trend)
        self._others = np.delete(np.arange(terms.shape[1]), self._bends)
        self._means = target.mean(axis=1)
        self._n_periods = target.shape[1]
        centred = target - self._means[:, None]
        self._squares = np.vecdot(centred, centred)
        self._moments = np.matvec(terms[calendar_ids], centred)
        self._products = terms @ terms.mT
        priors = np.where(
            self._others < 2, _TREND_PRIOR_SCALE, _SEASONALITY_PRIOR_SCALE
        )[:, None]
        eigvals, eigvecs = np.linalg.eigh(
            priors * self._products[:, self._others][:, :, self._others] * priors.T
        )
        self._strengths = eigvals.clip(0)
        self._basis = priors * eigvecs
        self._overlaps = (
            self._products[:, self._bends][:, :, self._others] @ self._basis
        )

    def step(
        self, series: np.ndarray, solution: np.ndarray, precision: np.ndarray
    ) -> np.ndarray:
        calendar_idx = (
            self._calendars[series] if len(self._products) > 1 else slice(None)
        )
        cp_idx = self._bends
        gram = self._products[calendar_idx]
        basis = self._basis[calendar_idx]
        coupling = self._overlaps[calendar_idx]
        centred = solution.copy()
        moments = self._moments[series]
        centred[:, 0] -= self._means[series]
        gradient = moments - np.matvec(gram, centred)
        variance = _residual_variance(
            self._squares[series] - np.vecdot(centred, moments + gradient),
            self._n_periods,
        )
        penalties = variance * precision
        gradient -= penalties * solution

        weights = 1 / (self._strengths[calendar_idx] + variance)
        base_step = weights * np.vecmat(gradient[:, self._others], basis)
        schur = gram[:, cp_idx, cp_idx] - (coupling * weights[:, None]) @ coupling.mT
        step = np.empty_like(solution)
        step[:, cp_idx] = _solve_ridge(
            schur,
            penalties[:, cp_idx],
            gradient[:, cp_idx] - np.matvec(coupling, base_step),
        )
        step[:, self._others] = np.matvec(
            basis, base_step - weights * np.vecmat(step[:, cp_idx], coupling)
        )
        return step


class _MultiplicativeRegression:
    """Ridge steps for multiplicative seasonality, with the model linearised around the previous solution.

    The Gram matrix entries are weighted sums of pairwise term products. When enough series share the most common
    calendar, they use one precomputed table of these products; all other series use their own design matrix.
    """

    def __init__(
        self,
        target: np.ndarray,
        terms: np.ndarray,
        n_trend: int,
        calendar_ids: np.ndarray,
    ):
        self._target = target
        self._terms = terms
        self._calendars = calendar_ids
        self._trend = slice(n_trend)
        self._season = slice(n_trend, None)
        self._usual = np.bincount(calendar_ids).argmax()
        self._designs = np.empty(
            (
                min(len(target), 1 + _MAX_VALUES_PER_PASS // terms[0].size),
                *terms.shape[1:],
            )
        )
        self._products = np.empty((len(target), terms.shape[1], terms.shape[1]))

    def step(
        self, series: np.ndarray, solution: np.ndarray, precision: np.ndarray
    ) -> np.ndarray:
        uses_table = self._calendars[series] == self._usual
        uses_table &= np.count_nonzero(uses_table) >= _MIN_SERIES_PER_CALENDAR
        remaining = np.flatnonzero(~uses_table)
        batch_size = len(self._designs)
        batches = [
            (remaining[i : i + batch_size], self._from_designs)
            for i in range(0, len(remaining), batch_size)
        ]
        if len(remaining) < len(series):
            batches.append((uses_table, self._from_table))
        step = np.empty_like(solution)
        for batch, linearise in batches:
            batch_solution = solution[batch]
            residuals, gram, gradient = linearise(series[batch], batch_solution)
            penalties = (
                _residual_variance(np.vecdot(residuals, residuals), residuals.shape[1])
                * precision[batch]
            )
            step[batch] = _solve_ridge(
                gram, penalties, gradient - penalties * batch_solution
            )
        return step

    def _from_designs(
        self, series: np.ndarray, solution: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the residuals, Gram matrix and gradient from each series' design matrix."""
        design = self._terms.take(
            self._calendars[series],
            axis=0,
            out=self._designs[: len(series)],
            mode="clip",
        )
        x_trend = design[:, self._trend]
        x_season = design[:, self._season]
        trend = np.vecmat(solution[:, self._trend], x_trend)
        season = np.vecmat(solution[:, self._season], x_season)
        residuals = self._target[series] - trend - trend * season
        x_trend *= 1 + season[:, None]
        x_season *= trend[:, None]
        return (
            residuals,
            np.matmul(design, design.mT, out=self._products[: len(series)]),
            np.matvec(design, residuals),
        )

    def _from_table(
        self, series: np.ndarray, solution: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the residuals, Gram matrix and gradient from the product table of the most common calendar."""
        trend_idx, season_idx = self._trend, self._season
        x_trend = self._terms[self._usual, trend_idx]
        x_season = self._terms[self._usual, season_idx]
        trend = solution[:, trend_idx] @ x_trend
        season = solution[:, season_idx] @ x_season
        residuals = self._target[series] - trend - trend * season
        factor = 1 + season
        gram = self._products[: len(series)]
        grad = np.empty_like(solution)
        blocks = (
            gram[:, trend_idx, trend_idx],
            gram[:, trend_idx, season_idx],
            gram[:, season_idx, season_idx],
        )
        for block, weights, table in zip(
            blocks, (factor**2, factor * trend, trend**2), self._table, strict=True
        ):
            block[:] = (weights @ table).reshape(block.shape)
        gram[:, season_idx, trend_idx] = gram[:, trend_idx, season_idx].mT
        grad[:, trend_idx], grad[:, season_idx] = (residuals * factor) @ x_trend.T, (
            residuals * trend
        ) @ x_season.T
        return residuals, gram, grad

    @cached_property
    def _table(self) -> list[np.ndarray]:
        """Pairwise trend-trend, trend-Fourier and Fourier-Fourier term products, each with shape (period, pair)."""
        x_trend, x_season = (
            self._terms[self._usual, idx].T.copy()
            for idx in (self._trend, self._season)
        )
        pairs = (x_trend, x_trend), (x_trend, x_season), (x_season, x_season)
        return [
            (left[:, :, None] * right[:, None]).reshape(len(left), -1)
            for left, right in pairs
        ]


def _residual_variance(sum_squares: np.ndarray, n_periods: int) -> np.ndarray:
    """Return each series' residual variance as a column vector, floored to stay above 0."""
    return np.maximum(sum_squares[:, None] / n_periods, 1e-8)


def _solve_ridge(
    gram: np.ndarray, penalties: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Solve each series' normal equations, after adding the penalties to the diagonal of ``gram`` in place."""
    np.einsum("sii->si", gram)[:] += penalties
    return np.linalg.solve(gram, gradient[..., None])[..., 0]
