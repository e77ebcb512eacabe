"""Holt-Winters exponential smoothing. The trend and seasonal components are each 'add', 'mul' or 'none'."""

from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.forecasting.kernels import apply_blockwise, to_float32_array
from millcast.forecasting.models.base import SeriesModel
from millcast.forecasting.series import training_length

COMPONENT_TYPES = ("add", "mul", "none")

# Coarse search grid of smoothing weights (level, trend, season), and multipliers for refining the best candidate.
_COARSE_WEIGHT_GRID = tuple(
    product((0.01, 0.04, 0.1, 0.25, 0.65), (0.0, 0.03, 0.2), (0.0, 0.08, 0.35))
)
_REFINEMENT_FACTORS = tuple(product((1.0, 0.65, 1.5), repeat=3))


class ExponentialSmoothing(SeriesModel):
    """Holt-Winters model whose weights minimise the squared one-step-ahead errors. Forecasts are not clipped."""

    name = "exp_smoothing"
    capped = False
    defaults = {"trend": "add", "seasonal": "add"}
    grid = {"trend": COMPONENT_TYPES, "seasonal": COMPONENT_TYPES}

    def trainable(self, demand: DataFrame) -> DataFrame:
        n_train = training_length(F.size("history"), self.holdout_share)
        return (
            super()
            .trainable(demand)
            .filter(n_train >= 2 * self.frequency.periods_per_year)
        )

    def tunable(self, demand: DataFrame) -> DataFrame:
        return super().trainable(demand)

    def can_fit(self, history: Column, settings: Column) -> Column:
        is_multiplicative = (settings.trend == "mul") | (settings.seasonal == "mul")
        has_two_seasons = F.size(history) >= 2 * self.frequency.periods_per_year
        return (~is_multiplicative | (F.array_min(history.tons) > 0)) & (
            (settings.seasonal == "none") | has_two_seasons
        )

    def fit(self, history: Column, settings: Column) -> Column:
        state = apply_blockwise(
            _fit,
            "level double, slope double, season array<double>, weights array<double>",
            tons=to_float32_array(history.tons),
            trend=settings.trend,
            seasonal=settings.seasonal,
            length=F.lit(self.frequency.periods_per_year),
        )
        return F.struct(settings.alias("form"), state.alias("state"))

    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        form, state = model.form, model.state

        def forecast_step(_: Column, index: Column) -> Column:
            multiplicative_trend = state.level * F.pow(state.slope, index + 1)
            trend = F.when(form.trend == "mul", multiplicative_trend).otherwise(
                state.level + state.slope * (index + 1)
            )
            season = state.season[index % F.size(state.season)]
            return F.when(form.seasonal == "mul", trend * season).otherwise(
                trend + season
            )

        return F.transform(periods, forecast_step)


def _fit(
    tons: np.ndarray, trend: str, seasonal: str, length: int
) -> dict[str, np.ndarray]:
    """Fit the smoothing weights with a coarse grid search, then refine around each series' best candidate."""
    if seasonal == "none" or tons.shape[1] < 2 * length:
        season = np.zeros((len(tons), 1))
    elif seasonal == "mul":
        season = np.exp(_estimate_seasonal_profile(np.log(tons), length))
    else:
        season = _estimate_seasonal_profile(tons, length)
    coarse_grid = np.broadcast_to(
        _COARSE_WEIGHT_GRID, (len(tons), len(_COARSE_WEIGHT_GRID), 3)
    )
    best_weights = _smooth(tons, season, coarse_grid, trend, seasonal)["weights"]
    return _smooth(
        tons,
        season,
        best_weights[:, None] * np.array(_REFINEMENT_FACTORS),
        trend,
        seasonal,
    )


def _estimate_seasonal_profile(values: np.ndarray, length: int) -> np.ndarray:
    """Estimate the mean deviation from the linear trend at each seasonal position, suppressing noisy harmonics.

    Two or three seasons give very few observations per position, so a plain mean would overfit the noise.
    """
    time = np.arange(values.shape[1])
    position = time % length
    slope = (values[:, length:] - values[:, :-length]).mean(
        axis=1, keepdims=True
    ) / length
    detrended = values - slope * time
    counts = np.bincount(position)
    seasons = np.pad(detrended, ((0, 0), (0, -len(time) % length))).reshape(
        len(values), -1, length
    )
    means = seasons.sum(axis=1) / counts
    noise_variance = ((detrended - means[:, position]) ** 2).sum(
        axis=1, keepdims=True
    ) / (len(time) - length)
    spectrum = np.fft.rfft(means - means.mean(axis=1, keepdims=True))
    shrinkage = np.fmax(
        0, 1 - 3 * noise_variance * (1 / counts).sum() / np.abs(spectrum) ** 2
    )
    return np.fft.irfft(spectrum * shrinkage, length)


def _smooth(
    tons: np.ndarray,
    initial_season: np.ndarray,
    weights: np.ndarray,
    trend: str,
    seasonal: str,
) -> dict[str, np.ndarray]:
    """Smooth each series with every candidate (alpha, beta, gamma) and return the final state of the best fit."""
    n_periods = tons.shape[1]
    length = initial_season.shape[1]
    reseasonalize, deseasonalize = (
        (np.multiply, np.divide) if seasonal == "mul" else (np.add, np.subtract)
    )
    apply_trend, compute_slope = (
        (np.multiply, np.divide) if trend == "mul" else (np.add, np.subtract)
    )
    to_linear, from_linear = (
        (np.log, np.exp) if trend == "mul" else (np.asarray, np.asarray)
    )

    time = np.arange(n_periods)
    deseasonalized = to_linear(deseasonalize(tons, initial_season[:, time % length]))
    centred_time = (time - time.mean()) * (trend != "none")
    ols_slope = (deseasonalized * centred_time).sum(axis=1, keepdims=True) / max(
        (centred_time**2).sum(), 1
    )
    level = from_linear(
        (deseasonalized - ols_slope * (time + 1))[:, :10].mean(axis=1, keepdims=True)
    )
    slope = from_linear(ols_slope)

    alpha, beta, gamma = np.moveaxis(weights, 2, 0).copy()
    season = np.repeat(initial_season.T[:, :, None], alpha.shape[1], axis=2)
    squared_error = np.zeros_like(alpha)
    for step in time:
        actual = tons[:, step, None]
        seasonal_index = season[step % length]
        expected_level = apply_trend(level, slope)
        squared_error += (actual - reseasonalize(expected_level, seasonal_index)) ** 2
        prev_level = level
        level = expected_level + alpha * (
            deseasonalize(actual, seasonal_index) - expected_level
        )
        if trend != "none":
            slope = slope + beta * (compute_slope(level, prev_level) - slope)
        if seasonal != "none":
            seasonal_index += (
                gamma
                * (1 - alpha)
                * (deseasonalize(actual, expected_level) - seasonal_index)
            )

    best_idx = np.arange(len(tons)), np.nan_to_num(squared_error, nan=np.inf).argmin(
        axis=1
    )
    return {
        "level": level[best_idx],
        "slope": np.broadcast_to(slope, alpha.shape)[best_idx],
        "season": np.roll(season[:, *best_idx].T, -n_periods, axis=1),
        "weights": weights[best_idx],
    }
