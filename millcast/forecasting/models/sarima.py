"""Seasonal ARIMA that supports histories shorter than two seasons.

Coefficients maximise the debiased Whittle likelihood (Sykulski et al., Biometrika 2019), which costs
a few FFTs per step and needs no presample values. Forecasts are the exact best linear prediction from
the finite history, computed with the Durbin-Levinson recursion.
"""

import re

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.forecasting.kernels import apply_blockwise, to_float32_array
from millcast.forecasting.models.base import SeriesModel

# A series has converged when no parameter changes by more than this.
_TOLERANCE = 1e-3
# Minimum number of differenced values needed to estimate the coefficients.
_MIN_DIFFERENCED_PERIODS = 4

# Mean and standard deviation of the normal prior on each unconstrained parameter. The prior determines terms
# that the data can't identify, such as a seasonal term when no two differenced values are a season apart.
_AR_PRIOR = (0.0, 0.3)
_FIRST_MA_PRIOR = (1.0, 0.6)
_LATER_MA_PRIOR = (0.0, 0.3)


class SeasonalArima(SeriesModel):
    """SARIMA with orders given as 'p,d,q'. With too little history, it uses the priors and ``estimated`` is false."""

    name = "sarima"
    defaults = {"arima_order": "1,1,1", "seasonal_order": "1,1,1"}
    grid = {
        "arima_order": ("1,1,1", "0,1,1", "1,1,0", "2,1,1", "1,1,2", "0,1,2", "2,1,0"),
        "seasonal_order": ("1,1,1", "0,1,1", "1,1,0", "2,1,1"),
    }

    def accepts(self, setting: str, value: str) -> bool:
        return re.fullmatch(r"\d+,\d+,\d+", str(value)) is not None

    def can_fit(self, history: Column, settings: Column) -> Column:
        d, seasonal_d = (
            F.split(settings[name], ",")[1].cast("int")
            for name in ("arima_order", "seasonal_order")
        )
        return (
            F.size(history) - d - seasonal_d * self.frequency.arima_season
            >= _MIN_DIFFERENCED_PERIODS
        )

    def fit(self, history: Column, settings: Column) -> Column:
        tons = to_float32_array(history.tons)
        orders = F.concat_ws(
            ",",
            settings.arima_order,
            settings.seasonal_order,
            F.lit(self.frequency.arima_season),
        )
        fitted = apply_blockwise(
            _fit, "partials array<double>", tons=tons, orders=orders
        )
        is_estimated = self.can_fit(history, settings).alias("estimated")
        return F.struct(
            orders.alias("orders"),
            fitted.partials.alias("partials"),
            tons.alias("tons"),
            is_estimated,
        )

    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        kernel_args = {
            "tons": model.tons,
            "partials": model.partials,
            "orders": model.orders,
        }
        return apply_blockwise(
            _forecast, "tons array<double>", **kernel_args, steps=F.size(periods)
        ).tons


class _SarimaSpec:
    """The differencing lags and four lag polynomials parsed from a 'p,d,q,P,D,Q,season' string.

    Each polynomial is parameterized by partial autocorrelations between -1 and 1, which guarantees stability.
    """

    def __init__(self, orders: str) -> None:
        p, d, q, seasonal_p, seasonal_d, seasonal_q, self.season = map(
            int, orders.split(",")
        )
        self.differences = [1] * d + [self.season] * seasonal_d
        # One tuple per polynomial: order, lag spacing, and exponent in the spectrum (-1 for AR, 1 for MA).
        self.factors = [
            (p, 1, -1),
            (q, 1, 1),
            (seasonal_p, self.season, -1),
            (seasonal_q, self.season, 1),
        ]

    def priors(self) -> np.ndarray:
        """Return the prior means and standard deviations, in parameter order."""
        terms = [
            (power, lag) for order, _, power in self.factors for lag in range(order)
        ]
        term_priors = [
            _AR_PRIOR if power < 0 else _LATER_MA_PRIOR if lag else _FIRST_MA_PRIOR
            for power, lag in terms
        ]
        return np.reshape(term_priors, (-1, 2)).T

    def differenced(self, tons: np.ndarray) -> list[np.ndarray]:
        """Return the original series followed by the result of each differencing step."""
        stages = [tons]
        for lag in self.differences:
            stages.append(stages[-1][:, lag:] - stages[-1][:, :-lag])
        return stages

    def autocovariances(
        self, partials: np.ndarray, n_lags: int, resolution: int
    ) -> np.ndarray:
        """Compute autocovariances at lags 0 to ``n_lags`` - 1 from the sampled spectrum, for unit-variance innovations."""
        fft_size = 1 << (resolution * max(n_lags, 2 * self.season)).bit_length()
        angles = np.linspace(0, np.pi, fft_size // 2 + 1)
        spectrum = np.ones((*partials.shape[:-1], len(angles)))
        partials_iter = iter(np.moveaxis(partials, -1, 0)[..., None])
        for order, spacing, power in self.factors:
            if not order:
                continue
            coefs = [1.0]
            for _ in range(order):
                partial, padded = next(partials_iter), [*coefs, 0.0]
                coefs = [
                    coef - partial * reversed_coef
                    for coef, reversed_coef in zip(padded, padded[::-1], strict=True)
                ]
            gain = sum(coef**2 for coef in coefs)
            for lag in range(1, order + 1):
                coef_autocorr = sum(
                    coefs[i] * coefs[i + lag] for i in range(order + 1 - lag)
                )
                gain = gain + 2 * coef_autocorr * np.cos(lag * spacing * angles)
            (np.multiply if power > 0 else np.divide)(spectrum, gain, out=spectrum)
        return np.fft.irfft(spectrum)[..., :n_lags]


def _fit(tons: np.ndarray, orders: str) -> dict[str, np.ndarray]:
    """Run Fisher scoring until each series converges. The step limit decays, and halves when the direction reverses."""
    spec = _SarimaSpec(orders)
    diffs = spec.differenced(tons)[-1]
    params = np.tile(spec.priors()[0], (len(tons), 1))
    updates = np.zeros_like(params)
    step_limits = np.full((len(tons), 1), 0.5)
    active = np.arange(len(tons) if diffs.shape[1] >= _MIN_DIFFERENCED_PERIODS else 0)
    periodograms = np.abs(np.fft.rfft(diffs)) ** 2 + 1e-30 if len(active) else None
    while len(active):
        step = _fisher_scoring_step(
            spec, params[active], periodograms[active], diffs.shape[1]
        )
        step_limits[active] *= np.where(
            np.vecdot(step, updates[active]) < 0, 0.5, 0.95
        )[:, None]
        new_params = np.clip(
            params[active] + np.clip(step, -step_limits[active], step_limits[active]),
            -3,
            3,
        )
        updates[active], params[active] = new_params - params[active], new_params
        active = active[(np.abs(updates[active]) > _TOLERANCE).any(axis=1)]
    return {"partials": np.tanh(params)}


def _fisher_scoring_step(
    spec: _SarimaSpec, params: np.ndarray, periodograms: np.ndarray, n_obs: int
) -> np.ndarray:
    """Compute one Fisher scoring step for each series of ``n_obs`` differenced values.

    The variance is profiled out, and gradients are approximated with finite differences.
    """
    prior_mean, prior_std = spec.priors()
    epsilon = 1e-4
    perturbed_params = params[:, None] + epsilon * np.eye(
        len(prior_mean) + 1, len(prior_mean), -1
    )
    covariances = spec.autocovariances(np.tanh(perturbed_params), n_obs, 2)
    expected = (
        2 * np.fft.rfft(covariances * (1 - np.arange(n_obs) / n_obs)).real
        - covariances[..., :1]
    )
    gradients = (expected[:, 1:] / expected[:, :1] - 1) / epsilon
    gradients -= gradients.mean(axis=2, keepdims=True)
    ratio = periodograms / expected[:, 0]
    score = (
        np.matvec(gradients, ratio / ratio.mean(axis=1, keepdims=True))
        - (params - prior_mean) / prior_std**2
    )
    return np.linalg.solve(
        gradients @ gradients.mT + np.diag(prior_std**-2), score[..., None]
    )[..., 0]


def _forecast(
    tons: np.ndarray, partials: np.ndarray, orders: str, steps: int
) -> dict[str, np.ndarray]:
    """Forecast the differenced series recursively, then invert the differencing."""
    spec = _SarimaSpec(orders)
    *stages, diffs = spec.differenced(tons)
    n_obs = diffs.shape[1]
    diffs = np.pad(diffs, ((0, 0), (0, steps)))
    covariances = spec.autocovariances(partials, n_obs + steps, 8)
    weights = np.zeros_like(diffs)
    variance = covariances[:, 0].copy()
    for t in range(1, n_obs + steps):
        prev_weights = weights[:, : t - 1]
        partial = (
            covariances[:, t]
            - (prev_weights * covariances[:, t - 1 : 0 : -1]).sum(axis=1)
        ) / variance
        prev_weights -= partial[:, None] * prev_weights[:, ::-1]
        weights[:, t - 1] = partial
        variance *= 1 - partial**2
        if t >= n_obs:
            diffs[:, t] = (weights[:, :t] * diffs[:, t - 1 :: -1]).sum(axis=1)

    forecast = diffs[:, n_obs:]
    for lag, stage in zip(spec.differences[::-1], stages[::-1], strict=True):
        integrated = np.hstack([np.pad(stage, ((0, 0), (lag, 0)))[:, -lag:], forecast])
        for t in range(steps):
            integrated[:, lag + t] += integrated[:, t]
        forecast = integrated[:, lag:]
    return {"tons": forecast}
