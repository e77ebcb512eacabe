"""Vector autoregression of demand together with its drivers (Luetkepohl, 2005)."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millcast.forecasting.kernels import apply_blockwise, to_float32_array
from millcast.forecasting.models.base import SeriesModel
from millcast.forecasting.series import (
    is_driver_usable,
    filter_known_periods,
    collect_series_history,
    training_length,
)
from millcast.functions.arrays import bind_once, tail
from millcast.functions.predicates import all_of

# Keeps the normal equations solvable when columns are constant or collinear.
_RIDGE_PENALTY = 1e-7


class VectorAutoregression(SeriesModel):
    """VAR model fitted per series on the drivers with enough non-null values, over periods where all are present.

    Lag order selection considers every order up to ``max_lags`` that the history is long enough to estimate;
    ``highest_order`` records the largest one considered.
    """

    name = "var"
    max_candidates = 8
    reads_history = True

    @property
    def defaults(self) -> dict:
        return {"max_lags": self.frequency.var_max_lags, "criterion": "aic"}

    @property
    def grid(self) -> dict:
        return {
            "max_lags": self.frequency.var_lag_choices,
            "criterion": ("aic", "bic", "hqic"),
        }

    def series(self, demand: DataFrame) -> DataFrame:
        return collect_series_history(demand, self.drivers, self.grain)

    def trainable(self, demand: DataFrame) -> DataFrame:
        """Return the trainable series, with incomplete periods dropped and unusable drivers set to null."""
        series_window = Window.partitionBy(*self.grain)
        usable = {
            name: is_driver_usable(F.count(name).over(series_window), self.frequency)
            for name in self.drivers
        }
        has_min_periods = F.count("*").over(series_window) >= self.frequency.min_periods
        has_driver = ~all_of(~flag for flag in usable.values())
        is_complete = all_of(
            F.col(name).isNotNull() | ~flag for name, flag in usable.items()
        )
        periods = filter_known_periods(demand).select(
            *self.grain,
            "period",
            "tons",
            *(F.when(flag, F.col(name)).alias(name) for name, flag in usable.items()),
            (has_min_periods & has_driver & is_complete).alias("counts"),
        )
        histories = collect_series_history(
            periods.filter("counts"), self.drivers, self.grain
        )
        n_train = training_length(F.size("history"), self.holdout_share)
        return histories.filter(n_train >= self.settings["max_lags"] + 2)

    def tunable(self, demand: DataFrame) -> DataFrame:
        return self.trainable(demand).filter(
            F.size("history") > self.frequency.min_periods
        )

    def can_fit(self, history: Column, settings: Column) -> Column:
        """Check whether the history is long enough to estimate all lag orders up to ``max_lags``."""
        columns = (to_float32_array(history[name]) for name in ("tons", *self.drivers))
        n_varying = sum(
            F.when(F.array_min(values) < F.array_max(values), 1).otherwise(0)
            for values in columns
        )
        return F.size(history) >= _min_required_periods(settings.max_lags, n_varying)

    def fit(self, history: Column, settings: Column) -> Column:
        available_drivers = [
            F.when(history[0][name].isNotNull(), name) for name in self.drivers
        ]
        columns = F.array_compact(F.array(F.lit("tons"), *available_drivers))
        equations = apply_blockwise(
            _fit,
            "lag_order long, highest_order long, means array<double>, coefficients array<double>",
            values=self._values(history, columns),
            width=F.size(columns),
            max_lags=settings.max_lags,
            criterion=settings.criterion,
        )
        return F.struct(columns.alias("columns"), equations.alias("equations"))

    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        """Forecast from the end of the given history, which may be newer than the model."""
        columns = model["columns"]
        equations = model.equations
        recent = tail(self._complete(history, columns), equations.lag_order.cast("int"))
        return apply_blockwise(
            _forecast,
            "tons array<double>",
            recent=bind_once(recent, lambda rows: self._values(rows, columns)),
            means=equations.means,
            coefficients=equations.coefficients,
            steps=F.size(periods),
        ).tons

    def _complete(self, history: Column, columns: Column) -> Column:
        """Return the periods with no nulls in ``columns``, or an empty array if the history lacks a column."""
        has_all_columns = (
            F.size(F.array_except(columns, F.lit(["tons", *self.drivers]))) == 0
        )

        def is_complete(row: Column) -> Column:
            return all_of(
                row[name].isNotNull() | ~F.array_contains(columns, name)
                for name in self.drivers
            )

        return F.when(has_all_columns, F.filter(history, is_complete)).otherwise(
            F.array()
        )

    def _values(self, history: Column, columns: Column) -> Column:
        """Flatten the values of ``columns`` into one array in column-major order."""
        names = ("tons", *self.drivers)

        def values_at(position: int) -> Column:
            return F.coalesce(
                *(
                    F.when(F.get(columns, position) == name, history[name])
                    for name in names
                ),
                F.array(),
            )

        return to_float32_array(F.concat(*map(values_at, range(len(names)))))


def _cross_products(values: np.ndarray, order: int) -> np.ndarray:
    """Compute the regularised Gram matrix of the intercept, lags 1 to ``order`` and the current values.

    ``values`` has shape (series, column, period).
    """
    n_periods = values.shape[2]
    lagged = [
        values[:, :, order - lag : n_periods - lag] for lag in (*range(1, order + 1), 0)
    ]
    design = np.concatenate([np.ones_like(lagged[0][:, :1]), *lagged], axis=1)
    return design @ design.mT + _RIDGE_PENALTY * np.eye(design.shape[1])


def _min_required_periods(
    order: Column | np.ndarray, n_varying: Column | np.ndarray
) -> Column | np.ndarray:
    """Return the minimum number of periods for the residual covariance to have full rank.

    The first ``order`` periods only serve as lags. Each equation has an intercept and ``order`` coefficients per
    non-constant column, and needs one residual degree of freedom for each such column.
    """
    return (order + 1) * (n_varying + 1)


def _select_lag_orders(
    values: np.ndarray, max_order: int, criterion: str
) -> np.ndarray:
    """Select each series' lag order, up to ``max_order``, by information criterion.

    All orders are compared on the same periods, so one Cholesky factor yields every residual covariance.
    """
    _, width, n_periods = values.shape
    n_obs = n_periods - max_order
    penalty = {"aic": 2, "bic": np.log(n_obs), "hqic": 2 * np.log(np.log(n_obs))}[
        criterion
    ]
    n_varying = values.any(axis=2).sum(axis=1)
    cholesky_factor = np.linalg.cholesky(_cross_products(values, max_order))[:, -width:]
    scores = []
    for order in range(1, max_order + 1):
        residual_factor = cholesky_factor[:, :, 1 + order * width :]
        log_det = np.linalg.slogdet(residual_factor @ residual_factor.mT).logabsdet
        scores.append(log_det + penalty * order * n_varying**2 / n_obs)
    return np.argmin(scores, axis=0) + 1


def _fit(values: np.ndarray, width: int, max_lags: int, criterion: str) -> dict:
    """Fit by least squares on standardised columns. Coefficients apply to deviations from ``means``."""
    values = values.reshape(len(values), width, -1)
    means = values.mean(axis=2)
    stds = values.std(axis=2)
    stds[stds == 0] = 1
    scaled = (values - means[..., None]) / stds[..., None]
    min_periods = _min_required_periods(
        np.arange(1, max_lags + 1), scaled.any(axis=2).sum(axis=1, keepdims=True)
    )
    max_orders = np.maximum((min_periods <= values.shape[2]).sum(axis=1), 1)
    orders = np.empty_like(max_orders)
    for max_order in np.unique(max_orders):
        orders[max_orders == max_order] = _select_lag_orders(
            scaled[max_orders == max_order], max_order, criterion
        )
    coefficients = [None] * len(values)
    for order in np.unique(orders):
        (indices,) = np.nonzero(orders == order)
        gram = _cross_products(scaled[indices], order)
        solution = np.linalg.solve(gram[:, :-width, :-width], gram[:, :-width, -width:])
        solution[:, 1:] /= np.tile(stds[indices], order)[..., None]
        for series_idx, matrix in zip(
            indices, solution * stds[indices, None], strict=True
        ):
            coefficients[series_idx] = matrix.ravel()
    return {
        "lag_order": orders,
        "highest_order": max_orders,
        "means": means,
        "coefficients": coefficients,
    }


def _forecast(
    recent: np.ndarray, means: np.ndarray, coefficients: np.ndarray, steps: int
) -> dict:
    """Forecast recursively for ``steps`` periods. Lags missing from the history are imputed with the mean."""
    n_series, width = means.shape
    coefficients = coefficients.reshape(n_series, -1, width)
    deviations = (
        recent.reshape(n_series, width, recent.shape[1] // width) - means[..., None]
    )
    lags = np.zeros((n_series, coefficients.shape[1] - 1))
    lags[:, : recent.shape[1]] = deviations.mT[:, ::-1].reshape(recent.shape)
    tons = np.empty((n_series, steps))
    for step in range(steps):
        current = coefficients[:, 0] + np.vecmat(lags, coefficients[:, 1:])
        lags = np.hstack([current, lags[:, :-width]])
        tons[:, step] = means[:, 0] + current[:, 0]
    return {"tons": tons}
