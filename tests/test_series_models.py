"""Tests for the per-series models: parameter recovery, data leakage and forecast accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from millcast.columns import DRIVER_COLUMNS, SERIES_KEY
from millcast.forecasting import training, tuning
from millcast.forecasting.models import SERIES_MODELS
from millcast.forecasting.models.exp_smoothing import ExponentialSmoothing
from millcast.forecasting.models.sarima import SeasonalArima
from millcast.forecasting.models.trailing_mean import TrailingMean
from millcast.forecasting.models.trend_season import TrendSeason
from millcast.forecasting.models.var import VectorAutoregression
from millcast.forecasting.scoring import forecast_series
from millcast.functions.periods import WEEKLY
from millcast.jobs import modelling
from millcast.queries import forecasting
from millcast.queries.features_sql import WEEKLY_DEMAND
from millcast.session import materialize
from millcast.settings import DEFAULTS, TuningConfig
from millcast.workspace import Workspace
from tests.comparison import run_sql
from tests.rows import make_df, collect_tuples, week, make_weekly_demand

QUERIES = {
    "sarima": (forecasting.train_sarima, forecasting.forecast_sarima),
    "trend_season": (forecasting.train_trend_season, forecasting.forecast_trend_season),
    "var": (forecasting.train_var, forecasting.forecast_var),
    "exp_smoothing": (
        forecasting.train_exp_smoothing,
        forecasting.forecast_exp_smoothing,
    ),
}
WEEKS = np.arange(208)
NOISY_SEASONALITY = np.tile(np.random.default_rng(0).uniform(-1, 1, 52), 4)


def group_by_series(pdf: pd.DataFrame) -> dict[tuple, pd.DataFrame]:
    return dict(iter(pdf.sort_values("period").groupby(list(SERIES_KEY))))


def get_expected_training_rows(
    model_type: str, sources: str
) -> dict[tuple, pd.DataFrame]:
    """Return the rows the model should use for each eligible series, keyed by series."""
    rows_by_series = {}
    for key, pdf in group_by_series(
        run_sql(WEEKLY_DEMAND, sources).to_pandas()
    ).items():
        usable_drivers = [name for name in DRIVER_COLUMNS if pdf[name].count() > 52]
        if len(pdf) >= (130 if model_type == "exp_smoothing" else 104):
            rows_by_series[key] = (
                pdf.dropna(subset=usable_drivers) if model_type == "var" else pdf
            )
    return rows_by_series


def fit_and_forecast(family, demand, horizon: int, trained_on=None) -> np.ndarray:
    models_df = training.train(family, trained_on or demand, backtest=False)
    forecast_df = forecast_series(family, models_df, demand, horizon)
    return np.array(
        [tons for _, tons in collect_tuples(forecast_df, "period", "forecast_tons")]
    )


@pytest.mark.parametrize(
    ("family", "truth"),
    [
        (ExponentialSmoothing(), 50 + 0.2 * WEEKS + 10 * NOISY_SEASONALITY),
        (ExponentialSmoothing(), 180.0 - WEEKS),
        (
            ExponentialSmoothing(overrides={"trend": "mul", "seasonal": "mul"}),
            20 * 1.005**WEEKS * (1 + 0.3 * NOISY_SEASONALITY),
        ),
        (SeasonalArima(), 50 + 0.2 * WEEKS + 10 * NOISY_SEASONALITY),
        (SeasonalArima(), np.maximum(180.0 - WEEKS, 0)),
        (
            TrendSeason(),
            (80 + 0.3 * np.abs(WEEKS - 60))
            * (1 + 0.3 * np.sin(WEEKS * 14 * np.pi / 365.25)),
        ),
        (
            TrendSeason(overrides={"seasonality_mode": "additive"}),
            50 + 0.2 * WEEKS + 9 * np.cos(WEEKS * 28 * np.pi / 365.25),
        ),
    ],
)
def test_extrapolates_noise_free_series(spark, family, truth):
    forecast = fit_and_forecast(
        family, make_weekly_demand(spark, {"S": truth[:156]}), 52
    )
    np.testing.assert_allclose(forecast, truth[156:], rtol=2e-3, atol=1e-3)


@pytest.mark.parametrize("family", [ExponentialSmoothing(), SeasonalArima()])
def test_stale_model_preserves_seasonal_phase(spark, family):
    truth = 50 + 10 * NOISY_SEASONALITY
    training_df, scoring_df = (
        make_weekly_demand(spark, {"S": truth[:length]}) for length in (150, 157)
    )
    np.testing.assert_allclose(
        fit_and_forecast(family, scoring_df, 10, trained_on=training_df),
        truth[157:167],
        rtol=1e-4,
    )


def test_arima_recovers_ma_coefficient_and_matches_best_linear_predictor(spark):
    shocks = np.random.default_rng(1).normal(size=801)
    tons = np.float32(500 + np.cumsum(shocks[1:] - 0.4 * shocks[:-1])).astype(float)
    family = SeasonalArima(
        overrides={"arima_order": "0,1,1", "seasonal_order": "0,0,0"}
    )
    demand = make_weekly_demand(spark, {"S": tons})

    (theta,) = training.train(family, demand, backtest=False).first().model.partials
    assert theta == pytest.approx(0.4, abs=0.08)
    differences = np.diff(tons)
    covariance = (1 + theta**2) * np.eye(799) - theta * (
        np.eye(799, k=1) + np.eye(799, k=-1)
    )
    expected = tons[-1] - theta * np.linalg.solve(covariance, differences)[-1]
    np.testing.assert_allclose(fit_and_forecast(family, demand, 3), expected, rtol=1e-9)


def test_var_recovers_lag_order_and_matches_least_squares(spark):
    values = np.random.default_rng(2).normal(size=(400, 2))
    for t in range(2, len(values)):
        values[t] += [
            0.4 * values[t - 1, 0] - 0.8 * values[t - 2, 1],
            0.5 * values[t - 1, 1],
        ]
    values = np.float32(values * [3, 40] + [100, 900]).astype(float)
    rows = [
        ("P", "S", week(t), tons, price, 1.0, None)
        for t, (tons, price) in enumerate(values)
    ]
    schema = "plant_id string, sku_id string, period date, tons double, price double, flat double, gone double"
    demand = make_df(spark, schema, rows)
    family = VectorAutoregression(drivers=["price", "flat", "gone"])

    model = training.train(family, demand, backtest=False).first().model
    assert (model["columns"], model.equations.lag_order) == (
        ["tons", "price", "flat"],
        2,
    )
    design = np.column_stack([np.ones(398), values[1:-1], values[:-2]])
    coefficients = np.linalg.lstsq(design, values[2:])[0]
    trajectory = list(values)
    for _ in range(5):
        trajectory.append(
            np.concatenate([[1], trajectory[-1], trajectory[-2]]) @ coefficients
        )
    np.testing.assert_allclose(
        fit_and_forecast(family, demand, 5), np.array(trajectory)[-5:, 0], rtol=1e-7
    )


def make_multivariate_demand(spark, n_periods: int):
    """Return series autocorrelated at lag 12, as an array and as a demand DataFrame with drivers a to d."""
    values = np.random.default_rng(3).normal(size=(n_periods, 5))
    for t in range(12, n_periods):
        values[t] += 0.9 * values[t - 12]
    values = np.float32(values + 50).astype(float)
    schema = "plant_id string, sku_id string, period date, tons double, a double, b double, c double, d double"
    return values, make_df(
        spark, schema, [("P", "S", week(t), *row) for t, row in enumerate(values)]
    )


@pytest.mark.parametrize(("max_lags", "highest"), [(13, 13), (26, 17)])
def test_var_selects_estimable_lag_order_with_lowest_aic(spark, max_lags, highest):
    values, demand = make_multivariate_demand(spark, 110)

    def compute_residual_covariance(order: int, start: int) -> np.ndarray:
        design = np.column_stack(
            [
                np.ones(110 - start),
                *(values[start - lag : -lag] for lag in range(1, order + 1)),
            ]
        )
        return np.cov(
            (values[start:] - design @ np.linalg.lstsq(design, values[start:])[0]).T
        )

    estimable_orders = [
        n
        for n in range(1, max_lags + 1)
        if np.linalg.matrix_rank(compute_residual_covariance(n, n), tol=1e-9) == 5
    ]
    aic = {
        n: np.log(np.linalg.det(compute_residual_covariance(n, highest)))
        + 2 * 25 * n / (110 - highest)
        for n in estimable_orders
    }
    family = VectorAutoregression(
        replace(WEEKLY, var_max_lags=max_lags), drivers=list("abcd")
    )
    equations = training.train(family, demand, backtest=False).first().model.equations
    assert equations.highest_order == estimable_orders[-1] == highest
    assert equations.lag_order == min(aic, key=aic.get) >= 12


def test_candidate_with_too_many_lags_for_a_fold_has_null_score(spark):
    family = VectorAutoregression(drivers=list("abcd"))
    scores = tuning.score_candidates(
        family, make_multivariate_demand(spark, 130)[1], TuningConfig()
    ).collect()
    assert {row.max_lags for row in scores} >= {13, 26}
    assert all((row.score is None) == (row.max_lags == 26) for row in scores)


def test_trend_is_capped_in_forecast_but_not_in_holdout(spark):
    weeks = [*range(104), *range(700, 726)]
    schema = "plant_id string, sku_id string, period date, tons double"
    demand = make_df(spark, schema, [("P", "S", week(t), t + 1.0) for t in weeks])
    family = TrendSeason()
    holdout_df = training.explode_holdout_predictions(
        family, training.train(family, demand)
    )
    assert [
        tons for (tons,) in collect_tuples(holdout_df, "predicted")
    ] == pytest.approx(range(701, 727), rel=0.01)
    assert (
        fit_and_forecast(
            family, make_weekly_demand(spark, {"S": range(1, 105)}), 600
        ).max()
        == 5 * 104
    )


def test_arima_is_flagged_not_estimated_when_differenced_series_is_too_short(spark):
    demand = make_weekly_demand(spark, {"long": range(57), "short": range(56)})
    models_df = training.train(
        SeasonalArima(replace(WEEKLY, min_periods=50)), demand, backtest=False
    )
    assert collect_tuples(models_df, "sku_id", "model.estimated") == [
        ("long", True),
        ("short", False),
    ]


class OverflowingModel(TrailingMean):
    def predict(self, model, history, periods):
        return F.transform(
            periods, lambda _, step: F.when(step < 2, 1.0).otherwise(float("inf"))
        )


def test_logs_count_skipped_series_and_fallbacks_for_non_finite_forecasts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(SERIES_MODELS, "trailing_mean", OverflowingModel)
    ws = Workspace(
        spark,
        tmp_path,
        settings=replace(DEFAULTS, models=("trailing_mean",), horizon=5),
    )
    demand = make_weekly_demand(
        spark, {"long": [7] * 110, "short": [1], "shorter": [2]}
    )
    modelling.train_model(ws, "trailing_mean", demand)
    assert collect_tuples(modelling.score_models(ws, demand), "forecast_tons") == [
        (1,),
        (1,),
        (7,),
        (7,),
        (7,),
    ]
    assert collect_tuples(
        ws.lake.silver("training_log").read(), "n_predictions", "n_fallbacks"
    ) == [(22, 20)]
    assert collect_tuples(
        ws.lake.silver("scoring_log").read(), "n_scored", "n_skipped", "n_fallbacks"
    ) == [(1, 2, 3)]


@pytest.mark.parametrize("model_type", QUERIES)
def test_mean_forecast_is_within_30_percent_of_prior_year_for_most_series(
    spark, larger_sources, model_type
):
    forecasts_by_series = group_by_series(
        QUERIES[model_type][1](spark, larger_sources).toArrow().to_pandas()
    )
    demand_by_series = group_by_series(
        run_sql(WEEKLY_DEMAND, larger_sources).to_pandas()
    )
    means = [
        (pdf.forecast_tons.mean(), demand_by_series[key].tons.tail(52).mean())
        for key, pdf in forecasts_by_series.items()
    ]
    assert (
        np.mean(
            [
                abs(forecast_mean - prior_mean) <= 0.3 * prior_mean
                for forecast_mean, prior_mean in means
            ]
        )
        >= 0.85
    )


@pytest.mark.parametrize("model_type", QUERIES)
def test_backtest_covers_every_holdout_and_mostly_beats_mean_baseline(
    spark, larger_sources, model_type
):
    backtests = group_by_series(
        QUERIES[model_type][0](spark, larger_sources).toArrow().to_pandas()
    )
    expected = get_expected_training_rows(model_type, larger_sources)
    assert backtests.keys() == expected.keys()
    within_threshold = []
    for key, pdf in expected.items():
        train = pdf[: len(pdf) * 4 // 5]
        holdout = pdf[len(pdf) * 4 // 5 :]
        assert list(backtests[key].period) == list(holdout.period) and list(
            backtests[key].actual
        ) == list(holdout.tons)
        assert np.isfinite(backtests[key].predicted).all()
        mae_threshold = (1.5 if model_type == "var" else 1) * (
            holdout.tons - train.tons.mean()
        ).abs().mean()
        within_threshold.append(
            (backtests[key].predicted - backtests[key].actual).abs().mean()
            <= mae_threshold + 1e-6
        )
    assert np.mean(within_threshold) >= 0.75


@pytest.mark.parametrize("model_type", QUERIES)
def test_edge_case_series_get_full_year_forecast_within_bounds(
    spark, odd_sources, model_type
):
    forecasts_by_series = group_by_series(
        QUERIES[model_type][1](spark, odd_sources).toArrow().to_pandas()
    )
    demand_by_series = group_by_series(run_sql(WEEKLY_DEMAND, odd_sources).to_pandas())
    assert (
        forecasts_by_series.keys()
        == get_expected_training_rows(model_type, odd_sources).keys()
    )
    for key, forecast in forecasts_by_series.items():
        history = demand_by_series[key]
        assert [
            (period - history.period.max()).days for period in forecast.period
        ] == list(range(7, 365, 7))
        assert np.isfinite(forecast.forecast_tons).all()
        if model_type != "exp_smoothing":
            assert forecast.forecast_tons.between(
                0, 5 * max(abs(history.tons.max()), abs(history.tons.mean()))
            ).all()
    np.testing.assert_allclose(
        forecasts_by_series["P2", "constant"].forecast_tons, 5, rtol=1e-4
    )
    np.testing.assert_allclose(
        forecasts_by_series["P2", "zero"].forecast_tons, 0, atol=1e-9
    )


@pytest.mark.parametrize("model_type", QUERIES)
def test_no_data_leakage_from_holdout_or_other_series(spark, odd_sources, model_type):
    family = SERIES_MODELS[model_type](drivers=["price_per_ton"])
    is_target_series = F.expr("plant_id = 'P1' AND sku_id = 'A'")
    demand = materialize(Workspace(spark, odd_sources).demand())
    other_series_df = demand.where(is_target_series).withColumns(
        {"sku_id": F.lit("twin"), "tons": F.col("tons") % 7}
    )
    perturbed_tons = F.when(F.col("period") >= week(120), 1e6).otherwise(F.col("tons"))

    def predict_holdout(df):
        predictions_df = training.explode_holdout_predictions(
            family, training.train(family, df)
        )
        return [
            tons
            for _, tons in collect_tuples(
                predictions_df.where(is_target_series), "period", "predicted"
            )
        ]

    isolated_predictions = predict_holdout(
        demand.where(is_target_series).withColumn("tons", perturbed_tons)
    )
    assert len(isolated_predictions) == 30
    assert isolated_predictions == pytest.approx(
        predict_holdout(demand.union(other_series_df)), rel=1e-9
    )


def test_series_containing_zero_keeps_seasonality_in_multiplicative_mode(spark):
    truth = 10 * (NOISY_SEASONALITY - NOISY_SEASONALITY.min())
    family = ExponentialSmoothing(overrides={"seasonal": "mul"})
    np.testing.assert_allclose(
        fit_and_forecast(family, make_weekly_demand(spark, {"S": truth[:156]}), 52),
        truth[156:],
        atol=1e-3,
    )


def test_model_supports_custom_grain(spark):
    family = ExponentialSmoothing(grain=["market_id"])
    demand = make_weekly_demand(spark, {"north": [3] * 140, "south": [8] * 140}).drop(
        "plant_id"
    )
    demand = demand.withColumnRenamed("sku_id", "market_id")
    forecast_df = forecast_series(family, training.train(family, demand), demand, 1)
    assert collect_tuples(forecast_df, "market_id", "forecast_tons") == [
        ("north", pytest.approx(3)),
        ("south", pytest.approx(8)),
    ]


def test_rejects_unknown_model_setting():
    with pytest.raises(ValueError, match="no settings damping"):
        ExponentialSmoothing(overrides={"damping": 0.9})


@pytest.mark.parametrize(
    ("family", "overrides"),
    [
        (ExponentialSmoothing, {"seasonal": "multiplicative"}),
        (TrendSeason, {"harmonics": -1}),
        (VectorAutoregression, {"criterion": "AIC"}),
        (SeasonalArima, {"arima_order": [1, 1, 1]}),
    ],
)
def test_rejects_invalid_model_setting_value(family, overrides):
    with pytest.raises(ValueError, match="doesn't accept"):
        family(overrides=overrides)
