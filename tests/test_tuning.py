import numpy as np
import pytest

from millcast.columns import SERIES_KEY
from millcast.forecasting import training, tuning
from millcast.forecasting.models import SERIES_MODELS
from millcast.forecasting.models.exp_smoothing import ExponentialSmoothing
from millcast.forecasting.scoring import forecast_series
from millcast.queries import forecasting
from millcast.settings import TuningConfig
from millcast.workspace import Workspace
from tests.rows import make_df, collect_tuples, make_weekly_demand


@pytest.mark.parametrize(
    ("model_type", "query", "n_candidates"),
    [
        ("sarima", forecasting.tune_sarima, 10),
        ("exp_smoothing", forecasting.tune_exp_smoothing, 9),
        ("trend_season", forecasting.tune_trend_season, 10),
        ("var", forecasting.tune_var, 8),
    ],
)
def test_selects_lowest_score_and_breaks_ties_by_candidate_order(
    spark, odd_sources, tmp_path, model_type, query, n_candidates
):
    options = {"output_root": tmp_path, "run_id": "search"}
    best_params = (
        query(spark, odd_sources, **options)
        .toArrow()
        .to_pandas()
        .set_index(list(SERIES_KEY))
        .sort_index()
    )
    artifact = Workspace(spark, odd_sources, **options).registry.artifact(
        model_type, "search", "candidate_scores"
    )
    scores = artifact.read().toArrow().to_pandas()
    param_cols = list(SERIES_MODELS[model_type]().grid)

    assert len(scores[["candidate", *param_cols]].drop_duplicates()) == len(
        scores[param_cols].drop_duplicates()
    )
    assert set(best_params.n_candidates) == {n_candidates} and len(
        scores
    ) == n_candidates * len(best_params)
    ranked = scores.assign(rounded=scores.score.round(8)).sort_values(
        ["rounded", "candidate"]
    )
    expected = (
        ranked.drop_duplicates(list(SERIES_KEY))
        .set_index(list(SERIES_KEY))
        .sort_index()
    )
    assert best_params[param_cols].equals(expected[param_cols])
    assert list(best_params.cv_rmse) == list(expected.score)
    assert best_params.cv_rmse["P2", "constant"] == pytest.approx(0, abs=1e-4)


@pytest.mark.parametrize("model_type", ["sarima", "trend_season", "exp_smoothing"])
def test_cv_score_is_mean_rmse_of_independently_fitted_folds(spark, model_type):
    tons = np.random.default_rng(4).uniform(80, 120, 216)
    model = SERIES_MODELS[model_type](holdout_share=1e-12)
    config = TuningConfig(candidates=2, folds=3)
    candidate = SERIES_MODELS[model_type](
        holdout_share=1e-12, overrides=tuning.sample_candidates(model, config)[1]
    )
    folds_df = make_weekly_demand(
        spark, {str(end): tons[:end] for end in (104, 132, 160)}
    )
    forecasts_df = forecast_series(
        candidate, training.train(candidate, folds_df, backtest=False), folds_df, 28
    )
    errors = [
        row[2]
        for row in collect_tuples(forecasts_df, "sku_id", "period", "forecast_tons")
    ] - tons[104:188]

    scores_df = tuning.score_candidates(
        model, make_weekly_demand(spark, {"S": tons}), config
    )
    expected = np.sqrt((errors.reshape(3, 28) ** 2).mean(axis=1)).mean()
    assert scores_df.where("candidate = 1").first().score == pytest.approx(expected)


def test_exp_smoothing_candidates_are_not_scored_on_unsupported_folds(spark):
    series = {
        "short": [5] * 106,
        "has a zero": [0] + [5] * 119,
        "zero in the last fold": [5] * 110 + [0] * 10,
    }
    scores_df = tuning.score_candidates(
        ExponentialSmoothing(), make_weekly_demand(spark, series), TuningConfig()
    )
    for row in scores_df.collect():
        is_multiplicative = "mul" in (row.trend, row.seasonal)
        expected = {
            "short": 1 if row.seasonal == "none" else 0,
            "has a zero": 0 if is_multiplicative else 3,
            "zero in the last fold": 2 if is_multiplicative else 3,
        }
        assert row.n_scored == expected[row.sku_id]
        assert (row.score is None) == (row.n_scored == 0)


def test_falls_back_to_configured_settings_when_all_scores_are_null(spark):
    model = ExponentialSmoothing()
    config = TuningConfig(metric="mape")
    scores_df = tuning.score_candidates(
        model, make_weekly_demand(spark, {"S": [0] * 120}), config
    )
    assert collect_tuples(tuning.select_best_settings(model, scores_df, "mape")) == [
        ("P", "S", 9, 3, "add", "add", None)
    ]


def test_training_uses_tuned_settings_only_when_available_and_valid(spark):
    demand_df = make_weekly_demand(
        spark,
        {"positive": [5] * 140, "ends at zero": [5] * 139 + [0], "untuned": [5] * 140},
    )
    tuned_settings = [("P", sku, "mul", "none") for sku in ("positive", "ends at zero")]
    tuned_settings = make_df(
        spark,
        "plant_id string, sku_id string, trend string, seasonal string",
        tuned_settings,
    )
    trained_df = training.train(ExponentialSmoothing(), demand_df, tuned_settings)
    assert collect_tuples(trained_df, "sku_id", "model.form.trend", "tuned") == [
        ("ends at zero", "add", False),
        ("positive", "mul", True),
        ("untuned", "add", False),
    ]
