"""Training, tuning and scoring queries. Each forecast query trains and saves its models before scoring."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.forecasting import pooled, tuning
from millcast.forecasting.boosting import BOOSTED_TREES
from millcast.forecasting.models.trailing_mean import TrailingMean
from millcast.forecasting.recursive import LinearStep, StepModel, roll_forward
from millcast.forecasting.series import compute_eligibility, collect_series_history
from millcast.jobs import gold, loading, modelling
from millcast.reports.filters import Filters
from millcast.reports.star import DIMENSION_KEYS, Star
from millcast.session import run_concurrently, materialize
from millcast.settings import DEFAULTS, RANKING_METRICS, Settings
from millcast.workspace import Workspace

# One-step-ahead weekly model that needs no training: a fixed blend of 1- and 52-week lags and rolling means.
WEEKLY_BLEND = LinearStep(
    {
        "tons_lag_1": 0.3,
        "tons_lag_52": 0.4,
        "tons_roll_mean_4": 0.2,
        "tons_roll_mean_13": 0.1,
    }
)


def _backtest(model_type: str, ws: Workspace) -> DataFrame:
    """Train a model and return its holdout predictions.

    Demand is materialized for the pooled model, which reads it twice: for ID encodings and for training rows.
    """
    modelling.train_model(
        ws,
        model_type,
        materialize(ws.demand()) if model_type == BOOSTED_TREES else ws.demand(),
    )
    return modelling.get_prediction_table(ws, model_type).read()


def _tune(model_type: str, ws: Workspace) -> DataFrame:
    return modelling.tune_model(ws, model_type, ws.demand())


def _create_workspace_with_models(
    models: Sequence[str],
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    **options,
) -> Workspace:
    return Workspace(
        spark, source_dir, settings=replace(settings, models=tuple(models)), **options
    )


def _train_and_store_models(ws: Workspace) -> DataFrame:
    """Train the enabled models without backtesting and return the demand they were trained on."""
    demand = materialize(ws.demand())
    train = partial(modelling.train_model, ws, demand=demand, backtest=False)
    run_concurrently(
        ws.spark,
        {name: partial(train, name) for name in modelling.get_enabled_models(ws)},
    )
    return demand


def _forecast(ws: Workspace) -> DataFrame:
    return modelling.score_models(ws, _train_and_store_models(ws))


def series_eligibility(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return each series' training eligibility, holdout start, usable drivers and forecast cap."""
    ws = Workspace(spark, source_dir, **options)
    demand, settings = ws.demand(), ws.settings
    return compute_eligibility(
        demand,
        ws.drivers_in(demand),
        settings.frequency,
        settings.holdout_share,
        settings.grain,
    )


def pooled_training_rows(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the pooled model's training data: encoded IDs, leakage-free features and the holdout flag."""
    ws = Workspace(spark, source_dir, **options)
    demand = materialize(ws.demand())
    settings = ws.settings
    grain = ws.settings.grain
    series_keys = materialize(demand.select(*grain).distinct())
    split_demand = pooled.split_holdout(
        demand, settings.frequency, settings.holdout_share, grain
    )
    encoded_ids = pooled.encode_series_ids(
        series_keys, pooled.id_codes(series_keys, grain), grain
    )
    return pooled.build_training_rows(
        split_demand, encoded_ids, settings.frequency, ws.drivers_in(demand), grain
    )


def train_sarima(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save a seasonal ARIMA model per series and return the holdout predictions."""
    return _backtest("sarima", Workspace(spark, source_dir, **options))


def train_trend_season(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save a piecewise trend with yearly seasonality per series and return the holdout predictions."""
    return _backtest("trend_season", Workspace(spark, source_dir, **options))


def train_var(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save a vector autoregression of demand and drivers per series and return the holdout predictions."""
    return _backtest("var", Workspace(spark, source_dir, **options))


def train_exp_smoothing(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save a Holt-Winters model per series and return the holdout predictions."""
    return _backtest("exp_smoothing", Workspace(spark, source_dir, **options))


def train_boosted_trees(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Train and save one boosted tree model for all series and return the one-step-ahead holdout predictions."""
    return _backtest("boosted_trees", Workspace(spark, source_dir, **options))


def cv_folds(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the expanding-window cross-validation folds for each trainable series."""
    ws = Workspace(spark, source_dir, **options)
    series = collect_series_history(ws.demand(), grain=ws.settings.grain)
    settings = ws.settings
    folds = tuning.split_folds(
        series, settings.frequency.min_periods, settings.tuning.folds
    )
    return tuning.describe_folds(folds, settings.grain)


def cv_candidate_scores(
    spark: SparkSession, source_dir: str, model_type: str = TrailingMean.name, **options
) -> DataFrame:
    """Return each candidate's cross-validation error per tuning metric, flagging the best candidate."""
    ws = Workspace(spark, source_dir, **options)
    demand = ws.demand()
    family = modelling.build_model_family(
        ws.settings, model_type, ws.drivers_in(demand)
    )
    scores = tuning.score_candidates(
        family, demand, ws.settings.tuning, RANKING_METRICS
    )
    n_folds = F.col("n_scored").alias("n_folds")
    return scores.select(
        *family.grain, "metric", *family.grid, n_folds, "score", "is_best"
    )


def tune_sarima(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the best non-seasonal and seasonal ARIMA orders for each series."""
    return _tune("sarima", Workspace(spark, source_dir, **options))


def tune_exp_smoothing(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the best Holt-Winters trend and seasonality types for each series."""
    return _tune("exp_smoothing", Workspace(spark, source_dir, **options))


def tune_trend_season(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the best trend flexibility, number of harmonics and seasonality mode for each series."""
    return _tune("trend_season", Workspace(spark, source_dir, **options))


def tune_var(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Return the best maximum lag and lag order selection criterion for each series' VAR model."""
    return _tune("var", Workspace(spark, source_dir, **options))


def forecast_sarima(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forecast each series with enough history using its saved seasonal ARIMA model."""
    return _forecast(
        _create_workspace_with_models(["sarima"], spark, source_dir, **options)
    )


def forecast_trend_season(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forecast each series with enough history using its saved trend and seasonality model."""
    return _forecast(
        _create_workspace_with_models(["trend_season"], spark, source_dir, **options)
    )


def forecast_var(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forecast each series with enough history using its saved VAR model and latest observations."""
    return _forecast(
        _create_workspace_with_models(["var"], spark, source_dir, **options)
    )


def forecast_exp_smoothing(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Forecast each series with enough history using its saved Holt-Winters model."""
    return _forecast(
        _create_workspace_with_models(["exp_smoothing"], spark, source_dir, **options)
    )


def forecast_boosted_recursive(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Forecast every series recursively, feeding the saved boosted tree model its own predictions."""
    return _forecast(
        _create_workspace_with_models(["boosted_trees"], spark, source_dir, **options)
    )


def score_all_models(spark: SparkSession, source_dir: str, **options) -> DataFrame:
    """Forecast every series with each enabled model and return the raw forecast table."""
    return _forecast(Workspace(spark, source_dir, **options))


def raw_forecast_measures(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("region", "sku_group"),
    filters: Filters = None,
    **options,
) -> DataFrame:
    """Publish raw forecasts for reporting and return totals by model, period and any fact or dimension columns."""
    ws = Workspace(spark, source_dir, **options)
    _forecast(ws)
    star_schema = Star(
        {"raw_forecasts": gold.publish_raw_forecasts(ws)},
        {name: ws.table(name) for name in DIMENSION_KEYS},
    )
    totals = star_schema.evaluate(
        "raw_forecasts", by=["model_type", *by, "period"], filters=filters
    )
    return totals.withColumnRenamed("n_forecasts", "n_series")


def rescore_without_retraining(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Train the two models that read history at scoring time, merge the next batch and score without retraining."""
    ws = _create_workspace_with_models(
        ["var", "boosted_trees"], spark, source_dir, **options
    )
    _train_and_store_models(ws)
    loading.merge_delivery(ws)
    loading.build_features(ws)
    return modelling.score_models(ws, ws.demand())


def recursive_feature_rollforward(
    spark: SparkSession, source_dir: str, model: StepModel = WEEKLY_BLEND, **options
) -> DataFrame:
    """Return a one-step-ahead model's recursive forecast, including the features used at each step."""
    ws = Workspace(spark, source_dir, **options)
    series = collect_series_history(ws.demand(), grain=ws.settings.grain)
    settings = ws.settings
    return roll_forward(
        series,
        model,
        settings.frequency,
        settings.horizon,
        settings.grain,
        traced=model.features,
    )
