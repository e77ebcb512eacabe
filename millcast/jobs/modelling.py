"""Jobs that tune, train and score the enabled models. Training persists models; scoring only loads them."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millcast.forecasting import boosting, pooled, training, tuning
from millcast.forecasting.boosting import BOOSTED_TREES, PooledTrees
from millcast.forecasting.models import SERIES_MODELS, SeriesModel
from millcast.forecasting.scoring import forecast_series
from millcast.session import run_concurrently, materialize
from millcast.settings import Settings
from millcast.sources.folder import create_local_df
from millcast.sources.lakehouse import Table
from millcast.sources.model_registry import TrainingRun
from millcast.sources.schemas import TEXT, WHOLE, build_schema
from millcast.workspace import Workspace

log = logging.getLogger(__name__)

_POOLED_SUMMARY_SCHEMA = build_schema(
    features=ArrayType(TEXT),
    n_features=WHOLE,
    n_series=WHOLE,
    n_rows=WHOLE,
    n_train_rows=WHOLE,
)
_SCORING_LOG_SCHEMA = build_schema(
    model_type=TEXT, n_scored=WHOLE, n_skipped=WHOLE, n_fallbacks=WHOLE
)


def get_enabled_models(ws: Workspace) -> list[str]:
    """Return the configured model types, skipping unknown names with a warning."""
    configured = dict.fromkeys(ws.settings.models)
    unknown = [
        name for name in configured if name not in (*SERIES_MODELS, BOOSTED_TREES)
    ]
    if unknown:
        log.warning("skipping the unknown models %s", ", ".join(unknown))
    if len(unknown) == len(configured):
        raise ValueError("no known model is enabled")
    return [name for name in configured if name not in unknown]


def build_model_family(
    settings: Settings, model_type: str, drivers: Sequence[str] = ()
) -> SeriesModel:
    """Build a per-series model family from the settings and the given demand drivers."""
    return SERIES_MODELS[model_type](
        frequency=settings.frequency,
        holdout_share=settings.holdout_share,
        drivers=drivers,
        grain=settings.grain,
        overrides=settings.model_settings.get(model_type, {}),
    )


def validate_model_settings(ws: Workspace) -> None:
    """Fail fast on invalid model settings, before a training run spends hours processing orders."""
    for model_type in ws.settings.model_settings:
        if model_type not in SERIES_MODELS:
            raise ValueError(
                f"model_settings names {model_type!r}, which is no per-series model"
            )
        build_model_family(ws.settings, model_type)


def get_prediction_table(ws: Workspace, model_type: str) -> Table:
    """Return the table that stores a model's holdout predictions."""
    return ws.lake.silver(
        f"{model_type}_predictions", ws.settings.grain, declared="predictions"
    )


def get_raw_forecast_table(ws: Workspace) -> Table:
    """Return the table that stores all models' forecasts before they are versioned."""
    return ws.lake.silver("raw_forecasts", ws.settings.grain)


def log_metrics(ws: Workspace, predictions: DataFrame, entry: str) -> DataFrame:
    """Write holdout metrics to the training metrics table. Idempotent for each run and ``entry``."""
    metrics_df = training.compute_holdout_metrics(predictions, ws.settings.grain)
    return (
        ws.lake.silver("training_metrics")
        .batch(run_id=ws.run_id, entry=entry)
        .publish(metrics_df)
    )


def tune_model(ws: Workspace, model_type: str, demand: DataFrame) -> DataFrame:
    """Write the score of every candidate, then persist and return the best hyperparameters for each series."""
    family = build_model_family(ws.settings, model_type, ws.drivers_in(demand))
    tuning_config = ws.settings.tuning
    artifact = partial(ws.registry.artifact, model_type, ws.run_id)
    scores_df = artifact("candidate_scores").publish(
        tuning.score_candidates(family, demand, tuning_config)
    )
    return artifact("best_settings").publish(
        tuning.select_best_settings(family, scores_df, tuning_config.metric)
    )


def train_model(
    ws: Workspace, model_type: str, demand: DataFrame, *, backtest: bool = True
) -> TrainingRun:
    """Fit and persist a model on the full history. ``backtest`` also writes holdout predictions, metrics and a log."""
    if model_type == BOOSTED_TREES:
        return _train_pooled(ws, demand, backtest)
    family = build_model_family(ws.settings, model_type, ws.drivers_in(demand))
    tuning_config = ws.settings.tuning
    tuned_df = (
        tune_model(ws, model_type, demand).dropna(subset=f"cv_{tuning_config.metric}")
        if tuning_config.enabled
        else None
    )
    run = ws.registry.store(
        model_type,
        ws.run_id,
        training.train(family, demand, tuned_df, backtest=backtest),
    )
    if backtest:
        models_df = ws.registry.load(run)
        metrics_df = _record_backtest(
            ws, model_type, training.explode_holdout_predictions(family, models_df)
        )
        n_tuned, n_fallbacks = models_df.agg(
            F.count_if("tuned"), F.sum("n_fallbacks")
        ).first()
        _log_training(
            ws, run, metrics_df, tuning_config.enabled, n_tuned, n_fallbacks or 0
        )
    return run


def _record_backtest(
    ws: Workspace, model_type: str, predictions: DataFrame
) -> DataFrame:
    return log_metrics(
        ws, get_prediction_table(ws, model_type).publish(predictions), model_type
    )


def _log_training(
    ws: Workspace,
    run: TrainingRun,
    metrics_df: DataFrame,
    tuning_enabled: bool,
    n_tuned: int,
    n_fallbacks: int,
) -> None:
    """Write the training log row for this run and model, if there are any series. A retry overwrites the row."""
    entry_df = metrics_df.filter(F.col("scope") == "series_mean").select(
        F.lit(run.run_no).alias("run_no"),
        "model_type",
        F.lit(run.frequency).alias("frequency"),
        F.lit(run.grain).alias("grain"),
        F.lit(tuning_enabled).alias("tuning_enabled"),
        "n_series",
        F.lit(n_tuned).cast("long").alias("n_tuned"),
        F.col("n_rows").alias("n_predictions"),
        F.lit(n_fallbacks).cast("long").alias("n_fallbacks"),
        *training.LOGGED_METRICS,
    )
    ws.lake.silver("training_log").batch(
        run_id=ws.run_id, entry=run.model_type
    ).overwrite(entry_df)


def _train_pooled(ws: Workspace, demand: DataFrame, backtest: bool) -> TrainingRun:
    settings = ws.settings
    grain = ws.settings.grain
    drivers = ws.drivers_in(demand)
    artifact = partial(ws.registry.artifact, BOOSTED_TREES, ws.run_id)
    features = pooled.get_feature_names(settings.frequency, drivers, grain)
    is_test = F.col("is_test")

    series_df = materialize(demand.select(*grain).distinct())
    encoded_df = pooled.encode_series_ids(
        series_df,
        artifact("id_codes").publish(pooled.id_codes(series_df, grain)),
        grain,
    )
    scale_filters = {"scale": F.lit(True)} | (
        {"trial_scale": ~is_test} if backtest else {}
    )
    split_df = pooled.split_holdout(
        demand, settings.frequency, settings.holdout_share, grain
    ).withColumns(
        {
            name: boosting.series_scale(condition, grain)
            for name, condition in scale_filters.items()
        }
    )
    features_df = pooled.build_training_rows(
        split_df, encoded_df, settings.frequency, drivers, grain
    )
    features_df = materialize(
        boosting.repartition_deterministically(features_df, series_df.count(), grain)
    )
    counts = features_df.agg(
        F.count_distinct(*grain).alias("n_series"),
        F.count("*").alias("n_rows"),
        F.count_if(~is_test).alias("n_train_rows"),
    ).first()

    def write_summary() -> None:
        summary = {"features": features, "n_features": len(features), **counts.asDict()}
        artifact("summary").overwrite(
            create_local_df(ws.spark, [summary], _POOLED_SUMMARY_SCHEMA)
        )

    def fit_and_save_model() -> None:
        if counts.n_rows:
            PooledTrees.fit(features_df, features, settings.boosting).save(
                artifact("trees").path
            )

    def run_backtest() -> DataFrame:
        predictions = get_prediction_table(ws, BOOSTED_TREES).empty()
        backtest_df = features_df.withColumn("scale", F.col("trial_scale"))
        if counts.n_train_rows:
            model = PooledTrees.fit(
                backtest_df.filter(~is_test), features, settings.boosting
            )
            predictions = boosting.predict_rows(
                model, backtest_df.filter(is_test), grain
            )
        return _record_backtest(ws, BOOSTED_TREES, predictions)

    steps = {"summary": write_summary, "trees": fit_and_save_model} | (
        {"holdout": run_backtest} if backtest else {}
    )
    results = run_concurrently(ws.spark, steps)
    run = ws.registry.register(
        BOOSTED_TREES, ws.run_id, n_models=1 if counts.n_rows else 0
    )
    if backtest:
        _log_training(
            ws, run, results["holdout"], tuning_enabled=False, n_tuned=0, n_fallbacks=0
        )
    return run


def validate_models_trained(ws: Workspace) -> None:
    """Fail fast if an enabled model was never trained, before a scoring run spends hours processing orders."""
    for model_type in get_enabled_models(ws):
        ws.registry.latest(model_type)


def _forecast(ws: Workspace, model_type: str, demand: DataFrame) -> DataFrame:
    """Return the model's raw forecasts with an ``is_fallback`` column."""
    run = ws.registry.latest(model_type)
    settings = ws.settings
    if not run.n_models:
        return (
            get_raw_forecast_table(ws).empty().withColumn("is_fallback", F.lit(False))
        )
    if model_type != BOOSTED_TREES:
        family = build_model_family(settings, model_type, ws.drivers_in(demand))
        return forecast_series(family, ws.registry.load(run), demand, settings.horizon)
    artifact = partial(ws.registry.artifact, model_type, run.run_id)
    model = PooledTrees.load(
        artifact("trees").path,
        artifact("summary").read(_POOLED_SUMMARY_SCHEMA).first().features,
    )
    encodings_df = artifact("id_codes").read()
    driver_periods = settings.boosting.driver_periods
    forecasts_df = boosting.forecast_pooled(
        model,
        encodings_df,
        demand,
        settings.frequency,
        settings.horizon,
        settings.grain,
        driver_periods,
    )
    return forecasts_df.withColumn("is_fallback", F.lit(False))


def score_models(ws: Workspace, demand: DataFrame) -> DataFrame:
    """Write raw forecasts using each enabled model's latest training run. Fails if a model was never trained.

    For each model, the scoring log records the number of series scored, series skipped because they have no
    fitted model, and forecasts that fell back to the historical mean.
    """
    model_types = get_enabled_models(ws)
    grain = ws.settings.grain
    forecasts_by_model = run_concurrently(
        ws.spark, {name: partial(_forecast, ws, name, demand) for name in model_types}
    )

    def count_forecasts(name: str) -> Column:
        matches_model = F.col("model_type") == name
        return F.struct(
            F.count_if(matches_model), F.count_if(matches_model & F.col("is_fallback"))
        ).alias(name)

    observation = Observation()
    # Forecast versions inherit this partitioning: files are evenly sized and all models of a series are co-located,
    # so per-series totals are complete within a file.
    partitioned_df = reduce(
        DataFrame.unionByName, forecasts_by_model.values()
    ).repartition(*grain)
    forecasts_df = partitioned_df.sortWithinPartitions(
        *grain, "model_type", "period"
    ).observe(observation, *map(count_forecasts, model_types))
    steps = {
        "forecasts": partial(get_raw_forecast_table(ws).publish, forecasts_df),
        "n_series": demand.select(*grain).distinct().count,
    }
    results = run_concurrently(ws.spark, steps)
    _log_scoring(ws, observation.get, results["n_series"])
    return results["forecasts"]


def _log_scoring(
    ws: Workspace, counts_by_model: Mapping[str, tuple[int, int]], n_series: int
) -> None:
    entries = []
    for name, (n_rows, n_fallbacks) in counts_by_model.items():
        n_scored = n_rows // ws.settings.horizon
        counts = {
            "n_scored": n_scored,
            "n_skipped": n_series - n_scored,
            "n_fallbacks": n_fallbacks,
        }
        log.info("scored with %s: %s", name, counts)
        entries.append({"model_type": name, **counts})
    scoring_log = ws.lake.silver("scoring_log").batch(run_id=ws.run_id)
    scoring_log.overwrite(
        create_local_df(ws.spark, entries, _SCORING_LOG_SCHEMA).coalesce(1)
    )
