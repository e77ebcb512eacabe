from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from millcast.columns import DRIVER_COLUMNS, SERIES_KEY, SERIES_PERIOD_KEY
from millcast.forecasting import boosting, pooled
from millcast.forecasting.boosting import BOOSTED_TREES, PooledTrees
from millcast.functions.periods import WEEKLY
from millcast.jobs import modelling
from millcast.queries import forecasting
from millcast.queries.forecasting_sql import POOLED_ROWS
from millcast.session import materialize
from millcast.settings import DEFAULTS, BoostingConfig
from millcast.workspace import Workspace
from tests.comparison import assert_tables_equal, run_sql
from tests.rows import make_df, collect_tuples, week, make_weekly_demand

FEATURES = pooled.get_feature_names(WEEKLY, DRIVER_COLUMNS)


@pytest.fixture(scope="module")
def trained(spark, larger_sources, tmp_path_factory) -> Workspace:
    options = {"output_root": tmp_path_factory.mktemp("boosting"), "run_id": "trees"}
    forecasting.train_boosted_trees(spark, larger_sources, **options)
    return Workspace(spark, larger_sources, **options)


def artifact(ws: Workspace, name: str):
    return ws.registry.artifact(BOOSTED_TREES, ws.run_id, name)


def forecast(ws: Workspace, demand, horizon: int, **options):
    model = PooledTrees.load(artifact(ws, "trees").path, FEATURES)
    return boosting.forecast_pooled(
        model, artifact(ws, "id_codes").read(), demand, WEEKLY, horizon, **options
    )


def test_predicts_all_test_rows_and_beats_mean_baseline_for_most_series(
    trained, larger_sources
):
    dataset = run_sql(POOLED_ROWS, larger_sources).to_pandas()
    preds = (
        modelling.get_prediction_table(trained, BOOSTED_TREES)
        .read()
        .toArrow()
        .to_pandas()
    )
    assert (
        len(preds)
        == dataset.is_test.sum()
        == len(preds.merge(dataset[dataset.is_test], on=list(SERIES_PERIOD_KEY)))
    )
    assert (preds.predicted >= 0).all()
    preds = preds.join(
        dataset[~dataset.is_test].groupby(list(SERIES_KEY)).tons.mean(),
        on=list(SERIES_KEY),
    )
    error_reduction = (preds.tons - preds.actual).abs() - (
        preds.predicted - preds.actual
    ).abs()
    assert (
        error_reduction.groupby([preds.plant_id, preds.sku_id]).mean() >= 0
    ).mean() >= 0.8


def test_recursive_forecast_features_match_training_features_at_each_step(trained):
    model = PooledTrees.load(artifact(trained, "trees").path, FEATURES)
    demand = materialize(
        trained.demand().withColumn("tons", F.col("tons").cast("float").cast("double"))
    )
    encodings = pooled.encode_series_ids(
        demand.select(*SERIES_KEY).distinct(), artifact(trained, "id_codes").read()
    )
    forecast_df = materialize(
        forecast(trained, demand, 3).select(*SERIES_PERIOD_KEY, "forecast_tons")
    )
    latest = demand.groupBy(*SERIES_KEY).agg(
        F.max(F.struct("period", "tons", *DRIVER_COLUMNS)).alias("row")
    )
    latest = latest.select(*SERIES_KEY, "row.*")
    scales = demand.select(
        *SERIES_KEY, boosting.series_scale(F.lit(True)).alias("scale")
    ).distinct()
    for _ in range(3):
        latest = latest.withColumn("period", F.date_add("period", 7))
        features_df = pooled.build_training_rows(
            demand.unionByName(latest), encodings, WEEKLY, DRIVER_COLUMNS
        )
        features_df = features_df.join(
            latest, list(SERIES_PERIOD_KEY), "left_semi"
        ).join(scales, list(SERIES_KEY))
        step_df = boosting.predict_rows(model, features_df)
        step_df = materialize(
            step_df.select(
                *SERIES_PERIOD_KEY, F.col("predicted").alias("forecast_tons")
            )
        )
        assert step_df.count() > 50
        assert_tables_equal(
            forecast_df.join(step_df, list(SERIES_PERIOD_KEY), "left_semi"), step_df
        )
        latest = latest.drop("tons").join(
            step_df.withColumnRenamed("forecast_tons", "tons"), list(SERIES_PERIOD_KEY)
        )
        demand = materialize(demand.unionByName(latest))


@pytest.mark.parametrize(("driver_periods", "share"), [(1, 0.8), (52, 0.9)])
def test_52_week_forecast_is_close_to_prior_year_mean(trained, driver_periods, share):
    demand = trained.demand()
    history = (
        demand.toArrow()
        .to_pandas()
        .sort_values("period")
        .groupby(list(SERIES_KEY))
        .tons
    )
    forecasts = (
        forecast(trained, demand, 52, driver_periods=driver_periods)
        .toArrow()
        .to_pandas()
    )
    forecasts = forecasts.groupby(list(SERIES_KEY)).forecast_tons
    assert forecasts.size().equals(history.size() * 0 + 52)
    prior_year_mean = history.apply(lambda tons: tons.tail(52).mean())
    assert ((forecasts.mean() - prior_year_mean).abs() <= 0.3 * prior_year_mean)[
        history.size() >= 104
    ].mean() >= share


def test_forecasts_series_unseen_in_training(spark, trained):
    rows = collect_tuples(
        forecast(trained, make_weekly_demand(spark, {"new": [40]}), 2),
        "period",
        "forecast_tons",
    )
    assert [period for period, _ in rows] == [week(1), week(2)]
    assert all(20 < tons < 60 for _, tons in rows)


@pytest.mark.parametrize(
    ("factor", "expected"),
    [(1e6, [4.02e7, 2.01e13]), (0.5, [20.1, 15.16]), (-1, [0, 0])],
)
def test_one_week_series_forecast_is_clipped_only_at_zero(spark, factor, expected):
    """The model learns to predict ``factor`` times the target scale, ``hypot(trailing mean, 0.1 * usual tons)``."""
    level_col = "tons_roll_mean_52"
    scale = F.struct(F.lit(1e-6).alias("usual"), F.lit(1.0).alias("weight"))
    train_df = spark.range(20).withColumns(
        {level_col: F.lit(1.0), "tons": F.lit(factor), "scale": scale}
    )
    model = PooledTrees.fit(train_df, [level_col], BoostingConfig(trees=1))
    empty_encodings = make_df(spark, "id_column string, id string, code long", [])
    result = boosting.forecast_pooled(
        model, empty_encodings, make_weekly_demand(spark, {"new": [40]}), WEEKLY, 2
    )
    assert [
        tons for _, tons in collect_tuples(result, "period", "forecast_tons")
    ] == pytest.approx(expected, rel=1e-3)


def test_holdout_rows_do_not_leak_into_training(spark, odd_sources):
    tons = np.random.default_rng(5).uniform(10, 90, (4, 150))

    def predict_first_holdout_week(holdout_factor: float) -> list[tuple]:
        ws = Workspace(
            spark,
            odd_sources,
            settings=replace(DEFAULTS, boosting=BoostingConfig(trees=2, max_depth=3)),
        )
        scaled = tons * np.where(np.arange(150) < 120, 1, holdout_factor)
        modelling.train_model(
            ws,
            BOOSTED_TREES,
            make_weekly_demand(spark, dict(zip("ABCD", scaled, strict=True))),
        )
        predictions = modelling.get_prediction_table(ws, BOOSTED_TREES).read()
        return collect_tuples(
            predictions.where(F.col("period") == week(120)), "sku_id", "predicted"
        )

    assert predict_first_holdout_week(1) == predict_first_holdout_week(50) != []


def test_series_keeps_its_scale_when_all_training_rows_have_null_features(
    spark, odd_sources
):
    tons = np.random.default_rng(6).uniform(0.9, 1.1, 150)
    price = F.when((F.col("sku_id") == "small") | (F.col("period") >= week(120)), 900.0)
    demand = make_weekly_demand(spark, {"small": tons, "large": 500 * tons}).withColumn(
        "price_per_ton", price
    )
    ws = Workspace(
        spark,
        odd_sources,
        settings=replace(DEFAULTS, boosting=BoostingConfig(trees=2, max_depth=3)),
    )
    modelling.train_model(ws, BOOSTED_TREES, demand)
    predictions = (
        modelling.get_prediction_table(ws, BOOSTED_TREES)
        .read()
        .where("sku_id = 'large'")
    )
    assert [
        tons for (tons,) in collect_tuples(predictions, "predicted")
    ] == pytest.approx([500] * 30, rel=0.1)


def test_fit_partition_count_depends_on_series_count_not_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "200")
    df = make_weekly_demand(session, {"A": [1, 2], "B": [3, 4]})
    partition_counts = [
        boosting.repartition_deterministically(df, n_series).rdd.getNumPartitions()
        for n_series in (0, 1000, 100_000, 1_000_000)
    ]
    assert partition_counts == [1, 4, 12, 72]


def test_training_computes_demand_once(spark, odd_sources, monkeypatch):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    demand = make_weekly_demand(spark, {"A": range(110)})
    monkeypatch.setattr(
        Workspace, "demand", lambda _: demand.mapInArrow(count_rows, demand.schema)
    )
    settings = replace(DEFAULTS, boosting=BoostingConfig(trees=1, max_depth=1))
    assert (
        forecasting.train_boosted_trees(spark, odd_sources, settings=settings).count()
        == 22
    )
    assert rows_read.value == 110


def test_training_without_backtest_does_not_materialize_backtest_scale(
    spark, odd_sources, monkeypatch
):
    materialized_cols = []
    monkeypatch.setattr(
        modelling,
        "materialize",
        lambda df: materialized_cols.extend(df.columns) or materialize(df),
    )
    ws = Workspace(
        spark,
        odd_sources,
        settings=replace(DEFAULTS, boosting=BoostingConfig(trees=1, max_depth=1)),
    )
    run = modelling.train_model(
        ws, BOOSTED_TREES, make_weekly_demand(spark, {"A": range(110)}), backtest=False
    )
    assert run.n_models == 1
    assert [name for name in materialized_cols if name.endswith("scale")] == ["scale"]
