"""Batch inference with stored per-series models. No models are fitted here."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.forecasting.kernels import limit_arrow_batch_size
from millcast.forecasting.models.base import SeriesModel
from millcast.forecasting.series import forecast_cap, last_period
from millcast.functions.arrays import array_mean, bind_once, tail
from millcast.functions.numeric import clip, round_float_noise, finite_or_null


def with_forecast(
    series: DataFrame, predicted: Column, history: Column, *, capped: bool
) -> DataFrame:
    """Add the ``predicted`` array as ``forecast``, clipped between 0 and the history's cap if ``capped``.

    Null or non-finite predictions fall back to the historical mean, so numerical failures never drop a series.
    The ``is_fallback`` array flags these values.
    """
    mean = round_float_noise(array_mean(history.tons))
    cap = round_float_noise(forecast_cap(history.tons))

    def impute_and_clip(stats: Column) -> Column:
        imputed = F.transform(
            "forecast", lambda tons: F.coalesce(finite_or_null(tons), stats["mean"])
        )
        return (
            F.transform(imputed, lambda tons: clip(tons, F.lit(0.0), stats["cap"]))
            if capped
            else imputed
        )

    return series.withColumn("forecast", predicted).withColumns(
        {
            "forecast": bind_once(
                F.struct(mean.alias("mean"), cap.alias("cap")), impute_and_clip
            ),
            "is_fallback": F.transform(
                "forecast", lambda tons: finite_or_null(tons).isNull()
            ),
        }
    )


def forecast_series(
    family: SeriesModel, models: DataFrame, demand: DataFrame, horizon: int
) -> DataFrame:
    """Forecast the next ``horizon`` periods of each series. Series without a model are skipped.

    A model that is older than the demand data is first rolled forward over the periods since it was trained,
    which keeps its seasonality in phase.
    """
    limit_arrow_batch_size(demand.sparkSession)
    history = F.col("history")
    future = F.col("future")
    series = (
        family.series(demand)
        .join(
            models.select(*family.grain, "trained_through", "model"), list(family.grain)
        )
        .withColumn("future", family.frequency.following(last_period(history), horizon))
    )
    elapsed_periods = F.filter(
        history.period, lambda period: period > F.col("trained_through")
    )
    periods = future if family.reads_history else F.concat(elapsed_periods, future)
    forecast_rows = F.arrays_zip(
        future.alias("period"),
        tail(F.col("forecast"), horizon).alias("forecast_tons"),
        tail(F.col("is_fallback"), horizon).alias("is_fallback"),
    )
    return (
        with_forecast(
            series,
            family.predict(F.col("model"), history, periods),
            history,
            capped=family.capped,
        )
        .select(*family.grain, F.inline(forecast_rows))
        .select(
            *family.grain,
            "period",
            F.lit(family.name).alias("model_type"),
            "forecast_tons",
            "is_fallback"
        )
    )
