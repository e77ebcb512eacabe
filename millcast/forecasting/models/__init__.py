"""Forecast models that are fitted to each series independently."""

from millcast.forecasting.models.base import SeriesModel
from millcast.forecasting.models.exp_smoothing import ExponentialSmoothing
from millcast.forecasting.models.sarima import SeasonalArima
from millcast.forecasting.models.trailing_mean import TrailingMean
from millcast.forecasting.models.trend_season import TrendSeason
from millcast.forecasting.models.var import VectorAutoregression

SERIES_MODELS: dict[str, type[SeriesModel]] = {
    model_cls.name: model_cls
    for model_cls in (
        SeasonalArima,
        TrendSeason,
        VectorAutoregression,
        ExponentialSmoothing,
        TrailingMean,
    )
}
