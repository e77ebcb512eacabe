"""Trailing mean forecast: the baseline that other models must beat to justify their cost."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.forecasting.models.base import SeriesModel
from millcast.functions.arrays import array_mean, tail


class TrailingMean(SeriesModel):
    """Predicts the mean of the last ``window_size`` periods for every future period."""

    name = "trailing_mean"
    capped = False
    defaults = {"window_size": 13}
    grid = {"window_size": (4, 13, 26, 52)}

    def fit(self, history: Column, settings: Column) -> Column:
        return F.struct(
            array_mean(tail(history.tons, settings.window_size)).alias("level")
        )

    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        return F.array_repeat(model.level, F.size(periods))
