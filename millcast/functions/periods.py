"""Planning calendars. All expressions operate on dates, so they are independent of the session time zone."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from millcast.functions.numeric import snap_to_zero


@dataclass(frozen=True)
class Frequency:
    """A planning period length and its modelling defaults."""

    name: str
    unit: str
    periods_per_year: int
    lags: tuple[int, ...]
    windows: tuple[int, ...]
    min_periods: int
    arima_season: int
    var_max_lags: int
    var_lag_choices: tuple[int, ...]

    def period_of(self, date: Column) -> Column:
        """Truncate ``date`` to the start of its period. Weeks start on Monday."""
        return date if self.unit == "day" else F.trunc(date, self.unit)

    def shift(self, period: Column, steps: Column | int) -> Column:
        """Shift ``period`` forward by ``steps`` periods."""
        if self.unit == "month":
            return F.add_months(period, steps)
        return F.date_add(period, steps * 7 if self.unit == "week" else steps)

    def following(self, period: Column, count: int) -> Column:
        """Return an array of the next ``count`` periods after ``period``."""
        return F.transform(
            F.sequence(F.lit(1), F.lit(count)), lambda step: self.shift(period, step)
        )

    def between(self, start: Column, end: Column) -> Column:
        """Return the number of whole periods from ``start`` to ``end``."""
        if self.unit == "month":
            return F.floor(F.months_between(end, start)).cast("int")
        return F.floor(F.datediff(end, start) / (7 if self.unit == "week" else 1)).cast(
            "int"
        )

    def calendar_features(self, period: Column) -> dict[str, Column]:
        """Return calendar features. ``month`` holds the month, ISO week or day of year, depending on the frequency."""
        period_of_year = {"month": F.month, "week": F.weekofyear, "day": F.dayofyear}[
            self.unit
        ](period)
        angle = 2 * math.pi * period_of_year / self.periods_per_year
        return {
            "year": F.year(period),
            "month": period_of_year,
            "quarter": F.quarter(period),
            "month_sin": snap_to_zero(F.sin(angle)),
            "month_cos": snap_to_zero(F.cos(angle)),
        }


# Defaults per frequency: season length, feature lags and windows, and the minimum history that models require.
MONTHLY = Frequency(
    name="monthly",
    unit="month",
    periods_per_year=12,
    lags=(1, 2, 3, 6, 12),
    windows=(3, 6, 12),
    min_periods=24,
    arima_season=12,
    var_max_lags=12,
    var_lag_choices=(4, 6, 8, 12),
)
WEEKLY = Frequency(
    name="weekly",
    unit="week",
    periods_per_year=52,
    lags=(1, 2, 4, 13, 52),
    windows=(4, 13, 52),
    min_periods=104,
    arima_season=52,
    var_max_lags=13,
    var_lag_choices=(4, 8, 13, 26),
)
DAILY = Frequency(
    name="daily",
    unit="day",
    periods_per_year=365,
    lags=(1, 7, 14, 30, 365),
    windows=(7, 30, 90),
    min_periods=365,
    arima_season=7,
    var_max_lags=30,
    var_lag_choices=(7, 14, 30),
)
FREQUENCIES = {frequency.name: frequency for frequency in (MONTHLY, WEEKLY, DAILY)}
