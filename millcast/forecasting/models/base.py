"""The interface that per-series models implement for training, tuning and scoring."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.forecasting.series import collect_series_history
from millcast.functions.periods import WEEKLY, Frequency


def settings_to_struct(settings: Mapping[str, Any]) -> Column:
    """Convert model settings to a struct column, which allows them to vary per series."""
    return F.struct(*(F.lit(value).alias(name) for name, value in settings.items()))


@dataclass(frozen=True)
class SeriesModel(ABC):
    """Base class for a model family, defined as column expressions over a series' ``history``.

    If ``capped`` is set, forecasts are clipped between 0 and the series' cap, as are holdout predictions
    unless ``uncapped_holdout`` is set. If ``reads_history`` is set, forecasts start from the latest demand;
    otherwise they start from the end of the training data.
    """

    name: ClassVar[str]
    capped: ClassVar[bool] = True
    uncapped_holdout: ClassVar[bool] = False
    reads_history: ClassVar[bool] = False
    max_candidates: ClassVar[int | None] = None

    frequency: Frequency = WEEKLY
    holdout_share: float = 0.2
    drivers: Sequence[str] = ()
    grain: Sequence[str] = SERIES_KEY
    overrides: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_settings = self.overrides.keys() - self.defaults.keys()
        if unknown_settings:
            raise ValueError(
                f"model {self.name!r} has no settings {', '.join(sorted(unknown_settings))}"
            )
        for setting, value in self.overrides.items():
            if not self.accepts(setting, value):
                raise ValueError(
                    f"model {self.name!r} doesn't accept {setting} = {value!r}"
                )

    @property
    @abstractmethod
    def defaults(self) -> dict[str, Any]:
        """The default value of every setting, used unless overridden or tuned."""

    @property
    @abstractmethod
    def grid(self) -> dict[str, Sequence[Any]]:
        """The hyperparameter grid: candidate values for each tunable setting."""

    @abstractmethod
    def fit(self, history: Column, settings: Column) -> Column:
        """Fit the model and return it as a struct column that can be persisted."""

    @abstractmethod
    def predict(self, model: Column, history: Column, periods: Column) -> Column:
        """Return an array with one forecast for each of the future ``periods``."""

    def accepts(self, setting: str, value: Any) -> bool:
        """Return whether the value is valid. By default, strings must be in the grid and numbers non-negative."""
        return (
            value in self.grid[setting]
            if isinstance(self.defaults[setting], str)
            else value >= 0
        )

    @property
    def settings(self) -> dict[str, Any]:
        """The defaults merged with the configured overrides."""
        return self.defaults | dict(self.overrides)

    def series(self, demand: DataFrame) -> DataFrame:
        """Return one row per series with the history that the model needs."""
        return collect_series_history(demand, grain=self.grain)

    def trainable(self, demand: DataFrame) -> DataFrame:
        """Return the series with enough history for training."""
        return self.series(demand).filter(
            F.size("history") >= self.frequency.min_periods
        )

    def tunable(self, demand: DataFrame) -> DataFrame:
        """Return the series with enough history for cross-validation."""
        return self.trainable(demand)

    def can_fit(self, history: Column, settings: Column) -> Column:
        """Return a boolean column indicating whether the settings are valid for this history."""
        return F.lit(True)
