"""User-configurable job settings and their defaults."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, is_dataclass, replace
from datetime import date
from pathlib import Path
from typing import Any

from millcast.columns import (
    CONSENSUS,
    DRIVER_COLUMNS,
    HIERARCHY_COLUMNS,
    ORDER_ID_COLUMNS,
    SALES,
    SERIES_KEY,
    SIGNAL_COLUMNS,
    SYSTEM,
)
from millcast.functions.periods import FREQUENCIES, WEEKLY, Frequency

SOURCE_TABLES = (
    "demand_orders",
    "production_history",
    "budget_volumes",
    "inventory_finished_goods",
    "sales_overrides",
    "market_adjustments",
    "external_signals",
    "scenario_definitions",
    "master_sku",
    "master_plant",
)
MODEL_TYPES = ("sarima", "trend_season", "var", "exp_smoothing", "boosted_trees")
# Error metrics available for ranking tuning candidates and models; lower is better.
RANKING_METRICS = ("rmse", "mae", "mape")


@dataclass(frozen=True)
class SourceLayout:
    """Location and format of the source tables. ``format`` can be any self-describing format the session can read.

    Each table is read from ``<table>.<format>`` in the source folder unless ``paths`` overrides it with a
    relative or absolute path. ``columns`` maps source column names to declared column names, per table.

    By default, every run reloads the current source orders, so a merged delivery only affects the run that
    merged it. Set ``orders_by_delivery`` if the source is a one-time backfill and new orders arrive only as
    incremental deliveries: the first merge then copies the source, and later runs read the merged orders instead.
    """

    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    orders_by_delivery: bool = False


@dataclass(frozen=True)
class GoldLayout:
    """Storage settings for full-refresh gold tables. ``format`` can be any self-describing format the session supports.

    Set ``transactional`` if the format supports atomic overwrites, as Delta Lake does. Tables are then overwritten
    in place, without double buffering or a manifest. All runs against a lakehouse must use the same layout.
    """

    format: str = "parquet"
    transactional: bool = False


@dataclass(frozen=True)
class CalendarBounds:
    """Valid date range for planning. Dates outside it are treated as placeholders or data errors."""

    first_day: date = date(2000, 1, 1)
    last_day: date = date(2049, 12, 31)


@dataclass(frozen=True)
class TuningConfig:
    """Settings for per-series hyperparameter tuning."""

    enabled: bool = False
    candidates: int = 10
    folds: int = 3
    metric: str = "rmse"
    seed: int = 42


@dataclass(frozen=True)
class BoostingConfig:
    """Settings for the pooled gradient-boosted tree model. Each level of each tree scans the training data once.

    Forecasts hold each driver constant at its mean over the last ``driver_periods`` periods. With a value of 1,
    a promotion in the last period is assumed to continue for the whole horizon. ``row_share`` is the fraction
    of rows sampled per tree, and ``feature_share`` is the fraction of features sampled per split.
    """

    trees: int = 40
    max_depth: int = 7
    learning_rate: float = 0.1
    min_rows_per_leaf: int = 10
    bins: int = 64
    row_share: float = 1.0
    feature_share: float = 1.0
    seed: int = 42
    driver_periods: int = 1


@dataclass(frozen=True)
class CapacityConfig:
    """Settings for converting tons to production line time. Without ``split_tons``, each line gets the full planned load."""

    recent_runs: int = 3
    pounds_per_ton: float = 2000.0
    split_tons: bool = True


@dataclass(frozen=True)
class BudgetThresholds:
    """Allowed variance between plan and budget, as a fraction of the budget."""

    over: float = 0.1
    under: float = -0.1


@dataclass(frozen=True)
class ClassThresholds:
    """Inclusive upper bounds for ABC/XYZ classes: cumulative volume share for A and B, variation for X and Y."""

    a: float = 0.8
    b: float = 0.95
    x: float = 0.5
    y: float = 1.0


@dataclass(frozen=True)
class CoverageConfig:
    """Forecast window and healthy range for inventory coverage, all measured in periods."""

    periods: int = 3
    stock_out_below: float = 1.0
    overbuild_above: float = 6.0
    include_end: bool = False


@dataclass(frozen=True)
class AnalyticsConfig:
    """Feature flags for the advanced analytics job."""

    signals: bool = True
    scenarios: bool = True
    classes: bool = True


@dataclass(frozen=True)
class Settings:
    """Settings for a run. ``model_settings`` overrides the defaults of per-series models, keyed by model name.

    ``grain`` lists the order columns that identify a series for features, training and raw forecasts. Versions,
    layers and all downstream tables are always at plant and SKU grain.
    """

    frequency: Frequency = WEEKLY
    grain: tuple[str, ...] = SERIES_KEY
    source_tables: tuple[str, ...] = SOURCE_TABLES
    drivers: tuple[str, ...] = DRIVER_COLUMNS
    signals: tuple[str, ...] = SIGNAL_COLUMNS
    hierarchy: tuple[str, ...] = HIERARCHY_COLUMNS
    rolled_up_layers: tuple[str, ...] = (SYSTEM, SALES, CONSENSUS)
    models: tuple[str, ...] = MODEL_TYPES
    model_settings: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    horizon: int = 52
    holdout_share: float = 0.2
    keep_snapshots: int = 24
    default_scale_factor: float = 1.0
    recommendation_metric: str = "mape"
    sources: SourceLayout = SourceLayout()
    gold: GoldLayout = GoldLayout()
    calendar: CalendarBounds = CalendarBounds()
    tuning: TuningConfig = TuningConfig()
    boosting: BoostingConfig = BoostingConfig()
    capacity: CapacityConfig = CapacityConfig()
    budget: BudgetThresholds = BudgetThresholds()
    classes: ClassThresholds = ClassThresholds()
    coverage: CoverageConfig = CoverageConfig()
    analyses: AnalyticsConfig = AnalyticsConfig()

    def __post_init__(self) -> None:
        if self.horizon < 1 or self.keep_snapshots < 1:
            raise ValueError("horizon and keep_snapshots must be at least 1")
        if not 0 < self.holdout_share < 1:
            raise ValueError("holdout_share must lie between 0 and 1")
        if not {self.recommendation_metric, self.tuning.metric} <= set(RANKING_METRICS):
            raise ValueError(
                f"models and candidates are ranked by one of {', '.join(RANKING_METRICS)}"
            )
        if not self.hierarchy or not set(self.hierarchy) <= set(HIERARCHY_COLUMNS):
            raise ValueError(
                f"the hierarchy must be made of {', '.join(HIERARCHY_COLUMNS)}"
            )
        if not self.grain or len(set(self.grain) & set(ORDER_ID_COLUMNS)) < len(
            self.grain
        ):
            raise ValueError(
                f"the grain must be made of {', '.join(ORDER_ID_COLUMNS)}, each at most once"
            )
        if not (
            0 < self.boosting.row_share <= 1 and 0 < self.boosting.feature_share <= 1
        ):
            raise ValueError(
                "row_share and feature_share must be above 0 and at most 1"
            )

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file whose keys and tables match the field names. Omitted fields keep their defaults."""
        return _apply_overrides(
            cls(), tomllib.loads(Path(path).read_text(encoding="utf-8"))
        )


def _apply_overrides(config: Any, overrides: Mapping[str, Any]) -> Any:
    unknown_keys = overrides.keys() - {
        config_field.name for config_field in fields(config)
    }
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(sorted(unknown_keys))}")
    return replace(
        config,
        **{
            name: _coerce_value(getattr(config, name), value)
            for name, value in overrides.items()
        },
    )


def _coerce_value(default: Any, value: Any) -> Any:
    if isinstance(default, Frequency) and isinstance(value, str):
        if value not in FREQUENCIES:
            raise ValueError(
                f"frequency must be one of {', '.join(FREQUENCIES)}, not {value!r}"
            )
        return FREQUENCIES[value]
    if isinstance(default, Frequency):
        return _apply_overrides(
            _coerce_value(default, value.get("name", default.name)), value
        )
    if is_dataclass(default):
        return _apply_overrides(default, value)
    return tuple(value) if isinstance(value, list) else value


DEFAULTS = Settings()
