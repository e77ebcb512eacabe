"""Registry of trained models, organized by model type and training run."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from millcast.columns import SERIES_KEY
from millcast.functions.periods import WEEKLY, Frequency
from millcast.sources.folder import create_local_df
from millcast.sources.lakehouse import Lakehouse, Table, validate_name
from millcast.sources.schemas import TEXT, WHOLE, build_schema

log = logging.getLogger(__name__)

_RUNS_SCHEMA = build_schema(
    model_type=TEXT,
    frequency=TEXT,
    grain=TEXT,
    run_id=TEXT,
    run_no=WHOLE,
    n_models=WHOLE,
)


class ModelNotTrainedError(LookupError):
    """Raised when scoring requests a model type with no registered run. No fallback model is trained."""


@dataclass(frozen=True)
class TrainingRun:
    """A completed training run. ``run_no`` is a sequence number per model type, starting at 1."""

    model_type: str
    frequency: str
    grain: str
    run_id: str
    run_no: int
    n_models: int


@dataclass(frozen=True)
class ModelRegistry:
    """Stores each run's artifacts in a separate directory. A run can be loaded once it is registered.

    Only runs matching the registry's ``frequency`` and ``grain`` are visible: seasonality fitted on weekly data
    doesn't apply to monthly periods, and a product-level model doesn't apply to a market.
    """

    lake: Lakehouse
    frequency: Frequency = WEEKLY
    grain: Sequence[str] = SERIES_KEY

    def artifact(self, model_type: str, run_id: str, name: str) -> Table:
        """Return the named artifact table of a training run."""
        model_dir = self.lake.table("models", model_type).path
        return Table(
            self.lake.spark,
            f"{model_dir}/{validate_name(run_id)}/{validate_name(name)}",
        )

    def runs(self, model_type: str) -> list[TrainingRun]:
        """Return the registered runs of a model type, oldest first."""
        runs_table = self.lake.table("model_runs", model_type)
        rows = (
            runs_table.read(_RUNS_SCHEMA)
            .fillna({"grain": ", ".join(SERIES_KEY)})
            .collect()
            if runs_table.exists()
            else []
        )
        runs = (
            TrainingRun(**row.asDict())
            for row in rows
            if (row.frequency, row.grain) == self._level
        )
        return sorted(runs, key=lambda run: run.run_no)

    def register(self, model_type: str, run_id: str, n_models: int) -> TrainingRun:
        """Register a run so its artifacts can be loaded. A retried run keeps its number and isn't duplicated."""
        if not n_models:
            log.warning(
                "%s stores no %s model: no series is long or complete enough",
                run_id,
                model_type,
            )
        run_no_by_id = {run.run_id: run.run_no for run in self.runs(model_type)}
        run_no = run_no_by_id.get(run_id, max(run_no_by_id.values(), default=0) + 1)
        run = TrainingRun(model_type, *self._level, run_id, run_no, n_models)
        run_df = create_local_df(self.lake.spark, [asdict(run)], _RUNS_SCHEMA).coalesce(
            1
        )
        self.lake.table("model_runs", model_type).batch(entry=run_id).overwrite(run_df)
        return run

    def latest(self, model_type: str) -> TrainingRun:
        """Return the latest run that stored at least one model, falling back to the latest run of the type."""
        runs = self.runs(model_type)
        if not runs:
            frequency, grain = self._level
            raise ModelNotTrainedError(
                f"{self.lake.root} holds no {frequency} {model_type!r} model by {grain}"
            )
        return max(runs, key=lambda run: (run.n_models > 0, run.run_no))

    def store(self, model_type: str, run_id: str, models_df: DataFrame) -> TrainingRun:
        """Write a DataFrame with one model per row and register the run."""
        stored_df = self.artifact(model_type, run_id, "models").publish(models_df)
        return self.register(model_type, run_id, stored_df.count())

    def load(self, run: TrainingRun) -> DataFrame:
        """Read the models that ``store`` wrote for the run."""
        return self.artifact(run.model_type, run.run_id, "models").read()

    @property
    def _level(self) -> tuple[str, str]:
        return self.frequency.name, ", ".join(self.grain)
