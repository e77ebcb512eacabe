"""Jobs that complete the gold star schema and compute report measures and pages from it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from millcast.reports import pages
from millcast.reports.star import DIMENSION_KEYS, Star
from millcast.session import run_concurrently
from millcast.sources.schemas import TEXT, get_schema
from millcast.workspace import Workspace

_REPLACED_FACTS = (
    "reporting_actuals_vs_forecast",
    "capacity_translation",
    "backtest_predictions",
    "forecast_waterfall",
)

# Maps each gold report table to its source fact table and the function that builds it.
PAGES = {
    "report_backtest_summary": ("backtest_predictions", pages.backtest_summary),
    "report_backtest_detail": ("backtest_predictions", pages.backtest_detail),
    "report_error_diagnostics": ("backtest_predictions", pages.error_diagnostics),
    "report_error_table": ("backtest_predictions", pages.error_table),
    "report_period_predictions": ("forecast_waterfall", pages.period_predictions),
    "report_layer_table": ("forecast_waterfall", pages.layer_table),
    "report_model_evaluation": (
        "reporting_actuals_vs_forecast",
        pages.model_evaluation,
    ),
    "report_evaluation_detail": (
        "reporting_actuals_vs_forecast",
        pages.evaluation_detail,
    ),
    "report_slicer_options": ("reporting_actuals_vs_forecast", pages.slicer_options),
}


def ensure_fact(ws: Workspace, name: str) -> None:
    """Create an empty fact table if it doesn't exist, so that the report can be opened before the first run."""
    table = ws.lake.gold(name)
    if not table.exists():
        (table if name in _REPLACED_FACTS else table.batch(run_id="none")).overwrite(
            table.empty()
        )


def publish_dimensions(ws: Workspace) -> dict[str, DataFrame]:
    """Write the SKU and plant dimensions and ensure that the fact tables populated last exist."""
    steps = {
        name: partial(ws.lake.gold(name).publish, ws.table(name))
        for name in DIMENSION_KEYS
    }
    steps |= {
        name: partial(ensure_fact, ws, name)
        for name in ("accuracy_tracking", "forecast_waterfall")
    }
    results = run_concurrently(ws.spark, steps)
    return {name: results[name] for name in DIMENSION_KEYS}


def get_latest_evaluation(ws: Workspace) -> DataFrame:
    """Return the latest batch of the accuracy table. Older batches evaluated the same versions on fewer actuals."""
    schema = StructType([*get_schema("accuracy_tracking"), StructField("run_id", TEXT)])
    batches_df = ws.lake.gold("accuracy_tracking").read(schema)
    latest_run_df = (
        batches_df.orderBy(F.desc("evaluated_at"), F.desc("run_id"))
        .limit(1)
        .select("run_id")
    )
    return batches_df.filter(F.col("run_id") == latest_run_df.scalar()).drop("run_id")


def load_star_schema(ws: Workspace, *, with_raw_forecasts: bool = False) -> Star:
    """Load the six gold facts, two dimensions and optionally the raw forecasts. Missing facts are created empty."""
    for name in (*_REPLACED_FACTS, "accuracy_tracking"):
        ensure_fact(ws, name)
    facts = {
        "forecast_versions": ws.versions(),
        **{name: ws.lake.gold(name).read() for name in _REPLACED_FACTS},
        "accuracy_tracking": get_latest_evaluation(ws),
    }
    if with_raw_forecasts:
        facts["raw_forecasts"] = ws.lake.gold("raw_forecasts").read_or_empty(
            get_schema("raw_forecasts")
        )
    return Star(facts, {name: ws.lake.gold(name).read() for name in DIMENSION_KEYS})


def publish_measures(ws: Workspace) -> DataFrame:
    """Validate the dimension keys, then write each measure aggregated over its entire fact table."""
    star = load_star_schema(ws)
    star.check_keys()
    return ws.lake.gold("report_measures").publish(star.totals())


def publish_pages(ws: Workspace) -> None:
    """Write the unfiltered data for each report page."""
    facts = load_star_schema(ws).facts

    def publish_page(name: str) -> None:
        fact_name, build_page = PAGES[name]
        ws.lake.gold(name).overwrite(build_page(facts[fact_name]))

    run_concurrently(ws.spark, {name: partial(publish_page, name) for name in PAGES})
