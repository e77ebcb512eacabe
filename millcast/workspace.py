"""The context of a pipeline run: its sources, lakehouse, settings and run ID."""

import uuid
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millcast.columns import SERIES_KEY
from millcast.operators.cleaning import clean_rows, deduplicate
from millcast.operators.features import (
    aggregate_demand,
    with_features,
    is_within_period_range,
)
from millcast.operators.hierarchy import get_primary_markets, sku_attributes
from millcast.operators.versions import get_latest_version
from millcast.session import PARTITION_SIZE_DEFAULTS, apply_conf_defaults
from millcast.settings import DEFAULTS, Settings
from millcast.sources import storage
from millcast.sources.folder import SourceFolder, create_local_df
from millcast.sources.lakehouse import Lakehouse, Table, validate_name
from millcast.sources.model_registry import ModelRegistry
from millcast.sources.order_store import OrderStore
from millcast.sources.schemas import (
    conform_to_schema,
    get_schema,
    cast_to_declared_types,
)
from millcast.sources.version_store import VersionStore

DELIVERY_MERGED = "delivery_merged"


class Workspace:
    """Resolves each job's inputs from the most refined table that this run has written so far.

    In a full run, a job therefore reads the output of the upstream stage; run standalone, the same
    job derives its inputs from the sources. Passing the ``run_id`` of an earlier run resumes
    that run. Without ``output_root``, tables are written to a new directory under ``spark.checkpoint.dir``.
    ``PARTITION_SIZE_DEFAULTS`` are applied for any options not already set on the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        *,
        output_root: str | None = None,
        settings: Settings = DEFAULTS,
        run_id: str | None = None,
        clock: datetime | None = None,
    ) -> None:
        apply_conf_defaults(spark, PARTITION_SIZE_DEFAULTS)
        self.spark = spark
        self.settings = settings
        self.clock = (clock or datetime.now(UTC)).astimezone(UTC)
        self.run_id = validate_name(
            run_id or f"run-{self.clock:%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        self.sources = SourceFolder(spark, str(source_dir), settings.sources)
        self.lake = Lakehouse(
            spark, str(output_root or Lakehouse.new(spark).root), settings.gold
        )
        self.registry = ModelRegistry(self.lake, settings.frequency, settings.grain)
        self.order_store = OrderStore(self.lake)
        self.feature_table = self.lake.silver(
            f"feature_table_{settings.frequency.name}", settings.grain
        )
        self.actuals_table = self.lake.silver(f"actuals_{settings.frequency.name}")
        self.market_table = self.lake.silver("sku_markets")

    @cached_property
    def version_store(self) -> VersionStore:
        return VersionStore(self.lake)

    def mark_done(self, step: str) -> None:
        """Write a marker file to the lakehouse recording that this run has completed a step."""
        storage.touch(self.spark, self._marker(step))

    def is_done(self, step: str) -> bool:
        return storage.exists(self.spark, self._marker(step))

    def provide(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish a table for downstream jobs in this run."""
        published_df = table.publish(df)
        self.mark_done(self._writing_of(table))
        return published_df

    def provides(self, table: Table) -> bool:
        """Return whether this run has written the table. Data left by an earlier run may be stale."""
        return self.is_done(self._writing_of(table))

    def has(self, name: str) -> bool:
        """Return whether an optional source table is available."""
        return self.provides(self.lake.landing(name)) or self.sources.has(name)

    def source(self, name: str) -> DataFrame:
        """Read a table directly from its source, or return the merged orders if this run uses them."""
        if name == "demand_orders" and self.uses_merged_orders():
            return self.order_store.read()
        return self.sources.read(name)

    def uses_merged_orders(self) -> bool:
        """Return whether a delivery was merged by this run, or by an earlier run if the settings enable reuse."""
        reuse_merged_orders = (
            self.settings.sources.orders_by_delivery and self.order_store.is_loaded()
        )
        return reuse_merged_orders or self.is_done(DELIVERY_MERGED)

    def landed(self, name: str) -> DataFrame:
        """Return a source table cast to its declared types, before cleaning."""
        landing = self.lake.landing(name)
        return cast_to_declared_types(
            landing.read() if self.provides(landing) else self.source(name), name
        )

    def cleaning_keys(self, name: str) -> dict[str, Column]:
        """Return the shuffle keys used to clean a table. Including the period reduces skew from hot series."""
        if name != "demand_orders":
            return {}
        frequency = self.settings.frequency
        # At daily frequency, key on the date column itself so Spark can aggregate by day without another shuffle.
        period_key = "period_date" if frequency.unit == "day" else "_period"
        return {column: F.col(column) for column in SERIES_KEY} | {
            period_key: frequency.period_of(F.col("period_date"))
        }

    def table(self, name: str) -> DataFrame:
        """Return a source table with duplicate and all-null rows removed."""
        bronze = self.lake.bronze(name)
        if self.provides(bronze):
            return bronze.read().drop("_ingested_at")
        return clean_rows(self.landed(name), together=self.cleaning_keys(name))

    def table_or_empty(self, name: str) -> DataFrame:
        return (
            self.table(name)
            if self.has(name)
            else create_local_df(self.spark, [], get_schema(name))
        )

    def demand(self) -> DataFrame:
        """Return the training data: tons and driver means per series and period, at the configured grain."""
        settings = self.settings
        if self.provides(self.feature_table):
            features = self.feature_table.read()
            return features.select(
                *settings.grain, "period", "tons", *self.drivers_in(features)
            )
        return aggregate_demand(
            self._distinct_orders(),
            settings.frequency,
            settings.grain,
            settings.drivers,
        )

    def actuals(self, during: DataFrame | None = None) -> DataFrame:
        """Return the actual tons per series and period, used to evaluate forecasts.

        A job that only needs the actuals for specific forecasts passes those as ``during``; orders
        outside their period range are then filtered out before cleaning and aggregation.
        """
        frequency = self.settings.frequency

        def filter_to_period_range(df: DataFrame, date_column: str) -> DataFrame:
            return (
                df
                if during is None
                else df.filter(
                    is_within_period_range(F.col(date_column), during, frequency)
                )
            )

        if (stored_df := self._stored_actuals()) is not None:
            return filter_to_period_range(stored_df, "period")
        return aggregate_demand(
            filter_to_period_range(self._distinct_orders(), "period_date"), frequency
        )

    def known_through(self) -> Column | None:
        """Return the latest period of this run's stored actuals. If none are stored, return None rather than scan orders."""
        stored_df = self._stored_actuals()
        return None if stored_df is None else stored_df.agg(F.max("period")).scalar()

    def drivers_in(self, df: DataFrame) -> list[str]:
        """Return the configured driver columns that are present in the DataFrame."""
        return [name for name in self.settings.drivers if name in df.columns]

    def features(self) -> DataFrame:
        """Return the demand with lag, rolling and calendar features."""
        if self.provides(self.feature_table):
            return self.feature_table.read()
        return with_features(
            self.demand(), self.settings.frequency, self.settings.grain
        )

    def sku_markets(self) -> DataFrame:
        """Return the top-selling market for each ordered SKU."""
        if self.provides(self.market_table):
            return self.market_table.read()
        return get_primary_markets(self.table("demand_orders"))

    def sku_attributes(self) -> DataFrame:
        """Return each SKU's hierarchy attributes: its primary market and product group."""
        return sku_attributes(self.sku_markets(), self.table("master_sku"))

    def versions(self) -> DataFrame:
        """Return all forecast versions from the version store, falling back to the source table if it is empty."""
        return (
            self._delivered_versions
            if self._uses_delivered_versions()
            else self.version_store.read()
        )

    def latest(self, *version_types: str) -> DataFrame:
        """Return the rows of the latest version of the first type in ``version_types`` that has one."""
        if self._uses_delivered_versions():
            return get_latest_version(self._delivered_versions, *version_types)
        return self.version_store.rows_of(self.version_store.latest(*version_types))

    def own_versions(self) -> VersionStore:
        """Return the version store for writing, first seeding it from the source table if it is empty."""
        if self._uses_delivered_versions():
            self.version_store.load_history(self._delivered_versions)
        return self.version_store

    def _stored_actuals(self) -> DataFrame | None:
        for table in (self.actuals_table, self.feature_table):
            if tuple(table.grain) == SERIES_KEY and self.provides(table):
                return table.read(get_schema("actuals"))
        return None

    def _distinct_orders(self) -> DataFrame:
        """Return deduplicated orders. Skips the all-null check: it reads every column, and grouping by series drops that row."""
        if self.provides(self.lake.bronze("demand_orders")):
            return self.table("demand_orders")
        return deduplicate(
            self.landed("demand_orders"), together=self.cleaning_keys("demand_orders")
        )

    @cached_property
    def _delivered_versions(self) -> DataFrame:
        return conform_to_schema(
            self.sources.read("forecast_versions"), "forecast_versions"
        )

    def _uses_delivered_versions(self) -> bool:
        return not self.version_store.versions() and self.sources.has(
            "forecast_versions"
        )

    def _writing_of(self, table: Table) -> str:
        return "wrote" + table.path.removeprefix(self.lake.root).replace("/", ".")

    def _marker(self, step: str) -> str:
        return f"{self.lake.table('runs', self.run_id).path}/{validate_name(step)}"
