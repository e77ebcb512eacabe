"""Append-only storage for forecast versions.

Each version is stored in its own Parquet partition. A separate ledger table tracks which versions are
active: a version is committed to the ledger only after all its rows are written, and a tombstone entry
marks it as retired when retention removes it. As a result, readers never see a partial version, looking
up the latest version scans no forecast data, and a purge rewrites nothing. The table's manifest lists
the active partitions for external readers. Concurrent writers are not supported.
"""

import logging
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millcast.functions.fingerprint import content_hash
from millcast.sources.folder import create_local_df
from millcast.sources.lakehouse import Lakehouse, build_partition_path
from millcast.sources.schemas import DATE, FLAG, TEXT, TIME, build_schema, get_schema

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = ("version_type", "version_id")
_LEDGER_SCHEMA = build_schema(
    version_id=TEXT,
    version_type=TEXT,
    snapshot_month=DATE,
    created_by=TEXT,
    created_at=TIME,
    parent_version_id=TEXT,
    retired=FLAG,
)


@dataclass(frozen=True)
class VersionMetadata:
    """Metadata shared by all rows of a version. ``snapshot_month`` is the creation date (not month) in UTC."""

    version_id: str
    version_type: str
    snapshot_month: date
    created_by: str
    created_at: datetime
    parent_version_id: str

    @property
    def folder(self) -> str:
        return build_partition_path(
            version_type=self.version_type, version_id=self.version_id
        )


def _make_version_id(run_id: str, version_type: str) -> str:
    """Build a deterministic ID from the run and version type, so that retries write to the same partition."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, f"{run_id}/{version_type}"))


class VersionStore:
    """Manages the ``forecast_versions`` gold table and its ledger."""

    def __init__(self, lake: Lakehouse) -> None:
        self._table = lake.gold("forecast_versions")
        self._ledger = lake.gold("forecast_version_ledger")
        self._entered: set[VersionMetadata] = set()
        self._retired: set[VersionMetadata] = set()
        if self._ledger.exists():
            for entry in self._ledger.read(_LEDGER_SCHEMA).toArrow().to_pylist():
                (self._retired if entry.pop("retired") else self._entered).add(
                    VersionMetadata(**entry)
                )

    def versions(self) -> list[VersionMetadata]:
        """Return the active versions, oldest first."""
        return sorted(
            self._entered - self._retired,
            key=lambda version: (version.created_at, version.version_id),
        )

    def latest(
        self, *version_types: str, snapshot: date | None = None
    ) -> VersionMetadata | None:
        """Return the latest version of the first listed type that has one, optionally filtered by snapshot date."""
        candidates = (
            version
            for version in self.versions()
            if snapshot in (None, version.snapshot_month)
        )
        latest_by_type = {version.version_type: version for version in candidates}
        return next(
            (
                latest_by_type[version_type]
                for version_type in version_types
                if version_type in latest_by_type
            ),
            None,
        )

    def made_by(self, run_id: str, version_type: str) -> VersionMetadata | None:
        """Return the version of this type that the run has already appended, if any."""
        version_id = _make_version_id(run_id, version_type)
        return next(
            (version for version in self._entered if version.version_id == version_id),
            None,
        )

    def read(self) -> DataFrame:
        """Read all active versions."""
        return self.rows_of(*self.versions())

    def published(self) -> DataFrame:
        """Read the table as external readers see it, using only the manifest."""
        return self._rows_in(self._table.live_folders())

    def rows_of(self, *versions: VersionMetadata | None) -> DataFrame:
        """Read the given versions, listing and scanning only their partitions."""
        return self._rows_in({version.folder for version in versions if version})

    def holds(
        self, version: VersionMetadata, df: DataFrame, content: Sequence[Column | str]
    ) -> bool:
        """Return whether the version matches ``df`` on the ``content`` columns, ignoring order but counting duplicates."""
        stored_hash_df, incoming_hash_df = (
            side_df.select(content_hash(content))
            for side_df in (self.rows_of(version), df)
        )
        first_hash, second_hash = stored_hash_df.union(incoming_hash_df).collect()
        return first_hash == second_hash

    def load_history(self, history_df: DataFrame) -> None:
        """Backfill an empty store from rows that already have version metadata, in any order.

        Each task writes directly to the version partitions. There are few versions, so the write needs no shuffle.
        """
        if self._entered:
            raise ValueError("history can be loaded only into an empty version store")
        self._table.overwrite(history_df, _PARTITION_COLUMNS)
        metadata_columns = [
            name
            for name in _LEDGER_SCHEMA.names
            if name not in ("version_id", "retired")
        ]
        stored_df = self._table.read().fillna("", list(_PARTITION_COLUMNS))
        # Without the repartition, Spark optimizes away the distinct and sorts every row to compute the string maxes.
        grouped_by_version = (
            stored_df.select("version_id", *metadata_columns)
            .distinct()
            .repartition("version_id")
            .groupBy("version_id")
        )
        metadata_rows = (
            grouped_by_version.agg(
                *(F.max(name).alias(name) for name in metadata_columns)
            )
            .toArrow()
            .to_pylist()
        )
        self._record([VersionMetadata(**row) for row in metadata_rows], retired=False)

    def append(
        self,
        df: DataFrame,
        version_type: str,
        *,
        run_id: str,
        clock: datetime,
        created_by: str,
        parent: VersionMetadata | None = None,
        report: Sequence[Column] = (),
    ) -> VersionMetadata | None:
        """Write ``df`` as a new version, timestamped after all active versions. Return None if ``df`` is empty.

        Idempotent per run and version type: a repeated call returns the existing version.
        The ``report`` aggregates are observed during the write and logged.
        """
        if existing_version := self.made_by(run_id, version_type):
            self._publish()
            return existing_version
        lower_bounds = [
            version.created_at + timedelta(seconds=1)
            for version in self.versions()[-1:]
        ]
        created_at = max([clock, *lower_bounds]).astimezone(UTC)
        version = VersionMetadata(
            version_id=_make_version_id(run_id, version_type),
            version_type=version_type,
            snapshot_month=created_at.date(),
            created_by=created_by,
            created_at=created_at,
            parent_version_id=parent.version_id if parent else "",
        )
        write_metrics = Observation()
        versioned_df = df.withColumns(
            {name: F.lit(value) for name, value in asdict(version).items()}
        )
        observed_df = versioned_df.observe(
            write_metrics, F.count("*").alias("n_rows"), *report
        )
        self._table.replace_partition(
            observed_df, version_type=version_type, version_id=version.version_id
        )
        if not write_metrics.get["n_rows"]:
            return None
        self._record([version], retired=False)
        log.info(
            "appended %s version %s: %s",
            version_type,
            version.version_id,
            write_metrics.get,
        )
        return version

    def purge(self, keep_snapshots: int) -> list[VersionMetadata]:
        """Retire and return the versions older than the latest ``keep_snapshots`` snapshot dates."""
        snapshot_dates = sorted(
            {version.snapshot_month for version in self.versions()}, reverse=True
        )
        expired_versions = [
            version
            for version in self.versions()
            if version.snapshot_month in snapshot_dates[keep_snapshots:]
        ]
        self._record(expired_versions, retired=True)
        return expired_versions

    def retired_folders(self) -> list[str]:
        """Return the partition paths of retired versions, which external storage cleanup can delete."""
        return sorted(
            f"{self._table.path}/{version.folder}" for version in self._retired
        )

    def _rows_in(self, partitions: Iterable[str]) -> DataFrame:
        """Read the given partitions, restoring empty partition values that Spark reads back as null."""
        df = self._table.read_partitions(
            sorted(partitions), get_schema("forecast_versions")
        )
        return df.fillna("", list(_PARTITION_COLUMNS))

    def _record(self, versions: Sequence[VersionMetadata], *, retired: bool) -> None:
        """Append ledger entries in a single file so they commit atomically, then update the manifest."""
        if versions:
            entries = [{**asdict(version), "retired": retired} for version in versions]
            self._ledger.append(
                create_local_df(self._ledger.spark, entries, _LEDGER_SCHEMA).coalesce(1)
            )
            (self._retired if retired else self._entered).update(versions)
        self._publish()

    def _publish(self) -> None:
        """Sync the manifest with the ledger. If a run fails between the two writes, its retry or the next change resyncs it."""
        self._table.set_live_folders([version.folder for version in self.versions()])
