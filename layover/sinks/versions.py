"""Append to multiple Parquet tables atomically, so readers see either all of a batch or none of it.

A batch is written directly to its final location, a new ``TABLE/lake_batch=ID`` directory in each table. It is committed
by a single write: a small numbered manifest in ``_versions`` that lists those directories. Committed files are never
moved, modified or deleted, so publishing does not rely on renames, which object stores lack, and every version stays
readable. A lake supports one writer at a time; a writer that loses a commit race fails without exposing any data.
Batches that have since been compacted into ``packs`` are read from there.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layover.functions.values import is_in
from layover.operators.frames import run_concurrently, empty, union_all
from layover.sinks.folders import HadoopPath, generate_unique_name
from layover.sinks.packs import BATCH_COLUMN, ConcurrentWriteError, PackStore

# Log checkpoint interval. A checkpoint manifest includes all changes since the last one, so a long log needs few reads.
RECAP_EVERY = 256

# Maps a table name to the batch's output directory for that table.
TablePathResolver = Callable[[str], str]


@dataclass(frozen=True)
class Batch:
    """A set of rows published together, described by its directory in each table and the publisher's metadata."""

    name: str
    folders: Mapping[str, str]
    notes: Mapping


@dataclass(frozen=True)
class VersionChange:
    """A commit log entry recording the batch that a version added or rolled back."""

    version: int
    batch: Batch
    is_rollback: bool = False


@dataclass(frozen=True)
class LakeSnapshot:
    """A view of a lake's tables restricted to a set of batches, usually those of one version."""

    root: HadoopPath
    batches: tuple[Batch, ...]

    def has(self, table: str) -> bool:
        return any(table in batch.folders for batch in self.batches)

    def batch_ids(self, table: str) -> list[str]:
        """Return the IDs of the batch directories written to a table. Adopted batches have no ID."""
        folders = [batch.folders.get(table, "") for batch in self.batches]
        return [
            folder.removeprefix(f"{BATCH_COLUMN}=")
            for folder in folders
            if folder.startswith(BATCH_COLUMN)
        ]

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table in schema column order, listing only this snapshot's batch directories or packs, if any."""
        read_schema = (
            schema
            if BATCH_COLUMN in schema.names
            else StructType([*schema]).add(BATCH_COLUMN, "string")
        )
        scans = self._scans(table, lambda: self.root.spark.read.schema(read_schema))
        return (
            union_all(scan.to(schema) for scan in scans)
            if scans
            else empty(self.root.spark, schema)
        )

    def read_text(self, table: str, partition: str) -> DataFrame:
        """Read a table ingested from CSV files, using the merged schema of all the files."""
        scans = self._scans(
            table, lambda: self.root.spark.read.option("mergeSchema", True)
        )
        canonical_names = {
            name.lower(): name for scan in scans for name in scan.columns
        } | {partition: partition}
        names = [name for name in canonical_names.values() if name != BATCH_COLUMN]
        return self.read(
            table, StructType([StructField(name, StringType()) for name in names])
        )

    def _scans(
        self, table: str, make_reader: Callable[[], DataFrameReader]
    ) -> list[DataFrame]:
        folders = [
            batch.folders[table] for batch in self.batches if table in batch.folders
        ]
        adopted_paths = [
            folder for folder in folders if not folder.startswith(BATCH_COLUMN)
        ]
        adopted_dfs = [
            make_reader().parquet(path).withColumn(BATCH_COLUMN, F.lit(path))
            for path in adopted_paths
        ]
        batch_ids = self.batch_ids(table)
        return (
            [*adopted_dfs, *PackStore(self.root, table).scans(batch_ids, make_reader())]
            if batch_ids
            else adopted_dfs
        )


class VersionedLake:
    """A set of tables under one root directory that are versioned together. Version 0 is the empty lake."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = HadoopPath(spark, root)
        self.manifests = self.root / "_versions"
        self._log: list[VersionChange] = []

    def exists(self) -> bool:
        return self.manifests.exists()

    def log(self) -> list[VersionChange]:
        """Return the commit log, oldest first. Only manifests not already cached by this instance are read."""
        while changes := self._next_changes():
            self._log += [
                change for change in changes if change.version > len(self._log)
            ]
        return list(self._log)

    def at(self, version: int | None = None) -> LakeSnapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        log, active_batches = self.log(), {}
        if version is not None and not 0 <= version <= len(log):
            raise ValueError(f"there is no version {version}; the latest is {len(log)}")
        for change in log[:version]:
            if change.is_rollback:
                del active_batches[change.batch.name]
            else:
                active_batches[change.batch.name] = change.batch
        return LakeSnapshot(self.root, tuple(active_batches.values()))

    def publish(
        self,
        name: str,
        write: Callable[[TablePathResolver], object],
        notes: Mapping | None = None,
    ) -> int:
        """Publish the output of ``write`` as the next version, and return the latest version.

        ``write`` is skipped if the latest version already contains a batch with this name. Each attempt uses new
        directories, so files orphaned by an interrupted attempt belong to no version. ``notes`` must be JSON
        serializable and is committed with the rows. A batch with neither rows nor notes creates no version.
        """
        folder = f"{BATCH_COLUMN}={generate_unique_name()}"
        requested_tables = set()

        def resolve_table_path(table: str) -> str:
            requested_tables.add(table)
            return f"{self.root.uri}/{table}/{folder}"

        def write_batch() -> dict[str, str]:
            write(resolve_table_path)
            return {
                table: folder
                for table in sorted(requested_tables)
                if (self.root / table / folder).exists()
            }

        return self._add(name, write_batch, notes)

    def publish_dates(
        self, tables: Mapping[str, DataFrame], date_col: Column, days: Sequence[date]
    ) -> int:
        """Publish one version per date, using the date as the batch name, and return the latest version.

        Each table is read once and all its dates are written in one pass. Manifests are then committed in the given
        order, so a crash leaves the earlier versions complete. Dates already in the lake or without rows are skipped.
        """
        latest_version, prefix = len(self.log()), f"{generate_unique_name()}-"
        published_names = {batch.name for batch in self.at(latest_version).batches}
        days = [
            day for day in dict.fromkeys(days) if day.isoformat() not in published_names
        ]
        if not days:
            return latest_version

        def write_table(table: str, df: DataFrame) -> None:
            dated_df = df.withColumn(BATCH_COLUMN, date_col).filter(
                is_in(BATCH_COLUMN, days)
            )
            batch_id = F.concat(F.lit(prefix), F.col(BATCH_COLUMN).cast("string"))
            output_df = dated_df.hint("rebalance", BATCH_COLUMN).withColumn(
                BATCH_COLUMN, batch_id
            )
            output_df.write.mode("append").partitionBy(BATCH_COLUMN).parquet(
                (self.root / table).uri
            )

        self._open()
        run_concurrently(
            self.root.spark,
            [partial(write_table, table, df) for table, df in tables.items()],
        )
        for name in map(date.isoformat, days):
            folder = f"{BATCH_COLUMN}={prefix}{name}"
            if folders := {
                table: folder
                for table in sorted(tables)
                if (self.root / table / folder).exists()
            }:
                self.log()
                latest_version = self._commit(
                    VersionChange(latest_version + 1, Batch(name, folders, {}))
                )
        return latest_version

    def adopt(self, name: str, paths: Mapping[str, str]) -> int:
        """Publish existing Parquet tables as a batch without copying them. They must never change afterwards."""
        qualified_paths = {
            table: HadoopPath(self.root.spark, path).qualified()
            for table, path in paths.items()
        }
        if any(
            f"{path}/".startswith(f"{self.root.qualified()}/")
            for path in qualified_paths.values()
        ):
            raise ValueError(
                "tables to adopt must lie outside the lake, whose own tables grow"
            )
        return self._add(name, lambda: qualified_paths, None)

    def roll_back(self, name: str) -> int:
        """Publish a version that removes the named batch, unless already rolled back, and return the latest version."""
        log = self.log()
        last_change = next(
            (change for change in reversed(log) if change.batch.name == name), None
        )
        if last_change is None:
            raise ValueError(f"no version has a batch named {name!r}")
        return (
            len(log)
            if last_change.is_rollback
            else self._commit(
                VersionChange(len(log) + 1, last_change.batch, is_rollback=True)
            )
        )

    def _add(
        self,
        name: str,
        prepare_folders: Callable[[], Mapping[str, str]],
        notes: Mapping | None,
    ) -> int:
        latest_version = len(self.log())
        if any(batch.name == name for batch in self.at(latest_version).batches):
            return latest_version
        self._open()
        batch = Batch(name, prepare_folders(), notes or {})
        return (
            self._commit(VersionChange(latest_version + 1, batch))
            if batch.folders or batch.notes
            else latest_version
        )

    def _open(self) -> None:
        if not self.exists() and self.root.names():
            raise ValueError(
                f"{self.root.uri} holds tables without versions; adopt them into a new lake instead"
            )
        # Once this directory exists, readers rely on the manifests, even while the first batch is still being written.
        self.manifests.make_folder()

    def _commit(self, change: VersionChange) -> int:
        prior_changes = (
            []
            if change.version % RECAP_EVERY
            else self._log[change.version - RECAP_EVERY : change.version - 1]
        )
        existing_changes, file = self._manifest(change.version)
        if existing_changes or not file.create(
            json.dumps([asdict(entry) for entry in (*prior_changes, change)])
        ):
            raise ConcurrentWriteError(
                f"version {change.version} of {self.root.uri} was published by another writer"
            )
        return change.version

    def _next_changes(self) -> list[VersionChange]:
        version = len(self._log)
        return (
            self._manifest(version - version % RECAP_EVERY + RECAP_EVERY)[0]
            or self._manifest(version + 1)[0]
        )

    def _manifest(self, version: int) -> tuple[list[VersionChange], HadoopPath]:
        """Return a version's manifest entries and path, or an empty list and the path to write if it is uncommitted.

        Without atomic writes, a crash can leave a truncated file. Invalid JSON is skipped for the next attempt's file.
        """
        for attempt in count():
            file = self.manifests / f"{version:010d}.{attempt}.json"
            if not file.exists():
                return [], file
            try:
                entries = json.loads(file.read())
            except ValueError:
                continue
            return [
                VersionChange(
                    entry["version"], Batch(**entry["batch"]), entry["is_rollback"]
                )
                for entry in entries
            ], file
