"""Load dated folders of GTFS schedule files into one raw table per file name, versioned by ``partition_date``."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.values import day
from layover.ingest import csv_tables, layout
from layover.operators.frames import run_concurrently
from layover.sinks.folders import HadoopPath
from layover.sinks.tables import overwrite_partitions
from layover.sources import landing

log = logging.getLogger(__name__)

TABLES = tuple(schemas.SCHEDULE_SCHEMAS)
PARTITION_COLUMN = "partition_date"


def build_file_inventory(
    files: DataFrame, tables: Sequence[str] = TABLES, sizes: bool = True
) -> DataFrame:
    """Return one row per snapshot folder and table, showing whether the file exists and its size.

    If ``sizes`` is false, only paths are read and existing files are reported as zero bytes.
    """
    size = (F.octet_length("content") if sizes else F.lit(0)).cast("long")
    size_by_table = {
        table: F.max(F.when(F.col("file_name") == f"{table}.txt", size))
        for table in tables
    }
    entries = [
        F.struct(
            F.lit(table).alias("table_name"), size_by_table[table].alias("size_bytes")
        )
        for table in tables
    ]
    return (
        landing.snapshot_files(files)
        .groupBy("root", "folder", PARTITION_COLUMN)
        .agg(F.array(*entries).alias("entries"))
        .select("root", "folder", PARTITION_COLUMN, F.inline("entries"))
        .withColumns(
            {
                "valid_date": day(PARTITION_COLUMN).isNotNull(),
                "present": F.isnotnull("size_bytes"),
            }
        )
        .select(
            "root",
            "folder",
            "table_name",
            PARTITION_COLUMN,
            "valid_date",
            "present",
            "size_bytes",
        )
    )


def _log_missing_files(files: DataFrame, tables: Sequence[str]) -> None:
    missing_df = build_file_inventory(files, tables, sizes=False).filter(
        ~F.col("present")
    )
    summary_df = missing_df.groupBy("table_name").agg(
        F.count("*"), F.min(F.concat_ws("/gtfs/", "root", "folder"))
    )
    for table, count, example_path in summary_df.collect():
        log.warning(
            "skipping %s.txt in %d snapshot folders that lack it, such as %s",
            table,
            count,
            example_path,
        )


def load_history(
    files: DataFrame,
    root: layout.Root,
    tables: Sequence[str] = TABLES,
    tally: csv_tables.CountCallback | None = None,
) -> None:
    """Append every landed snapshot to the tables under ``root``. Missing files are logged and skipped.

    This load is not idempotent: existing data is not checked, so a rerun appends duplicates.
    """
    load = partial(
        csv_tables.append_tables,
        landing.schedule_files(files, tables),
        root,
        PARTITION_COLUMN,
        tally=tally,
    )
    run_concurrently(
        files.sparkSession, [load, partial(_log_missing_files, files, tables)]
    )


def list_stored_versions(spark: SparkSession, path: str) -> set[str]:
    """Return a table's fully loaded versions, excluding any whose load started but did not finish."""
    table_path = HadoopPath(spark, path)
    incomplete_versions = set((table_path / "_load_started").names()) - set(
        (table_path / "_load_finished").names()
    )
    return (
        set(layout.list_partition_values(spark, path, PARTITION_COLUMN))
        - incomplete_versions
    )


def filter_new_version_files(
    files: DataFrame, stored_versions: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return dated snapshot files for the tables in ``stored_versions``, excluding versions already stored."""
    is_stored = F.concat_ws("/", "table_name", PARTITION_COLUMN).isin(
        [
            f"{table}/{version}"
            for table, versions in stored_versions.items()
            for version in versions
        ]
    )
    return landing.schedule_files(files, stored_versions).filter(
        landing.is_dated_snapshot() & day(PARTITION_COLUMN).isNotNull() & ~is_stored
    )


def load_new_versions(
    files: DataFrame, root: str, tables: Sequence[str] = TABLES
) -> dict[str, set[str]]:
    """Incrementally load missing dated snapshots and return the versions added to each table.

    This load is idempotent: stored versions are left untouched, so a rerun writes nothing. Marker files are written
    before and after each version is loaded, so a version left incomplete by an interrupted run is reloaded in full.
    """
    spark = files.sparkSession
    existing_versions = {
        table: list_stored_versions(spark, f"{root}/{table}") for table in tables
    }
    new_files_df = filter_new_version_files(files, existing_versions)
    pending_versions = (
        new_files_df.select("table_name", PARTITION_COLUMN).distinct().collect()
    )

    def write_versions(table: str, df: DataFrame) -> None:
        table_path = HadoopPath(spark, f"{root}/{table}")
        versions = [version for name, version in pending_versions if name == table]
        for version in versions:
            (table_path / "_load_started" / version).touch()
        overwrite_partitions(df, table_path.uri, PARTITION_COLUMN)
        for version in set(versions) & set(
            layout.list_partition_values(spark, table_path.uri, PARTITION_COLUMN)
        ):
            (table_path / "_load_finished" / version).touch()

    csv_tables.write_tables(new_files_df, root, PARTITION_COLUMN, write_versions)
    return {
        table: list_stored_versions(spark, f"{root}/{table}") - existing_versions[table]
        for table in tables
    }
