"""Shared logic for loading schedule and weather archive CSV files into raw tables."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover import schemas
from layover.functions.times import bucket
from layover.functions.values import named
from layover.ingest import layout
from layover.ingest.layout import Root, resolve_table_path
from layover.operators.frames import cached, run_concurrently, spread
from layover.sources import csv_files, large_files

log = logging.getLogger(__name__)

# Number of blocks from one file that are grouped together. Larger files are parsed and written by multiple tasks.
BLOCKS_PER_TASK = 128

# Lowercase standard column names for each table.
STANDARD_COLUMNS = {
    **{table: schema.names for table, schema in schemas.SCHEDULE_SCHEMAS.items()},
    layout.WEATHER: ["station", "name", "date"],
}

# Receives one row per block with its loaded record count (``records``), ``table_name`` and ``modified_at``.
CountCallback = Callable[[DataFrame], object]


def has_header() -> Column:
    """Return whether a file's first line looks like a header, regardless of other files.

    A header contains a standard column name for its table, or has no digits (data rows contain IDs, times or
    measurements).
    """
    standard_columns = F.lit(
        [
            f"{table}/{name}"
            for table, names in STANDARD_COLUMNS.items()
            for name in names
        ]
    )
    file_columns = F.transform(
        "names", lambda name: F.concat_ws("/", "table_name", F.lower(F.trim(name)))
    )
    return F.arrays_overlap(standard_columns, file_columns) | ~F.array_join(
        "names", ","
    ).rlike("[0-9]")


def write_tables(
    files: DataFrame,
    root: Root,
    partition: str,
    write_fn: Callable[[str, DataFrame], None],
    keep: Sequence[str] = (),
    tally: CountCallback | None = None,
) -> None:
    """Parse files tagged with a ``table_name`` and partition value, and pass each table's records to ``write_fn``.

    Files are scanned once. Their text blocks are shuffled by partition before parsing, so the parsed records are
    already grouped for writing and need no second shuffle. Tables with no records are skipped.

    Files that satisfy :func:`has_header` are always loaded, regardless of other files. The rest are also loaded,
    unless their first lines would give a table thousands of columns, in which case they are quarantined under ``root``.

    Each record inherits its file's partition value and ``keep`` columns, overriding CSV columns with the same names.
    """
    passthrough_cols = [*keep, partition]
    audit_cols = ["modified_at"] if tally else []
    chunks_df = large_files.chunk_large_files(files).select(
        "table_name", *passthrough_cols, *audit_cols, "content"
    )
    blocks_df = csv_files.blocks(spread(chunks_df)).filter(
        F.col("lines").rlike(r"[^\r\n]")
    )

    def quarantine_headerless_files(table: str) -> None:
        log.warning("setting aside files of %s that seem to have no header", table)
        headerless_df = blocks_df.filter((F.col("table_name") == table) & ~has_header())
        headerless_df.write.mode("append").parquet(
            resolve_table_path(root, f"{layout.QUARANTINE}/csv_{table}")
        )

    def write_table(table: str, column_names: list[str]) -> None:
        table_df = accepted_df.filter(F.col("table_name") == table)
        rebalanced_df = table_df.withColumn(
            "piece", bucket("block", BLOCKS_PER_TASK)
        ).hint("rebalance", partition, "piece")
        data_cols = [
            name for name in column_names if name.lower() not in passthrough_cols
        ]
        write_fn(
            table,
            csv_files.read_columns(
                rebalanced_df, data_cols, keep=passthrough_cols, ignore_case=True
            ),
        )

    with cached(blocks_df):
        columns_by_table, too_wide_tables = csv_files.column_names(
            blocks_df, "table_name", has_header()
        )
        accepted_df = (
            blocks_df.filter(has_header() | ~F.col("table_name").isin(*too_wide_tables))
            if too_wide_tables
            else blocks_df
        )
        actions = [
            partial(write_table, table, names)
            for table, names in columns_by_table.items()
            if names
        ]
        actions += [
            partial(quarantine_headerless_files, table) for table in too_wide_tables
        ]
        if tally:
            record_count = csv_files.record_count().alias("records")
            actions.append(
                partial(
                    tally, accepted_df.select("table_name", "modified_at", record_count)
                )
            )
        run_concurrently(files.sparkSession, actions)


def append_tables(
    files: DataFrame,
    root: Root,
    partition: str,
    keep: Sequence[str] = (),
    tally: CountCallback | None = None,
) -> None:
    """Append each file's records to its table under ``root``."""

    def append(table: str, df: DataFrame) -> None:
        df.write.mode("append").partitionBy(partition).parquet(
            resolve_table_path(root, table)
        )

    write_tables(files, root, partition, append, keep, tally)


def to_cells(df: DataFrame, partition: str) -> DataFrame:
    """Convert any table to a fixed schema: its partition column and ``cells``, the sorted ``name=value`` pairs."""
    pairs = [
        F.concat(F.lit(f"{name}="), named(name))
        for name in sorted(df.columns)
        if name != partition
    ]
    return df.select(partition, F.concat_ws("|", *pairs).alias("cells"))
