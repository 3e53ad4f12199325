"""Table write modes used by jobs: append, partitioned append, partition overwrite and merge."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layover.functions.values import is_in
from layover.operators.frames import cached, run_concurrently, empty
from layover.sinks.folders import HadoopPath, ScratchDir

ROWS_PER_FILE = 4_000_000


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table in schema column order, including partition columns. A missing table is read as empty."""
    if not HadoopPath(spark, path).exists():
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def append(
    rows: DataFrame, path: str, files: int = 1, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Append a batch to an unpartitioned table and return its row count. An empty batch writes nothing.

    A regular batch produces at most ``files`` files. For a backfill, the file count scales with the row count so the
    write is not bottlenecked on a few tasks. The rows are counted before writing, so cache the upstream DataFrame.
    """
    count = rows.count()
    if count:
        rows.repartition(max(files, math.ceil(count / rows_per_file))).write.mode(
            "append"
        ).parquet(path)
    return count


def _rebalance_by_partition(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance so that small partitions produce one file each and large ones are split across tasks by size."""
    return rows.hint("rebalance", partition)


def append_partitioned(
    rows: DataFrame, path: str, partition: str, sources: DataFrame | None = None
) -> bool:
    """Append a batch to a partitioned table and return whether it had rows. An empty batch writes nothing.

    To avoid caching expensive ``rows``, pass a cheap ``sources`` DataFrame that is empty if and only if ``rows`` is.
    """
    if (rows if sources is None else sources).isEmpty():
        return False
    _rebalance_by_partition(rows, partition).write.mode("append").partitionBy(
        partition
    ).parquet(path)
    return True


def overwrite_partitions(rows: DataFrame, path: str, *partition: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite), without repartitioning."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition).parquet(path)


def replace_partitions(
    rows: DataFrame, path: str, partition: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the partitions present in ``rows``, rebalancing to avoid small files, and return the stored table."""
    output_df = _rebalance_by_partition(rows, partition)
    if sort_by:
        output_df = output_df.sortWithinPartitions(partition, *sort_by)
    overwrite_partitions(output_df, path, partition)
    return read_table(rows.sparkSession, path, rows.schema)


def overwrite_with_quarantine(
    rows: DataFrame,
    path: str,
    partition: str,
    rejects: DataFrame,
    quarantine: str,
    rejects_partition: str,
) -> DataFrame:
    """Overwrite partitions of a cleaned table and its quarantine table concurrently, and return the cleaned table."""
    writes = [
        partial(replace_partitions, rows, path, partition),
        partial(replace_partitions, rejects, quarantine, rejects_partition),
    ]
    return run_concurrently(rows.sparkSession, writes)[0]


def append_new(rows: DataFrame, path: str, keys: Sequence[str], partition: str) -> bool:
    """Append the rows whose keys are not already in the table, and return whether any were written.

    The operation is idempotent. Only the partitions present in ``rows`` are read.
    """
    with cached(rows):
        stored_keys = (
            _read_matching_partitions(rows, path, partition).select(*keys).distinct()
        )
        return append_partitioned(
            rows.join(stored_keys, list(keys), "left_anti").select(*rows.columns),
            path,
            partition,
        )


def _read_matching_partitions(rows: DataFrame, path: str, partition: str) -> DataFrame:
    """Read the stored partitions present in ``rows``. The collect is small: one value per partition directory."""
    partition_values = [row[0] for row in rows.select(partition).distinct().collect()]
    return read_table(rows.sparkSession, path, rows.schema).filter(
        is_in(partition, partition_values)
    )


def merge(
    batch: DataFrame,
    path: str,
    partition: str,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch by applying ``combine`` to its union with the affected partitions and rewriting them.

    ``combine`` must reduce rows to one per key regardless of order and duplicates, which makes the upsert idempotent.
    The partition column must be determined by the key and must not be null.
    """
    recover_pending_rewrites(batch.sparkSession, path, partition, batch.schema)
    with cached(batch):
        merged_df = combine(
            _read_matching_partitions(batch, path, partition).unionByName(batch)
        )
        rewrite_partitions(merged_df.select(*batch.columns), path, partition)


def overwrite_date_partitions(
    rows: DataFrame,
    path: str,
    partition: str,
    dates: Iterable[date],
    in_order: bool = False,
) -> None:
    """Overwrite the partitions for ``dates`` with ``rows``, which may be derived from those same partitions.

    An existing partition with no new rows is truncated, which removes stale keys. Other dates are left untouched.
    Set ``in_order`` to skip the shuffle when the rows are already ordered by date.
    """
    spark = rows.sparkSession
    existing_folders = {f"{partition}={day.isoformat()}" for day in dates} & set(
        HadoopPath(spark, path).names()
    )
    if not existing_folders:
        overwrite_partitions(
            rows if in_order else _rebalance_by_partition(rows, partition),
            path,
            partition,
        )
        return
    for folder in existing_folders - rewrite_partitions(
        rows, path, partition, in_order=in_order
    ):
        empty(spark, rows.drop(partition).schema).write.mode("overwrite").parquet(
            f"{path}/{folder}"
        )


def rewrite_partitions(
    rows: DataFrame,
    path: str,
    partition: str,
    sort_by: Sequence[str] = (),
    in_order: bool = False,
) -> set[str]:
    """Overwrite partitions with rows derived from those same partitions, and return their directory names.

    Spark deletes the old partition directory before moving the new one in, so a crash between the two steps would
    lose the only copy. The new rows are therefore first staged in a hidden directory under the table, from which
    :func:`recover_pending_rewrites` can retry the swap.
    """
    staging_dir = ScratchDir(HadoopPath(rows.sparkSession, path) / "_rewrites")
    sorted_df = (
        rows if in_order else _rebalance_by_partition(rows, partition)
    ).sortWithinPartitions(partition, *sort_by)
    sorted_df.write.partitionBy(partition).parquet((staging_dir / "rows").uri)
    (staging_dir / "complete").touch()
    _swap_in(staging_dir, path, partition, rows.schema)
    folders = {
        name
        for name in (staging_dir / "rows").names()
        if name.startswith(f"{partition}=")
    }
    staging_dir.discard()
    return folders


def recover_pending_rewrites(
    spark: SparkSession, path: str, partition: str, schema: StructType
) -> None:
    """Apply any rewrites that an earlier run fully staged but did not swap in."""
    rewrites_dir = HadoopPath(spark, path) / "_rewrites"
    for name in rewrites_dir.names():
        staging_dir = rewrites_dir / name
        if (staging_dir / "complete").exists() and not (
            staging_dir / "applied"
        ).exists():
            _swap_in(staging_dir, path, partition, schema)


def _swap_in(
    staging_dir: HadoopPath, path: str, partition: str, schema: StructType
) -> None:
    overwrite_partitions(
        read_table(staging_dir.spark, (staging_dir / "rows").uri, schema),
        path,
        partition,
    )
    (staging_dir / "applied").touch()
