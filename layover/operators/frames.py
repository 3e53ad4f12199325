"""Helpers for transforming, caching and materializing DataFrames, and for running actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover.sinks.folders import HadoopPath, ScratchDir, get_shared_root, work_folder

T = TypeVar("T")

# Typical size of a Parquet row group, the smallest unit a task can read.
SPLIT_BYTES = 128 << 20


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def with_computed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters do not recompute them.

    With a plain ``withColumn``, predicate pushdown inlines the expression at every reference. Passing the values
    through a single-row generator blocks the pushdown, so each is evaluated once.
    """
    computed_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select(
        *[name for name in rows.columns if name not in columns],
        F.inline(F.array(computed_struct))
    )


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a table of payloads or files across all cores if it is too small to yield one input split per core.

    Spark sizes tasks by compressed bytes, and parsing a payload costs far more than shuffling it. Larger tables and
    streaming DataFrames are returned unchanged.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if (
        rows.isStreaming
        or rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        >= parallelism * SPLIT_BYTES
    ):
        return rows
    return rows.repartition(parallelism)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within a ``with`` block. Lineage is preserved, so lost partitions can be recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialized(rows: DataFrame) -> DataFrame:
    """Eagerly write a DataFrame to the cluster's shared storage and read it back.

    This truncates lineage in a way that survives executor loss. It also gives the planner accurate size statistics,
    so later joins broadcast the result only if it is small.
    """
    return _materialize(rows, work_folder(rows.sparkSession, "step"))


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """Context manager that stores a job's intermediate tables in a scratch directory and deletes it on exit.

    Any result used after the ``with`` block must be ``materialized`` before the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._folder = ScratchDir(HadoopPath(spark, get_shared_root(spark)))
        self._tables: list[tuple[DataFrame, ScratchDir]] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.discard()

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize a DataFrame in the workspace, then drop the intermediate table ``replacing``, if given."""
        table_dir = ScratchDir(self._folder)
        table = _materialize(rows, table_dir.uri)
        self.drop(replacing)
        self._tables.append((table, table_dir))
        return table

    def drop(self, *tables: DataFrame | None) -> None:
        """Delete intermediate tables that are no longer needed."""
        for stored_table, table_dir in self._tables:
            if any(stored_table is table for table in tables):
                table_dir.discard()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs can use cores that large jobs leave idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
