"""Build a Spark session with the recommended configuration. The jobs also work with any other session."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Unlike Spark's default, this type has Parquet statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even at the cost of an extra shuffle: one route or stop can dominate a feed.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterations and micro-batches reuse generated classes. Keep them cached, including across stream restarts.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build(
    name: str = "layover", local_cores: int | None = None, **conf_overrides: str
) -> SparkSession:
    """Get or create a session on the cluster the job was submitted to, or in local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName(name)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=SPARK_CONF | conf_overrides).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config value for actions that run in this block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # When blocks overlap across threads, only the one that changed the value restores it.
        if previous_value is None:
            spark.conf.unset(name)
        elif previous_value != value:
            spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each write in this block finishes, instead of waiting for garbage collection."""
    return setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def disable_auto_broadcast(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable automatic size-based broadcast joins in this block.

    On-disk size is misleading: repetitive data compresses 100x, and the planner cannot estimate an explode's fan-out.
    """
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins in this block reuse partitioning on a subset of the join keys, shuffling only the other side.

    If every partition of that side is small at runtime, Spark uses a shuffled hash join and sorts neither side.
    """
    with (
        setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"),
        setting(
            spark, "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "64m"
        ),
    ):
        yield


def small_input_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Read tables with several input splits per core in this block.

    In a table written in time order, a short date range is contiguous and would otherwise be read by only a few tasks.
    """
    return setting(
        spark,
        "spark.sql.files.minPartitionNum",
        str(6 * spark.sparkContext.defaultParallelism),
    )
