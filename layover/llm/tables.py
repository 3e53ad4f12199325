"""DataFrame transformations shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.operators.frames import Workspace

# Broadcast limit for rows of one or two longs, which amounts to a hash table of a few tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def with_row_id(workspace: Workspace, df: DataFrame) -> DataFrame:
    """Add a unique ``_row`` id and materialize the result, so rows with null or duplicate ids can be distinguished."""
    return workspace.keep(df.withColumn("_row", F.monotonically_increasing_id()))


def text_hash() -> Column:
    """Return a hash of ``text`` that, together with ``doc_id``, identifies a document across scans."""
    return F.xxhash64(F.col("text").cast("string"))


def broadcast_if_small(keys_df: DataFrame) -> DataFrame:
    """Broadcast a small materialized key table to avoid shuffling the texts. Larger tables use a shuffle join."""
    return F.broadcast(keys_df) if keys_df.count() <= MAX_BROADCAST_KEYS else keys_df


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_source: Column
) -> DataFrame:
    """Left-join a materialized lookup table with one row per key, whose ``uses`` column counts the rows with that key.

    Spark broadcasts the table if its files are small. Otherwise, skew is handled by salting hot keys with a hash of
    ``salt_source``. A hot key has over 0.1% of all uses, so there are at most 1,000 of them and they can be broadcast.
    """
    rows_per_salt = max(1000, (lookup_df.agg(F.sum("uses")).first()[0] or 0) // 1000)
    lookup_df = lookup_df.withColumn(
        "_parts", F.ceil(F.col("uses") / rows_per_salt)
    ).drop("uses")
    hot_keys = F.broadcast(lookup_df.filter("_parts > 1").select(join_key, "_parts"))
    salt = F.pmod(F.xxhash64(salt_source), F.coalesce("_parts", F.lit(1)))
    salted_df = (
        df.join(hot_keys, join_key, "left").withColumn("_part", salt).drop("_parts")
    )
    replicated_df = lookup_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    ).drop("_parts")
    return salted_df.join(replicated_df, [join_key, "_part"], "left").drop("_part")


def tiled_join(
    workspace: Workspace,
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    tile_size: int,
) -> DataFrame:
    """Inner-join two materialized tables, salting keys that are skewed on either side.

    Both sides of a hot key are split into salt buckets of about ``tile_size`` rows, and each pair of buckets is a tile.
    No task has to buffer a key's entire left or right side, or pair more than one tile's rows for it.
    """
    on, salt_cols = list(on), ["_left_part", "_right_part"]
    counts = [
        df.groupBy(*on).agg(F.ceil(F.count("*") / tile_size).alias(name))
        for df, name in zip((left, right), salt_cols)
    ]
    hot_keys = broadcast_if_small(
        workspace.keep(counts[0].join(counts[1], on).filter(F.greatest(*salt_cols) > 1))
    )

    def add_salts(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        with_salt_counts = df.join(hot_keys, on, "left").fillna(1, salt_cols)
        salted_df = with_salt_counts.withColumn(
            salt_col, F.pmod(F.xxhash64(*df.columns), F.col(salt_col))
        )
        return salted_df.withColumn(
            other_salt_col, F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1))
        )

    return (
        add_salts(left, *salt_cols)
        .join(add_salts(right, *reversed(salt_cols)), [*on, *salt_cols])
        .drop(*salt_cols)
    )


def filter_documents_by_keys(
    documents: DataFrame, keys_df: DataFrame, how: str
) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join on materialized ``(doc_id, text_hash)`` keys."""
    lookup_df = broadcast_if_small(
        keys_df.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    join_key = F.struct(
        documents["doc_id"].alias("doc_id"), text_hash().alias("text_hash")
    )
    return documents.join(lookup_df, join_key == lookup_df["key"], how)


def with_running_totals(
    workspace: Workspace,
    df: DataFrame,
    order_by: Sequence[Column],
    group_by: Sequence[str] = (),
    **measures: Column,
) -> DataFrame:
    """Add a running total of each measure, including the current row, within each ``group_by`` group.

    To avoid processing a whole group in one task, rows are range-partitioned and each partition's sums are offset by
    the totals of the preceding partitions. ``order_by`` must have no ties.
    """
    ranged_df = df.withColumns(measures).repartitionByRange(*group_by, *order_by)
    ranged_df = workspace.keep(
        ranged_df.withColumns(
            {"_range": F.spark_partition_id(), "_group": F.struct(F.lit(0), *group_by)}
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = ranged_df.groupBy("_group", "_range").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = totals.select(
        "_group",
        "_range",
        *[F.sum(name).over(offset_window).alias(f"_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.coalesce(f"_{name}", F.lit(0)) + F.sum(name).over(running_window)
        for name in measures
    }
    # Without groups there is at most one offset row per shuffle partition, so broadcasting is safe.
    joined_df = ranged_df.join(
        offsets if group_by else F.broadcast(offsets), ["_group", "_range"]
    )
    return joined_df.withColumns(running_totals).drop(
        "_group", "_range", *[f"_{name}" for name in measures]
    )
