"""Operators on the ordered rows of a key that avoid shuffling the whole key into one task.

Rows are split into *chunks*, such as one per vehicle and day. Windows run within a chunk, and only the rows at chunk
boundaries are combined per key. The chunk expression must be non-decreasing in sort order, and keys must not be null.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.times import bucket


def _pack_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Select the keys, the chunk and a struct of all non-key columns that sorts by ``order_by``."""
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    return df.select(
        *keys, chunk.alias("_chunk"), F.struct(*order_by, *other_columns).alias("_row")
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], chunk: Column
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the adjacent rows of the same key, or null where there is none."""
    # Filter nulls up front. The join would otherwise push different filters to each side, preventing shuffle reuse.
    keys_not_null = reduce(and_, map(F.isnotnull, [*keys, "_chunk"]))
    packed = (
        _pack_rows(df, keys, order_by, chunk)
        .filter(keys_not_null)
        .repartition(*keys, "_chunk")
    )

    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    boundaries = (
        packed.groupBy(*keys, "_chunk")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
        .select(
            *keys,
            "_chunk",
            F.lag("_last").over(key_window).alias("_before"),
            F.lead("_first").over(key_window).alias("_after"),
        )
    )

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(
        *[f"_row.{name}" for name in order_by]
    )
    return (
        packed.withColumns(
            {
                "_lag": F.lag("_row").over(chunk_window),
                "_lead": F.lead("_row").over(chunk_window),
            }
        )
        .join(boundaries, [*keys, "_chunk"])
        .select(
            *keys,
            "_row.*",
            F.coalesce("_lag", "_before").alias("previous"),
            F.coalesce("_lead", "_after").alias("next"),
        )
    )


def find_chains(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    chunk: Column,
    is_linked: Callable[[Column, Column], Column],
    chain_filter: Column | None = None,
) -> DataFrame:
    """Return the keys, ``first`` and ``last`` row and ``size`` of each maximal chain of linked rows (gaps and islands).

    ``is_linked`` receives two adjacent rows as structs. ``order_by`` must be unique within a key. Rows are sorted once,
    and only chain endpoints are retained. ``chain_filter`` is a predicate on the result, applied early to chains that
    do not touch a chunk boundary.
    """
    chain_filter = F.lit(True) if chain_filter is None else chain_filter
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_order")

    def get_end_value(name: str) -> Column:
        return F.when(F.col("_closes"), F.col(name)).otherwise(
            F.lead(name).over(chunk_window)
        )

    segments = (
        _pack_rows(df, keys, [order_by], chunk)
        .repartition(*keys, "_chunk")
        .withColumn("_order", F.col("_row")[order_by])
        .withColumns(
            {
                "_lag": F.lag("_row").over(chunk_window),
                "_place": F.row_number().over(chunk_window).cast("long"),
            }
        )
        .withColumn(
            "_opens", ~F.coalesce(is_linked(F.col("_lag"), F.col("_row")), F.lit(False))
        )
        .withColumn("_next_opens", F.lead("_opens").over(chunk_window))
        .withColumns(
            {
                "_closes": F.coalesce("_next_opens", F.lit(True)),
                "_at_end": F.isnull("_next_opens"),
            }
        )
        .filter(F.col("_opens") | F.col("_closes"))
        .withColumns(
            {
                "last": get_end_value("_row"),
                "size": get_end_value("_place") - F.col("_place") + 1,
                "_at_edge": get_end_value("_at_end") | (F.col("_place") == 1),
            }
        )
        .filter("_opens")
        .select(
            *keys,
            "_chunk",
            "_place",
            F.col("_row").alias("first"),
            "last",
            "size",
            "_at_edge",
        )
        .filter(F.col("_at_edge") | chain_filter)
    )

    # Merge segments at chunk boundaries per key. Interior segments are complete and stay partitioned by chunk.
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(f"first.{order_by}")
    continues_chain = (
        F.isnull("_lane")
        & (F.col("_place") == 1)
        & is_linked(F.col("_lag"), F.col("first"))
    )
    return (
        segments.withColumn("_lane", F.when(~F.col("_at_edge"), F.col("_chunk")))
        .withColumn("_lag", F.lag("last").over(merge_window))
        .withColumn("_breaks", ~F.coalesce(continues_chain, F.lit(False)))
        .withColumn(
            "_chain",
            F.count_if("_breaks").over(
                merge_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*keys, "_lane", "_chain")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
        )
        .drop("_lane", "_chain")
        .filter(chain_filter)
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: Column,
    valid_from: str,
    valid_to: str,
    width: int,
) -> DataFrame:
    """Join each event to the most recent state of its key that is still valid at ``event_time``, in seconds.

    A state is valid from ``valid_from`` to ``valid_to`` inclusive, or until the key's next state begins. States must be
    unique per key and ``valid_from``. Both sides are split into time buckets of ``width`` seconds, so an event is
    compared only with the states in its bucket and matches at most one. Unmatched events get null state columns.
    """
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(valid_from)
    intervals = (
        states.withColumn(
            "_bucket",
            F.explode(F.sequence(bucket(valid_from, width), bucket(valid_to, width))),
        )
        .withColumn(
            valid_to, F.least(valid_to, F.lead(valid_from).over(bucket_window) - 1)
        )
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    key_conditions = [F.col(key) == F.col(f"_{key}") for key in keys]
    time_conditions = [
        bucket(event_time, width) == F.col("_bucket"),
        event_time.between(F.col(valid_from), F.col(valid_to)),
    ]
    return events.join(intervals, key_conditions + time_conditions, "left").drop(
        "_bucket", valid_from, valid_to, *[f"_{key}" for key in keys]
    )
