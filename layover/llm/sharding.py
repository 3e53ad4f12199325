"""Shards of near-equal bytes that are boxes in the space of the metadata: the leaves of a k-d tree.

A node that is to give n shards is cut along its widest dimension, at the weighted median that leaves n // 2 shards'
worth of its bytes on the left. The texts are read once; the tree is grown over the metadata alone, a level at a time,
with built-in functions only.

A value's coordinate is the share of all bytes that lie at smaller values, so dimensions of any type are comparable.
Rows are strewn by hash over the interval that their value takes up, so a median can cut through a crowded value.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.batches import named, get_non_conflicting_names
from layover.llm.tables import (
    MAX_BROADCAST_KEYS,
    join_lookup_table,
    with_row_id,
    with_running_totals,
    text_hash,
)
from layover.operators.frames import Workspace, materialized

# A median is found in a histogram first, and then among the about so many rows of its bin.
_ROWS_PER_BIN = 20_000
_MIN_BINS = 1024


def _split_oversized_units(work: Workspace, rows: DataFrame, limit: float) -> DataFrame:
    """Where the copies that a row moves with as a ``_unit`` are too many, it moves with its id's, or else alone."""
    for finer in ("_id", "_row"):
        heavy = work.keep(
            rows.groupBy("_unit")
            .agg(F.sum("size").alias("_heavy"))
            .filter(F.col("_heavy") > limit)
        )
        if heavy.isEmpty():
            break
        unit = F.when(F.col("_heavy").isNull(), F.col("_unit")).otherwise(
            F.xxhash64("_unit", finer)
        )
        rows = (
            rows.join(heavy, "_unit", "left").withColumn("_unit", unit).drop("_heavy")
        )
    return rows


def _with_coordinate(
    work: Workspace, points: DataFrame, units: DataFrame, value: str, total: int
) -> DataFrame:
    """Replace a value by the ``middle`` of its interval, and the unit's own place ``x`` in that interval."""
    weights = units.groupBy(F.struct(value).alias("key")).agg(
        F.sum("size").alias("weight")
    )
    intervals = with_running_totals(work, weights, [F.col("key")], upto=F.col("weight"))
    strewn = F.shiftrightunsigned(F.xxhash64("_unit", F.lit(value)), 11) / 2.0**53
    place = F.struct(
        ((F.col("upto") - F.col("weight") / 2) / total).alias("middle"),
        ((F.col("upto") - F.col("weight") * strewn) / total).alias("x"),
    )
    located = points.withColumn("key", F.struct(value)).join(intervals, "key")
    return located.withColumn(value, place).drop("key", "weight", "upto")


def _split_nodes(
    work: Workspace, points: DataFrame, values: Sequence[str], bins: int, shards: int
) -> DataFrame:
    """The next level. A node is the ``shard`` that its range starts with, and the ``span`` of that range."""

    def per_node(rows: DataFrame) -> DataFrame:
        return F.broadcast(rows) if shards <= MAX_BROADCAST_KEYS else rows

    inner = points.filter(F.col("span") > 1)
    widths = [
        F.struct(
            F.max(f"{value}.middle") - F.min(f"{value}.middle"),
            F.lit(-axis).alias("axis"),
        )
        for axis, value in enumerate(values)
    ]
    goal = F.sum("size") * (F.floor(F.max("span") / 2) / F.max("span"))
    nodes = inner.groupBy("shard").agg(
        (-F.array_max(F.array(*widths))["axis"]).alias("axis"), goal.alias("goal")
    )
    x = F.get(F.array(*[f"{value}.x" for value in values]), F.col("axis"))
    placed = inner.join(per_node(nodes), "shard").select(
        "shard", "axis", "goal", "size", x.alias("x")
    )
    placed = placed.withColumn("bin", F.floor(F.col("x") * bins))

    def sum_before(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("shard").orderBy(order)) - F.col(
            "size"
        )

    histogram = placed.groupBy("shard", "goal", "bin").agg(F.sum("size").alias("size"))
    crossing = histogram.withColumn("before", sum_before("bin")).filter(
        (F.col("before") < F.col("goal"))
        & (F.col("goal") <= F.col("before") + F.col("size"))
    )
    near = placed.join(
        per_node(crossing.select("shard", "bin", "before")), ["shard", "bin"]
    )
    near = near.withColumn(
        "right", F.col("before") + sum_before("x") + F.col("size") / 2 > F.col("goal")
    )
    cut = F.coalesce(
        F.min(F.when(F.col("right"), F.col("x"))), (F.max("bin") + 1) / bins
    )
    medians = per_node(near.groupBy("shard", "axis").agg(cut.alias("cut")))

    half = F.shiftright("span", 1)
    right = x >= F.col("cut")
    children = {
        "shard": F.when(right, F.col("shard") + half).otherwise(F.col("shard")),
        "span": F.when(right, F.col("span") - half).otherwise(
            F.greatest(half, F.lit(1))
        ),
    }
    return work.keep(
        points.join(medians, "shard", "left").withColumns(children).drop("axis", "cut"),
        replacing=points,
    )


def assign(
    documents: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
    shards: int | None = None,
    keep: Sequence[str] = ("doc_id",),
    max_group_share: float | None = None,
) -> DataFrame:
    """For each row: its ``keep`` columns, its ``size``, its ``shard`` from 0, and its gapless ``slot`` there, by id.

    The size is the text's UTF-8 bytes, none for null, plus 1. There are as many shards as ``target_bytes`` asks for,
    unless ``shards`` fixes their number. Equal texts always share a shard, as one weighted point at their least
    metadata. So each shard is within about the heaviest such group of the mean, and with too few groups some are empty.
    Where even shards matter more, ``max_group_share`` breaks up the groups that outweigh that share of a shard.

    Null metadata is the least value, and of equally wide dimensions the first is cut. Null and repeated ids keep their
    rows, no rows give none, and the new columns replace kept ones of their names.
    """
    if not dimensions or min(target_bytes, 1 if shards is None else shards) < 1:
        raise ValueError("sharding needs a dimension, and a positive target")
    kept = get_non_conflicting_names(keep, ["size", "shard", "slot"])
    values = [f"_value{axis}" for axis in range(len(dimensions))]
    carried = [f"_kept{number}" for number in range(len(kept))]
    size = (
        F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long")
        + 1
    )
    described = documents.select(
        *map(named, [*kept, *dimensions]), size, "doc_id", text_hash()
    )

    with Workspace(documents.sparkSession) as work:
        rows = with_row_id(
            work, described.toDF(*carried, *values, "size", "_id", "_group")
        )
        count, total, largest = (
            figure or 1
            for figure in rows.agg(F.count("*"), F.sum("size"), F.max("size")).first()
        )
        shards = shards or math.ceil(total / target_bytes)
        rows = rows.withColumn("_unit", F.col("_group"))
        if max_group_share is not None:
            rows = _split_oversized_units(
                work, rows, max(largest, max_group_share * total / shards)
            )
        weights = [F.sum("size").alias("size"), F.count("*").alias("uses")]
        units = work.keep(
            rows.groupBy("_unit").agg(
                *weights, *[F.min(value).alias(value) for value in values]
            )
        )

        points = units
        for value in values:
            points = _with_coordinate(work, points, units, value, total)
        points = work.keep(
            points.withColumns({"shard": F.lit(0), "span": F.lit(shards)})
        )
        for _ in range((shards - 1).bit_length()):
            points = _split_nodes(
                work, points, values, max(_MIN_BINS, count // _ROWS_PER_BIN), shards
            )

        placed = join_lookup_table(
            rows.drop(*values),
            points.select("_unit", "shard", "uses"),
            "_unit",
            F.col("_row"),
        )
        order = [F.col("_id"), F.col("_group"), F.col("_row")]
        slotted = with_running_totals(
            work, placed, order, ["shard"], slot=F.lit(1).cast("long")
        )
        result = materialized(
            slotted.select(*carried, "size", "shard", (F.col("slot") - 1).alias("slot"))
        )
        return result.toDF(*kept, "size", "shard", "slot")


def write(
    documents: DataFrame,
    path: str,
    dimensions: Sequence[str],
    target_bytes: int = 256 << 20,
) -> None:
    """Write the documents to a new folder as one Parquet file per ``shard``, in the order of their slots."""
    placed = assign(documents, dimensions, target_bytes, keep=documents.columns)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
