"""Time-independent analysis of the timetable graph. Each public function takes the cleaned calls of one snapshot."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.analytics.timetable import collect_in_stop_order
from layover.operators.frames import materialized
from layover.operators.graphs import page_rank

_WORD_BITS = 64


def get_stop_sequences(calls: DataFrame) -> DataFrame:
    """Return each distinct sequence of ``stops`` with the number of ``trips`` that serve it."""
    return (
        calls.filter(F.isnotnull("stop_id"))
        .groupBy("trip_id")
        .agg(collect_in_stop_order("stop_id")["stop_id"].alias("stops"))
        .groupBy("stops")
        .agg(F.min("trip_id").alias("pattern"), F.count("*").alias("trips"))
    )


def compute_stop_importance(calls: DataFrame) -> DataFrame:
    """Compute each stop's PageRank ``score``. Edges link consecutive distinct stops and are weighted by trip count."""
    pattern_stops = materialized(get_stop_sequences(calls)).select(
        "*", F.posexplode("stops").alias("position", "source")
    )
    hops = pattern_stops.withColumn(
        "target", F.get("stops", F.col("position") + 1)
    ).filter(F.col("source") != F.col("target"))
    edges = hops.groupBy("source", "target").agg(F.sum("trips").alias("weight"))
    return page_rank(
        pattern_stops.select(F.col("source").alias("node")).distinct(), edges
    ).withColumnRenamed("node", "stop_id")


def _expand_reach(pattern_stops: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Extend reachability by one ride: union each stop's bitmap with those of its downstream stops on every pattern.

    In a reverse scan of a pattern, a word's cumulative OR changes only at positions that contain that word. Each value
    is then backfilled to the preceding positions, stopping at the next one that contains the word.
    """
    reverse_window = Window.partitionBy("pattern", "word").orderBy(F.desc("position"))
    downstream_bitmaps = (
        pattern_stops.join(bitmaps, "stop_id")
        .select(
            "pattern",
            "word",
            F.bit_or("bits")
            .over(reverse_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("bits"),
            F.sequence(
                F.lead("position", 1, -1).over(reverse_window) + 1, "position"
            ).alias("positions"),
        )
        .withColumn("position", F.explode("positions"))
    )
    return (
        downstream_bitmaps.join(pattern_stops, ["pattern", "position"])
        .groupBy("stop_id", "word")
        .agg(F.bit_or("bits").alias("bits"))
    )


def count_reachable_stops(calls: DataFrame, max_rides: int = 3) -> DataFrame:
    """Return the exact number of other stops reachable from each stop ``within_1``, ``within_2``, etc. rides.

    Reachable sets are stored as sparse bitmaps, one row per 64-bit word, to avoid enumerating stop pairs. Stops are
    numbered by pattern so that stops reached together share words.
    """
    pattern_stops = materialized(
        get_stop_sequences(calls).select(
            "pattern", F.posexplode("stops").alias("position", "stop_id")
        )
    )
    indexed_stops = (
        pattern_stops.groupBy("stop_id")
        .agg(F.min("pattern").alias("pattern"))
        .sort("pattern", "stop_id")
        .withColumn("number", F.monotonically_increasing_id())
    )
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.pmod("number", F.lit(_WORD_BITS)).cast("int"),
    )
    bitmaps = materialized(
        indexed_stops.select(
            "stop_id", F.shiftright("number", 6).alias("word"), bit_mask.alias("bits")
        )
    )

    all_counts = None
    for num_rides in range(1, max_rides + 1):
        bitmaps = _expand_reach(pattern_stops, bitmaps)
        if num_rides < max_rides:
            bitmaps = materialized(bitmaps)
        reachable_counts = bitmaps.groupBy("stop_id").agg(
            (F.sum(F.bit_count("bits")) - 1).alias(f"within_{num_rides}")
        )
        all_counts = (
            reachable_counts
            if all_counts is None
            else all_counts.join(reachable_counts, "stop_id")
        )
    return all_counts
