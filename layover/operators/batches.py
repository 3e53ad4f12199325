"""Split a table into consecutive batches to replay it in arrival order."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.frames import union_all


def split_aligned_by_time(
    frames: Sequence[DataFrame], time_col: str, num_batches: int
) -> list[list[DataFrame]]:
    """Split each DataFrame into ``num_batches`` chronological batches with shared time boundaries.

    Each batch is a range filter that is pushed down to the scan. Rows with equal timestamps stay in the same batch.
    """
    micros = union_all(
        df.select(F.unix_micros(time_col).alias("micros")) for df in frames
    )
    min_micros, max_micros = (
        bound or 0 for bound in micros.agg(F.min("micros"), F.max("micros")).first()
    )
    boundaries = [
        F.timestamp_micros(
            F.lit(min_micros + (max_micros + 1 - min_micros) * index // num_batches)
        )
        for index in range(num_batches + 1)
    ]
    predicates = [
        (F.col(time_col) >= start) & (F.col(time_col) < end)
        for start, end in pairwise(boundaries)
    ]
    return [[df.filter(predicate) for predicate in predicates] for df in frames]


def split_by_time(df: DataFrame, time_col: str, num_batches: int) -> list[DataFrame]:
    """Split a single DataFrame into chronological batches. See :func:`split_aligned_by_time`."""
    return split_aligned_by_time([df], time_col, num_batches)[0]
