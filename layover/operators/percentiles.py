"""Exact percentiles of integer measures, such as seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.values import null_to_zero


def build_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with their ``frequency``, cumulative count ``up_to`` and group ``total``.

    Rows are pre-aggregated on the map side, so the size of a group's window depends on its number of distinct values
    rather than its row count.
    """
    window = Window.partitionBy(*keys).orderBy(value_col)
    return (
        df.groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
        .withColumns(
            {
                "up_to": F.sum("frequency").over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "total": F.sum("frequency").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate a histogram to the value at rank ``ceil(percent / 100 * total)``, in exact arithmetic."""
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def frequency_where(condition: Column) -> Column:
    """Aggregate a histogram to the number of original rows that meet the condition."""
    return null_to_zero(F.sum(F.when(condition, F.col("frequency"))))


def _percentiles_from_packed_histograms(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles by shuffling one histogram row per task and group. The leading hash speeds up the sort."""
    aggregations = [
        F.expr(
            f"percentile_disc({percent / 100}) WITHIN GROUP (ORDER BY `{value_col}`)"
        )
        .cast("long")
        .alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        df.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(F.count("*").alias("total"), *aggregations)
        .drop("_hash")
    )


def compute_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    many_groups: bool = False,
) -> DataFrame:
    """Return one row per group with its ``total`` and the ``percentiles``, given as column name to percent.

    Use ``many_groups`` when values rarely repeat within a group, so counting per value would barely reduce the data.
    That option is only for non-null values, and for quartiles and medians, whose ranks are exact as doubles.
    """
    if many_groups:
        return _percentiles_from_packed_histograms(df, keys, value_col, percentiles)
    return (
        build_histogram(df, keys, value_col)
        .groupBy(*keys)
        .agg(
            F.max("total").alias("total"),
            *[
                percentile(value_col, percent).alias(name)
                for name, percent in percentiles.items()
            ],
        )
    )
