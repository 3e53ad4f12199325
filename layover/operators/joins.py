"""Salted joins for keys that are skewed on both sides."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT_COLUMN = "_part"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    rows_per_task: int = 2000,
    how: str = "inner",
    condition: Column | None = None,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left equi-join, with an optional extra condition, salting skewed keys across tasks.

    Adaptive query execution detects skew by input size, so it misses keys with a small input but a large join output.
    The left rows of a skewed key are salted into buckets of about ``rows_per_task``, and its right rows are replicated
    to every bucket.

    Detecting skewed keys takes an extra pass over ``left``, unless the right side is passed as ``skew_source``.
    """
    on = list(on)
    skewed_keys = (
        (left if skew_source is None else skew_source)
        .groupBy(*on)
        .agg(F.ceil(F.count("*") / rows_per_task).alias("_parts"))
        .filter(F.col("_parts") > 1)
    )
    num_salts = F.coalesce("_parts", F.lit(1))
    salted = left.join(skewed_keys, on, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*left.columns), num_salts)
    )
    replicated = right.join(skewed_keys, on, "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    right_keys = {name: f"_right_{name}" for name in [*on, "_part"]}
    key_conditions = [
        F.col(name) == F.col(right_name) for name, right_name in right_keys.items()
    ]
    conditions = key_conditions if condition is None else [*key_conditions, condition]
    joined = salted.drop("_parts").join(
        replicated.drop("_parts").withColumnsRenamed(right_keys), conditions, how
    )
    return joined.drop("_part", *right_keys.values())


def copartition_with_salt(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    key_counts: DataFrame,
    salt_by: Sequence[str],
    rows_per_task: int,
) -> tuple[DataFrame, DataFrame, int]:
    """Co-partition both sides of a join by ``on`` and ``SALT_COLUMN``, and return them with the partition count.

    Later joins and aggregations on these columns need no shuffle, regardless of fan-out. Each task gets about
    ``rows_per_task`` left rows, based on the per-key ``count`` in ``key_counts``. Larger keys are salted, with their
    right rows replicated to every salt. Left rows of a key with equal ``salt_by`` values stay in the same partition.
    """
    on, total_rows = list(on), key_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = max(
        left.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / rows_per_task),
    )
    # Safe to broadcast: there are fewer skewed keys than partitions.
    skewed_keys = key_counts.select(
        *on, F.ceil(F.col("count") / rows_per_task).alias("_parts")
    ).filter(F.col("_parts") > 1)
    num_salts = F.coalesce("_parts", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = df.join(F.broadcast(skewed_keys), on, "left").withColumn(
            SALT_COLUMN, salt
        )
        return salted.drop("_parts").repartition(num_partitions, *on, SALT_COLUMN)

    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        salt_and_repartition(left, F.pmod(F.xxhash64(*salt_by), num_salts)),
        salt_and_repartition(right, all_salts),
        num_partitions,
    )
