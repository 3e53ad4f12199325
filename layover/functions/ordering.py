"""Aggregate functions that select one row per group.

They support map-side partial aggregation, can be combined with other aggregates and work in streaming queries. If only
the selected row is needed, ``operators.ranking.first_per_key`` is faster.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def greatest_row(*order_by: str) -> Column:
    """Return the maximum row as a struct, comparing the given columns from left to right with nulls lowest."""
    return F.max(F.struct(*order_by))


def least_row(*order_by: str, carry: tuple[str, ...] = ()) -> Column:
    """Return the minimum row as a struct, comparing the given columns from left to right with nulls last.

    ``carry`` lists additional columns to include from that row.
    """
    sort_keys = [
        key
        for name in order_by
        for key in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]
    return F.min(F.struct(*sort_keys, *carry))
