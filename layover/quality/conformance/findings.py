"""Shared helpers for reading record values and reporting validation findings."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEED = ["root", "folder"]
LOCATION_COLUMNS = [*FEED, "file_name", "line"]

TextOrColumn = str | Column | None


def get_cell(field: str | Column) -> Column:
    """Return a record's value for ``field``, or null if it is empty or the file has no such column."""
    return F.col("row")[field]


def lookup_by_file(values_by_file: Mapping[str, Column]) -> Column:
    """Return the value mapped to each row's ``file_name``, or null for unmapped files."""
    return F.coalesce(
        *[
            F.when(F.col("file_name") == file_name, value)
            for file_name, value in values_by_file.items()
        ]
    )


def literal_array(names: Iterable[str]) -> Column:
    """Build a constant array from a single literal to avoid one JVM call per element."""
    return F.array_remove(F.split(F.lit(",".join(names)), ","), "")


def finding_when(
    condition: Column,
    rule: TextOrColumn,
    field: TextOrColumn = None,
    value: TextOrColumn = None,
) -> Column:
    """Return a finding struct where ``condition`` is true, otherwise null. Strings are literals, not column names."""
    struct_fields = {"rule": rule, "field": field, "value": value}
    return F.when(
        condition,
        F.struct(
            *[
                F.lit(expr).cast("string").alias(name)
                for name, expr in struct_fields.items()
            ]
        ),
    )


def found(df: DataFrame, *findings: Column) -> DataFrame:
    """Return one row per finding with its source location. Most rows have none and are filtered out before exploding."""
    location_columns = [name for name in LOCATION_COLUMNS if name in df.columns]
    flagged_df = df.filter(F.coalesce(*findings).isNotNull())
    return flagged_df.select(*location_columns, F.inline(F.array(*findings))).filter(
        F.isnotnull("rule")
    )
