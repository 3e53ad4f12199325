"""Validate cell types, referential integrity and key uniqueness."""

from zoneinfo import available_timezones

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.values import clock, day, number, null_to_empty, present, whole
from layover.quality.conformance import spec
from layover.quality.conformance.findings import (
    FEED,
    LOCATION_COLUMNS,
    lookup_by_file,
    get_cell,
    finding_when,
    found,
    literal_array,
)
from layover.quality.conformance.spec import ForeignKey

# Predicates that check a trimmed value against each format. A null result also means the value is invalid.
FORMAT_VALIDATORS = {
    "url": lambda value: value.rlike(r"(?i)^https?://[^\s/?#]+\S*\z"),
    "email": lambda value: value.rlike(r"^[^@\s]+@[^@\s]+\.[^@\s]+\z"),
    "timezone": lambda value: value.isin(sorted(available_timezones())),
    "language": lambda value: value.rlike(r"^[A-Za-z]{2,3}(-[A-Za-z0-9]{1,8})*\z"),
    "currency": lambda value: value.rlike(r"^[A-Z]{3}\z"),
    "color": lambda value: value.rlike(r"^[0-9A-Fa-f]{6}\z"),
    "date": lambda value: day(value).isNotNull(),
    "time": lambda value: clock(value).isNotNull(),
    "latitude": lambda value: F.abs(number(value)) <= 90,
    "longitude": lambda value: F.abs(number(value)) <= 180,
    "float": lambda value: number(value).isNotNull(),
    "amount": lambda value: number(value) >= 0,
    "integer": lambda value: value.rlike(r"^-?[0-9]{1,18}\z"),
    "count": lambda value: whole(value).isNotNull(),
    "positive": lambda value: whole(value) > 0,
}


def _build_field_specs(spark: SparkSession) -> DataFrame:
    """Build a broadcast lookup of GTFS fields (a few hundred rows). ``defines`` and ``refers_to`` hold ID namespaces."""
    fields = [
        (file_name, field, field in file_spec.required, field_type)
        for file_name, file_spec in spec.FILE_SPECS.items()
        for field, field_type in file_spec.fields.items()
    ]
    referenced_fields = {
        (file_name, field_type.field)
        for *_, field_type in fields
        if isinstance(field_type, ForeignKey)
        for file_name in field_type.files
    }
    rows = [
        {
            "file_name": file_name,
            "field": field,
            "required": required,
            "format": field_type if field_type in FORMAT_VALIDATORS else None,
            "codes": (
                [str(code) for code in field_type]
                if isinstance(field_type, range | tuple)
                else None
            ),
            "defines": field if (file_name, field) in referenced_fields else None,
            "refers_to": (
                field_type.field if isinstance(field_type, ForeignKey) else None
            ),
        }
        for file_name, field, required, field_type in fields
    ]
    return F.broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))


def extract_known_cells(records_df: DataFrame) -> DataFrame:
    """Explode records into one row per cell of a known GTFS field, with its ``value`` and the field's constraints."""
    cells_df = records_df.select(
        *LOCATION_COLUMNS, F.explode("row").alias("field", "value")
    )
    return cells_df.join(
        _build_field_specs(records_df.sparkSession), ["file_name", "field"]
    )


def check_values(cells_df: DataFrame) -> DataFrame:
    """Report missing required values, leading or trailing spaces, invalid formats and invalid enum codes."""
    field = F.col("field")
    value = F.col("value")
    trimmed = F.trim("value")
    format_violations = [
        F.when(F.col("format") == name, ~is_valid(trimmed).eqNullSafe(True))
        for name, is_valid in FORMAT_VALIDATORS.items()
    ]
    return found(
        cells_df,
        finding_when(F.col("required") & value.isNull(), "missing_value", field),
        finding_when(value != trimmed, "padded_value", field, value),
        finding_when(
            value.isNotNull() & F.coalesce(*format_violations),
            F.concat(F.lit("invalid_"), "format"),
            field,
            value,
        ),
        finding_when(~F.array_contains("codes", trimmed), "invalid_code", field, value),
    )


def check_id_references(cells_df: DataFrame) -> DataFrame:
    """Report IDs that a feed references but never defines, or defines but never references.

    Occurrences are aggregated per ID first, so only the few violating IDs are joined back to their source lines.
    """
    id_cells_df = cells_df.withColumn(
        "space", F.coalesce("defines", "refers_to")
    ).dropna(subset=["space", "value"])
    join_keys = [*FEED, "space", "value"]
    is_unused = (F.col("uses") == 0) & F.col("space").isin(
        [foreign_key.field for foreign_key in spec.USAGE_CHECKED_KEYS]
    )
    violations_df = (
        id_cells_df.groupBy(*join_keys)
        .agg(
            F.count("defines").alias("definitions"), F.count("refers_to").alias("uses")
        )
        .filter((F.col("definitions") == 0) | is_unused)
    )
    rule = F.when(F.col("definitions") == 0, "unknown_id").otherwise("unused_id")
    return id_cells_df.join(violations_df, join_keys).select(
        *LOCATION_COLUMNS, rule.alias("rule"), "field", "value"
    )


def check_duplicate_keys(records_df: DataFrame) -> DataFrame:
    """Report records that duplicate an earlier primary key. A file without a key may contain only one record."""
    keyed_df = (
        records_df.withColumn(
            "fields",
            lookup_by_file(
                {
                    file_name: literal_array(file_spec.key)
                    for file_name, file_spec in spec.FILE_SPECS.items()
                }
            ),
        )
        .select(
            *LOCATION_COLUMNS,
            "fields",
            F.transform("fields", lambda field: null_to_empty(get_cell(field))).alias(
                "key"
            )
        )
        .filter((F.size("fields") == 0) | (F.array_join("key", "") != ""))
    )
    join_keys = [*FEED, "file_name", "key"]
    line_ranges_df = keyed_df.groupBy(*join_keys).agg(
        F.min("line").alias("first"), F.max("line").alias("last")
    )
    duplicates_df = keyed_df.join(
        line_ranges_df.filter(F.col("first") < F.col("last")), join_keys
    )
    key_fields, key_values = (
        present(F.array_join(column, ",")) for column in ("fields", "key")
    )
    return found(
        duplicates_df,
        finding_when(
            F.col("line") > F.col("first"), "repeated_key", key_fields, key_values
        ),
    )
