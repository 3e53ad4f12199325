"""Parse a feed's files and run file-level and header checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.values import null_to_zero, present
from layover.operators.frames import materialized, spread, union_all
from layover.quality.conformance import spec
from layover.quality.conformance.findings import (
    FEED,
    lookup_by_file,
    finding_when,
    found,
    literal_array,
)
from layover.sources import csv_files

FILE_KEY = [*FEED, "file_name"]

_VALID_QUOTING_PATTERN = r'\A(?:(?:"(?:[^"]++|"")*+"|[^",]*+)(?:,|\z))*+\z'


def headers(files: DataFrame) -> DataFrame:
    """Return each file's header column ``names`` and an ``is_utf8`` flag. Both are null for unknown files."""
    known_content_df = files.withColumn(
        "content", F.when(F.col("file_name").isin(*spec.FILE_SPECS), F.col("content"))
    )
    is_utf8 = F.is_valid_utf8(F.col("content").cast("string"))
    return csv_files.with_header_names(known_content_df).select(
        *FILE_KEY, "names", is_utf8.alias("is_utf8")
    )


def records(files: DataFrame) -> DataFrame:
    """Parse known files into records with a ``line`` number, a ``row`` map and any field-count or quoting errors."""
    known_files_df = files.filter(F.col("file_name").isin(*spec.FILE_SPECS))
    blocks_df = materialized(
        csv_files.blocks(known_files_df.select(*FILE_KEY, "content"))
    )
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_counts_df = blocks_df.select(
        *FILE_KEY, "block", F.regexp_count("lines", F.lit("\n")).alias("size")
    )
    offsets_df = line_counts_df.select(
        *FILE_KEY,
        "block",
        (null_to_zero(F.sum("size").over(preceding_window)) + 2).alias("first_line"),
    )

    parsed_df = csv_files.records(
        spread(blocks_df).join(offsets_df, [*FILE_KEY, "block"]),
        [*FILE_KEY, "first_line", "names"],
    )
    cell_values = F.transform("names", lambda _, index: present(F.get("cells", index)))
    return parsed_df.select(
        *FILE_KEY,
        (F.col("first_line") + F.col("line")).alias("line"),
        F.map_from_arrays("names", cell_values).alias("row"),
        (F.size("cells") - F.size("names")).alias("surplus"),
        (
            F.col("text").contains('"') & ~F.col("text").rlike(_VALID_QUOTING_PATTERN)
        ).alias("misquoted"),
    )


def _check_missing_files(headers_df: DataFrame) -> DataFrame:
    missing_files = [
        F.when(~F.bool_or(F.col("file_name").isin(*alternatives)), alternatives[0])
        for alternatives in spec.REQUIRED_FILES
    ]
    has_file = {
        file_name: F.bool_or(F.col("file_name") == file_name)
        for file_name in ("translations.txt", "feed_info.txt")
    }
    missing_files.append(
        F.when(
            has_file["translations.txt"] & ~has_file["feed_info.txt"], "feed_info.txt"
        )
    )
    return (
        headers_df.groupBy(*FEED)
        .agg(F.array_compact(F.array(*missing_files)).alias("absent"))
        .select(
            *FEED,
            F.explode("absent").alias("file_name"),
            F.lit("missing_file").alias("rule"),
        )
    )


def _check_columns(headers_df: DataFrame) -> DataFrame:
    required_by_file = {
        file_name: [*file_spec.required, *spec.REQUIRED_COLUMNS.get(file_name, ())]
        for file_name, file_spec in spec.FILE_SPECS.items()
    }
    required_columns = lookup_by_file(
        {
            file_name: literal_array(dict.fromkeys(columns))
            for file_name, columns in required_by_file.items()
        }
    )
    known_columns = lookup_by_file(
        {
            file_name: literal_array(file_spec.fields)
            for file_name, file_spec in spec.FILE_SPECS.items()
        }
    )
    header_names = F.col("names")
    column_name = F.col("name")
    occurrences = F.size(header_names) - F.size(
        F.array_remove(header_names, column_name)
    )
    header_lines_df = headers_df.withColumns({"line": F.lit(1), "known": known_columns})
    return found(
        header_lines_df.withColumn(
            "name", F.explode(F.array_union(header_names, required_columns))
        ),
        finding_when(occurrences == 0, "missing_column", column_name),
        finding_when(occurrences > 1, "repeated_column", column_name),
        finding_when(
            ~F.array_contains("known", column_name), "unknown_column", column_name
        ),
    )


def check_files(headers_df: DataFrame) -> DataFrame:
    """Report missing, unknown, empty or non-UTF-8 files, and missing, unknown or duplicate columns."""
    is_empty = F.col("names") == F.array(F.lit(""))
    file_findings_df = found(
        headers_df,
        finding_when(
            F.isnull("names") & (F.col("file_name") != spec.LOCATIONS_FILE),
            "unknown_file",
        ),
        finding_when(is_empty, "empty_file"),
        finding_when(~F.col("is_utf8"), "invalid_encoding"),
    )
    return union_all(
        [
            _check_missing_files(headers_df),
            file_findings_df,
            _check_columns(headers_df.filter(~is_empty)),
        ]
    )
