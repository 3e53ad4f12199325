"""Parse a DataFrame of CSV files, using each file's own header and reading every value as a string.

Spark's CSV source maps columns by position across all files, so a feed that reorders its header would silently put
values in the wrong columns. This reader keeps each header with its lines. Files are UTF-8 with an optional byte order
mark and one record per line; blank lines are skipped, nothing is trimmed, and empty or missing cells are null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, to_column, present
from layover.operators.frames import with_computed

BLOCK_CHARS = 1 << 20

_HEADER_PATTERN = r"\A\x{FEFF}?(?:\r?\n)*+([^\n]*+)\n?"
_CELL_PATTERN = r'\G,(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*+))'


def cells(line: ColumnOrName) -> Column:
    """Split a CSV line into unquoted cells. A line cannot contain a newline, so that is a safe internal delimiter."""
    line = to_column(line)
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _CELL_PATTERN, "\n$1$2")
    unquoted = F.replace(F.substr(delimited, F.lit(2)), F.lit('""'), F.lit('"'))
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def _text() -> Column:
    return F.make_valid_utf8(F.col("content").cast("string"))


def with_header_names(files: DataFrame) -> DataFrame:
    """Add a ``names`` column with the raw header names from ``content``. An empty file yields one empty name."""
    header_line = F.regexp_replace(
        F.regexp_extract(_text(), _HEADER_PATTERN, 1), r"\r\z", ""
    )
    return with_computed(files, names=header_line).withColumn("names", cells("names"))


def _make_safe_header(names: Column) -> Column:
    """Disambiguate blank and duplicate column names using their index, as Spark's CSV reader does."""

    def make_safe_name(name: Column, index: Column) -> Column:
        is_duplicate = (
            F.array_position(
                F.transform(names, lambda other: F.lower(other)), F.lower(name)
            )
            <= index
        )
        suffix = index.cast("string")
        return (
            F.when(name == "", F.concat(F.lit("_c"), suffix))
            .when(is_duplicate, F.concat(name, suffix))
            .otherwise(name)
        )

    return F.transform(names, make_safe_name)


def blocks(files: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Split each file's ``content`` at line boundaries into numbered blocks, each with the file's column ``names``.

    Blocks can be shuffled independently, so one large file can be parsed by many tasks.
    """
    passthrough_cols = [name for name in files.columns if name != "content"]
    body = F.regexp_replace(_text(), _HEADER_PATTERN, "")
    split_body = F.regexp_extract_all(
        body, F.lit(rf"(?s).{{1,{block_chars}}}+[^\n]*+\n?"), 0
    )
    body_blocks = F.when(
        F.octet_length("content") <= block_chars, F.array(body)
    ).otherwise(split_body)
    return (
        with_header_names(files)
        .withColumn("names", _make_safe_header(F.col("names")))
        .select(
            *passthrough_cols,
            "names",
            F.posexplode(body_blocks).alias("block", "lines"),
        )
    )


def _split_lines() -> Column:
    return F.split(
        F.replace(F.concat("lines", F.lit("\n")), F.lit("\r\n"), F.lit("\n")), "\n"
    )


def record_count() -> Column:
    """Return the number of :func:`records` in a block."""
    return F.size(F.array_remove(_split_lines(), ""))


def records(file_blocks: DataFrame, keep: Sequence[ColumnOrName]) -> DataFrame:
    """Return one row per record, with its ``text``, ``cells`` and zero-based ``line`` number within the block."""
    selected_df = file_blocks.select(*keep, "lines")
    passthrough_cols = selected_df.columns[:-1]
    return (
        selected_df.select(
            *passthrough_cols, F.posexplode(_split_lines()).alias("line", "text")
        )
        .filter(F.col("text") != "")
        .withColumn("cells", cells("text"))
    )


def read_columns(
    file_blocks: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    ignore_case: bool = False,
) -> DataFrame:
    """Return one row per record with ``columns`` resolved against each file's header. Missing columns are null."""
    names = (
        F.transform("names", lambda name: F.lower(name))
        if ignore_case
        else F.col("names")
    )
    normalize = F.lower if ignore_case else (lambda name: name)
    positions = F.array(
        *[
            F.array_position(names, normalize(F.lit(name))).cast("int") - 1
            for name in columns
        ]
    )
    records_df = records(
        file_blocks, [*keep, positions.cast("array<int>").alias("_positions")]
    )
    values = [
        present(F.get("cells", F.col("_positions")[index])).alias(name)
        for index, name in enumerate(columns)
    ]
    return records_df.select(*values, *keep)


def column_names(
    file_blocks: DataFrame,
    group_col: str,
    has_header: Column,
    max_unconfirmed: int = 10_000,
) -> tuple[Mapping[str, list[str]], set[str]]:
    """Return each file group's merged column names, in approximate header order, and the groups that exceed the limit.

    Spark resolves column names case-insensitively, so the most frequent casing is used. Names from files where
    ``has_header`` is true are always included. Names from other files are included unless they add more than
    ``max_unconfirmed`` names to a group, in which case they are assumed to be data and the group is reported.
    """
    name_stats_df = (
        file_blocks.withColumn("is_sure", has_header)
        .select(group_col, "is_sure", F.posexplode("names").alias("position", "name"))
        .groupBy(group_col, "name")
        .agg(
            F.count("*").alias("uses"),
            F.sum("position").alias("position"),
            F.max("is_sure").alias("is_sure"),
        )
    )
    candidates = (
        name_stats_df.groupBy(group_col, F.lower("name"))
        .agg(
            F.min_by("name", F.struct(-F.col("uses"), "name")).alias("name"),
            (F.sum("position") / F.sum("uses")).alias("position"),
            F.max("is_sure").alias("is_sure"),
        )
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(group_col, "is_sure").orderBy("name")
            ),
        )
        .filter(F.col("is_sure") | (F.col("rank") <= max_unconfirmed + 1))
        .collect()
    )
    groups_over_limit = {
        row[group_col]
        for row in candidates
        if not row["is_sure"] and row["rank"] > max_unconfirmed
    }
    names_by_group: dict[str, list[str]] = {row[group_col]: [] for row in candidates}
    for row in sorted(candidates, key=lambda row: (row["position"], row["name"])):
        if row["is_sure"] or row[group_col] not in groups_over_limit:
            names_by_group[row[group_col]].append(row["name"])
    return names_by_group, groups_over_limit
