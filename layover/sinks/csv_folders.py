"""Write folders of CSV files with fixed names, for tools that cannot read Spark's part files."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layover.functions.values import null_to_empty
from layover.operators.frames import run_concurrently, empty
from layover.sinks.folders import HadoopPath, ScratchDir, generate_unique_name

# Quote values that are empty, have leading or trailing whitespace, or contain a quote, delimiter or control character.
_NEEDS_QUOTES = r'\A\z|\A\s|\s\z|[",\x00-\x1F\x{FEFF}]'


class CsvFile(NamedTuple):
    """The rows for one CSV file name (a ``folder`` column plus the file's columns) and their sort ``order``."""

    rows: DataFrame
    order: Sequence[str]

    @property
    def columns(self) -> list[str]:
        return [name for name in self.rows.columns if name != "folder"]


def cell(name: str) -> Column:
    """Format a column as an RFC 4180 field. Null becomes an empty field, and an empty string a pair of quotes."""
    text = F.col(name).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return null_to_empty(F.when(text.rlike(_NEEDS_QUOTES), quoted).otherwise(text))


def _stage(staging: HadoopPath, name: str, file: CsvFile) -> None:
    """Stage one CSV file per folder. Lines are formatted in parallel; each file's task only sorts and writes them."""
    header = ",".join(file.columns)
    parts_dir = staging / "parts" / name
    line = F.concat_ws(",", *map(cell, file.columns))
    records_df = file.rows.select(
        "folder", F.struct(*file.order).alias("place"), line.alias("line")
    )
    headers_df = file.rows.select("folder").distinct().withColumn("line", F.lit(header))
    lines_df = records_df.unionByName(headers_df, allowMissingColumns=True).repartition(
        "folder"
    )
    sorted_df = lines_df.sortWithinPartitions("folder", "place").drop("place")
    sorted_df.write.options(maxRecordsPerFile=0, compression="none").partitionBy(
        "folder"
    ).text(parts_dir.uri)

    for partition in (
        partition for partition in parts_dir.names() if partition.startswith("folder=")
    ):
        (part_file,) = [
            parts_dir / partition / entry
            for entry in (parts_dir / partition).names()
            if entry.startswith("part-")
        ]
        if part_file.read(len(header) + 1) != f"{header}\n".encode():
            raise RuntimeError(f"{part_file.uri} does not start with its header")
        part_file.move_into(
            staging / "ready" / partition.removeprefix("folder=") / name
        )


def replace_folders(
    files: Mapping[str, CsvFile], root: str, expected_folders: Iterable[str] = ()
) -> list[str]:
    """Stage the CSV files, replace their folders under ``root`` one at a time, and return the folder names.

    Folder and column names must not need escaping. All files are staged before any swap, and each folder is swapped
    whole, so it never mixes files from two runs. Other folders are untouched, except that ``expected_folders`` with
    no rows are unpublished. Replaced and unpublished folders are archived under ``_replaced`` rather than deleted.
    """
    spark = next(iter(files.values())).rows.sparkSession
    target_dir = HadoopPath(spark, root)
    staging = ScratchDir(target_dir / "_staging")
    archive_dir = target_dir / "_replaced" / generate_unique_name()
    try:
        run_concurrently(
            spark,
            [partial(_stage, staging, name, file) for name, file in files.items()],
        )
        staged_folders = (staging / "ready").names()
        for folder in sorted({*staged_folders, *expected_folders}):
            if (target_dir / folder).exists():
                (target_dir / folder).move_into(archive_dir / folder)
            if folder in staged_folders:
                (staging / "ready" / folder).move_into(target_dir / folder)
        return staged_folders
    finally:
        staging.discard()


def read_csv_file(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    name: str,
    columns: Sequence[str],
) -> DataFrame:
    """Read the named CSV file from each folder as verbatim strings, including line breaks, and add ``folder``."""
    fields = [StructField(column, StringType()) for column in columns]
    if not folders:
        return empty(spark, StructType([StructField("folder", StringType()), *fields]))
    # Use a null sentinel that matches no real value, so only unquoted empty fields are read as null.
    options = {
        "header": True,
        "multiLine": True,
        "lineSep": "\n",
        "escape": '"',
        "nullValue": uuid.uuid4().hex,
    }
    df = (
        spark.read.schema(StructType(fields))
        .options(**options)
        .csv([f"{root}/{folder}/{name}" for folder in folders])
    )
    return df.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"), *columns
    )
