"""Read CSV files of any size by byte range, so that no task loads an entire file into memory.

Spark's text source splits a file at line boundaries. Consecutive lines are grouped into *chunks*, and the file's header
is prepended to each. Every chunk is then a small standalone CSV file, so any code that reads files can read chunks.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.operators.frames import run_concurrently
from layover.sinks.folders import HadoopPath

CHUNK_BYTES = 1 << 19

# Maximum number of bytes read from the start of a file to find its header.
HEADER_BYTES = 1 << 20

# File names and headers are broadcast up to this total size. Above it, a salted shuffle join uses PARTS buckets per file.
BROADCAST_BYTES = 32 << 20
PARTS = 256

_HEADER_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?(?:\r?\n)*[^\n]*")


def _read_header(spark: SparkSession, path: str) -> bytes:
    return _HEADER_PATTERN.match(HadoopPath(spark, path).read(HEADER_BYTES))[0] + b"\n"


def _read_record_chunks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file, excluding its header, into ``lines`` chunks of about ``CHUNK_BYTES``, keyed by ``file``."""

    def chunk_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files_past_header = set()
        for batch in batches:
            files = batch["file"].to_numpy()
            ranges = batch["range"].to_numpy()
            lines = batch["line"]
            chunk_ids = (
                np.cumsum(pc.binary_length(lines).to_numpy() + 1, dtype=np.int64)
                // CHUNK_BYTES
            )
            is_boundary = (
                (files[1:] != files[:-1])
                | (ranges[1:] != ranges[:-1])
                | (chunk_ids[1:] != chunk_ids[:-1])
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(is_boundary) + 1), len(batch)]
            ):
                file_key, byte_range = files[start], ranges[start]
                if byte_range == 0 and file_key not in files_past_header:
                    files_past_header.add(file_key)
                    start += 1
                chunk = pc.binary_join(
                    pa.ListArray.from_arrays([start, end], lines), b"\n"
                )
                yield pa.RecordBatch.from_pydict(
                    {"file": [file_key], "range": [byte_range], "lines": chunk}
                )

    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    lines_df = (
        spark.read.option("lineSep", "\n")
        .text(escaped_paths)
        .filter(~F.col("value").isin("", "\r"))
    )
    return lines_df.select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("range"),
        F.col("value").cast("binary").alias("line"),
    ).mapInArrow(chunk_lines, "file long, range long, lines binary")


def chunk_large_files(files: DataFrame) -> DataFrame:
    """Replace each ``unread`` landed file with one row per chunk, storing the chunk in ``content``.

    Filter ``files`` first, since only those passed in are opened. Only file names and headers are sent to the driver.
    """
    if "unread" not in files.columns:
        return files
    spark = files.sparkSession
    inline_df = files.filter(F.isnull("unread")).drop("unread")
    location_cols = {"location": F.col("unread.path"), "file": F.xxhash64("unread.uri")}
    metadata = (
        files.filter(F.isnotnull("unread"))
        .withColumns(location_cols)
        .drop("unread", "content")
        .toArrow()
    )
    if not metadata.num_rows:
        return inline_df
    paths = metadata["location"].to_pylist()
    metadata = metadata.append_column(
        "header",
        [
            run_concurrently(
                spark, [partial(_read_header, spark, path) for path in paths]
            )
        ],
    )

    chunks_df = _read_record_chunks(spark, paths)
    metadata_df = spark.createDataFrame(metadata)
    if metadata.nbytes <= BROADCAST_BYTES:
        joined_df = chunks_df.join(F.broadcast(metadata_df), "file")
    else:
        salted_df = metadata_df.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
        )
        joined_df = chunks_df.withColumn(
            "part", F.pmod(F.hash("range"), F.lit(PARTS))
        ).join(salted_df, ["file", "part"])
    return inline_df.unionByName(
        joined_df.withColumn("content", F.concat("header", "lines")).select(
            *inline_df.columns
        )
    )
