"""Read WARC folders into the chunk table and write it back. Each task buffers only a limited number of chunks."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from layover.llm.batches import slices
from layover.llm.warc import streams
from layover.llm.warc.streams import ByteStream
from layover.operators.frames import run_concurrently
from layover.sinks.folders import HadoopPath

# Spark transfers rows in batches of a few thousand, which at this chunk size fit well within a task's memory.
CHUNK_BYTES = 32 << 10

CHUNK_SCHEMA = (
    "archive string, offset long, record_id string, header string, http_header binary, chunk_no long, is_last boolean, "
    "data binary, payload_bytes long, payload_digest string, fault string"
)

_BATCH_BYTES = 8 << 20
_LINE_BATCH_SIZE = 128


def hex_to_base32(hex_digest: Column) -> Column:
    """Convert a hex SHA-1 digest to the RFC 4648 base32 form used by WARC. Ten hex digits map to eight in base32."""
    parts = [
        F.lpad(F.conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*parts),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def field(name: str) -> Column:
    """Extract the first value of the named field from ``header``, or null if it is missing or empty."""
    return F.nullif(
        F.trim(F.regexp_extract("header", rf"(?i)\n\Q{name}\E:([^\r\n]*)", 1)),
        F.lit(""),
    )


def _resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI, whose path is not percent-encoded, to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([^:]+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups("")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def _arrow_reaches(folder: HadoopPath) -> bool:
    try:
        filesystem, path = _resolve_arrow_path(folder.qualified())
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _open_archive_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ByteStream]]:
    """Open each listed archive and yield its URI and byte stream."""
    for archive in (
        archive for batch in batches for archive in batch["archive"].to_pylist()
    ):
        filesystem, path = _resolve_arrow_path(archive)
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=_BATCH_BYTES
        ) as file:
            yield archive, ByteStream(
                iter(partial(file.read, CHUNK_BYTES), b""), archive.endswith(".gz")
            )


def _read_archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read decompressed lines, keeping each archive's lines contiguous and in order.

    Spark splits uncompressed files across partitions, so their lines are repartitioned by archive and sorted.
    """

    def read_lines(pattern: str) -> DataFrame:
        return spark.read.text(
            folder, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=True
        ).select(
            F.col("_metadata.file_path").alias("archive"),
            F.col("value").cast("binary").alias("line"),
            F.struct(
                "_metadata.file_block_start", F.monotonically_increasing_id()
            ).alias("place"),
        )

    uncompressed_df = (
        read_lines("*.warc")
        .repartition("archive")
        .sortWithinPartitions("archive", "place")
    )
    return read_lines("*.warc.gz").union(uncompressed_df).drop("place")


def _reassemble_archive_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, ByteStream]]:
    """Yield each archive's URI and a byte stream rebuilt from the output of :func:`_read_archive_lines`."""
    rows = (
        row
        for batch in slices(batches, 1)
        for row in zip(*[column.to_pylist() for column in batch.columns])
    )
    for archive, archive_rows in groupby(rows, itemgetter(0)):
        yield archive, ByteStream(
            (line + b"\n" for _, line in archive_rows), is_compressed=False
        )


def read(spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Recursively read a folder's ``.warc.gz`` and ``.warc`` files as record chunks. Each file is parsed by one task.

    The payload is whatever follows the optional ``http_header``, and an empty payload produces one empty chunk.
    ``offset`` is the record's position in the decompressed archive and distinguishes records with duplicate ids.

    Corrupt data does not fail the scan. A record's last chunk has ``fault`` set to 'truncated' if the record does not
    end where expected, or 'digest' if its SHA-1 does not match the header. A byte range that cannot be parsed or
    decompressed produces one row with no header and the fault 'unreadable'. Empty files and folders produce no rows.

    Tasks stream the files through Arrow, falling back to Spark's text source if only Spark can access the file system.
    With the fallback, the longest payload line must fit in memory, and decompression errors fail the task.
    """
    if chunk_bytes < 1:
        raise ValueError("a chunk holds at least one byte")
    if _arrow_reaches(HadoopPath(spark, folder)):
        files_df = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        source_df, iter_streams = (
            files_df.select(F.col("path").alias("archive")),
            _open_archive_streams,
        )
    else:
        source_df, iter_streams = (
            _read_archive_lines(spark, folder),
            _reassemble_archive_streams,
        )
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    batch_size = max(1, _BATCH_BYTES // max(chunk_bytes, CHUNK_BYTES))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, stream in iter_streams(batches):
            for chunks in batched(streams.read_chunks(stream, chunk_bytes), batch_size):
                yield pa.record_batch(
                    [[archive] * len(chunks), *map(list, zip(*chunks))],
                    schema=arrow_schema,
                )

    return source_df.mapInArrow(parse, schema).withColumn(
        "payload_digest", hex_to_base32(F.col("payload_digest"))
    )


def repartition_chunks(chunks: DataFrame, num_archives: int) -> DataFrame:
    """Repartition stored or shuffled chunks for :func:`write`, so each record's chunks are contiguous and in order."""
    return chunks.repartition(num_archives, "archive", "offset").sortWithinPartitions(
        "archive", "offset", "chunk_no"
    )


def write(chunks: DataFrame, folder: str, level: int = 6) -> None:
    """Write chunks to a new folder, with one ``.warc.gz`` file per partition and one gzip member per record.

    Each record's chunks must be complete and consecutive, as they are after reading and filtering; otherwise the
    write fails. Rows without a header are skipped.

    The bytes go through Spark's text sink, split on NUL bytes that the line separator restores. This works on any file
    system and ensures that task retries leave no duplicate files.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slices(batches, 4)
            for row in zip(*[column.to_pylist() for column in batch.columns])
        )
        for line_batch in batched(
            streams.compress_chunks(rows, level), _LINE_BATCH_SIZE
        ):
            yield pa.record_batch([pa.array(line_batch, pa.binary())], names=["line"])

    record_chunks = chunks.filter(F.isnotnull("header")).select(
        "header", "http_header", "chunk_no", "is_last", "data"
    )
    lines = record_chunks.mapInArrow(compress, "line binary").select(
        F.col("line").cast("string")
    )
    lines.write.option("maxRecordsPerFile", 0).text(
        folder, compression="none", lineSep="\0"
    )

    target = HadoopPath(chunks.sparkSession, folder)

    def rename(name: str) -> None:
        (target / name).move_into(target / f"{name.removesuffix('.txt')}.warc.gz")

    run_concurrently(
        chunks.sparkSession,
        [partial(rename, name) for name in target.names() if name.endswith(".txt")],
    )
