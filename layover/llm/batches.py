"""Apply NumPy functions to a text column in Arrow batches small enough to fit in executor memory."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, which caps the row count of a slice when texts are very short.
ROW_BYTES = 256
# Number of keys a task buffers before sorting and counting them.
MAX_BUFFERED_KEYS = 2 << 20


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``_0``, ``_1``, etc., since ``mapInArrow`` does not support all column names."""
    return df.toDF(*[f"_{index}" for index in range(len(df.columns))])


def get_non_conflicting_names(
    keep: Sequence[str], added_names: Sequence[str]
) -> list[str]:
    """Return the names in ``keep`` that do not conflict with an added column. Case-insensitive, like Spark."""
    return [
        name
        for name in keep
        if name.lower() not in {added_name.lower() for added_name in added_names}
    ]


def slices(
    batches: Iterator[pa.RecordBatch], column_index: int, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``slice_bytes`` bytes in the given column. Texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column_index]).fill_null(0).to_numpy() + ROW_BYTES,
            dtype=np.int64,
        )
        slice_starts = np.flatnonzero(
            np.diff(cumulative_bytes // slice_bytes, prepend=-1)
        )
        for start, stop in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers are reused, and Arrow's allocator would otherwise retain its peak memory across tasks.
        pa.default_memory_pool().release_unused()


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes with U+FFFD. Spark accepts such bytes, but Arrow rejects them."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [
                None if text is None else text.decode(errors="replace")
                for text in raw_texts
            ],
            pa.string(),
        )
    return texts


def annotate(
    df: DataFrame,
    compute_columns: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``keep`` columns, then the ``schema`` columns that ``compute_columns`` derives from its text.

    A new column replaces a ``keep`` column with the same name.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_names = get_non_conflicting_names(keep, added_schema.names)
    input_names = list(dict.fromkeys([*passthrough_names, "text"]))
    input_df = df.select(
        *[
            F.col(name).cast("string") if name == "text" else named(name)
            for name in input_names
        ]
    )
    output_names = [*passthrough_names, *added_schema.names]
    text_index = input_names.index("text")
    output_fields = [
        *input_df.schema.fields[: len(passthrough_names)],
        *added_schema.fields,
    ]

    def annotate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_index, slice_bytes):
            results = compute_columns(sanitize_utf8(batch[text_index]))
            added_columns = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(results, arrow_types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(passthrough_names)], *added_columns], output_names
            )

    return rename_columns_by_position(input_df).mapInArrow(
        annotate_partition, StructType(output_fields)
    )


def count_keys(
    df: DataFrame, extract_keys: Callable[..., np.ndarray], *extra_columns: str
) -> DataFrame:
    """Return the ``count`` of each 64-bit ``key`` that ``extract_keys`` finds in slices of text and ``extra_columns``.

    Counts are pre-aggregated map-side before the shuffle, so hot keys do not cause skew.
    """

    def flush_counts(key_buffer: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.concatenate(key_buffer)
        key_buffer.clear()
        keys.sort()
        run_starts = find_run_starts(keys)
        return pa.RecordBatch.from_pydict(
            {"key": keys[run_starts], "count": np.diff(run_starts, append=len(keys))}
        )

    def count_partition_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_buffer = []
        for batch in slices(batches, 0):
            key_buffer.append(
                extract_keys(sanitize_utf8(batch[0]), *batch.columns[1:]).view(np.int64)
            )
            if sum(map(len, key_buffer)) >= MAX_BUFFERED_KEYS:
                yield flush_counts(key_buffer)
        if key_buffer:
            yield flush_counts(key_buffer)

    partial_counts_df = df.select(
        F.col("text").cast("string"), *extra_columns
    ).mapInArrow(count_partition_keys, "key long, count long")
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def flatten_to_bytes(
    texts: pa.Array, prefix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return one byte buffer of all texts, each preceded by ``prefix``, and their offsets. Nulls count as empty."""
    prefixed_texts = pc.binary_join_element_wise(
        prefix, texts.cast(pa.binary()).fill_null(b""), b""
    )
    _, offsets, data = prefixed_texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(prefixed_texts) + 1).astype(np.int64)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each run, or 0 for an empty run."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty_runs = np.flatnonzero(np.diff(offsets))
    sums[non_empty_runs] = np.add.reduceat(
        values, offsets[non_empty_runs], dtype=sums.dtype
    )
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
