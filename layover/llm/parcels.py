"""Pack large numbers of 64-bit hashes for shuffling, with one row of arrays per hash range.

Shuffling one row per hash would take about twice the bytes and several times the compute.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from layover.llm.batches import MAX_BUFFERED_KEYS, to_list_array, find_run_starts

# Target number of keys per hash range, which determines how many a task holds in memory.
RANGE_KEYS = 1 << 20

# Maps column names to equal-length arrays. The ``key`` column holds the hashes.
Columns = dict[str, np.ndarray]


def count_key_ranges(num_keys: int) -> int:
    return max(1, math.ceil(num_keys / RANGE_KEYS))


def rebatch_entries(chunks: Iterable[Columns]) -> Iterator[Columns]:
    """Combine chunks into batches of about ``MAX_BUFFERED_KEYS`` entries."""
    buffer, num_buffered = [], 0

    def flush() -> Columns:
        batch = {
            name: np.concatenate([chunk[name] for chunk in buffer])
            for name in buffer[0]
        }
        buffer.clear()
        return batch

    for chunk in chunks:
        num_buffered = len(chunk["key"]) + (num_buffered if buffer else 0)
        buffer.append(chunk)
        if num_buffered >= MAX_BUFFERED_KEYS:
            yield flush()
    if buffer:
        yield flush()


def pack_by_range(entries: Columns, num_ranges: int) -> pa.RecordBatch:
    """Pack entries into one row per non-empty hash ``range``, with a list of values for each column."""
    range_ids = (entries["key"].view(np.uint64) >> 32) * num_ranges >> 32
    order = np.argsort(range_ids.astype(np.min_scalar_type(num_ranges)), kind="stable")
    starts = find_run_starts(range_ids[order])
    list_cols = {
        name: to_list_array(values[order], np.append(starts, len(order)))
        for name, values in entries.items()
    }
    return pa.RecordBatch.from_pydict(
        {"range": range_ids[order[starts]].astype(np.int64), **list_cols}
    )


def unpack_columns(packed: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Flatten the named list columns into NumPy arrays."""
    return [pc.list_flatten(packed[name]).to_numpy() for name in names]
