"""Word shingle sets and their MinHash sketches.

Uses one permutation hashing to fill all bins in a single pass (Li, Owen and Zhang, 2012). Empty bins use optimal
densification (Shrivastava, 2017): each copies the first non-empty bin in its own fixed random probe sequence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from layover.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    find_run_starts,
    sum_runs,
)
from layover.llm.words import mix64, hash_shingles, split

NUM_BINS = 256
FINGERPRINT_FIELD = "fingerprint struct<high: long, low: long>"


def compute_rows_per_band(threshold: float, miss_rate: float) -> int:
    """Return the largest LSH band size with a false negative rate of at most ``miss_rate`` at the threshold, or 1."""
    return max(
        (
            rows
            for rows in range(1, NUM_BINS)
            if (1 - threshold**rows) ** (NUM_BINS // rows) <= miss_rate
        ),
        default=1,
    )


class MinHashSketcher:
    def __init__(self, shingle_words: int, rows_per_band: int):
        self.shingle_words = shingle_words
        self.rows_per_band = rows_per_band
        self.bands = NUM_BINS // rows_per_band
        sort_keys = mix64(
            np.arange(1, NUM_BINS * NUM_BINS + 1, dtype=np.uint64)
        ).reshape(NUM_BINS, NUM_BINS)
        np.fill_diagonal(sort_keys, 0)
        # probes[b] is the probe sequence of bin b, starting with b; turns[c, b] is the index of c in that sequence.
        self.probes = np.argsort(sort_keys, axis=1)
        self.turns = np.ascontiguousarray(np.argsort(self.probes, axis=1).T, np.uint8)

    def _sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = split(texts)
        shingles = hash_shingles(words, self.shingle_words)
        counts = np.maximum(
            words.counts - self.shingle_words + 1, np.minimum(words.counts, 1)
        )
        for start, count in zip(words.offsets.tolist(), counts.tolist()):
            sorted_shingles = np.sort(shingles[start : start + count])
            yield sorted_shingles[find_run_starts(sorted_shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a sorted shingle set, binned by top byte. An empty set returns zeros."""
        min_hashes = np.zeros(NUM_BINS, np.uint64)
        if not len(shingles):
            return min_hashes
        bins = (shingles >> 56).astype(np.intp)
        bin_starts = find_run_starts(bins)
        min_hashes[bins[bin_starts]] = shingles[bin_starts]
        return min_hashes[
            self.probes[np.arange(NUM_BINS), self.turns[bins[bin_starts]].min(axis=0)]
        ]

    @staticmethod
    def _joined(
        shingle_sets: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the concatenated sets, their offsets, and a 128-bit fingerprint per set for equality checks."""
        flat = np.concatenate(shingle_sets)
        offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
        halves = [
            sum_runs(values.view(np.int64), offsets) for values in (flat, mix64(flat))
        ]
        return flat, offsets, pa.StructArray.from_arrays(halves, ["high", "low"])

    def shingle_sets(self, texts: pa.Array) -> list:
        """Return the fingerprint and shingle set of each text."""
        flat, offsets, fingerprints = self._joined(list(self._sets(texts)))
        return [fingerprints, to_list_array(flat.view(np.int64), offsets)]

    def sketch(self, texts: pa.Array) -> list:
        """Return the fingerprint, distinct shingle count and per-band LSH buckets of each text."""
        shingle_sets = list(self._sets(texts))
        _, offsets, fingerprints = self._joined(shingle_sets)
        num_used_bins = self.bands * self.rows_per_band
        signatures = np.array(
            [self.signature(shingles)[:num_used_bins] for shingles in shingle_sets]
        )
        salted = mix64(
            signatures + mix64(np.arange(1, num_used_bins + 1, dtype=np.uint64))
        )
        buckets = salted.reshape(-1, self.rows_per_band).sum(axis=1).view(np.int64)
        return [
            fingerprints,
            np.diff(offsets),
            to_list_array(buckets, np.arange(len(shingle_sets) + 1) * self.bands),
        ]
