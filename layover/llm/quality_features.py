"""Language-agnostic text quality features, based on character composition and repetition."""

import string

import numpy as np
import pyarrow as pa

from layover.llm.batches import flatten_to_bytes, find_run_starts, sum_runs
from layover.llm.words import BY_LINE, hash_shingles, split

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\r\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": bytes(set(string.punctuation.encode()) - set(b".,;:!?")),
    "controls": bytes(set(range(32)) - set(b"\t\r\n")),
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES.values()] for byte in range(256)],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "log_words_per_line",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
)


def _compute_repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fractions of each text's items that duplicate any earlier item and its most frequent item."""
    dup_ratios, top_ratios = np.zeros((2, len(offsets) - 1))
    for i in np.flatnonzero(np.diff(offsets) > 1):
        items = np.sort(hashes[offsets[i] : offsets[i + 1]])
        starts = find_run_starts(items)
        dup_ratios[i] = 1 - len(starts) / len(items)
        top_ratios[i] = (
            max(len(items) - starts[-1], (starts[1:] - starts[:-1]).max(initial=0)) - 1
        ) / len(items)
    return dup_ratios, top_ratios


def measure(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector over each full text, in ``FEATURE_NAMES`` order. Null or empty texts get all zeros."""
    data, offsets = flatten_to_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    byte_freqs = byte_counts / np.maximum(np.diff(offsets), 1)[:, None]
    words, lines = split(texts), split(texts, BY_LINE)

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return sum_runs(values, words.offsets) / np.maximum(words.counts, 1)

    return np.column_stack(
        [
            np.sqrt(byte_freqs @ _BYTE_CLASS_MATRIX),
            -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-12))).sum(axis=1),
            np.log1p(words.counts),
            np.log1p(average_over_words(words.lengths)),
            average_over_words(words.lengths <= 3),
            average_over_words(words.lengths >= 20),
            np.log1p(words.counts / np.maximum(lines.counts, 1)),
            *_compute_repetition_ratios(words.hashes, words.offsets),
            _compute_repetition_ratios(hash_shingles(words, 3), words.offsets)[0],
            _compute_repetition_ratios(lines.hashes, lines.offsets)[0],
        ]
    )
