"""Vectorised tokenisation of text batches. Words and shingles are represented by 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from layover.llm.batches import flatten_to_bytes, lengths_to_offsets, places

_SEPARATOR = b"\n"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps every separator to ``_SEPARATOR``."""
    return bytes(
        _SEPARATOR[0] if byte in separators else byte for byte in range(256)
    ).lower()


BY_SPACE = _build_translation_table(b" \t\n\v\f\r")
BY_PUNCTUATION = _build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)
BY_LINE = _build_translation_table(b"\n")


class HashedWords(NamedTuple):
    """Hashed words for a batch of texts. The words of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split(texts: pa.Array, translation_table: bytes = BY_SPACE) -> HashedWords:
    """Split texts into hashed words, lowercasing A-Z. Null texts produce no words."""
    data, offsets = flatten_to_bytes(texts, _SEPARATOR)
    normalised = data.tobytes().translate(translation_table) + _SEPARATOR * 8
    is_word_byte = np.frombuffer(normalised, np.uint8) != _SEPARATOR[0]
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    return HashedWords(
        _hash_words(normalised, starts, lengths),
        lengths,
        np.searchsorted(starts, offsets),
    )


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words in 8-byte blocks, mixing each block with the number of bytes remaining in the word."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (uint64_view[positions] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_word_indices] - 1) // 8
    word_indices = np.repeat(long_word_indices, tail_block_counts)
    block_offsets = lengths_to_offsets(tail_block_counts)
    byte_offsets = 8 * (places(block_offsets) + 1)
    tail_hashes = np.add.reduceat(
        hash_blocks(
            starts[word_indices] + byte_offsets, lengths[word_indices] - byte_offsets
        ),
        block_offsets[:-1],
    )
    hashes[long_word_indices] = mix64(
        hashes[long_word_indices] * _HASH_MULTIPLIER + tail_hashes
    )
    return hashes


def hash_shingles(words: HashedWords, size: int) -> np.ndarray:
    """Hash the ``size``-word shingle starting at each word. Shingles are truncated at the end of each text."""
    shingle_hashes = words.hashes.copy()
    for shift in range(1, size):
        shingle_hashes *= _HASH_MULTIPLIER
        shifted_hashes = words.hashes[shift:].copy()
        boundary_indices = (words.offsets[1:, None] - np.arange(1, shift + 1)).ravel()
        shifted_hashes[
            boundary_indices[
                (boundary_indices >= 0) & (boundary_indices < len(shifted_hashes))
            ]
        ] = 0
        shingle_hashes[: len(shifted_hashes)] += shifted_hashes
    return mix64(shingle_hashes)
