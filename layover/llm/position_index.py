"""Find words at edit distance 1 using a bitset index by position and letter (based on Wu and Manber, 1992).

Words are grouped into *blocks*, where each word has ``width`` letters, or ``width + 1`` if it is *long*. Each word is
matched against its whole block with bit-parallel operations, 64 words per uint64. The scan over its letters maintains
bitsets of the words that match exactly or with one substitution, insertion or deletion. Insertions look up the index
at the next position, and deletions at the previous one.
"""

from collections.abc import Iterator

import numpy as np

from layover.llm.batches import lengths_to_offsets, offsets_to_run_ids, places

_ONE = np.uint64(1)


def _build_bitsets(set_ids: np.ndarray, num_sets: int) -> np.ndarray:
    """Build ``num_sets`` bitsets over the words, setting bit ``i`` in bitset ``set_ids[i]``."""
    word_ids = np.arange(len(set_ids), dtype=np.uint64)
    bitsets = np.zeros((num_sets, len(set_ids) // 64 + 1), np.uint64)
    np.add.at(
        bitsets.reshape(-1),
        set_ids * bitsets.shape[1] + (word_ids // 64).astype(np.int64),
        _ONE << word_ids % 64,
    )
    return bitsets


def _low_bits_mask(num_bits: np.ndarray) -> np.ndarray:
    """Return uint64 masks with the lowest ``num_bits`` bits set."""
    return np.where(
        num_bits >= 64,
        ~np.uint64(0),
        (_ONE << np.clip(num_bits, 0, 63).astype(np.uint64)) - _ONE,
    )


def _iter_position_bitsets(
    letters: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield per-letter bitsets for the previous, current and next position, keeping only those in memory."""
    alphabet_size = int(letters.max()) + 1
    current = _build_bitsets(letters[:, 0], alphabet_size)
    previous = empty = np.zeros_like(current)
    for position in range(1, letters.shape[1] + 1):
        following = (
            _build_bitsets(letters[:, position], alphabet_size)
            if position < letters.shape[1]
            else empty
        )
        yield previous, current, following
        previous, current = current, following


def find_near_words(
    code_points: np.ndarray,
    is_long: np.ndarray,
    block_offsets: np.ndarray,
    allow_trailing_edit: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's number of matches at edit distance 1 within its block, and the index of the first match.

    ``code_points`` has one row per word, and its last column applies only to long words. ``block_offsets`` holds the
    block boundaries. Words that differ only by an extra trailing letter match only where ``allow_trailing_edit`` is set.
    """
    letters = np.unique(code_points, return_inverse=True)[1].reshape(code_points.shape)
    width = letters.shape[1] - 1
    block_ids = offsets_to_run_ids(block_offsets)
    block_start = block_offsets[block_ids]
    block_end = block_offsets[block_ids + 1]
    # Each lane pairs one word with one 64-bit chunk of its block's bitset.
    lane_offsets = lengths_to_offsets((block_end - 1) // 64 - block_start // 64 + 1)
    word_ids = offsets_to_run_ids(lane_offsets)
    chunk_ids = block_start[word_ids] // 64 + places(lane_offsets)

    def build_range_mask(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _low_bits_mask(stop - 64 * chunk_ids) & ~_low_bits_mask(
            start - 64 * chunk_ids
        )

    exact = build_range_mask(
        block_start[word_ids], block_end[word_ids]
    ) & ~build_range_mask(word_ids, word_ids + 1)
    substituted = inserted = deleted = np.zeros_like(exact)
    for position, (previous, current, following) in enumerate(
        _iter_position_bitsets(letters)
    ):
        flat_indices = letters[:, position][word_ids] * current.shape[1] + chunk_ids
        deleted = deleted & previous.take(flat_indices) | exact
        if position == width or not (exact | substituted | inserted | deleted).any():
            break
        same_letter = current.take(flat_indices)
        inserted = (inserted | exact) & following.take(flat_indices)
        substituted = substituted & same_letter | exact
        exact = exact & same_letter

    short_words, long_words = _build_bitsets(is_long.astype(np.int64), 2)[:, chunk_ids]
    lane_is_long = is_long[word_ids]
    inner_edits = (
        np.where(
            lane_is_long,
            deleted & short_words,
            substituted & short_words | inserted & long_words,
        )
        & ~exact
    )
    trailing_edits = exact & np.where(lane_is_long, short_words, long_words)
    matches = np.where(
        allow_trailing_edit[word_ids], inner_edits | trailing_edits, inner_edits
    )
    first_match = np.where(
        matches > 0,
        64 * chunk_ids + np.bitwise_count(~matches & matches - _ONE),
        len(letters),
    )
    return np.add.reduceat(
        np.bitwise_count(matches), lane_offsets[:-1], dtype=np.int64
    ), np.minimum.reduceat(first_match, lane_offsets[:-1])
