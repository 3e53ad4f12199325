"""SentencePiece encoding and decoding with the unigram model, which picks the segmentation with the best total log score.

The trie stores the whitespace marker as a plain space. A literal marker in the input therefore uses byte fallback
like any other unknown character, which makes the encode/decode round trip lossless.
"""

import os
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from layover.llm.batches import (
    annotate,
    to_list_array,
    rename_columns_by_position,
    flatten_to_bytes,
    named,
    lengths_to_offsets,
    sanitize_utf8,
    sum_runs,
    get_non_conflicting_names,
)
from layover.llm.double_array import ROOT, DoubleArrayTrie

MARKER = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
# Each distinct word is segmented once per slice, so larger slices benefit more from deduplication.
SLICE_BYTES = 2 << 20
# An out-of-vocabulary character scores this much below the lowest-scoring piece.
_FALLBACK_PENALTY = 10.0
_LIST_BATCH_SIZE = 256
# Few chunks are longer than this, so vectorising across them would cost many array operations per byte.
_LONG_CHUNK_BYTES = 1024
_STARTS_AT_ONCE = 1 << 13


class UnigramTokenizer:
    """A tokenizer over pieces with log scores. Pieces with a score of None, such as control symbols, are never emitted.

    ``byte_ids`` are the ids of the 256 byte pieces. With ``dummy_prefix``, a space is prepended to each non-empty text
    so that its first word is tokenized like any other.
    """

    def __init__(
        self,
        pieces: Sequence[tuple[str, float | None]],
        byte_ids: Sequence[int],
        dummy_prefix: bool = True,
    ):
        surfaces = [
            b"" if score is None else piece.replace(MARKER, " ").encode()
            for piece, score in pieces
        ]
        self.trie = DoubleArrayTrie(
            {surface: piece_id for piece_id, surface in enumerate(surfaces) if surface}
        )
        self.scores = np.array([score or 0.0 for _, score in pieces])
        self.byte_ids = np.array(byte_ids, np.int32)
        self.prefix = b" " if dummy_prefix else b""
        # Penalise an unknown character once, on its first byte. UTF-8 continuation bytes score 0.
        self.fallback_scores = np.where(
            np.arange(256) >> 6 == 2, 0, self.scores.min() - _FALLBACK_PENALTY
        )
        # A byte pair that occurs in no piece is always a token boundary, so the text can safely be split there.
        self.apart = np.ones(1 << 16, bool)
        self.apart[
            [
                left | right << 8
                for surface in surfaces
                for left, right in zip(surface, surface[1:])
            ]
        ] = False
        for byte, piece_id in enumerate(byte_ids):
            surfaces[piece_id] = bytes([byte])
        self.surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null or empty texts produce an empty list."""
        non_empty = pc.binary_length(texts).fill_null(0).to_numpy() > 0
        data, offsets = flatten_to_bytes(texts.filter(pa.array(non_empty)), self.prefix)
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = (
            self.apart[np.ndarray(max(len(data) - 1, 0), "<u2", data, strides=1)]
            if len(data)
            else True
        )
        is_split[offsets] = True
        bounds = np.flatnonzero(is_split).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(bounds) - 1,
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        chunks = chunks.dictionary_encode()
        ids = self._viterbi(*flatten_to_bytes(chunks.dictionary)).take(chunks.indices)
        token_counts = np.zeros(len(texts), np.int64)
        token_counts[non_empty] = np.diff(
            ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )
        return to_list_array(ids.values, lengths_to_offsets(token_counts))

    def _viterbi(self, data: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Find each chunk's best segmentation, vectorising across the short chunks one start position at a time."""
        is_long = np.diff(offsets) > _LONG_CHUNK_BYTES
        longest_first = np.argsort(-np.diff(offsets), kind="stable")[is_long.sum() :]
        starts = offsets[:-1][longest_first]
        ends = offsets[1:][longest_first]
        lengths = ends - starts
        # Track the best path ending at each byte: its score, and the id and length of its last piece.
        best_scores = np.full(len(data), -np.inf)
        last_ids, last_lengths = np.zeros((2, len(data)), np.int32)
        for start_offset, n_active in enumerate(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            pos = starts[:n_active] + start_offset
            end = ends[:n_active]
            prefix_scores = best_scores[pos - 1] if start_offset else np.zeros(n_active)
            fallback = prefix_scores + self.fallback_scores[data[pos]]
            improved = fallback > best_scores[pos]
            idx = pos[improved]
            best_scores[idx], last_ids[idx], last_lengths[idx] = (
                fallback[improved],
                self.byte_ids[data[idx]],
                1,
            )

            nodes = np.full(n_active, ROOT, np.int32)
            depth = 0
            while len(pos):
                nodes, exists = self.trie.step(nodes, data[pos])
                piece_ids = self.trie.value[nodes]
                depth = depth + 1
                scores = prefix_scores + self.scores[piece_ids]
                improved = np.flatnonzero(
                    exists & (piece_ids >= 0) & (scores > best_scores[pos])
                )
                idx = pos[improved]
                best_scores[idx], last_ids[idx], last_lengths[idx] = (
                    scores[improved],
                    piece_ids[improved],
                    depth,
                )
                active = np.flatnonzero(exists & (pos + 1 < end))
                pos = pos[active] + 1
                end = end[active]
                prefix_scores = prefix_scores[active]
                nodes = nodes[active]

        is_piece_end = np.zeros(len(data), bool)
        pos = ends - 1
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - last_lengths[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            piece_ends, piece_ids = self._long_viterbi(data[start:end])
            is_piece_end[start + piece_ends - 1], last_ids[start + piece_ends - 1] = (
                True,
                piece_ids,
            )
        return to_list_array(
            last_ids[is_piece_end], lengths_to_offsets(sum_runs(is_piece_end, offsets))
        )

    def _matches(
        self, data: np.ndarray, first: int
    ) -> Iterator[tuple[int, int, int, float]]:
        """Return (start, end, id, score) for every candidate piece in a batch of start positions, sorted by start."""
        starts = np.arange(first, min(first + _STARTS_AT_ONCE, len(data)))
        matches = [
            (
                starts,
                starts + 1,
                self.byte_ids[data[starts]],
                self.fallback_scores[data[starts]],
            )
        ]
        nodes = np.full(len(starts), ROOT, np.int32)
        ends = starts + 1
        while len(starts):
            nodes, exists = self.trie.step(nodes, data[ends - 1])
            is_piece = exists & (self.trie.value[nodes] >= 0)
            piece_ids = self.trie.value[nodes[is_piece]]
            matches.append(
                (starts[is_piece], ends[is_piece], piece_ids, self.scores[piece_ids])
            )
            active = exists & (ends < len(data))
            starts = starts[active]
            ends = ends[active] + 1
            nodes = nodes[active]
        columns = list(map(np.concatenate, zip(*matches)))
        sort_indices = np.argsort(columns[0], kind="stable")
        return zip(*[column[sort_indices].tolist() for column in columns])

    def _long_viterbi(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offsets and ids of one chunk's best pieces. Trie lookups are vectorised, but scoring is not."""
        best_scores = memoryview(np.append(0.0, np.full(len(data), -np.inf)))
        last_ids, backpointers = map(memoryview, np.zeros((2, len(data) + 1), np.int32))
        for batch_start in range(0, len(data), _STARTS_AT_ONCE):
            for start, end, piece_id, score in self._matches(data, batch_start):
                if (path_score := best_scores[start] + score) > best_scores[end]:
                    best_scores[end], last_ids[end], backpointers[end] = (
                        path_score,
                        piece_id,
                        start,
                    )
        ends = [len(data)]
        while backpointers[ends[-1]]:
            ends.append(backpointers[ends[-1]])
        return np.array(ends), np.asarray(last_ids)[ends]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids. Control symbols and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        piece_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.surfaces))
        )
        data, offsets = flatten_to_bytes(self.surfaces.take(piece_ids))
        bounds = offsets[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ].astype(np.int32)
        texts = pa.Array.from_buffers(
            pa.string(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        )
        texts = sanitize_utf8(texts)
        if self.prefix:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(ids.is_valid(), texts, None)


def load(path: str | None = None) -> UnigramTokenizer:
    """Load a SentencePiece model on the driver, by default from the ``TOKENIZER_DIR`` directory.

    A unigram model provides its own log scores. A BPE model only ranks its pieces, so their log probabilities are
    derived from rank using Zipf's law. The model must have byte fallback enabled and normalisation disabled.
    """
    from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

    model = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
    piece_types = ModelProto.SentencePiece
    normalizer = model.normalizer_spec
    if (
        not model.trainer_spec.byte_fallback
        or normalizer.precompiled_charsmap
        or normalizer.remove_extra_whitespaces
    ):
        raise ValueError(
            "lossless encoding needs a model with byte fallback and without normalisation"
        )
    usable = np.array(
        [
            piece.type in (piece_types.NORMAL, piece_types.USER_DEFINED)
            for piece in model.pieces
        ]
    )
    scores = np.array([piece.score for piece in model.pieces])
    if model.trainer_spec.model_type != TrainerSpec.UNIGRAM:
        weights = 1 / np.maximum(np.cumsum(usable), 1)
        scores = np.log(weights / weights[usable].sum())
    byte_ids = {
        piece.piece: piece_id
        for piece_id, piece in enumerate(model.pieces)
        if piece.type == piece_types.BYTE
    }
    return UnigramTokenizer(
        [
            (piece.piece, float(score) if use else None)
            for piece, score, use in zip(model.pieces, scores, usable)
        ],
        [byte_ids[f"<0x{byte:02X}>"] for byte in range(256)],
        normalizer.add_dummy_prefix,
    )


def encode(
    documents: DataFrame, tokenizer: UnigramTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Tokenize each document, returning its ``keep`` columns, ``token_ids``, ``n_tokens`` and ``round_trip``.

    ``round_trip`` is true if the ids decode to the original text. Texts are not truncated, and null is treated as an
    empty text with no tokens. Ties go to the segmentation with the longer last piece. Runtime is linear in text length,
    even with no split points. Null and duplicate ids pass through, empty input gives empty output, and output columns
    replace ``keep`` columns of the same name.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        return [
            ids,
            np.diff(ids.offsets.to_numpy()),
            pc.equal(tokenizer.decode(ids), texts.fill_null("")),
        ]

    return annotate(
        documents,
        encode_batch,
        "token_ids array<int>, n_tokens long, round_trip boolean",
        keep,
        SLICE_BYTES,
    )


def decode(
    encoded: DataFrame, tokenizer: UnigramTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``token_ids`` into ``text``, retaining the ``keep`` columns. Null ``token_ids`` decode to null."""
    keep_columns = get_non_conflicting_names(keep, ["text"])
    source = encoded.select(
        *map(named, keep_columns), F.col("token_ids").cast("array<int>").alias("_ids")
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LIST_BATCH_SIZE):
                *columns, ids = batch.slice(start, _LIST_BATCH_SIZE).columns
                yield pa.RecordBatch.from_arrays(
                    [*columns, tokenizer.decode(ids)], [*keep_columns, "text"]
                )

    schema = StructType([*source.schema.fields[:-1], StructField("text", StringType())])
    return rename_columns_by_position(source).mapInArrow(decode_batches, schema)
