import math
import os
import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from layover.llm import queries, sentence_pieces, token_counts
from layover.llm.double_array import ROOT, DoubleArrayTrie
from tests.llm import corpus
from tests.support import read_rows, collect_sorted


@pytest.fixture(scope="module")
def tokenizer():
    return sentence_pieces.load()


@given(
    st.sets(st.binary(min_size=1, max_size=4), max_size=40),
    st.binary(min_size=1, max_size=4),
)
def test_trie_contains_exactly_the_inserted_keys(keys, probe_key):
    entries = {key: i for i, key in enumerate(keys)}
    trie = DoubleArrayTrie(entries)
    for key in [*keys, probe_key]:
        node, exists = np.array([ROOT]), True
        for byte in key:
            node, found = trie.step(node, np.array([byte]))
            exists &= found[0]
        assert (trie.value[node[0]] if exists else -1) == entries.get(key, -1)


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(tokenizer, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert tokenizer.decode(ids).to_pylist() == [text or "" for text in texts]


def test_prefers_optimal_over_greedy_segmentation_and_breaks_ties_by_longer_last_piece():
    pieces = {"a": -2.0, "b": -2.0, "c": -9.0, "ab": -1.0, "bc": -1.0, "aa": -4.0}
    toy_tokenizer = sentence_pieces.UnigramTokenizer(
        [*pieces.items(), *[("", None)] * 256], range(6, 262), dummy_prefix=False
    )
    assert toy_tokenizer.encode(pa.array(["abc", "aa", "aé"])).to_pylist() == [
        [0, 4],
        [5],
        [0, 6 + 0xC3, 6 + 0xA9],
    ]


def test_encoding_matches_sentencepiece_library(tokenizer, sample, tmp_path):
    model = ModelProto.FromString(
        Path(os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL).read_bytes()
    )
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece, score in zip(model.pieces, tokenizer.scores):
        piece.score = round(score * 64) / 64
    (tmp_path / "unigram.model").write_bytes(model.SerializeToString())
    unigram_tokenizer = sentence_pieces.load(str(tmp_path / "unigram.model"))
    texts = [row["text"] for row in read_rows(sample, "documents")[:200]] + [
        "  two\n\nlines 梦 🦭\t",
        "",
    ]
    expected = sentencepiece.SentencePieceProcessor(
        model_proto=model.SerializeToString()
    ).encode(texts)
    assert unigram_tokenizer.encode(pa.array(texts)).to_pylist() == expected


def test_long_unbroken_texts_encode_consistently_and_within_time_limit(
    tokenizer, monkeypatch
):
    dna = "".join(random.Random(0).choices("acgt", k=1 << 20))
    texts = pa.array(
        [dna[:1500], "x" + " " * 1100, "short words", "é梦🦭" * 200, "=" * 1025]
    )
    encodings = []
    for limit in (0, 1024, 10**6):
        monkeypatch.setattr(sentence_pieces, "_LONG_CHUNK_BYTES", limit)
        monkeypatch.setattr(sentence_pieces, "_STARTS_AT_ONCE", 100)
        encodings.append(tokenizer.encode(texts))
    assert encodings[0] == encodings[1] == encodings[2]

    monkeypatch.undo()
    texts = pa.array([dna, " " * len(dna)])
    start_time = time.process_time()
    assert (
        tokenizer.decode(tokenizer.encode(texts)) == texts
        and time.process_time() - start_time < 60
    )


def test_encode_and_decode_handle_edge_case_rows(spark, tokenizer):
    encoded = sentence_pieces.encode(
        corpus.documents(spark, corpus.EDGE_CASE_ROWS),
        tokenizer,
        ["doc_id", "n_tokens", "a.b"],
    )
    assert encoded.columns == ["doc_id", "a.b", "token_ids", "n_tokens", "round_trip"]
    expected = sorted(
        ((doc_id, text or "") for doc_id, text in corpus.EDGE_CASE_ROWS), key=repr
    )
    assert collect_sorted(sentence_pieces.decode(encoded, tokenizer)) == expected
    assert sentence_pieces.encode(corpus.documents(spark, []), tokenizer).isEmpty()

    # Synthetic input with deliberately invalid token IDs and UTF-8 bytes.
    corrupt = [(1, None), (2, [1, None, -5, 10**6, 2]), (3, [3 + 0xC3])]
    corrupt = spark.createDataFrame(corrupt, "doc_id long, token_ids array<int>")
    assert collect_sorted(sentence_pieces.decode(corrupt, tokenizer)) == [
        (1, None),
        (2, ""),
        (3, "�"),
    ]
    invalid_utf8 = spark.range(1).select(
        F.col("id").alias("doc_id"), F.unhex(F.lit("61FF")).cast("string").alias("text")
    )
    assert collect_sorted(
        sentence_pieces.decode(
            sentence_pieces.encode(invalid_utf8, tokenizer), tokenizer
        )
    ) == [(0, "a�")]


def test_histogram_gives_exact_truncated_totals_and_quantiles(spark):
    lengths = [0, 0, 3, 3, 3, 7, 8, 8, 20, 1000]
    histogram = token_counts.build_length_histogram(
        spark.createDataFrame([(n or None,) for n in lengths], "n_tokens int")
    )

    def sum_truncated_lengths(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    assert set(
        collect_sorted(
            histogram, "n_tokens", "documents", "documents_at_least", "truncated_tokens"
        )
    ) == {
        (
            n,
            lengths.count(n),
            sum(length >= n for length in lengths),
            sum_truncated_lengths(n),
        )
        for n in lengths
    }
    limits = [*range(25), 1000, 5000]
    quantiles = [0.1, 0.2, 0.21, 0.5, 0.7, 0.95, 1]
    expected_totals = {
        (limit, sum_truncated_lengths(limit), sum(length > limit for length in lengths))
        for limit in limits
    }
    assert (
        set(collect_sorted(token_counts.compute_truncated_totals(histogram, limits)))
        == expected_totals
    )
    expected_quantiles = {
        (q, lengths[math.ceil(round(q * 10, 6)) - 1]) for q in quantiles
    }
    assert (
        set(collect_sorted(token_counts.compute_length_quantiles(histogram, quantiles)))
        == expected_quantiles
    )


def test_token_counts_handle_edge_case_rows_and_empty_input(spark, tokenizer):
    def build_histogram(rows: list):
        return token_counts.build_length_histogram(
            token_counts.compute_token_counts(corpus.documents(spark, rows), tokenizer)
        )

    zero_bin = collect_sorted(
        build_histogram(corpus.EDGE_CASE_ROWS).filter("n_tokens = 0"),
        "documents",
        "total_documents",
    )
    assert (
        zero_bin == [(2, len(corpus.EDGE_CASE_ROWS))] and build_histogram([]).isEmpty()
    )


def test_histogram_query_is_consistent_with_encoding_query(spark, sample):
    encoded = queries.piece_encoding(spark, sample)
    expected = encoded.filter("round_trip").groupBy(F.size("token_ids")).count()
    assert collect_sorted(
        queries.token_length_histogram(spark, sample), "n_tokens", "documents"
    ) == collect_sorted(expected)
