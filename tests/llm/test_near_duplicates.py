import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from layover.llm import minhash, near_duplicates, queries, statements
from layover.llm.words import mix64, hash_shingles, split
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_sorted


def shingles(text: str | None) -> set:
    words = corpus.words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_clusters(rows: list[tuple], percent: int) -> list[tuple]:
    shingle_sets, clusters = {doc_id: shingles(text) for doc_id, text in rows}, {
        doc_id: doc_id for doc_id, _ in rows
    }
    for (a, x), (b, y) in combinations(shingle_sets.items(), 2):
        if x and 100 * len(x & y) >= percent * len(x | y):
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if root == high else root
                for doc_id, root in clusters.items()
            }
    return sorted(
        (
            (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
            for doc_id, root in clusters.items()
        ),
        key=repr,
    )


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_hashes_are_equal_if_and_only_if_words_are_equal():
    texts = [
        "A a\x00 a\x00\x00 abcdefgh ABCDEFGHi",
        None,
        "abcdefghj 12345678abcdefgh abcdefgh12345678 a",
        "É é",
    ]
    result = split(pa.array(texts))
    expected = [word for text in texts for word in corpus.words(text)]
    assert result.counts.tolist() == [5, 0, 4, 2]
    assert (
        len(set(zip(expected, result.hashes)))
        == len(set(expected))
        == len(set(result.hashes))
    )
    assert (
        hash_shingles(split(pa.array(["a b", "c", "a b"])), 5)[0]
        == hash_shingles(split(pa.array(["a b"])), 5)[0]
    )


@pytest.mark.parametrize("size", [10, 100, 5000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    sketcher = minhash.MinHashSketcher(5, 8)
    estimates = []
    for trial in range(100):
        hashes = mix64(np.arange(trial * size, (trial + 1) * size, dtype=np.uint64) + 1)
        left, right = (
            sketcher.signature(np.sort(subset))
            for subset in (hashes[size // 10 :], hashes[: -size // 10])
        )
        assert np.isin(left, hashes).all()
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.015)


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_match_brute_force(spark, percent):
    rng = random.Random(percent)
    hub = corpus.random_words(1, 200)
    chain = [corpus.random_words(2, 150)]
    for _ in range(12):
        chain.append(replace_random_words(chain[-1], 2, rng))
    texts = [
        *[replace_random_words(hub, rng.randrange(2, 8), rng) for _ in range(150)],
        *[hub] * 20,
        *chain,
        *[
            corpus.random_words(3, 60) + corpus.random_words(seed, rng.randrange(4, 30))
            for seed in range(10, 90)
        ],
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        (700, "Three little WORDS"),
        (701, "three\tlittle words\n"),
    ]
    result = near_duplicates.components(corpus.documents(spark, rows), percent / 100)
    assert collect_sorted(result) == brute_force_clusters(rows, percent)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"t{i}" for i in range(104)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:89])), (3, " ".join(words[16:]))]
    result = near_duplicates.components(corpus.documents(spark, rows), 0.85)
    assert collect_sorted(result) == [
        (1, 100, 1, True),
        (2, 85, 1, False),
        (3, 84, 3, True),
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (950, corpus.LONG_TEXT + " end"),
        (951, None),
        (952, "a row without any id at all"),
    ]
    docs = corpus.documents(spark, rows)
    result = collect_sorted(near_duplicates.components(docs))
    assert len(result) == len(rows)
    assert [row for row in result if not row[3]] == [(950, 30_012, 903, False)]
    assert {
        (900, 0, 900, True),
        (951, 0, 951, True),
        (None, 3, None, True),
        (952, 3, 952, True),
    } <= set(result)
    deduplicated = near_duplicates.deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == sorted(
        {row for row in rows if row[0] != 950}, key=repr
    )


def test_handles_empty_input(spark):
    empty_df = corpus.documents(spark, [])
    assert (
        near_duplicates.components(empty_df).isEmpty()
        and near_duplicates.deduplicate(empty_df).isEmpty()
    )


def test_query_matches_reference_sql(spark, sample):
    expected = (
        corpus.connect_duckdb(sample)
        .sql(statements.NEAR_DUPLICATE_GROUPS)
        .to_arrow_table()
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, sample), expected)
