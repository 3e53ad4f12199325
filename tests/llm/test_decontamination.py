import pickle
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layover.llm import decontamination, latent_space, queries
from layover.llm.ranked_bits import RankedBits
from tests.llm import corpus
from tests.support import read_rows, collect_sorted

BENCHMARK_SCHEMA = "item_id long, text string, answer string"
WORDS = st.lists(st.integers(0, 3), max_size=12)


@given(WORDS, WORDS)
def test_lcs_length_and_longest_run_match_dynamic_programming(item, text):
    lcs_lengths, run_lengths = np.zeros((2, len(item) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(item), len(text)):
        run_lengths[i + 1, j + 1] = (run_lengths[i, j] + 1) * (item[i] == text[j])
        lcs_lengths[i + 1, j + 1] = max(
            lcs_lengths[i, j] + (item[i] == text[j]),
            lcs_lengths[i, j + 1],
            lcs_lengths[i + 1, j],
        )
    assert decontamination.compute_lcs_length(item, text) == lcs_lengths.max()
    assert decontamination.longest_run(item, text) == run_lengths.max()


def test_randomized_svd_recovers_leading_subspace(spark):
    rng = np.random.default_rng(0)
    rows = 20 * rng.integers(0, 3, (600, 1)) + rng.integers(0, 20, (600, 30))
    weights = rng.uniform(1, 2, 60)
    matrix = np.zeros((600, 60))
    np.add.at(matrix, (np.arange(600)[:, None], rows), weights[rows])
    blocks = spark.createDataFrame(
        [(block.tolist(),) for block in np.split(rows, 6)], "terms array<array<long>>"
    )
    vectors = latent_space.compute_term_vectors(
        blocks, lambda block: (np.array(block["terms"]), np.ones(100)), weights, 3
    )
    singular_values = np.linalg.svd(
        latent_space.project(rows, vectors), compute_uv=False
    )
    assert singular_values == pytest.approx(
        np.linalg.svd(matrix, compute_uv=False)[:3], rel=1e-3
    )


@pytest.mark.parametrize("block_bytes", [200_000, 3000])
def test_detects_copies_and_paraphrases_without_false_positives(spark, block_bytes):
    items = [corpus.random_words(1000 + i, 15 + i) for i in range(40)]
    rng = random.Random(1)
    close_paraphrase = [
        f"other{pos}" if pos % 5 == 2 else word for pos, word in enumerate(items[20])
    ]
    loose_paraphrase = [
        f"other{pos}" if pos % 3 == 0 or pos == 20 else word
        for pos, word in enumerate(items[25])
    ]
    injected = {
        **{i: items[i] for i in range(10)},
        10: [f"{word.upper()}," for word in items[10]],
        20: close_paraphrase,
        25: [*loose_paraphrase, "the", "planted", "answer"],
        39: items[39][20:33],
        100: items[30][:6],
        101: rng.sample(items[31], len(items[31])),
        102: loose_paraphrase,
    }
    rows = [
        (
            doc_id,
            " ".join(
                corpus.random_words(doc_id, 30 + doc_id)
                + injected.get(doc_id, [])
                + corpus.random_words(doc_id + 500, 40)
            ),
        )
        for doc_id in range(200)
    ]
    benchmark = [
        (item_id, " ".join(item), "planted answer" * (item_id == 25))
        for item_id, item in enumerate(items)
    ]
    leaks = decontamination.find_leaks(
        corpus.documents(spark, rows),
        spark.createDataFrame(benchmark, BENCHMARK_SCHEMA),
        decontamination.LeakDetectionConfig(block_bytes=block_bytes),
    )
    assert collect_sorted(leaks, "doc_id", "item_id") == sorted(
        ((n, str(n)) for n in injected if n < 100), key=repr
    )
    assert collect_sorted(
        leaks.filter("doc_id = 3"), "overlap", "longest_run", "answer_found"
    ) == [(1.0, 18, True)]


def random_paraphrase(item: list[str], rng: random.Random) -> list[str]:
    """Generate a synthetic paraphrase by substituting, deleting or inserting words at up to a quarter of positions."""
    words = list(item)
    for pos in sorted(
        rng.sample(range(len(item)), rng.randint(1, len(item) // 4)), reverse=True
    ):
        new_words = corpus.random_words(rng.getrandbits(32), 1)
        words[pos : pos + 1] = rng.choice([new_words, [], [words[pos], *new_words]])
    return words


def brute_force_has_leak(
    item: list[str], text: list[str], config: decontamination.LeakDetectionConfig
) -> bool:
    """Check every window of the text against the leak detection rules, bypassing candidate retrieval."""
    padding = config.passage_words + len(item) // 4
    answer = item[-config.answer_words :]

    def is_leak(window: list[str]) -> bool:
        lcs_length = decontamination.compute_lcs_length(item, window)
        answer_found = (
            decontamination.longest_run(answer, window) == len(answer)
            and lcs_length >= config.passage_words
        )
        min_overlap = config.answer_overlap if answer_found else config.min_overlap
        return (
            lcs_length / len(item) >= min_overlap
            or decontamination.longest_run(item, window) >= config.min_run
        )

    offsets = range(-len(item), len(text))
    return is_leak(text) and any(
        is_leak(text[max(start - padding, 0) : start + len(item) + padding])
        for start in offsets
    )


@pytest.fixture(scope="module")
def paraphrases(spark):
    """Return documents, a benchmark, and the expected (doc_id, item_id) leaks found by brute-force search."""
    rng = random.Random(2)
    items = [corpus.random_words(3000 + i, 15 + i % 30) for i in range(120)]
    items += [corpus.random_words(4000 + i, 6 + i) for i in range(5)]
    injected = (
        [random_paraphrase(item, rng) for item in items[:120] * 2]
        + items[120:]
        + [[]] * 60
    )
    texts = [
        corpus.random_words(n, 25 + n % 7) + words + corpus.random_words(n + 500, 25)
        for n, words in enumerate(injected)
    ]
    expected = {
        (doc_id, str(item_id))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if brute_force_has_leak(item, text, decontamination.LeakDetectionConfig())
    }
    benchmark = spark.createDataFrame(
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    return corpus.documents(spark, enumerate(map(" ".join, texts))), benchmark, expected


@pytest.mark.parametrize("max_terms", [50_000, 1000])
def test_paraphrase_recall_against_brute_force_search(paraphrases, max_terms):
    docs, benchmark, expected = paraphrases
    leaks = decontamination.find_leaks(
        docs, benchmark, decontamination.LeakDetectionConfig(max_terms=max_terms)
    )
    actual = set(collect_sorted(leaks, "doc_id", "item_id"))
    assert len(expected) >= 245 and actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_block_size_does_not_affect_leaks_or_corpus_scan_count(spark, paraphrases):
    docs, benchmark, _ = paraphrases

    def search(block_bytes: int) -> tuple[list[tuple], int]:
        rows_read = spark.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        instrumented_docs = docs.select("doc_id", "text").mapInArrow(
            count_rows, "doc_id long, text string"
        )
        leaks = decontamination.find_leaks(
            instrumented_docs,
            benchmark,
            decontamination.LeakDetectionConfig(block_bytes=block_bytes),
        )
        return collect_sorted(leaks), rows_read.value

    single_block = search(200_000)
    multi_block = search(2500)
    assert multi_block == single_block and single_block[1] == 3 * docs.count()


def test_ranked_bits_indexes_all_members_with_few_false_positives(spark):
    hashes = spark.range(40_000).select("id", F.xxhash64("id").alias("key"))
    keys = hashes.orderBy("id").toArrow()["key"].to_numpy().view(np.uint64)
    bits = pickle.loads(pickle.dumps(RankedBits.of(hashes.filter("id < 20000"))))
    member_ranks = bits.numbers(np.sort(keys[:20_000]))
    assert (
        (np.diff(member_ranks) >= 0).all()
        and set(member_ranks) == set(range(bits.size))
        and bits.size > 19_980
    )
    assert (bits.numbers(keys[20_000:]) >= 0).mean() < 0.002
    assert (RankedBits.of(hashes.limit(0)).numbers(keys) == -1).all()


def test_detects_short_items_at_any_offset_in_longer_texts(spark):
    items = [corpus.random_words(2000 + i, 3 + i % 10, 500) for i in range(100)]
    rows = [
        (
            doc_id,
            " ".join(
                corpus.random_words(doc_id, 20 + doc_id // 100)
                + item
                + corpus.random_words(doc_id + 500, 20)
            ),
        )
        for doc_id, item in enumerate(items * 4)
    ]
    benchmark = spark.createDataFrame(
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
        BENCHMARK_SCHEMA,
    )
    leaks = decontamination.find_leaks(corpus.documents(spark, rows), benchmark)
    assert set(collect_sorted(leaks, "doc_id", "item_id", "overlap")) >= {
        (n, str(n % 100), 1.0) for n in range(400)
    }


def test_decontamination_handles_edge_cases_and_empty_input(spark):
    item = " ".join(corpus.random_words(7, 20))
    rows = [
        *corpus.EDGE_CASE_ROWS,
        (None, item),
        (907, item),
        (950, f"{corpus.LONG_TEXT} {item}"),
        (None, item),
    ]
    docs = corpus.documents(spark, rows)
    items = [
        (1, item, None),
        (1, item, None),
        (2, None, None),
        (3, "", "x"),
        (4, "?!", None),
        (None, "lonely", None),
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    report = decontamination.report(docs, decontamination.find_leaks(docs, benchmark))
    assert report.count() == len(rows)
    assert collect_sorted(report.filter("contaminated"), "doc_id", "item_ids") == [
        (907, "1"),
        (950, "1"),
        *[(None, "1")] * 2,
    ]
    clean_docs = decontamination.decontaminate(docs, benchmark)
    assert clean_docs.columns == docs.columns and collect_sorted(
        clean_docs, "doc_id", "text"
    ) == sorted(corpus.EDGE_CASE_ROWS, key=repr)
    assert decontamination.find_leaks(docs, benchmark.limit(0)).isEmpty()
    assert decontamination.find_leaks(corpus.documents(spark, []), benchmark).isEmpty()


def test_benchmark_leaks_flags_documents_containing_benchmark_items(spark, sample):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [normalize(row["text"]) for row in read_rows(sample, "benchmark")]
    texts = {
        row["doc_id"]: normalize(row["text"]) for row in read_rows(sample, "documents")
    }
    expected = sorted(
        (
            (doc_id, any(item in text for item in items))
            for doc_id, text in texts.items()
        ),
        key=repr,
    )
    assert (
        collect_sorted(queries.benchmark_leaks(spark, sample), "doc_id", "contaminated")
        == expected
    )
