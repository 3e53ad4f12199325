"""Tests for spelling variant grouping. The words are synthetic and deliberately misspelled."""

import random

import pytest
from pyspark.sql import functions as F

from layover import session
from layover.llm import spelling
from layover.operators.frames import Workspace
from tests.llm import corpus, plain
from tests.support import collect_sorted


def make_words_df(spark, rows):
    df = spark.createDataFrame(rows, "word string, n long")
    return df.withColumns(
        dict.fromkeys(("form", "Root", "length", "start", "key"), F.lit("extra"))
    )


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Return word counts over a small alphabet, which produces many similar words and repeated-letter runs.

    About a third of the words share a long prefix.
    """
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé😀", [4, 4, 1, 1], k=rng.randint(1, 9)))
        for _ in range(4000)
    ]
    words += ["aaaaaaaaaaaab" + word for word in words[:1500]] + [
        "ab" * 150 + suffix for suffix in ("", "a", "b", "ab")
    ]
    return {word: rng.choice([2, 2, 3, 20, 20, 29, 200, 2000]) for word in words}


@pytest.mark.parametrize("block_words", [40, spelling.BLOCK_WORDS])
def test_variant_groups_match_brute_force(spark, counts, block_words):
    expected = plain.find_spelling_variants(counts)
    assert any(form not in (None, root) for _, form, root, *_ in expected)
    with session.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "101"):
        assert (
            collect_sorted(
                spelling.group_variants(
                    make_words_df(spark, counts.items()), block_words=block_words
                )
            )
            == expected
        )


def test_blocks_do_not_exceed_size_limit(spark, counts):
    with Workspace(spark) as workspace:
        entries = spelling._build_block_entries(
            workspace, spark.createDataFrame(counts.items(), "word string, n long"), 40
        )
        assert (
            entries.groupBy(spelling._block_key())
            .count()
            .agg(F.max("count"))
            .first()[0]
            <= 40
        )


def test_handles_edge_case_words_and_empty_input(spark):
    long_word = "x" * 20_000
    rows = [
        (long_word, 30),
        (long_word[1:], 1),
        (long_word[1:], 2),
        (None, 5),
        ("x", None),
        ("y", 0),
        ("alone", 1),
    ]
    assert collect_sorted(spelling.group_variants(make_words_df(spark, rows))) == [
        ("alone", None, "alone", 1, 0, None),
        (long_word[1:], long_word, long_word, 3, 1, 30),
        (long_word, None, long_word, 30, 1, None),
    ]
    assert spelling.group_variants(
        spelling.vocabulary(spelling.extract_words(corpus.documents(spark, [])))
    ).isEmpty()


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    rows = [
        (
            1,
            "Spelling, SPELLING2spelling ÉCOLIERS Écoliers écoliers sixsix sixsix abcdefgāabcdefg onceonly",
        )
    ]
    words = spelling.extract_words(
        corpus.documents(spark, rows + corpus.EDGE_CASE_ROWS).withColumn(
            "word", F.lit("extra")
        )
    )
    assert collect_sorted(spelling.vocabulary(words)) == [
        ("abcdefg", 2),
        ("spelling", 3),
        ("Écoliers", 2),
    ]
