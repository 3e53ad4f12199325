import math
import random
from collections import Counter, defaultdict
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layover.llm import parcels, queries, statements, suffix_tree
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_sorted


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on random text in which 'a x' is always followed by 'b', and 'c x' by 'd'."""
    rng = random.Random(0)
    phrases = ["a x b", "c x d", "e", "f", "g"]
    rows = [
        (doc_id, " ".join(rng.choices(phrases, k=300)) + f" rare{doc_id % 40}")
        for doc_id in range(60)
    ]
    return suffix_tree.fit(corpus.documents(spark, rows), divergence=4.0)


def next_word_probabilities(model, history: str) -> dict[str, float]:
    """Walk the tree to get P(word | history) for each vocabulary word, the end token and one unknown word."""
    tree = model.tree
    counts = dict(collect_sorted(model.vocabulary))
    probs = {}
    for word in [*"abcdefgx", *[f"rare{i}" for i in range(40)], "unknown", ""]:
        tokens, offsets = suffix_tree.tokenize_texts(pa.array([f"{history} {word}"]))
        position = len(history.split())
        gain = tree.walk(tree.words.get_indexer(tokens), offsets)[0][position]
        probs[word] = (counts.get(tokens[position], 0) + 0.5) / tree.mass * 10**gain
    return probs


@pytest.mark.parametrize(
    "history", ["", "a", "a x", "e x", "g c x", "unknown", "rare3", "a x b e"]
)
def test_next_word_probabilities_sum_to_one(model, history):
    assert sum(next_word_probabilities(model, history).values()) == pytest.approx(1)


def test_uses_longer_contexts_only_when_informative(model):
    assert (
        next_word_probabilities(model, "e a x")["b"] > 0.99
        and next_word_probabilities(model, "e c x")["d"] > 0.99
    )
    assert next_word_probabilities(model, "unknown x")["b"] == pytest.approx(
        0.5, abs=0.05
    )
    assert [int(level.is_state.sum()) for level in model.tree.levels[1:]] == [2, 0]


def test_score_is_sum_of_token_log_probabilities(spark, model):
    words = "c x d rare1 unknown a x".split()
    expected = sum(
        math.log10(next_word_probabilities(model, " ".join(words[:n]))[word])
        for n, word in enumerate([*words, ""])
    )
    result = suffix_tree.score(
        corpus.documents(spark, [(1, " ".join(words).upper())]), model
    ).first()
    assert (result.n_tokens, result.n_known, result.score) == (
        8,
        7,
        pytest.approx(expected),
    )


def test_scores_are_independent_of_head_size(spark):
    rows = [(i, " ".join(corpus.random_words(i, 200, 60))) for i in range(60)]
    docs = corpus.documents(
        spark, rows + [(100 + i, "once upon a time") for i in range(6)]
    )
    head_only, with_tail = (
        suffix_tree.fit(docs, min_share=share) for share in (1e-6, 0.005)
    )
    expected, result = (
        dict(collect_sorted(suffix_tree.score(docs, fitted), "doc_id", "score"))
        for fitted in (head_only, with_tail)
    )
    assert result == pytest.approx(expected)
    assert result[100] == pytest.approx(
        math.log10(6.5 / with_tail.tree.mass * (5.1 / 6) ** 4)
    )
    assert head_only.tail.isEmpty() and len(with_tail.tree.words) < len(
        head_only.tree.words
    )


def reference_scores(training_texts: list[str], texts: list[str]) -> list[float]:
    """Score texts with a reference model that uses the default parameters and stores full distributions in dicts."""
    counts, successors = Counter(), defaultdict(dict)
    for tokens in ((*corpus.words(text), b"") for text in training_texts):
        counts.update(
            tokens[start : start + n]
            for n in range(1, 5)
            for start in range(len(tokens) - n + 1)
        )
    for ngram, count in counts.items():
        if count >= 5 or len(ngram) == 1:
            successors[ngram[:-1]][ngram[-1]] = count

    @cache
    def get_distribution(context: tuple) -> dict:
        next_counts = successors[context]
        total = counts[context]
        if not context:
            mass = sum(next_counts.values()) + (len(next_counts) + 1) / 2
            return {
                word: (count + 0.5) / mass
                for word, count in (next_counts | {None: 0}).items()
            }
        backoff_probs = get_distribution(context[1:])
        discounted = {
            word: (count - 0.9) / total for word, count in next_counts.items()
        }
        backoff_weight = (1 - sum(discounted.values())) / (
            1 - sum(map(backoff_probs.get, discounted))
        )
        gain = sum(
            count * math.log(discounted[word] / backoff_probs[word])
            for word, count in next_counts.items()
        )
        is_state = gain + (total - sum(next_counts.values())) * math.log(
            backoff_weight
        ) > 2 * len(next_counts)
        return (
            {word: prob * backoff_weight for word, prob in backoff_probs.items()}
            | discounted
            if is_state
            else backoff_probs
        )

    def score_tokens(tokens: tuple) -> float:
        steps = [
            (get_distribution(tokens[max(0, position - 3) : position]), word)
            for position, word in enumerate(tokens)
        ]
        return sum(math.log10(probs.get(word, probs[None])) for probs, word in steps)

    return [score_tokens((*corpus.words(text), b"")) for text in texts]


def test_scores_with_tail_join_match_reference_model(spark, monkeypatch):
    monkeypatch.setattr(parcels, "RANGE_KEYS", 300)
    rng = random.Random(1)
    phrases = [
        " ".join(corpus.random_words(seed, 1 + seed % 5, 90)) for seed in range(120)
    ]
    texts = [" ".join(rng.choices(phrases, k=40)) + f" rare{i}" for i in range(70)]
    fitted = suffix_tree.fit(
        corpus.documents(spark, enumerate(texts[:60])), min_share=0.005
    )
    assert fitted.tail.count() > 200 and len(fitted.tree.levels[0].keys) > 5
    result = dict(
        collect_sorted(
            suffix_tree.score(corpus.documents(spark, enumerate(texts)), fitted),
            "doc_id",
            "score",
        )
    )
    assert result == pytest.approx(
        dict(enumerate(reference_scores(texts[:60], texts))), rel=1e-9
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    empty_df = corpus.documents(spark, [])
    fitted = suffix_tree.fit(docs)
    result = suffix_tree.score(docs, fitted)
    expected_counts = sorted(
        (
            (doc_id, len(corpus.words(text)) + 1)
            for doc_id, text in corpus.EDGE_CASE_ROWS
        ),
        key=repr,
    )
    assert (
        collect_sorted(result, "doc_id", "n_tokens")
        == collect_sorted(result, "doc_id", "n_known")
        == expected_counts
    )
    assert all(-math.inf < score < 0 for (score,) in collect_sorted(result, "score"))
    assert suffix_tree.score(empty_df, fitted).isEmpty()
    assert {
        round(score, 6)
        for (score,) in collect_sorted(
            suffix_tree.score(docs, suffix_tree.fit(empty_df)), "score"
        )
    } == {0}


def test_query_baseline_matches_reference_sql_and_model_beats_it_on_held_out_texts(
    spark, sample
):
    result = queries.suffix_tree_scores(spark, sample)
    assert_rows_equal(
        result.drop("score"),
        corpus.connect_duckdb(sample, 1)
        .sql(statements.UNIGRAM_SCORES)
        .to_arrow_table(),
    )
    score, baseline = (
        result.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > 0.98 * baseline
