import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from layover.llm import language, quality, quality_features, queries
from layover.operators.frames import Workspace
from tests.llm import corpus
from tests.support import collect_sorted

TRAINING_ROWS = [
    (1, "abracadabra abra", "aa"),
    (2, "cadabra ça", "aa"),
    (3, "xyzzy plugh", "bb"),
    (4, "ignored", None),
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length of ``text`` in bits, byte by byte, using PPM method C with exclusion."""
    ngram_counts = Counter()
    for data in (
        b"\xff" * order + training_text.encode() for training_text in training_texts
    ):
        ngram_counts.update(
            (data[pos - size : pos], data[pos])
            for pos in range(order, len(data))
            for size in range(order + 1)
        )
    data, bits = b"\xff" * order + text.encode(), 0.0
    for pos in range(order, len(data)):
        excluded = set()
        for size in reversed(range(order + 1)):
            counts = {
                symbol: count
                for (context, symbol), count in ngram_counts.items()
                if context == data[pos - size : pos]
            }
            total = len(counts) + sum(
                count for symbol, count in counts.items() if symbol not in excluded
            )
            bits -= (
                math.log2(counts.get(data[pos], len(counts)) / total) if counts else 0
            )
            if data[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [1, 3, 5])
def test_code_lengths_match_reference_ppm(spark, order):
    models = language.fit(corpus.documents(spark, TRAINING_ROWS, "lang"), order)
    texts = ["abracadabra", "barça xyz", "", "梦q", "a"]
    expected = [
        [
            reference_ppm_bits(
                [row[1] for row in TRAINING_ROWS if row[2] == lang], text, order
            )
            for lang in ("aa", "bb")
        ]
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))


def test_identify_language_handles_edge_cases_ties_and_empty_input(spark):
    rows = [*corpus.EDGE_CASE_ROWS, (1, "12 + 3 = 15"), (2, "xyzzy")]
    docs = corpus.documents(spark, rows, "lang")
    empty_docs = corpus.documents(spark, [], "lang")
    tied_training_rows = [*TRAINING_ROWS, (5, "xyzzy plugh", "cc"), (6, None, "dd")]
    models = language.fit(corpus.documents(spark, tied_training_rows, "lang"))
    result = language.identify_language(docs, models, docs.columns)
    assert result.count() == len(rows) and "Score" not in result.columns
    assert collect_sorted(result.filter("lang_pred = 'und'"), "doc_id", "score") == [
        (1, 0),
        (900, 0),
        (901, 0),
        (902, 0),
    ]
    assert collect_sorted(result.filter("doc_id = 2"), "lang_pred", "score") == [
        ("bb", pytest.approx(0.5))
    ]
    assert language.identify_language(empty_docs, models).isEmpty()
    assert set(
        collect_sorted(
            language.identify_language(docs, language.fit(empty_docs)), "lang_pred"
        )
    ) == {("und",)}


def test_size_limited_model_keeps_frequent_contexts(spark):
    rows = [(1, "abcd" * 50 + "efghijklmnop", "aa"), (2, "wxyz" * 50, "bb")]
    models = language.fit(corpus.documents(spark, rows, "lang"), max_grams=16)
    assert [len(tree.levels[-1].grams) for tree in models.trees.values()] == [4, 7]


def test_size_limited_model_matches_full_model_code_lengths(spark):
    rows = [(1, "abcd" * 50 + "efghijklmnop", "aa"), (2, "wxyz" * 50, "bb")]
    texts = ["efghijklmnop", "abcd wxyz", "ponm 梦"]
    docs = corpus.documents(spark, [*enumerate(texts), (3, None)])
    models = language.fit(corpus.documents(spark, rows, "lang"), max_grams=30)
    result = language.identify_language(docs, models, docs.columns)
    expected = [
        min(reference_ppm_bits([row[1]], text, 3) for row in rows) / len(text.encode())
        for text in texts
    ]
    assert [
        bits for _, bits in collect_sorted(result, "doc_id", "bits_per_byte")
    ] == pytest.approx([*expected, None])
    assert (
        models.parts > 1 and "a.b" in result.columns and "Score" not in result.columns
    )


def test_sharded_model_preserves_edge_case_rows_without_materializing_text(
    spark, monkeypatch
):
    docs = corpus.documents(spark, [*corpus.EDGE_CASE_ROWS, (1, "xyzzy"), (2, "xyzzy")])
    stored_dtypes = set()
    original_keep = Workspace.keep
    with Workspace(spark) as workspace:
        sharded_models = language.fit(
            corpus.documents(spark, TRAINING_ROWS, "lang"),
            max_grams=38,
            store=workspace.keep,
        )
        monkeypatch.setattr(
            Workspace,
            "keep",
            lambda self, df, **kwargs: stored_dtypes.update(df.dtypes)
            or original_keep(self, df),
        )
        result = language.identify_language(docs, sharded_models)
    monkeypatch.undo()
    expected = language.identify_language(
        docs, language.fit(corpus.documents(spark, TRAINING_ROWS, "lang"))
    )
    assert (
        sharded_models.parts
        and stored_dtypes
        and "string" not in dict(stored_dtypes).values()
    )
    assert collect_sorted(result) == [
        pytest.approx(row) for row in collect_sorted(expected)
    ]


def test_language_accuracy_on_held_out_documents(spark, sample):
    result = queries.language_predictions(spark, sample).join(
        queries.table(spark, sample, "documents"), "doc_id"
    )
    assert (
        result.filter("held_out")
        .agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
        .first()[0]
        > 0.98
    )


def test_quality_recall_per_class_on_held_out_documents(spark, sample):
    result = (
        queries.quality_scores(spark, sample)
        .join(queries.table(spark, sample, "labels"), "doc_id")
        .toPandas()
    )
    held_out = result[result.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.85
    assert ((result.score >= 0.3) == result.predicted).all() and result.score.between(
        0, 1
    ).all()


def reference_quality_metrics(text: str | None) -> dict[str, float]:
    """Compute the quality metrics of a single text in plain Python."""
    data = (text or "").encode()
    words = corpus.words(text)
    lines = [line for line in data.lower().split(b"\n") if line]
    trigrams = [tuple(words[pos : pos + 3]) for pos in range(len(words))]

    def mean_by(items, func) -> float:
        return sum(map(func, items)) / max(len(items), 1)

    def duplicate_ratio(items) -> float:
        return (len(items) - len(set(items))) / max(len(items), 1)

    char_classes = {
        "lower_case": rb"[a-z]",
        "upper_case": rb"[A-Z]",
        "digits": rb"[0-9]",
        "spaces": rb"[ \t]",
        "line_breaks": rb"[\r\n]",
        "full_stops": rb"\.",
        "commas": rb"[,;:]",
        "exclamations": rb"[!?]",
        "symbols": rb"(?![A-Za-z0-9.,;:!?])[!-~]",
        "controls": rb"(?![\t\r\n])[\x00-\x1f]",
        "beyond_ascii": rb"[\x80-\xff]",
    }
    return {
        name: math.sqrt(len(re.findall(pattern, data)) / max(len(data), 1))
        for name, pattern in char_classes.items()
    } | {
        "byte_entropy": -sum(
            n / len(data) * math.log2(n / len(data)) for n in Counter(data).values()
        ),
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(mean_by(words, len)),
        "short_words": mean_by(words, lambda word: len(word) <= 3),
        "long_words": mean_by(words, lambda word: len(word) >= 20),
        "log_words_per_line": math.log1p(len(words) / max(len(lines), 1)),
        "repeated_words": duplicate_ratio(words),
        "commonest_word": (max(Counter(words).values(), default=1) - 1)
        / max(len(words), 1),
        "repeated_triples": duplicate_ratio(trigrams),
        "repeated_lines": duplicate_ratio(lines),
    }


def test_quality_metrics_match_reference():
    texts = [text for _, text in corpus.EDGE_CASE_ROWS] + [
        "Buy now!\nBUY now!\n\n$5, or #6; buy now! Buy now!\r\nEnd."
    ]
    for text, metrics in zip(
        texts, quality_features.measure(pa.array(texts, pa.string())), strict=True
    ):
        assert dict(zip(quality_features.FEATURE_NAMES, metrics)) == pytest.approx(
            reference_quality_metrics(text)
        )


def test_quality_weights_match_reference_gradient_descent(spark):
    # Synthetic texts with injected noise; every seventh preference is flipped to favor the noisier text.
    texts = [
        " ".join(corpus.random_words(noise, 40 + noise)) + " $#" * noise
        for noise in range(30)
    ]
    pairs = [
        (a, b) if (a + b) % 7 else (b, a)
        for a in range(30)
        for b in range(a + 1, 30, 3)
    ]
    preferences = spark.createDataFrame(pairs, "winner long, loser long")
    ranker = quality.fit_preferences(
        corpus.documents(spark, enumerate(texts)), preferences, penalty=0.1
    )

    metrics = np.array(
        [list(reference_quality_metrics(text).values()) for text in texts]
    )
    standardized = (
        (metrics - np.median(metrics, axis=0)) / np.maximum(metrics.std(axis=0), 0.01)
    ).clip(-6, 6)
    features = np.hstack(
        [standardized, (standardized - 1).clip(0), (-standardized - 1).clip(0)]
    )
    feature_diffs = np.array([features[a] - features[b] for a, b in pairs])
    weights = np.zeros(features.shape[1])
    for _ in range(10_000):
        weights += 0.03 * (
            (feature_diffs / (1 + np.exp(feature_diffs @ weights))[:, None]).mean(
                axis=0
            )
            - 0.1 * weights
        )
    assert (
        ranker.weights == pytest.approx(weights, abs=1e-6)
        and np.abs(weights).max() > 0.05
    )


def test_preference_model_ranks_held_out_documents_and_applies_quantile_threshold(
    spark,
):
    rows = [
        (noise, " ".join(corpus.random_words(noise, 100)) + " $#" * noise)
        for noise in range(60)
    ]
    pairs = [(a, b) for a in range(0, 60, 2) for b in range(a + 2, 60, 6)] + [
        (1, None),
        (1, 999),
    ]
    docs = corpus.documents(spark, rows)
    ranker = quality.fit_preferences(
        docs, spark.createDataFrame(pairs, "winner long, loser long")
    )
    result = quality.classify(
        docs, quality.set_threshold_at_quantile(docs, ranker, 0.25)
    ).toPandas()
    held_out = result[result.doc_id % 2 == 1]
    assert (
        held_out.score.rank().corr(held_out.doc_id) < -0.95
        and abs((result.predicted == 0).sum() - 15) <= 1
    )


def test_threshold_minimizes_errors_on_all_labels_not_just_training_sample(spark):
    # Synthetic texts with increasing amounts of injected noise.
    rows = [
        (noise, " ".join(corpus.random_words(noise, 100)) + " $#" * noise)
        for noise in range(200)
    ]
    labels = spark.createDataFrame(
        [(noise, int(noise < 90)) for noise, _ in rows], "doc_id long, quality int"
    )
    docs = corpus.documents(spark, rows)
    result = (
        quality.classify(docs, quality.fit_labels(docs, labels, max_labels=10))
        .join(labels, "doc_id")
        .toPandas()
    )
    min_errors = min(
        ((result.merit >= threshold) != result.quality).sum()
        for threshold in result.merit
    )
    assert (result.predicted != result.quality).sum() == min_errors


def test_quality_classifier_handles_edge_cases_and_missing_labels(spark):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS)
    labels = [
        (900, 0),
        (904, 0),
        (906, 1),
        (906, 1),
        (907, 1),
        (905, 0),
        (905, 1),
        (None, 1),
        (903, None),
        (5, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    ranker = quality.fit_labels(docs, labels)
    result = quality.classify(docs, ranker).toPandas()
    scores = result.groupby("doc_id").score.max()
    assert (
        len(result) == len(corpus.EDGE_CASE_ROWS) and result.score.between(0, 1).all()
    )
    assert scores[900] == scores[901] < 0.3 <= scores[906]
    assert quality.classify(corpus.documents(spark, []), ranker).isEmpty()
    for insufficient_labels in (labels.limit(0), labels.filter("quality = 1")):
        assert set(
            collect_sorted(
                quality.classify(docs, quality.fit_labels(docs, insufficient_labels)),
                "predicted",
            )
        ) == {(1,)}
