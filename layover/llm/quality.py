"""Learn a document quality score from pairwise preferences with the Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features. The probability that one document is
preferred to another is the sigmoid of the difference between their raw scores. Preferences determine only the ranking,
so the decision threshold is set at a quantile of the raw scores.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import annotate, to_list_array
from layover.llm.quality_features import FEATURE_NAMES, measure
from layover.llm.tables import MAX_BROADCAST_KEYS, with_running_totals, text_hash
from layover.operators.frames import Workspace

# The score of a document exactly at the decision threshold.
PASS_SCORE = 0.3
_PAIR_BATCH_SIZE = 20_000


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


@dataclass(frozen=True)
class QualityRanker:
    """Linear model over standardised features. Documents with a raw score below ``cut`` are rejected."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def features(self, raw_features: np.ndarray) -> np.ndarray:
        """Standardise and clip features, adding hinge terms for both tails since either can indicate low quality."""
        standardised = np.clip((raw_features - self.centre) / self.spread, -6, 6)
        return np.hstack(
            [
                standardised,
                np.maximum(standardised - 1, 0),
                np.maximum(-standardised - 1, 0),
            ]
        )

    def merits(self, raw_features: np.ndarray) -> np.ndarray:
        return (self.features(raw_features) * self.weights).sum(axis=1)

    def describe(self, texts: pa.Array) -> list:
        raw_scores = self.merits(measure(texts))
        odds = np.exp(np.clip(raw_scores - self.cut, -30, 30))
        scores = PASS_SCORE * odds / (PASS_SCORE * odds + (1 - PASS_SCORE))
        return [scores, (scores >= PASS_SCORE).astype(np.int32), raw_scores]


def _collect_sample_features(
    documents: DataFrame, ids: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect the rows of ``ids`` that match a document, sorted by ID, and the raw features of one text for each.

    ``ids`` must be small enough to broadcast and collect.
    """

    def extract_features(texts: pa.Array) -> list:
        return [
            to_list_array(
                measure(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURE_NAMES)
            )
        ]

    sample_df = (
        documents.select("doc_id", "text")
        .join(F.broadcast(ids), "doc_id")
        .withColumn("text_hash", text_hash())
    )
    features_df = annotate(
        sample_df,
        extract_features,
        "figures array<double>",
        [*ids.columns, "text_hash"],
    )
    table = (
        features_df.groupBy(*ids.columns)
        .agg(F.min_by("figures", "text_hash").alias("figures"))
        .toArrow()
    )
    table = table.sort_by("doc_id")
    return table, table["figures"].combine_chunks().flatten().to_numpy().reshape(
        -1, len(FEATURE_NAMES)
    )


def _fit_pairs(
    raw_features: np.ndarray, winners: np.ndarray, losers: np.ndarray, penalty: float
) -> QualityRanker:
    """Minimise the mean logistic loss on the feature differences, plus a ridge penalty, by Newton's method."""
    if not len(winners):
        return QualityRanker(
            np.zeros(len(FEATURE_NAMES)),
            np.ones(len(FEATURE_NAMES)),
            np.zeros(3 * len(FEATURE_NAMES)),
        )
    ranker = QualityRanker(
        np.median(raw_features, axis=0),
        np.maximum(raw_features.std(axis=0), 0.01),
        np.zeros(3 * len(FEATURE_NAMES)),
    )
    features = ranker.features(raw_features)
    weights = ranker.weights
    for _ in range(50):
        gradient = penalty * weights
        hessian = penalty * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            feature_diffs = features[winners[batch]] - features[losers[batch]]
            error_prob = _sigmoid(-feature_diffs @ weights)
            gradient -= feature_diffs.T @ error_prob / len(winners)
            hessian += (
                (feature_diffs.T * (error_prob * (1 - error_prob)))
                @ feature_diffs
                / len(winners)
            )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(1, np.linalg.norm(step))
        if np.abs(step).max() < 1e-8:
            break
    return replace(ranker, weights=weights)


def fit_preferences(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 25_000,
    penalty: float = 0.01,
) -> QualityRanker:
    """Fit a ranker on (``winner``, ``loser``) document ID pairs. Set its threshold with ``set_threshold_at_quantile``.

    Uses at most ``max_pairs`` distinct pairs, sampled by hash. Pairs with a null or unknown ID are ignored.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = distinct_pairs.orderBy(
        F.xxhash64("winner", "loser"), "winner", "loser"
    ).limit(max_pairs)
    table, raw_features = _collect_sample_features(
        documents, pairs.select(F.explode(F.array("*")).alias("doc_id")).distinct()
    )
    doc_ids = table["doc_id"].to_numpy()
    pair_ids = pairs.toPandas().to_numpy(np.int64)
    winners, losers = np.searchsorted(
        doc_ids, pair_ids[np.isin(pair_ids, doc_ids).all(axis=1)]
    ).T
    return _fit_pairs(raw_features, winners, losers, penalty)


def _find_best_threshold(
    documents: DataFrame, labels: DataFrame, ranker: QualityRanker
) -> float:
    """Return the midpoint between adjacent raw scores that minimises misclassifications over all labelled documents."""
    texts = documents.select("doc_id", "text")
    raw_score = F.col("merit")
    # Avoid shuffling text: if there are too many labels to broadcast, score all documents and join only the scores.
    if labels.count() <= MAX_BROADCAST_KEYS:
        texts = texts.join(F.broadcast(labels.select("doc_id")), "doc_id", "left_semi")
    scored = classify(
        texts.withColumn("text_hash", text_hash()), ranker, keep=("doc_id", "text_hash")
    )
    labelled = (
        scored.groupBy("doc_id")
        .agg(F.min_by(raw_score, "text_hash").alias("merit"))
        .join(labels, "doc_id")
    )
    with Workspace(documents.sparkSession) as workspace:
        score_totals = workspace.keep(
            labelled.groupBy("merit").agg(
                F.sum(2 * F.col("quality") - 1).alias("more_good")
            )
        )
        max_score = score_totals.agg(F.max(raw_score)).first()[0]
        candidates = with_running_totals(
            workspace, score_totals, [raw_score], mistakes=F.col("more_good")
        ).filter(raw_score < max_score)
        best = candidates.agg(F.min(F.struct("mistakes", "merit"))).first()[0]
        if best is None:
            return max_score
        return (
            best.merit
            + score_totals.filter(raw_score > best.merit)
            .agg(F.min(raw_score))
            .first()[0]
        ) / 2


def fit_labels(
    documents: DataFrame,
    labels: DataFrame,
    max_labels: int = 50_000,
    pairs_per_label: int = 4,
    penalty: float = 0.01,
) -> QualityRanker:
    """Fit a ranker on binary ``quality`` labels per ``doc_id``, preferring positive (1) to negative (0) documents.

    Weights are fitted on at most ``max_labels`` labels, sampled by hash, with about ``pairs_per_label`` pairs each.
    The threshold is the raw score quantile that minimises misclassifications over all labelled documents. Null or
    conflicting labels and labels without a document are ignored. If either class is missing, the ranker is untrained
    and every document passes.
    """
    valid_labels = labels.filter(
        F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    clean_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .filter(F.col("quality").isin(0, 1))
    )
    table, raw_features = _collect_sample_features(
        documents,
        clean_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labels),
    )
    is_positive = table["quality"].to_numpy() == 1
    if is_positive.all() or not is_positive.any():
        return _fit_pairs(raw_features, np.array([], int), np.array([], int), penalty)

    rng = np.random.default_rng(0)
    pair_indices = [
        rng.permutation(
            np.resize(np.flatnonzero(mask), pairs_per_label * len(is_positive))
        )
        for mask in (is_positive, ~is_positive)
    ]
    ranker = _fit_pairs(raw_features, *pair_indices, penalty)
    return replace(ranker, cut=_find_best_threshold(documents, clean_labels, ranker))


def set_threshold_at_quantile(
    documents: DataFrame, ranker: QualityRanker, reject_fraction: float
) -> QualityRanker:
    """Return a copy of the ranker that rejects ``reject_fraction`` of the documents, to within 0.001%. Ties pass."""
    quantiles = classify(documents, ranker, keep=()).approxQuantile(
        "merit", [reject_fraction], 1e-5
    )
    return replace(ranker, cut=quantiles[0]) if quantiles else ranker


def classify(
    documents: DataFrame, ranker: QualityRanker, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Score each row using only its full text, returning the ``keep`` columns, ``score``, ``predicted`` and ``merit``.

    ``score`` increases from 0 to 1 with the raw score (``merit``) and equals ``PASS_SCORE`` at the threshold.
    ``predicted`` is 1 at or above the threshold. Null text is treated as empty. Null and duplicate IDs pass through,
    empty input returns no rows, and the new columns replace any ``keep`` columns with the same name.
    """
    return annotate(
        documents, ranker.describe, "score double, predicted int, merit double", keep
    )
