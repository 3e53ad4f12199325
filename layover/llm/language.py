"""Language identification using prediction by partial matching (PPM): predict the language with the shortest encoding.

Each language has a tree of byte contexts up to a fixed order. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). The statistics are frozen after training, so
a text's code length is exact and depends only on the text.

A byte's code length is a sum over its matching contexts and n-grams in the tree. A model too large for one executor
can therefore be applied in shards, one scan per shard, without pruning. Between scans, only the digest and running bit
totals of each distinct text are stored.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.llm.batches import (
    annotate,
    to_list_array,
    count_keys,
    flatten_to_bytes,
    named,
    lengths_to_offsets,
    offsets_to_run_ids,
    sum_runs,
    get_non_conflicting_names,
)
from layover.llm.tables import join_lookup_table
from layover.operators.frames import Workspace, materialized

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# This byte never occurs in valid UTF-8, so it is safe to use as start-of-text padding.
_START_MARKER = b"\xff"
# A key packs the language ID into the high bits, and the context bytes and next symbol into the low bits.
_GRAM_BITS = 48
_ENTRY_KEY = ["lang", "length", "is_context", "gram"]
# Code lengths within this relative tolerance are treated as a tie.
_ROUNDING_TOLERANCE = 1e-12
_PREDICTION_ARROW_TYPES = {
    "lang_pred": pa.string(),
    "score": pa.float64(),
    "bits_per_byte": pa.float64(),
}
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


def _encode_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack each byte and the preceding ``order`` bytes into an integer. Return these n-grams and the text offsets."""
    data, offsets = flatten_to_bytes(texts, _START_MARKER * order)
    padded = data.tobytes() + _START_MARKER * 8
    ngrams = np.ndarray(len(data), ">u8", padded, strides=1) >> np.uint64(
        8 * (7 - order)
    )
    is_text_byte = (
        np.frombuffer(padded, np.uint8)[order : order + len(data)] != _START_MARKER[0]
    )
    return ngrams[is_text_byte].view(np.int64), lengths_to_offsets(
        np.diff(offsets) - order
    )


@dataclass
class _ContextLevel:
    """Lookup tables for one context order: escape cost per context and code length adjustment per n-gram, in bits."""

    grams: pd.Index
    symbol_bits: np.ndarray
    contexts: pd.Index
    escape_bits: np.ndarray


class ContextTree:
    """The frozen model of one language, or a shard of it, built from its rows of ``_build_code_table``."""

    def __init__(self, entries: pd.DataFrame, order: int):
        self.levels: list[_ContextLevel] = []
        for length in range(order + 1):
            level_entries = entries[entries["length"] == length]
            ngrams, contexts = (
                level_entries[~level_entries["is_context"]],
                level_entries[level_entries["is_context"]],
            )
            columns = [
                (pd.Index(rows["gram"]), np.append(rows["bits"], 0))
                for rows in (ngrams, contexts)
            ]
            self.levels.append(_ContextLevel(*columns[0], *columns[1]))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return this tree's adjustment to the 8-bit base cost of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        for length, level in enumerate(self.levels):
            suffixes = ngrams & ((1 << 8 * (length + 1)) - 1)
            bits += level.symbol_bits[level.grams.get_indexer(suffixes)]
            bits += level.escape_bits[level.contexts.get_indexer(suffixes >> 8)]
        return bits


def _build_context_trees(
    entries: DataFrame, languages: Sequence[str], order: int
) -> dict[str, ContextTree]:
    table = entries.toArrow().to_pandas()
    return {
        lang: ContextTree(table[table["lang"] == lang_id], order)
        for lang_id, lang in enumerate(languages)
    }


@dataclass
class LanguageModels:
    """Per-language trees of the most frequent entries. Any others stay in ``rest``, applied in ``parts`` shards."""

    order: int
    trees: dict[str, ContextTree]
    rest: DataFrame | None = None
    parts: int = 0

    def further_parts(self) -> Iterator["LanguageModels"]:
        for shard_id in range(self.parts):
            entries = self.rest.filter(
                F.pmod(F.xxhash64(*_ENTRY_KEY), F.lit(self.parts)) == shard_id
            )
            yield LanguageModels(
                self.order, _build_context_trees(entries, list(self.trees), self.order)
            )

    def code_lengths(self, texts: pa.Array, base_bits: int = 8) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns), excluding other shards."""
        ngrams, offsets = _encode_ngrams(texts, self.order)
        inverse, unique_ngrams = pd.factorize(ngrams)
        lengths = [
            sum_runs((base_bits + tree.bits(unique_ngrams))[inverse], offsets)
            for tree in self.trees.values()
        ]
        return np.array(lengths).reshape(len(self.trees), len(texts)).T

    def added_bits(self, texts: pa.Array) -> list:
        return [
            to_list_array(
                self.code_lengths(texts, 0).ravel(),
                np.arange(len(texts) + 1) * len(self.trees),
            )
        ]

    def first_bits(self, texts: pa.Array) -> list:
        return [*self.added_bits(texts), *_measure_texts(texts)]

    def describe(self, texts: pa.Array) -> list:
        if not self.trees:
            return [
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                pa.nulls(len(texts), pa.float64()),
            ]
        return _build_predictions(
            self.code_lengths(texts), *_measure_texts(texts), list(self.trees)
        )


def _measure_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's size in bytes and whether it contains a letter."""
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64), has_letter


def _build_predictions(
    bits: np.ndarray,
    sizes: np.ndarray,
    has_letter: np.ndarray,
    languages: Sequence[str],
) -> list:
    min_bits = bits.min(axis=1)
    best_lang = np.array(languages, object)[
        (bits <= min_bits[:, None] * (1 + _ROUNDING_TOLERANCE)).argmax(axis=1)
    ]
    posterior = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
    bits_per_byte = min_bits / np.maximum(sizes, 1)
    return [
        np.where(has_letter, best_lang, UNDETERMINED),
        posterior * has_letter,
        pa.array(bits_per_byte, mask=~has_letter),
    ]


def _last_bytes(column_name: str, count_expr: str) -> Column:
    return F.expr(f"{column_name} & (shiftleft(1L, 8 * ({count_expr})) - 1)")


def _expand_suffixes(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Explode each key into one suffix ``gram`` per context ``length``."""
    exploded = ngram_counts.withColumn(
        "length", F.explode(F.sequence(F.lit(0), F.lit(order)))
    )
    lang = F.shiftright("key", _GRAM_BITS)
    ngram = _last_bytes("key", "length + 1")
    return exploded.select(lang.alias("lang"), "length", ngram.alias("gram"), "count")


def _build_code_entries(
    ngrams: DataFrame, symbol_bits: Column, escape_bits: Column
) -> DataFrame:
    entry_specs = (
        (False, F.col("gram"), symbol_bits),
        (True, F.shiftright("gram", 8), escape_bits),
    )
    symbols, contexts = (
        ngrams.select("lang", "length", F.lit(is_context), ngram, bits).toDF(
            *_ENTRY_KEY, "bits"
        )
        for is_context, ngram, bits in entry_specs
    )
    return symbols.union(contexts.dropDuplicates(_ENTRY_KEY))


def _build_code_table(
    workspace: Workspace, ngram_counts: DataFrame, order: int
) -> DataFrame:
    """Compute, from the full counts, the ``bits`` that each context and n-gram adds to a matching byte's code length.

    A context adds its escape cost. An n-gram cancels that cost and replaces the shorter context's code with its own.
    """
    # Window partitions stay small because a context has at most 256 symbols.
    context_window = Window.partitionBy("lang", "length", F.shiftright("gram", 8))
    count, escapes, total = map(F.col, ("count", "escapes", "total"))
    stats = (
        _expand_suffixes(ngram_counts, order)
        .groupBy("lang", "length", "gram")
        .agg(F.sum(count).alias("count"))
    )
    stats = stats.withColumn("escapes", F.count("*").over(context_window))
    stats = workspace.keep(
        stats.withColumn("total", F.sum(count).over(context_window) + escapes)
    )
    lower_order = stats.selectExpr(
        "lang",
        "length + 1 AS length",
        "gram AS ending",
        "count AS was",
        "total AS was_of",
    )
    joined = stats.withColumn("ending", _last_bytes("gram", "length"))
    joined = joined.join(lower_order, ["lang", "length", "ending"], "left").fillna(
        {"was": 1, "was_of": 256}
    )
    # An escape excludes this context's symbols, so the shorter context is renormalised over the remaining ones.
    excluded_mass = F.sum("was").over(context_window) / F.col("was_of")
    joined = joined.withColumn(
        "escape_bits", -F.log2(escapes / total / (1 - excluded_mass))
    )
    symbol_bits = (
        F.log2(F.col("was") / F.col("was_of"))
        - F.log2(count / total)
        - F.col("escape_bits")
    )
    return workspace.keep(
        _build_code_entries(joined, symbol_bits, F.col("escape_bits"))
    )


def _keep_most_frequent(ngram_counts: DataFrame, max_per_lang: int) -> DataFrame:
    """Keep up to ``max_per_lang`` most frequent keys per language. Buckets of similar counts are never split."""
    bucketed = ngram_counts.withColumns(
        {"lang": F.shiftright("key", _GRAM_BITS), "grade": F.floor(F.log(1.1, "count"))}
    )
    running_total = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    top_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("count", running_total)
        .filter(F.col("count") <= max_per_lang)
    )
    return bucketed.join(
        F.broadcast(top_buckets), ["lang", "grade"], "left_semi"
    ).select("key", "count")


def fit(
    documents: DataFrame,
    order: int = 3,
    max_grams: int = 2_000_000,
    store: Callable[[DataFrame], DataFrame] = materialized,
) -> LanguageModels:
    """Train PPM models on all documents with a ``lang`` and non-empty ``text``. Duplicates are counted each time.

    ``max_grams`` limits how much of the model is sent to the executors at once and does not affect results. It is split
    equally across languages. Entries beyond a language's most frequent highest-order n-grams stay in a DataFrame, which
    costs ``identify_language`` extra scans. That DataFrame is written by ``store``, which may be a workspace method.
    More than ``MAX_LANGUAGES`` distinct ``lang`` values suggests the wrong column and raises ``ValueError``.
    """
    if not 1 <= order < _GRAM_BITS // 8:
        raise ValueError(f"the order must be from 1 to {_GRAM_BITS // 8 - 1}")
    labelled = documents.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    )
    labelled = labelled.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    languages = [
        lang
        for (lang,) in labelled.select("lang")
        .distinct()
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    ]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} values")
    if not languages:
        return LanguageModels(order, {})

    def encode_keys(texts: pa.Array, labels: pa.Array) -> np.ndarray:
        ngrams, offsets = _encode_ngrams(texts, order)
        lang_ids = (
            pc.index_in(labels, pa.array(languages, labels.type))
            .to_numpy()
            .astype(np.int64)
        )
        return ngrams | (lang_ids << _GRAM_BITS)[offsets_to_run_ids(offsets)]

    with Workspace(documents.sparkSession) as workspace:
        ngram_counts = workspace.keep(count_keys(labelled, encode_keys, "lang"))
        entries = _build_code_table(workspace, ngram_counts, order)
        max_per_lang = max_grams // len(languages)
        if (
            ngram_counts.groupBy(F.shiftright("key", _GRAM_BITS))
            .count()
            .filter(F.col("count") > max_per_lang)
            .isEmpty()
        ):
            return LanguageModels(
                order, _build_context_trees(entries, languages, order)
            )
        top_entries = workspace.keep(
            _build_code_entries(
                _expand_suffixes(
                    _keep_most_frequent(ngram_counts, max_per_lang), order
                ).distinct(),
                F.lit(0),
                F.lit(0),
            )
        )
        remaining_entries = store(entries.join(top_entries, _ENTRY_KEY, "left_anti"))
        trees = _build_context_trees(
            entries.join(top_entries, _ENTRY_KEY, "left_semi"), languages, order
        )
    return LanguageModels(
        order, trees, remaining_entries, -(-remaining_entries.count() // max_grams)
    )


def _text_digest() -> Column:
    return F.unhex(F.md5(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def _predict_with_sharded_models(
    workspace: Workspace, documents: DataFrame, models: LanguageModels
) -> DataFrame:
    """Return the prediction (``verdict``) and row count (``uses``) for each distinct text, keyed by ``digest``."""
    texts = documents.select("text", _text_digest().alias("digest"))
    languages = list(models.trees)

    def score_texts(score_batch: Callable, schema: str) -> DataFrame:
        scored = annotate(texts, score_batch, schema, ["digest"])
        aggregations = [F.first(name).alias(name) for name in scored.columns[1:]]
        return scored.groupBy("digest").agg(*aggregations, F.count("*").alias("uses"))

    def predict_batch(
        added_bits: pa.Array, sizes: pa.Array, has_letter: pa.Array
    ) -> pa.Array:
        bits = 8 * sizes.to_numpy()[:, None] + added_bits.flatten().to_numpy().reshape(
            -1, len(languages)
        )
        predictions = _build_predictions(
            bits, sizes.to_numpy(), has_letter.to_numpy(zero_copy_only=False), languages
        )
        return pa.StructArray.from_arrays(
            list(map(pa.array, predictions, _PREDICTION_ARROW_TYPES.values())),
            list(_PREDICTION_ARROW_TYPES),
        )

    totals = workspace.keep(
        score_texts(
            replace(models, rest=None).first_bits,
            "bits array<double>, size long, lettered boolean",
        )
    )
    for shard in models.further_parts():
        joined = totals.join(
            score_texts(shard.added_bits, "more array<double>").drop("uses"), "digest"
        )
        summed = joined.withColumn(
            "bits",
            F.zip_with("bits", "more", lambda bits, added_bits: bits + added_bits),
        )
        totals = workspace.keep(summed.drop("more"), replacing=totals)
    prediction = F.arrow_udf(predict_batch, _PREDICTION_SCHEMA)(
        "bits", "size", "lettered"
    )
    return workspace.keep(
        totals.select("digest", "uses", prediction.alias("verdict")), replacing=totals
    )


def identify_language(
    documents: DataFrame, models: LanguageModels, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns, ``lang_pred``, ``score`` and ``bits_per_byte``. Texts are scored in full.

    ``score`` is the predicted language's posterior under a uniform prior, with ties broken by language name. Texts that
    are null or have no letters get ``und``, a score of 0 and null bits, as do all texts if the model is empty. Null and
    duplicate IDs pass through, empty input gives empty output, and new columns replace kept columns of the same name.
    """
    if not models.parts:
        return annotate(
            documents, replace(models, rest=None).describe, _PREDICTION_SCHEMA, keep
        )
    # Give the passthrough columns simple temporary aliases for the join.
    aliases = {
        name: f"_{index}"
        for index, name in enumerate(
            get_non_conflicting_names(keep, list(_PREDICTION_ARROW_TYPES))
        )
    }
    aliased = documents.select(
        *[named(name).alias(alias) for name, alias in aliases.items()],
        _text_digest().alias("digest"),
    )
    with Workspace(documents.sparkSession) as workspace:
        joined = join_lookup_table(
            aliased,
            _predict_with_sharded_models(workspace, documents, models),
            "digest",
            F.to_json(F.struct(*aliased.columns)),
        )
        return materialized(
            joined.select(
                *[F.col(alias).alias(name) for name, alias in aliases.items()],
                "verdict.*",
            )
        )
