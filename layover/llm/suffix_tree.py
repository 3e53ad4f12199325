"""Language-model scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

The root is the unigram distribution with add-half smoothing. Below it, a context of preceding words becomes a state
if its next-word distribution diverges enough from that of its longest suffix state. A state stores discounted
probabilities for its frequent successors and backs off to that suffix to distribute the remaining probability mass.
Each token is scored in the longest state that is a suffix of its history.

The tree grows with the corpus, so counting and state selection run on DataFrames. A token's *gain* is the log10 ratio
of its probability to its unigram probability. It is the sum of the *backoff* weight of each state that is a suffix of
its history and the *step* weight of each stored n-gram ending at the token. Because the gain is additive, the *head*
(the most frequent n-grams) can be evaluated locally on every executor, while the long *tail* is looked up with a join.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm import parcels
from layover.llm.batches import (
    annotate,
    to_list_array,
    count_keys,
    lengths_to_offsets,
    places,
    sanitize_utf8,
    find_run_starts,
    sum_runs,
    slices,
)
from layover.llm.tables import with_row_id
from layover.llm.words import split
from layover.operators.frames import Workspace, materialized, union_all
from layover.session import eager_shuffle_cleanup

# End-of-text token appended to every text.
END_TOKEN = 0
_SIEVE_CELLS = 1 << 20
_SIEVE_SHIFTS = (40, 46, 52)
_LOOKUP_RESULT_COLUMNS = ("found", "found_log_counts", "tail_gain")


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened word hashes, with ``END_TOKEN`` after each text, and the offsets of the texts."""
    words = split(texts)
    return np.insert(
        words.hashes.view(np.int64), words.offsets[1:], END_TOKEN
    ), lengths_to_offsets(words.counts + 1)


def _extended(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Compute n-gram keys with a rolling hash: rotate the context hash left by one bit and XOR the last word's hash."""
    return (contexts << 1 | contexts >> 63 & 1) ^ words


def _extract_context_hashes(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    rotated = (keys ^ words).view(np.uint64)
    return (rotated >> 1 | rotated << 63).view(np.int64)


def _extend_context_column(context_col: str, word_col: str) -> Column:
    return (
        F.shiftleft(context_col, 1)
        .bitwiseOR(F.shiftrightunsigned(context_col, 63))
        .bitwiseXOR(F.col(word_col))
    )


@dataclass
class Sieve:
    """A size-bounded Bloom filter. It has no false negatives, so saturation adds work but does not affect results."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "Sieve":
        cells = np.zeros(min(1 << df.count().bit_length(), _SIEVE_CELLS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _SIEVE_SHIFTS
        )
        cell_index = F.col("key").bitwiseAND(len(cells) - 1).alias("cell")
        table = (
            df.groupBy(cell_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        cells[table["cell"].to_numpy()] = table["bits"].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys & len(self.cells) - 1]
        might_contain = 1
        for shift in _SIEVE_SHIFTS:
            might_contain = might_contain & cells >> (keys >> shift & 63)
        return might_contain.astype(bool)


@dataclass
class Level:
    """Head n-grams of one length. Each key combines the context's index in the parent level with the word id."""

    keys: pd.Index
    steps: np.ndarray
    # For each context (an n-gram of the parent level): whether it is a state, and its backoff weight.
    is_state: np.ndarray
    backoffs: np.ndarray


@dataclass
class SuffixTree:
    """The in-memory model: head words and counts, context levels below the root, and a Bloom filter of tail keys."""

    train_tokens: int
    distinct_tokens: int
    words: pd.Index
    counts: np.ndarray
    levels: list[Level] = field(default_factory=list)
    tail: Sieve | None = None

    @property
    def mass(self) -> float:
        """The denominator of the unigram distribution, treating all out-of-vocabulary words as one extra symbol."""
        return self.train_tokens + 0.5 * (self.distinct_tokens + 1)

    def walk(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each token's gain from the head and, per level, a mask of the tokens that end a head n-gram."""
        gains = np.zeros(len(word_ids))
        ngram_ids = word_ids
        head_masks = []
        for level in self.levels:
            contexts = np.roll(ngram_ids, 1)
            contexts[offsets[:-1]] = -1
            # Apriori pruning: an n-gram can only be frequent if its (n-1)-gram prefix and suffix both are.
            candidates = np.flatnonzero((contexts >= 0) & (ngram_ids >= 0))
            ngram_ids = np.full(len(word_ids), -1)
            ngram_ids[candidates] = level.keys.get_indexer(
                contexts[candidates] * len(self.words) + word_ids[candidates]
            )
            gains += (
                np.append(level.backoffs, 0)[contexts]
                + np.append(level.steps, 0)[ngram_ids]
            )
            head_masks.append(ngram_ids >= 0)
        return gains, head_masks

    def grow(
        self, parent_keys: pd.Index, ngrams: pa.Table, states: pa.Table
    ) -> pd.Index:
        """Append a level below the n-grams in ``parent_keys`` and return the hash keys of the new level's n-grams."""
        context = ngrams["context"].to_numpy()
        word = ngrams["word"].to_numpy()
        keys = pd.Index(
            parent_keys.get_indexer(context) * len(self.words)
            + self.words.get_indexer(word)
        )
        state_indices = pd.Index(states["context"].to_numpy()).get_indexer(parent_keys)
        backoffs = np.append(states["backoff"].to_numpy(), 0)[state_indices]
        self.levels.append(
            Level(keys, ngrams["step"].to_numpy(), state_indices >= 0, backoffs)
        )
        return pd.Index(_extended(context, word))

    def describe(self, texts: pa.Array) -> list:
        tokens, offsets = tokenize_texts(texts)
        word_ids = self.words.get_indexer(tokens)
        positions = places(offsets)
        log_counts = sum_runs(
            np.append(np.log10(self.counts + 0.5), 0)[word_ids], offsets
        )
        gains, head_masks = self.walk(word_ids, offsets)
        keys, lookup_masks = [tokens], [word_ids < 0]
        for depth, in_head in enumerate(head_masks, 1):
            keys.append(_extended(np.roll(keys[-1], 1), tokens))
            lookup_masks.append(
                ~in_head & (positions >= depth) & self.tail.passes(keys[-1])
            )
        mask = np.column_stack(lookup_masks)
        lookups = to_list_array(
            np.column_stack(keys)[mask],
            lengths_to_offsets(sum_runs(mask.sum(axis=1), offsets)),
        )
        return [
            np.diff(offsets),
            sum_runs(lookup_masks[0], offsets),
            log_counts,
            sum_runs(gains, offsets),
            lookups,
        ]


@dataclass
class LanguageModel:
    """The in-memory head, a vocabulary table (``count`` per word hash ``key``) and a tail table (``gain`` per key)."""

    tree: SuffixTree
    vocabulary: DataFrame
    tail: DataFrame


def _count_ngrams(
    documents: DataFrame,
    depth: int,
    bloom_filter: Sieve,
    min_count: int,
    num_ranges: int,
) -> DataFrame:
    """Count each ``word`` after a ``context`` of ``depth`` words, keeping n-grams seen at least ``min_count`` times."""

    def extract_ngrams(batch: pa.RecordBatch) -> parcels.Columns:
        tokens, offsets = tokenize_texts(sanitize_utf8(batch[0]))
        keys = tokens
        for _ in range(1, depth):
            keys = _extended(np.roll(keys, 1), tokens)
        maybe_frequent = bloom_filter.passes(keys)
        indices = np.flatnonzero(
            maybe_frequent & np.roll(maybe_frequent, 1) & (places(offsets) >= depth)
        )
        return {
            "key": _extended(keys[indices - 1], tokens[indices]),
            "word": tokens[indices],
        }

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams in parcels.rebatch_entries(map(extract_ngrams, slices(batches, 0))):
            order = np.argsort(ngrams["key"])
            starts = find_run_starts(ngrams["key"][order])
            distinct = {name: values[order[starts]] for name, values in ngrams.items()}
            yield parcels.pack_by_range(
                distinct
                | {"count": np.diff(starts, append=len(order)).astype(np.int32)},
                num_ranges,
            )

    def merge_counts(table: pa.Table) -> pa.Table:
        keys, words, counts = parcels.unpack_columns(table, "key", "word", "count")
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        totals = np.add.reduceat(counts[order], starts, dtype=np.int64)
        frequent_indices = order[starts[totals >= min_count]]
        contexts = _extract_context_hashes(
            keys[frequent_indices], words[frequent_indices]
        )
        return pa.table(
            {
                "context": contexts,
                "word": words[frequent_indices],
                "count": totals[totals >= min_count],
            }
        )

    schema = "range long, key array<long>, word array<long>, count array<int>"
    partial_counts = documents.select(F.col("text").cast("string")).mapInArrow(
        compute_partial_counts, schema
    )
    return partial_counts.groupBy("range").applyInArrow(
        merge_counts, "context long, word long, count long"
    )


def _select_context_states(
    workspace: Workspace,
    ngram_counts: DataFrame,
    parent_ngrams: DataFrame,
    discount: float,
    divergence: float,
) -> tuple[DataFrame, DataFrame]:
    """Return a level's n-grams with their probability (``chance``) and ``step``, and the contexts selected as states.

    Both input tables are dropped from the workspace and must not be reused.
    """
    count, total, context_prob, suffix_prob = map(
        F.col, ("count", "total", "in_context", "in_suffix")
    )
    probabilities = workspace.keep(
        ngram_counts.join(
            parent_ngrams.select(
                F.col("key").alias("context"), count.alias("total"), "suffix"
            ),
            "context",
        )
        .withColumns(
            {
                "suffix": _extend_context_column("suffix", "word"),
                "in_context": (count - discount) / total,
            }
        )
        .join(
            parent_ngrams.select(
                F.col("key").alias("suffix"), F.col("chance").alias("in_suffix")
            ),
            "suffix",
        )
    )
    workspace.drop(ngram_counts, parent_ngrams)
    backoff_ratio = (1 - F.sum(context_prob)) / (1 - F.sum(suffix_prob))
    # The context's count times the Kullback-Leibler divergence from its suffix, in nats.
    weighted_kl = F.sum(count * F.log(context_prob / suffix_prob)) + (
        total - F.sum(count)
    ) * F.log(backoff_ratio)
    contexts = probabilities.groupBy("context", "total").agg(
        F.log10(backoff_ratio).alias("backoff"),
        (weighted_kl > divergence * F.count("*")).alias("is_state"),
    )
    states = workspace.keep(contexts.filter("is_state"))
    ngrams = probabilities.join(states.drop("total"), "context", "left").select(
        _extend_context_column("context", "word").alias("key"),
        "context",
        "word",
        "suffix",
        "count",
        F.when(F.col("is_state"), context_prob).otherwise(suffix_prob).alias("chance"),
        F.coalesce(
            F.log10(context_prob / suffix_prob) - F.col("backoff"), F.lit(0.0)
        ).alias("step"),
    )
    return workspace.keep(ngrams, replacing=probabilities), states


def fit(
    documents: DataFrame,
    max_depth: int = 3,
    min_share: float = 1e-6,
    min_count: int = 5,
    discount: float = 0.9,
    divergence: float = 2.0,
    store: Callable[[DataFrame], DataFrame] = materialized,
) -> LanguageModel:
    """Fit the model on the full text of every document, with one scan for the vocabulary and one per depth.

    Texts are split on ASCII whitespace with A-Z lowercased. Null texts are treated as empty, and rows are not
    deduplicated. An n-gram is frequent if it occurs at least ``min_count`` times, regardless of corpus size. A context
    becomes a state if it improves the log-likelihood by more than ``divergence`` nats per stored successor.

    ``min_share`` does not affect scores. N-grams with at least that fraction of all tokens form the head, which thus
    holds at most 1 / ``min_share`` n-grams of each length. ``store`` materializes the vocabulary and tail tables, and
    may be a workspace's ``keep`` method.
    """
    if not 0 < discount < 1 or min_share <= 0:
        raise ValueError(
            "the discount must lie between 0 and 1, and the least share above 0"
        )
    with Workspace(documents.sparkSession) as workspace, eager_shuffle_cleanup(
        documents.sparkSession
    ):
        vocabulary = store(
            count_keys(documents, lambda texts: tokenize_texts(texts)[0])
        )
        num_tokens, vocab_size = vocabulary.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        head_threshold = max(min_count, min_share * num_tokens)
        count = F.col("count")
        words = vocabulary.filter(count >= head_threshold).toArrow().sort_by("key")
        tree = SuffixTree(
            num_tokens,
            vocab_size,
            pd.Index(words["key"].to_numpy()),
            words["count"].to_numpy(),
        )

        root_columns = {
            "suffix": F.lit(0).cast("long"),
            "chance": (count + 0.5) / tree.mass,
        }
        ngrams, head_keys = (
            vocabulary.filter(count >= min_count).withColumns(root_columns),
            tree.words,
        )
        tail_gains = [vocabulary.limit(0).select("key", F.lit(0.0).alias("gain"))]
        while (
            len(tree.levels) < max_depth
            and (bloom_filter := Sieve.of(ngrams)).cells.any()
        ):
            counts = _count_ngrams(
                documents,
                len(tree.levels) + 1,
                bloom_filter,
                min_count,
                parcels.count_key_ranges(num_tokens),
            )
            ngrams, states = _select_context_states(
                workspace, workspace.keep(counts), ngrams, discount, divergence
            )
            head_ngrams = ngrams.filter(count >= head_threshold).select(
                "context", "word", "step"
            )
            head_states = states.filter(F.col("total") >= head_threshold).select(
                "context", "backoff"
            )
            head_keys = tree.grow(
                head_keys, head_ngrams.toArrow(), head_states.toArrow()
            )
            tail_steps = ngrams.filter(count < head_threshold).selectExpr(
                "key", "step AS gain"
            )
            tail_backoffs = states.filter(F.col("total") < head_threshold).select(
                "context", "backoff"
            )
            tail_gains.append(
                workspace.keep(
                    tail_steps.union(tail_backoffs).filter("gain != 0"),
                    replacing=states,
                )
            )
        tail = store(
            union_all(tail_gains).groupBy("key").agg(F.sum("gain").alias("gain"))
        )
    tree.tail = Sieve.of(tail)
    return LanguageModel(tree, vocabulary, tail)


def _resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash-join lookups to the model. In each key range the model rows come first, and only they are buffered."""

    def iter_runs() -> Iterator[tuple[int, bool, pa.RecordBatch]]:
        for batch in batches:
            range_ids = batch["range"].to_numpy()
            is_lookup = np.asarray(batch["_row"].is_valid())
            for start, end in pairwise(
                [*find_run_starts(2 * range_ids + is_lookup), len(batch)]
            ):
                yield range_ids[start], is_lookup[start], batch.slice(
                    start, end - start
                )

    for _, range_runs in groupby(iter_runs(), itemgetter(0)):
        model_batches, key_index = [], None
        for _, is_lookup, batch in range_runs:
            if not is_lookup:
                model_batches.append(batch)
            elif model_batches:
                if key_index is None:
                    # A word that is also a tail state appears twice, so aggregate by key.
                    keys, *values = parcels.unpack_columns(
                        pa.Table.from_batches(model_batches), "key", "count", "gain"
                    )
                    codes, key_index = pd.Index(keys).factorize()
                    counts, gains = (np.bincount(codes, weights) for weights in values)
                keys, row_ids = parcels.unpack_columns(batch, "key", "_row")
                indices = key_index.get_indexer(keys)
                row_ids = row_ids[indices >= 0]
                indices = indices[indices >= 0]
                yield pa.record_batch(
                    [row_ids, counts[indices], gains[indices]],
                    ["_row", "count", "gain"],
                )


def _aggregate_lookups(head_scores: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate ``lookups`` per ``_row`` into the number of in-vocabulary words, their log counts and the tail gain."""
    model_df = union_all([model.vocabulary, model.tail]).fillna(0)
    num_ranges = parcels.count_key_ranges(
        model_df.count() + (head_scores.agg(F.sum("n_tokens")).first()[0] or 0)
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries in parcels.rebatch_entries(map(extract_entries, batches)):
            yield parcels.pack_by_range(entries, num_ranges)

    def extract_entries(batch: pa.RecordBatch) -> parcels.Columns:
        if "lookups" not in batch.column_names:
            return {name: batch[name].to_numpy() for name in batch.column_names}
        row_ids = np.repeat(
            batch["_row"].to_numpy(), batch["lookups"].value_lengths().to_numpy()
        )
        return {"key": batch["lookups"].flatten().to_numpy(), "_row": row_ids}

    build_df = model_df.mapInArrow(
        pack, "range long, key array<long>, count array<long>, gain array<double>"
    )
    probe_df = head_scores.select("_row", "lookups").mapInArrow(
        pack, "range long, key array<long>, _row array<long>"
    )
    sorted_df = (
        union_all([build_df, probe_df])
        .repartition("range")
        .sortWithinPartitions("range", F.isnotnull("_row"))
    )
    matches = sorted_df.mapInArrow(
        _resolve_lookups, "_row long, count double, gain double"
    )
    is_word = F.col("count") > 0
    aggregates = (
        F.count_if(is_word),
        F.sum(F.when(is_word, F.log10(F.col("count") + 0.5))),
        F.sum("gain"),
    )
    return (
        matches.groupBy("_row").agg(*aggregates).toDF("_row", *_LOOKUP_RESULT_COLUMNS)
    )


def score(documents: DataFrame, model: LanguageModel, num_shards: int = 4) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` for each row.

    ``score`` is the log10 probability of the full text including its end token, and ``base_score`` is the same under
    the unigram model. A null or empty text has only the end token. Rows with null or duplicate ids are preserved,
    other columns are ignored, and empty input gives empty output. A model fitted on no data scores every text as 0.

    Only words and n-grams outside the head are joined to the vocabulary and tail, which keeps hot keys out of the
    join. These lookups can still be larger than the text, so documents are processed in ``num_shards`` shards, each
    releasing its disk space before the next starts. Sharding does not affect scores.
    """
    if num_shards < 1:
        raise ValueError("the documents need at least one portion")
    tree, scored_shards = model.tree, []
    oov_count = F.col("n_rare") - F.col("found")
    log_counts = (
        F.col("log_counts")
        + F.col("found_log_counts")
        + oov_count * float(np.log10(0.5))
    )
    base_score = log_counts - F.col("n_tokens") * float(np.log10(tree.mass))
    metrics = [
        (F.col("n_tokens") - oov_count).alias("n_known"),
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + F.col("head_gain") + F.col("tail_gain")).alias("score"),
    ]
    schema = "n_tokens long, n_rare long, log_counts double, head_gain double, lookups array<long>"
    with Workspace(documents.sparkSession) as workspace, eager_shuffle_cleanup(
        documents.sparkSession
    ):
        for shard_id in range(num_shards):
            shard_df = documents.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)) == shard_id
            )
            head_scores = with_row_id(
                workspace, annotate(shard_df, tree.describe, schema)
            )
            joined_df = head_scores.join(
                _aggregate_lookups(head_scores, model), "_row", "left"
            ).fillna(0, list(_LOOKUP_RESULT_COLUMNS))
            scored_shards.append(
                workspace.keep(
                    joined_df.select("doc_id", "n_tokens", *metrics),
                    replacing=head_scores,
                )
            )
        return materialized(union_all(scored_shards))
