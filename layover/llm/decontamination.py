"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Documents and items are split into overlapping passages. Their terms are word unigrams and bigrams, weighted by inverse
document frequency (IDF) over the corpus. A randomised SVD of the passages defines a latent space, in which high cosine
similarity between a document passage and an item passage marks a candidate match at that position. Candidates are
verified by their longest common subsequence (LCS) with the item and by the presence of its answer.

The vocabulary comes from the benchmark. A passage with too little in-vocabulary weight cannot reach the cosine
threshold with any item, so it is filtered out before projection.

The whole benchmark shares one latent space of bounded size, and the corpus is scanned three times regardless of
benchmark size: for term frequencies, for the SVD and for the search. Items are sent to the executors in blocks. With
multiple blocks, the third scan stores the documents that could contain any item, and each block searches only those.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import (
    annotate,
    count_keys,
    lengths_to_offsets,
    offsets_to_run_ids,
    places,
    sanitize_utf8,
    slices,
)
from layover.llm.latent_space import project, compute_term_vectors
from layover.llm.ranked_bits import RankedBits
from layover.llm.tables import filter_documents_by_keys, text_hash
from layover.llm.words import BY_PUNCTUATION, HashedWords, hash_shingles, split
from layover.operators.frames import Workspace, materialized, union_all

_SCORES_PER_BATCH = 1 << 20
# Embeddings are quantised coarsely enough that their dot products are exact in float32, regardless of summation order.
_GRID = 2048
_LEAKS_SCHEMA = (
    "leaks array<struct<item_id: string, first_word: long, cosine: double, overlap: double, longest_run: long, "
    "answer_found: boolean>>"
)


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Retrieval settings and match thresholds for benchmark leak detection.

    A verbatim run of ``passage_words + stride - 1`` words contains a full passage, so it is always retrieved. Shorter
    items are also compared with every window of their own length, so their exact matches are always found too.

    A candidate is a leak if it matches a ``min_overlap`` fraction of the item's words in order, or ``min_run``
    consecutive words, or the answer plus an ``answer_overlap`` fraction amounting to at least ``passage_words`` words.
    If an item has no answer, its last ``answer_words`` words are used instead.

    The term matrix has at most ``max_terms`` columns. Terms are assigned to them round-robin, so none is dropped.
    ``block_bytes`` limits the size of the items an executor holds at once and does not affect results.
    """

    passage_words: int = 10
    stride: int = 4
    dimensions: int = 128
    min_cosine: float = 0.6
    min_overlap: float = 0.7
    min_run: int = 13
    answer_overlap: float = 0.5
    answer_words: int = 3
    max_terms: int = 50_000
    block_bytes: int = 200_000

    @property
    def certain_words(self) -> int:
        """The minimum number of consecutive words guaranteed to contain a full passage."""
        return self.passage_words + self.stride - 1


def _tokenize(texts: pa.Array) -> HashedWords:
    return split(pc.utf8_lower(texts), BY_PUNCTUATION)


def compute_lcs_length(item: list[int], text: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one bit per item word."""
    masks: dict[int, int] = {}
    for position, word in enumerate(item):
        masks[word] = masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(item)) - 1
    for word in text:
        matched = row & masks.get(word, 0)
        row = (row + matched | row - matched) & full_mask
    return len(item) - row.bit_count()


def longest_run(item: list[int], text: list[int]) -> int:
    """Return the length of the longest contiguous word sequence shared by the item and the text."""
    word_positions: dict[int, list[int]] = {}
    for position, word in enumerate(item):
        word_positions.setdefault(word, []).append(position)
    longest, runs = 0, {}
    for word in text:
        runs = {
            position: runs.get(position - 1, 0) + 1
            for position in word_positions.get(word, ())
        }
        longest = max(longest, *runs.values(), 0)
    return longest


def _hash_short_items(
    items: HashedWords, config: LeakDetectionConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (length, item indices, item hashes) for items too short to be guaranteed a full passage match."""
    for length in set(items.counts.tolist()) & set(range(1, config.certain_words)):
        item_idx = np.flatnonzero(items.counts == length)
        yield length, item_idx, hash_shingles(items, length)[items.offsets[item_idx]]


class _LatentSpace:
    """A latent space over the benchmark vocabulary. ``weigh`` sets its IDF weights and ``embed`` its term vectors."""

    def __init__(self, items: DataFrame, config: LeakDetectionConfig):
        def hash_terms(texts: pa.Array) -> np.ndarray:
            words = _tokenize(texts)
            return np.concatenate([words.hashes, hash_shingles(words, 2)])

        def get_lengths(texts: pa.Array) -> np.ndarray:
            return np.minimum(_tokenize(texts).counts, config.certain_words)

        def hash_items(texts: pa.Array) -> np.ndarray:
            return np.concatenate(
                [
                    np.array([], np.uint64),
                    *(
                        hashes
                        for *_, hashes in _hash_short_items(_tokenize(texts), config)
                    ),
                ]
            )

        self.rules = config
        self.terms = RankedBits.of(count_keys(items, hash_terms))
        self.columns = min(self.terms.size, config.max_terms)
        self.short_lengths = [
            key
            for key, _ in count_keys(items, get_lengths).collect()
            if key < config.certain_words
        ]
        self.short_items = (
            RankedBits.of(count_keys(items, hash_items)) if self.short_lengths else None
        )

    def _numbered(self, words: HashedWords) -> np.ndarray:
        """Return the column indices of the unigram and bigram at each position, or -1 if out of vocabulary."""
        term_ids = np.array(
            [
                self.terms.numbers(hashes)
                for hashes in (words.hashes, hash_shingles(words, 2))
            ]
        )
        return np.where(term_ids < 0, -1, term_ids % self.columns)

    def _passages(
        self, words: HashedWords, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start and size of passages covering each text. The last is aligned to the text's end."""
        last_start = np.maximum(words.counts - self.rules.passage_words, 0)
        offsets = lengths_to_offsets(
            (-(-last_start // stride) + 1) * (words.counts > 0)
        )
        text_idx = offsets_to_run_ids(offsets)
        sizes = np.minimum(words.counts, self.rules.passage_words)
        return (
            text_idx,
            np.minimum(places(offsets) * stride, last_start[text_idx]),
            sizes[text_idx],
        )

    def _rows(
        self, terms: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Return the term IDs of each passage, padded with -1."""
        steps = np.arange(self.rules.passage_words)
        positions = np.minimum(starts[:, None] + steps, terms.shape[1] - 1)
        ngram_ids = [
            np.where(
                steps + is_bigram < sizes[:, None], terms[is_bigram][positions], -1
            )
            for is_bigram in (0, 1)
        ]
        return np.hstack(ngram_ids).astype(np.int32)

    def every_passage(
        self, words: HashedWords, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and term IDs of each passage."""
        text_idx, positions, sizes = self._passages(words, stride)
        return (
            text_idx,
            positions,
            self._rows(
                self._numbered(words), words.offsets[text_idx] + positions, sizes
            ),
        )

    def passage_terms(self, texts: pa.Array) -> np.ndarray:
        """Return the distinct term IDs of each non-overlapping passage, plus one -1 per passage for counting them."""
        rows = np.sort(
            self.every_passage(_tokenize(texts), self.rules.passage_words)[2], axis=1
        )
        distinct = rows[:, 1:][rows[:, 1:] != rows[:, :-1]]
        return np.concatenate([distinct, np.full(len(rows), -1)]).astype(np.int64)

    def weigh(self, terms: np.ndarray, counts: np.ndarray) -> None:
        frequency = np.zeros(self.columns + 1)
        frequency[terms] = counts
        self.idf = np.log((2 + frequency[-1]) / (1 + frequency[:-1]))
        # Weight out-of-vocabulary terms by the median IDF of the benchmark's terms.
        self.unknown_energy = float(np.median(self.idf)) ** 2

    def plausible(
        self, words: HashedWords, stride: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, start position and term IDs of passages with enough in-vocabulary weight."""
        text_idx, positions, sizes = self._passages(words, stride)
        terms = self._numbered(words)
        starts = words.offsets[text_idx] + positions

        def sum_per_passage(values: np.ndarray) -> np.ndarray:
            unigrams, bigrams = np.pad(
                np.cumsum(values[terms], axis=1), ((0, 0), (1, 0))
            )
            return (
                unigrams[starts + sizes]
                - unigrams[starts]
                + bigrams[starts + sizes - 1]
                - bigrams[starts]
            )

        vocab_energy = sum_per_passage(np.append(self.idf**2, 0))
        oov_energy = sum_per_passage(
            np.append(np.zeros(len(self.idf)), self.unknown_energy)
        )
        # Scale the threshold down for items shorter than a passage, which can cover only part of it.
        min_coverage = min(
            [1, *(length / self.rules.passage_words for length in self.short_lengths)]
        )
        selected = np.flatnonzero(
            vocab_energy
            >= self.rules.min_cosine**2 * min_coverage * (vocab_energy + oov_energy)
        )
        return (
            text_idx[selected],
            positions[selected],
            self._rows(terms, starts[selected], sizes[selected]),
        )

    def norms(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(np.linalg.norm(np.append(self.idf, 0)[rows], axis=1), 1e-9)

    def embed(self, vectors: np.ndarray) -> None:
        self.vectors = vectors

    def points(self, rows: np.ndarray) -> np.ndarray:
        embeddings = project(rows, self.vectors)
        return (
            np.rint(
                embeddings
                / np.maximum(np.linalg.norm(embeddings, axis=1, keepdims=True), 1e-9)
                * _GRID
            )
            / _GRID
        )

    def suspects(self, texts: pa.Array) -> list:
        """Flag texts with a ``plausible`` passage or a possible short-item match. Only these can yield candidates."""
        words = _tokenize(texts)
        may_match = np.zeros(len(texts), bool)
        may_match[self.plausible(words, self.rules.stride)[0]] = True
        for length in self.short_lengths:
            may_match[
                offsets_to_run_ids(words.offsets)[
                    self.short_items.numbers(hash_shingles(words, length)) >= 0
                ]
            ] = True
        return [may_match]


class _BenchmarkBlock:
    """A block of benchmark items embedded in the latent space. Each item is matched independently of the others."""

    def __init__(self, items: list[tuple[str, str, str | None]], space: _LatentSpace):
        self.ids, texts, answers = zip(*items)
        self.space, self.rules = space, space.rules
        self.items, self.answers = (
            _tokenize(pa.array(column, pa.string())) for column in (texts, answers)
        )
        self.item, self.place, rows = space.every_passage(self.items, 1)
        self.item_points = space.points(rows)
        self.short_items = {
            length: pd.DataFrame({"item": item_idx, "hash": hashes})
            for length, item_idx, hashes in _hash_short_items(self.items, self.rules)
        }

    def _short_copies(self, words: HashedWords) -> Iterator[list[int]]:
        """Yield the text index, item index and start position of each short item's first exact match in each text."""
        for length, items in self.short_items.items():
            hashes = hash_shingles(words, length)
            positions = np.flatnonzero(pd.Index(hashes).isin(items["hash"]))
            text_idx = np.searchsorted(words.offsets, positions, side="right") - 1
            windows = pd.DataFrame(
                {
                    "text": text_idx,
                    "start": positions - words.offsets[text_idx],
                    "hash": hashes[positions],
                }
            )
            matches = windows.drop_duplicates(["text", "hash"]).merge(items, on="hash")
            yield from matches[["text", "item", "start"]].to_numpy().tolist()

    def _candidates(
        self, words: HashedWords
    ) -> dict[tuple[int, int, int], tuple[float, int]]:
        """Map each (text, item, position bucket) to its best cosine similarity and the implied start of the item."""
        text_idx, positions, rows = self.space.plausible(words, self.rules.stride)
        batch_size = max(1, _SCORES_PER_BATCH // len(self.item_points))
        candidates = {}
        for offset in range(0, len(rows), batch_size):
            cosines = (
                self.space.points(rows[offset : offset + batch_size])
                @ self.item_points.T
            )
            matched_rows = np.flatnonzero(cosines.max(axis=1) >= self.rules.min_cosine)
            row, column = np.nonzero(cosines[matched_rows] >= self.rules.min_cosine)
            passage_idx = offset + matched_rows[row]
            item_idx = self.item[column]
            start = positions[passage_idx] - self.place[column]
            keys = zip(
                text_idx[passage_idx].tolist(),
                item_idx.tolist(),
                (start // self.rules.passage_words).tolist(),
            )
            for key, value in zip(
                keys, zip(cosines[matched_rows[row], column].tolist(), start.tolist())
            ):
                candidates[key] = max(candidates.get(key, value), value)
        for text_idx, item_idx, start in self._short_copies(words):
            candidates[text_idx, item_idx, start // self.rules.passage_words] = (
                1.0,
                start,
            )
        return candidates

    def describe(self, texts: pa.Array) -> list:
        words, config = _tokenize(texts), self.rules
        leaks = [{} for _ in range(len(texts))]

        def get_word_hashes(source: HashedWords, index: int) -> np.ndarray:
            return source.hashes[source.offsets[index] : source.offsets[index + 1]]

        for (text_idx, item_idx, _), (cosine, start) in sorted(
            self._candidates(words).items()
        ):
            item = get_word_hashes(self.items, item_idx).tolist()
            answer = get_word_hashes(self.answers, item_idx).tolist()
            margin = config.passage_words + len(item) // 4
            window = get_word_hashes(words, text_idx)[
                max(start - margin, 0) : start + len(item) + len(answer) + margin
            ].tolist()
            lcs_length = compute_lcs_length(item, window)
            if lcs_length < min(
                config.min_overlap * len(item), config.min_run, config.passage_words
            ):
                continue
            overlap = lcs_length / len(item)
            run_length = longest_run(item, window)
            answer = answer or item[-config.answer_words :]
            answer_found = longest_run(answer, window) == len(answer)
            is_paraphrase = (
                answer_found
                and overlap >= config.answer_overlap
                and lcs_length >= config.passage_words
            )
            if (
                overlap >= config.min_overlap
                or run_length >= config.min_run
                or is_paraphrase
            ):
                leak = (
                    self.ids[item_idx],
                    max(start, 0),
                    min(cosine, 1.0),
                    overlap,
                    run_length,
                    answer_found,
                )
                leaks[text_idx][item_idx] = max(
                    leaks[text_idx].get(item_idx, leak),
                    leak,
                    key=lambda match: match[3],
                )
        return [[list(text_leaks.values()) for text_leaks in leaks]]


def _prepare_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate the items, drop those with no words, and add their ``size`` in bytes."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        *[column.cast("string") for column in (F.col("item_id"), F.col("text"), answer)]
    )
    items = (
        items.toDF("item_id", "text", "answer")
        .filter(F.col("text").rlike(r"[^\x00-\x7F]|\p{Alnum}"))
        .distinct()
    )
    return items.withColumn("size", F.octet_length(F.concat_ws("", "text", "answer")))


def _blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, str, str | None]]]:
    block, size = [], 0
    for item in items.toLocalIterator():
        block.append((item.item_id, item.text, item.answer))
        size += item.size
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _fit_latent_space(
    documents: DataFrame, items: DataFrame, config: LeakDetectionConfig
) -> _LatentSpace:
    """Fit the latent space in two corpus scans: one for term frequencies and one to extract passages for the SVD."""
    spark = documents.sparkSession
    space = _LatentSpace(items, config)
    term_counts = count_keys(documents, space.passage_terms).toArrow()
    space.weigh(term_counts["key"].to_numpy(), term_counts["count"].to_numpy())

    def pack_passages(
        texts: DataFrame, extract_passages: Callable, stride: int
    ) -> DataFrame:
        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, 0):
                _, _, rows = extract_passages(
                    _tokenize(sanitize_utf8(batch[0])), stride
                )
                yield pa.RecordBatch.from_pydict(
                    {"terms": [rows.tobytes()], "count": [len(rows)]}
                )

        return texts.select(F.col("text").cast("string")).mapInArrow(
            pack_partition, "terms binary, count long"
        )

    def unpack_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
        rows = np.frombuffer(block["terms"], np.int32).reshape(
            -1, 2 * config.passage_words
        )
        return rows, block["factor"] / space.norms(rows)

    with Workspace(spark) as workspace:
        corpus_blocks = workspace.keep(
            pack_passages(documents, space.plausible, config.passage_words)
        )
        item_blocks = workspace.keep(pack_passages(items, space.every_passage, 1))
        corpus_count, item_count = (
            df.agg(F.sum("count")).first()[0] or 1
            for df in (corpus_blocks, item_blocks)
        )
        # Cap the corpus's total weight at the benchmark's, so that it does not dominate the singular vectors.
        factor = math.sqrt(min(1, item_count / corpus_count))
        blocks = corpus_blocks.select("terms", F.lit(factor).alias("factor")).union(
            item_blocks.select("terms", F.lit(1.0))
        )
        blocks = blocks.coalesce(spark.sparkContext.defaultParallelism)
        space.embed(
            compute_term_vectors(blocks, unpack_block, space.idf, config.dimensions)
        )
    return space


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return one row per document and leaked item. ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``.

    The output has ``doc_id``, ``text_hash``, ``item_id`` as a string, and details of the best match: the approximate
    ``first_word``, ``cosine``, ``overlap`` as a fraction of the item's words, ``longest_run`` and ``answer_found``.
    Matching ignores case and ASCII punctuation. Texts and items that are null or have no words never match, duplicate
    rows count once, null IDs are preserved, and other columns are ignored. Texts are searched in full, and the result
    is empty if either input is empty.
    """
    texts = documents.select("doc_id", "text", text_hash().alias("text_hash"))
    key_columns = ["doc_id", "text_hash"]
    with Workspace(documents.sparkSession) as workspace:
        leak_dfs = [
            texts.limit(0).select(
                *key_columns,
                F.inline(F.lit(None).cast(_LEAKS_SCHEMA.removeprefix("leaks "))),
            )
        ]
        items = workspace.keep(_prepare_items(benchmark))
        total_bytes = items.agg(F.sum("size")).first()[0]
        if not total_bytes:
            return materialized(leak_dfs[0])
        space = _fit_latent_space(texts, items, config)
        if total_bytes > config.block_bytes:
            texts = workspace.keep(
                annotate(
                    texts, space.suspects, "suspect boolean", texts.columns
                ).filter("suspect")
            )
        for block in _blocks(items, config.block_bytes):
            annotated = annotate(
                texts,
                _BenchmarkBlock(block, space).describe,
                _LEAKS_SCHEMA,
                key_columns,
            )
            leak_dfs.append(
                workspace.keep(annotated.select(*key_columns, F.inline("leaks")))
            )
        return materialized(union_all(leak_dfs).distinct())


def report(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, sorted comma-separated ``item_ids`` and max ``overlap``."""
    join_key = F.struct("doc_id", "text_hash").alias("key")
    item_ids = F.array_join(F.sort_array(F.collect_set("item_id")), ",").alias(
        "item_ids"
    )
    leak_summary = leaks.groupBy(join_key).agg(
        item_ids, F.max("overlap").alias("overlap")
    )
    joined = (
        documents.select("doc_id", text_hash().alias("text_hash"))
        .select("doc_id", join_key)
        .join(leak_summary, "key", "left")
    )
    is_contaminated = F.col("overlap").isNotNull().alias("contaminated")
    return joined.select("doc_id", is_contaminated, "item_ids", "overlap").fillna(
        {"item_ids": "", "overlap": 0.0}
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all columns."""
    return filter_documents_by_keys(
        documents, find_leaks(documents, benchmark, config), "left_anti"
    )
