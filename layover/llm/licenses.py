"""Detect licenses with an exact set-similarity join between text blocks and license templates.

Tokens are word bigrams. Blocks are twice as long as the longest template and overlap by half, so every notice fits
entirely within some block. The join uses prefix filtering: with tokens sorted by ascending corpus frequency, a block
that meets the containment threshold must contain a token from the template's prefix. Prefix tokens are the join keys.
Length and positional filters prune the candidates before their overlap is verified. There are no false negatives.

Short license names have too few bigrams for this approach, so they use exact phrase matching.
"""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import annotate, to_list_array, find_run_starts
from layover.llm.license_templates import LICENSE_NAMES, LICENSE_PHRASES, TEMPLATES
from layover.llm.tables import with_row_id
from layover.llm.words import BY_PUNCTUATION, HashedWords, hash_shingles, split
from layover.operators.frames import Workspace, materialized, with_computed

# Limit the total template size because templates are broadcast to every executor.
MAX_TEMPLATE_WORDS = 200_000
_SCAN_SCHEMA = (
    "n_words long, places array<struct<word: long, label: string>>, "
    "names array<struct<word: long, label: string>>, blocks array<struct<first_word: long, tokens: array<int>>>"
)


class _PhraseMatcher:
    """Finds all occurrences of each phrase as a sequence of consecutive words."""

    def __init__(self, labels: Mapping[str, str]):
        self.phrases = [
            (split(pa.array([text]), BY_PUNCTUATION).hashes, label)
            for text, label in labels.items()
        ]
        if not all(len(phrase) for phrase, _ in self.phrases):
            raise ValueError("a phrase needs a word")
        self.first_words = np.array(
            [phrase[0] for phrase, _ in self.phrases], np.uint64
        )

    def places(self, words: HashedWords) -> list[list[tuple[int, str]]]:
        matches = [[] for _ in words.counts]
        starts = np.flatnonzero(pd.Index(words.hashes).isin(self.first_words))
        text_indices = np.searchsorted(words.offsets, starts, "right") - 1
        remaining_words = words.offsets[text_indices + 1] - starts
        for phrase, label in self.phrases:
            candidates = np.flatnonzero(remaining_words >= len(phrase))
            for offset, word_hash in enumerate(phrase):
                candidates = candidates[
                    words.hashes[starts[candidates] + offset] == word_hash
                ]
            for start, text_index in zip(starts[candidates], text_indices[candidates]):
                matches[text_index].append((start - words.offsets[text_index], label))
        return matches


class _LicenseScanner:
    """Finds license phrases and names in texts, and extracts the template tokens present in each block."""

    def __init__(
        self,
        templates: Sequence[str],
        phrases: Mapping[str, str],
        names: Mapping[str, str],
    ):
        words = split(pa.array(templates, pa.string()), BY_PUNCTUATION)
        if words.counts.min(initial=2) < 2 or words.offsets[-1] > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a template needs two words, and all together may have {MAX_TEMPLATE_WORDS}"
            )
        bigrams = [
            hashes[:-1]
            for hashes in np.split(hash_shingles(words, 2), words.offsets[1:])[:-1]
        ]
        self.tokens = pd.Index(
            np.unique(np.concatenate([np.array([], np.uint64), *bigrams]))
        )
        self.template_tokens = [
            np.unique(self.tokens.get_indexer(hashes)) for hashes in bigrams
        ]
        self.stride = int(words.counts.max(initial=1))
        self.phrases = _PhraseMatcher(phrases)
        self.names = _PhraseMatcher(names)

    def describe(self, texts: pa.Array) -> list:
        words = split(texts, BY_PUNCTUATION)
        return [
            words.counts,
            self.phrases.places(words),
            self.names.places(words),
            self._blocks(words),
        ]

    def _blocks(self, words: HashedWords) -> pa.ListArray:
        tokens = self.tokens.get_indexer(hash_shingles(words, 2))
        positions = np.flatnonzero(tokens >= 0)
        text_start = words.offsets[
            np.searchsorted(words.offsets, positions, "right") - 1
        ]
        block_start = positions - (positions - text_start) % self.stride
        # Blocks overlap, so a bigram belongs to both the most recently started block and the previous one, if any.
        has_previous = block_start > text_start
        packed_keys = np.concatenate(
            [block_start, block_start[has_previous] - self.stride]
        ) * len(self.tokens)
        packed_keys = np.unique(
            packed_keys
            + np.concatenate([tokens[positions], tokens[positions][has_previous]])
        )
        starts, tokens = np.divmod(packed_keys, max(len(self.tokens), 1))
        run_starts = find_run_starts(starts)
        first_word = (
            starts[run_starts]
            - words.offsets[
                np.searchsorted(words.offsets, starts[run_starts], "right") - 1
            ]
        )
        token_sets = to_list_array(
            tokens.astype(np.int32), np.append(run_starts, len(tokens))
        )
        blocks = pa.StructArray.from_arrays(
            [pa.array(first_word), token_sets], ["first_word", "tokens"]
        )
        return to_list_array(blocks, np.searchsorted(starts[run_starts], words.offsets))


def _rank_tokens_by_frequency(blocks: DataFrame, token_count: int) -> np.ndarray:
    """Rank template tokens by the number of blocks in the corpus that contain them, rarest first."""
    block_counts = (
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .toArrow()
    )
    frequency = np.zeros(token_count, np.int64)
    frequency[block_counts["token"].to_numpy()] = block_counts["count"].to_numpy()
    return np.argsort(np.argsort(frequency, kind="stable"))


def _matches(
    blocks: DataFrame,
    scanner: _LicenseScanner,
    labels: Sequence[str],
    threshold: Fraction,
) -> DataFrame:
    """Return one row for each (block, template) pair that meets the containment threshold."""
    spark = blocks.sparkSession
    ranks = _rank_tokens_by_frequency(blocks, len(scanner.tokens))
    ranked = [sorted(ranks[tokens].tolist()) for tokens in scanner.template_tokens]
    min_overlaps = [math.ceil(threshold * len(tokens)) for tokens in ranked]
    templates = pa.table(
        {
            "template": range(len(labels)),
            "label": labels,
            "wanted": ranked,
            "needed": min_overlaps,
        }
    )
    templates = spark.createDataFrame(
        templates, "template int, label string, wanted array<int>, needed int"
    )

    def get_prefix(tokens_col: str, min_overlap: Column) -> Column:
        return F.slice(tokens_col, 1, F.size(tokens_col) - min_overlap + 1)

    join_keys = templates.select(
        "template",
        "needed",
        F.explode(get_prefix("wanted", F.col("needed"))).alias("token"),
    )
    min_size = min(min_overlaps, default=1)
    rank_lookup = F.from_json(F.lit(json.dumps(ranks.tolist())), "array<int>")
    probes = (
        blocks.filter(F.size("tokens") >= min_size)
        .withColumn(
            "tokens",
            F.sort_array(
                F.transform("tokens", lambda token: F.get(rank_lookup, token))
            ),
        )
        .select(
            "*",
            F.posexplode(get_prefix("tokens", F.lit(min_size))).alias(
                "position", "token"
            ),
        )
    )
    length_filter = F.size("tokens") >= F.col("needed")
    positional_filter = F.size("tokens") - F.col("position") >= F.col("needed")
    candidates = probes.join(F.broadcast(join_keys), "token").filter(
        length_filter & positional_filter
    )
    candidates = candidates.join(F.broadcast(templates.drop("needed")), "template")
    # A pair can join on several tokens. Keep only the row for the rarest one to avoid a deduplication shuffle.
    verified = with_computed(
        candidates, shared=F.array_intersect("tokens", "wanted")
    ).filter(
        (F.size("shared") >= F.col("needed"))
        & (F.col("token") == F.array_min("shared"))
    )
    containment = (F.size("shared") / F.size("wanted")).alias("containment")
    return verified.select(
        "_row", F.struct("first_word", "template", "label", containment).alias("match")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Scan each row for licenses and return ``doc_id``, ``n_words``, ``places``, ``names`` and ``matches``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, indexed from 0. ``places`` and
    ``names`` list phrase and name occurrences as a ``word`` index and a ``label``. Each match has the block's
    ``first_word``, the ``template`` index and ``label``, and the ``containment``: the fraction of the template's
    tokens found in the block, which is at least ``threshold``. All arrays are sorted. Null text is treated as empty.
    Rows with null or duplicate IDs are preserved, other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scanner = _LicenseScanner([text for _, text in templates], phrases, names)
    with Workspace(documents.sparkSession) as workspace:
        scanned = with_row_id(
            workspace, annotate(documents, scanner.describe, _SCAN_SCHEMA)
        )
        blocks = scanned.select("_row", F.inline("blocks"))
        matches = _matches(
            blocks, scanner, [label for label, _ in templates], Fraction(str(threshold))
        )
        matches_by_row = matches.groupBy("_row").agg(
            F.sort_array(F.collect_list("match")).alias("matches")
        )
        return materialized(
            scanned.join(matches_by_row, "_row", "left").select(
                "doc_id",
                "n_words",
                F.sort_array("places").alias("places"),
                F.sort_array("names").alias("names"),
                F.coalesce("matches", F.array()).alias("matches"),
            )
        )
