"""Group spelling variants in a corpus by mapping each word to a much more frequent word at edit distance 1.

Neighbours (words one edit apart) match everywhere except at the edit. The vocabulary is therefore split into *blocks*:
words of a given length, or one letter longer, that match outside a *window* of positions. The initial windows are the
two halves of a word, and the window of an oversized block is halved again. Each pair is counted only in the block whose
window contains its first difference. Within a block, ``position_index`` returns each word's neighbour count and most
frequent neighbour, so the pairs are never materialised.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm import position_index
from layover.llm.batches import (
    named,
    lengths_to_offsets,
    find_run_starts,
    get_non_conflicting_names,
)
from layover.llm.tables import broadcast_if_small
from layover.operators.frames import Workspace, materialized, union_all

# Regex character class covering the ASCII letters and the upper half of Latin-1.
LETTERS = r"A-Za-z\xC0-\xFF"

# Blocks with more words than this are split.
BLOCK_WORDS = 4096

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Size budget, in bitset lanes plus letters, for a tile of blocks that are searched together.
_TILE_CELLS = 1 << 17


def extract_words(
    documents: DataFrame, min_length: int = 7, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Return a row with the ``keep`` columns and ``word`` for each maximal run of at least ``min_length`` ``LETTERS``.

    Only A-Z are lower-cased. Texts are not truncated, null texts yield no words, and rows are not deduplicated.
    """
    matches = F.regexp_extract_all(
        F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{max(min_length, 1)},}}+"), 0
    )
    word = F.col("word")
    ascii_lower = F.when(F.octet_length(word) == F.length(word), F.lower(word))
    words = documents.select(
        *map(named, get_non_conflicting_names(keep, ["word"])),
        F.explode(matches).alias("word"),
    )
    return words.withColumn(
        "word",
        ascii_lower.otherwise(
            F.translate(word, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
        ),
    )


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by ``min_length`` and ``min_count``."""
    word_counts = words.groupBy("word").agg(F.count("*").alias("n"))
    # A single predicate stops the length check from being pushed below the aggregate, so it runs once per distinct word.
    return word_counts.filter(
        F.when(F.length("word") >= min_length, F.col("n")) >= min_count
    )


def _block_key() -> Column:
    """Build the blocking key from the length, the window bounds, and the letters before and after the window."""
    word, length, start, end = map(F.col, ("word", "length", "start", "end"))
    return F.concat_ws(
        " ", length, start, end, F.left(word, start), F.right(word, length - end)
    )


def _split_windows(entries: DataFrame) -> DataFrame:
    """Explode each entry into one row per non-empty half of its window."""
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = [
        F.struct(lower.alias("start"), upper.alias("end"))
        for lower, upper in ((start, middle), (middle, end))
    ]
    return entries.select("word", "n", "length", F.inline(F.array(*halves))).filter(
        start < end
    )


def _build_block_entries(
    workspace: Workspace, words: DataFrame, block_words: int
) -> DataFrame:
    """Return one row per word and block. ``length``, ``start`` and ``end`` refer to the block's shorter words.

    Only a block with a one-letter window can remain oversized, and its size is bounded by the alphabet.
    """
    length = F.length("word")
    min_length = max(1, words.agg(F.min(length)).first()[0] or 0)
    exploded = words.withColumn(
        "length", F.explode(F.array(length, length - 1))
    ).filter(F.col("length") >= min_length)
    entries = _split_windows(
        exploded.withColumns({"start": F.lit(0), "end": F.col("length")})
    )
    completed = []
    while True:
        can_split = F.col("end") - F.col("start") > 1
        keyed = entries.withColumn("key", F.xxhash64(_block_key()))
        oversized = workspace.keep(
            keyed.filter(can_split)
            .groupBy("key")
            .count()
            .filter(F.col("count") > block_words)
        )
        if oversized.isEmpty():
            return union_all([*completed, entries])
        oversized = broadcast_if_small(oversized.select("key"))
        completed.append(keyed.join(oversized, "key", "left_anti").drop("key"))
        entries = workspace.keep(
            _split_windows(keyed.join(oversized, "key", "left_semi"))
        )


def _iter_complete_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup the batches into tables of complete blocks, yielding each table with its block offsets."""
    pending = None
    for batch in batches:
        rows = pa.Table.from_batches(
            [*(pending.to_batches() if pending else []), batch]
        ).combine_chunks()
        starts = np.append(
            0,
            np.flatnonzero(
                np.asarray(pc.not_equal(rows["block"][1:], rows["block"][:-1]))
            )
            + 1,
        )
        yield rows.slice(0, starts[-1]), starts
        pending = rows.slice(starts[-1])
    if pending:
        yield pending, np.array([0, len(pending)])


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group blocks with at least two words into tiles of uniform window width and bounded cost."""
    for rows, offsets in _iter_complete_blocks(batches):
        sizes = np.diff(offsets)
        rows = rows.filter(np.repeat(sizes > 1, sizes))
        sizes = sizes[sizes > 1]
        offsets = lengths_to_offsets(sizes)
        widths = rows["width"].to_numpy()[offsets[:-1]]
        cumulative_cells = np.cumsum(sizes * (sizes // 64 + widths))
        for start, end in pairwise(
            [
                *np.union1d(
                    find_run_starts(widths),
                    find_run_starts(cumulative_cells // _TILE_CELLS),
                ),
                len(sizes),
            ]
        ):
            yield rows.slice(offsets[start], offsets[end] - offsets[start]), offsets[
                start : end + 1
            ] - offsets[start]


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, offsets in _iter_tiles(batches):
        windows = np.array(
            rows["window"].to_pylist(), f"U{rows['width'][0].as_py() + 1}"
        )
        is_long, counts_ends = (
            np.asarray(rows[name]) for name in ("is_long", "counts_ends")
        )
        code_points = windows.view(np.uint32).reshape(len(rows), -1)
        counts, best_idx = position_index.find_near_words(
            code_points, is_long, offsets, counts_ends
        )
        matched = np.flatnonzero(counts)
        columns = [
            rows["word"].take(matched),
            counts[matched],
            *rows.select(["word", "n"]).take(best_idx[matched]).columns,
        ]
        yield from pa.table(columns, ["word", "n_near", "form", "form_n"]).to_batches()


def _find_near_words(entries: DataFrame) -> DataFrame:
    """Return the neighbour count (``n_near``) and most frequent neighbour (``form``) of each word that has any."""
    width = F.col("end") - F.col("start")
    is_long = F.length("word") > F.col("length")
    search_input = entries.select(
        "word",
        "n",
        _block_key().alias("block"),
        width.alias("width"),
        is_long.alias("is_long"),
        (F.col("end") == F.col("length")).alias("counts_ends"),
        F.col("word")
        .substr(F.col("start") + 1, width + is_long.cast("int"))
        .alias("window"),
    )
    sorted_input = search_input.repartition("block").sortWithinPartitions(
        "width", "block", F.desc("n"), "word"
    )
    per_block = sorted_input.mapInArrow(
        _search, "word string, n_near long, form string, form_n long"
    )
    best_form = F.min(F.struct(-F.col("form_n"), "form", "form_n"))
    per_word = per_block.groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best_form.alias("best")
    )
    return per_word.select("word", "n_near", "best.form", "best.form_n")


def _resolve_roots(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by propagating roots down the tree one level at a time.

    The join key is always a form, which only its neighbours can share, so even large groups produce no hot keys.
    """
    root_edges = edges.join(
        edges.select(F.col("word").alias("form")), "form", "left_anti"
    )
    levels = [workspace.keep(root_edges.select("word", F.col("form").alias("root")))]
    while not levels[-1].isEmpty():
        levels.append(
            workspace.keep(
                edges.join(levels[-1].toDF("form", "root"), "form").select(
                    "word", "root"
                )
            )
        )
    return union_all(levels)


def group_variants(
    words: DataFrame, min_ratio: float = 10, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` (the form's count) for each :func:`vocabulary` word.

    Words are neighbours if they differ by exactly one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbour (the first in code-point order on ties) if that is at least ``min_ratio`` times as frequent,
    and null otherwise. The root is found by following forms transitively. A word with no form is its own root.

    Words may have any length and characters. Rows with a null word or a null or non-positive count are dropped, and the
    counts of duplicate words are summed. Other columns are ignored, empty input gives empty output, and ``block_words``
    does not affect the result.
    """
    if min_ratio <= 1 or block_words < 1:
        raise ValueError(
            "a form must be commoner than its variants, and a block must hold a word"
        )
    valid_words = words.filter(F.isnotnull("word") & (F.col("n") > 0))
    with Workspace(words.sparkSession) as workspace:
        words = workspace.keep(valid_words.groupBy("word").agg(F.sum("n").alias("n")))
        is_variant = F.col("form_n") >= min_ratio * F.col("n")
        with_forms = words.join(
            _find_near_words(_build_block_entries(workspace, words, block_words)),
            "word",
            "left",
        )
        with_forms = workspace.keep(
            with_forms.withColumns(
                {name: F.when(is_variant, F.col(name)) for name in ("form", "form_n")}
            )
        )
        with_roots = with_forms.join(
            _resolve_roots(workspace, with_forms.select("word", "form").dropna()),
            "word",
            "left",
        ).fillna(0, ["n_near"])
        root = F.coalesce("root", "word").alias("root")
        return materialized(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )
