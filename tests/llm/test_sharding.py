import random
import zlib
from itertools import accumulate

import pytest

from layover.llm import queries, sharding
from tests.llm import corpus
from tests.support import read_rows, collect_sorted


def assert_shards_balanced(assignments, num_shards: int) -> None:
    totals = assignments.groupby("shard")["size"].sum()
    assert sorted(totals.index) == list(range(num_shards))
    assert (totals - totals.mean()).abs().max() <= 1.01 * max(
        assignments["size"].max(), 0.02 * totals.mean()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_kd_tree_splits_along_widest_dimension(spark):
    rows = [(i, f"{i:04}", "same", f"x{i % 8}", f"y{i // 8 % 8}") for i in range(640)]
    docs = corpus.documents(spark, rows, "flat", "x", "y")
    assignments = sharding.assign(
        docs, ["flat", "x", "y"], target_bytes=800, keep=["x", "y"]
    ).toPandas()
    assert (
        assignments.shard == 2 * (assignments.x >= "x4") + (assignments.y >= "y4")
    ).all()


@pytest.mark.parametrize("shards", [1, 5])
def test_max_group_share_splits_skewed_source_text_and_id(spark, shards):
    rows = [(i, "w" * (i % 97) + str(i), "hot" if i % 2 else None) for i in range(1500)]
    rows += [(2000 + i, "copy " * 10, "hot") for i in range(700)] + [
        (7, "same row " * 6, "cold")
    ] * 700
    docs = corpus.documents(
        spark, [*rows, (1, "pair", "hot"), (2, "pair", "cold")], "source"
    )
    assignments = sharding.assign(
        docs, ["source"], shards=shards, keep=["text"], max_group_share=0.02
    ).toPandas()
    assert (
        len(assignments) == len(rows) + 2
        and assignments[assignments.text == "pair"].shard.nunique() == 1
    )
    assert_shards_balanced(assignments, shards)


def reference_shards(points: dict[str, tuple], num_shards: int) -> dict[str, int]:
    """Assign shards with a recursive k-d tree. `points` maps text to (weight, *values); values must be distinct."""
    weights = {text: point[0] for text, point in points.items()}
    axes = range(1, len(next(iter(points.values()))))

    def compute_ranks(axis: int) -> dict[str, float]:
        ordered = sorted(points, key=lambda text: points[text][axis])
        return {
            text: cumsum - weights[text] / 2
            for text, cumsum in zip(ordered, accumulate(map(weights.get, ordered)))
        }

    def split_node(texts: list[str], start: int, span: int) -> dict[str, int]:
        if span == 1 or not texts:
            return dict.fromkeys(texts, start)
        widest_ranks = max(
            map(compute_ranks, axes),
            key=lambda x: max(map(x.get, texts)) - min(map(x.get, texts)),
        )
        texts, target = sorted(texts, key=widest_ranks.get), sum(
            map(weights.get, texts)
        ) * (span // 2 / span)
        pivot = sum(
            cumsum - weights[text] / 2 <= target
            for text, cumsum in zip(texts, accumulate(map(weights.get, texts)))
        )
        return split_node(texts[:pivot], start, span // 2) | split_node(
            texts[pivot:], start + span // 2, span - span // 2
        )

    return split_node(list(points), 0, num_shards)


def test_duplicate_texts_share_a_shard_and_match_reference_kd_tree(spark):
    rng, points, rows = random.Random(0), {}, []
    for i in range(300):
        text, copies = f"{i} " * rng.randint(1, 60), {0: 1500, 1: 2}.get(i, 1)
        text = text[:10] if copies > 2 else text
        points[text] = (copies * (len(text) + 1), str(rng.random()), str(rng.random()))
        rows += [(len(rows) + copy, text, *points[text][1:]) for copy in range(copies)]
    assignments = sharding.assign(
        corpus.documents(spark, rows, "x", "y"), ["x", "y"], shards=7, keep=["text"]
    )
    assert assignments.count() == len(rows)
    assert set(collect_sorted(assignments, "text", "shard")) == set(
        reference_shards(points, 7).items()
    )


def test_writes_edge_case_rows_and_handles_empty_input(spark, tmp_path):
    docs = corpus.documents(spark, corpus.EDGE_CASE_ROWS, "source")
    sharding.write(
        docs, str(tmp_path / "shards"), ["source", "a.b"], target_bytes=400_000
    )
    expected = [
        (doc_id, text, len((text or "").encode()) + 1)
        for doc_id, text in corpus.EDGE_CASE_ROWS
    ]
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text", "size"
    ) == sorted(expected, key=repr)
    assert sharding.assign(
        corpus.documents(spark, [], "source"), ["source"], shards=2
    ).isEmpty()


def test_query_assigns_every_document_to_a_shard(spark, sample):
    assignments = queries.document_shards(spark, sample).toPandas()
    checksums = {
        row["doc_id"]: zlib.crc32(row["text"].encode())
        for row in read_rows(sample, "documents")
    }
    assert dict(zip(assignments.doc_id, assignments.text_crc32)) == checksums
    assert_shards_balanced(assignments, 16)
