import math
import random

import pytest

from layover.llm import queries, search, statements
from tests.llm import corpus
from tests.support import assert_rows_equal, collect_sorted


@pytest.mark.parametrize("kind", ["int", "double"])
def test_top_k_across_many_tiles_and_merges_matches_brute_force(spark, kind):
    rng = random.Random(0)
    cast = {"int": int, "double": float}[kind]
    rows = [
        (n, [cast(rng.randrange(-2, 3) if n % 3 else 2) for _ in range(4)])
        for n in range(150)
    ]
    rows += [rows[1], rows[10], (200, [cast(9)]), (210, [])]
    vectors = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{kind}>"
    ).selectExpr("*", "1 score", "2 _row")
    expected = []
    for query_id, query_vector in (row for row in rows if row[0] % 10 == 0):
        neighbors = sorted(
            (-sum(a * b for a, b in zip(query_vector, vector)), n)
            for n, vector in rows
            if n != query_id
        )[:7]
        expected += [
            (query_id, rank, n, -negated_score)
            for rank, (negated_score, n) in enumerate(neighbors, 1)
        ]
    result = search.top_k(
        vectors.filter("vec_id % 10 = 0"), vectors, 7, tile_rows=8, fan_in=3
    )
    assert sorted(collect_sorted(result)) == sorted(expected)


def test_handles_invalid_vectors_few_candidates_and_empty_input(spark):
    rows = [
        (1, [1.0]),
        (2, [-2.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert collect_sorted(search.top_k(vectors, vectors, 20)) == [
        (1, 1, 2, -2.0),
        (2, 1, 1, -2.0),
    ]
    assert (
        search.top_k(vectors.limit(0), vectors, 1).isEmpty()
        and search.top_k(vectors, vectors.limit(0), 1).isEmpty()
    )


def test_large_integer_scores_are_exact_and_saturate_on_overflow(spark):
    large = 2**30 + 1
    vectors = spark.createDataFrame(
        [(1, [large]), (2, [large + 2]), (3, [2**62])],
        "vec_id long, embedding array<long>",
    )
    assert collect_sorted(search.top_k(vectors.limit(1), vectors, 2)) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, large * (large + 2)),
    ]


def test_query_matches_reference_sql(spark, sample):
    expected = (
        corpus.connect_duckdb(sample)
        .sql(statements.NEAREST_EMBEDDINGS)
        .to_arrow_table()
    )
    assert_rows_equal(queries.nearest_embeddings(spark, sample), expected)
