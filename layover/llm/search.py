"""Exact top-k inner-product search that multiplies every query block by every candidate shard.

Blocks and shards are packed into matrices of bounded size, so each tile (a block-shard pair) is one matrix product in
one task. Each tile emits its top k per query, and a tree reduction merges them. Nothing is broadcast or collected.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from layover.llm.batches import to_list_array, offsets_to_run_ids, places
from layover.llm.tables import with_row_id
from layover.operators.frames import Workspace, materialized

# Limits on the components per packed matrix and the scores a task holds in memory at once.
_MAX_MATRIX_CELLS = 1 << 19
_SCORE_BATCH_SIZE = 1 << 20
_INT64_MAX = np.iinfo(np.int64).max


def _pack_vectors(df: DataFrame, n_partitions: int, dim: int, dtype: type) -> DataFrame:
    """Pack each hash partition of the vectors into one row of ``rows``, ascending ``ids`` and zero-padded ``matrix``."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = table["vector"].combine_chunks()
        offsets = vectors.offsets.to_numpy()
        matrix = np.zeros((len(table), dim), dtype)
        matrix[offsets_to_run_ids(offsets), places(offsets)] = (
            vectors.flatten().to_numpy()
        )
        columns = {
            "rows": table["_row"].to_numpy(),
            "ids": table["id"].to_numpy(),
            "matrix": matrix,
        }
        return pa.table(
            {"part": table["part"][:1]}
            | {name: [value.tobytes()] for name, value in columns.items()}
        )

    grouped = df.withColumn(
        "part", F.pmod(F.xxhash64("_row"), F.lit(n_partitions))
    ).groupBy("part")
    return grouped.applyInArrow(
        pack_partition, "part long, rows binary, ids binary, matrix binary"
    )


def _compute_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products. Integer results are exact, but clipped to the int64 range."""
    if queries.dtype.kind == "f":
        return np.nan_to_num(queries @ candidates.T)
    left = queries.astype(float)
    right = candidates.astype(float)
    if (
        np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
        < 2**53
    ):
        return (left @ right.T).astype(np.int64)
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)


def _select_top_k(
    scores: np.ndarray, allowed: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top k allowed scores, using a partial sort. Ties go to the lowest column."""
    k = min(k, scores.shape[1])
    scores[~allowed] = -np.inf if scores.dtype.kind == "f" else -_INT64_MAX - 1
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    overflow_rows = np.flatnonzero(is_tied.sum(axis=1, keepdims=True) > remaining_slots)
    is_tied[overflow_rows] &= (
        is_tied[overflow_rows].cumsum(axis=1) <= remaining_slots[overflow_rows]
    )
    return np.nonzero((is_above | is_tied) & allowed)


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """Return each query row's top k candidates by inner product, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ranks start at 1, and ties go to the smaller id. A query never matches its own id. Scores are exact longs if both
    inputs have integer vectors, and doubles otherwise. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Shorter vectors are zero-padded, duplicate rows are not deduplicated, and other columns are
    ignored. The result is empty if either input is empty.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be at least 1, and the fan-in at least 2")
    inputs = (queries, candidates)
    is_integral = all(
        isinstance(df.schema[vector_column].dataType.elementType, IntegralType)
        for df in inputs
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")

    def select_valid_vectors(df: DataFrame) -> DataFrame:
        df = df.select(
            F.col(id_column).cast("long"),
            F.col(vector_column).cast(f"array<{score_type}>"),
        )
        is_finite = F.forall(
            "vector", lambda value: F.abs(value.cast("double")) < math.inf
        )
        return df.toDF("id", "vector").filter(F.col("id").isNotNull() & is_finite)

    with Workspace(queries.sparkSession) as workspace:
        inputs = [with_row_id(workspace, select_valid_vectors(df)) for df in inputs]
        counts, dims = zip(
            *[df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in inputs]
        )
        dim = max(size or 1 for size in dims)
        rows_per_partition = max(1, min(tile_rows, _MAX_MATRIX_CELLS // dim))
        n_blocks, n_shards = (
            max(1, math.ceil(count / rows_per_partition)) for count in counts
        )
        blocks = _pack_vectors(inputs[0], n_blocks, dim, dtype).toDF(
            "block", "rows", "query_ids", "queries"
        )
        shards = (
            _pack_vectors(inputs[1], n_shards, dim, dtype)
            .drop("rows")
            .toDF("shard", "ids", "candidates")
        )

        def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for tile in (
                batch.slice(row, 1).to_pylist()[0]
                for batch in batches
                for row in range(len(batch))
            ):
                row_ids, query_ids, ids = (
                    np.frombuffer(tile[name], np.int64)
                    for name in ("rows", "query_ids", "ids")
                )
                left, right = (
                    np.frombuffer(tile[name], dtype).reshape(-1, dim)
                    for name in ("queries", "candidates")
                )
                chunk_size = max(1, _SCORE_BATCH_SIZE // len(ids))
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(row_ids), chunk_size)
                ):
                    scores = _compute_inner_products(left[chunk], right)
                    row, column = _select_top_k(
                        scores, query_ids[chunk, None] != ids, k
                    )
                    hits = pa.StructArray.from_arrays(
                        [-scores[row, column], ids[column]], ["cost", "vec_id"]
                    )
                    top_hits = to_list_array(
                        hits, np.searchsorted(row, np.arange(len(scores) + 1))
                    )
                    columns = [
                        row_ids[chunk],
                        query_ids[chunk],
                        np.full(len(scores), tile["shard"]),
                        top_hits,
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, ["_row", "query_id", "shard", "top"]
                    )

        n_tasks = min(
            n_blocks * n_shards,
            16 * queries.sparkSession.sparkContext.defaultParallelism,
        )
        n_tasks = max(n_tasks, math.ceil(n_blocks * n_shards / 64))

        def replicate(df: DataFrame, replica_column: str, n_replicas: int) -> DataFrame:
            replica_ids = F.explode(
                F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))
            )
            return (
                workspace.keep(df)
                .withColumn(replica_column, replica_ids)
                .repartition(n_tasks, "block", "shard")
            )

        tiles = replicate(blocks, "shard", n_shards).join(
            replicate(shards, "block", n_blocks), ["block", "shard"]
        )
        hit_lists = tiles.mapInArrow(
            search_tiles,
            f"_row long, query_id long, shard long, top array<struct<cost: {score_type}, vec_id: long>>",
        )
        merged = F.slice(F.sort_array(F.flatten(F.collect_list("top"))), 1, k).alias(
            "top"
        )
        while True:
            hit_lists = hit_lists.groupBy(
                "_row", "query_id", F.expr(f"shard div {fan_in}").alias("shard")
            ).agg(merged)
            n_shards = math.ceil(n_shards / fan_in)
            if n_shards == 1:
                break
        hits = hit_lists.select("query_id", F.posexplode("top").alias("place", "hit"))
        result_columns = [
            (F.col("place") + 1).alias("rank"),
            "hit.vec_id",
            (0 - F.col("hit.cost")).alias("score"),
        ]
        return materialized(hits.select("query_id", *result_columns))
