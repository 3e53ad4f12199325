"""Small test corpora. All texts are synthetic."""

import random
import re
import zlib
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_TEXT = " ".join(f"long{i % 30_011}" for i in range(150_000))
# Null, empty, blank, very long and special-character texts, a null ID, a duplicate row, and one ID with two texts.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n"),
    (903, LONG_TEXT),
    (904, "x" * 20_000),
    (905, "ÉCOLE 梦 😀 ▁ \x00 a b"),
    (None, "a row without any id at all"),
    (906, "twice the very same row"),
    (906, "twice the very same row"),
    (907, "one id"),
    (907, "with another text"),
]
CONFLICTING_COLUMNS = (
    "Score",
    "size",
    "shard",
    "key",
    "count",
    "_row",
    "text_hash",
    "kept",
    "n_tokens",
    "node",
    "a.b",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from (doc_id, text, *strings) rows, adding columns that collide with names the operators use."""
    columns = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        [(name, pa.int64() if name == "doc_id" else pa.string()) for name in columns]
    )
    table = pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})
    )


def random_words(seed: int, size: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(size)]


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def connect_duckdb(data_dir: str, held_out_fold: int = 0) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    doc_ids = pq.read_table(f"{data_dir}/documents.parquet")["doc_id"].to_pylist()
    held_out_ids = [
        doc_id
        for doc_id in doc_ids
        if zlib.crc32(str(doc_id).encode()) % 5 == held_out_fold
    ]
    connection.execute(
        "CREATE TABLE held_out AS SELECT unnest(?) AS doc_id", [held_out_ids]
    )
    return connection
