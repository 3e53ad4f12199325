"""Queries that run each operator on the ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages`` tables."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import (
    decontamination,
    language,
    licenses,
    near_duplicates,
    quality,
    search,
    sentence_pieces,
    sharding,
    suffix_tree,
    token_counts,
)
from layover.llm.warc import archives, pages
from layover.operators.frames import Workspace
from layover.sinks.folders import work_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _is_held_out(fold: int) -> Column:
    """Flag rows in the given fold (one of five). Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold).alias("held_out")
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 and flag the one to keep in each group."""
    return near_duplicates.components(table(spark, sf_dir, "documents"), threshold=0.85)


def suffix_tree_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained with one fold held out."""
    documents = table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        scores = suffix_tree.score(
            documents,
            suffix_tree.fit(documents.filter(~_is_held_out(1)), store=workspace.keep),
        )
    return scores.select("doc_id", _is_held_out(1), *scores.columns[1:])


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    documents = table(spark, sf_dir, "documents")
    return decontamination.report(
        documents,
        decontamination.find_leaks(documents, table(spark, sf_dir, "benchmark")),
    )


def piece_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode each document as token ids and check whether they decode to the original text."""
    return sentence_pieces.encode(
        table(spark, sf_dir, "documents"), sentence_pieces.load()
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality using a ranker trained with one fold of labels held out."""
    documents = table(spark, sf_dir, "documents")
    ranker = quality.fit_labels(
        documents, table(spark, sf_dir, "labels").filter(~_is_held_out(0))
    )
    return quality.classify(documents, ranker).select(
        "doc_id", _is_held_out(0), "score", "predicted", "merit"
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using models trained with one fold held out."""
    documents = table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        predictions = language.identify_language(
            documents,
            language.fit(documents.filter(~_is_held_out(0)), store=workspace.keep),
        )
    return predictions.select("doc_id", _is_held_out(0), *predictions.columns[1:])


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the license mentions and license notices found in each document.

    The score is the highest notice containment. If no notice matches, it is 1 when a license is mentioned, else 0.
    """

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    mention_score = F.least(F.size("places") + F.size("names"), F.lit(1)).cast("double")
    return licenses.scan_licenses(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        format_labels(F.col("places.label")).alias("base_labels"),
        format_labels(F.concat("places.label", "names.label", "matches.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), mention_score).alias("score"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of similar byte size, and include a checksum of its text."""
    documents = table(spark, sf_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.col("text").cast("binary"))
    )
    assignments = sharding.assign(
        documents,
        ["lang", "source", "n_chars"],
        shards=16,
        keep=["doc_id", "text_crc32"],
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the documents and tokens at and above each token length, and what a context limit of that length retains."""
    lengths = token_counts.compute_token_counts(
        table(spark, sf_dir, "documents"), sentence_pieces.load()
    )
    return token_counts.build_length_histogram(lengths)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 inner-product matches for every 20th vector, with components quantised to units of 1/64."""

    def quantise(value: Column) -> Column:
        return F.when(F.abs(value) < math.inf, F.floor(value.cast("double") * 64))

    vectors = table(spark, sf_dir, "embeddings").withColumn(
        "embedding", F.transform("embedding", quantise)
    )
    return search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the pages to WARC files with deduplicated payloads, then read back and return the records."""
    archive_dir = work_folder(spark, "archives")
    pages.archive(table(spark, sf_dir, "pages"), archive_dir)
    refers_to = F.col("original_page_id").alias("refers_to")
    records = pages.records(archives.read(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to, "fault"
    )
