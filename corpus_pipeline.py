"""Prepare a training corpus: language ID, quality filtering, near-duplicate removal, decontamination and tokenization.

Each stage takes a Spark session, the previous stage's output, and the directory containing ``labels`` and
``benchmark``. All but the last return ``DOCUMENT_COLUMNS``; any other column is dropped. Every stage is fitted on its
own input, and an empty input gives an empty output. Texts are never truncated. Duplicate rows are kept or dropped
together in every stage except near-duplicate removal, which keeps one of them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.llm import (
    decontamination,
    language,
    near_duplicates,
    quality,
    sentence_pieces,
)
from layover.llm.queries import table
from layover.operators.frames import Workspace, materialized

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
MIN_LANGUAGE_SCORE = 0.9
# A text that no model compresses below its raw size is not in any of the trained languages.
MAX_BITS_PER_BYTE = 8.0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have an unknown or ambiguous language."""
    with Workspace(spark) as workspace:
        identified = language.identify_language(
            docs, language.fit(docs, store=workspace.keep), keep=DOCUMENT_COLUMNS
        )
    is_known_language = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") < MAX_BITS_PER_BYTE
    )
    return identified.filter(is_known_language).select(*DOCUMENT_COLUMNS)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Keep all of them if their labels do not include both classes."""
    ranker = quality.fit_labels(docs, table(spark, sf_dir, "labels"))
    return (
        quality.classify(docs, ranker, keep=DOCUMENT_COLUMNS)
        .filter("predicted = 1")
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at a similarity of 0.8 or more, keeping one row with the lowest id per cluster."""
    return near_duplicates.deduplicate(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or paraphrased."""
    return decontamination.decontaminate(
        docs.select(*DOCUMENT_COLUMNS), table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids, keeping its id, language and source."""
    return sentence_pieces.encode(
        docs, sentence_pieces.load(), keep=("doc_id", "lang", "source")
    )


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Intermediate outputs go to the shared directory and are deleted once read."""
    docs = table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in PIPELINE_STAGES[:-1]:
            docs = workspace.keep(stage(spark, docs, sf_dir), replacing=docs)
        return materialized(PIPELINE_STAGES[-1][1](spark, docs, sf_dir))
