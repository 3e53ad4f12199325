"""Exact token statistics from a single histogram of encoded document lengths.

A corpus of T tokens has at most sqrt(2T) + 1 distinct lengths. After one scan, suffix sums over the histogram give
totals, quantiles and the effect of any context limit without rescanning the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.llm.batches import annotate
from layover.llm.sentence_pieces import SLICE_BYTES, UnigramTokenizer
from layover.llm.tables import with_running_totals
from layover.operators.frames import Workspace, materialized


def compute_token_counts(
    documents: DataFrame, tokenizer: UnigramTokenizer, keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``keep`` columns and ``n_tokens``, the token count of its full text (0 if null or empty)."""

    def count_tokens(texts) -> list:
        return [np.diff(tokenizer.encode(texts).offsets.to_numpy())]

    return annotate(documents, count_tokens, "n_tokens long", keep, SLICE_BYTES)


def build_length_histogram(lengths: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens``.

    Null lengths count as 0, rows are not deduplicated, and empty input gives empty output.

    ``documents`` and ``tokens`` cover exactly this length, the ``_at_least`` columns cover this length or longer, and
    the ``total_`` columns cover the whole corpus. With this length as the context limit, ``truncated_tokens`` is the
    number of tokens retained and ``share_within`` is the fraction of documents that fit without truncation.
    """
    length = F.col("n_tokens")
    with Workspace(lengths.sparkSession) as workspace:
        counts = lengths.groupBy(
            F.coalesce(length.cast("long"), F.lit(0)).alias("n_tokens")
        )
        counts = workspace.keep(
            counts.agg(
                F.count("*").alias("documents"), F.sum(length).alias("tokens")
            ).fillna(0)
        )
        num_docs, num_tokens = counts.agg(F.sum("documents"), F.sum("tokens")).first()
        cumulative_df = with_running_totals(
            workspace,
            counts,
            [length.desc()],
            documents_at_least=F.col("documents"),
            tokens_at_least=F.col("tokens"),
        ).withColumns(
            {
                "total_documents": F.lit(num_docs).cast("long"),
                "total_tokens": F.lit(num_tokens).cast("long"),
            }
        )
        docs_at_most = (
            F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
        )
        return materialized(
            cumulative_df.withColumns(
                {
                    "truncated_tokens": _truncated_token_count(length),
                    "share_within": docs_at_most / F.col("total_documents"),
                }
            )
        )


def _truncated_token_count(limit: Column) -> Column:
    """Return the token count after truncation, valid on the row with the smallest length at or above ``limit``."""
    return (
        F.col("total_tokens")
        - F.col("tokens_at_least")
        + limit * F.col("documents_at_least")
    )


def compute_truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count the tokens retained (``truncated_tokens``) and documents truncated (``documents_cut``) per ``limit``."""
    limit = F.col("limit")
    exceeds_limit = F.col("n_tokens") > limit
    return (
        histogram.withColumn(
            "limit", F.explode(F.lit(sorted(set(limits))).cast("array<long>"))
        )
        .groupBy("limit")
        .agg(
            F.min(
                F.when(exceeds_limit, _truncated_token_count(limit)).otherwise(
                    F.col("total_tokens")
                )
            ).alias("truncated_tokens"),
            F.max(
                F.when(exceeds_limit, F.col("documents_at_least")).otherwise(0)
            ).alias("documents_cut"),
        )
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return exact quantiles: per ``share``, the smallest ``n_tokens`` covering at least that fraction of documents."""
    exact_probabilities = F.lit(
        [Decimal(str(p)) for p in sorted(set(probabilities))]
    ).cast("array<decimal(10, 9)>")
    docs_at_most = (
        F.col("total_documents") - F.col("documents_at_least") + F.col("documents")
    )
    return (
        histogram.withColumn("share", F.explode(exact_probabilities))
        .filter(docs_at_most >= F.col("share") * F.col("total_documents"))
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
