"""A single streaming job that ingests all three feeds, quarantines rejects and audits every poll."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from layover.ingest import polls
from layover.sinks.versions import TablePathResolver, VersionedLake
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

log = logging.getLogger(__name__)


def start(
    landed: DataFrame,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    files: Mapping[str, int] | None = None,
) -> StreamingQuery:
    """Publish each micro-batch's rows, rejects and audit records as one version of the lake at ``path``.

    Polls may arrive in any order. ``files`` overrides the output files per batch for individual feeds; the default is
    four for trip updates and one for the others. These counts also apply in catch-up mode, unless the backlog has
    millions of rows per file.
    """
    files = polls.files_per_batch(files)

    def write_batch(batch: DataFrame, resolve_path: TablePathResolver) -> None:
        log.info("rows per feed: %s", polls.load(batch, resolve_path, files))

    return control.start_versioned_stream(
        landed, write_batch, path, checkpoint, trigger
    )


def report(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Count polls, rows and rejects per endpoint, feed and outcome. The counts match the tables in every version."""
    return polls.report(
        VersionedLake(spark, path)
        .at(version)
        .read(polls.AUDIT_TABLE, polls.AUDIT_SCHEMA)
    )
