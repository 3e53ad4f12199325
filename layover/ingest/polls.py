"""Load polls from all three feeds in a single pass and audit the outcome of every poll.

Polls are decoded once to populate five tables: the three raw tables, the quarantine table and the audit table. The
audit table records poll, row and reject counts per endpoint, feed and outcome.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover.functions.values import null_to_zero
from layover.ingest import layout, realtime
from layover.operators.frames import cached, run_concurrently
from layover.sinks import tables
from layover.sources import feeds

AUDIT_TABLE = "poll_accounts"
QUARANTINE_TABLE = f"{layout.QUARANTINE}/feed_polls"

AUDIT_KEY = ("endpoint", "feed", "outcome")
AUDIT_SCHEMA = (
    StructType()
    .add("endpoint", "string")
    .add("feed", "string")
    .add("outcome", "string")
    .add("polls", "long")
    .add("last_fetched", "timestamp")
    .add("rows_written", "long")
    .add("rejects", "long")
)


def _entity_row_count(entity: Column) -> Column:
    """Return the number of rows an entity produces in the raw table for its poll's feed."""
    feed = F.col("feed")
    informed_entity_count = F.array_size(entity["alert"]["informed_entity"])
    return null_to_zero(
        F.when(entity["bad"], 0)
        .when((feed == "vehicle_positions") & entity["vehicle"].isNotNull(), 1)
        .when(
            feed == "trip_updates",
            F.array_size(entity["trip_update"]["stop_time_update"]),
        )
        .when(
            (feed == "alerts") & entity["alert"].isNotNull(),
            F.greatest(informed_entity_count, F.lit(1)),
        )
    )


def report(audit_df: DataFrame) -> DataFrame:
    """Aggregate audit records to one row per endpoint, feed and outcome, regardless of how they were batched."""
    return audit_df.groupBy(*AUDIT_KEY).agg(
        F.sum("polls").alias("polls"),
        F.max("last_fetched").alias("last_fetched"),
        F.sum("rows_written").alias("rows_written"),
        F.sum("rejects").alias("rejects"),
    )


def summarize_poll_outcomes(decoded_df: DataFrame) -> DataFrame:
    """Build audit records from decoded polls.

    A poll's outcome is the first that matches: ``status`` for a non-200 response, ``undecodable``,
    ``bad_entities`` if any entity is invalid, ``empty`` if it produces no rows, and otherwise ``loaded``.
    """
    row_count = F.aggregate(
        "entities",
        F.lit(0).cast("long"),
        lambda acc, entity: acc + _entity_row_count(entity),
    )
    metrics_df = decoded_df.withColumns(
        {
            "polls": F.lit(1),
            "last_fetched": F.col("fetched_at"),
            "rows_written": F.when(feeds.is_good(), row_count).otherwise(0),
            "rejects": F.when(
                feeds.is_good(), F.size(F.array_remove("entities.bad", False))
            ).otherwise(1),
        }
    )
    outcome = (
        F.when(~feeds.succeeded(), "status")
        .when(~feeds.is_good(), "undecodable")
        .when(F.col("rejects") > 0, "bad_entities")
        .when(F.col("rows_written") == 0, "empty")
        .otherwise("loaded")
    )
    return report(metrics_df.withColumn("outcome", outcome))


def files_per_batch(overrides: Mapping[str, int] | None = None) -> dict[str, int]:
    """The number of files that a batch gives each feed's table, where it is not ``chosen`` otherwise."""
    file_counts = {
        name: spec.files_per_batch for name, spec in realtime.FEEDS.items()
    } | dict(overrides or {})
    if set(file_counts) != set(realtime.FEEDS) or min(file_counts.values()) < 1:
        raise ValueError(
            f"expected a positive number of files for some of {list(realtime.FEEDS)}, not {overrides}"
        )
    return file_counts


def load(
    polls: DataFrame, root: layout.Root, files: Mapping[str, int] | None = None
) -> dict[str, int]:
    """Append a batch of polls to the five tables and return the number of rows written per feed.

    Polls from other feeds are ignored, and tables with no rows in the batch are left untouched. The load fails if the
    audit totals do not match the written row counts, so an inconsistent batch is never published.
    """
    files, spark = files_per_batch(files), polls.sparkSession

    def append(df: DataFrame, table: str, num_files: int = 1) -> int:
        return tables.append(df, layout.resolve_table_path(root, table), num_files)

    def append_feed(feed: str) -> int:
        return append(
            realtime.to_table_rows(feeds.filter_by_feed(decoded_df, feed), feed),
            layout.feed_table(feed),
            files[feed],
        )

    with cached(
        realtime.decode_for_quarantine(polls.filter(F.col("feed").isin(*files)))
    ) as decoded_df:
        if not append(summarize_poll_outcomes(decoded_df), AUDIT_TABLE):
            return dict.fromkeys(files, 0)
        writes = [partial(append_feed, feed) for feed in files]
        total_exprs = [
            F.sum(F.when(F.col("feed") == feed, F.col("rows_written")).otherwise(0))
            for feed in files
        ]
        writes.append(
            partial(append, feeds.get_rejected_polls(decoded_df), QUARANTINE_TABLE)
        )
        total_exprs.append(
            F.sum(F.when(F.col("rejects") > 0, F.col("polls")).otherwise(0))
        )
        audit_df = tables.read_table(
            spark, layout.resolve_table_path(root, AUDIT_TABLE), AUDIT_SCHEMA
        )
        *written_counts, audit_counts = run_concurrently(
            spark, [*writes, audit_df.agg(*total_exprs).first]
        )
    if written_counts != list(audit_counts):
        raise RuntimeError(
            f"the feeds and the quarantine got {written_counts} rows, but {list(audit_counts)} are accounted for"
        )
    return dict(zip(files, written_counts))
