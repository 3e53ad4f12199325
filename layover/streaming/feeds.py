"""Streaming jobs over landed polls: ingestion of the three feeds, and the alert change log."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layover import schemas
from layover.functions.times import utc_date, utc_hour_start
from layover.functions.values import is_in, is_present
from layover.ingest import realtime
from layover.operators.frames import Workspace, cached, run_concurrently, empty
from layover.operators.sequences import with_neighbours
from layover.sinks import tables
from layover.sources import feeds
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

POLL_COLUMNS = ["endpoint", "fetched_at", "payload_id"]

ALERT_CHANGES_SCHEMA = (
    StructType()
    .add("payload_id", "string")
    .add("alert_id", "string")
    .add("endpoint", "string")
    .add("changed_at", "timestamp")
    .add("change", "string")
    .add("header", "string")
)


def start_ingest(
    polls: DataFrame,
    feed: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Append a feed's landed polls to its raw table, with the same rows and files per batch as the batch job.

    Catch-up mode skips the repartition because the backlog can be any size, so each task writes its own rows.
    """
    raw_rows = realtime.decode_to_raw_rows(polls, feed)
    if not trigger.catch_up:
        raw_rows = raw_rows.repartition(realtime.FEEDS[feed].files_per_batch)
    return control.start_append_stream(raw_rows, path, checkpoint, trigger)


def start_quarantine(
    polls: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append polls that ingestion fully or partially rejects to a quarantine table."""
    rejected_polls = feeds.get_rejected_polls(
        feeds.decode_all_polls(polls, schemas.FEED_POLLS.names)
    )
    return control.start_append_stream(rejected_polls, path, checkpoint, trigger)


def extract_alert_snapshots(polls: DataFrame) -> DataFrame:
    """Explode each valid alert poll into one row per ``alert_id`` with its ``wording``, plus a marker row.

    The marker row has a null ID and represents the poll itself, so empty snapshots are still recorded. Entities with
    the same ID are deduplicated, keeping the first.
    """
    decoded = feeds.decode_valid_polls(
        feeds.filter_by_feed(polls, "alerts"), POLL_COLUMNS
    )
    entity = F.col("entity")
    alert = F.col("entity.alert")
    is_valid_alert = (
        alert.isNotNull()
        & is_present(entity["id"])
        & ~entity["bad"]
        & ~entity["is_deleted"].eqNullSafe(True)
    )
    text_cols = {
        name: F.get(alert[f"{name}_text"]["translation"], 0)["text"].alias(name)
        for name in ("header", "description")
    }
    content = F.struct(
        *[alert[name].alias(name) for name in ("cause", "effect", "severity_level")],
        *text_cols.values(),
    )
    return (
        decoded.select(
            *POLL_COLUMNS,
            F.posexplode(F.array_append("entities", F.lit(None))).alias(
                "position", "entity"
            ),
        )
        .filter(entity.isNull() | is_valid_alert)
        .groupBy(*POLL_COLUMNS, entity["id"].alias("alert_id"))
        .agg(F.min_by(content, "position").alias("wording"))
    )


def alert_changes(poll_pairs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Diff each poll's snapshot against the ``previous`` one to find opened, changed and closed alerts."""
    alerts = snapshots.select(
        F.col("payload_id").alias("source"), "alert_id", "wording"
    )
    diff_sides = F.array(
        F.struct(F.col("payload_id").alias("source"), F.lit(True).alias("is_current")),
        F.struct(
            F.col("previous.payload_id").alias("source"),
            F.lit(False).alias("is_current"),
        ),
    )
    change_type = (
        F.when(F.isnull("old"), "opened")
        .when(F.isnull("new"), "closed")
        .otherwise("changed")
    )
    return (
        poll_pairs.select(*POLL_COLUMNS, F.inline(diff_sides))
        .join(alerts, "source")
        .groupBy(*POLL_COLUMNS, "alert_id")
        .agg(
            F.max(F.when(F.col("is_current"), F.col("wording"))).alias("new"),
            F.max(F.when(~F.col("is_current"), F.col("wording"))).alias("old"),
        )
        .filter(~F.col("new").eqNullSafe(F.col("old")))
        .select(
            "payload_id",
            "alert_id",
            "endpoint",
            F.col("fetched_at").alias("changed_at"),
            change_type.alias("change"),
            F.coalesce("new", "old")["header"].alias("header"),
        )
    )


def _retract_changes(polls: DataFrame, path: str) -> None:
    """Delete the given polls' rows from the change log, rewriting only the affected date partitions."""
    spark = polls.sparkSession
    schema = StructType([*ALERT_CHANGES_SCHEMA]).add("change_date", "date")
    tables.recover_pending_rewrites(spark, path, "change_date", schema)
    affected_dates = {day for (day,) in polls.select("poll_date").distinct().collect()}
    if not affected_dates:
        return
    existing = tables.read_table(spark, path, schema).filter(
        is_in("change_date", list(affected_dates))
    )
    with cached(existing.join(polls, "payload_id", "left_anti")) as remaining:
        emptied_dates = affected_dates - {
            day for (day,) in remaining.select("change_date").distinct().collect()
        }
        tables.rewrite_partitions(remaining, path, "change_date")
    for day in emptied_dates:
        empty(spark, ALERT_CHANGES_SCHEMA).write.mode("overwrite").parquet(
            f"{path}/change_date={day}"
        )


def start_alert_changes(
    polls: DataFrame, path: str, checkpoint: str, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Convert full snapshots of the alert feed into a change log of opened, changed and closed alerts.

    Polls and their snapshots are stored as tables in the checkpoint directory. Unlike keyed state, this lets a batch
    with many polls from one endpoint run across many tasks. Changes are appended, but a late-arriving poll also causes
    the next poll's changes to be recomputed, so the log is independent of arrival order. Batch retries are idempotent.
    """
    polls_path = f"{checkpoint}/polls"
    snapshots_path = f"{checkpoint}/shown"

    def write_batch(batch: DataFrame, _: int) -> None:
        spark = batch.sparkSession
        with Workspace(spark) as workspace:
            new_snapshots = workspace.keep(
                extract_alert_snapshots(batch).withColumn(
                    "poll_date", utc_date("fetched_at")
                )
            )
            new_polls = new_snapshots.filter(F.isnull("alert_id")).select(
                *POLL_COLUMNS, "poll_date"
            )
            alerts = new_snapshots.filter(F.isnotnull("alert_id"))
            writes = [
                partial(
                    tables.append_new,
                    alerts,
                    snapshots_path,
                    ["payload_id", "alert_id"],
                    "poll_date",
                ),
                partial(
                    tables.merge,
                    new_polls,
                    polls_path,
                    "poll_date",
                    lambda df: df.distinct(),
                ),
            ]
            run_concurrently(spark, writes)

            new_poll_flags = new_polls.select("payload_id", F.lit(True).alias("is_new"))
            all_polls = tables.read_table(spark, polls_path, new_polls.schema).join(
                new_poll_flags, "payload_id", "left"
            )
            poll_pairs = with_neighbours(
                all_polls, ["endpoint"], POLL_COLUMNS[1:], utc_hour_start("fetched_at")
            )
            poll_pairs = workspace.keep(
                poll_pairs.filter(F.col("is_new") | F.col("previous.is_new"))
            )
            _retract_changes(poll_pairs.filter(F.isnull("is_new")), path)

            poll_dates = (
                poll_pairs.select(F.explode(F.array("poll_date", "previous.poll_date")))
                .distinct()
                .collect()
            )
            snapshots = tables.read_table(spark, snapshots_path, alerts.schema)
            changes = alert_changes(
                poll_pairs,
                snapshots.filter(is_in("poll_date", [day for (day,) in poll_dates])),
            )
            changes = changes.withColumn("change_date", utc_date("changed_at"))
            tables.append_new(changes, path, ["payload_id", "alert_id"], "change_date")

    return control.start_foreach_batch(polls, write_batch, checkpoint, trigger)
