"""Maintain a versioned lake: compact small files, refresh downstream tables and find obsolete folders."""

import time
from collections.abc import Iterable
from datetime import timedelta
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from layover import schemas
from layover.ingest import layout, polls
from layover.operators.frames import run_concurrently
from layover.plans import arrivals, refresh
from layover.sinks.folders import parse_creation_time
from layover.sinks.packs import BATCH_COLUMN, TARGET_FILE_BYTES, PACK_COLUMN, PackStore
from layover.sinks.versions import LakeSnapshot, VersionedLake
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

# Unpartitioned tables that gain a folder with every batch of polls. Other tables grow by one snapshot or day at a time.
HIGH_CHURN_TABLES = (
    *map(layout.feed_table, schemas.FEED_SCHEMAS),
    polls.AUDIT_TABLE,
    polls.QUARANTINE_TABLE,
    arrivals.LEDGER_TABLE,
    arrivals.RECEIPTS_TABLE,
)

# Number of small folders at which ``follow`` compacts a table: roughly hourly at one batch per minute.
COMPACTION_INTERVAL = 60

# Assumed upper bound on the runtime of any job that reads or writes a lake.
MAX_JOB_DURATION = timedelta(days=1)


def pack(
    versioned_lake: VersionedLake,
    tables: Iterable[str] = HIGH_CHURN_TABLES,
    file_bytes: int = TARGET_FILE_BYTES,
    min_folders: int = 2,
) -> dict[str, int]:
    """Compact the latest version's small batches and return the number of batches in each table's new pack.

    No version is added or modified, so this can run concurrently with a stream. An immediate rerun is a no-op.
    """
    snapshot, tables = versioned_lake.at(), list(tables)

    def compact_table(table: str) -> int:
        new_pack = PackStore(versioned_lake.root, table).add(
            snapshot.batch_ids(table), file_bytes, min_folders
        )
        return len(new_pack.batches) if new_pack else 0

    batch_counts = run_concurrently(
        versioned_lake.root.spark, [partial(compact_table, table) for table in tables]
    )
    return {table: count for table, count in zip(tables, batch_counts) if count}


def follow(
    versioned_lake: VersionedLake,
    root: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
    compaction_interval: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Start a stream that refreshes the tables under ``root`` and compacts the lake whenever new versions appear.

    The query streams the lake's manifests independently of the publisher, so a slow refresh never blocks ingestion:
    the next refresh processes all pending versions at once. Both steps are idempotent, so the query can be stopped at
    any time.
    """

    def refresh_and_compact(*_) -> None:
        refresh.refresh(versioned_lake, root)
        pack(versioned_lake, min_folders=compaction_interval)

    if not versioned_lake.exists():
        raise ValueError(f"{versioned_lake.root.uri} is no lake with versions")
    manifests_df = versioned_lake.root.spark.readStream.text(
        versioned_lake.manifests.uri
    )
    return control.start_foreach_batch(
        manifests_df, refresh_and_compact, checkpoint, trigger
    )


def find_obsolete_folders(
    versioned_lake: VersionedLake,
    min_version: int = 0,
    max_job_duration: timedelta = MAX_JOB_DURATION,
) -> list[str]:
    """List folders not needed by ``min_version`` or any later version. Nothing is deleted; pass them to a cleanup tool.

    These include interrupted writes, batches and packs compacted into a newer pack, and batches rolled back as of
    ``min_version``. Retain the version last processed by the slowest refresh, because that refresh reads the batches
    rolled back since. A folder is listed only once both it and the pack that replaced it are older than
    ``max_job_duration``, as a job may still be writing or reading it. Adopted tables are external and never listed.
    """
    change_log = versioned_lake.log()
    cutoff_time = time.time() - max_job_duration.total_seconds()
    later_batches = [
        change.batch for change in change_log[min_version:] if not change.is_rollback
    ]
    retained_snapshot = LakeSnapshot(
        versioned_lake.root, (*versioned_lake.at(min_version).batches, *later_batches)
    )
    obsolete_paths = []
    for table in sorted(
        {table for change in change_log for table in change.batch.folders}
    ):
        pack_store, batch_ids = PackStore(
            versioned_lake.root, table
        ), retained_snapshot.batch_ids(table)
        retained_paths = {pack_store.path(batch_id) for batch_id in batch_ids}
        # Readers that started before a recent pack was committed still use its source folders.
        recently_compacted = {
            batch_id
            for pack in pack_store.packs
            if parse_creation_time(pack.id) > cutoff_time
            for batch_id in pack.batches
        }
        retained_paths |= set(map(pack_store.batch_path, recently_compacted))
        scan_locations = [
            (versioned_lake.root / table, BATCH_COLUMN),
            *([] if recently_compacted else [(pack_store.folder, PACK_COLUMN)]),
        ]
        for parent, column in scan_locations:
            folder_ids = [
                name.removeprefix(f"{column}=")
                for name in parent.names()
                if name.startswith(f"{column}=")
            ]
            candidate_paths = {
                f"{parent.uri}/{column}={folder_id}"
                for folder_id in folder_ids
                if parse_creation_time(folder_id) <= cutoff_time
            }
            obsolete_paths += sorted(candidate_paths - retained_paths)
    return obsolete_paths
