"""Store stop events and scheduled stop times (calls) as tables co-bucketed by ``trip_id``.

These are the two largest cleaned tables, and most analyses start by joining them. With bucketing they are shuffled only
once, when a date or snapshot is written. Computing delays for any dates and grouping by run then require no shuffle.
A trip has at most one event per date and stop, so uneven reporting across routes does not skew the buckets.
"""

import json
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.clean import predictions
from layover.functions.values import is_in
from layover.lake import Lake
from layover.operators.frames import run_concurrently
from layover.operators.snapshots import SnapshotIndex, VersionedTable
from layover.sinks import tables
from layover.sinks.buckets import BucketedTable, joining_in_place
from layover.sinks.folders import HadoopPath

CLOCK_COLUMNS = ("trip_id", "stop_sequence", "arrival_clock", "departure_clock")


class TripStore:
    """The bucketed ``stop_events`` and ``calls`` tables under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._events, self._calls = (
            BucketedTable(spark, f"{root}/{name}") for name in ("stop_events", "calls")
        )
        # A snapshot supersedes the previous one even if it has no valid calls, so the snapshot dates cannot be inferred
        # from the partitions alone.
        self._snapshots_file = HadoopPath(spark, root) / "_snapshots.json"

    def write(
        self, lake: Lake, buckets: int, dates: Sequence[date] | None = None
    ) -> None:
        """Write events for the given service dates (all by default), their effective snapshots and any new snapshots."""
        updates_df, calls = lake.table("trip_updates"), lake.calls
        if dates is not None:
            updates_df = updates_df.filter(
                F.col("start_date").isin([f"{day:%Y%m%d}" for day in dates])
            )
            calls = calls.covering(
                {*dates, *set(calls.snapshots.dates) - set(self._snapshots().dates)}
            )
        bucket_spec = {
            "key": "trip_id",
            "buckets": buckets,
            "sort_by": ["stop_sequence"],
        }
        write_tasks = [
            partial(
                self._events.replace_partitions,
                predictions.stop_events(updates_df),
                "service_date",
                **bucket_spec,
            ),
            partial(
                self._calls.replace_partitions,
                calls.select(*CLOCK_COLUMNS, "stop_id").rows,
                "snapshot_date",
                **bucket_spec,
            ),
        ]
        run_concurrently(self.spark, write_tasks)
        self._snapshots_file.touch(
            json.dumps(
                [snapshot_date.isoformat() for snapshot_date in calls.snapshots.dates]
            )
        )

    def _snapshots(self) -> SnapshotIndex:
        iso_dates = (
            json.loads(self._snapshots_file.read())
            if self._snapshots_file.exists()
            else []
        )
        return SnapshotIndex(tuple(map(date.fromisoformat, iso_dates)))

    def delays(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Return stored events with delays for the given dates (all by default). Evaluate under :func:`joining_in_place`."""
        events_df = self._events.read()
        calls_df = self._calls.read()
        snapshots = self._snapshots()
        if dates is not None:
            events_df = events_df.filter(is_in("service_date", dates))
            calls_df = calls_df.filter(
                is_in("snapshot_date", snapshots.covering(dates))
            )
        events_df = events_df.select(
            *predictions.EVENT_KEY, *predictions.EVENT_VALUE_COLUMNS
        )
        return predictions.with_delays(
            events_df, VersionedTable(calls_df, lambda df: df.hint("merge"), snapshots)
        )

    def write_delays(self, path: str, dates: Sequence[date] | None = None) -> DataFrame:
        """Overwrite delay facts for the given dates (all by default) in one shuffle-free stage and return the table."""
        facts_df = predictions.select_delay_facts(self.delays(dates))
        with joining_in_place(self.spark):
            tables.overwrite_partitions(facts_df, path, "service_date")
        return tables.read_table(self.spark, path, facts_df.schema)
