"""Incrementally load a versioned raw layer, ingesting each landed input exactly once.

The landing time is the fetch time of a poll or response, or the modification time of a file. Each run commits one batch
to the lake, and its manifest records the time *spans* that it loaded. A run loads only the part of its range that is
not yet covered, so runs may repeat, overlap or execute in any order. Rolling one back lets its spans be loaded again.

A fetcher can deliver late, into a span that is already loaded. Each run therefore also stores a *receipt* for every
input that it ingested, so a later run can detect *late arrivals* without reading the payloads of the other inputs.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover import schemas
from layover.functions.times import timestamp_literal, utc_date
from layover.ingest import layout, polls, schedules
from layover.lake import LANDING_TIME_COLUMNS, Lake
from layover.operators.frames import Workspace, run_concurrently, union_all
from layover.plans import raw_layer
from layover.sinks import tables
from layover.sinks.versions import LakeSnapshot, TablePathResolver, VersionedLake

MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)

# Row counts added by each run, grouped by the UTC landing date of the input.
LEDGER_TABLE = "load_ledger"
LEDGER_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("landed_date", "date")
    .add("rows_added", "long")
)

# One receipt per ingested input. The ID columns distinguish inputs with the same landing time.
RECEIPTS_TABLE = "load_receipts"
RECEIPT_SCHEMA = (
    StructType()
    .add("source", "string")
    .add("landed_id", "string")
    .add("landed_at", "timestamp")
)
LANDED_ID_COLUMNS = {
    "feed_polls": "payload_id",
    "weather_responses": "payload_id",
    "landed_files": "path",
}


@dataclass(frozen=True)
class LoadSpan:
    """A landing time range ``[since, until)`` that excludes ``stations``, or is limited to them if ``only`` is set."""

    since: datetime
    until: datetime
    stations: frozenset[str] = frozenset()
    only: bool = False

    def is_empty(self) -> bool:
        return self.since >= self.until or (self.only and not self.stations)

    def minus(self, other: LoadSpan) -> list[LoadSpan]:
        """Subtract ``other``, leaving the parts before and after it and the overlap for stations it does not cover."""
        since = max(self.since, other.since)
        until = min(self.until, other.until)
        if since >= until:
            return [self]
        if self.only:
            stations = (
                self.stations - other.stations
                if other.only
                else self.stations & other.stations
            )
        else:
            stations = (
                self.stations | other.stations
                if other.only
                else other.stations - self.stations
            )
        overlap_remainder = LoadSpan(
            since, until, stations, only=self.only or not other.only
        )
        parts = (
            replace(self, until=since),
            overlap_remainder,
            replace(self, since=until),
        )
        return [part for part in parts if not part.is_empty()]

    def holds(self, time_col: str) -> Column:
        """Return a predicate for landed rows in this span. Simple comparisons allow pushdown to the scan."""
        in_range = (F.col(time_col) >= timestamp_literal(self.since)) & (
            F.col(time_col) < timestamp_literal(self.until)
        )
        if not self.stations:
            return in_range
        in_stations = F.col("request_station").isin(sorted(self.stations))
        return in_range & (in_stations if self.only else ~in_stations)

    def as_note(self) -> dict:
        bounds = {"since": self.since.isoformat(), "until": self.until.isoformat()}
        return bounds | {"stations": sorted(self.stations), "only": self.only}

    @classmethod
    def of_note(cls, note: Mapping) -> LoadSpan:
        bounds = map(datetime.fromisoformat, (note["since"], note["until"]))
        return cls(*bounds, frozenset(note["stations"]), note["only"])


def find_uncovered_spans(
    requested: LoadSpan, loaded: Iterable[LoadSpan]
) -> list[LoadSpan]:
    """Return the disjoint parts of the requested span that no loaded span covers."""
    uncovered = [] if requested.is_empty() else [requested]
    for span in loaded:
        uncovered = [remainder for part in uncovered for remainder in part.minus(span)]
    return uncovered


def get_loaded_spans(snapshot: LakeSnapshot, source: str) -> list[LoadSpan]:
    """Return the spans that the snapshot's batches loaded from one landed table."""
    return [
        LoadSpan.of_note(note)
        for batch in snapshot.batches
        for note in batch.notes.get("spans", {}).get(source, [])
    ]


class _LandedInputs(Lake):
    """The landed tables, each filtered to the given spans.

    Files are listed once, so a run's rows and receipts stay consistent even if new inputs land during the run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spans: Mapping[str, Sequence[LoadSpan]]
    ):
        super().__init__(spark, folder)
        self._tables = {}
        for name, time_col in LANDING_TIME_COLUMNS.items():
            conditions = [span.holds(time_col) for span in spans[name]]
            self._tables[name] = (
                super().table(name).filter(reduce(or_, conditions, F.lit(False)))
            )

    def table(self, name: str) -> DataFrame:
        return self._tables[name]

    def receipts(self) -> DataFrame:
        return union_all(
            df.select(_receipt_columns(name)).toDF(*RECEIPT_SCHEMA.names)
            for name, df in self._tables.items()
        )

    def narrow(self, receipts: DataFrame, how: str) -> None:
        """Keep the inputs that match (``left_semi``) or do not match (``left_anti``) the given stored receipts."""
        for name, df in self._tables.items():
            conditions = [
                expr == receipts[column]
                for expr, column in zip(_receipt_columns(name), RECEIPT_SCHEMA.names)
            ]
            self._tables[name] = df.join(receipts, conditions, how)


def _receipt_columns(source: str) -> list[Column]:
    return [
        F.lit(source),
        F.coalesce(LANDED_ID_COLUMNS[source], F.lit("")),
        F.col(LANDING_TIME_COLUMNS[source]),
    ]


def _filter_batches_by_note(snapshot: LakeSnapshot, note_key: str) -> LakeSnapshot:
    return replace(
        snapshot,
        batches=tuple(batch for batch in snapshot.batches if batch.notes.get(note_key)),
    )


def _read_run_output(spark: SparkSession, place: TablePathResolver) -> list[DataFrame]:
    """Read back the rows that a run wrote to tables that store their input's landing time."""

    def read_landing_times(
        table: str, column: str, data_type: str, landed_at: Column
    ) -> DataFrame:
        df = tables.read_table(spark, place(table), StructType().add(column, data_type))
        return df.select(
            F.lit(table).alias("table_name"),
            landed_at.alias("landed_at"),
            F.lit(1).alias("records"),
        )

    fetched_tables = [
        layout.DAILY_WEATHER,
        *map(layout.feed_table, schemas.FEED_SCHEMAS),
    ]
    modified_at = F.timestamp_micros(F.col(layout.FILE_MTIME_COLUMN).cast("long"))
    return [
        read_landing_times(
            layout.WEATHER, layout.FILE_MTIME_COLUMN, "string", modified_at
        ),
        *[
            read_landing_times(
                table, "ingestion_time", "timestamp", F.col("ingestion_time")
            )
            for table in fetched_tables
        ],
    ]


def _write_run(arrived: _LandedInputs, place: TablePathResolver) -> None:
    spark, record_counts = arrived.spark, []

    def save_counts(blocks: DataFrame) -> None:
        record_counts.append(
            workspace.keep(blocks.withColumnRenamed("modified_at", "landed_at"))
        )

    jobs_by_source = {
        "landed_files": [
            lambda: schedules.load_history(
                arrived.table("landed_files"), place, tally=save_counts
            ),
            partial(raw_layer.JOBS["weather_history"], arrived, place),
        ],
        "weather_responses": [partial(raw_layer.JOBS["daily_weather"], arrived, place)],
        "feed_polls": [lambda: polls.load(arrived.table("feed_polls"), place)],
    }
    empty_flags = run_concurrently(
        spark, [arrived.table(source).isEmpty for source in jobs_by_source]
    )
    jobs_to_run = [
        job
        for jobs, is_empty in zip(jobs_by_source.values(), empty_flags)
        if not is_empty
        for job in jobs
    ]
    with Workspace(spark) as workspace:
        run_concurrently(
            spark,
            [
                *jobs_to_run,
                lambda: arrived.receipts()
                .hint("rebalance")
                .write.parquet(place(RECEIPTS_TABLE)),
            ],
        )
        by_date = union_all([*record_counts, *_read_run_output(spark, place)]).groupBy(
            "table_name", utc_date("landed_at")
        )
        ledger = by_date.agg(F.sum("records")).toDF(*LEDGER_SCHEMA.names)
        ledger.write.parquet(place(LEDGER_TABLE))


def load(
    spark: SparkSession,
    landing_root: str,
    root: str,
    since: datetime | None,
    until: datetime,
    stations: Iterable[str] | None = None,
) -> int:
    """Load the uncovered part of a landing time range as one lake version, and return the latest version.

    The range includes ``since``, which may be None for all history, and excludes ``until``. Inputs that arrive late are
    handled by :func:`load_late_arrivals`. ``stations`` filters weather responses by their requested station.

    The twelve raw tables, the quarantine, the ledger, the receipts and the spans are committed atomically, so an
    interrupted run leaves no visible output. A run whose range is already covered writes nothing.
    """
    since = since or MIN_TIMESTAMP
    if since.tzinfo is None or until.tzinfo is None or since > until:
        raise ValueError(
            "a range needs two instants with their time zones, the earlier one first"
        )
    lake = VersionedLake(spark, root)
    full_span = LoadSpan(since, until)
    requested = dict.fromkeys(LANDING_TIME_COLUMNS, full_span)
    if stations is not None:
        requested["weather_responses"] = replace(
            full_span, stations=frozenset(stations), only=True
        )

    latest_version = len(lake.log())
    snapshot = lake.at(latest_version)
    spans = {
        source: find_uncovered_spans(span, get_loaded_spans(snapshot, source))
        for source, span in requested.items()
    }
    if not any(spans.values()):
        return latest_version
    inputs = _LandedInputs(spark, landing_root, spans)
    late_loads = _filter_batches_by_note(snapshot, "stragglers")
    if late_loads.batches:
        # A rolled-back span can contain inputs that were loaded as late arrivals and are still in the lake.
        inputs.narrow(late_loads.read(RECEIPTS_TABLE, RECEIPT_SCHEMA), "left_anti")
    notes = {
        "spans": {
            source: [span.as_note() for span in source_spans]
            for source, source_spans in spans.items()
        },
        "receipts": True,
    }
    return lake.publish(
        f"arrivals-{latest_version + 1}", partial(_write_run, inputs), notes
    )


def _merge_spans(loaded: Sequence[LoadSpan], since: datetime) -> list[LoadSpan]:
    """Clip the spans to start no earlier than ``since``, and merge adjacent ones."""
    recent = [span for span in loaded if span.until > since]
    full_span = LoadSpan(since, max((span.until for span in recent), default=since))
    return find_uncovered_spans(full_span, find_uncovered_spans(full_span, recent))


def load_late_arrivals(
    spark: SparkSession, landing_root: str, root: str, since: datetime | None = None
) -> int:
    """Load inputs that arrived after their span was loaded, as one lake version, and return the latest version.

    Only inputs dated ``since`` or later are checked; None checks all history. An input is identified by its ID and
    landing time, and only those two columns are compared with the receipts. No version is added if there are no late
    arrivals, so reruns are idempotent. Spans from runs that stored no receipts are skipped.
    """
    lake, since = VersionedLake(spark, root), since or MIN_TIMESTAMP
    latest_version = len(lake.log())
    snapshot = lake.at(latest_version)
    spans = {
        source: _merge_spans(
            get_loaded_spans(_filter_batches_by_note(snapshot, "receipts"), source),
            since,
        )
        for source in LANDING_TIME_COLUMNS
    }
    inputs = _LandedInputs(spark, landing_root, spans)
    stored_receipts = snapshot.read(RECEIPTS_TABLE, RECEIPT_SCHEMA).filter(
        F.col("landed_at") >= timestamp_literal(since)
    )
    with Workspace(spark) as workspace:
        late_receipts = workspace.keep(
            inputs.receipts().join(stored_receipts, RECEIPT_SCHEMA.names, "left_anti")
        )
        if late_receipts.isEmpty():
            return latest_version
        inputs.narrow(late_receipts, "left_semi")
        return lake.publish(
            f"stragglers-{latest_version + 1}",
            partial(_write_run, inputs),
            {"stragglers": True},
        )


def compute_table_growth(spark: SparkSession, root: str) -> DataFrame:
    """Compute the rows added and the running total per raw table and landing date from the ledger."""
    ledger = VersionedLake(spark, root).at().read(LEDGER_TABLE, LEDGER_SCHEMA)
    cumulative_window = Window.partitionBy("table_name").orderBy("landed_date")
    daily_counts = ledger.groupBy("table_name", "landed_date").agg(
        F.sum("rows_added").alias("rows_added")
    )
    return daily_counts.withColumn(
        "rows_total", F.sum("rows_added").over(cumulative_window)
    )
