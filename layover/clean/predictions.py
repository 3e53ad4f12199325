"""Derive stop events from the minute-by-minute predictions in the trip update feed.

A *run* is a trip on a service day. A *prediction* is a valid row for one of its stops, and a *stop event* is the
latest prediction for that stop, used as a proxy for the actual arrival and departure.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.functions.ordering import greatest_row
from layover.functions.times import seconds_between, service_day_start, utc_date
from layover.functions.values import day, epoch, is_present, present
from layover.operators.frames import with_computed
from layover.operators.ranking import first_per_key
from layover.operators.snapshots import VersionedTable
from layover.sinks import tables

CANCELLED = 3

EVENT_KEY = ("service_date", "trip_id", "stop_sequence")
EVENT_VALUE_COLUMNS = (
    "route_id",
    "stop_id",
    "vehicle_id",
    "arrival",
    "departure",
    "ingestion_time",
)

# Sort order for deduplicating predictions for the same stop: descending, nulls last.
PRECEDENCE_COLUMNS = (
    "ingestion_time",
    "arrival",
    "departure",
    "stop_id",
    "route_id",
    "vehicle_id",
)

# Grouping by the raw date string is equivalent to grouping by the date, and lets it be parsed once per group.
_RAW_KEY = ("trip_id", "start_date", "stop_sequence")


def is_cancelled() -> Column:
    return F.col("schedule_relationship").eqNullSafe(CANCELLED)


def _rejection_conditions() -> dict[str, Column]:
    """Return the conditions for rejecting a raw row, keyed by reason. The date is validated separately."""
    return {
        "cancelled": is_cancelled(),
        "no_trip": ~is_present("trip_id"),
        "no_sequence": F.isnull("stop_sequence"),
        "no_time": epoch("arrival_time").isNull() & epoch("departure_time").isNull(),
    }


def is_usable() -> Column:
    """Check whether a raw row is a valid prediction, without validating its ``start_date``."""
    is_valid = F.lit(True)
    for condition in _rejection_conditions().values():
        is_valid &= ~condition
    return is_valid


def _parse_undated_predictions(raw: DataFrame) -> DataFrame:
    return raw.filter(is_usable()).select(
        *_RAW_KEY,
        *[present(name).alias(name) for name in ("route_id", "stop_id", "vehicle_id")],
        F.timestamp_seconds(epoch("arrival_time")).alias("arrival"),
        F.timestamp_seconds(epoch("departure_time")).alias("departure"),
        "ingestion_time",
    )


def with_service_date(rows: DataFrame) -> DataFrame:
    """Replace ``start_date`` with a parsed ``service_date``, dropping rows without a valid date."""
    valid_rows = with_computed(rows, service_date=day("start_date")).filter(
        F.isnotnull("service_date")
    )
    return valid_rows.select(
        "service_date", *[name for name in rows.columns if name != "start_date"]
    )


def _last(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    latest = first_per_key(
        rows, keys, [F.desc(name) for name in PRECEDENCE_COLUMNS if name not in keys]
    )
    return latest.select(*dict.fromkeys([*keys, *EVENT_VALUE_COLUMNS]))


def event_time() -> Column:
    """Return the arrival time of a prediction or stop event, falling back to its departure time."""
    return F.coalesce("arrival", "departure")


def predictions(raw: DataFrame) -> DataFrame:
    """Parse valid rows into typed predictions. Implausible times and empty IDs become null."""
    return with_service_date(_parse_undated_predictions(raw))


def deduplicate_per_poll(raw: DataFrame) -> DataFrame:
    """Return one prediction per run, stop and poll, resolving duplicate and conflicting rows."""
    return with_service_date(
        _last(_parse_undated_predictions(raw), (*_RAW_KEY, "ingestion_time"))
    )


def stop_events(raw: DataFrame) -> DataFrame:
    """Return the latest prediction for each stop of each run."""
    return with_service_date(_last(_parse_undated_predictions(raw), _RAW_KEY))


def last_of(events: DataFrame) -> DataFrame:
    """Deduplicate any mix of predictions and existing stop events to the latest row per event key."""
    return _last(events, EVENT_KEY)


def get_stop_events_with_poll_counts(raw: DataFrame) -> DataFrame:
    """Return stop events with the number of ``polls`` in which each was predicted.

    A stop stays in the feed for about an hour, so its set of poll times is small regardless of duplicates.
    ``collect_set`` combines that set map-side, whereas a distinct count would shuffle one row per poll.
    """
    poll_count = F.size(F.collect_set("ingestion_time")).cast("long")
    latest = (
        _parse_undated_predictions(raw)
        .groupBy(*_RAW_KEY)
        .agg(greatest_row(*PRECEDENCE_COLUMNS).alias("last"), poll_count.alias("polls"))
    )
    return with_service_date(
        latest.select(
            *_RAW_KEY, *[f"last.{name}" for name in EVENT_VALUE_COLUMNS], "polls"
        )
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with the first matching rejection ``reason``."""
    conditions = _rejection_conditions() | {"no_date": day("start_date").isNull()}
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return with_computed(raw, reason=reason).filter(F.isnotnull("reason"))


def write_stop_events(raw: DataFrame, path: str, quarantine_path: str) -> DataFrame:
    """Write stop events partitioned by service date, quarantine rejected rows, and return the table. Idempotent."""
    rejected = get_rejected_rows(raw).withColumn(
        "ingestion_date", utc_date("ingestion_time")
    )
    events = get_stop_events_with_poll_counts(raw)
    return tables.overwrite_with_quarantine(
        events, path, "service_date", rejected, quarantine_path, "ingestion_date"
    )


def merge_stop_events(raw_batch: DataFrame, path: str) -> None:
    """Upsert raw trip updates into a stop events table, rewriting only the affected service date partitions.

    A row is replaced only by a later prediction, so the merge is idempotent and batches may arrive out of order.
    """
    tables.merge(stop_events(raw_batch), path, "service_date", last_of)


def with_planned_times(
    events: DataFrame, calls: VersionedTable, how: str = "inner"
) -> DataFrame:
    """Add ``planned_arrival`` and ``planned_departure`` from the schedule in effect on each row's service date."""
    scheduled_times = calls.select(
        "trip_id", "stop_sequence", "arrival_clock", "departure_clock"
    )
    joined = scheduled_times.attach(
        events, "service_date", ["trip_id", "stop_sequence"], how
    )
    return joined.withColumn("day_start", service_day_start("service_date")).select(
        *events.columns,
        F.timestamp_seconds(F.col("day_start") + F.col("arrival_clock")).alias(
            "planned_arrival"
        ),
        F.timestamp_seconds(F.col("day_start") + F.col("departure_clock")).alias(
            "planned_departure"
        ),
    )


def with_delays(
    events: DataFrame, calls: VersionedTable, keep_unmatched: bool = False
) -> DataFrame:
    """Join stop events to the schedule and add ``delay_seconds``, which is negative for early events.

    Compares arrivals if both are non-null, otherwise departures; ``basis`` records which. Outliers are not removed.
    Events that cannot be compared are dropped, or kept with nulls if ``keep_unmatched`` is set.
    """

    def build_comparison(basis: str) -> tuple[Column, Column]:
        planned = F.col(f"planned_{basis}")
        actual = F.col(basis)
        pair = F.struct(
            F.lit(basis).alias("basis"),
            planned.alias("planned"),
            actual.alias("actual"),
        )
        return planned.isNotNull() & actual.isNotNull(), pair

    joined = with_planned_times(events, calls, "left" if keep_unmatched else "inner")
    comparisons = with_computed(
        joined,
        pair=F.when(*build_comparison("arrival")).when(*build_comparison("departure")),
    )
    if not keep_unmatched:
        comparisons = comparisons.filter(F.isnotnull("pair"))
    return comparisons.select(
        *events.columns,
        "pair.*",
        seconds_between("pair.planned", "pair.actual").alias("delay_seconds"),
    )


def select_delay_facts(delays: DataFrame) -> DataFrame:
    """Project delays to the fact table schema, dropping timestamps other than ``planned`` and ``actual``."""
    return delays.drop("arrival", "departure", "ingestion_time")


def write_delays(delays: DataFrame, path: str) -> DataFrame:
    """Write the delay facts, overwriting the affected service date partitions, and return the table."""
    return tables.replace_partitions(select_delay_facts(delays), path, "service_date")
