"""Check each loaded schedule snapshot for missing or duplicate keys, orphaned foreign keys and invalid times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover.clean import timetable
from layover.functions.values import null_to_zero
from layover.lake import Lake
from layover.operators.frames import cached, union_all
from layover.sinks.tables import replace_partitions


def _find_rule_violations(df: DataFrame, key: Column, **rules: Column) -> DataFrame:
    """Return one finding for each rule that a cleaned row violates."""
    violated_rules = F.array(
        *[F.when(is_violated, rule) for rule, is_violated in rules.items()]
    )
    findings_df = df.select(
        "snapshot_date", F.explode(violated_rules).alias("rule"), key.alias("key")
    )
    return findings_df.filter(F.isnotnull("rule")).withColumn(
        "violations", F.lit(1).cast("long")
    )


def _duplicate_key_findings(lake: Lake) -> DataFrame:
    """Find duplicate keys in each schedule table. Rows with a null key are reported only as a count."""

    def select_keys(table: str) -> DataFrame:
        key_parts = [
            part
            for column in timetable.key_columns(table)
            for part in (F.lit("#"), column.cast("string"))
        ]
        return lake.table(table).select(
            F.lit(table).alias("table"),
            "partition_date",
            F.concat(*key_parts[1:]).alias("key"),
        )

    is_null_key = F.isnull("key")
    return (
        union_all(map(select_keys, timetable.ID_COLUMNS))
        .groupBy("table", "partition_date", "key")
        .count()
        .filter(is_null_key | (F.col("count") > 1))
        .select(
            "partition_date",
            F.concat(
                "table", F.when(is_null_key, "_no_key").otherwise("_repeated_key")
            ).alias("rule"),
            "key",
            F.when(is_null_key, F.col("count")).otherwise(1).alias("violations"),
        )
        .transform(timetable.in_snapshots)
    )


def _flag_known_ids(
    df: DataFrame, reference_df: DataFrame, id_column: str
) -> DataFrame:
    """Add ``known_<id>``: true if the ID exists in the same snapshot, otherwise null. Reference IDs must be unique."""
    known_ids_df = reference_df.select(
        "snapshot_date", id_column, F.lit(True).alias(f"known_{id_column}")
    )
    return df.join(known_ids_df, ["snapshot_date", id_column], "left")


def _trip_findings(lake: Lake) -> DataFrame:
    services_df = union_all(
        table.rows.select("snapshot_date", "service_id")
        for table in (lake.calendar, lake.calendar_exceptions)
    ).distinct()
    stop_counts_df = lake.calls.rows.groupBy("snapshot_date", "trip_id").agg(
        F.count("*").alias("calls")
    )
    trips_df = _flag_known_ids(
        _flag_known_ids(lake.trips.rows, lake.routes.rows, "route_id"),
        services_df,
        "service_id",
    )
    return _find_rule_violations(
        trips_df.join(stop_counts_df, ["snapshot_date", "trip_id"], "left"),
        F.col("trip_id"),
        trip_unknown_route=F.isnull("known_route_id"),
        trip_unknown_service=F.isnull("known_service_id"),
        trip_too_short=null_to_zero("calls") < 2,
    )


def _stop_time_findings(lake: Lake) -> DataFrame:
    stop_times_df = lake.calls.rows.withColumn(
        "left_last",
        timetable.previous_non_null(F.col("leaves"), timetable.trip_window()),
    )
    invalid_arrival, invalid_departure = (
        F.isnotnull(f"{event}_time") & F.isnull(f"{event}_clock")
        for event in ("arrival", "departure")
    )
    return _find_rule_violations(
        _flag_known_ids(
            _flag_known_ids(stop_times_df, lake.trips.rows, "trip_id"),
            lake.stops.rows,
            "stop_id",
        ),
        F.concat_ws("#", "trip_id", "stop_sequence"),
        call_unknown_trip=F.isnull("known_trip_id"),
        call_unknown_stop=F.isnull("known_stop_id"),
        call_bad_clock=invalid_arrival | invalid_departure,
        call_backwards=(F.col("leaves") < F.col("arrives"))
        | (F.col("arrives") < F.col("left_last")),
    )


def validate_schedules(lake: Lake) -> DataFrame:
    """Return one row per snapshot, rule and offending ``key``, with its ``violations`` count."""
    return union_all(
        [
            _find_rule_violations(
                lake.stops.rows,
                F.col("stop_id"),
                stop_without_place=F.isnull("latitude"),
            ),
            _trip_findings(lake),
            _stop_time_findings(lake),
            _duplicate_key_findings(lake),
        ]
    )


def validate(lake: Lake, path: str) -> DataFrame:
    """Write the findings partitioned by snapshot, and return violation counts per snapshot and rule."""
    with cached(lake.calls.rows):
        findings_df = replace_partitions(
            validate_schedules(lake), path, "snapshot_date"
        )
    return findings_df.groupBy("snapshot_date", "rule").agg(
        F.sum("violations").alias("violations")
    )
