"""Data quality audits for the three raw realtime tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from layover.functions.times import bucket, utc_date, utc_hour_start
from layover.functions.values import day, epoch, null_to_zero, present, whole
from layover.operators.frames import union_all, with_computed
from layover.operators.percentiles import frequency_where, build_histogram, percentile
from layover.operators.sequences import with_neighbours
from layover.operators.snapshots import VersionedTable

# Three consecutive missed polls count as a gap. A report is stale after two poll intervals.
GAP_SECONDS = 180
STALE_SECONDS = 120


def find_ingestion_gaps(
    tables: Mapping[str, DataFrame], threshold_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Find intervals in which a table received no rows, with the row counts of the batches before and after."""
    batches_df = (
        union_all(
            df.select(F.lit(name).alias("table_name"), "ingestion_time")
            for name, df in tables.items()
        )
        .groupBy("table_name", "ingestion_time")
        .agg(F.count("*").alias("rows"))
    )
    gap_micros = F.unix_micros("next.ingestion_time") - F.unix_micros("ingestion_time")
    return (
        with_neighbours(
            batches_df, ["table_name"], ["ingestion_time"], utc_date("ingestion_time")
        )
        .filter(gap_micros > threshold_seconds * 1_000_000)
        .select(
            "table_name",
            F.col("ingestion_time").alias("gap_start"),
            F.col("next.ingestion_time").alias("gap_end"),
            bucket(gap_micros, 1_000_000).alias("gap_seconds"),
            F.col("rows").alias("rows_before"),
            F.col("next.rows").alias("rows_after"),
        )
    )


def _value_counts(table_name: str, df: DataFrame) -> DataFrame:
    """Count occurrences of each value per column and day. Integers are cast to strings only after aggregation."""
    fields = [field for field in df.schema if field.name != "ingestion_time"]
    dated_df = df.withColumn("ingestion_date", utc_date("ingestion_time"))
    count_dfs = []
    for is_string in (True, False):
        columns = [
            field.name
            for field in fields
            if (field.dataType == StringType()) == is_string
        ]
        if columns:
            values_df = dated_df.select(
                "ingestion_date",
                F.posexplode(F.array(*columns)).alias("position", "value"),
            )
            count_dfs.append(
                values_df.groupBy("ingestion_date", "position", "value")
                .count()
                .select(
                    F.lit(table_name).alias("table_name"),
                    "ingestion_date",
                    F.get(F.lit(columns), "position").alias("column_name"),
                    F.col("value").cast("string").alias("value"),
                    "count",
                )
            )
    return union_all(count_dfs)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, empty-string and exact distinct counts and the maximum length per table, UTC day and column."""
    return (
        union_all(_value_counts(name, df) for name, df in tables.items())
        .groupBy("table_name", "ingestion_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            null_to_zero(F.sum(F.when(F.isnull("value"), F.col("count")))).alias(
                "null_count"
            ),
            null_to_zero(F.sum(F.when(F.col("value") == "", F.col("count")))).alias(
                "empty_count"
            ),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def count_id_matches(
    trip_updates_df: DataFrame, trips: VersionedTable, calls: VersionedTable
) -> DataFrame:
    """Match trip update IDs against the schedule in effect, and count rows per UTC day and match outcome.

    A prediction repeats its IDs in every poll, so rows are pre-aggregated by ID combination before joining.
    """
    id_columns = [
        present(name).alias(name) for name in ("trip_id", "route_id", "stop_id")
    ]
    id_counts_df = (
        trip_updates_df.groupBy(
            utc_date("ingestion_time").alias("ingestion_date"),
            "start_date",
            "stop_sequence",
            *id_columns,
        )
        .agg(F.count("*").alias("rows"))
        .transform(with_computed, service_date=day("start_date"))
    )
    trip_lookup = trips.select("trip_id", F.struct("route_id").alias("trip"))
    stop_time_lookup = calls.select(
        "trip_id", "stop_sequence", F.struct("stop_id").alias("call")
    )
    joined_df = trip_lookup.attach(id_counts_df, "service_date", ["trip_id"], "left")
    joined_df = stop_time_lookup.attach(
        joined_df, "service_date", ["trip_id", "stop_sequence"], "left"
    )

    outcome = (
        F.when(F.isnull("service_date"), "no_date")
        .when(F.isnull("trip_id"), "no_trip")
        .when(F.isnull("trip"), "unknown_trip")
        .when(
            F.isnotnull("route_id")
            & ~F.col("route_id").eqNullSafe(F.col("trip.route_id")),
            "other_route",
        )
        .when(F.isnull("call"), "unknown_call")
        .when(
            F.isnotnull("stop_id")
            & ~F.col("stop_id").eqNullSafe(F.col("call.stop_id")),
            "other_stop",
        )
        .otherwise("matched")
    )
    return joined_df.groupBy("ingestion_date", outcome.alias("outcome")).agg(
        F.sum("rows").alias("row_count"), F.count_distinct("trip_id").alias("trips")
    )


def summarize_report_latency(positions_df: DataFrame) -> DataFrame:
    """Summarize vehicle report age at ingestion per UTC hour. Negative ages come from clocks that run ahead."""
    reports_df = with_computed(
        positions_df.select("ingestion_time", "timestamp"), timestamp=whole("timestamp")
    )
    ages_df = reports_df.select(
        utc_hour_start("ingestion_time").alias("hour_start"),
        (F.unix_seconds("ingestion_time") - epoch("timestamp")).alias("age"),
    ).dropna()
    return (
        build_histogram(ages_df, ["hour_start"], "age")
        .groupBy("hour_start")
        .agg(
            F.sum("frequency").alias("reports"),
            frequency_where(F.col("age") < 0).alias("ahead"),
            frequency_where(F.col("age") > STALE_SECONDS).alias("stale"),
            percentile("age", 50).alias("median_age"),
            percentile("age", 95).alias("p95_age"),
            F.max("age").alias("max_age"),
        )
    )
