"""Correct the bias in the feed's arrival predictions and estimate 80% prediction intervals.

A *case* is one poll's prediction for one upcoming stop. Feeds assume that a vehicle incurs no further delay, so their
error grows with the *lead* time. The model is a sum of drift terms, in thousandths of the lead time, with one small
lookup table each for lead time, route, hour, run lateness and stop. Each table holds the median residual after applying
the previous ones. Intervals are percentiles of the final residual among cases with a similar-sized correction.
All percentiles are exact, so fitting is deterministic. The model is stored as Parquet tables joined at scoring time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.clean import predictions
from layover.clean.predictions import EVENT_KEY
from layover.functions.times import (
    SECONDS_PER_HOUR,
    bucket,
    seconds_between,
    service_day_start,
)
from layover.functions.values import round_to_long, null_to_empty, null_to_zero
from layover.operators import percentiles
from layover.operators.frames import Workspace
from layover.operators.snapshots import VersionedTable
from layover.session import joining_in_place, disable_auto_broadcast

CASE = (*EVENT_KEY, "ingestion_time")

DRIFT_GROUP_KEYS = {
    "lead": ["lead_band"],
    "route": ["route_id"],
    "hour": ["is_weekend", "hour"],
    "lateness": ["lateness_band"],
    "stop": ["route_id", "stop_id"],
}

# A drift estimated from this many cases is shrunk by half.
SHRINKAGE_WEIGHT = 50

# Lower bound on the lead time, because errors do not approach zero as the lead time does.
MIN_LEAD_SECONDS = 60

# Percentage of outcomes in each tail outside the prediction interval.
TAIL_PERCENT = 10


def _log_band(
    value: Column, min_value: int, max_value: int, per_doubling: int
) -> Column:
    return F.floor(
        per_doubling
        * F.log2(
            F.least(F.greatest(value, F.lit(min_value)), F.lit(max_value)) / min_value
        )
    )


def is_future_arrival() -> Column:
    """Return whether the predicted ``arrival`` is later than the poll time."""
    return F.col("arrival") > F.col("ingestion_time")


def build_forecast_cases(trip_updates: DataFrame) -> DataFrame:
    """Return one row per run, stop and poll whose maximum predicted ``arrival`` is later than the poll time.

    Nearly every prediction is a distinct case, so map-side aggregation would not help. Rows are partitioned by trip
    and stop so that the timetable and outcomes can be joined without reshuffling them.
    """
    id_aggs = [
        null_to_empty(F.min(name)).alias(name) for name in ("route_id", "stop_id")
    ]
    partition_keys = ("trip_id", "stop_sequence")
    # The aggregation sorts its rows, which is fast when the leading key is numeric and has high cardinality.
    sort_key = F.shiftleft(F.xxhash64(*partition_keys), 32).bitwiseXOR(
        F.unix_seconds("ingestion_time")
    )
    return (
        predictions.predictions(trip_updates)
        .repartition(*partition_keys)
        .groupBy(sort_key.alias("order"), *CASE)
        .agg(F.max("arrival").alias("arrival"), *id_aggs)
        .filter(is_future_arrival())
        .drop("order")
    )


def with_features(cases: DataFrame, calls: VersionedTable) -> DataFrame:
    """Return cases with non-null features, derived only from each case's own poll and the timetable."""
    lead = seconds_between("ingestion_time", "arrival")
    lateness = seconds_between("planned_arrival", "arrival")
    return predictions.with_planned_times(cases, calls, "left").select(
        *CASE,
        F.unix_seconds("arrival").alias("feed_arrival"),
        "route_id",
        "stop_id",
        F.greatest(lead, F.lit(MIN_LEAD_SECONDS)).alias("lead"),
        _log_band(lead, 16, 4 * SECONDS_PER_HOUR, per_doubling=2).alias("lead_band"),
        (F.weekday("service_date") >= 5).alias("is_weekend"),
        F.pmod(
            bucket(
                F.unix_seconds("arrival") - service_day_start("service_date"),
                SECONDS_PER_HOUR,
            ),
            F.lit(24),
        ).alias("hour"),
        F.when(lateness.isNull(), -1)
        .otherwise(_log_band(lateness, 15, 2000, per_doubling=1))
        .alias("lateness_band"),
    )


def with_outcomes(cases: DataFrame, events: DataFrame) -> DataFrame:
    """Add the stop event's arrival as ``outcome``, keeping only cases with a non-null arrival from a later poll."""
    outcomes = events.filter(F.isnotnull("arrival")).select(
        *EVENT_KEY,
        F.unix_seconds("arrival").alias("outcome"),
        F.col("ingestion_time").alias("settled_at"),
    )
    return (
        cases.join(outcomes, list(EVENT_KEY))
        .filter(F.col("settled_at") > F.col("ingestion_time"))
        .drop("settled_at")
    )


def _with_drift(cases: DataFrame, path: str, drift_names: list[str]) -> DataFrame:
    """Add the sum of the named saved drifts, the resulting ``correction`` in seconds, and its ``size_band``."""
    for name in drift_names:
        cases = cases.join(
            cases.sparkSession.read.parquet(f"{path}/drift_by_{name}"),
            DRIFT_GROUP_KEYS[name],
            "left",
        )
    cases = cases.withColumn(
        "drift",
        sum((null_to_zero(f"drift_by_{name}") for name in drift_names), F.lit(0.0)),
    )
    corrected = cases.withColumn(
        "correction", round_to_long(F.col("drift") * F.col("lead") / 1000)
    )
    return corrected.withColumn(
        "size_band", _log_band(F.col("correction"), 2, SECONDS_PER_HOUR, per_doubling=2)
    )


def fit(train_df: DataFrame, path: str) -> None:
    """Fit the model on cases from :func:`with_features` joined to their outcomes, and save it in a new folder."""
    spark = train_df.sparkSession
    error = F.col("error")
    examples = train_df.withColumn("error", F.col("outcome") - F.col("feed_arrival"))
    with Workspace(spark) as workspace:
        with joining_in_place(spark), disable_auto_broadcast(spark):
            train_df = workspace.keep(examples.drop(*CASE, "outcome", "feed_arrival"))
        for index, (name, keys) in enumerate(DRIFT_GROUP_KEYS.items()):
            residual = round_to_long(1000 * error / F.col("lead") - F.col("drift"))
            residuals_df = _with_drift(
                train_df, path, list(DRIFT_GROUP_KEYS)[:index]
            ).withColumn("rest", residual)
            shrunk_median = (
                F.col("median") * F.col("total") / (F.col("total") + SHRINKAGE_WEIGHT)
            )
            medians = percentiles.compute_percentiles(
                residuals_df,
                keys,
                "rest",
                {"median": 50},
                many_groups="route_id" in keys,
            )
            medians.select(
                *keys, shrunk_median.alias(f"drift_by_{name}")
            ).write.parquet(f"{path}/drift_by_{name}")

        residuals_df = _with_drift(train_df, path, list(DRIFT_GROUP_KEYS)).withColumn(
            "rest", error - F.col("correction")
        )
        percentile_levels = {
            "low": TAIL_PERCENT,
            "forecast": 50,
            "high": 100 - TAIL_PERCENT,
        }
        percentiles.compute_percentiles(
            residuals_df, ["size_band"], "rest", percentile_levels
        ).write.parquet(f"{path}/windows")


def _load_interval_margins(spark: SparkSession, path: str) -> dict[str, Column]:
    """Load the margins to add to a corrected arrival. Bands with few training cases use the nearest eligible band."""
    intervals = spark.read.parquet(f"{path}/windows").orderBy("size_band").collect()
    eligible_intervals = [
        interval for interval in intervals if interval.total >= SHRINKAGE_WEIGHT
    ] or intervals
    bands = range(eligible_intervals[-1].size_band + 1 if eligible_intervals else 0)
    nearest = [
        min(eligible_intervals, key=lambda interval: abs(interval.size_band - band))
        for band in bands
    ]
    band_index = F.least("size_band", F.lit(max(bands, default=0))).cast("int")
    return {
        name: F.get(F.lit([row[name] for row in nearest] or [0]), band_index)
        for name in ("forecast", "low", "high")
    }


def predict_arrivals(features_df: DataFrame, path: str) -> DataFrame:
    """Score cases with a saved model, returning ``forecast`` and interval bounds ``low`` and ``high`` in epoch seconds.

    Unseen routes and stops contribute no drift. A model trained on empty input returns the feed's prediction.
    """
    corrected_arrival = F.col("feed_arrival") + F.col("correction")
    forecast_cols = [
        (corrected_arrival + margin).alias(name)
        for name, margin in _load_interval_margins(
            features_df.sparkSession, path
        ).items()
    ]
    return _with_drift(features_df, path, list(DRIFT_GROUP_KEYS)).select(
        *CASE, "feed_arrival", *forecast_cols
    )


def figures(labelled_forecasts: DataFrame) -> dict[str, float | None]:
    """Compute evaluation metrics: forecast and feed mean absolute error, and interval coverage and mean width."""
    outcome = F.col("outcome")
    metrics = labelled_forecasts.agg(
        F.count("*").alias("outcomes"),
        F.avg(F.abs(F.col("forecast") - outcome)).alias("forecast_error"),
        F.avg(F.abs(F.col("feed_arrival") - outcome)).alias("feed_error"),
        F.avg(outcome.between(F.col("low"), F.col("high")).cast("int")).alias(
            "coverage"
        ),
        F.avg(F.col("high") - F.col("low")).alias("width"),
    )
    return metrics.first().asDict()
