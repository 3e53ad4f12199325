"""Run delay models: a regression for the final delay of a started run, and a classifier for the risk of being late.

Both use a time-based split that holds out the last three service days, since the models are applied to future days.
"""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layover import settings
from layover.analytics import punctuality
from layover.analytics.timetable import trip_spans
from layover.functions.times import SECONDS_PER_HOUR, service_day_start
from layover.functions.values import null_to_zero
from layover.models import evaluation
from layover.models.regression import GroupedRegression, clip
from layover.operators.frames import materialized
from layover.operators.snapshots import VersionedTable

# Knots for the time-of-day basis functions. They are denser near the two peaks, where traffic changes fastest.
HOUR_KNOTS = (0, 5, 7, 9, 12, 15, 17, 19)


def build_run_table(
    delays: DataFrame, calls: VersionedTable, home_weather: DataFrame
) -> DataFrame:
    """Return one row per run with delay data, joined to its scheduled span and daily weather."""
    runs = punctuality.runs(delays).select(
        "service_date",
        "trip_id",
        "route_id",
        F.col("first.route_id").alias("first_route_id"),
        (F.unix_seconds("first.planned") - service_day_start("service_date")).alias(
            "first_clock"
        ),
        F.col("first.delay_seconds").alias("first_delay"),
        F.col("last.delay_seconds").alias("last_delay"),
        (F.col("worst_delay") > punctuality.LATE_ABOVE).alias("is_late"),
        "events",
    )
    runs_with_spans = calls.transform(trip_spans).attach(
        runs, "service_date", ["trip_id"]
    )
    return runs_with_spans.join(
        home_weather.select("service_date", "snow", "prcp"), "service_date", "left"
    )


def _condition_features(time_col: str) -> list[Column]:
    """Build features for weather, weekend, time of day and scheduled hours remaining as of ``time_col``."""
    hour = F.pmod(F.col(time_col) / SECONDS_PER_HOUR, F.lit(24))
    hour_basis = [
        F.greatest(
            1 - F.abs(F.pmod(hour - knot + 12, F.lit(24)) - 12) / 2.5, F.lit(0.0)
        )
        for knot in HOUR_KNOTS
    ]
    snow = clip(null_to_zero("snow"), 0, 12)
    rain = F.when(snow == 0, clip("prcp", 0, 2))
    is_weekend = F.weekday("service_date") >= 5
    remaining_hours = clip(
        (F.col("end_seconds") - F.col(time_col)) / SECONDS_PER_HOUR, 0, 3
    )
    return [
        remaining_hours,
        snow,
        snow * remaining_hours,
        rain,
        rain * remaining_hours,
        is_weekend,
        *hour_basis,
    ]


def _start_delay() -> Column:
    return F.when(
        F.abs("first_delay") <= settings.stale_start_seconds(), F.col("first_delay")
    ).otherwise(0)


def _clip_delay(seconds: Column) -> Column:
    return clip(seconds, -settings.delay_cap_seconds(), settings.delay_cap_seconds())


DELAY_GROWTH_MODEL = GroupedRegression(
    lambda: [_clip_delay(_start_delay()), *_condition_features("first_clock")],
    "first_route_id",
    prior_weight=10,
)
LATE_RISK_MODEL = GroupedRegression(
    lambda: _condition_features("start_seconds"),
    "route_id",
    prior_weight=2,
    is_binary=True,
)


def predict_end_delays(runs: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_delay`` from a saved model. Only the first event of each run is used."""
    scored = DELAY_GROWTH_MODEL.score(runs, model_path)
    return scored.select(
        *runs.columns,
        (_start_delay() + null_to_zero("estimate"))
        .cast("double")
        .alias("predicted_delay")
    )


def train_end_delay(runs: DataFrame, model_path: str) -> DataFrame:
    """Fit the delay growth between a run's first and last events, and return the test set predictions.

    The report compares their median absolute error with a baseline that assumes the delay stays constant.
    """
    runs = materialized(runs.filter(F.col("events") >= 2))
    is_test = evaluation.in_last_days(runs, "service_date")
    delay_growth = _clip_delay(F.col("last_delay") - _start_delay())
    DELAY_GROWTH_MODEL.fit(runs.filter(~is_test), delay_growth, model_path)

    predictions = predict_end_delays(runs.filter(is_test), model_path)
    predictions = materialized(
        predictions.select(
            "service_date", "trip_id", "first_delay", "last_delay", "predicted_delay"
        )
    )
    prediction_cols = {
        "median_error": "predicted_delay",
        "baseline_median_error": "first_delay",
    }
    median_errors = [
        F.percentile_approx(
            F.abs(F.col(prediction_col) - F.col("last_delay")), 0.5
        ).alias(metric)
        for metric, prediction_col in prediction_cols.items()
    ]
    evaluation.report(
        runs.sparkSession,
        model_path,
        predictions.agg(F.count("*").alias("test_runs"), *median_errors)
        .first()
        .asDict(),
    )
    return predictions


def predict_late_risks(runs: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk`` from a saved model, using only features available before a run starts."""
    return LATE_RISK_MODEL.score(runs, model_path).select(
        *runs.columns, F.coalesce("estimate", F.lit(0.5)).alias("risk")
    )


def train_late_risk(runs: DataFrame, model_path: str) -> DataFrame:
    """Fit the probability that a run's delay exceeds five minutes, and return the test set predictions.

    The report includes the ROC AUC, which is undefined unless the test set contains both classes.
    """
    runs = materialized(runs)
    is_test = evaluation.in_last_days(runs, "service_date")
    LATE_RISK_MODEL.fit(runs.filter(~is_test), F.col("is_late"), model_path)

    predictions = materialized(
        predict_late_risks(runs.filter(is_test), model_path).select(
            "service_date", "trip_id", "is_late", "risk"
        )
    )
    test_count, late_count = predictions.agg(
        F.count("*"), F.count_if("is_late")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = (
        evaluator.evaluate(
            predictions.withColumn("label", F.col("is_late").cast("double"))
        )
        if 0 < late_count < test_count
        else None
    )
    evaluation.report(
        runs.sparkSession,
        model_path,
        {"test_runs": test_count, "late_runs": late_count, "area_under_curve": auc},
    )
    return predictions
