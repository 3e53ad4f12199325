"""Impute daily high temperatures that are missing from the station archive.

The target is the high's *anomaly*: its deviation from the station's monthly normal. Weather is regionally correlated,
so same-day anomalies at other stations are the strongest predictors. Further features are the station's own low and its
difference from other stations on the previous and next days. The station's same-day high and mean are never features.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.clean.weather import STATION_PREFIX
from layover.functions.values import date_literal, null_to_zero
from layover.models import evaluation
from layover.models.regression import GroupedRegression, clip
from layover.operators.frames import materialized

HELD_OUT_DAYS = 365
MEASURES = ("tmax", "tmin")

# Bounds in degrees Fahrenheit that cover every air temperature recorded on Earth.
COLDEST, HOTTEST = -130, 140

_NORMALS_SCHEMA = "station string, month int, tmax_normal double, tmin_normal double"


def _compute_normals(training_days: DataFrame) -> DataFrame:
    """Average highs and lows by station and month, with monthly and overall rollups as fallbacks for new stations."""
    means = [
        F.avg(clip(measure, COLDEST, HOTTEST)).alias(f"{measure}_normal")
        for measure in MEASURES
    ]
    return (
        training_days.withColumn("month", F.month("date"))
        .rollup("month", "station")
        .agg(*means)
    )


def _with_normals(station_days: DataFrame, normals: DataFrame) -> DataFrame:
    """Add the most granular normals available. At most 13 fallback rows are collected to the driver."""
    fallback_normals = {
        row.month: row for row in normals.filter(F.isnull("station")).collect()
    }

    def resolve_normal(col_name: str) -> Column:
        by_month = [
            (
                fallback_normals.get(month)
                or fallback_normals.get(None)
                or {col_name: None}
            )[col_name]
            for month in range(1, 13)
        ]
        return F.coalesce(
            col_name,
            F.element_at(
                F.array(*map(F.lit, by_month)).cast("array<double>"), F.col("month")
            ),
        )

    joined = station_days.withColumn("month", F.month("date")).join(
        normals, ["station", "month"], "left"
    )
    return joined.withColumns(
        {
            f"{measure}_normal": resolve_normal(f"{measure}_normal")
            for measure in MEASURES
        }
    )


def _with_anomaly_features(station_days: DataFrame) -> DataFrame:
    """Add each measure's anomaly, its leave-one-out country mean, and their ``tmax`` difference on adjacent days.

    Anomalies are summed as integer thousandths, so a station's own value cannot leak through floating-point error.
    """
    scaled_anomalies = {
        measure: F.round(
            (clip(measure, COLDEST, HOTTEST) - F.col(f"{measure}_normal")) * 1000
        ).cast("long")
        for measure in MEASURES
    }
    station_days = station_days.withColumn(
        "country", F.substring("station", len(STATION_PREFIX) + 1, 2)
    )
    country_totals = station_days.groupBy("date", "country").agg(
        *[
            F.struct(
                F.sum(scaled_anomalies[measure]).alias("sum"),
                F.count(scaled_anomalies[measure]).alias("count"),
            ).alias(f"{measure}_all")
            for measure in MEASURES
        ]
    )

    def leave_one_out_mean(measure: str) -> Column:
        other_count = F.col(f"{measure}_all.count") - scaled_anomalies[
            measure
        ].isNotNull().cast("int")
        return F.try_divide(
            F.col(f"{measure}_all.sum") - null_to_zero(scaled_anomalies[measure]),
            other_count * 1000,
        )

    station_window = Window.partitionBy("station").orderBy(F.unix_date("date"))
    anomaly_gap = F.col("tmax_anomaly") - null_to_zero("tmax_others")
    return (
        station_days.join(country_totals, ["date", "country"])
        .withColumns(
            {
                f"{measure}_anomaly": scaled_anomalies[measure] / 1000
                for measure in MEASURES
            }
            | {f"{measure}_others": leave_one_out_mean(measure) for measure in MEASURES}
        )
        .withColumns(
            {
                "gap_before": F.max(anomaly_gap).over(
                    station_window.rangeBetween(-1, -1)
                ),
                "gap_after": F.max(anomaly_gap).over(station_window.rangeBetween(1, 1)),
            }
        )
        .drop("country", "month", "tmax_all", "tmin_all")
    )


def _features() -> list[Column]:
    station_features = [
        F.col("tmin_anomaly") - null_to_zero("tmin_others"),
        F.col("gap_before"),
        F.col("gap_after"),
        clip("prcp", 0, 2),
    ]
    is_only_station = F.isnull("tmax_others")
    return [
        F.col("tmax_others"),
        *[F.when(~is_only_station, feature) for feature in station_features],
        *[F.when(is_only_station, feature) for feature in station_features],
    ]


TMAX_ANOMALY_MODEL = GroupedRegression(_features, "station", prior_weight=30)


def _with_features(station_days: DataFrame, model_path: str) -> DataFrame:
    normals = station_days.sparkSession.read.schema(_NORMALS_SCHEMA).parquet(
        f"{model_path}/normals"
    )
    return _with_anomaly_features(_with_normals(station_days, normals))


def _with_predictions(features: DataFrame, model_path: str) -> DataFrame:
    scored = TMAX_ANOMALY_MODEL.score(features, model_path)
    return scored.withColumn(
        "predicted_tmax", F.round(F.col("tmax_normal") + F.col("estimate"), 3)
    )


def predict_highs(archive_days: DataFrame, model_path: str) -> DataFrame:
    """Return ``predicted_tmax`` for every station and day, using a saved model."""
    return _with_predictions(
        _with_features(archive_days, model_path), model_path
    ).select("station", "date", "tmax", "predicted_tmax")


def train(archive_days: DataFrame, model_path: str) -> DataFrame:
    """Fit the model with the last year held out, and return predictions for that year and for every missing high.

    The report compares the holdout RMSE with a baseline that predicts the monthly normals.
    """
    station_days = materialized(
        archive_days.select("station", "date", *MEASURES, "prcp")
    )
    last_date = date_literal(station_days.agg(F.max("date")).first()[0])
    is_train = F.isnotnull("tmax") & (F.datediff(last_date, "date") >= HELD_OUT_DAYS)
    _compute_normals(station_days.filter(is_train)).write.parquet(
        f"{model_path}/normals"
    )

    features = materialized(_with_features(station_days, model_path))
    TMAX_ANOMALY_MODEL.fit(features.filter(is_train), F.col("tmax_anomaly"), model_path)
    predictions = _with_predictions(features.filter(~is_train), model_path)

    prediction_cols = {"error": "predicted_tmax", "baseline_error": "tmax_normal"}
    rmse_exprs = [
        F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("tmax"), 2))).alias(metric)
        for metric, prediction_col in prediction_cols.items()
    ]
    metrics = predictions.agg(F.count("tmax").alias("held_out_days"), *rmse_exprs)
    evaluation.report(station_days.sparkSession, model_path, metrics.first().asDict())
    return predictions.select("station", "date", "tmax", "predicted_tmax")
