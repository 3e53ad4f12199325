"""Climate statistics per station and the relationship between weather and delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layover.analytics.punctuality import aggregate_known_routes_by_day
from layover.clean.weather import MEASURES

FREEZING_F = 32


def compute_monthly_normals(daily_archive: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and date of the max per station, calendar month and measure."""

    def summarize_measure(measure: str) -> Column:
        value = F.col(measure.lower())
        return F.struct(
            F.lit(measure).alias("measure"),
            F.count(value).alias("days"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("stddev_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.min(F.when(value.isNotNull(), F.struct(-value, "date")))["date"].alias(
                "max_date"
            ),
        )

    return (
        daily_archive.groupBy("station", F.month("date").alias("month"))
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("measures"))
        .select("station", "month", F.inline("measures"))
        .filter(F.col("days") > 0)
    )


def find_freezing_spells(daily_archive: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of consecutive dates on which a station's maximum temperature was at or below freezing.

    Each station has one row per date, which bounds the window partition size. Uses gaps and islands: the date minus
    the row number is constant within a run.
    """
    row_number = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return (
        daily_archive.filter(F.col("tmax") <= FREEZING_F)
        .withColumn("spell", F.unix_date("date") - row_number)
        .groupBy("station", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("days"),
            F.min("tmin").alias("lowest_tmin"),
            F.sum("snow").alias("total_snow"),
        )
        .filter(F.col("days") >= min_days)
        .drop("spell")
    )


def condition() -> Column:
    """Classify a day's weather as snow, rain, dry or unknown from its ``snow`` and ``prcp`` columns."""
    return (
        F.when(F.col("snow") > 0, "snow")
        .when(F.col("prcp") > 0, "rain")
        .when(F.isnotnull("prcp"), "dry")
        .otherwise("unknown")
    )


def compute_delay_by_condition(
    delays: DataFrame, local_weather: DataFrame
) -> DataFrame:
    """Aggregate delays by route and weather condition, including the excess over the route's dry-day baseline."""
    dry_delay = F.max(F.when(F.col("condition") == "dry", F.col("mean_delay"))).over(
        Window.partitionBy("route_id")
    )
    return (
        aggregate_known_routes_by_day(delays)
        .join(local_weather, "service_date", "left")
        .groupBy("route_id", condition().alias("condition"))
        .agg(
            F.count("*").alias("days"),
            F.sum("events").alias("events"),
            (F.sum("total_delay") / F.sum("events")).alias("mean_delay"),
            (F.sum("late") / F.sum("events")).alias("late_share"),
        )
        .withColumn("excess_delay", F.col("mean_delay") - dry_delay)
    )


def compute_delay_correlation(
    delays: DataFrame, local_observations: DataFrame, min_days: int = 3
) -> DataFrame:
    """Compute the least-squares slope and correlation of each route's daily mean delay against each weather measure."""
    measures = local_observations.select(
        F.col("date").alias("service_date"), "datatype", F.col("value").alias("x")
    )
    samples = (
        aggregate_known_routes_by_day(delays)
        .withColumn("y", F.col("total_delay") / F.col("events"))
        .join(measures, "service_date")
    )

    # Detect constant series by comparing min and max, because their floating-point variance may not be exactly 0.
    x_varies, y_varies = (F.min(axis) < F.max(axis) for axis in ("x", "y"))
    covariance = F.covar_pop("x", "y")
    return (
        samples.groupBy("route_id", "datatype")
        .agg(
            F.count("*").alias("days"),
            F.when(x_varies, F.try_divide(covariance, F.var_pop("x"))).alias("slope"),
            F.when(
                x_varies & y_varies,
                F.try_divide(covariance, F.stddev_pop("x") * F.stddev_pop("y")),
            ).alias("correlation"),
        )
        .filter(F.col("days") >= min_days)
    )
