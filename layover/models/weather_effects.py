"""Estimate the effect of snow and rain on delay, controlling for route, hour, weekday and disruptions.

A *stratum* is a combination of route, hour and weekday, and daily observations are demeaned within their stratum.
Least squares on the demeaned values is equivalent to a regression with a fixed effect per stratum.

All vehicles share a day's weather, so the effective sample size is the number of days rather than of stop events.
Standard errors therefore come from a leave-one-day-out cluster jackknife.
"""

import sys
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layover.analytics.alerts import active
from layover.analytics.weather import condition
from layover.functions.times import SECONDS_PER_HOUR, bucket, service_day_start
from layover.models.regression import clip

# Coefficients are in seconds of delay: per inch of snow, per inch of rain, and for an hour with an active alert.
TERMS = ("snow", "rain", "disruption")

# Alerts with this GTFS-Realtime cause result from the weather, so controlling for them would mask part of its effect.
WEATHER_CAUSE = 8

_RESULT_SCHEMA = """route_id string, term string, effect_seconds double, std_error double, low double, high double,
    days bigint, events bigint"""

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def aggregate_route_hours(
    delays: DataFrame,
    raw_alerts: DataFrame,
    home_weather: DataFrame,
    clip_seconds: int | None = None,
) -> DataFrame:
    """Return mean ``delay`` and the regressors per route and scheduled hour, excluding days with unknown weather.

    If ``clip_seconds`` is set, delays are clipped to that magnitude to limit the impact of stale feed predictions.
    """
    delay = (
        F.col("delay_seconds")
        if clip_seconds is None
        else clip("delay_seconds", -clip_seconds, clip_seconds)
    )
    route_hours = (
        delays.filter(F.isnotnull("route_id"))
        .groupBy(
            "route_id",
            "service_date",
            bucket(F.unix_seconds("planned"), SECONDS_PER_HOUR).alias("hour"),
        )
        .agg(F.count("*").alias("events"), F.avg(delay).alias("delay"))
    )
    disrupted_hours = (
        active(raw_alerts)
        .filter(~F.col("cause").eqNullSafe(WEATHER_CAUSE))
        .select(
            "route_id",
            bucket(F.unix_seconds("ingestion_time"), SECONDS_PER_HOUR).alias("hour"),
            F.lit(1.0).alias("disruption"),
        )
        .distinct()
    )
    measure_by_term = {"snow": "snow", "rain": "prcp"}
    weather = home_weather.filter(condition() != "unknown").select(
        "service_date",
        *[
            F.when(condition() == term, F.col(measure)).alias(term)
            for term, measure in measure_by_term.items()
        ]
    )
    return (
        route_hours.join(disrupted_hours, ["route_id", "hour"], "left")
        .join(weather, "service_date")
        .fillna(0.0, list(TERMS))
        .withColumn(
            "hour",
            F.col("hour") - bucket(service_day_start("service_date"), SECONDS_PER_HOUR),
        )
    )


def _compute_daily_cross_products(route_hours: DataFrame) -> DataFrame:
    """Compute each day's normal-equation contribution and leave-one-out downdate, per route and network-wide.

    The downdate is larger because dropping a day also shifts its stratum means. Each stratum has one row per week.
    """
    stratum_window = Window.partitionBy("route_id", "hour", F.weekday("service_date"))
    variables = [*TERMS, "delay"]
    events = F.col("events")
    stratum_events = F.sum("events").over(stratum_window)
    deviations = {
        name: F.col(name)
        - F.sum(events * F.col(name)).over(stratum_window) / stratum_events
        for name in variables
    }
    demeaned = route_hours.withColumns(
        deviations | {"others": stratum_events - events}
    ).filter(F.col("others") > 0)

    weights = {
        "part": events,
        "removed": events + events * events.cast("double") / F.col("others"),
    }
    cross_products = [
        F.array(
            *[F.sum(weight * F.col(a) * F.col(b)) for a, b in product(TERMS, variables)]
        ).alias(name)
        for name, weight in weights.items()
    ]
    route_and_network_rows = demeaned.withColumn(
        "route_id", F.explode(F.array("route_id", F.lit(None)))
    )
    return route_and_network_rows.groupBy("route_id", "service_date").agg(
        F.sum(events).alias("events"), *cross_products
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve a batch of normal equations, returning NaN for coefficients that are not identifiable."""
    xtx = equations[..., :-1]
    xty = equations[..., -1:]
    xtx_pinv = np.linalg.pinv(xtx, rcond=1e-10, hermitian=True)
    diagonal = np.diagonal(xtx, axis1=-2, axis2=-1)
    is_identifiable = np.isclose(np.diagonal(xtx_pinv @ xtx, axis1=-2, axis2=-1), 1) & (
        diagonal > 1e-6
    )
    return np.where(is_identifiable, (xtx_pinv @ xty)[..., 0], np.nan)


def _t_quantile(degrees_of_freedom: int) -> float:
    """Approximate the 97.5% Student's t quantile (Cornish-Fisher), within 1% for three or more degrees of freedom."""
    return float(
        np.polyval([1.5896, 2.5558, 2.8225, 2.3723, 1.959964], 1 / degrees_of_freedom)
    )


def _fit_effects(days: pd.DataFrame) -> pd.DataFrame:
    """Fit the effects for one route or the whole network from one row of cross products per day."""
    days = days.sort_values("service_date")
    num_days = len(days)
    contributions, downdates = (
        np.stack(days[name]).reshape(num_days, len(TERMS), -1)
        for name in ("part", "removed")
    )
    effects = _solve_normal_equations(contributions.sum(axis=0))
    jackknife_effects = _solve_normal_equations(contributions.sum(axis=0) - downdates)
    std_errors = np.sqrt(
        (num_days - 1) / num_days * ((jackknife_effects - effects) ** 2).sum(axis=0)
    )
    margins = _t_quantile(num_days - 1) * std_errors
    estimates = {
        "effect_seconds": effects,
        "std_error": std_errors,
        "low": effects - margins,
        "high": effects + margins,
    }
    return pd.DataFrame(
        {
            "route_id": days["route_id"].iloc[0],
            "term": TERMS,
            **estimates,
            "days": num_days,
            "events": days["events"].sum(),
        }
    )


def estimate_effects(route_hours: DataFrame) -> DataFrame:
    """Estimate each term's effect, standard error and 95% confidence interval, per route and network-wide (null route).

    An effect is null if its term never varies within a stratum. Its uncertainty is null if it depends on a single day.
    """
    return (
        _compute_daily_cross_products(route_hours)
        .groupBy("route_id")
        .applyInPandas(_fit_effects, _RESULT_SCHEMA)
    )
