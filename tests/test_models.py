"""Tests for model accuracy on held-out data, target leakage and model persistence."""

import json
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from layover.lake import Lake
from layover.models import (
    alert_effects,
    route_groups,
    run_delays,
    temperature,
    weather_effects,
)
from layover.operators.frames import materialized
from tests import support
from tests.support import assert_rows_equal, at, collect_sorted


@pytest.fixture(scope="module")
def lake(spark, sample) -> Lake:
    return Lake(spark, sample)


@pytest.fixture(scope="module")
def delays(lake):
    return materialized(lake.delays)


@pytest.fixture(scope="module")
def runs(lake, delays):
    return materialized(
        run_delays.build_run_table(delays, lake.calls, lake.home_weather)
    )


def report(path) -> dict:
    return json.loads((path / "report.json").read_text())


def perturb_test_outcomes(runs, test_pdf: pd.DataFrame):
    """Overwrite the outcomes of the test-set runs and repartition to change the row order."""
    is_test = F.col("service_date") >= F.lit(test_pdf.service_date.min())
    overrides = {"last_delay": F.lit(5000), "is_late": F.col("trip_id") > "0001"}
    return runs.withColumns(
        {
            name: F.when(is_test, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    ).repartition(5)


def test_end_delay_model_beats_persistence_baseline_without_leakage(runs, tmp_path):
    result = run_delays.train_end_delay(runs, f"{tmp_path}/a")
    test_pdf = result.toPandas()
    error, baseline_error = (
        (test_pdf[column] - test_pdf.last_delay).abs().median()
        for column in ("predicted_delay", "first_delay")
    )
    assert test_pdf.service_date.nunique() == 3 and len(test_pdf) >= 100
    assert error <= 0.8 * baseline_error
    assert report(tmp_path / "a") == pytest.approx(
        {
            "test_runs": len(test_pdf),
            "median_error": error,
            "baseline_median_error": baseline_error,
        },
        abs=1,
    )

    perturbed_result = run_delays.train_end_delay(
        perturb_test_outcomes(runs, test_pdf), f"{tmp_path}/b"
    )
    assert_rows_equal(
        perturbed_result.drop("last_delay"), result.drop("last_delay").toArrow()
    )
    scored = run_delays.predict_end_delays(
        runs.join(result, ["service_date", "trip_id"], "left_semi"), f"{tmp_path}/a"
    )
    assert_rows_equal(scored.select(*result.columns), result.toArrow())


def test_late_risk_model_ranks_late_runs_higher_without_leakage(runs, tmp_path):
    result = run_delays.train_late_risk(runs, f"{tmp_path}/a")
    test_pdf = result.toPandas()
    late_risks = test_pdf.risk[test_pdf.is_late].to_numpy()
    other_risks = test_pdf.risk[~test_pdf.is_late].to_numpy()
    auc = (np.sign(late_risks[:, None] - other_risks).mean() + 1) / 2
    assert test_pdf.risk.between(0, 1).all() and auc >= 0.6
    assert report(tmp_path / "a")["area_under_curve"] == pytest.approx(auc, abs=0.005)

    perturbed_result = run_delays.train_late_risk(
        perturb_test_outcomes(runs, test_pdf), f"{tmp_path}/b"
    )
    assert_rows_equal(
        perturbed_result.drop("is_late"), result.drop("is_late").toArrow()
    )


def test_run_models_fall_back_to_baseline_without_training_data(runs, tmp_path):
    one_day = runs.filter(F.col("service_date") == "2025-03-04")
    predictions = run_delays.train_end_delay(one_day, f"{tmp_path}/a").filter(
        F.abs("first_delay") <= 900
    )
    assert {
        first - pred
        for first, pred in collect_sorted(predictions, "first_delay", "predicted_delay")
    } == {0}
    assert set(
        collect_sorted(run_delays.train_late_risk(one_day, f"{tmp_path}/b"), "risk")
    ) == {(0.5,)}


def test_late_risk_is_low_without_positive_training_labels(runs, tmp_path):
    risks = run_delays.train_late_risk(
        runs.withColumn("is_late", F.lit(False)), str(tmp_path / "a")
    )
    assert 0 <= max(collect_sorted(risks, "risk"))[0] < 0.01


def test_alert_classifier_learns_effects_from_text(spark, large_sample, tmp_path):
    alerts = Lake(spark, large_sample).table("alerts")
    result = alert_effects.train(alerts, str(tmp_path))
    test_pdf = result.toPandas().dropna(subset=["known_effect"])
    accuracy = (test_pdf.known_effect == test_pdf.predicted_effect).mean()
    assert test_pdf.held_out.all() and len(test_pdf) >= 100
    assert accuracy >= test_pdf.known_effect.value_counts(normalize=True).max() + 0.25
    assert report(tmp_path)["accuracy"] == pytest.approx(accuracy)

    uppercased = alert_effects.predict(
        result.select(F.upper("header").alias("header"), "description"), str(tmp_path)
    )
    assert collect_sorted(uppercased) == collect_sorted(
        result.select(F.upper("header"), "description", "predicted_effect")
    )


def test_alert_classifier_handles_texts_without_tokens_and_a_single_class(
    spark, tmp_path
):
    examples = [
        (0, "Detour", 7),
        (0, "Detour", 4),
        (0, "123", 4),
        (0, "?", None),
        (1, None, 2),
        (2, "", 2),
        (3, "Detour", 9),
        (3, "New", 1),
    ]
    alerts = support.make_df(
        spark,
        "alerts",
        [
            {"ingestion_time": at(day * 86_400), "header": text, "effect": effect}
            for day, text, effect in examples
        ],
    )
    assert collect_sorted(alert_effects.train(alerts, str(tmp_path))) == [
        ("?", "", None, False, 4),
        ("New", "", 1, True, 4),
    ]


def test_routes_are_assigned_to_nearest_centroid(spark, delays, tmp_path):
    result = route_groups.train(delays, f"{tmp_path}/a")
    routes = result.toPandas()
    features = routes[list(route_groups.FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(routes.cluster).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.median_delay.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == routes.cluster).all()
    assert distances.min(axis=1).sum() <= (scaled_features**2).to_numpy().sum() / 2
    assert (
        dict(
            collect_sorted(
                spark.read.parquet(f"{tmp_path}/a/centres"), "cluster", "routes"
            )
        )
        == routes.cluster.value_counts().to_dict()
    )
    assert_rows_equal(
        route_groups.train(delays.repartition(7), f"{tmp_path}/b"), result.toArrow()
    )


def test_routes_with_identical_features_share_a_cluster(spark, tmp_path):
    events = [
        (route, delay)
        for route, delay in {"a": 0, "b": 0, "c": 400, None: 9}.items()
        for _ in range(30)
    ] + [("few", 0)] * 29
    result = route_groups.train(
        spark.createDataFrame(events, "route_id string, delay_seconds long"),
        str(tmp_path),
    )
    assert collect_sorted(result) == [
        ("a", 0, 0, 0, 0),
        ("b", 0, 0, 0, 0),
        ("c", 400, 0, 1, 1),
    ]


def test_temperature_model_beats_monthly_mean_without_leakage(lake, tmp_path):
    archive = materialized(lake.archive_days)
    predictions = temperature.train(archive, str(tmp_path)).toPandas()
    days = archive.toPandas()
    holdout_start = days.date.max() - timedelta(364)
    assert (
        len(predictions) == (days.tmax.isna() | (days.date >= holdout_start)).sum()
        and np.isfinite(predictions.predicted_tmax).all()
    )

    train_pdf = days[days.date < holdout_start]
    test_pdf = predictions.dropna(subset=["tmax"])
    monthly_means = train_pdf.groupby(
        ["station", train_pdf.date.map(lambda day: day.month)]
    ).tmax.mean()
    baseline = np.array(
        [
            monthly_means[station, day.month]
            for station, day in zip(test_pdf.station, test_pdf.date)
        ]
    )
    rmse, baseline_rmse = (
        np.sqrt(((pred - test_pdf.tmax) ** 2).mean())
        for pred in (test_pdf.predicted_tmax, baseline)
    )
    assert rmse <= 0.7 * baseline_rmse
    assert report(tmp_path) == pytest.approx(
        {"held_out_days": len(test_pdf), "error": rmse, "baseline_error": baseline_rmse}
    )

    test_row = test_pdf.iloc[100]
    is_test_row = (F.col("station") == test_row.station) & (
        F.col("date") == F.lit(test_row.date)
    )
    perturbed = archive.withColumn(
        "tmax", F.when(is_test_row, 1e300).otherwise(F.col("tmax"))
    )
    assert (
        temperature.predict_highs(perturbed, str(tmp_path))
        .filter(is_test_row)
        .first()
        .predicted_tmax
        == test_row.predicted_tmax
    )


@pytest.fixture(scope="module")
def made_up_hours() -> pd.DataFrame:
    """Generate synthetic route-hours where snow adds 40 s of delay per inch and rain adds 100 s.

    As a deliberate confounder, slower routes report more events on snowy days.
    """
    rng, rows = random.Random(4), []
    for day in (date(2025, 1, 6) + timedelta(offset) for offset in range(56)):
        snow, rain = rng.choice([(0, 0), (rng.uniform(0, 5), 0), (0, rng.random())])
        day_effect = rng.gauss(0, 5) + 30 * (day.weekday() == 4)
        for route, hour in (
            (route, hour)
            for route in range(3)
            for hour in (7, 12)
            if rng.random() < 0.8
        ):
            disruption = float(route > 0 and rng.random() < 0.2)
            delay = (
                200 * route
                + 3 * hour
                + day_effect
                + 40 * snow
                + 100 * rain
                + 60 * disruption
                + rng.gauss(0, 5)
            )
            events = rng.randrange(1, 9) + round(10 * route * snow)
            rows.append(
                (
                    f"r{route}",
                    day,
                    hour,
                    events,
                    delay,
                    float(snow),
                    float(rain),
                    disruption,
                )
            )
    return pd.DataFrame(
        rows,
        columns=[
            "route_id",
            "service_date",
            "hour",
            "events",
            "delay",
            *weather_effects.TERMS,
        ],
    )


def test_weather_effects_match_weighted_least_squares_with_jackknife_errors(
    spark, made_up_hours
):
    def fit_wls(hours: pd.DataFrame) -> np.ndarray:
        strata = pd.get_dummies(
            hours.route_id
            + hours.hour.astype(str)
            + hours.service_date.map(lambda day: f"{day:%a}"),
            dtype=float,
        )
        sqrt_weights = np.sqrt(hours.events.to_numpy())
        design = (
            np.column_stack([hours[list(weather_effects.TERMS)], strata])
            * sqrt_weights[:, None]
        )
        return np.linalg.lstsq(design, hours.delay * sqrt_weights, rcond=None)[0][:3]

    days = made_up_hours.service_date.unique()
    effects = fit_wls(made_up_hours)
    jackknife_effects = np.array(
        [fit_wls(made_up_hours[made_up_hours.service_date != day]) for day in days]
    )
    errors = np.sqrt(
        (len(days) - 1) * ((jackknife_effects - effects) ** 2).mean(axis=0)
    )

    actual = weather_effects.estimate_effects(
        spark.createDataFrame(made_up_hours)
    ).toPandas()
    network = (
        actual[actual.route_id.isna()]
        .set_index("term")
        .loc[list(weather_effects.TERMS)]
    )
    assert list(network.effect_seconds) == pytest.approx(effects) and list(
        network.std_error
    ) == pytest.approx(errors)
    assert ((network.low < [40, 100, 60]) & (network.high > [40, 100, 60])).all()
    assert actual.set_index(["route_id", "term"]).effect_seconds.isna().loc[
        "r0"
    ].to_dict() == {
        "snow": False,
        "rain": False,
        "disruption": True,
    }


def test_one_hour_snow_effect_is_recovered_from_stop_events(spark):
    """Use synthetic Mondays on one route: an inch of snow adds 1,200 s, an inch of rain 50 s, and an alert 70 s."""
    weather, delays, alerts = [], [], []
    for week, (snow, rain) in enumerate(
        [(0.0, 0.0), (3.0, 0.3), (0.0, 1.0), (2.0, 0.2), (0.0, 0.0), (0.0, 0.5)]
    ):
        noon = at(1_736_186_400 + week * 7 * 86_400)
        weather.append((noon.date(), snow, rain, 30.0))
        delays.append(
            (
                "R",
                noon.date(),
                noon,
                int(20 + 1200 * snow + 50 * rain * (snow == 0) + 70 * (week == 4)),
            )
        )
        if week in (3, 4):
            cause = weather_effects.WEATHER_CAUSE if week == 3 else 3
            alerts.append(
                {
                    "route_id": "R",
                    "ingestion_time": noon,
                    "cause": cause,
                    "start": 0,
                    "end": 0,
                }
            )
    hours = weather_effects.aggregate_route_hours(
        spark.createDataFrame(
            delays,
            "route_id string, service_date date, planned timestamp, delay_seconds long",
        ),
        support.make_df(spark, "alerts", alerts),
        spark.createDataFrame(
            weather, "service_date date, snow double, prcp double, tmax double"
        ),
    )
    assert set(collect_sorted(hours, "hour")) == {(12,)}
    actual = dict(
        collect_sorted(
            weather_effects.estimate_effects(hours).filter("route_id = 'R'"),
            "term",
            "effect_seconds",
        )
    )
    assert actual == pytest.approx({"snow": 1200, "rain": 50, "disruption": 70})


def test_late_risk_model_meets_auc_threshold_on_large_sample(
    spark, large_sample, tmp_path
):
    lake = Lake(spark, large_sample)
    runs = materialized(
        run_delays.build_run_table(lake.delays, lake.calls, lake.home_weather)
    )
    assert run_delays.train_late_risk(runs, str(tmp_path)).count() >= 1000
    assert report(tmp_path)["area_under_curve"] >= 0.65
