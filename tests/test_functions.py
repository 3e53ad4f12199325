from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from layover.functions import geo, times, values
from layover.functions.ordering import greatest_row, least_row


def check(spark, function, input_type: str, expected: dict) -> None:
    df = spark.createDataFrame(
        [(index, value) for index, value in enumerate(expected)],
        f"index int, given {input_type}",
    )
    results = (
        df.select("index", function("given").alias("result"))
        .toArrow()
        .sort_by("index")["result"]
    )
    assert dict(zip(expected, results.to_pylist())) == expected


def test_number_parses_only_finite_decimals(spark):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "7.": 7.0, "1e3": 1000.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "9" * 400,
        "1d",
        "0x10",
        "1,5",
        "\t1",
        "1\n",
        "١",
    ]
    check(spark, values.number, "string", valid | dict.fromkeys(invalid))


def test_whole_parses_unsigned_integers_up_to_eighteen_digits(spark):
    check(
        spark,
        values.whole,
        "string",
        {" 007": 7, "9" * 18: 10**18 - 1}
        | dict.fromkeys(["9" * 19, "-1", "+1", "1.0", ""]),
    )


def test_clock_parses_times_past_midnight(spark):
    invalid = ["6:60:00", "06:00", "100:00:00", "6:5:00", ""]
    check(
        spark,
        values.clock,
        "string",
        {"6:05:00": 21_900, " 25:10:09 ": 90_609} | dict.fromkeys(invalid),
    )


def test_day_rejects_invalid_dates(spark):
    invalid = ["20250229", "2025-03-01", " 20250301", "202503011", "00000101"]
    check(
        spark,
        values.day,
        "string",
        {"20240229": date(2024, 2, 29)} | dict.fromkeys(invalid),
    )


def test_epoch_rejects_zero_and_milliseconds(spark):
    check(
        spark,
        values.epoch,
        "long",
        {1: 1, 4 * 10**9: 4 * 10**9, 0: None, 1_741_300_000_000: None},
    )


def test_service_day_starts_twelve_hours_before_local_noon(spark):
    def to_epoch_seconds(month: int, day: int, hour: int) -> int:
        return int(datetime(2025, month, day, hour, tzinfo=UTC).timestamp())

    expected = {
        date(2025, 3, 8): to_epoch_seconds(3, 8, 6),
        date(2025, 3, 9): to_epoch_seconds(3, 9, 5),
        date(2025, 11, 2): to_epoch_seconds(11, 2, 6),
    }
    check(spark, times.service_day_start, "date", expected)


def test_dates_and_hours_ignore_the_session_time_zone(spark):
    instant = datetime(2025, 3, 10, 4, 59, 59, tzinfo=UTC)
    check(spark, times.utc_date, "timestamp", {instant: date(2025, 3, 10)})
    check(spark, times.local_date, "timestamp", {instant: date(2025, 3, 9)})
    check(spark, times.local_hour, "timestamp", {instant: 23})


def test_network_time_zone_is_configurable(spark):
    spark.conf.set("spark.layover.timeZone", "Europe/Berlin")
    try:
        check(
            spark,
            times.local_hour,
            "timestamp",
            {datetime(2025, 3, 10, 4, tzinfo=UTC): 5},
        )
    finally:
        spark.conf.unset("spark.layover.timeZone")


@pytest.mark.parametrize(
    ("places", "metres"),
    [
        ((0, 1, 1, 1), 111_194.93),
        ((0, 179.5, 0, -179.5), 111_194.93),
        ((10, 20, -10, -160), 20_015_086.8),
    ],
)
def test_great_circle_distance(spark, places, metres):
    assert spark.range(1).select(geo.distance(*map(F.lit, places))).first()[
        0
    ] == pytest.approx(metres, abs=0.5)


def test_greatest_row_and_least_row_prefer_non_null_values(spark):
    df = spark.createDataFrame(
        [(None, 9), ("a", None), ("a", 1), ("b", None), ("b", 0)], "x string, y int"
    )
    greatest, least = df.agg(greatest_row("x", "y"), least_row("x", "y")).first()
    assert (greatest.x, greatest.y, least.x, least.y) == ("b", 0, "a", 1)
