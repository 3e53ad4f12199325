"""Tests comparing the reusable operators with plain Python implementations on random data with key skew."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from layover.analytics.vehicles import detect_gps_jumps, halts
from layover.functions.times import bucket
from layover.lake import Lake
from layover.network import rides
from layover.operators import graphs, sequences
from layover.operators.batches import split_by_time
from layover.operators.frames import materialized, with_computed
from layover.operators.joins import salted_join
from layover.operators.percentiles import compute_percentiles
from layover.operators.ranking import first_per_key
from layover.operators.snapshots import SnapshotIndex
from layover.sinks.folders import get_shared_root
from tests import support
from tests.support import metres, collect_sorted


@pytest.fixture(scope="module")
def series() -> list[tuple[str, int]]:
    rng = random.Random(0)
    return sorted(
        {
            (
                rng.choice(["hot", "hot", "a", "b", f"rare{index}"]),
                rng.randrange(-100, 400),
            )
            for index in range(700)
        }
    )


def group_times_by_key(series) -> dict[str, list[int]]:
    return {
        key: [time for _, time in rows]
        for key, rows in groupby(series, lambda row: row[0])
    }


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_with_neighbours_finds_adjacent_rows_across_buckets(spark, series, width):
    actual = sequences.with_neighbours(
        spark.createDataFrame(series, "key string, t int"),
        ["key"],
        ["t"],
        bucket("t", width),
    )
    expected = [
        (key, *triple)
        for key, times in group_times_by_key(series).items()
        for triple in zip(times, [None, *times], [*times[1:], None])
    ]
    assert collect_sorted(
        actual.select(
            "key", "t", F.col("previous.t").alias("p"), F.col("next.t").alias("n")
        )
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_chains_span_bucket_boundaries(spark, series, width):
    df = spark.createDataFrame(series, "key string, t int")
    actual = sequences.find_chains(
        df, ["key"], "t", bucket("t", width), lambda a, b: b["t"] - a["t"] <= 3
    )
    expected = []
    for key, time in series:
        if expected and expected[-1][0] == key and time - expected[-1][2] <= 3:
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    assert collect_sorted(
        actual.select(
            "key", F.col("first.t").alias("a"), F.col("last.t").alias("b"), "size"
        )
    ) == sorted(expected, key=repr)


def test_as_of_join_matches_latest_valid_state(spark, series):
    states = spark.createDataFrame(
        [(key, time, time + 9, time) for key, time in series[::4]],
        "key string, since int, until int, state int",
    )
    events = spark.createDataFrame([*series, (None, 5)], "key string, t int")
    joined = sequences.as_of_join(
        events, states, ["key"], F.col("t"), "since", "until", width=4
    )
    start_times = defaultdict(list, group_times_by_key(series[::4]))
    expected = [
        (
            key,
            t,
            max(
                (since for since in start_times[key] if since <= t <= since + 9),
                default=None,
            ),
        )
        for key, t in [*series, (None, 5)]
    ]
    assert collect_sorted(joined) == sorted(expected, key=repr)


def test_salted_join_matches_unsalted_join(spark, series):
    left = spark.createDataFrame(
        [*series, *series[:50], (None, 0)], "key string, x int"
    )
    right = spark.createDataFrame([*series[::9], (None, 0)], "key string, y int")
    assert collect_sorted(
        salted_join(left, right, ["key"], rows_per_task=20)
    ) == collect_sorted(left.join(right, "key"))


def test_first_per_key_applies_partial_limit_before_shuffle(spark, series):
    actual = first_per_key(
        spark.createDataFrame(series, "key string, t int"), ["key"], [F.desc("t")]
    )
    assert "1, Partial" in support.get_physical_plan(actual)
    assert dict(collect_sorted(actual)) == {
        key: times[-1] for key, times in group_times_by_key(series).items()
    }


def test_with_neighbours_scans_input_once(spark, odd):
    jumps = detect_gps_jumps(Lake(spark, odd).fixes)
    jumps.collect()
    assert (
        support.get_physical_plan(jumps)
        .split("== Initial Plan ==")[0]
        .count("FileScan")
        == 1
    )


def test_percentiles_are_exact(spark, series):
    values = [(key, time // 10) for key, time in series]
    actual = compute_percentiles(
        spark.createDataFrame(values, "key string, v int"),
        ["key"],
        "v",
        {"p7": 7, "p50": 50, "p100": 100},
    )
    expected = [
        (key, len(v), *[v[-(-p * len(v) // 100) - 1] for p in (7, 50, 100)])
        for key, v in group_times_by_key(values).items()
    ]
    assert collect_sorted(actual) == sorted(expected, key=repr)


def test_snapshot_lookups(spark):
    dates = [date(2025, 1, 1) + timedelta(3 * step) for step in range(7)]
    days = [date(2024, 12, 30) + timedelta(step) for step in range(25)]
    snapshots = SnapshotIndex(tuple(dates))
    actual = spark.createDataFrame([(day,) for day in days], "d date").select(
        "d", snapshots.in_force("d"), snapshots.after("d")
    )
    expected = [
        (
            day,
            max((d for d in dates if d <= day), default=None),
            min((d for d in dates if d > day), default=None),
        )
        for day in days
    ]
    assert collect_sorted(actual) == sorted(expected, key=repr)


def test_split_by_time_assigns_each_row_to_exactly_one_batch(spark):
    df = spark.range(100).select(
        "id", F.timestamp_seconds(F.col("id") % 17).alias("time")
    )
    batches = [
        [row.id for row in batch.collect()] for batch in split_by_time(df, "time", 3)
    ]
    assert all(batches) and sorted(sum(batches, [])) == list(range(100))


def test_computed_column_is_not_inlined_into_filter(spark):
    hashed = with_computed(
        spark.range(3), digest=F.sha2(F.col("id").cast("string"), 256)
    )
    assert (
        support.get_physical_plan(
            hashed.filter((F.col("digest") > "1") & (F.col("digest") < "e"))
        ).count("sha2")
        == 1
    )


def test_materialized_data_is_stored_under_shared_root(spark):
    stored = materialized(spark.range(10))
    assert stored.count() == 10
    assert all(
        get_shared_root(spark).removeprefix("file:") in path
        for path in stored.inputFiles()
    )


def test_connected_components_on_long_path_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(1000, leaf) for leaf in range(1001, 1200)]
        + [(2000, 2001), (2001, 2000)]
    )
    members = defaultdict(set)
    for node, component in collect_sorted(
        graphs.connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        members[component].add(node)
    assert sorted(members.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1200)),
        {2000, 2001},
    ]


@pytest.fixture(scope="module")
def crowded_stops(spark):
    """Generate stops near the North Pole, the antimeridian and a city, including many with identical coordinates."""
    rng = random.Random(1)
    points = [(89.99 + rng.random() / 100, rng.uniform(-180, 180)) for _ in range(60)]
    points += [
        (rng.uniform(-0.01, 0.01), (rng.uniform(179.99, 180.01) + 180) % 360 - 180)
        for _ in range(60)
    ]
    points += [
        (38 + rng.random() / 25, -98 + rng.random() / 25) for _ in range(150)
    ] + [(38.01, -97.99)] * 100
    stops = {f"s{index:03}": point for index, point in enumerate(points)}
    nearby_pairs = [
        (a, b) for a, b in combinations(stops, 2) if metres(stops[a], stops[b]) <= 400
    ]
    return (
        spark.createDataFrame(
            [(stop, *point) for stop, point in stops.items()],
            "stop_id string, latitude double, longitude double",
        ),
        stops,
        nearby_pairs,
    )


def test_reachable_stop_counts_with_multiword_bitmaps_and_a_hub(spark):
    rng = random.Random(2)
    trips = [
        [
            f"s{rng.choice([0, rng.randrange(400), rng.randrange(400)])}"
            for _ in range(6)
        ]
        for _ in range(120)
    ]
    calls = [
        (f"t{trip}", position, stop)
        for trip, stops in enumerate(trips)
        for position, stop in enumerate(stops)
    ]
    downstream_stops = defaultdict(set)
    for stops in trips:
        for position, stop in enumerate(stops):
            downstream_stops[stop].update(stops[position:])
    expected = []
    for stop in list(downstream_stops):
        reachable, counts = {stop}, []
        for _ in range(3):
            reachable = set().union(*[downstream_stops[other] for other in reachable])
            counts.append(len(reachable) - 1)
        expected.append((stop, *counts))
    assert collect_sorted(
        rides.count_reachable_stops(
            spark.createDataFrame(
                calls, "trip_id string, stop_sequence long, stop_id string"
            )
        )
    ) == sorted(expected, key=repr)


def test_page_rank_redistributes_dangling_node_scores(spark):
    nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
    edges = spark.createDataFrame(
        [("a", "b", 3), ("a", "c", 1)], "source string, target string, weight long"
    )
    scores = dict(collect_sorted(graphs.page_rank(nodes, edges, iterations=1)))
    base = 0.05 + 0.85 * 2 / 9
    assert scores == pytest.approx(
        {"a": base, "b": base + 0.85 / 4, "c": base + 0.85 / 12}
    )
    assert math.isclose(sum(scores.values()), 1)


def test_halt_detection_sorts_once_and_spans_midnight(spark):
    latitudes = [0, 1, 1, 1, 1, 2, 3, 3, 3, 3, 4, 4, 5]
    rows = [
        ("V", support.at(86_400 + 60 * (step - 7)), float(lat), 9.0, "R")
        for step, lat in enumerate(latitudes)
    ]
    schema = "vehicle_id string, fix_time timestamp, latitude double, longitude double, route_id string"
    actual = halts(spark.createDataFrame(rows, schema))
    per_fix_stage = support.get_physical_plan(actual).split("Exchange ")[1]
    assert per_fix_stage.count("Sort [") == 1 and "Aggregate" not in per_fix_stage
    assert collect_sorted(actual, "halt_start", "halt_end", "fixes") == [
        (rows[n][1], rows[n + 3][1], 4) for n in (1, 6)
    ]
