"""Tests for map matching along street paths, checked against a brute-force search of every fix on every leg."""

import math
from collections import defaultdict
from itertools import pairwise, product
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import given, strategies

from layover import session, sql
from layover.network import forward_search, queries, trajectories
from tests import support
from tests.support import at, collect_sorted

NOON = 1_741_024_800
TRACE_FIX_AND_LEG = strategies.tuples(
    *[strategies.integers(0, max_value) for max_value in (2, 3, 4)]
)


@given(strategies.dictionaries(TRACE_FIX_AND_LEG, strategies.integers(1, 5)))
def test_max_weight_chains_match_exhaustive_search(weights):
    candidates = [
        (trace, 10 * trace + fix, leg, weight)
        for (trace, fix, leg), weight in sorted(weights.items())
    ]
    candidates = np.array(candidates, int).reshape(-1, 4)
    selected = candidates[np.sort(forward_search.find_max_weight_chains(*candidates.T))]
    for trace in range(3):
        trace_chain = selected[selected[:, 0] == trace]
        assert (np.diff(trace_chain[:, 1]) > 0).all() and (
            np.diff(trace_chain[:, 2]) >= 0
        ).all()
        candidates_per_fix = [
            [None, *candidates[candidates[:, 1] == 10 * trace + fix, 2:].tolist()]
            for fix in range(4)
        ]
        chains = (
            [candidate for candidate in assignment if candidate]
            for assignment in product(*candidates_per_fix)
        )
        monotonic_chains = (
            chain for chain in chains if all(a[0] <= b[0] for a, b in pairwise(chain))
        )
        assert trace_chain[:, 3].sum() == max(
            sum(weight for _, weight in chain) for chain in monotonic_chains
        )


def metres(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = np.radians(a), np.radians(b)
    haversines = np.sin((b - a) / 2) ** 2
    return (
        2
        * 6_371_000
        * np.arcsin(
            np.sqrt(
                haversines[..., 0]
                + np.cos(a[..., 0]) * np.cos(b[..., 0]) * haversines[..., 1]
            )
        )
    )


def nearest_points(
    fixes: np.ndarray, path: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each fix's offset and progress on each leg, using ternary search to minimize great-circle distance."""
    low = np.zeros((len(fixes), len(path) - 1))
    high = np.ones((len(fixes), len(path) - 1))

    def interpolate(fraction: np.ndarray) -> np.ndarray:
        return path[:-1] + fraction[..., None] * np.diff(path, axis=0)

    for _ in range(32):
        left = low + 0.49 * (high - low)
        right = low + 0.51 * (high - low)
        left_is_closer = metres(fixes[:, None], interpolate(left)) <= metres(
            fixes[:, None], interpolate(right)
        )
        low = np.where(left_is_closer, low, left)
        high = np.where(left_is_closer, right, high)
    lengths = metres(path[:-1], path[1:])
    return metres(fixes[:, None], interpolate(low)), np.cumsum(
        lengths
    ) - lengths + metres(path[:-1], interpolate(low))


class NetworkOracle:
    """Row-by-row reference implementation that builds traces and paths from a lake directory."""

    def __init__(self, folder: str):
        connection = support.connect_duckdb(folder)
        self.rows = lambda statement: connection.sql(
            sql.with_shared_ctes(statement)
        ).fetchall()
        self.versions = defaultdict(lambda: defaultdict(dict))
        for table, day in self.rows("SELECT table_name, snapshot_date FROM snapshots"):
            self.versions[table][day] = {}
        for day, stop_id, *coords in self.rows(
            "SELECT snapshot_date, stop_id, lat, lon FROM kept_stops"
        ):
            self.versions["stops"][day][stop_id] = coords
        for day, trip_id, stop_ids in self.rows(
            "SELECT snapshot_date, trip_id, list(stop_id ORDER BY stop_sequence) FROM kept_calls GROUP BY ALL"
        ):
            self.versions["stop_times"][day][trip_id] = stop_ids
        for table, num_key_cols in (("shapes", 2), ("trip_shapes", 1)):
            for *row, version in self.rows(
                f"SELECT * FROM {table} ORDER BY ALL NULLS LAST"
            ):
                if day := support.parse_date(version or ""):
                    self.versions[table][day].setdefault(row[0], {}).setdefault(
                        tuple(row[1:num_key_cols]), row[num_key_cols:]
                    )

    def path(self, trip_id: str, day) -> np.ndarray:
        def get_effective_snapshot(table: str) -> dict:
            return self.versions[table].get(
                max(
                    (version for version in self.versions[table] if version <= day),
                    default=None,
                ),
                {},
            )

        def filter_valid_coords(coords) -> list:
            return [
                p
                for p in coords
                if p
                and None not in p
                and abs(p[0]) <= 90
                and abs(p[1]) <= 180
                and any(p)
            ]

        (shape_id,) = (
            get_effective_snapshot("trip_shapes").get(trip_id, {}).get((), [None])
        )
        points = (
            {}
            if shape_id is None
            else get_effective_snapshot("shapes").get(shape_id, {})
        )
        coords = filter_valid_coords(
            points[key] for key in sorted(key for key in points if key != (None,))
        )
        if len(coords) < 2:
            coords = filter_valid_coords(
                map(
                    get_effective_snapshot("stops").get,
                    get_effective_snapshot("stop_times").get(trip_id, []),
                )
            )
        return np.array(coords)

    def traces(self):
        statement = "SELECT vehicle_id, trip_id, list((time_s, lat, lon) ORDER BY time_s) FROM fixes GROUP BY ALL"
        for vehicle_id, trip_id, fixes in self.rows(statement):
            fixes = np.array(fixes)
            for trace in (
                np.split(fixes, np.flatnonzero(np.diff(fixes[:, 0]) > 1800) + 1)
                if trip_id
                else ()
            ):
                yield vehicle_id, trip_id, trace


@pytest.mark.parametrize("folder", ["odd", "sample"])
def test_leg_assignment_minimizes_cost_for_every_trace(
    spark, request, folder, monkeypatch
):
    folder = request.getfixturevalue(folder)
    monkeypatch.setattr(forward_search, "ROWS_AT_ONCE", 500)
    with session.setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"):
        rows = collect_sorted(queries.run_trajectories(spark, folder))
    rows_by_fix = {row[:2]: row[2:] for row in rows}
    oracle = NetworkOracle(folder)
    matched_count = 0
    assert len(rows_by_fix) == len(rows)
    for vehicle_id, trip_id, trace in oracle.traces():
        start, trace_rows = at(trace[0, 0]), [
            rows_by_fix.pop((vehicle_id, at(second))) for second in trace[:, 0]
        ]
        assert {row[:2] for row in trace_rows} == {(trip_id, start)}
        assert all(
            row[2:] == (None, None, None) for row in trace_rows if row[2] is None
        )
        path = oracle.path(
            trip_id, start.astimezone(ZoneInfo("America/Chicago")).date()
        )
        matches = [
            (fix_index, row[2] - 1)
            for fix_index, row in enumerate(trace_rows)
            if row[2]
        ]
        if len(path) < 2:
            assert not matches
            continue

        offsets, progress = nearest_points(trace[:, 1:], path)
        min_costs = np.zeros(len(path) - 1)
        for costs in offsets:
            min_costs = np.minimum.accumulate(min_costs + np.minimum(costs, 100))
        assert all(a[1] <= b[1] for a, b in pairwise(matches))
        assert sum(offsets[match] for match in matches) + 100 * (
            len(trace_rows) - len(matches)
        ) <= min_costs[-1] + 0.01 * len(trace_rows)
        assert [trace_rows[fix_index][3] for fix_index, _ in matches] == pytest.approx(
            [offsets[match] for match in matches], abs=0.05
        )
        max_progress = np.maximum.accumulate([progress[match] for match in matches])
        assert [trace_rows[fix_index][4] for fix_index, _ in matches] == pytest.approx(
            max_progress, abs=0.1
        )
        matched_count += len(matches)
    assert not rows_by_fix and matched_count > len(rows) / 2


def test_progress_is_monotonic_on_out_and_back_path(spark, tmp_path):
    """The path runs 1,112 m north and returns 11 m further east. Some fixes are closer to the opposite direction."""
    version = {"partition_date": "20250301"}
    shape_points = [
        (0, 10),
        (0.005, 10),
        (0.01, 10),
        (0.01, 10.0001),
        (0.005, 10.0001),
        (0, 10.0001),
    ]
    reports = [
        (0, 0.002, 10.0001),
        (60, 0.006, 10.00007),
        (90, 0.01, 10),
        (120, 0.5, 10),
        (180, 0.007, 10.00006),
    ]
    reports += [(1980, 0.001, 10.00004), (3781, 0.001, 10.00004)]
    folder = support.write_lake(
        tmp_path,
        shapes=[
            version
            | {
                "shape_id": 1,
                "shape_pt_sequence": sequence,
                "shape_pt_lat": lat,
                "shape_pt_lon": lon,
            }
            for sequence, (lat, lon) in enumerate(shape_points)
        ],
        trip_shapes=[version | {"trip_id": "T", "shape_id": 1}],
        vehicle_positions=[
            {
                "vehicle_id": "V",
                "trip_id": "T",
                "latitude": str(lat),
                "longitude": str(lon),
            }
            | {"timestamp": str(NOON + second), "ingestion_time": at(NOON)}
            for second, lat, lon in reports
        ],
    )
    actual = sorted(
        collect_sorted(
            queries.run_trajectories(spark, folder),
            "fix_time",
            "trace_start",
            "leg",
            "progress_m",
        )
    )
    assert [
        (start.timestamp() - NOON, leg, progress_m and math.floor(progress_m))
        for _, start, leg, progress_m in actual
    ] == [
        (0, 1, 222),
        (0, 2, 667),
        (0, 2, 1111),
        (0, None, None),
        (0, 4, 1456),
        (0, 5, 2123),
        (3781, 1, 111),
    ]


def test_candidates_are_not_shuffled_and_skewed_paths_are_split_by_trace(
    spark, odd, monkeypatch
):
    expected = collect_sorted(queries.run_trajectories(spark, odd))
    plans = []
    original_materialized = trajectories.materialized

    def materialized_spy(df):
        plans.append(support.get_physical_plan(df))
        return original_materialized(df)

    monkeypatch.setattr(trajectories, "materialized", materialized_spy)
    monkeypatch.setattr(trajectories, "FIXES_PER_TASK", 2, raising=False)
    with session.setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert collect_sorted(queries.run_trajectories(spark, odd)) == expected
    assert "Exchange" not in plans[0].partition("Join")[0]
