"""Streaming tests for micro-batch boundaries, replayed batches and late data. See ``test_queries`` for result checks."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from layover import schemas, sql
from layover.lake import Lake
from layover.plans import raw_layer
from layover.sinks.tables import read_table
from layover.streaming import control, feeds, trips, vehicles
from layover.streaming.control import CATCH_UP
from layover.streaming.replay import replay
from tests import brute_force, support, wire
from tests.support import assert_rows_equal, at, collect_sorted

NOON = 1_741_262_400


class StreamHarness:
    """Feeds test rows to a streaming query through file sources. Each ``run`` restarts from the checkpoint."""

    def __init__(self, spark, folder, start, *tables: str):
        self.spark = spark
        self.folder = folder
        self.start = start
        self.tables = tables
        self.path = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")
        for table in tables:
            (folder / table).mkdir()

    def run(self, *rows_per_table: list[dict]):
        for table, rows in zip(self.tables, rows_per_table):
            pq.write_table(
                support.make_arrow_table(table, rows),
                self.folder
                / table
                / f"{len(list((self.folder / table).iterdir()))}.parquet",
            )
        streams = [
            control.read_stream(
                self.spark, str(self.folder / table), schemas.TABLE_SCHEMAS[table]
            )
            for table in self.tables
        ]
        query = self.start(
            *streams, path=self.path, checkpoint=self.checkpoint, trigger=CATCH_UP
        )
        query.awaitTermination()
        return query

    def forget_last_commit(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing a batch and committing it."""
        commits_dir = self.folder / "checkpoint/query/commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ]:
            path.unlink(missing_ok=True)

    def output(self, *columns: str) -> list[tuple]:
        return collect_sorted(self.spark.read.parquet(self.path), *columns)


def report(ingested: int, reported: int | None = None, **changes) -> dict:
    epoch_seconds = NOON + (ingested if reported is None else reported)
    position = {
        "latitude": "38.0",
        "longitude": "-98.0",
        "timestamp": str(epoch_seconds),
        "ingestion_time": at(NOON + ingested),
    }
    return {"vehicle_id": "V", "trip_id": "T", "route_id": "R"} | position | changes


def make_alert_poll(second: int, **headers: str) -> dict:
    entities = [
        {"id": alert_id, "alert": {"header": {"translations": [{"text": text}]}}}
        for alert_id, text in headers.items()
    ]
    return {
        "payload_id": f"p{second}",
        "endpoint": "e",
        "feed": "alerts",
        "fetched_at": at(NOON + second),
        "status_code": 200,
        "content": wire.feed(*entities),
    }


def count_state_rows(query) -> int:
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


def test_ingests_each_poll_exactly_once(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, partial(feeds.start_ingest, feed="alerts"), "feed_polls"
    )
    job.run([make_alert_poll(0, a="one"), make_alert_poll(1) | {"content": b"<html>"}])
    job.run(
        [
            make_alert_poll(2, a="two"),
            make_alert_poll(3, a="failed") | {"status_code": 500},
        ]
    )
    job.forget_last_commit()
    job.run([make_alert_poll(4, a="three")])
    assert job.output("header") == [("one",), ("three",), ("two",)]


def test_quarantine_stream_captures_polls_skipped_by_ingestion(spark, tmp_path):
    job = StreamHarness(spark, tmp_path, feeds.start_quarantine, "feed_polls")
    job.run([make_alert_poll(0, a="one"), make_alert_poll(1) | {"content": b"<html>"}])
    assert job.output("payload_id", "reason", "content") == [
        ("p1", "undecodable", b"<html>")
    ]


def test_alert_changes_are_idempotent_on_batch_replay(spark, tmp_path):
    job = StreamHarness(spark, tmp_path, feeds.start_alert_changes, "feed_polls")
    job.run([make_alert_poll(0, a="x", b="y")])
    job.run([make_alert_poll(1, a="z")])
    job.forget_last_commit()
    job.run([make_alert_poll(2, a="z"), make_alert_poll(3)])
    assert job.output("payload_id", "alert_id", "change", "header") == [
        ("p0", "a", "opened", "x"),
        ("p0", "b", "opened", "y"),
        ("p1", "a", "changed", "z"),
        ("p1", "b", "closed", "y"),
        ("p3", "a", "closed", "z"),
    ]


@pytest.mark.parametrize("order", [(0, 2, 1), (2, 1, 0)])
def test_alert_changes_are_independent_of_poll_arrival_order(spark, tmp_path, order):
    batches = [
        [make_alert_poll(0, a="x"), make_alert_poll(9, a="x")],
        [make_alert_poll(5, a="x", b="y"), make_alert_poll(10, c="z")],
    ]
    batches.append([make_alert_poll(86_400, c="z")])
    job = StreamHarness(spark, tmp_path, feeds.start_alert_changes, "feed_polls")
    for batch_index in order:
        job.run(batches[batch_index])
    job.forget_last_commit()
    job.run([])
    assert job.output("payload_id", "alert_id", "change") == [
        ("p0", "a", "opened"),
        ("p10", "a", "closed"),
        ("p10", "c", "opened"),
        ("p5", "b", "opened"),
        ("p9", "b", "closed"),
    ]


def test_feed_stream_writes_table_and_quarantine_exactly_once(spark, tmp_path):
    def start(polls_df, path, **kwargs):
        return raw_layer.start_feed_stream(polls_df, "alerts", path, **kwargs)

    job = StreamHarness(spark, tmp_path, start, "feed_polls")
    job.run(
        [
            make_alert_poll(0, a="one"),
            make_alert_poll(1, a="two"),
            make_alert_poll(2) | {"content": b"<html>"},
        ]
    )
    job.forget_last_commit()
    query = job.run([make_alert_poll(3, a="three")])
    assert (tmp_path / f"output/_runs/stream-{query.id}").exists()
    assert collect_sorted(Lake(spark, job.path).table("alerts"), "header") == [
        ("one",),
        ("three",),
        ("two",),
    ]
    assert len(support.parquet_file_mtimes(f"{job.path}/realtime_gtfs/alerts")) == 2
    assert collect_sorted(
        spark.read.parquet(f"{job.path}/quarantine/alerts"), "payload_id"
    ) == [("p2",)]


def test_fixes_are_deduplicated_and_evicted_from_state(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, vehicles.start_unique_fixes, "vehicle_positions"
    )
    job.run([report(0, trip_id="U"), report(0)])
    job.run([report(900, 0, trip_id="A"), report(900)])
    job.forget_last_commit()
    query = job.run([report(5000)])
    assert job.output("fix_time", "trip_id") == sorted(
        [(at(NOON + second), "T") for second in (0, 900, 5000)], key=repr
    )
    assert count_state_rows(query) == 1
    assert {name.split("/")[0] for name in support.parquet_file_mtimes(job.path)} == {
        "fix_date=2025-03-06"
    }


def test_late_report_does_not_overwrite_newer_position(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, vehicles.start_latest_positions, "vehicle_positions"
    )
    job.run([report(100, latitude="1")])
    job.run(
        [
            report(200, 50, latitude="2"),
            report(200, 900, latitude="3"),
            report(0, vehicle_id="W"),
        ]
    )
    job.forget_last_commit()
    job.run([])
    assert collect_sorted(
        vehicles.latest_positions(spark.read.parquet(job.path)),
        "vehicle_id",
        "latitude",
    ) == [("V", 1.0), ("W", 38.0)]


def test_late_report_merges_sessions_and_closed_sessions_are_evicted(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, vehicles.start_vehicle_sessions, "vehicle_positions"
    )
    job.run([report(0), report(1200)])
    job.run([report(1500, 600, trip_id="U"), report(1801)])
    query = job.run([report(9000, trip_id=None)])
    assert job.output("session_start", "session_end", "fixes", "trips") == [
        (at(NOON), at(NOON + 1200), 3, 2),
        (at(NOON + 1801), at(NOON + 1801), 1, 1),
    ]
    assert count_state_rows(query) == 2


def test_finalized_windows_are_emitted_without_draining(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, vehicles.start_route_activity, "vehicle_positions"
    )
    job.run([report(0, speed="2"), report(900, route_id="other")])
    job.run([report(900, 0, vehicle_id="W", speed="4")])
    job.run([report(9000)])
    assert [
        row
        for row in job.output("route_id", "reports", "vehicles", "mean_speed")
        if row[0] == "R"
    ] == [("R", 2, 2, 3.0)] * 3


def test_prediction_coverage_tolerates_lag_in_either_stream(spark, tmp_path):
    def make_prediction(second: int) -> dict:
        return {
            "trip_id": "T",
            "start_date": "20250306",
            "stop_sequence": 1,
            "arrival_time": NOON,
            "ingestion_time": at(NOON + second),
        }

    job = StreamHarness(
        spark,
        tmp_path,
        trips.start_prediction_coverage,
        "vehicle_positions",
        "trip_updates",
    )
    job.run(
        [report(0), report(0), report(4000), report(20_000)], [make_prediction(-91)]
    )
    job.run(
        [report(20_060)],
        [
            make_prediction(-90),
            make_prediction(90),
            make_prediction(90),
            make_prediction(91),
            make_prediction(30_000),
        ],
    )
    assert job.output("ingestion_time", "prediction_polls", "last_predicted_at") == [
        (at(NOON), 2, at(NOON + 90)),
        (at(NOON + 4000), 0, None),
    ]


def test_prediction_coverage_keeps_one_state_row_per_trip_and_time_bucket(
    spark, tmp_path
):
    seconds = range(780, 1021, 10)
    prediction = {
        "trip_id": "T",
        "start_date": "20250306",
        "stop_sequence": 1,
        "arrival_time": NOON,
    }
    job = StreamHarness(
        spark,
        tmp_path,
        trips.start_prediction_coverage,
        "vehicle_positions",
        "trip_updates",
    )
    query = job.run(
        list(map(report, seconds)),
        [prediction | {"ingestion_time": at(NOON + s)} for s in seconds],
    )
    assert count_state_rows(query) == 2
    control.drain(spark, job.checkpoint)
    job.run([], [])
    polls_in_window = {
        second: [other for other in seconds if abs(other - second) <= 90]
        for second in seconds
    }
    expected = [
        (at(NOON + second), len(polls), at(NOON + polls[-1]))
        for second, polls in polls_in_window.items()
    ]
    assert job.output(
        "ingestion_time", "prediction_polls", "last_predicted_at"
    ) == sorted(expected, key=repr)


def test_replay_cleans_up_staged_input(spark, odd, tmp_path):
    history_df = Lake(spark, odd).table("alerts")
    work_dirs = []

    def start(df, path, checkpoint, trigger):
        work_dirs.append(Path(urlparse(checkpoint).path).parent)
        return control.start_append_stream(df, path, checkpoint, trigger)

    replay(start, [history_df], "ingestion_time", f"{tmp_path}/copy", slices=1)
    assert (
        spark.read.parquet(f"{tmp_path}/copy").count()
        == history_df.dropna(subset="ingestion_time").count()
        > 0
    )
    assert [entry.name for entry in work_dirs[0].iterdir()] == ["checkpoint"]


@pytest.mark.parametrize("slices", [1, 5])
def test_results_are_independent_of_batch_boundaries(spark, odd, tmp_path, slices):
    lake = Lake(spark, odd)
    updates_df = lake.table("trip_updates")
    replay(
        partial(trips.start_late_run_alarms, calls=lake.calls),
        [updates_df],
        "ingestion_time",
        f"{tmp_path}/alarms",
        slices,
    )
    alarms_df = read_table(
        spark,
        f"{tmp_path}/alarms",
        trips.late_run_alarms(updates_df, lake.calls).schema,
    )
    assert_rows_equal(
        alarms_df,
        support.connect_duckdb(odd)
        .sql(sql.load_statement("stream_late_run_alarms"))
        .to_arrow_table(),
    )

    replay(
        feeds.start_alert_changes,
        [lake.table("feed_polls")],
        "fetched_at",
        f"{tmp_path}/changes",
        slices,
    )
    assert_rows_equal(
        read_table(spark, f"{tmp_path}/changes", feeds.ALERT_CHANGES_SCHEMA),
        brute_force.PollOracle(odd).stream_alert_changes(),
    )
