"""Tests for ingesting the three GTFS Realtime feeds, using synthetic messages that include corrupt ones."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from layover import schemas
from layover.ingest import realtime, stages
from layover.sinks.tables import read_table
from layover.sources import gtfs_realtime, landing
from tests import support, wire
from tests.support import at, collect_sorted

NOW = 1_741_000_000


def polls(spark, feed: str, *payloads: bytes | None, status: int = 200):
    common = {
        "endpoint": "e",
        "feed": feed,
        "fetched_at": at(NOW + 0.9),
        "status_code": status,
    }
    return support.make_df(
        spark,
        "feed_polls",
        [
            common | {"payload_id": f"p{index}", "content": payload}
            for index, payload in enumerate(payloads)
        ],
    )


def rows(spark, feed: str, *entities: dict):
    return realtime.decode_to_raw_rows(polls(spark, feed, wire.feed(*entities)), feed)


def test_decodes_vehicle_position_from_literal_bytes(spark):
    payload = bytes.fromhex(
        "1217 0a0131 2212 1205 0d44e93342 2801 4207 0a05 6275732d37"
    )
    assert collect_sorted(
        realtime.decode_to_raw_rows(
            polls(spark, "vehicle_positions", payload), "vehicle_positions"
        )
    ) == [
        ("bus-7", None, None, "44.97779846191406", None, None, None, "1", at(NOW + 0.9))
    ]


def test_unset_vehicle_fields_are_null_and_explicit_zeros_are_preserved(spark):
    explicit = {"vehicle": {"id": ""}, "position": {"speed": 0.0}, "timestamp": 0}
    decoded = rows(
        spark,
        "vehicle_positions",
        {"vehicle": {}, "is_deleted": 1},
        {"vehicle": explicit},
        {"alert": {}},
    )
    assert collect_sorted(decoded, "vehicle_id", "speed", "timestamp") == [
        ("", "0.0", "0"),
        (None, None, None),
    ]


def test_unset_trip_fields_use_defaults_and_unset_stop_fields_are_null(spark):
    stop = {"arrival": {"delay": 30}, "departure": {"time": 0}, "relationship": 1}
    cancelled = {"trip": {"trip_id": "T", "relationship": 3}}
    decoded = rows(
        spark,
        "trip_updates",
        {"trip_update": {"stops": [stop]}},
        {"trip_update": cancelled},
    )
    assert collect_sorted(decoded.drop("ingestion_time")) == [
        ("", "", "", "", 0, None, None, None, 0, None)
    ]


def test_alerts_yield_one_row_per_informed_entity_or_one_if_empty(spark):
    spanish_first = {
        "translations": [
            {"text": "Desvío", "language": "es"},
            {"text": "Detour", "language": "en"},
        ]
    }
    alert = {
        "cause": 99,
        "header": spanish_first,
        "informed": [{"route_id": "A"}, {"route_id": "A"}, {}],
    }
    decoded = rows(
        spark, "alerts", {"alert": alert}, {"alert": {"header": {"translations": [{}]}}}
    )
    assert collect_sorted(
        decoded, "cause", "header", "description", "route_id", "stop_id"
    ) == [
        (99, "Desvío", None, "", ""),
        *[(99, "Desvío", None, "A", "")] * 2,
        (None, "", None, None, None),
    ]


def test_stages_serialize_nested_fields_as_json(spark, tmp_path):
    payload = wire.feed(
        {"id": "a", "alert": {"cause": 0, "informed": [{"stop_id": "S"}, {}]}},
        timestamp=NOW,
    )
    folder = support.write_lake(
        tmp_path, feed_polls=polls(spark, "alerts", payload).toArrow().to_pylist()
    )
    [(_, feed_time, count, entities)] = collect_sorted(
        stages.feed_decode(spark, folder)
    )
    alert = {"active_period": [], "informed_entity": [{"stop_id": "S"}, {}], "cause": 0}
    assert (feed_time, count, json.loads(entities)) == (
        NOW,
        1,
        [{"id": "a", "alert": alert, "bad": False}],
    )
    [(informed,)] = collect_sorted(
        stages.informed_entity_list(spark, folder), "informed"
    )
    assert json.loads(informed) == [
        {"agency_id": "", "route_id": "", "stop_id": stop} for stop in ("S", "")
    ]


BOUNDS = st.sampled_from([0, NOW - 9, NOW - 1, NOW, NOW + 1, NOW + 9])
PERIODS = st.lists(
    st.fixed_dictionaries({}, optional={"start": BOUNDS, "end": BOUNDS}), max_size=4
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(PERIODS, min_size=40, max_size=40))
def test_selects_first_active_period_with_latest_start(spark, alerts):
    expected = []
    for cause, periods in enumerate(alerts):
        bounds = [(period.get("start", 0), period.get("end", 0)) for period in periods]
        active = [
            (start, end)
            for start, end in bounds
            if start <= NOW and (end == 0 or NOW <= end)
        ]
        expected.append(
            (cause, *max(active, key=lambda period: period[0], default=(None, None)))
        )
    decoded = rows(
        spark,
        "alerts",
        *[
            {"alert": {"cause": cause, "periods": periods}}
            for cause, periods in enumerate(alerts)
        ],
    )
    assert collect_sorted(decoded, "cause", "start", "end") == sorted(
        expected, key=repr
    )


def test_quarantines_invalid_payloads_and_loads_valid_rows(spark, tmp_path):
    valid_entity = {"vehicle": {"vehicle": {"id": "V"}}}
    mixed = wire.feed(
        {"vehicle": {"vehicle": {"id": b"\xff"}}},
        valid_entity,
        {"vehicle": {"timestamp": 1 << 63}},
    )
    raw_polls = polls(spark, "vehicle_positions", mixed, mixed[:-1], b"", None).union(
        polls(spark, "vehicle_positions", wire.feed(valid_entity), status=503)
    )
    assert (
        realtime.load_feed(
            raw_polls,
            "vehicle_positions",
            f"{tmp_path}/table",
            quarantine=f"{tmp_path}/rejects",
        )
        == 1
    )
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/rejects"), "reason", "entity_indexes", "content"
    ) == [
        ("bad_entity", [0, 2], mixed),
        ("status", [-1], wire.feed(valid_entity)),
        ("undecodable", [-1], mixed[:-1]),
    ]


@pytest.mark.parametrize(
    ("feed", "files"), [("vehicle_positions", 1), ("trip_updates", 4), ("alerts", 1)]
)
def test_each_batch_appends_expected_file_count_with_fixed_schema(
    spark, tmp_path, feed, files
):
    payload = wire.feed(
        *[{"vehicle": {}, "trip_update": {"stops": [{}]}, "alert": {}}] * 20
    )
    for batch_count in (1, 2):
        realtime.load_feed(polls(spark, feed, *[payload] * 10), feed, str(tmp_path))
        assert len(support.parquet_file_mtimes(tmp_path)) == batch_count * files
    stored = spark.read.parquet(str(tmp_path))
    assert (stored.schema, stored.count()) == (schemas.FEED_SCHEMAS[feed], 400)


def test_empty_batch_writes_no_files(spark, tmp_path):
    assert (
        realtime.load_feed(
            polls(spark, "alerts", wire.feed(), b"<html>"),
            "alerts",
            f"{tmp_path}/alerts",
        )
        == 0
    )
    assert list(tmp_path.iterdir()) == []
    assert read_table(spark, f"{tmp_path}/alerts", schemas.ALERTS).count() == 0


def test_reads_protobuf_files_as_polls(spark, tmp_path):
    (tmp_path / "1.pb").write_bytes(wire.feed({"alert": {"cause": 2}}))
    (tmp_path / "notes.txt").write_text("not a poll")
    assert collect_sorted(
        realtime.decode_to_raw_rows(
            landing.read_feed_files(spark, str(tmp_path), "alerts"), "alerts"
        ),
        "cause",
    ) == [(2,)]


def test_feed_and_status_filters_are_pushed_down(spark, sample):
    plan = support.get_physical_plan(
        realtime.decode_to_raw_rows(
            spark.read.parquet(f"{sample}/feed_polls.parquet"), "alerts"
        )
    )
    assert "EqualTo(feed,alerts)" in plan and "EqualTo(status_code,200)" in plan


def test_unknown_feed_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown feed"):
        realtime.decode_to_raw_rows(polls(spark, "alerts"), "trams")


def test_batch_with_skewed_payload_sizes_is_split_by_bytes():
    large = bytes(gtfs_realtime.DECODE_CHUNK_BYTES // 2)
    payloads = [*[large] * 8, None, *[b"x"] * 1000]
    chunks = [
        chunk["content"].to_pylist()
        for chunk in gtfs_realtime._split_batch_by_bytes(
            pa.record_batch({"content": payloads})
        )
    ]
    assert [payload for chunk in chunks for payload in chunk] == payloads
    assert max(chunk.count(large) for chunk in chunks) == 2
