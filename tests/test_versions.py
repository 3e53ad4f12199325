"""Tests for publishing, reading and rolling back lake versions."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from layover import schemas
from layover.lake import Lake
from layover.plans import publishing
from layover.sinks import versions as module
from layover.sinks.folders import HadoopPath
from layover.sinks.versions import ConcurrentWriteError, VersionedLake
from tests import support
from tests.support import at, stopping, collect_sorted

ID_SCHEMA = StructType().add("id", "long")


@pytest.fixture
def versions(spark, tmp_path) -> VersionedLake:
    return VersionedLake(spark, str(tmp_path / "lake"))


def make_batch_writer(spark, row_id: int):
    """Return a batch writer that writes one row to each of two tables."""
    return lambda path_for: [
        spark.range(row_id, row_id + 1).write.parquet(path_for(table))
        for table in ("a", "deep/b")
    ]


def seen(versions: VersionedLake, version: int | None = None) -> list[int]:
    """Return the row IDs visible to a new reader, asserting that both tables match."""
    snapshot = VersionedLake(versions.root.spark, versions.root.uri).at(version)
    rows_a, rows_b = (
        collect_sorted(snapshot.read(table, ID_SCHEMA)) for table in ("a", "deep/b")
    )
    assert rows_a == rows_b
    return [row_id for (row_id,) in rows_a]


def test_published_versions_are_immutable(spark, versions):
    assert [
        versions.publish(name, make_batch_writer(spark, n))
        for n, name in enumerate(["x", "y", "x", "z"])
    ] == [1, 2, 2, 3]
    mtimes_before = support.parquet_file_mtimes(versions.root.uri)
    assert [
        versions.roll_back("y"),
        versions.roll_back("y"),
        versions.publish("y", make_batch_writer(spark, 4)),
    ] == [4, 4, 5]
    assert [seen(versions, version) for version in range(6)] == [
        [],
        [0],
        [0, 1],
        [0, 1, 3],
        [0, 3],
        [0, 3, 4],
    ]
    assert (
        mtimes_before.items() <= support.parquet_file_mtimes(versions.root.uri).items()
    )
    with pytest.raises(ValueError, match="no version 6"):
        versions.at(6)
    with pytest.raises(ValueError, match="no version has"):
        versions.roll_back("unknown")


def test_batch_is_invisible_until_commit_file_is_created(spark, versions, monkeypatch):
    visible_before_commit = []
    original_create = HadoopPath.create

    def create_spy(file: HadoopPath, text: str) -> bool:
        visible_before_commit.append(seen(versions))
        return original_create(file, text)

    monkeypatch.setattr(HadoopPath, "create", create_spy)
    monkeypatch.delattr(HadoopPath, "move_into")
    for row_id in range(2):
        versions.publish(str(row_id), make_batch_writer(spark, row_id))
    assert visible_before_commit == [[], [0]] and seen(versions) == [0, 1]


def test_interrupted_commits_are_not_visible(spark, versions, tmp_path):
    with stopping(HadoopPath, "create"):
        versions.publish("x", make_batch_writer(spark, 1))
    (tmp_path / "lake/_versions/0000000001.0.json").write_text(
        '[{"version": 1, "batch": {"na'
    )
    assert versions.log() == [] and seen(versions) == []
    assert versions.publish("x", make_batch_writer(spark, 2)) == 1 and seen(
        versions
    ) == [2]


def test_conflicting_concurrent_write_raises_and_is_not_visible(spark, versions):
    def write_with_conflict(path_for):
        make_batch_writer(spark, 1)(path_for)
        VersionedLake(spark, versions.root.uri).publish(
            "quick", make_batch_writer(spark, 2)
        )

    with pytest.raises(ConcurrentWriteError):
        versions.publish("slow", write_with_conflict)
    assert seen(versions) == [2]


def test_long_commit_log_is_read_from_checkpoints(spark, versions, monkeypatch):
    monkeypatch.setattr(module, "RECAP_EVERY", 10)
    for number in range(32):
        versions.publish(str(number), lambda _: None, {"number": number})
    read_uris, original_read = [], HadoopPath.read
    monkeypatch.setattr(
        HadoopPath,
        "read",
        lambda file: read_uris.append(file.uri) or original_read(file),
    )
    assert [
        batch.notes["number"]
        for batch in VersionedLake(spark, versions.root.uri).at().batches
    ] == list(range(32))
    assert len(read_uris) == 5


def test_unversioned_tables_are_registered_in_place_and_not_shadowed(
    spark, versions, odd
):
    with pytest.raises(ValueError, match="without versions"):
        VersionedLake(spark, odd).publish("x", make_batch_writer(spark, 1))
    publishing.adopt(versions, "history", Lake(spark, odd), ["alerts", "agency"])
    assert support.parquet_file_mtimes(versions.root.uri) == {}
    lake = Lake(spark, versions.root.uri)
    assert collect_sorted(lake.table("alerts")) == collect_sorted(
        Lake(spark, odd).table("alerts")
    )
    assert not lake.has("agency") and lake.table("agency").isEmpty()


def test_rows_round_trip_and_reader_stays_pinned_to_its_version(spark, versions):
    rows = [
        {"header": header, "start": start, "ingestion_time": at(second)}
        for header, start, second in (
            (None, None, 0),
            ("", 0, 86_399.999999),
            ("", 0, 86_399.999999),
            ("x", 1, 86_400),
        )
    ]
    feeds = {feed: support.make_df(spark, feed, rows) for feed in schemas.FEED_SCHEMAS}
    assert publishing.get_ingestion_dates(feeds) == [date(1970, 1, 1), date(1970, 1, 2)]
    publishing.publish_date(versions, feeds, date(1970, 1, 1))
    pinned_lake = Lake(spark, versions.root.uri)
    publishing.publish_date(versions, feeds, date(1970, 1, 2))
    for feed, input_df in feeds.items():
        assert pinned_lake.table(feed).count() == 3
        assert collect_sorted(
            Lake(spark, versions.root.uri).table(feed)
        ) == collect_sorted(input_df)


def test_feed_history_deduplicates_polls_across_batches(spark, versions):
    def publish(name: str, *seconds: int) -> None:
        alerts_df = support.make_df(
            spark, "alerts", [{"ingestion_time": at(second)} for second in seconds]
        )
        versions.publish(
            name,
            lambda path_for: alerts_df.write.parquet(path_for("realtime_gtfs/alerts")),
        )

    publish("x", 1, 2, 2, 9)
    publish("y", 2, 3)
    versions.roll_back("x")
    publish("x", 3)
    history_df = (
        publishing.get_feed_history(versions)
        .filter("table_name = 'alerts'")
        .drop("table_name")
    )
    assert collect_sorted(history_df) == [
        (1, "x", 4, 3, at(9)),
        (2, "y", 6, 4, at(9)),
        (3, "x", 2, 2, at(3)),
        (4, "x", 3, 2, at(3)),
    ]


def test_publish_dates_writes_in_one_pass_and_commits_each_date_once(spark, versions):
    rows = [{"ingestion_time": at(86_400 * day)} for day in range(12)]
    feeds = {"alerts": support.make_df(spark, "alerts", rows)}
    days = publishing.get_ingestion_dates(feeds)
    tracker = spark.sparkContext.statusTracker()
    with stopping(HadoopPath, "create", after=2):
        publishing.publish_dates(versions, feeds, days)
    assert Lake(spark, versions.root.uri).table("alerts").count() == 2

    job_ids_before = set(tracker.getJobIdsForGroup())
    assert (
        publishing.publish_dates(versions, feeds, days)
        == publishing.publish_dates(versions, feeds, days)
        == 12
    )
    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) <= 3
    assert [commit.batch.name for commit in versions.log()] == [
        day.isoformat() for day in days
    ]
    assert (
        Lake(spark, versions.root.uri, contents=versions.at(5)).table("alerts").count()
        == 5
    )
    assert collect_sorted(
        Lake(spark, versions.root.uri).table("alerts")
    ) == collect_sorted(feeds["alerts"])
