"""Tests for compacting a lake's small batches into packs and listing obsolete folders."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from layover import cli, schemas
from layover.lake import Lake
from layover.plans import publishing, upkeep
from layover.sinks import packs
from layover.sinks.folders import HadoopPath
from layover.sinks.packs import ConcurrentWriteError, PackStore
from layover.sinks.versions import VersionedLake
from layover.streaming import ingestion
from tests import support
from tests.support import stopping, collect_sorted
from tests.test_versions import ID_SCHEMA, seen, make_batch_writer

TABLES = ("a", "deep/b")
ZERO_RETENTION = timedelta(0)


@pytest.fixture
def versions(spark, tmp_path) -> VersionedLake:
    return VersionedLake(spark, str(tmp_path / "lake"))


def publish(versions: VersionedLake, *batch_numbers: int) -> None:
    for batch_number in batch_numbers:
        versions.publish(
            str(batch_number), make_batch_writer(versions.root.spark, batch_number)
        )


def get_scanned_folders(
    versions: VersionedLake, version: int | None = None
) -> set[str]:
    files = [
        file
        for table in TABLES
        for file in versions.at(version).read(table, ID_SCHEMA).inputFiles()
    ]
    return {file.removeprefix("file://").rpartition("/")[0] for file in files}


def test_compaction_and_rollback_preserve_existing_versions(versions):
    publish(versions, 0, 1, 2)
    assert upkeep.pack(versions, TABLES) == dict.fromkeys(TABLES, 3)
    assert len(versions.at().read("a", ID_SCHEMA).inputFiles()) == 1
    assert upkeep.pack(versions, TABLES) == {}
    versions.roll_back("1")
    publish(versions, 3, 0)
    assert seen(versions) == [0, 2, 3]
    assert upkeep.pack(versions, TABLES) == dict.fromkeys(TABLES, 3)
    assert len(versions.at().read("a", ID_SCHEMA).inputFiles()) == 1
    assert [seen(versions, version) for version in range(6)] == [
        [],
        [0],
        [0, 1],
        [0, 1, 2],
        [0, 2],
        [0, 2, 3],
    ]
    assert "PushedFilters: [In(lake_batch" in support.get_physical_plan(
        versions.at(4).read("a", ID_SCHEMA)
    )


def test_compaction_skips_large_batches_and_merges_small_ones_to_target_size(
    spark, versions
):
    def make_random_id_writer(seed: int, num_rows: int):
        ids = spark.range(num_rows, numPartitions=1).selectExpr(
            f"xxhash64(id, {seed}) AS id"
        )
        return lambda get_path: ids.write.parquet(get_path("a"))

    for seed, num_rows in enumerate([20_000, *[3000] * 6]):
        versions.publish(str(seed), make_random_id_writer(seed, num_rows))
    before = collect_sorted(versions.at().read("a", ID_SCHEMA))
    assert upkeep.pack(versions, ["a"], file_bytes=100_000) == {"a": 6}
    stored = versions.at().read("a", ID_SCHEMA)
    assert len(stored.inputFiles()) == 3 and collect_sorted(stored) == before
    versions.publish("small", make_random_id_writer(9, 10))
    assert upkeep.pack(versions, ["a"], file_bytes=100_000) == {}


def test_compaction_splits_highly_compressed_batch_across_tasks(
    spark, versions, monkeypatch
):
    monkeypatch.setattr(packs, "ROWS_PER_FILE", 1000, raising=False)
    for name, num_rows in (("many", 5000), ("few", 10)):
        constant_df = spark.range(num_rows, numPartitions=1).selectExpr("7L AS id")
        versions.publish(
            name,
            lambda get_path, constant_df=constant_df: constant_df.write.parquet(
                get_path("a")
            ),
        )
    assert upkeep.pack(versions, ["a"]) == {"a": 2}
    files = versions.at().read("a", ID_SCHEMA).inputFiles()
    row_counts = [
        pq.read_metadata(file.removeprefix("file://")).num_rows for file in files
    ]
    assert sum(row_counts) == 5010 and max(row_counts) < 1500
    assert versions.at(1).read("a", ID_SCHEMA).count() == 5000


def test_interrupted_and_conflicting_compactions_are_invisible_to_readers(
    versions, tmp_path
):
    publish(versions, 0, 1)
    with stopping(HadoopPath, "create"):
        upkeep.pack(versions, ["a"])
    (tmp_path / "lake/_packs/a/index").mkdir()
    (tmp_path / "lake/_packs/a/index/0000000001.json").write_text('[{"id": "cut sh')
    stale_store = PackStore(versions.root, "a")
    batch_ids = versions.at().batch_ids("a")
    assert stale_store.packs == [] and seen(versions) == [0, 1]
    publish(versions, 2)
    assert upkeep.pack(versions, ["a"]) == {"a": 3}
    with pytest.raises(ConcurrentWriteError):
        stale_store.add(batch_ids)
    assert seen(versions) == [0, 1, 2]


def test_compaction_does_not_conflict_with_in_progress_write(spark, versions):
    def write_and_compact(get_path) -> None:
        make_batch_writer(spark, 2)(get_path)
        upkeep.pack(VersionedLake(spark, versions.root.uri), TABLES)

    publish(versions, 0, 1)
    assert versions.publish("2", write_and_compact) == 3 and seen(versions) == [0, 1, 2]


def test_compaction_rejects_partitioned_tables(spark, versions):
    df = spark.range(2).selectExpr("id", "id AS part")
    for name in "xy":
        versions.publish(
            name, lambda get_path: df.write.partitionBy("part").parquet(get_path("a"))
        )
    with pytest.raises(ValueError, match="only flat tables"):
        upkeep.pack(versions, ["a"])


def test_folders_are_obsolete_when_no_retained_version_reads_them(spark, versions):
    with stopping(HadoopPath, "create"):
        versions.publish("interrupted", make_batch_writer(spark, 9))
    publish(versions, 0, 1)
    upkeep.pack(versions, TABLES)
    versions.roll_back("1")
    publish(versions, 2)
    upkeep.pack(versions, TABLES)
    publish(versions, 3)
    all_folders = {
        str(file.parent) for file in Path(versions.root.uri).rglob("*.parquet")
    }
    for keep_from in (0, 2, 3, 5):
        referenced = set().union(
            *[get_scanned_folders(versions, version) for version in range(keep_from, 6)]
        )
        assert (
            set(upkeep.find_obsolete_folders(versions, keep_from, ZERO_RETENTION))
            == all_folders - referenced
        )
    assert upkeep.find_obsolete_folders(versions, 5) == []
    assert {
        str(file.parent) for file in Path(versions.root.uri).rglob("*.parquet")
    } == all_folders


def test_compaction_preserves_feed_tables_and_poll_audit_records(
    spark, odd, versions, capsys
):
    def collect_lake_contents() -> list:
        lake = Lake(spark, versions.root.uri)
        dfs = [
            *map(lake.table, schemas.FEED_SCHEMAS),
            ingestion.report(spark, versions.root.uri),
        ]
        return [
            collect_sorted(df) for df in (*dfs, publishing.get_feed_history(versions))
        ]

    raw_polls = Lake(spark, odd).table("feed_polls")
    for batch in (0, 1):
        publishing.publish_polls(
            versions,
            str(batch),
            raw_polls.filter(f"pmod(xxhash64(payload_id), 2) = {batch}"),
        )
    before = collect_lake_contents()
    cli.main(["pack", versions.root.uri])
    assert "poll_accounts: 2 batches" in capsys.readouterr().out
    assert collect_lake_contents() == before
    cli.main(["spent", versions.root.uri, "--longest-job", "0"])
    assert capsys.readouterr().out.count("poll_accounts/lake_batch=") == 2
