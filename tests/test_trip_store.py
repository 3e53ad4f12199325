"""Tests for stop events and stop times bucketed by trip. See ``test_queries`` for delay checks across all dates."""

from datetime import date

import pytest

from layover.lake import Lake
from layover.plans.trip_store import TripStore
from layover.sinks.buckets import joining_in_place
from tests import support
from tests.support import collect_sorted

FIRST = date(2025, 3, 4)
SECOND = date(2025, 3, 10)


def test_writes_dates_incrementally_and_joins_without_shuffle(spark, odd, tmp_path):
    lake = Lake(spark, odd)
    root = str(tmp_path / "it's a store")
    TripStore(spark, root).write(lake, buckets=4, dates=[FIRST])
    first_date_mtimes = {
        name: mtime
        for name, mtime in support.parquet_file_mtimes(root).items()
        if str(FIRST) in name
    }
    for _ in range(2):
        TripStore(spark, root).write(lake, buckets=4, dates=[SECOND])
    assert (
        1 < len(first_date_mtimes) <= 4
        and first_date_mtimes.items() <= support.parquet_file_mtimes(root).items()
    )
    with pytest.raises(ValueError, match="laid out"):
        TripStore(spark, root).write(lake, buckets=5, dates=[SECOND])

    # Simulate another application that has the data files but no catalog entries.
    for table in spark.catalog.listTables(pattern="layover_*"):
        spark.sql(f"DROP TABLE {table.name}")
    store = TripStore(spark, root)
    with joining_in_place(spark):
        max_delay_df = (
            store.delays().groupBy("service_date", "trip_id").max("delay_seconds")
        )
        assert (
            "Exchange" not in support.get_physical_plan(max_delay_df)
            and support.get_physical_plan(max_delay_df).count("Bucketed: true") == 2
        )
        for dates in ([FIRST, SECOND], [SECOND]):
            expected_df = lake.delays.filter(lake.delays.service_date.isin(dates))
            assert (
                collect_sorted(store.delays(dates), *expected_df.columns)
                == collect_sorted(expected_df)
                != []
            )
