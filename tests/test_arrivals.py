"""Tests for incremental raw-layer loads, tracked by a ledger of the time ranges already loaded."""

from collections import Counter
from datetime import UTC, datetime
from itertools import product

import pytest
from hypothesis import given, strategies

from layover import schemas, sql
from layover.ingest import layout, queries
from layover.lake import Lake
from layover.plans import arrivals, raw_layer
from layover.plans.arrivals import LoadSpan
from layover.sinks.folders import HadoopPath
from layover.sinks.versions import VersionedLake
from tests import brute_force, odd_lake, support
from tests.support import at, stopping, collect_sorted

END = datetime(2030, 1, 1, tzinfo=UTC)

# The target table and landing date of each row from the CSV files and weather responses.
LANDED_ROWS_SQL = """
SELECT parts[4][:-5], make_timestamp(epoch_us(modified_at))::DATE FROM csv_records
WHERE len(parts) = 4 AND parts[2] = 'gtfs' AND parts[3] LIKE 'GTFS%'
    AND regexp_full_match(parts[4], '(agency|stops|routes|trips|stop_times|calendar|calendar_dates)[.]txt')
UNION ALL SELECT 'weather', make_timestamp(epoch_us(modified_at))::DATE FROM csv_records
WHERE len(parts) = 3 AND parts[2] = 'weather' AND path LIKE '%.csv'
UNION ALL SELECT 'noaa_daily_weather', run_date FROM good_records WHERE run_date - request_date BETWEEN 1 AND 5
"""

instants = strategies.integers(0, 6).map(at)
stations = strategies.frozensets(strategies.sampled_from("abc"))
spans = strategies.builds(LoadSpan, instants, instants, stations, strategies.booleans())


def points(span: LoadSpan) -> list[tuple]:
    timestamps = [
        at(second) for second in range(6) if span.since <= at(second) < span.until
    ]
    return list(
        product(
            timestamps,
            [station for station in "abcd" if (station in span.stations) == span.only],
        )
    )


@given(spans, strategies.lists(spans, max_size=4))
def test_uncovered_spans_equal_requested_minus_loaded(requested, loaded):
    uncovered = [
        LoadSpan.of_note(span.as_note())
        for span in arrivals.find_uncovered_spans(requested, loaded)
    ]
    expected = set(points(requested)).difference(*map(points, loaded))
    assert sorted(point for span in uncovered for point in points(span)) == sorted(
        expected
    )
    assert all(map(points, uncovered))


def expected_growth(folder: str) -> list[tuple]:
    added = Counter(
        support.connect_duckdb(folder)
        .sql(sql.with_shared_ctes(LANDED_ROWS_SQL))
        .fetchall()
    )
    oracle = brute_force.PollOracle(folder)
    for feed in schemas.FEED_SCHEMAS:
        added.update(
            (layout.feed_table(feed), row["fetched_at"].date())
            for row in getattr(oracle, f"ingest_{feed}")()
        )
    totals = {
        key: sum(n for other, n in added.items() if other[0] == key[0] and other <= key)
        for key in added
    }
    return sorted(((*key, added[key], totals[key]) for key in added), key=repr)


def test_ingest_new_arrivals_counts_rows_added_per_date(spark, sample):
    assert collect_sorted(
        queries.ingest_new_arrivals(spark, sample)
    ) == expected_growth(sample)


def test_incremental_loads_match_full_load(spark, odd, tmp_path):
    """Loads run out of order, overlap, split the files and polls between them, crash, are rerun and are rolled back."""
    root = str(tmp_path / "runs")
    versioned_lake = VersionedLake(spark, str(tmp_path / "runs"))
    files_cutoff = at(1_741_000_029)
    polls_cutoff = at(1_741_737_240 + 39 * 9.75)
    assert (
        arrivals.load(spark, odd, root, polls_cutoff, END, [odd_lake.HOME_STATION]) == 1
    )
    assert {
        row[0] for row in collect_sorted(arrivals.compute_table_growth(spark, root))
    } == {
        layout.DAILY_WEATHER,
        *map(layout.feed_table, schemas.FEED_SCHEMAS),
    }
    with stopping(HadoopPath, "create"):
        arrivals.load(spark, odd, root, None, files_cutoff)
    assert arrivals.load(spark, odd, root, None, files_cutoff) == 2
    mtimes_before = support.parquet_file_mtimes(root)
    assert arrivals.load(spark, odd, root, None, files_cutoff) == 2
    assert (
        arrivals.load(spark, odd, root, polls_cutoff, END, [odd_lake.HOME_STATION]) == 2
    )
    assert support.parquet_file_mtimes(root) == mtimes_before
    assert arrivals.load(spark, odd, root, None, END) == 3
    versioned_lake.roll_back("arrivals-2")
    assert (
        arrivals.load(spark, odd, root, None, END)
        == arrivals.load(spark, odd, root, None, END)
        == 5
    )

    assert collect_sorted(
        arrivals.compute_table_growth(spark, root)
    ) == expected_growth(odd)
    raw_layer.load(Lake(spark, odd), f"{tmp_path}/whole", "all")
    incremental_lake = Lake(spark, root)
    full_lake = Lake(spark, f"{tmp_path}/whole")
    for table in (*schemas.FEED_SCHEMAS, layout.DAILY_WEATHER):
        assert collect_sorted(incremental_lake.table(table)) == collect_sorted(
            full_lake.table(table)
        )
    for table in (*schemas.SCHEDULE_SCHEMAS, layout.WEATHER):
        expected_df = layout.read_csv_table(
            spark, full_lake.path(table), layout.PARTITION_COLUMNS[table]
        )
        actual_df = incremental_lake.contents.read_text(
            table, layout.PARTITION_COLUMNS[table]
        )
        assert sorted(actual_df.columns) == sorted(expected_df.columns)
        assert collect_sorted(actual_df, *expected_df.columns) == collect_sorted(
            expected_df
        )
    assert collect_sorted(incremental_lake.archive_days) == collect_sorted(
        full_lake.archive_days
    )


def test_late_arrivals_are_loaded_once_even_if_range_is_reloaded(spark, odd, tmp_path):
    """A third of all polls, responses and files arrive after their time range has been loaded."""
    inputs = {name: support.read_rows(odd, name) for name in arrivals.LANDED_ID_COLUMNS}
    on_time_dir = support.write_lake(
        tmp_path / "early",
        **{name: rows[::3] + rows[1::3] for name, rows in inputs.items()},
    )
    root = str(tmp_path / "lake")
    full_growth = expected_growth(odd)
    assert arrivals.load_late_arrivals(spark, odd, root) == 0
    assert (
        arrivals.load(spark, on_time_dir, root, None, END)
        == arrivals.load(spark, odd, root, None, END)
        == 1
    )
    assert collect_sorted(arrivals.compute_table_growth(spark, root)) != full_growth
    assert (
        arrivals.load_late_arrivals(spark, on_time_dir, root)
        == arrivals.load_late_arrivals(spark, odd, root, END)
        == 1
    )
    assert (
        arrivals.load_late_arrivals(spark, odd, root)
        == arrivals.load_late_arrivals(spark, odd, root)
        == 2
    )
    assert collect_sorted(arrivals.compute_table_growth(spark, root)) == full_growth

    VersionedLake(spark, root).roll_back("arrivals-1")
    assert (
        arrivals.load(spark, odd, root, None, END)
        == arrivals.load_late_arrivals(spark, odd, root)
        == 4
    )
    assert collect_sorted(arrivals.compute_table_growth(spark, root)) == full_growth
    receipts_df = (
        VersionedLake(spark, root)
        .at()
        .read(arrivals.RECEIPTS_TABLE, arrivals.RECEIPT_SCHEMA)
    )
    assert dict(collect_sorted(receipts_df.groupBy("source").count())) == {
        name: len(rows) for name, rows in inputs.items()
    }


@given(strategies.lists(spans, max_size=4), instants)
def test_merged_spans_cover_exactly_the_loaded_ranges_since_cutoff(loaded, since):
    expected = {point for span in loaded for point in points(span) if point[0] >= since}
    assert sorted(
        point for span in arrivals._merge_spans(loaded, since) for point in points(span)
    ) == sorted(expected)


def test_load_pushes_down_time_range_and_station_filters(
    spark, odd, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setitem(
        raw_layer.JOBS,
        "daily_weather",
        lambda lake, _: plans.append(
            support.get_physical_plan(lake.table("weather_responses"))
        ),
    )
    since = datetime(2025, 3, 7, tzinfo=UTC)
    until = datetime(2025, 3, 8, tzinfo=UTC)
    arrivals.load(spark, odd, str(tmp_path), since, until, [odd_lake.HOME_STATION])
    pushed_filters = plans[0].split("PushedFilters")[1]
    assert all(
        fragment in pushed_filters
        for fragment in (
            "GreaterThanOrEqual(fetched_at",
            "LessThan(fetched_at",
            odd_lake.HOME_STATION,
        )
    )
    with pytest.raises(ValueError, match="earlier one first"):
        arrivals.load(spark, odd, str(tmp_path), until, since)
