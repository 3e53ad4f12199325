"""Tests for the multi-feed ingestion job and streaming forecasts. ``test_queries`` checks their full output."""

import json
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layover import schemas, sql
from layover.clean import predictions
from layover.ingest import polls
from layover.lake import Lake
from layover.models import arrival_forecasts
from layover.sinks.folders import HadoopPath
from layover.sinks.versions import VersionedLake
from layover.streaming import forecasts, ingestion, queries
from tests import brute_force, support
from tests.support import assert_rows_equal, stopping, collect_sorted
from tests.test_streaming import StreamHarness, make_alert_poll

# Forecast cases and their outcomes for the latest three service dates that have cases.
LIVE_CASES_SQL = """
SELECT service_date, trip_id, stop_sequence, c.ingested AS ingestion_time, feed_arrival,
    CASE WHEN e.ingested > c.ingested THEN arrival_s END AS outcome
FROM (
    SELECT service_date, trip_id, stop_sequence, ingested, max(arrival_s) AS feed_arrival FROM predictions
    GROUP BY ALL HAVING feed_arrival > epoch(ingested)
) c JOIN stop_events e USING (service_date, trip_id, stop_sequence)
QUALIFY dense_rank() OVER (ORDER BY service_date DESC) <= 3
"""


def count_last_batch_files(job: StreamHarness) -> dict[str, int]:
    batch = VersionedLake(job.spark, job.path).log()[-1].batch
    folders = [Path(job.path, table, folder) for table, folder in batch.folders.items()]
    return {
        folder.parent.name: len(support.parquet_file_mtimes(folder))
        for folder in folders
    }


def test_tables_quarantine_and_report_stay_consistent_across_restarts(
    spark, odd, tmp_path
):
    """Polls arrive out of order, one batch fails before it is published, and one is replayed after being published."""
    poll_rows = support.read_rows(odd, "feed_polls")
    oracle = brute_force.PollOracle(odd)
    job = StreamHarness(spark, tmp_path, ingestion.start, "feed_polls")
    job.run(poll_rows[::2] + [poll_rows[0] | {"payload_id": "stray", "feed": "Alerts"}])
    assert count_last_batch_files(job) == {
        "vehicle_positions": 1,
        "trip_updates": 4,
        "alerts": 1,
        "feed_polls": 1,
        "poll_accounts": 1,
    }
    first_report = collect_sorted(ingestion.report(spark, job.path))
    with stopping(HadoopPath, "create"):
        job.run(poll_rows[1::2])
    assert collect_sorted(ingestion.report(spark, job.path)) == first_report
    job.run()
    job.forget_last_commit()
    job.run()

    lake = Lake(spark, job.path)
    assert (
        len(lake.contents.batches) == 2
        and collect_sorted(ingestion.report(spark, job.path, version=1)) == first_report
    )
    assert_rows_equal(ingestion.report(spark, job.path), oracle.stream_ingest_report())
    for feed in schemas.FEED_SCHEMAS:
        assert_rows_equal(lake.table(feed), getattr(oracle, f"ingest_{feed}")())
    schema = StructType.fromDDL(
        "payload_id string, content binary, reason string, entity_indexes array<int>"
    )
    rejects = lake.contents.read(polls.QUARANTINE_TABLE, schema).withColumn(
        "entity_index", F.explode("entity_indexes")
    )
    assert_rows_equal(rejects.drop("entity_indexes"), oracle.feed_rejects())


def test_empty_tables_are_skipped_and_file_counts_are_configurable(spark, tmp_path):
    job = StreamHarness(
        spark, tmp_path, partial(ingestion.start, files={"alerts": 3}), "feed_polls"
    )
    job.run([make_alert_poll(0, **{f"alert{i}": "Detour" for i in range(30)})])
    assert count_last_batch_files(job) == {"alerts": 3, "poll_accounts": 1}
    job.run([make_alert_poll(60) | {"status_code": 503}])
    assert count_last_batch_files(job) == {"feed_polls": 1, "poll_accounts": 1}
    assert (
        Counter(name.split("/")[0] for name in support.parquet_file_mtimes(job.path))[
            "realtime_gtfs"
        ]
        == 3
    )
    with pytest.raises(ValueError, match="number of files"):
        polls.files_per_batch({"alert": 2})


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_forecasts_outperform_feed_and_prediction_intervals_are_calibrated(
    spark, request, tables, tmp_path, monkeypatch
):
    folder = request.getfixturevalue(tables)
    monkeypatch.setattr(
        queries, "work_folder", lambda _, purpose: f"{tmp_path}/{purpose}"
    )
    forecasts_df = queries.stream_arrival_forecasts(spark, folder)
    cases = (
        support.connect_duckdb(folder)
        .sql(sql.with_shared_ctes(LIVE_CASES_SQL))
        .to_arrow_table()
    )
    assert_rows_equal(
        forecasts_df.drop("forecast", "low", "high"), cases.drop_columns("outcome")
    )

    pdf, cases = (
        table.to_pandas().sort_values(list(arrival_forecasts.CASE))
        for table in (forecasts_df.toArrow(), cases)
    )
    assert pdf.forecast.between(pdf.low, pdf.high).all()
    pdf = pdf.assign(outcome=cases.outcome.to_numpy()).dropna()
    feed_mae = (pdf.feed_arrival - pdf.outcome).abs().mean()
    coverage = pdf.outcome.between(pdf.low, pdf.high).mean()
    assert (pdf.forecast - pdf.outcome).abs().mean() <= 0.85 * feed_mae
    assert 0.75 <= coverage <= 0.87 and (pdf.high - pdf.low).mean() <= 2.5 * feed_mae
    report = json.loads((tmp_path / "forecast-model/report.json").read_text())
    assert (report["feed_error"], report["coverage"]) == pytest.approx(
        (feed_mae, coverage)
    )


def test_forecasts_are_independent_of_future_rows_and_batch_boundaries(
    spark, odd, tmp_path
):
    lake = Lake(spark, odd)
    model_path = str(tmp_path / "model")
    train_updates = lake.table("trip_updates").filter("start_date < '20250310'")
    train_features = arrival_forecasts.with_features(
        arrival_forecasts.build_forecast_cases(train_updates), lake.calls
    )
    arrival_forecasts.fit(
        arrival_forecasts.with_outcomes(
            train_features, predictions.stop_events(train_updates)
        ),
        model_path,
    )

    live_rows = [
        row
        for row in support.read_rows(odd, "trip_updates")
        if row["start_date"] == "20250310"
    ]
    cutoff = sorted(row["ingestion_time"] for row in live_rows)[len(live_rows) // 2]
    job = StreamHarness(
        spark,
        tmp_path,
        partial(forecasts.start, calls=lake.calls, model=model_path),
        "trip_updates",
    )
    job.run([row for row in live_rows if row["ingestion_time"] < cutoff])
    job.forget_last_commit()
    job.run([row for row in live_rows if row["ingestion_time"] >= cutoff])
    cases = arrival_forecasts.build_forecast_cases(
        support.make_df(spark, "trip_updates", live_rows)
    )
    batch_features = arrival_forecasts.with_features(cases, lake.calls)
    assert (
        collect_sorted(forecasts.stored(spark, job.path))
        == collect_sorted(
            arrival_forecasts.predict_arrivals(batch_features, model_path)
        )
        != []
    )
