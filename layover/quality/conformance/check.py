"""Run all conformance checks on the landed files."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.operators.frames import (
    Workspace,
    run_concurrently,
    materialized,
    union_all,
)
from layover.quality.conformance import cells, files, geometry, record_rules, relations
from layover.quality.conformance.findings import LOCATION_COLUMNS
from layover.sources import landing

# Rules for data that the specification only discourages, or that is implausible rather than invalid.
WARNING_RULES = (
    "unknown_file",
    "unknown_column",
    "padded_value",
    "unused_id",
    "no_service_day",
    "stop_at_origin",
    "trip_too_short",
    "travel_too_fast",
    "stop_far_from_shape",
)


def validate_snapshots(landed_files_df: DataFrame) -> DataFrame:
    """Validate every snapshot folder and return all findings."""
    snapshot_files_df = landing.snapshot_files(landed_files_df)
    with Workspace(landed_files_df.sparkSession) as workspace:
        parse_tasks = [
            partial(workspace.keep, parse(snapshot_files_df))
            for parse in (files.headers, files.records)
        ]
        return materialized(
            _run_checks(
                snapshot_files_df,
                *run_concurrently(landed_files_df.sparkSession, parse_tasks)
            )
        )


def _run_checks(
    snapshot_files_df: DataFrame, headers_df: DataFrame, records_df: DataFrame
) -> DataFrame:
    known_cells_df = cells.extract_known_cells(records_df)
    finding_dfs = [
        files.check_files(headers_df),
        record_rules.check_records(records_df),
        cells.check_values(known_cells_df),
        cells.check_id_references(known_cells_df),
        cells.check_duplicate_keys(records_df),
        relations.check_trips(records_df),
        relations.check_stations(records_df),
        relations.check_agencies(records_df),
        relations.check_frequencies(records_df),
        relations.check_timeframes(records_df),
        relations.check_networks(records_df, headers_df),
        relations.translation_findings(records_df),
        relations.stop_time_translation_findings(records_df),
        relations.continuous_stopping_findings(records_df),
        geometry.check_shapes(records_df),
        geometry.check_locations(snapshot_files_df, records_df),
        geometry.check_pathways(records_df),
    ]
    severity = F.when(F.col("rule").isin(*WARNING_RULES), "warning").otherwise("error")
    return union_all(finding_dfs).select(
        *LOCATION_COLUMNS, severity.alias("severity"), "rule", "field", "value"
    )
