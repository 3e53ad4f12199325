"""Deduplicate trip shapes like the other schedule tables, but using numeric comparisons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.clean.timetable import in_snapshots
from layover.functions.geo import is_valid_coordinate
from layover.functions.values import is_present
from layover.operators.ranking import first_per_key


def points(raw: DataFrame) -> DataFrame:
    """Return deduplicated shape points with their ``sequence`` and a valid ``latitude`` and ``longitude``."""
    column_mapping = {
        "shape_pt_sequence": "sequence",
        "shape_pt_lat": "latitude",
        "shape_pt_lon": "longitude",
    }
    rows_with_key = raw.withColumnsRenamed(column_mapping).dropna(
        subset=["shape_id", "sequence"]
    )
    sort_order = [F.asc_nulls_last("latitude"), F.asc_nulls_last("longitude")]
    deduplicated = first_per_key(
        rows_with_key, ["shape_id", "sequence", "partition_date"], sort_order
    )
    return in_snapshots(
        deduplicated.filter(is_valid_coordinate("latitude", "longitude"))
    )


def trip_shapes(raw: DataFrame) -> DataFrame:
    """Return one ``shape_id``, possibly null, per trip and snapshot."""
    rows_with_key = raw.filter(is_present("trip_id"))
    return in_snapshots(
        first_per_key(
            rows_with_key, ["trip_id", "partition_date"], [F.asc_nulls_last("shape_id")]
        )
    )
