"""Compact an unpartitioned realtime table, which gains a few small files per poll, into large date-partitioned files."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layover.functions.times import utc_date
from layover.sinks.tables import replace_partitions


def compact(
    raw: DataFrame,
    path: str,
    dates: Iterable[date] | None = None,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Copy rows for the given UTC dates (default: all) into a table partitioned by ``ingestion_date``, and return it.

    Rows are unchanged. The file count scales with partition size, and a rerun overwrites only the dates it processes.
    """
    df = raw.withColumn("ingestion_date", utc_date("ingestion_time"))
    if dates is not None:
        df = df.filter(F.col("ingestion_date").isin(list(dates)))
    return replace_partitions(df, path, "ingestion_date", sort_by)
