"""Helpers for time-based holdout splits and for reporting evaluation metrics."""

import json
import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layover.functions.values import ColumnOrName, to_column, is_in
from layover.sinks.folders import HadoopPath

log = logging.getLogger(__name__)

TEST_DAYS = 3


def get_last_days(
    df: DataFrame, date_col: ColumnOrName, num_days: int = TEST_DAYS
) -> list[date]:
    """Return the latest ``num_days`` distinct dates in the DataFrame."""
    return [
        row.day
        for row in df.select(to_column(date_col).alias("day"))
        .distinct()
        .orderBy(F.desc("day"))
        .take(num_days)
    ]


def in_last_days(
    df: DataFrame, date_col: ColumnOrName, num_days: int = TEST_DAYS
) -> Column:
    """Return whether ``date_col`` is one of the dates from :func:`get_last_days`."""
    return is_in(date_col, get_last_days(df, date_col, num_days))


def report(
    spark: SparkSession, model_path: str, metrics: Mapping[str, float | None]
) -> None:
    """Log a model's evaluation metrics and write them to ``report.json`` in the model folder."""
    log.info("model %s: %s", model_path, metrics)
    (HadoopPath(spark, model_path) / "report.json").touch(json.dumps(metrics) + "\n")
