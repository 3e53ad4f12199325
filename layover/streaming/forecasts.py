"""Correct streaming trip updates using a saved model of their prediction errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from layover.clean import predictions
from layover.models import arrival_forecasts
from layover.operators.snapshots import VersionedTable
from layover.session import joining_in_place, setting
from layover.sinks import tables
from layover.sinks.versions import TablePathResolver, VersionedLake
from layover.streaming import control
from layover.streaming.control import EVERY_MINUTE, Trigger

TABLE = "arrival_forecasts"
SCHEMA = (
    StructType()
    .add("service_date", "date")
    .add("trip_id", "string")
    .add("stop_sequence", "long")
    .add("ingestion_time", "timestamp")
    .add("feed_arrival", "long")
    .add("forecast", "long")
    .add("low", "long")
    .add("high", "long")
)

# A batch mostly covers one service date and its shuffle rows are small. This gives about 600,000 rows per write task.
BYTES_PER_WRITER = "16m"
_ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def start(
    trip_updates: DataFrame,
    calls: VersionedTable,
    model: str,
    path: str,
    checkpoint: str,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Score each forecast case and append the result, exactly once, to a table in the versioned lake at ``path``.

    A forecast depends only on its own poll, so the job is stateless and batches can split at any poll boundary.
    """

    def write_batch(batch: DataFrame, resolve_path: TablePathResolver) -> None:
        service_dates = predictions.with_service_date(
            batch.select("start_date").distinct()
        ).collect()
        features = arrival_forecasts.with_features(
            arrival_forecasts.build_forecast_cases(batch),
            calls.covering(day for (day,) in service_dates),
        )
        spark = batch.sparkSession
        future_arrivals = predictions.predictions(batch).filter(
            arrival_forecasts.is_future_arrival()
        )
        with joining_in_place(spark), setting(
            spark, _ADVISORY_PARTITION_SIZE_KEY, BYTES_PER_WRITER
        ):
            tables.append_partitioned(
                arrival_forecasts.predict_arrivals(features, model),
                resolve_path(TABLE),
                "service_date",
                future_arrivals,
            )

    return control.start_versioned_stream(
        trip_updates, write_batch, path, checkpoint, trigger
    )


def stored(spark: SparkSession, path: str) -> DataFrame:
    """Read all published forecasts."""
    return VersionedLake(spark, path).at().read(TABLE, SCHEMA)
