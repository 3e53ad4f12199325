"""Tables bucketed by a key, so joins and aggregations on that key avoid a shuffle."""

import hashlib
import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from layover import session
from layover.sinks.folders import HadoopPath


class BucketedTable:
    """A partitioned Parquet table with one file per partition and bucket.

    Spark reads bucketing metadata only from its catalog. The layout is therefore stored alongside the data, and each
    session that opens the table registers it as an external table, under a name derived from its path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = HadoopPath(spark, path)
        self._layout_file = self.folder / "_layout.json"

    def replace_partitions(
        self,
        df: DataFrame,
        partition: str,
        key: str,
        num_buckets: int,
        sort_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the partitions present in ``df``. The first write defines the layout; later writes must match it.

        One task writes or reads each bucket, so set ``num_buckets`` to the parallelism the largest job needs.
        """
        columns = [
            f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema
        ]
        layout = {
            "columns": columns,
            "partition": partition,
            "key": key,
            "buckets": num_buckets,
            "order": [key, *sort_by],
        }
        if (
            not self._layout_file.create(json.dumps(layout))
            and self._layout() != layout
        ):
            raise ValueError(
                f"{self.folder.uri} is laid out as {self._layout()}, not as {layout}"
            )
        name = self._registered()
        df.repartition(num_buckets, key).select(
            *self.spark.table(name).columns
        ).write.insertInto(name, overwrite=True)

    def read(self) -> DataFrame:
        """Read the table through the catalog so Spark can use its bucketing."""
        return self.spark.table(self._registered())

    def _layout(self) -> dict:
        return json.loads(self._layout_file.read())

    def _registered(self) -> str:
        layout = self._layout()
        location = self.folder.qualified()
        name = (
            "layover_"
            + hashlib.sha256(f"{location} {layout}".encode()).hexdigest()[:24]
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} ({", ".join(layout["columns"])})
            USING parquet OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY ({layout["partition"]})
            CLUSTERED BY ({layout["key"]}) SORTED BY ({", ".join(layout["order"])}) INTO {layout["buckets"]} BUCKETS
            LOCATION '{escaped_location}'
            """)
        self.spark.catalog.recoverPartitions(name)
        return name


@contextmanager
def joining_in_place(spark: SparkSession) -> Iterator[None]:
    """Let joins in this block use bucketing on a subset of the join keys."""
    with session.setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        yield
