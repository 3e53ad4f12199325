"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from layover import schemas

INPUT_TABLES = [
    name
    for name in schemas.TABLE_SCHEMAS
    if name not in ("agency", "noaa_daily_weather")
]


def at(seconds: float) -> datetime:
    """Convert epoch seconds to a UTC datetime."""
    return datetime.fromtimestamp(seconds, UTC)


def parse_date(text: str) -> date | None:
    try:
        return date.fromisoformat(text) if len(text) == 8 and text.isdigit() else None
    except ValueError:
        return None


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    """Return the great-circle distance in metres between two (latitude, longitude) points."""
    (lat_a, lon_a), (lat_b, lon_b) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((lat_b - lat_a) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(haversine))


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named landing or raw table. Missing columns are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schemas.TABLE_SCHEMAS[name])
    )


def write_lake(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps in UTC regardless of the system time zone."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*[column.to_pylist() for column in table.columns]), key=repr)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function or method to crash after `after` calls, and assert that the block fails as a result."""
    original = getattr(owner, name)
    call_counter = count()

    def call_or_crash(*args, **kwargs):
        if next(call_counter) >= after:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException)
    ):
        patch.setattr(owner, name, call_or_crash)
        yield
    assert next(call_counter) > after


def parquet_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file visible to readers to its modification time."""
    visible_files = (
        path
        for path in Path(folder).rglob("*.parquet")
        if "/_" not in f"/{path.relative_to(folder)}"
    )
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns for path in visible_files
    }


def difference(actual: pa.Table, expected: pa.Table) -> str | None:
    """Describe the first mismatch between two tables, or return None. Ignores row order and floating-point noise."""
    if actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    if actual.num_rows != expected.num_rows:
        return f"{actual.num_rows} rows instead of {expected.num_rows}"
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(schema, key=lambda field: pa.types.is_floating(field.type))
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for field, actual_col, expected_col in zip(
        schema, actual.columns, expected.columns
    ):
        if pa.types.is_floating(field.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        matches = (
            matches & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
        )
        if not matches.all():
            row_index = int(np.argmin(matches))
            actual_row, expected_row = (
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            )
            return f"{field.name} differs: {actual_row} instead of {expected_row}"
    return None


def make_table_like(table: pa.Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the columns of `table`. Missing columns are null and extra keys are ignored."""
    return pa.Table.from_pylist(
        list(rows), pa.schema([field.with_nullable(True) for field in table.schema])
    )


def assert_rows_equal(df: DataFrame, expected: pa.Table | Iterable[Mapping]) -> None:
    actual = df.toArrow()
    assert (
        difference(
            actual,
            (
                expected
                if isinstance(expected, pa.Table)
                else make_table_like(actual, expected)
            ),
        )
        is None
    )


def make_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of the named landing or raw table."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), schemas.TABLE_SCHEMAS[name]
    )
