"""Tests comparing each query with its SQL or brute-force reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from layover import catalog, sql
from tests import brute_force, support

QUERIES = catalog.queries()
STAGES = catalog.queries("ingest.stages")

# Operators that process a whole table in one task or compute a Cartesian product. Global aggregates are allowed.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "Coalesce 1",
)

get_poll_oracle = cache(brute_force.PollOracle)


def build_cases(names) -> list[tuple[str, str]]:
    """Build (query, dataset) pairs. Stages share their code with the jobs, so they run only on the edge-case data."""
    return [
        (name, tables)
        for tables in ("odd", "sample")
        for name in names
        if tables == "odd" or name not in STAGES
    ]


@pytest.fixture(scope="module")
def folders(sample, odd, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": sample,
        "odd": odd,
        "empty": support.write_lake(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def written_plans():
    """Capture the physical plan of each table a query writes, keyed by path.

    The query's own plan shows only a scan of that table.
    """
    plans = {}
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(
        writer: DataFrameWriter, path: str, *args, **kwargs
    ) -> None:
        plans[path] = writer._df._jdf.queryExecution().sparkPlan().toString()
        original_write(writer, path, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, written_plans):
    """Yield futures for the rows and physical plan of each selected case.

    Cases run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name: str, tables: str) -> tuple[pa.Table, str]:
        result = QUERIES[name](spark, folders[tables])
        return result.toArrow(), support.get_physical_plan(result)

    items = request.session.items
    selected = [
        item.callspec.params
        for item in items
        if {"results", "tables"} <= set(item.fixturenames)
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query, *case)
        for case in dict.fromkeys(
            (params["name"], params["tables"]) for params in selected
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), build_cases(brute_force.QUERY_NAMES))
def test_query_matches_brute_force_reference(name, tables, results, folders):
    actual, _ = results[name, tables].result()
    expected = getattr(get_poll_oracle(folders[tables]), name)()
    assert expected
    assert support.difference(actual, support.make_table_like(actual, expected)) is None


@pytest.mark.parametrize(("name", "tables"), [(name, "odd") for name in QUERIES])
def test_query_returns_rows_and_avoids_unscalable_operators(name, tables, results):
    rows, plan = results[name, tables].result()
    assert rows.num_rows > 0
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []


@pytest.mark.parametrize(
    ("name", "tables"), [(name, "empty") for name in QUERIES if name not in STAGES]
)
def test_query_returns_no_rows_for_empty_tables(name, tables, results):
    rows, _ = results[name, tables].result()
    assert (
        rows["row_count"].to_pylist() == [0] * 12
        if name == "ingest_all_sources"
        else rows.num_rows == 0
    )


def test_write_plans_avoid_unscalable_operators(results, written_plans):
    for future in results.values():
        future.result()
    assert [
        (path, name)
        for path, plan in written_plans.items()
        for name in UNSCALABLE_OPERATORS
        if name in plan
    ] == []
