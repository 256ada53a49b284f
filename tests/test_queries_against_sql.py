"""Check that each query with a reference statement in a ``*_sql`` module returns the same columns and rows as DuckDB."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from lossbook.queries.catalog import QUERIES
from tests.support import (
    assert_same_table,
    create_large_book_session,
    get_physical_plan,
    run_sql,
)

STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if find_spec(f"{query.__module__}_sql")
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def submit_queries(
    request,
    test_func: Callable,
    session_factory: Callable[[], SparkSession],
    data_dir: str,
) -> Iterator[dict]:
    """Submit the queries for a test's selected cases and yield their futures, keyed by query name.

    The queries run concurrently because Spark jobs this small spend most of their time waiting.
    """

    def run_query(name: str) -> tuple[pa.Table, str]:
        result_df = QUERIES[name](session_factory(), data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def assert_matches_sql(future: Future, name: str, data_dir: str) -> None:
    actual_table, plan = future.result()
    assert actual_table.num_rows > 0
    assert_same_table(actual_table, run_sql(STATEMENTS[name], data_dir))
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def sample_runs(request, spark, sample_dir):
    yield from submit_queries(request, test_sample_book, spark.newSession, sample_dir)


@pytest.fixture(scope="module")
def awkward_runs(request, spark, awkward_dir):
    yield from submit_queries(
        request,
        test_awkward_book_as_if_large,
        lambda: create_large_book_session(spark),
        awkward_dir,
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_sample_book(sample_runs, sample_dir, name):
    assert_matches_sql(sample_runs[name], name, sample_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_awkward_book_as_if_large(awkward_runs, awkward_dir, name):
    assert_matches_sql(awkward_runs[name], name, awkward_dir)
