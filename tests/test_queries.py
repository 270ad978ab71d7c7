"""Run every named query on sample data, edge cases with large-scale settings, and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from pricelake.queries import catalog
from tests.compare import assert_same_rows, connect_duckdb
from tests.conftest import LARGE_SCALE_SETTINGS

QUERIES = catalog()
TABLE_FIXTURES = ("sample_tables", "odd_tables", "empty_tables")
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since each is too small to use all available cores."""

    def run_query(name: str, tables: str, data_dir: str):
        session = spark.newSession()
        for setting, value in (
            LARGE_SCALE_SETTINGS.items() if tables == "odd_tables" else ()
        ):
            session.conf.set(setting, value)
        df = QUERIES[name](session, data_dir)
        return df.toArrow(), df._jdf.queryExecution().sparkPlan().toString()

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", TABLE_FIXTURES)
def test_query_runs_and_matches_reference_sql(request, results, name, tables):
    actual, plan = results[name, tables].result()
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]
    assert len(actual) or tables != "sample_tables"
    sql = getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
    if sql:
        assert_same_rows(
            actual,
            connect_duckdb(request.getfixturevalue(tables)).sql(sql).to_arrow_table(),
        )


def test_every_query_has_a_one_line_docstring():
    assert all(
        query.__doc__ and "\n" not in query.__doc__ for query in QUERIES.values()
    )
