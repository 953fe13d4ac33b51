"""Queries with reference SQL return the same rows as that SQL on sample, edge-case and empty data."""

from contextlib import nullcontext
from importlib import import_module

import pytest

from matchcast.sources.dataset import Dataset
from tests.support import (
    assert_rows_equal,
    planned_as_if_huge,
    run_queries_concurrently,
    run_duckdb_query,
)
from tests.worlds import write_dataset


def iter_sql_statements():
    for module_name in ("store", "crawl", "features", "reports", "serving", "streams"):
        queries = import_module(f"matchcast.queries.{module_name}")
        for name, statement in vars(
            import_module(f"matchcast.queries.{module_name}_sql")
        ).items():
            query = getattr(queries, name.lower(), None)
            if name.isupper() and callable(query):
                yield query, statement


SQL_STATEMENTS = dict(iter_sql_statements())


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return Dataset(spark, write_dataset({}, tmp_path_factory.mktemp("empty")))


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def tables(request):
    return request.param


@pytest.fixture(scope="module")
def data(request, tables):
    return request.getfixturevalue(tables)


@pytest.fixture(scope="module")
def rows_of(spark, tables, data):
    with planned_as_if_huge(spark) if tables == "odd" else nullcontext():
        return run_queries_concurrently(SQL_STATEMENTS, data)


@pytest.mark.parametrize("query", SQL_STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(tables, data, rows_of, query):
    actual = rows_of(query)
    expected = run_duckdb_query(data, SQL_STATEMENTS[query])
    assert expected or tables == "empty"
    assert [list(row) for row in actual[:1]] == [list(row) for row in expected[:1]]
    assert_rows_equal(actual, expected)
