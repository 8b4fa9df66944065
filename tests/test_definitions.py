"""Test each named query against its SQL definition."""

from functools import partial

import pytest

from hazelake.queries import named_queries, sql_definition
from hazelake.session import run_concurrently
from tests.comparing import assert_same_rows, run_sql, to_arrow_table

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if sql_definition(query)]
TABLES = ["small", "awkward", "empty"]


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def results(request, spark, small_dir, awkward_dir, empty_dir):
    """Return the query and reference SQL results for each dataset. Datasets run concurrently."""
    query = QUERIES[request.param]

    def run_query_and_sql(data_dir):
        return to_arrow_table(query(spark, data_dir)), run_sql(
            data_dir, sql_definition(query)
        )

    tasks = [
        partial(run_query_and_sql, data_dir)
        for data_dir in (small_dir, awkward_dir, empty_dir)
    ]
    return dict(zip(TABLES, run_concurrently(spark, tasks)))


@pytest.mark.parametrize("tables", TABLES)
def test_query_matches_sql_definition(results, tables):
    actual, expected = results[tables]
    assert expected.num_rows or tables != "awkward"
    assert_same_rows(actual, expected)
