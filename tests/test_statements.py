"""Compare the output of every report, job and stream with its reference DuckDB SQL statement."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelmart.registry import discover_queries
from reelmart.statements import get_sql_statement
from tests.support.results import assert_same_rows, run_duckdb_query

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_sql_statement(query)
}
TRAILING_ORDER_BY_PATTERN = re.compile(r"order by [^()]*\Z")


@pytest.fixture(scope="module")
def results(request, spark, any_tables):
    """Yield result futures for the selected queries, keyed by query name.

    The queries run concurrently because a single query underutilizes Spark.
    """
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_result_equals_its_statement
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, any_tables).toArrow(), QUERIES_WITH_SQL[name]
            )
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_equals_its_statement(results, any_tables, name):
    statement = get_sql_statement(QUERIES_WITH_SQL[name])
    check_row_order = bool(TRAILING_ORDER_BY_PATTERN.search(statement))
    assert_same_rows(
        results[name].result(), run_duckdb_query(any_tables, statement), check_row_order
    )
