"""Check every built-in query that has reference SQL against DuckDB's result."""

import pytest

from tests.compare import assert_same_rows
from tickwright.plans.catalog import all_queries, get_reference_sql


@pytest.mark.parametrize(
    "query", [query for query in all_queries().values() if get_reference_sql(query)]
)
def test_query_matches_reference_sql(market, query, result):
    expected = market.sql(get_reference_sql(query))
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
