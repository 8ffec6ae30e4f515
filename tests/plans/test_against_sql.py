"""Tests that each query with a SQL equivalent returns exactly the same result as that SQL."""

from __future__ import annotations

import pytest

from tallyloom.plans import get_equivalent_sql, find_queries

QUERIES = {
    name: query for name, query in find_queries().items() if get_equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_typical_edge_case_and_empty_tables(
    compare_with_sql, name
):
    compare_with_sql(QUERIES[name])
