"""Check each predefined query against its reference SQL, where available."""

import pytest

from tests.catalog import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = [query for query in discover_queries() if get_reference_sql(query)]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, get_reference_sql(query), data_dir)
    for slow_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert slow_operator not in get_physical_plan(result_df)
