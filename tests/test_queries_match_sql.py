"""Test that every query with a reference SQL statement returns the same rows as that statement."""

import re
from importlib import import_module

import pytest

from tallyhouse.queries import estimates
from tallyhouse.queries.catalog import find_queries
from tests.comparison import assert_matches_sql, get_physical_plan

QUERIES = find_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if query.__module__ != estimates.__name__
    and (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_without_cross_joins_or_python_udfs(
    spark, written_plans, any_dir, name
):
    result_df = QUERIES[name](spark, any_dir)
    for plan in (*written_plans, get_physical_plan(result_df)):
        assert not re.search(
            "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InArrow|InPandas", plan
        )
    assert_matches_sql(result_df, any_dir, STATEMENTS[name])
