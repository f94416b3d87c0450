"""Check each query's columns against the docs and, for exact queries, its result against reference SQL in DuckDB."""

import re
from pathlib import Path

import pytest

from tests.support import assert_matches_sql
from tollgauge import catalog

FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)

QUERY_GUIDE = Path(__file__).parents[1] / "docs" / "queries.md"
DOCUMENTED_COLUMNS = {
    name: re.findall(r"`(\w+)`", columns)
    for name, columns in re.findall(
        r"^### (\w+).*?^Columns: (.*?)\.$", QUERY_GUIDE.read_text(), re.M | re.S
    )
}


def test_every_query_is_documented():
    assert DOCUMENTED_COLUMNS.keys() == catalog.queries().keys()


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", catalog.list_queries_with_sql())
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result = catalog.queries()[name](spark, data_dir)
    assert_matches_sql(result, data_dir, catalog.expected_sql(name))
    assert result.columns == DOCUMENTED_COLUMNS[name]

    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", sorted(catalog.queries().keys() - catalog.list_queries_with_sql())
)
def test_query_without_sql_handles_edge_cases_and_empty_input(
    spark, request, name, folder
):
    result = catalog.queries()[name](spark, request.getfixturevalue(folder)).toArrow()
    assert result.column_names == DOCUMENTED_COLUMNS[name]
    assert all(value == value for row in result.to_pylist() for value in row.values())
