"""Tests that each named query with reference SQL matches DuckDB's result for that SQL."""

import inspect

import pytest

from swipewatch.plans import named_queries
from tests.awkward import make_edge_case_tables
from tests.builders import assert_matches_sql, make_data_dir

QUERIES = named_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Spark and DuckDB sum logarithms in different orders, causing floating-point differences.
INEXACT_COLUMNS = ["spend_limit"]


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return make_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        QUERIES[name](spark, data_dir), SQL[name], data_dir, INEXACT_COLUMNS
    )
