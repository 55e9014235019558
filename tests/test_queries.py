"""Test queries end to end against equivalent SQL, or a brute-force version if there is no SQL."""

import pytest

from jobloom.catalog import discover_queries
from jobloom.sql import equivalent_sql
from tests.support import brute_force
from tests.support.plans import assert_no_slow_operators
from tests.support.tables import assert_matches_sql, assert_rows

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, tables, name):
    assert_no_slow_operators(assert_matches_sql(spark, tables, QUERIES[name]))


@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(spark, tables, name):
    result = QUERIES[name](spark, tables.path)
    assert_rows(result, getattr(brute_force, name)(tables))
    assert_no_slow_operators(result)


def test_only_estimates_and_models_lack_reference_implementations():
    unchecked_queries = set(QUERIES) - {*QUERIES_WITH_SQL, *QUERIES_WITH_BRUTE_FORCE}
    modules = {QUERIES[name].__module__ for name in unchecked_queries}
    assert all(
        m.startswith(("jobloom.models.", "jobloom.analytics.estimates"))
        for m in modules
    )


def test_reference_results_are_non_empty_on_edge_case_tables(odd_tables):
    for name in QUERIES_WITH_SQL:
        assert odd_tables.duckdb.execute(equivalent_sql(QUERIES[name])).fetchall(), name
    for name in QUERIES_WITH_BRUTE_FORCE:
        assert list(getattr(brute_force, name)(odd_tables)), name
