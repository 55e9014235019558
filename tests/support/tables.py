"""Helpers for reading Parquet tables without Spark and comparing query results."""

import math
import os
from datetime import UTC, datetime
from functools import cache, cached_property
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from jobloom.schemas import TABLE_SCHEMAS
from jobloom.sql import equivalent_sql


class Tables:
    def __init__(self, path):
        self.path = str(path)

    @cache
    def __getitem__(self, name):
        rows = pq.read_table(f"{self.path}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    @cached_property
    def duckdb(self):
        connection = duckdb.connect()
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{self.path}/{name}.parquet"))
        return connection


def require_data_folder(scale_factor="sf0.01"):
    """Return a dataset path under TEST_DATA_DIR, or skip the test if the variable is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def assert_rows(result_df, expected):
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = _sort_rows(result_df.collect())
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        is_match = len(row) == len(expected_row) and all(
            map(_is_close, row, expected_row)
        )
        assert is_match, f"\n{result_df.columns}\n   got {row}\nwanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(spark, tables, query):
    result_df = query(spark, tables.path)
    sql_result = tables.duckdb.execute(equivalent_sql(query))
    assert result_df.columns == [column[0] for column in sql_result.description]
    assert_rows(result_df, sql_result.fetchall())
    return result_df


def utc(value):
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_rows(rows):
    def non_float_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    return sorted((tuple(map(utc, row)) for row in rows), key=non_float_key)


def _is_close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b and type(a) is type(b)
