"""Test physical plan properties that don't affect results but determine cost at scale."""

import re

import pytest

from jobloom.analytics import collection, market, pay
from jobloom.operators import details, records
from jobloom.operators.units import known_units
from jobloom.schemas import TABLE_SCHEMAS
from jobloom.sources.storage import checkpoint
from tests.support.plans import get_physical_plan, settings


@pytest.fixture
def scan(spark, odd_tables):
    """Yield a table reader that skips the initial repartition, as happens for large tables."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{odd_tables.path}/{name}.*"
        )


def test_pages_are_parsed_and_partially_aggregated_before_single_shuffle(scan):
    plan = get_physical_plan(
        details.get_latest_details(scan("detail_pages"), "description")
    )
    plan_nodes = re.findall("Exchange|partial_max_by|ArrowEvalPython|FileScan", plan)
    assert plan_nodes == ["Exchange", "partial_max_by", "ArrowEvalPython", "FileScan"]
    assert "PushedFilters: [IsNotNull(html)]" in plan


def test_filtering_records_does_not_reparse_lines(scan):
    plan = get_physical_plan(
        records.parse_valid_records(scan("shard_lines")).filter("job_url > keyword")
    )
    assert plan.count('{"values":[') == 1 and "Exchange" not in plan


def test_reports_prune_unused_columns(scan):
    postings = scan("job_postings")
    units = postings.selectExpr("country", "category", "keyword", "0 AS unit_idx")
    for report in (
        market.summarize_markets(postings),
        collection.compute_slice_balance(units, postings),
    ):
        schemas = re.findall("ReadSchema: .*", get_physical_plan(report))
        assert schemas and not any("description" in schema for schema in schemas)
