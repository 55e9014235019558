"""Shared fixtures: a local Spark session and datasets for end-to-end query tests."""

import os

import pytest

from jobloom.session import build_session
from jobloom.sources.data_folder import DataFolder
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import Tables, require_data_folder

# 'built' selects the generated edge-case tables. Other names are folders under TEST_DATA_DIR.
TABLE_SETS = os.environ.get("TEST_TABLE_SETS", "built,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return Tables(write_edge_case_tables(tmp_path_factory.mktemp("odd_tables")))


@pytest.fixture(scope="session", params=TABLE_SETS)
def tables(request):
    if request.param == "built":
        return request.getfixturevalue("odd_tables")
    return Tables(require_data_folder(request.param))


@pytest.fixture(scope="session")
def large_tables():
    return Tables(require_data_folder("sf0.1"))


@pytest.fixture
def folder(spark, tmp_path):
    return DataFolder(spark, str(tmp_path))
