"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from tallyhouse import Lake, create_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            # Use a time zone with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows_per_table=0)


@pytest.fixture(params=["sample", "awkward"])
def source_dir(request):
    if request.param == "sample":
        return str(request.getfixturevalue("data_dir") / "sf0.001")
    return request.getfixturevalue("awkward_dir")
