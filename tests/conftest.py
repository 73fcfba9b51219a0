from __future__ import annotations

import pytest

from isotherm.session import build_session
from tests.networks import make_edge_case_network
from tests.support import data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession. Its time zone observes daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample():
    """Input directory of the smallest sample dataset."""
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Input directory of a small dataset of edge-case rows."""
    return write_inputs(tmp_path_factory.mktemp("awkward"), **make_edge_case_network())
