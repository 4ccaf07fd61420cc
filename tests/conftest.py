from __future__ import annotations

import os
from pathlib import Path

import pytest

from muletrace.session import build_session
from muletrace.sources.lake import Lake
from tests.awkward_inputs import write_edge_case_inputs
from tests.support import RATES, table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test in one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = build_session("muletrace-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_inputs(folder)
    return str(folder)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def fx_rates(spark):
    return table(spark, "currency string, to_usd double", *RATES.items())
