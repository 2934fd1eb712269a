"""Shared fixtures. The session time zone is deliberately not UTC, since results must not depend on it."""

import os
from pathlib import Path

import pytest

from cardsift.session import build_session
from cardsift.sinks.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Compilation dominates the run time of thousands of tiny jobs, so use fast JIT and cache compiled code.
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir} {FAST_JIT_OPTIONS}",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.fresh(spark)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a data directory of small edge-case tables with ties, duplicates and invalid values."""
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd")))
