"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from saldo.session import local_mode_settings, start_session
from saldo.sources.scratch import Scratch
from saldo.sources.warehouse import Warehouse
from tests.awkward_tables import INPUT_TABLES, write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a session in UTC+05:45 to catch results that depend on the session time zone."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            **local_mode_settings(8),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class Datasets(dict):
    """Input directories by dataset name. Only the external datasets require TEST_DATA_DIR."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR does not name the folder of the given tables")
        scale_factor = {"small": "sf0.001", "medium": "sf0.01"}[name]
        return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> Datasets:
    """Provide external datasets in two sizes, a synthetic edge-case dataset and an empty one."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for table in INPUT_TABLES:
        write_table(empty_dir, table, [])
    return Datasets(awkward=str(edge_case_dir), empty=str(empty_dir))


@pytest.fixture
def scratch(spark: SparkSession) -> Iterator[Scratch]:
    with Scratch(spark) as space:
        yield space


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """Create a new warehouse with all of its tables empty."""
    return Warehouse(
        spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex}_"
    ).create()


@pytest.fixture
def inbox(tmp_path: Path) -> Path:
    """Create an empty landing directory for extract files."""
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"
