"""Shared test fixtures."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from daybrief.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a local session in a time zone whose DST gap (2024-03-10 02:00) falls within the sample data."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.ui.retainedExecutions": "1000000",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Create a directory of small tables with nulls, duplicates, ties and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    """Create a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
