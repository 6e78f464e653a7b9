"""Shared fixtures for the SparkSession and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(root / "checkpoints"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        # Use a time zone with daylight saving time, since results must not depend on it.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Thousands of queries run in this one session; their history would fill the default heap.
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.retainedJobs": "50",
        "spark.ui.retainedStages": "50",
        # With tables this small, query planning and code generation dominate the runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "1000",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Return data directories by name: sample data at three scale factors, edge cases, and empty tables."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        **{name: str(root / name) for name in ("sf0.001", "sf0.01", "sf0.1")},
        "awkward": awkward_data.write_edge_case_tables(
            tmp_path_factory.mktemp("awkward")
        ),
        "empty": awkward_data.write_tables(tmp_path_factory.mktemp("empty")),
    }
