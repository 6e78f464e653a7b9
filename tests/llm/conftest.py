"""Shared Spark configuration for the corpus tests."""

import pytest

from tillbook.session import sql_settings


@pytest.fixture(scope="module", autouse=True)
def small_batches(spark):
    """Use few shuffle partitions for speed, and small Arrow batches so that groups span batch boundaries."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "700",
    }
    with sql_settings(spark, settings):
        yield
