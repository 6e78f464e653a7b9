"""Approximate queries backed by sketches."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.session import sql_defaults
from tillbook.sinks.files import write_parquet
from tillbook.sketches.distinct import (
    SKETCH_AGGREGATION_SETTINGS,
    approx_device_counts,
    daily_audiences,
    estimate_reach_by_period,
)
from tillbook.sketches.distribution import amount_quantiles, find_heavy_hitters
from tillbook.sources.tables import EVENTS, SALES
from tillbook.storage.scratch import checkpoint, resolve_output_path


def approx_device_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device report with approximate user and session counts."""
    with sql_defaults(spark, SKETCH_AGGREGATION_SETTINGS):
        return checkpoint(approx_device_counts(EVENTS.history(spark, data_dir)))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily audience sketches and roll them up to estimate distinct users over longer periods."""
    folder = resolve_output_path(spark, output_dir, "daily_audiences")
    with sql_defaults(spark, SKETCH_AGGREGATION_SETTINGS):
        audiences = write_parquet(
            daily_audiences(EVENTS.history(spark, data_dir)), folder
        )
    return estimate_reach_by_period(audiences)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of transaction amounts per month and region."""
    return amount_quantiles(SALES.history(spark, data_dir))


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent users, sessions and pages in the event log, with approximate counts."""
    return find_heavy_hitters(
        EVENTS.history(spark, data_dir), ["user_id", "session_id", "page"], min_share
    )
