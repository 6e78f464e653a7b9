"""Totals and metric feeds derived from reports over the full history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.reshape import unpivot_metrics
from tillbook.reports import definitions
from tillbook.reports.definitions import (
    SALES_KEYS,
    daily_sales,
    aggregate_device_counts,
)
from tillbook.sources.tables import EVENTS, SALES


def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand totals of the daily sales report."""
    return definitions.sales_totals(daily_sales(SALES.history(spark, data_dir)))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand totals of the device report."""
    return definitions.event_totals(
        aggregate_device_counts(EVENTS.history(spark, data_dir))
    )


def combine_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the grand totals of both reports into a single typed row."""
    return definitions.grand_totals(
        daily_sales(SALES.history(spark, data_dir)),
        aggregate_device_counts(EVENTS.history(spark, data_dir)),
    )


def metrics_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot daily sales into string metric/value rows, in the format of the summary report."""
    return unpivot_metrics(daily_sales(SALES.history(spark, data_dir)), SALES_KEYS)
