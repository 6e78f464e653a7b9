"""Queries that publish a result and return the written data."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.reports.definitions import daily_sales, aggregate_device_counts
from tillbook.reports.published import DEVICE_REPORT, SALES_REPORT
from tillbook.sinks.event_export import export_events
from tillbook.sinks.warehouse import publish_table
from tillbook.sources.tables import EVENTS, SALES
from tillbook.storage.scratch import materialize, resolve_output_path


def csv_sink_single_file(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sales for the full history as a single sorted CSV file and read it back."""
    report_df = daily_sales(SALES.history(spark, data_dir))
    return SALES_REPORT.publish(report_df, resolve_output_path(spark, output_dir))


def csv_sink_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily sales from the original uploads, then overwrite them with the corrected report."""
    output_path = resolve_output_path(spark, output_dir)
    SALES_REPORT.publish(
        daily_sales(SALES.records(spark, data_dir, "first")), output_path
    )
    return SALES_REPORT.publish(
        daily_sales(SALES.records(spark, data_dir, "current")), output_path
    )


def read_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the full-history device report and read it back with its schema for downstream jobs."""
    report_df = aggregate_device_counts(EVENTS.history(spark, data_dir))
    return DEVICE_REPORT.publish(report_df, resolve_output_path(spark, output_dir))


def warehouse_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "daily_sales",
) -> DataFrame:
    """Publish daily sales for the full history as a catalog table, republish it and query it by name.

    The table is stored under ``output_dir``, which defaults to the session's warehouse directory.
    """
    report_df = materialize(daily_sales(SALES.history(spark, data_dir)))
    publish_table(report_df, table, output_dir)
    publish_table(report_df, table, output_dir)
    return spark.sql("SELECT * FROM IDENTIFIER(:table)", {"table": table})


def sorted_event_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full event log as CSV files, globally sorted by user and timestamp."""
    output_path = resolve_output_path(spark, output_dir, "event_export")
    return export_events(EVENTS.history(spark, data_dir), output_path)
