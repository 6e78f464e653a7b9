"""Queries that publish the recurring reports."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.plans.batch import run_batch
from tillbook.plans.interactive import REPORT_PREVIEW_ROWS, run_all_phases
from tillbook.plans.launcher import launch
from tillbook.plans.report_run import ReportRun
from tillbook.plans.restart_drill import run_restart_drill
from tillbook.reports.definitions import (
    daily_sales,
    aggregate_device_counts,
    sales_totals,
    summary,
)
from tillbook.reports.published import SUMMARY_REPORT
from tillbook.sources.tables import EVENTS, SALES
from tillbook.storage import paths
from tillbook.storage.scratch import checkpoint, resolve_output_path

# 2024-01-01T00:00:00Z, fixed so that results are reproducible. Pass None to use the current time.
FIXED_RUN_TIME = 1_704_067_200


def daily_sales_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish quantity, revenue and transactions per day and region from the uploaded sales files."""
    with ReportRun(resolve_output_path(spark, output_dir)) as run:
        return run.publish_sales(SALES.records(spark, data_dir))


def device_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish event, user and session counts per device and event type from the uploaded event files."""
    with ReportRun(resolve_output_path(spark, output_dir)) as run:
        return run.publish_devices(EVENTS.records(spark, data_dir))


def summary_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: int | None = FIXED_RUN_TIME,
) -> DataFrame:
    """Publish the five summary metrics over all historical data."""
    daily_sales_df = daily_sales(SALES.history(spark, data_dir))
    device_counts_df = aggregate_device_counts(EVENTS.history(spark, data_dir))
    metrics = summary(daily_sales_df, device_counts_df, run_time)
    return SUMMARY_REPORT.publish(metrics, resolve_output_path(spark, output_dir))


def report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: int | None = FIXED_RUN_TIME,
) -> DataFrame:
    """Publish all three reports from the uploaded files, and return the published summary."""
    input_paths = SALES.uploads_path(data_dir), EVENTS.uploads_path(data_dir)
    return run_batch(
        spark,
        *input_paths,
        resolve_output_path(spark, output_dir),
        run_time,
        "upload-log",
    )


def cached_reuse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish historical daily sales and return the grand totals, scanning the input once."""
    with ReportRun(resolve_output_path(spark, output_dir)) as run:
        run.publish_sales(SALES.history(spark, data_dir))
        return checkpoint(sales_totals(run.daily))


def stage_and_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the uploads, publish the reports from them and return file and record counts per folder."""
    root_dir = resolve_output_path(spark, output_dir)
    uploads = SALES.uploads(spark, data_dir), EVENTS.uploads(spark, data_dir)
    return launch(
        *uploads, paths.join(root_dir, "data"), paths.join(root_dir, "reports")
    )


def report_previews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rows: int = REPORT_PREVIEW_ROWS,
) -> DataFrame:
    """Run each report phase on the historical data and return the sales and device previews."""
    history = SALES.history(spark, data_dir), EVENTS.history(spark, data_dir)
    return run_all_phases(*history, resolve_output_path(spark, output_dir), rows)


def report_rerun_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the published totals after a complete run, an interrupted run and a restart."""
    uploads = SALES.uploads(spark, data_dir), EVENTS.uploads(spark, data_dir)
    return run_restart_drill(*uploads, resolve_output_path(spark, output_dir))
