"""Scheduled batch job that reads sales and events and publishes the three reports."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.plans.report_run import run_reports
from tillbook.reports.published import REPORTS
from tillbook.session import map_concurrently
from tillbook.sources.csv_folders import read_csv, read_csv_by_header
from tillbook.sources.uploads import read_records
from tillbook.storage import paths


def _read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_upload_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_records(_read_parquet(spark, path, schemas.UPLOADS), schema)


# Reader for each supported input format.
READERS: dict[str, Callable[[SparkSession, str, StructType], DataFrame]] = {
    "csv": read_csv_by_header,
    "uniform-csv": read_csv,
    "upload-log": _read_upload_log,
    "parquet": _read_parquet,
}


def read_inputs(
    spark: SparkSession, sales_path: str, events_path: str, input_format: str
) -> list[DataFrame]:
    """Read sales and events with their schemas. ``input_format`` must be a key of ``READERS``."""
    inputs = [(sales_path, schemas.SALES), (events_path, schemas.EVENTS)]
    return map_concurrently(
        spark, lambda source: READERS[input_format](spark, *source), inputs
    )


def run_batch(
    spark: SparkSession,
    sales_path: str,
    events_path: str,
    output_dir: str,
    run_time: int | None = None,
    input_format: str = "csv",
) -> DataFrame:
    """Read both inputs, publish the reports, print the summary and elapsed time, and return the summary."""
    start_time = time.monotonic()
    for input_path in (sales_path, events_path):
        for report in REPORTS:
            paths.check_no_overlap(spark, input_path, report.folder(output_dir))
    sales, events = read_inputs(spark, sales_path, events_path, input_format)
    summary = run_reports(sales, events, output_dir, run_time)
    summary.show(truncate=False)
    print(
        f"Published {len(REPORTS)} reports to {output_dir} in {time.monotonic() - start_time:.1f} s"
    )
    return summary
