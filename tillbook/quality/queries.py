"""Data quality queries on the upload logs and history tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.reshape import union_by_name, union_with_label
from tillbook.quality.deliveries import (
    compute_arrival_delays,
    detect_header_drift,
    find_restated_sales,
)
from tillbook.quality.sales_history import compute_duplicate_impact, find_reporting_gaps
from tillbook.quality.validation import validate_event_files, validate_sales
from tillbook.quality.values import profile_columns, spellings, normalize_labels
from tillbook.reports.definitions import DEVICE_KEYS, daily_sales
from tillbook.sources.tables import DATASETS, EVENTS, SALES, for_both_datasets
from tillbook.storage.scratch import resolve_output_path


def sales_file_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid sales records and return quarantined ones with their file, line number and reason."""
    output_path = resolve_output_path(spark, output_dir, "screened_sales")
    return validate_sales(SALES.uploads(spark, data_dir), output_path).quarantine


def event_file_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_valid_ratio: float = 0.9,
) -> DataFrame:
    """Quarantine event files with too many invalid records and return quality scores for all files."""
    output_path = resolve_output_path(spark, output_dir, "screened_events")
    scores_df, _ = validate_event_files(
        EVENTS.uploads(spark, data_dir), output_path, min_valid_ratio
    )
    return scores_df


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every upload's header with the declared schema."""
    return for_both_datasets(
        spark, lambda d: detect_header_drift(d.uploads(spark, data_dir), d.schema)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record arrival delays in days for each dataset."""
    return for_both_datasets(
        spark,
        lambda d: compute_arrival_delays(d.records(spark, data_dir), d.time_column),
    )


def sales_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales report rows that changed because files were re-uploaded."""
    return find_restated_sales(SALES.uploads(spark, data_dir))


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history table column: row, null and distinct counts, skew and string lengths."""
    profiles = {
        d.history_table: profile_columns(d.history(spark, data_dir)) for d in DATASETS
    }
    return union_with_label("table_name", profiles)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List spelling variants of regions, device types and event types, which split report groups."""
    region_variants_df = spellings(SALES.history(spark, data_dir), ["region"])
    return union_by_name(
        [region_variants_df, spellings(EVENTS.history(spark, data_dir), DEVICE_KEYS)]
    )


def duplicate_sales_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate rows contribute to the daily sales report."""
    return compute_duplicate_impact(SALES.history(spark, data_dir))


def missing_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges in which a region reported no sales."""
    return find_reporting_gaps(SALES.history(spark, data_dir))


def clean_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily sales report after normalizing region labels and deduplicating rows."""
    return daily_sales(
        normalize_labels(SALES.history(spark, data_dir), "region").distinct()
    )
