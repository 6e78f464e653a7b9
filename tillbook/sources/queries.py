"""Queries that stage, list and read the uploaded files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.csv_fields import strip_carriage_return
from tillbook.sinks.files import write_parquet
from tillbook.sources.csv_folders import read_csv_by_header, read_lines
from tillbook.sources.inference import infer_column_types
from tillbook.sources.manifest import build_upload_manifest
from tillbook.sources.mirror import mirror_folder, restore_files
from tillbook.sources.staging import stage_uploads
from tillbook.sources.tables import SALES, Dataset, for_both_datasets
from tillbook.sources.uploads import split_deliveries
from tillbook.storage import paths
from tillbook.storage.scratch import resolve_output_path


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the sales uploads as CSV files and read them back with the declared schema."""
    folder = resolve_output_path(spark, output_dir, SALES.name)
    stage_uploads(
        SALES.uploads(spark, data_dir), folder, [SALES.uploads_path(data_dir)]
    )
    return read_csv_by_header(spark, folder, SALES.schema)


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each current file, for comparison with the declared schema."""
    return for_both_datasets(
        spark, lambda dataset: infer_column_types(dataset.uploads(spark, data_dir))
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in both datasets with its upload count, size and record count."""
    return for_both_datasets(
        spark, lambda dataset: build_upload_manifest(dataset.uploads(spark, data_dir))
    )


def stage_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_delivery_from: date = date(2023, 12, 9),
) -> DataFrame:
    """Stage both datasets in two deliveries and return the non-blank lines of the staged files."""
    root = resolve_output_path(spark, output_dir)

    def stage_deliveries(dataset: Dataset) -> DataFrame:
        folder = paths.join(root, dataset.name)
        for delivery in split_deliveries(
            dataset.uploads(spark, data_dir), [second_delivery_from]
        ):
            stage_uploads(delivery, folder, [dataset.uploads_path(data_dir)])
        return read_lines(spark, folder)

    return for_both_datasets(spark, stage_deliveries).withColumn(
        "line", strip_carriage_return("line")
    )


def mirror_data_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_delivery_from: date = date(2023, 12, 9),
) -> DataFrame:
    """Mirror both datasets' files after each of two deliveries and return the final mirror listing."""
    root = resolve_output_path(spark, output_dir)

    def mirror_deliveries(dataset: Dataset) -> DataFrame:
        source, destination = (
            paths.join(root, subdir, dataset.name) for subdir in ("received", "mirror")
        )
        uploads = dataset.uploads(spark, data_dir)
        paths.check_no_input_overlap(uploads, destination)
        for delivery in split_deliveries(uploads, [second_delivery_from]):
            restore_files(delivery, source)
            files = mirror_folder(spark, source, destination)
        return files

    return write_parquet(
        for_both_datasets(spark, mirror_deliveries), paths.join(root, "mirror_listing")
    )
