"""Launcher that stages uploads in shared storage, runs the reports and writes file manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import sum_or_zero
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import sort_rows
from tillbook.operators.reshape import from_rows, union_by_name, union_with_label
from tillbook.plans.batch import run_batch
from tillbook.reports.published import REPORTS
from tillbook.session import map_concurrently
from tillbook.sinks.files import write_csv
from tillbook.sources.manifest import build_folder_manifest
from tillbook.sources.staging import stage_uploads
from tillbook.sources.tables import EVENTS, SALES
from tillbook.storage import paths
from tillbook.storage.scratch import materialize


def launch(
    sales_uploads: DataFrame,
    event_uploads: DataFrame,
    staging_dir: str,
    output_dir: str,
    run_time: int | None = None,
) -> DataFrame:
    """Stage both datasets, run the reports on all staged files, and return per-folder counts.

    Returns one row per data or report ``folder`` with the ``file_count`` and ``record_count`` found
    in storage. Manifests are written under ``output_dir/listings``: one of the staged files before
    the reports run, and one of the published files afterwards.
    """
    spark = sales_uploads.sparkSession
    dataset_dirs = {
        dataset.name: paths.join(staging_dir, dataset.name)
        for dataset in (SALES, EVENTS)
    }
    report_dirs = {report.name: report.folder(output_dir) for report in REPORTS}

    uploads = {SALES.name: sales_uploads, EVENTS.name: event_uploads}
    map_concurrently(
        spark,
        lambda name: stage_uploads(uploads[name], dataset_dirs[name]),
        list(dataset_dirs),
    )
    staged_files = _list_files(
        spark, dataset_dirs, paths.join(output_dir, "listings", "staged")
    )

    run_batch(
        spark, dataset_dirs[SALES.name], dataset_dirs[EVENTS.name], output_dir, run_time
    )
    published_files = _list_files(
        spark, report_dirs, paths.join(output_dir, "listings", "published")
    )

    folders = from_rows(
        spark, [(name,) for name in (*dataset_dirs, *report_dirs)], "folder string"
    )
    return aggregate(
        union_by_name([folders, staged_files, published_files]),
        ["folder"],
        file_count=F.count("file_name"),
        record_count=sum_or_zero("record_count"),
    )


def _list_files(
    spark: SparkSession, folders: dict[str, str], manifest_path: str
) -> DataFrame:
    manifests = {
        name: build_folder_manifest(spark, folder) for name, folder in folders.items()
    }
    files = materialize(union_with_label("folder", manifests))
    write_csv(sort_rows(files, ["folder", "file_name"]), manifest_path)
    print(f"All files of {', '.join(folders)} are listed in {manifest_path}")
    return files
