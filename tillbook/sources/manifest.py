"""Build manifests of a dataset's files, with sizes and record counts, to verify a delivery."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null, sum_or_zero
from tillbook.functions.csv_fields import has_content
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.sources.csv_folders import (
    extract_file_name,
    list_files,
    has_stripped_bom,
    logical_file_path,
    read_raw_lines,
    with_row_id,
)
from tillbook.sources.uploads import UPLOAD_KEYS


def build_upload_manifest(uploads: DataFrame) -> DataFrame:
    """Return each file's upload count and the timestamp, size and record count of its latest upload."""
    upload_stats = aggregate(
        uploads,
        UPLOAD_KEYS,
        size_bytes=sum_or_zero(F.octet_length("line") + 1),
        record_count=_file_record_count(),
    )
    return aggregate(
        upload_stats,
        ["file_name"],
        upload_count=F.count("*"),
        uploaded_at=F.max("uploaded_at"),
        size_bytes=F.max_by("size_bytes", "uploaded_at"),
        record_count=F.max_by("record_count", "uploaded_at"),
    )


def build_folder_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size in bytes and the record count of each CSV file in a folder.

    The header of a multipart staged file is counted once. Empty and header-only files are included; marker
    and checksum files are not.
    """
    lines = read_raw_lines(spark, folder)
    line_bytes = F.octet_length("line") + 1
    first_split_row = F.when(F.col("offset") == 0, F.col("row"))
    has_bom_only_header = has_stripped_bom() & ~F.min_by(
        has_content("line"), first_split_row
    )
    part_stats = aggregate(
        with_row_id(lines),
        ["path"],
        size=F.max("size"),
        after_first_line=F.sum(line_bytes) - F.min_by(line_bytes, first_split_row),
        records=F.when(has_bom_only_header, F.count_if(has_content("line"))).otherwise(
            _file_record_count()
        ),
    )
    first_line_bytes = F.min_by(
        F.col("size") - F.col("after_first_line"),
        F.when(all_not_null("size"), F.col("path")),
    )
    return aggregate(
        union_by_name([part_stats, list_files(lines)]).withColumn(
            "place", logical_file_path("path")
        ),
        [extract_file_name("path").alias("file_name"), "place"],
        size_bytes=sum_or_zero("after_first_line") + F.zeroifnull(first_line_bytes),
        record_count=sum_or_zero("records"),
    ).drop("place")


def _file_record_count() -> Column:
    return F.greatest(F.count_if(has_content("line")) - 1, F.lit(0))
