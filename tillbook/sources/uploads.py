"""Read records from the upload log (``schemas.UPLOADS``).

An upload consists of the lines sharing a ``file_name`` and ``uploaded_at``. Its first non-blank line is the
header and every later one is a record. A file's current version is its latest upload, even if empty.

The log is aggregated to one row per upload, and that small table is joined back to the lines.
The lines are never grouped or sorted by file, so a single large file is read with the same parallelism
as any other data of its size.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.csv_fields import has_content
from tillbook.functions.times import timestamp_literal
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.sources.binding import bind_columns, with_column_positions
from tillbook.storage.scratch import materialize

UPLOAD_KEYS = ["file_name", "uploaded_at"]

Version = Literal["current", "first"]
Transform = Callable[[DataFrame], DataFrame]


def extract_upload_headers(
    uploads: DataFrame,
    filter_uploads: Transform = lambda df: df,
    store: Transform = materialize,
) -> DataFrame:
    """Materialize one row per upload with its ``header`` and ``header_line_no`` (null for a blank upload).

    ``filter_uploads`` can restrict the uploads first. Uploads are listed from the key columns, and line 1 is
    read with a pushed-down filter. An upload's other lines are only scanned if line 1 is not its header.
    """
    keys = uploads.select(*UPLOAD_KEYS, "line_no")
    first_lines = uploads.filter((F.col("line_no") == 1) & has_content("line")).select(
        *keys.columns, "line"
    )
    # The list holds at most one line. Unlike min() on a string, collect_list avoids sort-based aggregation.
    header = F.get(F.collect_list("line"), 0)
    headers = aggregate(
        union_by_name([keys, first_lines]),
        UPLOAD_KEYS,
        header_line_no=F.when(header.isNotNull(), F.min("line_no")),
        header=header,
        settled=(F.min("line_no") == 1)
        & (header.isNotNull() | (F.max("line_no") == 1)),
    )
    headers = store(filter_uploads(headers))
    unresolved = headers.filter("NOT settled").select(UPLOAD_KEYS)
    if unresolved.isEmpty():
        return headers.drop("settled")
    header_line_no = F.min(F.when(has_content("line"), F.col("line_no")))
    header_keys = store(
        aggregate(
            uploads.join(unresolved, UPLOAD_KEYS), UPLOAD_KEYS, line_no=header_line_no
        )
    )
    resolved = uploads.join(header_keys, header_keys.columns).select(
        *header_keys.columns, "line"
    )
    resolved = unresolved.join(
        resolved.toDF(*UPLOAD_KEYS, "header_line_no", "header"), UPLOAD_KEYS, "left"
    )
    return store(headers.filter("settled").drop("settled").unionByName(resolved))


def select_file_version(df: DataFrame, version: Version = "current") -> DataFrame:
    """Given one row per upload, keep the latest or earliest upload of each file."""
    agg_func = {"current": F.max_by, "first": F.min_by}[version]
    upload_struct = F.struct(*[name for name in df.columns if name != "file_name"])
    selected = aggregate(
        df, ["file_name"], upload=agg_func(upload_struct, "uploaded_at")
    )
    return selected.select("file_name", "upload.*")


def get_file_headers(uploads: DataFrame, version: Version = "current") -> DataFrame:
    """Return the header row for the given version of each file, materialized for use in joins."""
    return extract_upload_headers(
        uploads, lambda headers: select_file_version(headers, version)
    )


def find_newer_uploads(
    uploads: DataFrame, processed: DataFrame, store: Transform = materialize
) -> DataFrame:
    """Return the header row of each file's latest upload, unless it or a newer one is in ``processed``."""

    def filter_newer(headers: DataFrame) -> DataFrame:
        processed_keys = processed.select(*UPLOAD_KEYS, F.lit(True).alias("held"))
        latest = F.max(
            F.struct("uploaded_at", "held", *headers.drop(*UPLOAD_KEYS).columns)
        )
        latest_uploads = aggregate(
            union_by_name([headers, processed_keys]), ["file_name"], latest=latest
        )
        return (
            latest_uploads.select("file_name", "latest.*")
            .filter("held IS NULL")
            .drop("held")
        )

    return extract_upload_headers(uploads, filter_newer, store)


def get_record_lines(uploads: DataFrame, headers: DataFrame) -> DataFrame:
    """Join ``uploads`` to ``headers`` and keep the non-blank lines after each header."""
    lines = uploads.filter(has_content("line")).join(headers, UPLOAD_KEYS)
    return lines.filter(F.col("line_no") > F.col("header_line_no"))


def parse_records(
    uploads: DataFrame, headers: DataFrame, schema: StructType
) -> DataFrame:
    """Parse the output of ``get_record_lines``, adding ``fields``, the typed columns and their raw text."""
    return bind_columns(
        get_record_lines(uploads, with_column_positions(headers, schema)), schema
    )


def read_records(
    uploads: DataFrame, schema: StructType, version: Version = "current"
) -> DataFrame:
    """Return the typed records for the given version of each file, with ``file_name`` and ``uploaded_at``."""
    records = parse_records(uploads, get_file_headers(uploads, version), schema)
    return records.select(*UPLOAD_KEYS, *schema.names)


def split_deliveries(
    uploads: DataFrame, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Split the log at the given upload times into consecutive deliveries of complete uploads."""
    for cutoff in sorted(cutoffs):
        before_cutoff = F.col("uploaded_at") < timestamp_literal(cutoff)
        yield uploads.filter(before_cutoff)
        uploads = uploads.filter(~before_cutoff)
    yield uploads
