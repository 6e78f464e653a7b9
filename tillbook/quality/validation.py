"""Validation that quarantines invalid sales records and event files before they reach the reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.columns import all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.sinks.files import write_parquet
from tillbook.sources.binding import raw_column_name
from tillbook.sources.uploads import UPLOAD_KEYS, parse_records, get_file_headers
from tillbook.storage import paths
from tillbook.storage.scratch import materialize

# Sales columns required by the daily report, in validation order.
REQUIRED_SALES_COLUMNS = ("date", "region", "quantity", "price")

EVENT_VALIDATION_STATUSES = (
    "wrong_width",
    "bad_timestamp",
    "missing_label",
    "missing_id",
    "sound",
)


class ValidationResult(NamedTuple):
    """The clean and quarantined outputs written by a validation run."""

    clean: DataFrame
    quarantine: DataFrame


def validate_sales(uploads: DataFrame, output_path: str) -> ValidationResult:
    """Split the records of the current sales files into typed clean rows and rejected lines.

    A rejected line keeps its file name and line number; ``reason`` is the first check it failed. Both
    outputs are partitions of one write (``outcome=clean`` and ``outcome=quarantine``), so every record
    is parsed once and lands in exactly one of them, and a rerun overwrites them together.
    """
    checks = [F.when(_has_wrong_field_count(), "field_count")]
    for name in REQUIRED_SALES_COLUMNS:
        missing_check = F.when(F.col(raw_column_name(name)).isNull(), f"missing_{name}")
        checks.append(missing_check.when(F.col(name).isNull(), f"unreadable_{name}"))

    records_df = parse_records(uploads, get_file_headers(uploads), schemas.SALES)
    is_rejected = F.col("reason").isNotNull()
    validated_df = records_df.withColumn("reason", F.coalesce(*checks)).select(
        "file_name",
        "line_no",
        *schemas.SALES.names,
        "reason",
        F.when(is_rejected, F.col("line")).alias("line"),
        F.when(is_rejected, "quarantine").otherwise("clean").alias("outcome"),
    )
    stored_df = write_parquet(validated_df, output_path, partition_by=["outcome"])
    return ValidationResult(
        stored_df.filter("outcome = 'clean'").select(
            "file_name", "line_no", *schemas.SALES.names
        ),
        stored_df.filter("outcome = 'quarantine'").select(
            "file_name", "line_no", "reason", "line"
        ),
    )


def score_event_files(
    uploads: DataFrame, headers: DataFrame, min_valid_ratio: float = 0.9
) -> DataFrame:
    """Count each file's records by their first matching status in ``EVENT_VALIDATION_STATUSES``.

    A file is ``accepted`` if its fraction of valid (``sound``) records is at least ``min_valid_ratio``,
    or if it has no records.
    """
    conditions = [
        _has_wrong_field_count(),
        ~all_not_null("timestamp"),
        ~all_not_null("device_type", "event_type"),
        ~all_not_null("user_id", "session_id"),
        F.lit(True),
    ]
    status_index = F.coalesce(
        *[F.when(condition, i) for i, condition in enumerate(conditions)]
    )
    records_df = parse_records(uploads, headers, schemas.EVENTS)
    statuses_df = records_df.select("file_name", status_index.alias("class"))
    scores_df = aggregate(
        union_by_name([statuses_df, headers.select("file_name")]),
        ["file_name"],
        record_count=F.count("class"),
        **{
            status: F.count_if(F.col("class") == i)
            for i, status in enumerate(EVENT_VALIDATION_STATUSES)
        },
    )
    valid_ratio = F.coalesce(F.try_divide("sound", "record_count"), F.lit(1.0))
    return scores_df.withColumn("accepted", valid_ratio >= min_valid_ratio)


def validate_event_files(
    uploads: DataFrame, output_path: str, min_valid_ratio: float = 0.9
) -> tuple[DataFrame, ValidationResult]:
    """Score the current event files, and accept or quarantine each file as a whole.

    All records of accepted files are written as typed rows to ``output_path/clean``, and the raw lines
    of rejected files to ``output_path/quarantine``. Returns the scores and both outputs.
    """
    headers = get_file_headers(uploads)
    scores_df = score_event_files(uploads, headers, min_valid_ratio)
    files_df = materialize(headers.join(scores_df, "file_name"))

    clean_df = parse_records(uploads, files_df.filter("accepted"), schemas.EVENTS)
    quarantine_df = uploads.join(
        files_df.filter("NOT accepted"), UPLOAD_KEYS, "left_semi"
    )
    result = ValidationResult(
        write_parquet(
            clean_df.select("file_name", *schemas.EVENTS.names),
            paths.join(output_path, "clean"),
        ),
        write_parquet(quarantine_df, paths.join(output_path, "quarantine")),
    )
    return files_df.select(scores_df.columns), result


def _has_wrong_field_count() -> Column:
    return F.size("fields") != F.col("header_width")
