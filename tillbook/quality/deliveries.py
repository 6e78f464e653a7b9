"""Upload quality checks: header drift, late-arriving records and restated metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.csv_fields import column_names
from tillbook.functions.money import line_amount, round_money
from tillbook.functions.times import to_calendar_date
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import align_by_keys
from tillbook.reports.definitions import SALES_KEYS, aggregate_sales
from tillbook.sources.uploads import (
    UPLOAD_KEYS,
    parse_records,
    select_file_version,
    extract_upload_headers,
)
from tillbook.storage.scratch import materialize


def detect_header_drift(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Report missing, extra and reordered header columns for each upload, including superseded ones.

    Both lists are comma-separated: missing columns in schema order, extra columns in header order.
    """
    header_columns = F.coalesce(column_names("header"), F.array())
    headers = extract_upload_headers(uploads).withColumn("names", header_columns)
    expected_columns = F.lit(schema.names)

    def is_in_header(name: Column) -> Column:
        return F.array_contains("names", name)

    def is_in_schema(name: Column) -> Column:
        return name.isin(schema.names)

    extra_columns = F.filter("names", lambda name: ~is_in_schema(name) & (name != ""))
    return headers.select(
        *UPLOAD_KEYS,
        F.col("header").isNotNull().alias("has_header"),
        F.array_join(
            F.filter(expected_columns, lambda name: ~is_in_header(name)), ","
        ).alias("missing_columns"),
        F.array_join(extra_columns, ",").alias("extra_columns"),
        (
            F.filter("names", is_in_schema) != F.filter(expected_columns, is_in_header)
        ).alias("reordered"),
    )


def compute_arrival_delays(records: DataFrame, time_column: str) -> DataFrame:
    """Count records and files by the delay in days between record date and upload date.

    ``arrived_share`` is the cumulative fraction of dated records received within that delay, which
    indicates when a day's reports can be considered final. Undated records are grouped under a null delay.
    """
    delay_days = F.datediff(
        to_calendar_date("uploaded_at"), to_calendar_date(time_column)
    ).alias("delay_days")
    delay_counts = aggregate(
        records,
        [delay_days],
        record_count=F.count("*"),
        file_count=F.count_distinct("file_name"),
    )
    # The windows stay small because there is only one row per distinct delay.
    has_delay_days = F.col("delay_days").isNotNull()
    window = Window.partitionBy(has_delay_days)
    record_count = F.sum("record_count")
    cumulative_share = record_count.over(
        window.orderBy("delay_days")
    ) / record_count.over(window)
    return delay_counts.withColumn(
        "arrived_share", F.when(has_delay_days, cumulative_share)
    )


def find_restated_sales(uploads: DataFrame) -> DataFrame:
    """Return the daily sales rows that differ between the first and current file versions.

    ``change`` is added, removed or changed. Both versions are aggregated in a single pass, so a file
    uploaded only once is parsed once and counts towards both. Summation order can change the rounded
    revenue, so a checksum of the line amounts distinguishes floating-point error from a real change.
    """
    headers = extract_upload_headers(uploads)
    versions = [
        select_file_version(headers, "first").withColumn("old", F.lit(True)),
        select_file_version(headers, "current").withColumn("new", F.lit(True)),
    ]
    selected_headers = materialize(align_by_keys(versions, headers.columns))
    amount_checksum = F.sum(
        F.when(
            line_amount().isNotNull(), F.xxhash64(line_amount()).cast("decimal(20, 0)")
        )
    )
    records = parse_records(uploads, selected_headers, schemas.SALES)
    version_totals = aggregate_sales(
        records, [*SALES_KEYS, "old", "new"], amounts=amount_checksum
    )

    metric_columns = {
        "quantity": "total_quantity",
        "revenue": "total_revenue",
        "count": "transaction_count",
    }
    metric_exprs = {
        f"{version}_{metric}": F.sum(F.when(F.col(version), F.col(column)))
        for metric, column in metric_columns.items()
        for version in ("old", "new")
    }
    checksums_match = F.expr(
        "sum(amounts) FILTER (WHERE old) <=> sum(amounts) FILTER (WHERE new)"
    )
    comparison_df = aggregate(
        version_totals, SALES_KEYS, **metric_exprs, same_amounts=checksums_match
    )
    comparison_df = comparison_df.withColumns(
        {name: round_money(name) for name in ("old_revenue", "new_revenue")}
    )
    is_unchanged = {
        metric: F.col(f"old_{metric}").eqNullSafe(F.col(f"new_{metric}"))
        for metric in metric_columns
    }
    change_type = (
        F.when(F.col("old_count").isNull(), "added")
        .when(F.col("new_count").isNull(), "removed")
        .when(
            is_unchanged["quantity"]
            & is_unchanged["count"]
            & (is_unchanged["revenue"] | F.col("same_amounts")),
            None,
        )
        .otherwise("changed")
    )
    return comparison_df.select(
        *SALES_KEYS, change_type.alias("change"), *metric_exprs
    ).filter("change IS NOT NULL")
