"""Reconciliation of the published reports against their inputs and each other.

The three reports are overwritten sequentially, so a failure can leave output from different runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TYPE, to_money_decimal
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import empty_dataframe, align_by_keys
from tillbook.reports.published import (
    DEVICE_REPORT,
    SALES_REPORT,
    SUMMARY_REPORT,
    Report,
)
from tillbook.storage import paths

# Maps each check name to its (expected, actual) total columns.
_CHECKS = {
    "sales_rows": ("input_sales", "sales_records"),
    "sales_quantity": ("input_quantity", "sales_quantity"),
    "event_rows": ("input_events", "event_records"),
    "summary_quantity": ("sales_quantity", "summary_quantity"),
    "summary_revenue": ("sales_revenue", "summary_revenue"),
    "summary_events": ("event_records", "summary_events"),
    "summary_users": ("event_users", "summary_users"),
}


def read_published_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row with the published sales and device report totals and four summary metrics.

    An unpublished report is treated as empty and has null totals.
    """

    def read_or_empty(report: Report) -> DataFrame:
        is_published = paths.exists(spark, report.folder(output_dir))
        return (
            report.read(spark, output_dir)
            if is_published
            else empty_dataframe(spark, report.schema)
        )

    def get_metric_value(metric: str) -> Column:
        return F.max(
            F.when(F.col("metric") == metric, F.col("value").try_cast(MONEY_TYPE))
        )

    sales_totals = aggregate(
        read_or_empty(SALES_REPORT),
        [],
        sales_records=F.sum("transaction_count"),
        sales_quantity=F.sum("total_quantity"),
        sales_revenue=F.sum(to_money_decimal("total_revenue")),
    )
    device_totals = aggregate(
        read_or_empty(DEVICE_REPORT),
        [],
        event_records=F.sum("event_count"),
        event_users=F.sum("unique_users"),
    )
    summary_totals = aggregate(
        read_or_empty(SUMMARY_REPORT),
        [],
        summary_quantity=get_metric_value("total_sales_quantity"),
        summary_revenue=get_metric_value("total_sales_revenue"),
        summary_events=get_metric_value("total_user_events"),
        summary_users=get_metric_value("total_unique_users"),
    )
    return align_by_keys([sales_totals, device_totals, summary_totals])


def reconcile(sales: DataFrame, events: DataFrame, output_dir: str) -> DataFrame:
    """Return one row per check with ``expected`` and ``actual`` totals and an ``ok`` flag for equality.

    All checks are reported, even if some fail. Null totals are treated as 0. Nothing is written.
    """
    totals = align_by_keys(
        [
            aggregate(
                sales, [], input_sales=F.count("*"), input_quantity=F.sum("quantity")
            ),
            aggregate(events, [], input_events=F.count("*")),
            read_published_totals(sales.sparkSession, output_dir),
        ]
    )
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            to_money_decimal(F.zeroifnull(expected)).alias("expected"),
            to_money_decimal(F.zeroifnull(actual)).alias("actual"),
        )
        for name, (expected, actual) in _CHECKS.items()
    ]
    results = totals.select(F.inline(F.array(*checks)))
    return results.withColumn("ok", F.col("expected") == F.col("actual"))
