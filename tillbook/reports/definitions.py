"""Report transformations. Nothing here reads, writes or triggers a Spark job.

No rows are filtered or cleaned: null keys form groups, duplicates are counted and strings are compared
exactly. Sums ignore nulls and return null if there are no non-null values.
"""

import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.functions.money import to_money_decimal, line_amount, round_money
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import unpivot_metrics, project, align_by_keys

SALES_KEYS = ("date", "region")
DEVICE_KEYS = ("device_type", "event_type")

# Summary metrics in published order, mapped to their source columns.
SUMMARY_METRICS = {
    "total_sales_quantity": "grand_total_quantity",
    "total_sales_revenue": "grand_total_revenue",
    "total_user_events": "grand_total_events",
    "total_unique_users": "total_unique_users",
    "processing_timestamp": "run_time",
}


def aggregate_sales(
    sales: DataFrame, keys: Sequence[ColumnOrName] = SALES_KEYS, **more: Column
) -> DataFrame:
    """Aggregate quantity, unrounded revenue and transaction count per key. These measures are additive."""
    return aggregate(
        sales,
        keys,
        total_quantity=F.sum("quantity"),
        total_revenue=F.sum(line_amount()),
        transaction_count=F.count("*"),
        **more,
    )


def sales_merge_measures() -> dict[str, Column]:
    """Return the expressions that merge partial aggregates from ``aggregate_sales``."""
    return {
        "total_quantity": F.sum("total_quantity"),
        "total_revenue": F.sum("total_revenue"),
        "transaction_count": F.zeroifnull(F.sum("transaction_count")),
    }


def with_rounded_revenue(totals_df: DataFrame) -> DataFrame:
    """Round revenue from ``aggregate_sales`` to cents. Apply once, after the final aggregation."""
    return totals_df.withColumn("total_revenue", round_money("total_revenue"))


def daily_sales(
    sales: DataFrame, keys: Sequence[ColumnOrName] = SALES_KEYS
) -> DataFrame:
    """Aggregate quantity, revenue and transaction count by ``keys`` (date and region by default)."""
    return with_rounded_revenue(aggregate_sales(sales, keys))


def aggregate_device_counts(
    events: DataFrame, keys: Sequence[ColumnOrName] = DEVICE_KEYS
) -> DataFrame:
    """Count events and exact distinct users and sessions by ``keys`` (device and event type by default).

    The distinct counts shuffle by (key, id), so a skewed device type is spread across all tasks.
    """
    return aggregate(
        events,
        keys,
        event_count=F.count("*"),
        unique_users=F.count_distinct("user_id"),
        unique_sessions=F.count_distinct("session_id"),
    )


def count_events_by_id(
    events: DataFrame, keys: Sequence[str] = DEVICE_KEYS
) -> DataFrame:
    """Count events per key for each user ``id`` (``is_user``) and session ``id``, including null IDs.

    Unlike distinct counts, these rows can be merged across groups and deliveries.
    """
    ids_df = events.selectExpr(
        *keys, "stack(2, true, user_id, false, session_id) AS (is_user, id)"
    )
    return aggregate(ids_df, ids_df.columns, events=F.count("*"))


def device_count_measures() -> dict[str, Column]:
    """Return the device report's measures over ``count_events_by_id`` rows. IDs must be unique per group."""
    return {
        "event_count": F.expr("coalesce(sum(events) FILTER (WHERE is_user), 0)"),
        "unique_users": F.expr("count(id) FILTER (WHERE is_user)"),
        "unique_sessions": F.expr("count(id) FILTER (WHERE NOT is_user)"),
    }


def sales_totals(daily_sales_df: DataFrame) -> DataFrame:
    """Return the grand totals of the daily sales report as a single row.

    Revenue is the exact sum of the report's rounded amounts, so it reconciles with the report rather
    than the raw total. ``total_daily_records`` counts report rows, not days.
    """
    return aggregate(
        daily_sales_df,
        [],
        grand_total_quantity=F.sum("total_quantity"),
        grand_total_revenue=to_money_decimal(F.sum(to_money_decimal("total_revenue"))),
        total_daily_records=F.count("*"),
    )


def event_totals(device_counts_df: DataFrame) -> DataFrame:
    """Return the grand totals of the device report as a single row.

    ``total_unique_users`` sums the report's column, so a user counts once per device and event type.
    Use ``aggregate_device_counts(events, keys=[])`` for the overall distinct user count.
    """
    return aggregate(
        device_counts_df,
        [],
        grand_total_events=F.sum("event_count"),
        total_unique_users=F.sum("unique_users"),
    )


def grand_totals(daily_sales_df: DataFrame, device_counts_df: DataFrame) -> DataFrame:
    """Combine the totals of both reports into a single row."""
    return align_by_keys([sales_totals(daily_sales_df), event_totals(device_counts_df)])


def summary(
    daily_sales_df: DataFrame, device_counts_df: DataFrame, run_time: int | None = None
) -> DataFrame:
    """Return the five summary metrics as strings. ``run_time`` is in Unix seconds and defaults to now."""
    run_time = int(time.time()) if run_time is None else run_time
    totals_df = grand_totals(daily_sales_df, device_counts_df).withColumn(
        "run_time", F.lit(run_time)
    )
    return unpivot_metrics(project(totals_df, **SUMMARY_METRICS))
