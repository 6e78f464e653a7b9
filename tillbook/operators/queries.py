"""Queries that apply individual report operators to the historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.columns import sum_or_zero
from tillbook.functions.money import revenue
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import top_n, sort_rows
from tillbook.operators.reshape import (
    from_rows,
    project,
    union_by_name,
    union_with_label,
)
from tillbook.reports.definitions import DEVICE_KEYS, SALES_KEYS, daily_sales
from tillbook.sources.tables import DATASETS, EVENTS, SALES

# Maps each event type emitted by the shop to its funnel stage.
_EVENT_STAGES = [
    ("sign_in", "account"),
    ("sign_out", "account"),
    ("view", "browse"),
    ("search", "browse"),
    ("tap", "engage"),
    ("scroll", "engage"),
    ("basket_add", "purchase"),
    ("buy", "purchase"),
]


def literal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events for every built-in or observed event type. Unknown types have a null ``stage``."""
    stage_lookup = from_rows(spark, _EVENT_STAGES, "event_type string, stage string")
    event_counts = aggregate(
        EVENTS.history(spark, data_dir), ["event_type"], events=F.count("*")
    )
    combined_df = union_by_name([stage_lookup, event_counts])
    return aggregate(
        combined_df,
        ["event_type"],
        stage=F.max("stage"),
        event_count=sum_or_zero("events"),
    )


def project_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four sales columns used by the reports, aliased to ledger-style names."""
    sales = SALES.history(spark, data_dir)
    return project(
        sales, sold_on="date", region="region", units="quantity", unit_price="price"
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset's history."""
    counts = {
        dataset.name: aggregate(
            dataset.history(spark, data_dir), [], row_count=F.count("*")
        )
        for dataset in DATASETS
    }
    return union_with_label("dataset", counts)


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per day and region."""
    return aggregate(
        SALES.history(spark, data_dir), SALES_KEYS, total_quantity=F.sum("quantity")
    )


def group_sum_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue (quantity times price) per day and region."""
    return aggregate(
        SALES.history(spark, data_dir), SALES_KEYS, total_revenue=revenue()
    )


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per device and event type, including rows with nulls."""
    return aggregate(
        EVENTS.history(spark, data_dir), DEVICE_KEYS, event_count=F.count("*")
    )


def group_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct user and session counts per device and event type."""
    return aggregate(
        EVENTS.history(spark, data_dir),
        DEVICE_KEYS,
        unique_users=F.count_distinct("user_id"),
        unique_sessions=F.count_distinct("session_id"),
    )


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all transactions by date and region, nulls first."""
    return sort_rows(SALES.history(spark, data_dir), SALES_KEYS)


def preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return the first rows of the daily sales report in a deterministic order."""
    return top_n(daily_sales(SALES.history(spark, data_dir)), SALES_KEYS, rows)
