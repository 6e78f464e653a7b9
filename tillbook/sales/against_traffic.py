"""Comparisons of sales and web traffic. Each side is aggregated before the two are combined."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_event, all_not_null
from tillbook.functions.money import revenue
from tillbook.functions.text import is_product_page, extract_product
from tillbook.functions.times import to_calendar_date, period_start
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import align_by_keys
from tillbook.reports.definitions import daily_sales


def summarize_sales_and_traffic(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Compute key sales and traffic metrics per day. Rows without a date are grouped under null."""
    daily_users_df = aggregate(
        events,
        [to_calendar_date("timestamp").alias("date"), "user_id"],
        events=F.count("*"),
        bought=F.bool_or(is_event("buy")),
    )
    traffic_df = aggregate(
        daily_users_df,
        ["date"],
        event_count=F.sum("events"),
        unique_users=F.count("user_id"),
        buying_users=F.count_if(F.col("bought") & all_not_null("user_id")),
    )
    daily_df = align_by_keys([daily_sales(sales, ["date"]), traffic_df], ["date"])
    daily_df = daily_df.fillna(
        0, ["transaction_count", "event_count", "unique_users", "buying_users"]
    )
    return daily_df.withColumn(
        "revenue_per_user", F.try_divide("total_revenue", "unique_users")
    )


def compare_views_to_sales(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Compare monthly page views and sales per product, including products with only views or sales."""
    monthly_views_df = aggregate(
        events.filter(is_event("view") & all_not_null("timestamp") & is_product_page()),
        [period_start("timestamp", "month"), extract_product().alias("product")],
        view_count=F.count("*"),
        unique_viewers=F.count_distinct("user_id"),
    )
    monthly_sales_df = aggregate(
        sales.filter(all_not_null("date", "product")),
        [period_start("date", "month"), "product"],
        transaction_count=F.count("*"),
        total_revenue=revenue(),
    )
    combined_df = align_by_keys(
        [monthly_views_df, monthly_sales_df], ["month", "product"]
    )
    combined_df = combined_df.fillna(
        0, ["view_count", "unique_viewers", "transaction_count"]
    )
    return combined_df.withColumn(
        "sales_per_view", F.try_divide("transaction_count", "view_count")
    )
