"""Row-level queries that apply the money and time expressions to the history tables."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions import money, times
from tillbook.operators.reshape import format_metrics
from tillbook.reports.definitions import SALES_KEYS, daily_sales
from tillbook.sources.tables import EVENTS, SALES


def line_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its unrounded ``amount`` (quantity times price)."""
    return SALES.history(spark, data_dir).withColumn("amount", money.line_amount())


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue report's transaction-level amounts, both unrounded and rounded to cents."""
    return line_amount(spark, data_dir).withColumn(
        "amount_rounded", money.round_money("amount")
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's unit price, both unrounded and rounded to cents as on an invoice."""
    rounded_price = money.round_money("price").alias("price_rounded")
    return SALES.history(spark, data_dir).select(
        "date", "product", "price", rounded_price
    )


def metric_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales report with its metrics formatted as plain decimal strings."""
    return format_metrics(daily_sales(SALES.history(spark, data_dir)), SALES_KEYS)


def epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp along with its Unix epoch seconds as a string."""
    seconds = times.epoch_seconds("timestamp").cast("string").alias("epoch_seconds")
    return EVENTS.history(spark, data_dir).select("user_id", "timestamp", seconds)
