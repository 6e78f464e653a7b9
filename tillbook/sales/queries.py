"""Queries on the sales history."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sales.against_traffic import (
    summarize_sales_and_traffic,
    compare_views_to_sales,
)
from tillbook.sales.periods import (
    monthly_rollup,
    revenue_trend,
    detect_revenue_anomalies,
)
from tillbook.sales.prices import estimate_price_elasticities, build_price_history
from tillbook.sales.rankings import rep_ranking, revenue_pareto, top_products
from tillbook.sources.tables import EVENTS, SALES


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month and region, with subtotals for each and a grand total."""
    return monthly_rollup(SALES.history(spark, data_dir))


def sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region with rolling 7-day, month-to-date and prior-year values."""
    return revenue_trend(SALES.history(spark, data_dir))


def daily_sales_anomalies(
    spark: SparkSession, data_dir: str, min_samples: int = 8, min_score: float = 5.0
) -> DataFrame:
    """Find days on which a region's revenue is an outlier for that weekday."""
    return detect_revenue_anomalies(
        SALES.history(spark, data_dir), min_samples, min_score
    )


def top_products_by_region(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by revenue for each month and region."""
    return top_products(SALES.history(spark, data_dir), count)


def sales_rep_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sales rep's revenue, return count, rank and revenue share per quarter and region."""
    return rep_ranking(SALES.history(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue, with cumulative revenue share for Pareto analysis."""
    return revenue_pareto(SALES.history(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history as validity intervals."""
    return build_price_history(SALES.history(spark, data_dir))


def price_elasticity(
    spark: SparkSession, data_dir: str, min_rows: int = 30
) -> DataFrame:
    """Estimate the price elasticity of quantity per transaction for each product."""
    return estimate_price_elasticities(SALES.history(spark, data_dir), min_rows)


def daily_business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine daily sales and traffic metrics, with exact distinct user counts."""
    return summarize_sales_and_traffic(
        SALES.history(spark, data_dir), EVENTS.history(spark, data_dir)
    )


def product_views_vs_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly page views with sales to find products that are viewed but not purchased."""
    return compare_views_to_sales(
        SALES.history(spark, data_dir), EVENTS.history(spark, data_dir)
    )
