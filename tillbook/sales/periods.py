"""Revenue over time: rollups, trends and anomalies.

Transactions are pre-aggregated by date and region, so window partitions hold one row per calendar
day regardless of a region's sales volume.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.money import to_money_decimal, revenue
from tillbook.functions.times import period_start
from tillbook.operators.aggregates import aggregate, aggregate_grouping_sets
from tillbook.reports.definitions import (
    SALES_KEYS,
    sales_merge_measures,
    aggregate_sales,
    with_rounded_revenue,
)

_LEVELS = {
    "month_region": ["month", "region"],
    "month": ["month"],
    "region": ["region"],
    "total": [],
}

# 52 weeks, so that a day is compared with the same weekday.
_YEAR_OVER_YEAR_LAG_DAYS = 364


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute ``total_revenue`` per date and region, skipping rows with nulls in required columns."""
    valid_df = sales.filter(all_not_null("date", "region", "quantity", "price"))
    return aggregate(valid_df, SALES_KEYS, total_revenue=revenue())


def monthly_rollup(sales: DataFrame) -> DataFrame:
    """Aggregate sales and distinct reps by month and region, by month, by region and overall.

    Each level rounds its own unrounded sum. Sales are pre-aggregated per rep, so the four grouping
    sets expand those rows rather than the raw transactions.
    """
    per_rep_df = aggregate_sales(
        sales, [period_start("date", "month"), "region", "sales_rep"]
    )
    rep_count = F.count_distinct("sales_rep")
    return with_rounded_revenue(
        aggregate_grouping_sets(
            per_rep_df, _LEVELS, **sales_merge_measures(), active_reps=rep_count
        )
    )


def revenue_trend(sales: DataFrame) -> DataFrame:
    """Return daily revenue per region with rolling 7-day, month-to-date and 52-week lagged values."""
    daily_df = aggregate(
        sales.filter(all_not_null("date")), SALES_KEYS, total_revenue=revenue()
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("date"))
    month_window = Window.partitionBy("region", F.trunc("date", "month")).orderBy(
        "date"
    )
    revenue_sum = F.sum(to_money_decimal("total_revenue"))
    prior_year_window = region_window.rangeBetween(
        -_YEAR_OVER_YEAR_LAG_DAYS, -_YEAR_OVER_YEAR_LAG_DAYS
    )
    return daily_df.withColumns(
        {
            "revenue_7d": revenue_sum.over(region_window.rangeBetween(-6, 0)).cast(
                "double"
            ),
            "revenue_month_to_date": revenue_sum.over(month_window).cast("double"),
            "revenue_year_before": F.max("total_revenue").over(prior_year_window),
        }
    )


def detect_revenue_anomalies(
    sales: DataFrame, min_samples: int = 8, min_score: float = 5.0
) -> DataFrame:
    """Find days whose revenue is an outlier relative to the median for the same region and weekday.

    ``score`` is measured in median absolute deviations (MAD), a scale that is robust to outliers.
    It is computed in whole cents to avoid floating-point error at the threshold.
    """
    window = Window.partitionBy("region", "weekday")
    cents = F.round(F.col("total_revenue") * 100)
    daily_df = daily_revenue(sales).withColumns(
        {"weekday": F.weekday("date"), "cents": cents}
    )
    daily_df = daily_df.withColumns(
        {"usual": F.median("cents").over(window), "peers": F.count("*").over(window)}
    )
    deviation = F.col("cents") - F.col("usual")
    scored_df = daily_df.withColumn(
        "score", F.try_divide(deviation, F.median(F.abs(deviation)).over(window))
    )
    anomalies_df = scored_df.filter(
        (F.col("peers") >= min_samples) & (F.abs("score") > min_score)
    )
    median_revenue = (F.col("usual") / 100).alias("usual_revenue")
    return anomalies_df.select(*SALES_KEYS, "total_revenue", median_revenue, "score")
