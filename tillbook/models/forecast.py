"""Daily revenue forecasting by region."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import round_money
from tillbook.operators.reshape import project
from tillbook.sales.periods import daily_revenue

# The current level is estimated from the last four weeks.
_LEVEL_DAYS = 28

# Longer gaps in the history, such as after an outlier date, are unrepresentative of a typical day.
_MAX_GAP_DAYS = 28

# Daily revenue is clipped to these per-weekday quantiles when estimating the level.
_LEVEL_QUANTILES = [0.05, 0.95]


def forecast_revenue(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int = 28,
    min_history_days: int = 56,
    half_life_weeks: float = 26,
) -> DataFrame:
    """Forecast daily revenue from the cutoff on, with actuals and a baseline that repeats the last week.

    Each forecast is the region's weighted median for that weekday, scaled by the ratio of recent to expected
    revenue. The full history is used, with weights that halve every ``half_life_weeks``. Medians and
    clipping make the forecast robust to spikes and zero-sales days. Regions with sales on fewer than
    ``min_history_days`` days before the cutoff are excluded; days without sales have revenue 0.
    """
    days = _build_date_spine(
        daily_revenue(sales), cutoff, horizon_days, min_history_days
    )
    region_window = Window.partitionBy("region")
    weekday_window = Window.partitionBy("region", "weekday")

    def restrict_to_lookback(num_days: int, value: Column) -> Column:
        return F.when(F.col("ahead").between(-num_days, -1), value)

    weight = F.when(
        F.col("ahead") < 0, F.ceil(1e6 * 2 ** (F.col("ahead") / (7 * half_life_weeks)))
    )
    weight = weight.otherwise(0)
    bounds = F.percentile("revenue", _LEVEL_QUANTILES, weight).over(weekday_window)
    days = days.withColumn("weekday", F.weekday("date")).withColumns(
        {
            "typical": F.percentile("revenue", 0.5, weight).over(weekday_window),
            "last_week": F.max(restrict_to_lookback(7, F.col("revenue"))).over(
                weekday_window
            ),
            "clipped": F.least(F.greatest("revenue", bounds[0]), bounds[1]),
        }
    )
    weekday_avg = F.try_divide(
        F.sum(weight * F.col("clipped")).over(weekday_window),
        F.sum(weight).over(weekday_window),
    )
    recent_avg, expected_avg = (
        F.avg(restrict_to_lookback(_LEVEL_DAYS, F.col(name))).over(region_window)
        for name in ("clipped", "usual")
    )
    days = days.withColumn("usual", weekday_avg).withColumn(
        "level", F.try_divide(recent_avg, expected_avg)
    )
    return project(
        days.filter("ahead >= 0"),
        region="region",
        date="date",
        actual_revenue="revenue",
        baseline_revenue=F.zeroifnull("last_week"),
        forecast_revenue=round_money(
            F.greatest(F.col("typical") * F.col("level"), F.lit(0.0))
        ),
    )


def _build_date_spine(
    daily_df: DataFrame, cutoff: date, horizon_days: int, min_history_days: int
) -> DataFrame:
    """Return one row per day from each region's first sale to the horizon, skipping long historical gaps.

    ``ahead`` is the offset in days from the cutoff. Each reported day is expanded to fill the gap to the next.
    """
    region_window = Window.partitionBy("region")
    daily_df = daily_df.withColumn("reported", F.datediff("date", F.lit(cutoff)))
    next_reported = F.lead("reported").over(region_window.orderBy("date"))
    date_ranges = daily_df.withColumns(
        {
            "history_days": F.count_if(F.col("reported") < 0).over(region_window),
            "last": F.least(next_reported, F.lit(horizon_days)) - 1,
        }
    ).filter(
        (F.col("history_days") >= min_history_days)
        & (F.col("reported") <= F.col("last"))
    )
    days = date_ranges.withColumn("ahead", F.explode(F.sequence("reported", "last")))
    has_sales = F.col("ahead") == F.col("reported")
    is_short_gap = F.col("last") - F.col("reported") <= _MAX_GAP_DAYS
    return project(
        days.filter(has_sales | is_short_gap | (F.col("ahead") >= -_LEVEL_DAYS)),
        region="region",
        ahead="ahead",
        date=F.date_add(F.lit(cutoff), "ahead"),
        revenue=F.when(has_sales, F.col("total_revenue")).otherwise(0.0),
    )
