"""Approximate distinct user and session counts using HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.times import to_calendar_date, period_start
from tillbook.operators.aggregates import aggregate
from tillbook.reports.definitions import DEVICE_KEYS

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
PRECISION = 14

# By default a task falls back to sort-based aggregation at 128 groups, a limit that inconsistently
# spelled labels easily reach. At this higher threshold the sketches use at most 32 MB.
SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}


def id_sketch(column: str, precision: int = PRECISION) -> Column:
    """Aggregate non-null IDs into an HLL sketch, hashing them first so empty strings are not skipped."""
    return F.hll_sketch_agg(F.when(all_not_null(column), F.xxhash64(column)), precision)


def approx_device_counts(events: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Build the device report with approximate distinct user and session counts.

    Shuffles two sketches per group and task instead of the raw IDs.
    """
    return aggregate(
        events,
        DEVICE_KEYS,
        event_count=F.count("*"),
        approx_users=F.hll_sketch_estimate(id_sketch("user_id", precision)),
        approx_sessions=F.hll_sketch_estimate(id_sketch("session_id", precision)),
    )


def daily_audiences(events: DataFrame, precision: int = PRECISION) -> DataFrame:
    """Return the event count and an HLL sketch of users for each day and device type."""
    return aggregate(
        events.filter(all_not_null("timestamp")),
        [to_calendar_date("timestamp").alias("day"), "device_type"],
        event_count=F.count("*"),
        users=id_sketch("user_id", precision),
    )


def estimate_reach_by_period(audiences: DataFrame) -> DataFrame:
    """Roll up ``daily_audiences`` into event and approximate user counts per day, week, month and overall.

    Sketches are merged before estimating, so a user who is active on several days is counted once.
    """
    periods = audiences.select(
        "*",
        period_start("day", "week"),
        period_start("day", "month"),
        F.lit(None).cast("date").alias("all"),
    )
    id_columns = ["device_type", "event_count", "users"]
    return aggregate(
        periods.unpivot(
            id_columns, ["day", "week", "month", "all"], "grain", "period_start"
        ),
        ["grain", "period_start", "device_type"],
        event_count=F.sum("event_count"),
        approx_users=F.hll_sketch_estimate(F.hll_union_agg("users")),
    )
