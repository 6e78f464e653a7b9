"""Operators on time-ordered rows per key."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.times import interval_literal
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import range_partition_and_sort
from tillbook.operators.skew import HOT_KEY_THRESHOLD, transform_with_skew_split
from tillbook.session import get_shuffle_partitions


def find_value_transitions(
    df: DataFrame,
    key: str,
    time_column: str,
    value_column: str,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return a (``key``, ``source``, ``target``) row for each change in a key's value.

    Rows are ordered by time, then by value. Rows with a null key, time or value are dropped.

    To avoid sorting a hot key (such as a session that never ends) in a single task, its rows are
    range-partitioned. Transitions across partitions come from each one's first and last values.
    """

    def lag_by_key(events: DataFrame) -> DataFrame:
        prev_value = F.lag("target").over(
            Window.partitionBy(key).orderBy(time_column, "target")
        )
        return events.select(key, prev_value.alias("source"), "target")

    def lag_by_range_partition(events: DataFrame) -> DataFrame:
        # Pin the partition count: duplicate rows compress so well that AQE would coalesce the partitions.
        num_partitions = get_shuffle_partitions(df.sparkSession)
        events = range_partition_and_sort(
            events, [key, time_column, "target"], num_partitions
        )
        prev_value = F.lag("target").over(
            Window.partitionBy("_range", key).orderBy("_row")
        )
        within_range_df = events.repartitionById(num_partitions, "_range").select(
            key, prev_value.alias("source"), "target"
        )
        first_value = F.min_by("target", "_row")
        last_value = F.max_by("target", "_row")
        boundaries = aggregate(
            events, [key, "_range"], target=first_value, last=last_value
        )
        prev_range_value = F.lag("last").over(Window.partitionBy(key).orderBy("_range"))
        return within_range_df.unionByName(
            boundaries.select(key, prev_range_value.alias("source"), "target")
        )

    events = df.filter(all_not_null(key, time_column, value_column)).select(
        key, time_column, F.col(value_column).alias("target")
    )
    return transform_with_skew_split(
        events, key, lag_by_key, lag_by_range_partition, hot_rows
    ).filter("source != target")


def with_run_start(
    intervals: DataFrame,
    keys: Sequence[str],
    start_column: str,
    end_column: str,
    max_gap: timedelta,
) -> DataFrame:
    """Group each key's intervals at most ``max_gap`` apart into runs, and add each run's ``run_start``.

    All intervals for a key are processed in one task, so pre-aggregate events to one interval per
    ``time_bucket``. The interval count is then bounded by the time range, not by event volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_column, end_column)
    prev_max_end = F.max(end_column).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = F.col(start_column) <= prev_max_end + interval_literal(max_gap)
    marked_df = intervals.withColumn(
        "run_start", F.when(is_within_gap, None).otherwise(F.col(start_column))
    )
    return marked_df.withColumn("run_start", F.max("run_start").over(window))
