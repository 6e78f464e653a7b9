"""Helpers for tracking state across micro-batches, in Spark's state store or in a stored table."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import to_calendar_date, interval_literal
from tillbook.operators.aggregates import aggregate


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], **measures: Column
) -> DataFrame:
    """Compute running aggregates per key in update mode, flagging first-seen keys with ``is_new``.

    ``dropDuplicates`` would shuffle every duplicate of a hot key to one task, whereas partial
    aggregation combines them before the shuffle. A key is new if all its rows have the same batch
    timestamp, which Spark logs with each batch and reuses on retry.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    return aggregate(
        timestamped_df,
        keys,
        is_new=F.min("_batch_time") == F.max("_batch_time"),
        **measures,
    )


def collect_affected_days(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> set[str | None]:
    """Return the days within ``margin`` of any timestamp in the batch, plus None if any timestamp is null.

    Days are listed individually because a single outlier could stretch a min/max range across decades.
    """
    bounds_df = df.select(
        *(
            to_calendar_date(F.col(time_col) + interval_literal(offset))
            for offset in (-margin, margin)
        )
    )
    days_df = (
        bounds_df.toDF("first", "last")
        .distinct()
        .selectExpr("explode_outer(sequence(first, last)) AS day")
    )
    return {day for (day,) in days_df.selectExpr("string(day)").collect()}


def affected_days_filter(df: DataFrame, time_col: str, margin: timedelta) -> Column:
    """Build a predicate on the ``day`` column matching the non-null days from ``collect_affected_days``."""
    date_literals = ", ".join(
        f"DATE '{day}'"
        for day in sorted(collect_affected_days(df, time_col, margin) - {None})
    )
    return F.expr(f"day IN ({date_literals})" if date_literals else "false")
