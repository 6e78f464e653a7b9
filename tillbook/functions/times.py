"""Arithmetic on ``TIMESTAMP_NTZ`` values, which are treated as UTC regardless of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column


def timestamp_literal(value: date) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight at the start of that day."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to its calendar date."""
    return as_column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, period: str) -> Column:
    """Truncate to the first day of the ``week`` (Monday), ``month`` or ``quarter``, aliased to the period name."""
    return F.trunc(to_calendar_date(timestamp), period).alias(period)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, truncating any fraction."""
    return (as_column(end) - as_column(start)).cast("long")


def epoch_seconds(timestamp: str) -> Column:
    """Return whole seconds since the Unix epoch, rounding down even for timestamps before 1970."""
    elapsed_sql = f"`{timestamp}` - TIMESTAMP_NTZ '1970-01-01'"
    is_rounded_up_sql = (
        f"{elapsed_sql} < CAST(bigint({elapsed_sql}) AS INTERVAL SECOND)"
    )
    return F.expr(f"bigint({elapsed_sql}) - if({is_rounded_up_sql}, 1, 0)")


def time_bucket(timestamp: str, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    seconds, remainder = divmod(width, timedelta(seconds=1))
    if seconds < 1 or remainder:
        raise ValueError(
            f"A slot must last a positive whole number of seconds, not {width}"
        )
    return F.floor(epoch_seconds(timestamp) / seconds)
