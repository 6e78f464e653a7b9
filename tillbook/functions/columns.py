"""Column helpers shared by the other expression modules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def all_not_null(*names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def is_event(event_type: str) -> Column:
    """Return true where the event type matches exactly."""
    return F.col("event_type") == event_type


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum partial counts within a group, returning 0 instead of null when there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
