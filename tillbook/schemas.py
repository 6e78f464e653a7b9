"""Declared schemas of the inputs and of the published reports."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SALES = _schema(
    date=DateType(),
    region=StringType(),
    product=StringType(),
    quantity=IntegerType(),
    price=DoubleType(),
    sales_rep=StringType(),
)

# IDs are strings because "011" and "0011" are different users. Timestamps are timezone-naive UTC.
EVENTS = _schema(
    user_id=StringType(),
    event_type=StringType(),
    timestamp=TimestampNTZType(),
    page=StringType(),
    session_id=StringType(),
    device_type=StringType(),
)

# The upload log: one row per line of every CSV file that was ever delivered.
UPLOADS = _schema(
    file_name=StringType(),
    uploaded_at=TimestampNTZType(),
    line_no=LongType(),
    line=StringType(),
)

DAILY_SALES = _schema(
    date=DateType(),
    region=StringType(),
    total_quantity=LongType(),
    total_revenue=DoubleType(),
    transaction_count=LongType(),
)

DEVICE_COUNTS = _schema(
    device_type=StringType(),
    event_type=StringType(),
    event_count=LongType(),
    unique_users=LongType(),
    unique_sessions=LongType(),
)

SUMMARY = _schema(metric=StringType(), value=StringType())
