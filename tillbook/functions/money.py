"""Expressions for calculation, rounding, exact summation and formatting of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType

from tillbook.functions.columns import ColumnOrName, as_column

MONEY_TYPE = DecimalType(28, 2)


def line_amount(
    quantity: ColumnOrName = "quantity", price: ColumnOrName = "price"
) -> Column:
    """Multiply quantity by price as a double to avoid overflow. Return null if either is null."""
    return as_column(quantity).cast("double") * as_column(price)


def round_money(amount: ColumnOrName) -> Column:
    """Round the amount's decimal representation to cents, with ties away from zero: 1.005 becomes 1.01."""
    return F.round(amount, 2)


def revenue() -> Column:
    """Sum the line amounts within a group, rounding only the total."""
    return round_money(F.sum(line_amount()))


def to_money_decimal(amount: ColumnOrName) -> Column:
    """Cast a rounded amount to decimal so that sums do not depend on row order."""
    return as_column(amount).cast(MONEY_TYPE)


def format_money(amount: ColumnOrName) -> Column:
    """Format an amount to two decimal places, dropping at most one trailing zero (``100.0``, ``12.34``).

    Never produces scientific notation or ``-0.0``.
    """
    return F.regexp_replace(
        as_column(amount).cast(DecimalType(38, 2)).cast("string"), "0$", ""
    )


def format_metric(value: ColumnOrName, data_type: DataType) -> Column:
    """Format a metric as a string, using the money format for fractional types and a plain cast otherwise."""
    if isinstance(data_type, FractionalType):
        return format_money(value)
    return as_column(value).cast("string")
