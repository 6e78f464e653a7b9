"""Checks for duplicate rows and missing days, which the daily sales report does not surface."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.columns import all_not_null
from tillbook.functions.money import line_amount, round_money
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project
from tillbook.reports.definitions import SALES_KEYS


def compute_duplicate_impact(sales: DataFrame) -> DataFrame:
    """Sum what duplicates beyond the first occurrence add to the report, per affected date and region."""
    row_counts_df = aggregate(sales, schemas.SALES.names, copies=F.count("*"))
    duplicate_count = F.nullifzero(F.col("copies") - 1)
    return aggregate(
        row_counts_df,
        SALES_KEYS,
        transaction_count=F.sum("copies"),
        surplus_rows=F.sum(duplicate_count),
        surplus_quantity=F.sum(duplicate_count * F.col("quantity")),
        surplus_revenue=round_money(F.sum(duplicate_count * line_amount())),
    ).filter("surplus_rows > 0")


def find_reporting_gaps(sales: DataFrame) -> DataFrame:
    """Return the ranges of missing days between each region's consecutive sales dates."""
    dates_df = sales.filter(all_not_null(*SALES_KEYS)).select(*SALES_KEYS).distinct()
    dates_df = dates_df.withColumn(
        "before", F.lag("date").over(Window.partitionBy("region").orderBy("date"))
    )
    return project(
        dates_df,
        region="region",
        gap_start=F.date_add("before", 1),
        gap_end=F.date_sub("date", 1),
        missing_days=F.datediff("date", "before") - 1,
    ).filter("missing_days > 0")
