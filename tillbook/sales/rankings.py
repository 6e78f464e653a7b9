"""Revenue rankings for products and sales reps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.money import to_money_decimal, revenue
from tillbook.functions.times import period_start
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import (
    top_n_per_group,
    with_global_row_number,
    with_rank,
)


def top_products(sales: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by revenue for each month and region, breaking ties by name."""
    valid_df = sales.filter(
        all_not_null("date", "region", "product", "quantity", "price")
    )
    products_df = aggregate(
        valid_df,
        [period_start("date", "month"), "region", "product"],
        total_quantity=F.sum("quantity"),
        total_revenue=revenue(),
    )
    top_df = top_n_per_group(
        products_df, ["month", "region"], [F.desc("total_revenue"), "product"], count
    )
    return top_df.select(
        "month", "region", "position", "product", "total_quantity", "total_revenue"
    )


def rep_ranking(sales: DataFrame) -> DataFrame:
    """Compute each rep's revenue rank and share within each quarter and region.

    Ties share a rank. The revenue share is null where the region's revenue is not positive.
    """
    valid_df = sales.filter(
        all_not_null("date", "region", "sales_rep", "quantity", "price")
    )
    reps_df = aggregate(
        valid_df,
        [period_start("date", "quarter"), "region", "sales_rep"],
        transaction_count=F.count("*"),
        return_count=F.count_if(F.col("quantity") < 0),
        total_revenue=revenue(),
    )
    decimal_revenue_df = reps_df.withColumn("exact", to_money_decimal("total_revenue"))
    group_total = F.col("group_total").cast("double")
    return with_rank(decimal_revenue_df, ["quarter", "region"], "exact").select(
        *reps_df.columns,
        F.col("rank").alias("revenue_rank"),
        F.when(group_total > 0, F.col("total_revenue") / group_total).alias(
            "revenue_share"
        ),
    )


def revenue_pareto(sales: DataFrame) -> DataFrame:
    """Rank all products with positive revenue, highest first, and add their cumulative revenue share."""
    products_df = aggregate(
        sales.filter(all_not_null("product")), ["product"], total_revenue=revenue()
    )
    ranked_df = with_global_row_number(
        products_df.filter("total_revenue > 0"),
        [F.desc("total_revenue"), "product"],
        accumulate=to_money_decimal("total_revenue"),
    )
    share = F.col("running_total").cast("double") / F.col("grand_total").cast("double")
    return ranked_df.select(
        "product", "total_revenue", "position", share.alias("cumulative_share")
    )
