"""Product price history and price elasticity of demand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project


def build_price_history(sales: DataFrame) -> DataFrame:
    """Build each product's price history as a Type 2 slowly changing dimension.

    The daily price is the most frequent positive price, with ties going to the highest. A period ends
    on the next selling day with a different price (``valid_to``, exclusive; null for the current period).
    """
    valid_df = sales.filter(all_not_null("date", "product") & (F.col("price") > 0))
    counts_df = aggregate(valid_df, ["product", "date", "price"], votes=F.count("*"))
    daily_df = aggregate(
        counts_df, ["product", "date"], price=F.max(F.struct("votes", "price"))["price"]
    )

    # Window partitions stay small: even the best-selling product now has one row per calendar day.
    product_window = Window.partitionBy("product")
    date_window = product_window.orderBy("date")
    price_changes_df = daily_df.withColumns(
        {
            "day_no": F.row_number().over(date_window),
            "days": F.count("*").over(product_window),
            "unchanged": F.col("price").eqNullSafe(F.lag("price").over(date_window)),
        }
    ).filter("NOT unchanged")
    next_start = F.coalesce(F.lead("day_no").over(date_window), F.col("days") + 1)
    return project(
        price_changes_df,
        product="product",
        valid_from="date",
        valid_to=F.lead("date").over(date_window),
        price="price",
        selling_days=next_start - F.col("day_no"),
    )


def estimate_price_elasticities(
    sales: DataFrame, min_rows: int = 30, min_price_ratio: float = 1.01
) -> DataFrame:
    """Estimate each product's elasticity as the least-squares slope of log quantity on log price.

    Products with too few sales or too little price variation have no usable slope and are excluded.
    """
    valid_df = sales.filter(
        all_not_null("product") & (F.col("quantity") > 0) & (F.col("price") > 0)
    )
    log_values_df = project(
        valid_df,
        product="product",
        price="price",
        x=F.log("price"),
        y=F.log("quantity"),
    )
    regression_df = aggregate(
        log_values_df,
        ["product"],
        row_count=F.count("*"),
        elasticity=F.regr_slope("y", "x"),
        intercept=F.regr_intercept("y", "x"),
        varied=F.max("price") > F.min("price") * min_price_ratio,
    )
    return regression_df.filter(
        F.col("varied") & (F.col("row_count") >= min_rows)
    ).drop("varied")
