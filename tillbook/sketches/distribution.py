"""Approximate column distributions: quantiles and most frequent values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.money import line_amount
from tillbook.functions.times import period_start
from tillbook.operators.aggregates import aggregate

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Sketches are merged in this many groups first, so that no task receives one from every input task.
_MERGE_GROUPS = 256


def amount_quantiles(sales: DataFrame, accuracy: int = 4_000) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per month and region.

    Each result is an observed amount, with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles_df = aggregate(
        sales.filter(all_not_null("quantity", "price")),
        [period_start("date", "month"), "region"],
        amount_count=F.count("*"),
        quantiles=F.percentile_approx(
            line_amount(), list(_QUANTILES.values()), accuracy
        ),
    )
    quantile_columns = {
        name: F.col("quantiles")[i] for i, name in enumerate(_QUANTILES)
    }
    return quantiles_df.withColumns(quantile_columns).drop("quantiles")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a string column's non-null rows, in one pass.

    Values below half that share are never returned. The frequent-items sketch has a maximum error of
    3.5 / size of the row count. It is sized to keep the error below a quarter of ``min_share``, and the
    filter threshold is three quarters of ``min_share``, so both guarantees hold for any row order.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The share must lie above 0 and at most at 1, not {min_share}"
        )
    sketch_size = F.lit(math.ceil(14 / min_share))
    max_items = F.lit(math.ceil(2 / min_share))
    values = df.unpivot([], list(columns), "column_name", "value").filter(
        all_not_null("value")
    )
    partial_sketches = aggregate(
        values.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS),
        ["column_name", "merge_group"],
        rows=F.count("*"),
        sketch=F.call_function("approx_top_k_accumulate", "value", sketch_size),
    )
    merged_sketches = aggregate(
        partial_sketches,
        ["column_name"],
        row_count=F.sum("rows"),
        sketch=F.call_function("approx_top_k_combine", "sketch", sketch_size),
    )
    top_items = F.inline(F.call_function("approx_top_k_estimate", "sketch", max_items))
    candidates = merged_sketches.select(
        "column_name", top_items.alias("value", "approx_count"), "row_count"
    )
    return candidates.filter(
        F.col("approx_count") >= F.col("row_count") * min_share * 0.75
    )
