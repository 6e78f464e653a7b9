"""Exact frequent itemset mining using pattern growth."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.storage.scratch import ScratchFolder, materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: float,
    min_baskets: int = 1,
) -> DataFrame:
    """Find all itemsets of two or more items that meet ``min_support`` and ``min_baskets``, with no size limit.

    Returns the sorted ``items``, their ``basket_count`` and their ``support`` (fraction of all baskets).

    Infrequent items are pruned before baskets are assembled. At most (mean basket size / min_support)
    items remain, which bounds even a basket containing every item. Identical baskets are then merged, and
    each itemset is extended one item at a time, only while frequent and only within baskets that contain it.
    Unlike an FP-tree, none of this has to fit in executor memory.
    """
    with ScratchFolder(df.sparkSession) as scratch:
        basket_items = scratch.store(
            df.filter(all_not_null(basket_col, item_col))
            .select(basket_col, item_col)
            .distinct()
        )
        num_baskets = basket_items.select(basket_col).distinct().count()
        min_count = max(
            min_baskets, math.ceil(num_baskets * Fraction(str(min_support)))
        )
        is_frequent = F.col("basket_count") >= min_count

        frequent_items = scratch.store(
            aggregate(basket_items, [item_col], basket_count=F.count("*")).filter(
                is_frequent
            )
        )
        sorted_items = F.sort_array(F.collect_list(item_col))
        baskets = aggregate(
            basket_items.join(frequent_items, item_col, "left_semi"),
            [basket_col],
            rest=sorted_items,
        )
        weighted_baskets = aggregate(
            baskets.filter("size(rest) > 1"), ["rest"], weight=F.count("*")
        )
        prefixes = _extend_itemsets(
            scratch.store(weighted_baskets).withColumn("items", F.slice("rest", 1, 0))
        )

        results = []
        while True:
            candidates = _extend_itemsets(prefixes)
            counts = aggregate(
                candidates, ["items"], basket_count=F.sum("weight")
            ).filter(is_frequent)
            frequent_itemsets = scratch.store(counts)
            results.append(frequent_itemsets)
            # A frequent itemset of size k + 1 requires at least k + 1 frequent itemsets of size k.
            if frequent_itemsets.count() < len(results) + 2:
                support = F.try_divide("basket_count", F.lit(num_baskets))
                return materialize(
                    union_by_name(results).withColumn("support", support)
                )
            extendable_df = candidates.filter("size(rest) > 0").join(
                frequent_itemsets, "items", "left_semi"
            )
            prefixes = scratch.store(
                aggregate(extendable_df, ["items", "rest"], weight=F.sum("weight"))
            )


def _extend_itemsets(prefixes: DataFrame) -> DataFrame:
    """Extend each itemset with each subsequent item in its basket; ``rest`` holds the remaining suffix."""
    exploded_df = prefixes.select(
        "items", "rest", "weight", F.posexplode("rest").alias("at", "next")
    )
    return exploded_df.select(
        F.array_append("items", F.col("next")).alias("items"),
        F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest"),
        "weight",
    )
