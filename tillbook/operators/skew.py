"""Data skew handling: isolate hot keys so only they incur extra cost and the rest use a plain window."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate
from tillbook.storage.scratch import materialize

# Approximate row count at which a key is considered hot.
HOT_KEY_THRESHOLD = 20_000

# Expected number of sampled rows for a key at the threshold. A key with five times as many rows is
# missed with probability below 1e-30.
_SAMPLES_PER_HOT_KEY = 40

Transform = Callable[[DataFrame], DataFrame]


def transform_with_skew_split(
    df: DataFrame,
    key: str,
    ordinary: Transform,
    hot: Transform,
    hot_rows: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Apply ``hot`` to rows with hot keys and ``ordinary`` to the rest, then union the results.

    Hot keys are detected by sampling, so both transforms must give the same result for a key. The key
    must not be null. Hot keys are materialized to keep them consistent across branches and retries.
    """
    sample_fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_rows)
    sample_counts = aggregate(
        df.select(key).sample(sample_fraction, seed=0), [key], hits=F.count("*")
    )
    hot_keys = materialize(
        sample_counts.filter(F.col("hits") >= sample_fraction * hot_rows).select(key)
    )
    if hot_keys.isEmpty():
        return ordinary(df)
    non_skewed_df = ordinary(df.join(hot_keys, key, "left_anti"))
    return non_skewed_df.unionByName(hot(df.join(hot_keys, key, "left_semi")))


def with_key_aggregates(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_THRESHOLD, **measures: Column
) -> DataFrame:
    """Add per-key aggregates to each row without shuffling a hot key into a single task."""
    window_exprs = {
        name: measure.over(Window.partitionBy(key))
        for name, measure in measures.items()
    }
    return transform_with_skew_split(
        df,
        key,
        ordinary=lambda non_skewed_df: non_skewed_df.withColumns(window_exprs),
        hot=lambda skewed_df: skewed_df.join(
            materialize(aggregate(skewed_df, [key], **measures)), key
        ),
        hot_rows=hot_rows,
    )
