"""Join helpers with no direct equivalent in the DataFrame API."""

from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.times import interval_literal, time_bucket
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.storage.scratch import materialize

# Splits a year of data for a hot key into about 35,000 buckets, still few enough to combine in one task.
_TIME_BUCKET = timedelta(minutes=15)

# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
_BLOOM_FILTER_WORDS = 1 << 19


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on identically named keys using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str, num_words: int = _BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup_df`` and definite non-matches.

    Each lookup key sets one bit in a bounded-size bitmap, which is broadcast. False positives become more
    likely as the bitmap fills up. The key must have the same type in both DataFrames.
    """
    bit_index = F.pmod(F.xxhash64(key), F.lit(64 * num_words))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset))
    bitmap = materialize(aggregate(lookup_df, [word_index.alias("_word")], _bits=bits))
    probed_df = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    is_set = F.getbit(F.coalesce("_bits", F.lit(0)), bit_offset) == 1
    return probed_df.filter(is_set).drop(*bitmap.columns), probed_df.filter(
        ~is_set
    ).drop(*bitmap.columns)


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: str, num_words: int = _BLOOM_FILTER_WORDS
) -> DataFrame:
    """Left join wide rows with a low match rate, scanning both sides twice in exchange for a smaller shuffle.

    Only left rows that pass a Bloom filter of the right keys (``split_by_bloom_filter``) reach the join.
    """
    candidate_df, unmatched_df = split_by_bloom_filter(left, right, key, num_words)
    return union_by_name([candidate_df.join(right, key, "left"), unmatched_df])


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    direction: Literal["backward", "forward"] = "backward",
    tolerance: timedelta | None = None,
    bucket_size: timedelta = _TIME_BUCKET,
) -> DataFrame:
    """Join each left row to the right row with the same key that is nearest in time, or to nulls if none.

    ``backward`` matches at or before the left row's timestamp and ``forward`` at or after it, within
    ``tolerance``. Key comparison is null-safe. Timestamps must not be null, and ``right`` must have at most
    one row per key and timestamp.

    No row pairs are generated. Both sides are unioned and sorted within (key, time bucket), which spreads a
    hot key across buckets. Each bucket is seeded with the nearest right row from the preceding buckets.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"Unknown direction: {direction}")
    sort_order, nearest_agg = (
        (F.asc, F.max) if direction == "backward" else (F.desc, F.min)
    )
    left_columns = [name for name in left.columns if name not in keys]
    right_columns = [
        right_time,
        *[name for name in right.columns if name not in (*keys, right_time)],
    ]

    def prepare_side(
        df: DataFrame, time_col: str, columns: list[str], struct_name: str
    ) -> DataFrame:
        time_exprs = [
            time_bucket(time_col, bucket_size).alias("_slot"),
            F.col(time_col).alias("_time"),
        ]
        return df.select(*keys, *time_exprs, F.struct(*columns).alias(struct_name))

    prepared_left = prepare_side(left, left_time, left_columns, "_left")
    combined_df = union_by_name(
        [prepared_left, prepare_side(right, right_time, right_columns, "_right")]
    )

    buckets = aggregate(
        combined_df,
        [*keys, "_slot"],
        _last=nearest_agg("_right"),
        _asked=F.count("_left"),
    )
    key_window = Window.partitionBy(*keys).orderBy(sort_order("_slot"))
    previous_right = F.last("_last", True).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = buckets.withColumn("_right", previous_right).filter(
        "_asked > 0 AND _right IS NOT NULL"
    )

    # Within each bucket the seed sorts first, and right rows precede left rows with the same timestamp.
    sort_keys = [
        F.col("_time").isNotNull(),
        sort_order("_time"),
        F.col("_left").isNotNull(),
    ]
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*sort_keys)
    nearest_right = F.last("_right", True).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    seeded_df = union_by_name([combined_df, seeds.select(*keys, "_slot", "_right")])
    joined_df = seeded_df.withColumn("_right", nearest_right).filter(
        "_left IS NOT NULL"
    )
    if tolerance is not None:
        within_tolerance = F.abs(
            F.col("_right")[right_time] - F.col("_time")
        ) <= interval_literal(tolerance)
        joined_df = joined_df.withColumn(
            "_right", F.when(within_tolerance, F.col("_right"))
        )
    return joined_df.select(*keys, "_left.*", "_right.*")
