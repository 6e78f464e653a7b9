"""Scalable sorting, row numbering and ranking that avoid single-partition windows on large inputs.

A window over all rows, or over one large group, runs in a single task. These operators instead
range-partition the rows into sorted partitions of similar size. Each partition numbers its rows
locally and adds the row count of the preceding partitions as an offset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.operators.aggregates import aggregate
from tillbook.operators.joins import join_null_safe
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import checkpoint, materialize

# Spark pads part file numbers to five digits, so file names sort incorrectly above this limit.
_MAX_RANGE_PARTITIONS = 100_000


def sort_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort globally. The default order is ascending, nulls first, with strings compared by code point.

    Unlike ``orderBy``, which sends all rows with equal keys to one task, this breaks ties by input
    partition, so a skewed key is spread over adjacent partitions. Adaptive query execution (AQE)
    chooses the partition count unless ``num_partitions`` is set.
    """
    if (
        num_partitions or get_shuffle_partitions(df.sparkSession)
    ) > _MAX_RANGE_PARTITIONS:
        num_partitions = _MAX_RANGE_PARTITIONS
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(
        *([num_partitions] if num_partitions else []), *order_by, "_source"
    )
    return partitioned_df.sortWithinPartitions(*order_by).drop("_source")


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_partitions: int | None = None
) -> DataFrame:
    """Sort rows and add a partition ID (``_range``) and a row ID that is consecutive within it (``_row``).

    Range boundaries are sampled, so the result is checkpointed to keep the partitioning stable
    across later passes and retries.
    """
    id_columns = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return checkpoint(sort_rows(df, order_by, num_partitions).withColumns(id_columns))


def top_n(df: DataFrame, order_by: Sequence[ColumnOrName], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    df: DataFrame, group_keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with their ``position``.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark also applies the limit
    before the shuffle, so large groups are not shuffled in full.
    """
    position = F.row_number().over(Window.partitionBy(*group_keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    accumulate: ColumnOrName | None = None,
) -> DataFrame:
    """Add a 1-based global row number as ``position``. Output partitions follow that order.

    If ``accumulate`` is set, also add its ``running_total`` and ``grand_total``. This requires an
    extra shuffle, which does not preserve partition order.
    """
    value = F.lit(0) if accumulate is None else as_column(accumulate)
    sorted_df = range_partition_and_sort(df, order_by)
    partition_stats = aggregate(
        sorted_df,
        ["_range"],
        rows=F.count("*"),
        first=F.min("_row"),
        total=F.sum(value),
    )
    range_window = Window.orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_range",
        (F.zeroifnull(F.sum("rows").over(preceding_window)) + 1 - F.col("first")).alias(
            "_shift"
        ),
        F.zeroifnull(F.sum("total").over(preceding_window)).alias("_carried"),
        F.sum("total").over(full_window).alias("grand_total"),
    )
    # One row per partition, so the window above and this broadcast hold at most _MAX_RANGE_PARTITIONS rows.
    joined_df = sorted_df.join(F.broadcast(checkpoint(offsets)), "_range")
    position = (F.col("_row") + F.col("_shift")).alias("position")
    if accumulate is None:
        return joined_df.select(*df.columns, position)
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.col("_carried") + F.zeroifnull(F.sum(value).over(running_window))
    return joined_df.select(
        *df.columns, position, running_total.alias("running_total"), "grand_total"
    )


def with_rank(df: DataFrame, group_keys: Sequence[str], value_column: str) -> DataFrame:
    """Add each row's ``rank`` within its group by descending value, and the sum as ``group_total``.

    Ties share a rank. The rank is derived from the global row numbers at which the row's group and
    its tied rows start, so it scales to groups of any size.
    """
    numbered_df = with_global_row_number(df, [*group_keys, F.col(value_column).desc()])
    tie_stats = aggregate(
        numbered_df,
        [*group_keys, value_column],
        _tie_start=F.min("position"),
        _tied=F.count("*"),
    )
    group_stats = aggregate(
        numbered_df,
        group_keys,
        _group_start=F.min("position"),
        group_total=F.sum(value_column),
    )
    numbered_df = join_null_safe(
        numbered_df,
        materialize(tie_stats.filter("_tied > 1")),
        [*group_keys, value_column],
        "left",
    )
    numbered_df = join_null_safe(numbered_df, materialize(group_stats), group_keys)
    rank = F.coalesce("_tie_start", "position") - F.col("_group_start") + 1
    return numbered_df.select(*df.columns, rank.alias("rank"), "group_total")
