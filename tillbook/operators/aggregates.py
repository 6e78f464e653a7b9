"""Aggregation helpers. Partial aggregation before the shuffle keeps hot keys from causing skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.columns import ColumnOrName
from tillbook.operators.reshape import align_by_keys


def aggregate(
    df: DataFrame, keys: Sequence[ColumnOrName], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named measures. Null keys form groups; empty ``keys`` yields one row."""
    return df.groupBy(*keys).agg(*_alias_measures(measures))


def collect_metrics(df: DataFrame, /, **measures: Column) -> Row:
    """Eagerly compute measures over all rows and collect them for use in driver-side logic."""
    return aggregate(df, [], **measures).collect()[0]


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], /, **measures: Column
) -> DataFrame:
    """Compute the measures for several grouping sets in one pass.

    ``levels`` maps each level's name to its grouping keys. The ``level`` column distinguishes subtotals from
    groups with null keys. A level without keys produces a grand total row even if ``df`` is empty.
    """
    keys = list(
        dict.fromkeys(key for level_keys in levels.values() for key in level_keys)
    )
    level_labels = [
        F.when(F.grouping_id() == _grouping_id(keys, level_keys), name)
        for name, level_keys in levels.items()
    ]
    grouped = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    result_df = grouped.agg(
        F.coalesce(*level_labels).alias("level"), *_alias_measures(measures)
    )
    default_totals = [
        aggregate(df.limit(0), [], level=F.lit(name), **measures)
        for name, level_keys in levels.items()
        if not level_keys
    ]
    if default_totals:
        result_df = align_by_keys([result_df, *default_totals], ["level", *keys])
    return result_df.select("level", *keys, *measures)


def _alias_measures(measures: Mapping[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def _grouping_id(keys: Sequence[str], level_keys: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` bitmask for a grouping set: one bit per key, set if the key is excluded."""
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
    )
