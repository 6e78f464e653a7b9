"""Tests comparing ordering, as-of join and sequence operators with plain Python on skewed data."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, at
from tillbook.operators.aggregates import aggregate_grouping_sets
from tillbook.operators.caching import cached
from tillbook.operators.joins import asof_join
from tillbook.operators.ordering import (
    top_n,
    sort_rows,
    with_global_row_number,
    with_rank,
)
from tillbook.operators.reshape import from_rows, align_by_keys
from tillbook.operators.sequences import find_value_transitions, with_run_start
from tillbook.operators.skew import transform_with_skew_split, with_key_aggregates
from tillbook.session import sql_settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE partition coalescing so that ties and groups span partition boundaries."""
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def numbers():
    rng = random.Random(1)
    keys = ["a", "a", "b", "", None]
    values = [5] * 9 + [*range(9)]
    return [(rng.choice(keys), rng.choice(values)) for _ in range(900)]


@pytest.fixture
def steps():
    rng = random.Random(2)
    keys = ["hot"] * 10 + [*"abcdefghijklmnopqrs", None]
    seconds = [
        0,
        0.5,
        899,
        900,
        901,
        1800,
        5000,
        -(10**9),
        -2 * 10**9,
        *range(7000, 90_000, 700),
    ]
    return [
        (rng.choice(keys), at(rng.choice(seconds)), rng.choice("xyz"))
        for _ in range(900)
    ]


def test_sort_rows_distributes_ties_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=16).select(
        F.greatest(F.col("id"), F.lit(6000)).alias("key")
    )
    sorted_rows = (
        sort_rows(df, ["key"])
        .select("key", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert [row.key for row in sorted_rows] == sorted(row.key for row in sorted_rows)
    assert max(Counter(row.task for row in sorted_rows).values()) <= 2000


def test_global_row_numbers_and_running_totals(spark, numbers):
    df = from_rows(spark, numbers, "key string, value long")
    values = sorted((value for _, value in numbers), reverse=True)
    expected = [
        (v, n, total, sum(values))
        for n, (v, total) in enumerate(zip(values, accumulate(values)), 1)
    ]
    assert_rows_equal(
        with_global_row_number(df, [F.desc("value")], accumulate="value").drop("key"),
        expected,
    )


def test_ties_share_a_rank(spark, numbers):
    groups = {
        group: [value for key, value in numbers if key == group] for group, _ in numbers
    }
    expected = [
        (key, value, 1 + sum(other > value for other in groups[key]), sum(groups[key]))
        for key, value in numbers
    ]
    assert_rows_equal(
        with_rank(
            from_rows(spark, numbers, "key string, value long"), ["key"], "value"
        ),
        expected,
    )


def test_top_n_sorts_by_code_point_with_nulls_first(spark):
    df = from_rows(spark, [("🔩",), ("～",), ("a",), (None,), ("B",)], "key string")
    assert top_n(df, ["key"], 4).collect() == [(1, None), (2, "B"), (3, "a"), (4, "～")]


@pytest.mark.parametrize("direction", ["backward", "forward"])
@pytest.mark.parametrize("tolerance", [None, timedelta(seconds=900), timedelta(0)])
def test_asof_join_finds_the_nearest_row(spark, steps, direction, tolerance):
    left = steps[:700]
    right = {(key, time): value for key, time, value in steps[700:]}
    sign = -1 if direction == "backward" else 1

    def find_nearest(key, time):
        max_gap = timedelta.max if tolerance is None else tolerance
        key_rows = [(t, v) for (k, t), v in right.items() if k == key]
        candidates = [
            (t, v) for t, v in key_rows if timedelta(0) <= sign * (t - time) <= max_gap
        ]
        return min(
            candidates,
            key=lambda candidate: abs(candidate[0] - time),
            default=(None, None),
        )

    joined_df = asof_join(
        from_rows(spark, left, "key string, asked timestamp_ntz, label string"),
        from_rows(
            spark,
            [(*k, v) for k, v in right.items()],
            "key string, seen timestamp_ntz, value string",
        ),
        ["key"],
        "asked",
        "seen",
        direction,
        tolerance,
    )
    assert_rows_equal(joined_df, [(*row, *find_nearest(*row[:2])) for row in left])


@pytest.mark.parametrize(
    "hot_rows", [1, 100, 10**6], ids=["all hot", "one hot", "none hot"]
)
def test_value_transitions_are_independent_of_skew_threshold(spark, steps, hot_rows):
    sorted_rows = sorted(step for step in steps if step[0] is not None)
    expected = [
        (a[0], a[2], b[2])
        for a, b in pairwise(sorted_rows)
        if a[0] == b[0] and a[2] != b[2]
    ]
    rows_with_nulls = [("a", None, "q"), ("a", at(0), None)]
    df = from_rows(
        spark, steps + rows_with_nulls, "k string, t timestamp_ntz, v string"
    )
    assert_rows_equal(
        find_value_transitions(df, "k", "t", "v", hot_rows=hot_rows), expected
    )


def test_skew_split_treats_only_skewed_key_as_hot(spark):
    skewed_df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id % 999) AS k")
    hot_df = transform_with_skew_split(
        skewed_df, "k", ordinary=lambda df: df.limit(0), hot=lambda df: df
    )
    assert_rows_equal(hot_df.groupBy("k").count(), [(-1, 100_000)])


def test_key_aggregates_cover_skewed_and_non_skewed_keys(spark, steps):
    rows = [step[:2] for step in steps if step[0] is not None]
    df = from_rows(spark, rows, "k string, t timestamp_ntz")
    result_df = with_key_aggregates(df, "k", hot_rows=100, first=F.min("t"))
    assert_rows_equal(
        result_df,
        [(key, time, min(t for k, t in rows if k == key)) for key, time in rows],
    )


def test_long_interval_extends_run_past_nested_intervals(spark):
    intervals = [(0, 100), (10, 20), (110, 110), (120.5, 130)]
    rows = [("k", at(start), at(end)) for start, end in intervals]
    df = from_rows(spark, rows, "k string, a timestamp_ntz, b timestamp_ntz")
    runs = with_run_start(df, ["k"], "a", "b", timedelta(seconds=10)).orderBy("a")
    assert [row.run_start for row in runs.collect()] == [at(0), at(0), at(0), at(120.5)]


def test_grouping_sets_distinguish_subtotals_from_null_keys(spark):
    df = from_rows(spark, [("a", 1), (None, 2)], "key string, value long")
    totals = aggregate_grouping_sets(
        df, {"key": ["key"], "all": []}, total=F.sum(-F.col("value"))
    )
    assert_rows_equal(totals, [("key", "a", -1), ("key", None, -2), ("all", None, -3)])


def test_align_by_keys_matches_null_keys(spark):
    left = from_rows(spark, [(None, 1), ("a", 2)], "key string, x long")
    right = from_rows(spark, [(None, 3), ("b", 4)], "key string, y long")
    assert_rows_equal(
        align_by_keys([left, right], ["key"]),
        [(None, 1, 3), ("a", 2, None), ("b", None, 4)],
    )


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory
