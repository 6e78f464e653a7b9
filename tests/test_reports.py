"""Tests for the sales, device and summary reports against hand-calculated results."""

import time
from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows_equal, event, make_events_df, make_sales_df
from tillbook.reports.definitions import (
    daily_sales,
    aggregate_device_counts,
    grand_totals,
    summary,
)

FIRST, SECOND, THIRD = (date(2025, 3, day) for day in (1, 2, 3))


@pytest.fixture
def sales(spark):
    rows = [
        (FIRST, "Coast", "bolt", 2, 10.25, "r1"),
        (FIRST, "Coast", "bolt", 2, 10.25, "r1"),
        (FIRST, "Coast", "gear", 3, None, "r2"),
        (FIRST, "Hills", "shim", 1, 0.125, "r3"),
        (SECOND, "Hills", "shim", 1, 0.125, "r3"),
        (SECOND, None, "gear", -1, 4.0, "r2"),
        (THIRD, "Coast", "gear", None, 4.0, "r2"),
        (THIRD, "Hills", "pin", 1, 0.004, "r3"),
        (THIRD, "Hills", "pin", 1, 0.004, "r3"),
    ]
    return make_sales_df(spark, rows)


@pytest.fixture
def events(spark):
    rows = [
        event("tap", user="a", session="s1"),
        event("tap", user="a", session="s1"),
        event("tap", user="a", session="s2"),
        event("tap", user="b", session="s3"),
        event("view", user="a", session="s4", device="computer"),
        event("view", user=None, session=None, device="pad"),
        event("view", user="c", session="s5", device=None),
    ]
    return make_events_df(spark, rows)


def test_daily_sales_keeps_nulls_and_duplicates_and_rounds_after_aggregation(sales):
    expected = [
        (FIRST, "Coast", 7, 41.0, 3),
        (FIRST, "Hills", 1, 0.13, 1),
        (SECOND, None, -1, -4.0, 1),
        (SECOND, "Hills", 1, 0.13, 1),
        (THIRD, "Coast", None, None, 1),
        (THIRD, "Hills", 2, 0.01, 2),
    ]
    assert_rows_equal(daily_sales(sales), expected)


def test_device_counts_are_distinct_and_skip_null_ids(events):
    expected = [
        (None, "view", 1, 1, 1),
        ("computer", "view", 1, 1, 1),
        ("phone", "tap", 4, 2, 3),
        ("pad", "view", 1, 0, 0),
    ]
    assert_rows_equal(aggregate_device_counts(events), expected)


def test_grand_totals_aggregate_reports_rather_than_raw_inputs(sales, events):
    assert_rows_equal(
        grand_totals(daily_sales(sales), aggregate_device_counts(events)),
        [(10, Decimal("37.27"), 6, 7, 4)],
    )
    assert_rows_equal(daily_sales(sales, keys=[]), [(10, 37.26, 9)])
    assert_rows_equal(aggregate_device_counts(events, keys=[]), [(7, 3, 5)])


def test_summary_lists_metrics_in_order(sales, events):
    assert summary(
        daily_sales(sales), aggregate_device_counts(events), run_time=0
    ).collect() == [
        ("total_sales_quantity", "10"),
        ("total_sales_revenue", "37.27"),
        ("total_user_events", "7"),
        ("total_unique_users", "4"),
        ("processing_timestamp", "0"),
    ]


def test_summary_of_empty_inputs_has_null_totals_and_current_timestamp(sales, events):
    start_time = int(time.time())
    *totals, timestamp_row = summary(
        daily_sales(sales.limit(0)), aggregate_device_counts(events.limit(0))
    ).collect()
    assert [row.value for row in totals] == [None] * 4
    assert start_time <= int(timestamp_row.value) <= time.time()


def test_defining_reports_triggers_no_spark_jobs(spark, sales, events):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("defining", "defining the reports")
    try:
        summary(daily_sales(sales), aggregate_device_counts(events))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert tracker.getJobIdsForGroup("defining") == []
