"""Tests for validation outputs and restatement detection. The malformed lines are synthetic."""

from tests.support import (
    EVENTS_HEADER,
    SALES_HEADER,
    assert_rows_equal,
    at,
    upload,
    make_uploads_df,
)
from tillbook.quality.deliveries import find_restated_sales
from tillbook.quality.validation import validate_event_files, validate_sales
from tillbook.sources.tables import SALES

VALID_EVENT_LINE = "u,view,2023-12-01T00:00:00,/,s,phone"


def test_every_sales_record_is_either_clean_or_quarantined(spark, data_dirs, tmp_path):
    clean_df, quarantine_df = validate_sales(
        SALES.uploads(spark, data_dirs["awkward"]), str(tmp_path)
    )
    keys_df = clean_df.select("file_name", "line_no").union(
        quarantine_df.select("file_name", "line_no")
    )
    assert (
        keys_df.count()
        == keys_df.distinct().count()
        == SALES.records(spark, data_dirs["awkward"]).count()
    )
    assert (
        0
        < clean_df.count()
        == clean_df.dropna(subset=["date", "region", "quantity", "price"]).count()
    )


def test_rerun_with_valid_data_clears_sales_quarantine(spark, tmp_path):
    for price, expected_counts in (("n/a", [0, 1]), ("-1", [1, 0])):
        uploads = make_uploads_df(
            spark, upload("a", at(0), [SALES_HEADER, f"2023-12-01,N,,0,{price},"])
        )
        assert [
            output.count() for output in validate_sales(uploads, str(tmp_path))
        ] == expected_counts


def test_events_are_accepted_or_quarantined_at_file_level(spark, tmp_path):
    borderline = upload(
        "borderline", at(0), [EVENTS_HEADER, *[VALID_EVENT_LINE] * 63, *["short"] * 7]
    )
    rejected = upload(
        "poor", at(0), [EVENTS_HEADER, *[VALID_EVENT_LINE] * 62, *["short"] * 7, ""]
    )
    superseded = upload("poor", at(-1), [EVENTS_HEADER, VALID_EVENT_LINE])
    grades, outputs = validate_event_files(
        make_uploads_df(spark, borderline, rejected, superseded), str(tmp_path)
    )
    assert_rows_equal(
        grades.select("file_name", "accepted"), [("borderline", True), ("poor", False)]
    )
    assert_rows_equal(outputs.clean.groupBy("file_name").count(), [("borderline", 70)])
    assert_rows_equal(outputs.quarantine, rejected)


def test_reordered_records_are_not_a_restatement(spark):
    prices = [0.001, 0.009, 0.015]
    assert (
        prices[0] + prices[1] + prices[2] < 0.025 <= prices[2] + prices[1] + prices[0]
    )
    lines = [f"2023-12-01,N,p,1,{price},r" for price in prices]
    versions = upload("a", at(0), [SALES_HEADER, *lines]), upload(
        "a", at(1), [SALES_HEADER, *lines[::-1]]
    )
    assert find_restated_sales(make_uploads_df(spark, *versions).coalesce(1)).isEmpty()


def test_sub_cent_correction_that_changes_rounded_revenue_is_a_restatement(spark):
    prices = enumerate([1.00499996, 1.00500004])
    versions = [
        upload("a", at(time), [SALES_HEADER, f"2023-12-01,N,p,1,{price},r"])
        for time, price in prices
    ]
    changes = find_restated_sales(make_uploads_df(spark, *versions))
    assert_rows_equal(
        changes.select("change", "old_revenue", "new_revenue"), [("changed", 1.0, 1.01)]
    )
