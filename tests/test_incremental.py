"""Test incremental tables for idempotency, out-of-order updates and failure recovery."""

from datetime import date
from unittest.mock import Mock

import pytest

from tests.support import (
    assert_rows_equal,
    at,
    event,
    make_events_df,
    get_final_plan,
    make_sales_df,
    upload,
    make_uploads_df,
)
from tillbook import schemas
from tillbook.incremental import queries
from tillbook.incremental.device_store import IncrementalDeviceCounts
from tillbook.incremental.event_archive import FILES, HISTORY, EventArchive
from tillbook.incremental.file_table import FilePartitionedTable
from tillbook.incremental.sales_store import BackfilledDailySales, IncrementalDailySales
from tillbook.incremental.star_schema import SalesStarSchema
from tillbook.reports.definitions import count_events_by_id
from tillbook.session import sql_settings
from tillbook.sources.ledger import UploadLedger
from tillbook.storage import paths
from tillbook.storage.scratch import materialize

MONDAY, TUESDAY, WEDNESDAY = (date(2023, 11, day) for day in (20, 21, 22))


def make_sales(spark, *rows):
    return make_sales_df(
        spark, [(day, region, "bolt", 1, price, "ann") for day, region, price in rows]
    )


@pytest.fixture
def dies_at(monkeypatch):
    """Return a helper that runs an update and fails its final commit step, after all data is written."""

    def run_with_failure(target, attr_name, update):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(target, attr_name, Mock(side_effect=OSError))
            update()

    return run_with_failure


@pytest.mark.parametrize(
    "query",
    [
        queries.load_sales_files,
        queries.load_event_archive,
        queries.daily_sales_upsert,
        queries.daily_sales_backfill,
        queries.device_analysis_incremental,
    ],
)
def test_rerun_in_same_directory_is_idempotent(spark, data_dirs, tmp_path, query):
    first_result = query(spark, data_dirs["awkward"], str(tmp_path)).collect()
    assert_rows_equal(query(spark, data_dirs["awkward"], str(tmp_path)), first_result)


def test_load_rewrites_only_newer_files_and_recovers_from_failure(
    spark, tmp_path, dies_at
):
    table = FilePartitionedTable(spark, str(tmp_path), schemas.SALES)
    first_batch = make_uploads_df(
        spark, *[upload(name, at(0), ["quantity", "1", "1"]) for name in "abc"]
    )
    second_batch = make_uploads_df(
        spark, upload("b", at(1), ["quantity", "2"]), upload("c", at(1), [])
    )
    table.load(first_batch)
    unchanged_files = set((tmp_path / "file_name=a").iterdir())
    dies_at(UploadLedger, "record", lambda: table.load(second_batch))
    table.load(second_batch)
    table.load(first_batch)
    assert_rows_equal(
        table.read().select("file_name", "quantity"), [("a", 1), ("a", 1), ("b", 2)]
    )
    assert set((tmp_path / "file_name=a").iterdir()) == unchanged_files


def test_archive_preserves_other_batches_and_replaces_individual_files(
    spark, tmp_path, dies_at
):
    def make_upload(name, upload_offset, user, event_offset=0):
        return upload(
            name,
            at(upload_offset),
            ["user_id,timestamp", f"{user},{at(event_offset).isoformat()}", f"{user},"],
        )

    archive = EventArchive(spark, str(tmp_path))
    with sql_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        archive.load_history(
            make_events_df(spark, [event(user="old"), event(user="undated", time=None)])
        )
        archive.load_files(
            make_uploads_df(
                spark,
                make_upload("a", 0, "withdrawn", 10**6),
                make_upload("b", 0, "beside"),
            )
        )
        archive.load_files(make_uploads_df(spark, make_upload("c", 0, "next day")))
        unchanged_files = {
            *tmp_path.glob("events/origin=history/*/*/*"),
            *tmp_path.glob("events/*/load=1/*/*"),
        }
        correction = make_uploads_df(
            spark, make_upload("a", 1, "corrected"), make_upload("c", -1, "outdated")
        )
        dies_at(paths, "touch", lambda: archive.load_files(correction))
        archive.load_files(correction)
        archive.load_history(make_events_df(spark, []))
    expected = [("old", HISTORY), ("undated", HISTORY)]
    expected += 2 * [(user, FILES) for user in ("corrected", "beside", "next day")]
    reopened_df = EventArchive(spark, str(tmp_path), name="reopened_archive").read()
    for events in (archive.read(), reopened_df):
        assert_rows_equal(events.select("user_id", "origin"), expected)
    assert len(unchanged_files) >= 4 and all(path.exists() for path in unchanged_files)
    single_day_df = reopened_df.filter("event_date = '2023-06-01'")
    assert "PartitionFilters: [isnotnull(event_date" in get_final_plan(single_day_df)


def test_later_or_repeated_load_preserves_surrogate_keys_and_existing_facts(
    spark, tmp_path, dies_at
):
    def get_region_keys():
        return dict(spark.sql("SELECT member, member_key FROM shop_region").collect())

    star_schema = SalesStarSchema(spark, "shop", str(tmp_path))
    star_schema.load(make_sales(spark, (MONDAY, "N", 1.0), (MONDAY, None, 1.0)), 1)
    initial_keys = get_region_keys()
    initial_fact_files = set(tmp_path.glob("shop/facts/load=1/*"))
    second_batch = make_sales(spark, (TUESDAY, "E", 1.0), (TUESDAY, None, 1.0))
    dies_at(paths, "touch", lambda: star_schema.load(second_batch, 2))
    keys_after_failure = get_region_keys()
    for _ in range(2):
        star_schema.load(second_batch, 2)
    assert (
        get_region_keys() == keys_after_failure
        and initial_keys.items() < keys_after_failure.items()
    )
    assert (
        spark.table("shop_facts").count() == 4
        and set(tmp_path.glob("shop/facts/load=1/*")) == initial_fact_files
    )


def test_merge_rounds_once_is_idempotent_and_applies_corrections(
    spark, tmp_path, dies_at
):
    store = IncrementalDailySales(spark, str(tmp_path))
    store.load_history(make_sales(spark, (None, None, 0.004), (MONDAY, "N", None)))
    header = "date,region,quantity,price"
    late_upload = upload("late", at(0), [header, ",,1,0.004", f"{TUESDAY},N,1,1"])
    dies_at(paths, "touch", lambda: store.merge(make_uploads_df(spark, late_upload)))
    initial_rows = [(None, None, 1, 0.0, 1, "kept"), (MONDAY, "N", 1, None, 1, "kept")]
    assert_rows_equal(store.read(), initial_rows)

    store.merge(make_uploads_df(spark, late_upload))
    store.merge(make_uploads_df(spark, late_upload))
    upserted_rows = [
        (None, None, 2, 0.01, 2, "updated"),
        (TUESDAY, "N", 1, 1.0, 1, "inserted"),
    ]
    assert_rows_equal(store.read(), [*upserted_rows, initial_rows[1]])
    assert spark.read.parquet(str(tmp_path / "report" / "version=1")).count() == len(
        upserted_rows
    )

    new_row = (WEDNESDAY, "N", 2, 6.0, 1, "inserted")
    store.merge(
        make_uploads_df(
            spark, late_upload, upload("further", at(1), [header, f"{WEDNESDAY},N,2,3"])
        )
    )
    assert_rows_equal(store.read(), [*upserted_rows, initial_rows[1], new_row])
    store.merge(make_uploads_df(spark, upload("late", at(2), [])))
    assert_rows_equal(store.read(), [*initial_rows, new_row])


def test_backfill_drops_deleted_rows_and_writes_only_requested_dates(spark, tmp_path):
    store = BackfilledDailySales(spark, str(tmp_path))
    store.load_history(
        make_sales(
            spark, (MONDAY, "N", 1.0), (TUESDAY, "N", 1.0), (WEDNESDAY, None, 1.0)
        )
    )
    store.rebuild(
        make_sales(spark, (MONDAY, "N", 9.0), (TUESDAY, "N", 2.0)), TUESDAY, WEDNESDAY
    )
    assert_rows_equal(
        store.read(), [(MONDAY, "N", 1, 1.0, 1, False), (TUESDAY, "N", 1, 2.0, 1, True)]
    )
    written_df = spark.read.parquet(str(tmp_path / "report" / "version=1"))
    assert_rows_equal(written_df.select("date"), [(TUESDAY,), (WEDNESDAY,)])


def test_ids_are_counted_once_across_failed_repeated_and_corrected_batches(
    spark, tmp_path, dies_at
):
    def make_batch(name, upload_offset, *users):
        lines = ["user_id,event_type,session_id", *[f"{user},view,s" for user in users]]
        return make_uploads_df(spark, upload(name, at(upload_offset), lines))

    store = IncrementalDeviceCounts(spark, str(tmp_path))
    store.load_history(
        make_events_df(
            spark, [event(user=user, device=None) for user in ("a", "", None)]
        )
    )
    dies_at(paths, "touch", lambda: store.merge(make_batch("abandoned", 0, "b", "x")))
    assert_rows_equal(store.read(), [(None, "view", 3, 2, 1, 0)])
    store.merge(make_batch("second", 0, "a", "b"))
    store.merge(make_batch("third", 0, "a", "b", "c", ""))
    store.merge(make_batch("second", 0, "a", "b"))
    assert_rows_equal(store.read(), [(None, "view", 9, 4, 1, 2)])
    store.merge(make_batch("third", 1, "b"))
    assert_rows_equal(store.read(), [(None, "view", 6, 3, 1, 1)])


def test_batch_lookup_does_not_shuffle_stored_ids(spark, tmp_path):
    store = IncrementalDeviceCounts(spark, str(tmp_path))
    store.load_history(
        make_events_df(spark, [event(user=str(user)) for user in range(50)])
    )
    id_counts = materialize(
        count_events_by_id(make_events_df(spark, [event(user="7", session="new")]))
    )
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = store.with_earlier_events(id_counts, 1).select("id", "before")
        plan = get_final_plan(result)
    assert_rows_equal(result, [("7", 1), ("new", 0)])
    # Only the incoming batch's IDs are shuffled, once for each of the two joins.
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 2
