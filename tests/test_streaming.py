"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward_data import write_tables
from tests.support import (
    assert_rows_equal,
    at,
    event,
    make_events_df,
    get_final_plan,
    run_sql,
    upload,
    make_uploads_df,
)
from tillbook import sqlspec
from tillbook.sources.tables import EVENTS, SALES
from tillbook.streaming.events import BasketStream, DedupStream, SessionizationStream
from tillbook.streaming.replay import replay_table, replay_uploads
from tillbook.streaming.reports import (
    DailySalesStream,
    DeviceCountsStream,
    SlidingActivityStream,
)
from tillbook.streaming.uploads import FileIngestStream, LateRoutingStream

SECONDS_PER_DAY = 86_400


def replay_sales_history(job, data_dir):
    return replay_table(job, SALES.history_path(data_dir), SALES.schema)


def replay_event_history(job, data_dir):
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def replay_event_uploads(job, data_dir):
    return replay_uploads(job, EVENTS.uploads(job.spark, data_dir))


JOBS = {
    "stream_daily_sales": (DailySalesStream, replay_sales_history),
    "stream_device_analysis": (DeviceCountsStream, replay_event_history),
    "stream_sliding_activity": (SlidingActivityStream, replay_event_history),
    "stream_event_dedup": (DedupStream, replay_event_history),
    "stream_user_visits": (SessionizationStream, replay_event_history),
    "stream_basket_conversion": (BasketStream, replay_event_history),
    "stream_event_file_ingest": (FileIngestStream, replay_event_uploads),
    "stream_late_event_routing": (LateRoutingStream, replay_event_uploads),
}


def run_micro_batch(job, batch_df):
    """Process the rows as one micro-batch and return the job's updated output."""
    batch_df.write.parquet(job.path("inbox"), mode="append")
    job.catch_up(
        job.spark.readStream.schema(batch_df.schema).parquet(job.path("inbox"))
    )
    return job.read()


@pytest.mark.parametrize("name", ["stream_sliding_activity", "stream_user_visits"])
def test_many_micro_batches_match_reference_sql_across_compaction(
    spark, data_dirs, tmp_path, name
):
    source = str(tmp_path / "events")
    EVENTS.history(spark, data_dirs["awkward"]).repartition(19).write.parquet(source)
    result_df = replay_table(
        JOBS[name][0](spark, str(tmp_path / "job")), source, EVENTS.schema, batches=19
    )
    assert_rows_equal(
        result_df, run_sql(data_dirs["awkward"], sqlspec.load_statement(name))[1]
    )
    assert len(list(tmp_path.glob("job/*/_commits/*-full"))) == 1


def test_late_events_extend_and_merge_visits(spark, tmp_path):
    job = SessionizationStream(spark, str(tmp_path))

    def process_events(*seconds):
        events_df = make_events_df(spark, [event(time=at(s)) for s in seconds])
        return run_micro_batch(job, events_df).drop("user_id", "buy_count")

    assert_rows_equal(
        process_events(0, 3600, 5400.5), [(at(s), at(s), 1) for s in (0, 3600, 5400.5)]
    )
    assert_rows_equal(
        process_events(1800), [(at(0), at(3600), 3), (at(5400.5), at(5400.5), 1)]
    )
    assert_rows_equal(process_events(-1800, 3600, 3601), [(at(-1800), at(5400.5), 7)])


def test_updates_visits_spanning_midnight_and_multiple_days(spark, tmp_path):
    job = SessionizationStream(spark, str(tmp_path))
    midnight = SECONDS_PER_DAY // 2
    batches = [
        {
            "owl": [midnight - 1],
            "lark": [midnight + 1799],
            "guest": range(0, 5 * SECONDS_PER_DAY + 1, 1800),
        },
        {"owl": [midnight + 1799], "guest": [3 * SECONDS_PER_DAY + 1]},
        {"lark": [midnight - 1800, midnight - 1]},
    ]
    for batch in batches:
        run_micro_batch(
            job,
            make_events_df(
                spark, [event(user=u, time=at(s)) for u in batch for s in batch[u]]
            ),
        )
    expected = [
        ("owl", at(midnight - 1), at(midnight + 1799), 2, 0),
        ("lark", at(midnight - 1800), at(midnight + 1799), 3, 0),
        ("guest", at(0), at(5 * SECONDS_PER_DAY), 242, 0),
    ]
    assert_rows_equal(job.read(), expected)


def test_purchase_matches_basket_add_regardless_of_arrival_order(spark, tmp_path):
    job = BasketStream(spark, str(tmp_path))

    def process_events(event_type, *seconds):
        events_df = make_events_df(spark, [event(event_type, at(s)) for s in seconds])
        return run_micro_batch(job, events_df).select("added_at", "bought_at")

    assert_rows_equal(process_events("buy", 3599), [])
    assert_rows_equal(
        process_events("basket_add", 1798, 1799),
        [(at(1798), None), (at(1799), at(3599))],
    )
    assert_rows_equal(
        process_events("buy", 1797, 3598), [(at(1798), at(3598)), (at(1799), at(3598))]
    )


def test_latest_upload_takes_precedence_even_if_empty_and_received_first(
    spark, tmp_path
):
    job = FileIngestStream(spark, str(tmp_path))
    run_micro_batch(
        job,
        make_uploads_df(
            spark, upload("a", at(1), []), upload("b", at(0), ["user_id", "old"])
        ),
    )
    older_upload = upload("a", at(0), ["user_id", "x"])
    newer_upload = upload("b", at(1), ["user_id", "007"])
    stored_df = run_micro_batch(job, make_uploads_df(spark, older_upload, newer_upload))
    assert_rows_equal(stored_df.select("file_name", "user_id"), [("b", "007")])


def test_late_event_cutoff_is_derived_from_valid_records_of_previous_days(
    spark, tmp_path
):
    job = LateRoutingStream(spark, str(tmp_path), allowance=timedelta(seconds=10))

    def process_upload(file_name, upload_seconds, *event_seconds):
        lines = ["timestamp", *[at(s).isoformat() for s in event_seconds]]
        return run_micro_batch(
            job, make_uploads_df(spark, upload(file_name, at(upload_seconds), lines))
        )

    process_upload("a", 0, 0, 1)
    process_upload("b", SECONDS_PER_DAY, SECONDS_PER_DAY)
    process_upload("a", SECONDS_PER_DAY + 1, -500)
    daily_counts_df = process_upload("c", SECONDS_PER_DAY + 2, -10, -11)
    assert_rows_equal(
        daily_counts_df,
        [(date(2023, 6, 1), None, 1, 0, 1), (date(2023, 6, 2), at(-10), 2, 1, 0)],
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "events" / "route=late")).select("timestamp"),
        [(at(-11),)],
    )


def test_micro_batches_respect_byte_limit(spark, data_dirs, tmp_path):
    source = str(tmp_path / "sales")
    SALES.history(spark, data_dirs["awkward"]).repartition(5).write.parquet(source)
    replay_table(
        DailySalesStream(spark, str(tmp_path / "job")),
        source,
        SALES.schema,
        batch_bytes=1000,
    )
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]*"))) == 5


def test_deduplication_scans_only_output_for_dates_in_batch(spark, tmp_path):
    job = DedupStream(spark, str(tmp_path))
    run_micro_batch(
        job,
        make_events_df(
            spark,
            [
                event(time=None),
                *(event(time=at(day * SECONDS_PER_DAY)) for day in range(5)),
            ],
        ),
    )
    new_events_df = job.unseen(
        make_events_df(
            spark,
            [
                event(time=None),
                event(time=at(SECONDS_PER_DAY)),
                event(time=at(SECONDS_PER_DAY + 1)),
            ],
        ),
        1,
    )
    assert_rows_equal(new_events_df, [event(time=at(SECONDS_PER_DAY + 1))])
    assert len(
        new_events_df.inputFiles()
    ) == 2 and "PartitionFilters: [isnotnull(batch" in get_final_plan(new_events_df)
    assert not (tmp_path / "checkpoint" / "state").exists()
