"""Queries that replay stored data through a streaming job in micro-batches and return its final output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.tables import EVENTS, SALES
from tillbook.storage.scratch import resolve_output_path
from tillbook.streaming.events import BasketStream, DedupStream, SessionizationStream
from tillbook.streaming.replay import replay_table, replay_uploads
from tillbook.streaming.reports import (
    DailySalesStream,
    DeviceCountsStream,
    SlidingActivityStream,
)
from tillbook.streaming.uploads import FileIngestStream, LateRoutingStream


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the daily sales report from the transaction stream."""
    job = DailySalesStream(
        spark, resolve_output_path(spark, output_dir, "sales_stream")
    )
    return replay_table(job, SALES.history_path(data_dir), SALES.schema)


def stream_device_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the device report from the event stream, with exact distinct user and session counts."""
    job = DeviceCountsStream(
        spark, resolve_output_path(spark, output_dir, "device_stream")
    )
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def stream_sliding_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window_minutes: int = 60,
    slide_minutes: int = 15,
) -> DataFrame:
    """Count events and purchases per device type over sliding event-time windows."""
    folder = resolve_output_path(spark, output_dir, "activity_stream")
    window_duration = timedelta(minutes=window_minutes)
    slide_duration = timedelta(minutes=slide_minutes)
    job = SlidingActivityStream(spark, folder, window_duration, slide_duration)
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def stream_event_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event stream."""
    job = DedupStream(spark, resolve_output_path(spark, output_dir, "dedup_stream"))
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def stream_user_visits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_seconds: int = 1800,
) -> DataFrame:
    """Sessionize each user's events by inactivity gap, since session IDs may be missing or never expire."""
    folder = resolve_output_path(spark, output_dir, "visit_stream")
    job = SessionizationStream(spark, folder, timedelta(seconds=gap_seconds))
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def stream_basket_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wait_seconds: int = 1800,
) -> DataFrame:
    """Match basket additions to purchases in the event stream to find abandoned baskets."""
    folder = resolve_output_path(spark, output_dir, "basket_stream")
    job = BasketStream(spark, folder, timedelta(seconds=wait_seconds))
    return replay_table(job, EVENTS.history_path(data_dir), EVENTS.schema)


def stream_event_file_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest uploaded event files into a typed table exactly once, applying any re-uploads."""
    job = FileIngestStream(
        spark, resolve_output_path(spark, output_dir, "ingest_stream")
    )
    return replay_uploads(job, EVENTS.uploads(spark, data_dir))


def stream_late_event_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allowance_minutes: int = 120,
) -> DataFrame:
    """Route incoming events as on-time, late or invalid, and count them per upload day."""
    folder = resolve_output_path(spark, output_dir, "routing_stream")
    job = LateRoutingStream(spark, folder, timedelta(minutes=allowance_minutes))
    return replay_uploads(job, EVENTS.uploads(spark, data_dir))
