"""Queries that load a table and then run maintenance on it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.maintenance.compaction import TARGET_BYTES, DailyEvents
from tillbook.maintenance.retention import RetainedEvents
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project, align_by_keys
from tillbook.sources.tables import EVENTS
from tillbook.storage.scratch import materialize, resolve_output_path


def compact_event_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = TARGET_BYTES,
) -> DataFrame:
    """Load uploaded events into a date-partitioned table, compact it, and return daily file and row statistics."""
    table = DailyEvents(spark, resolve_output_path(spark, output_dir, "daily_events"))
    table.load(EVENTS.uploads(spark, data_dir))
    stats_before = materialize(
        project(table.sizes(), event_date="event_date", files_before="files")
    )
    table.compact(target_bytes)
    stats_after = project(
        table.sizes(), event_date="event_date", files_after="files", bytes_after="bytes"
    )
    session_count = F.count_distinct("session_id")
    event_stats = aggregate(
        table.read(),
        ["event_date"],
        event_count=F.count("*"),
        unique_sessions=session_count,
    )
    return align_by_keys([stats_before, stats_after, event_stats], ["event_date"])


def erase_lapsed_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = date(2023, 9, 1),
) -> DataFrame:
    """Load the event history, delete users inactive since the cutoff, and return deleted and retained counts."""
    table = RetainedEvents(
        spark, resolve_output_path(spark, output_dir, "retained_events")
    )
    table.load(EVENTS.history(spark, data_dir))
    return table.erase_lapsed_users(cutoff)
