"""Queries that initialize a table from historical data or a first delivery, then update it incrementally."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.incremental.device_store import IncrementalDeviceCounts
from tillbook.incremental.event_archive import EventArchive
from tillbook.incremental.file_table import FilePartitionedTable
from tillbook.incremental.sales_store import BackfilledDailySales, IncrementalDailySales
from tillbook.incremental.star_schema import SalesStarSchema
from tillbook.operators.reshape import union_by_name
from tillbook.sources.tables import EVENTS, SALES
from tillbook.sources.uploads import split_deliveries
from tillbook.storage.scratch import resolve_output_path


def load_sales_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    second_delivery_from: date = date(2023, 12, 9),
) -> DataFrame:
    """Load the sales uploads into a typed table in two deliveries, and return the table."""
    table = FilePartitionedTable(
        spark, resolve_output_path(spark, output_dir, "sales_records"), SALES.schema
    )
    for delivery in split_deliveries(
        SALES.uploads(spark, data_dir), [second_delivery_from]
    ):
        table.load(delivery)
    return table.read()


def load_event_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Archive historical and uploaded events by date, and return daily statistics."""
    archive = EventArchive(
        spark, resolve_output_path(spark, output_dir, "event_archive"), table
    )
    archive.load_history(EVENTS.history(spark, data_dir))
    archive.load_files(EVENTS.uploads(spark, data_dir))
    return archive.days()


def daily_sales_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily report from historical sales, upsert the uploaded sales, and return the result."""
    store = IncrementalDailySales(
        spark, resolve_output_path(spark, output_dir, "merged_sales")
    )
    store.load_history(SALES.history(spark, data_dir))
    store.merge(SALES.uploads(spark, data_dir))
    return store.read()


def daily_sales_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = date(2023, 11, 24),
    last_day: date = date(2023, 11, 30),
) -> DataFrame:
    """Build the daily report from historical sales, and backfill a date range with late-arriving uploads."""
    store = BackfilledDailySales(
        spark, resolve_output_path(spark, output_dir, "backfilled_sales")
    )
    history = SALES.history(spark, data_dir)
    store.load_history(history)
    store.rebuild(
        union_by_name([history, SALES.records(spark, data_dir)]), first_day, last_day
    )
    return store.read()


def device_analysis_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the device report from historical events, merge the uploaded events, and return the result."""
    store = IncrementalDeviceCounts(
        spark, resolve_output_path(spark, output_dir, "device_report")
    )
    store.load_history(EVENTS.history(spark, data_dir))
    store.merge(EVENTS.uploads(spark, data_dir))
    return store.read()


def sales_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Load historical and then uploaded sales into a star schema, and return totals per dimension member.

    Tables are stored in ``output_dir``, or the session's warehouse directory by default. Pass ``name`` to
    reuse a star schema; otherwise the name is derived from ``output_dir``, or is random if that is unset.
    """
    schema_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, output_dir) if output_dir else uuid.uuid4()
    )
    star_schema = SalesStarSchema(
        spark, name or f"sales_star_{schema_id.hex[:12]}", output_dir
    )
    star_schema.load(SALES.history(spark, data_dir), 1)
    star_schema.load(SALES.records(spark, data_dir), 2)
    return star_schema.member_totals()
