"""Reports maintained incrementally by streaming aggregations."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.columns import is_event, all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.reports.definitions import DEVICE_KEYS, SALES_KEYS, daily_sales
from tillbook.storage.versioned import VersionedTable
from tillbook.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from tillbook.streaming.state import aggregate_with_new_key_flag


class DailySalesStream(StreamJob):
    """Maintains the daily sales report. The state holds unrounded sums, one row per day and region."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._report = VersionedTable(
            spark, self.path("report"), schemas.DAILY_SALES, SALES_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return daily_sales(stream_df)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.replace(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._report.read()


class DeviceCountsStream(StreamJob):
    """Maintains the device report with exact distinct counts.

    Streaming aggregations do not support these directly, so the state holds one row per group and ID,
    plus one for each group's event count. Each batch adds its count of first-seen IDs to the stored report.
    """

    output_mode = "update"
    settings = ROCKSDB_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._report = VersionedTable(
            spark, self.path("report"), schemas.DEVICE_COUNTS, DEVICE_KEYS
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.withColumn("event", F.lit(""))
        ids_df = events_df.unpivot(
            list(DEVICE_KEYS), ["event", "user_id", "session_id"], "kind", "id"
        )
        return aggregate_with_new_key_flag(
            ids_df.filter(all_not_null("id")), ids_df.columns, rows=F.count("*")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        kind, is_new = F.col("kind"), F.col("is_new")
        changes_df = aggregate(
            batch_df,
            DEVICE_KEYS,
            event_count=F.max(F.when(kind == "event", F.col("rows"))),
            unique_users=F.count_if(is_new & (kind == "user_id")),
            unique_sessions=F.count_if(is_new & (kind == "session_id")),
        )
        report_df = aggregate(
            union_by_name([self._report.read(batch_id), changes_df]),
            DEVICE_KEYS,
            event_count=F.max("event_count"),
            unique_users=F.sum("unique_users"),
            unique_sessions=F.sum("unique_sessions"),
        )
        self._report.replace(report_df, batch_id)

    def read(self) -> DataFrame:
        return self._report.read()


class SlidingActivityStream(StreamJob):
    """Counts events and purchases per device type over sliding event-time windows.

    Windows never close, so late rows still update the windows they belong to. State grows with the time
    range covered rather than with event volume, and each batch writes only the windows it changed.
    """

    output_mode = "update"
    _COLUMNS = (
        "window_start timestamp_ntz, window_end timestamp_ntz, device_type string, "
        "event_count long, buy_count long"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(hours=1),
        slide: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, folder)
        self._durations = [
            f"{duration.total_seconds()} seconds" for duration in (length, slide)
        ]
        keys = ["window_start", "device_type"]
        self._counts = VersionedTable(spark, self.path("counts"), self._COLUMNS, keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        counts_df = aggregate(
            stream_df.filter(all_not_null("timestamp")),
            [F.window("timestamp", *self._durations), "device_type"],
            event_count=F.count("*"),
            buy_count=F.count_if(is_event("buy")),
        )
        return counts_df.withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()
