"""Streaming jobs for uploaded event files. All lines of an upload must arrive in the same micro-batch."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.times import to_calendar_date, interval_literal
from tillbook.incremental.file_table import FilePartitionedTable
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import align_by_keys, union_by_name
from tillbook.sources.uploads import (
    UPLOAD_KEYS,
    parse_records,
    select_file_version,
    extract_upload_headers,
)
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder
from tillbook.storage.versioned import VersionedTable
from tillbook.streaming.job import StreamJob

ROUTES = ("timely", "late", "invalid")


class FileIngestStream(StreamJob):
    """Ingest event files into a typed table, keeping each file's latest upload regardless of arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._table = FilePartitionedTable(spark, self.path("events"), schemas.EVENTS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.load(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


class LateRoutingStream(StreamJob):
    """Route the records of each file's first upload to ``events/route=timely``, ``late`` or ``invalid``.

    Uploads must arrive in chronological order. A record is invalid if its event time is null or after
    its upload time. It is late if its event time is before the cutoff for its upload date: the maximum
    valid event time uploaded on earlier dates, minus ``allowance``. The cutoff acts as a watermark,
    except that future timestamps cannot advance it, it is independent of micro-batch boundaries, and
    late records are retained for backfill.
    """

    _FILES = "file_name string, upload_date date, latest_valid timestamp_ntz"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowance: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, folder)
        self._allowance = allowance
        self._files = VersionedTable(
            spark, self.path("files"), self._FILES, ["file_name"]
        )
        paths.make_folder(spark, self.path("events"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_files = self._files.read(batch_id)
        is_valid = F.col("timestamp") <= F.col("uploaded_at")

        def select_new_files(uploads: DataFrame) -> DataFrame:
            return select_file_version(uploads, "first").join(
                processed_files, "file_name", "left_anti"
            )

        with ScratchFolder(self.spark) as scratch:
            headers = extract_upload_headers(batch_df, select_new_files, scratch.store)
            headers = headers.withColumn("upload_date", to_calendar_date("uploaded_at"))
            records_and_headers = union_by_name(
                [parse_records(batch_df, headers, schemas.EVENTS), headers]
            )
            max_valid_time = F.max(F.when(is_valid, F.col("timestamp")))
            file_stats = aggregate(
                records_and_headers,
                ["file_name", "upload_date"],
                latest_valid=max_valid_time,
            )
            self._files.merge(file_stats, batch_id)

            headers = scratch.store(headers.join(self._cutoffs(), "upload_date"))
            is_late = is_valid & (F.col("timestamp") < F.col("cutoff"))
            routed = parse_records(batch_df, headers, schemas.EVENTS).select(
                *UPLOAD_KEYS,
                *schemas.EVENTS.names,
                F.when(is_late, "late")
                .when(is_valid, "timely")
                .otherwise("invalid")
                .alias("route"),
                F.lit(batch_id).alias("batch"),
            )
            writer = routed.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self.path("events"), mode="overwrite", partitionBy=["route", "batch"]
            )

    def routed_events(self) -> DataFrame:
        """Return all records written so far, with their upload keys and ``route``."""
        schema = f"file_name string, uploaded_at timestamp_ntz, {schemas.EVENTS.toDDL()}, route string"
        return self.spark.read.schema(schema).parquet(self.path("events")).drop("batch")

    def read(self) -> DataFrame:
        """Return the cutoff and the record count per route for each upload date."""
        route_counts = {
            f"{route}_count": F.count_if(F.col("route") == route) for route in ROUTES
        }
        daily = aggregate(
            self.routed_events(),
            [to_calendar_date("uploaded_at").alias("upload_date")],
            **route_counts,
        )
        return align_by_keys([self._cutoffs(), daily], ["upload_date"]).fillna(
            0, list(route_counts)
        )

    def _cutoffs(self) -> DataFrame:
        daily_max = aggregate(
            self._files.read(), ["upload_date"], latest=F.max("latest_valid")
        )
        # An unpartitioned window is safe here because there is only one row per calendar day.
        prior_days_window = Window.orderBy("upload_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = F.max("latest").over(prior_days_window) - interval_literal(
            self._allowance
        )
        return daily_max.select("upload_date", cutoff.alias("cutoff"))
