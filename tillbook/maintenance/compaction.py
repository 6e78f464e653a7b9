"""A date-partitioned event table, with compaction of the small files that ingestion produces."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.times import to_calendar_date
from tillbook.maintenance.rewrite import RewritableTable
from tillbook.operators.aggregates import aggregate
from tillbook.operators.joins import join_null_safe
from tillbook.operators.ordering import with_global_row_number
from tillbook.operators.reshape import from_rows
from tillbook.sources.uploads import UPLOAD_KEYS, parse_records, get_file_headers
from tillbook.storage.scratch import ScratchFolder

TARGET_BYTES = 128 << 20

_LINES_PER_WRITER = 2_000_000
# A partition's compacted size is only known after one pass, so it can take a second pass to converge.
_MAX_PASSES = 4


class DailyEvents:
    """Events partitioned by ``event_date``. Events without a date go to the null partition."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        schema = StructType(list(schemas.EVENTS)).add("event_date", "date")
        self._table = RewritableTable(spark, folder, schema, "event_date")

    def load(self, uploads: DataFrame) -> None:
        """Load the current files' records, writing separate files for each upload. No-op if already loaded."""
        if self._table.is_loaded():
            return
        headers = get_file_headers(uploads)
        chunk_id = F.floor(F.col("line_no") / _LINES_PER_WRITER).alias("stretch")
        with ScratchFolder(self._spark) as scratch:
            chunks = uploads.select(*UPLOAD_KEYS, chunk_id).distinct()
            chunks = chunks.join(headers, UPLOAD_KEYS, "left_semi")
            writers = scratch.store(with_global_row_number(chunks, chunks.columns))
            records = parse_records(uploads, headers, schemas.EVENTS).select(
                "*", chunk_id
            )
            records = records.join(writers, chunks.columns).withColumn(
                "event_date", to_calendar_date("timestamp")
            )
            self._table.load(
                records.repartitionById(
                    max(writers.count(), 1), F.col("position").cast("int")
                )
            )

    def read(self) -> DataFrame:
        """Return all events with their ``event_date``."""
        return self._table.read()

    def sizes(self) -> DataFrame:
        """Return each partition's file count (``files``), total size (``bytes``) and max file size (``largest``)."""
        files = (
            self.read()
            .select("event_date", "_metadata.file_path", "_metadata.file_size")
            .distinct()
        )
        file_size = F.col("file_size")
        return aggregate(
            files,
            ["event_date"],
            files=F.count("*"),
            bytes=F.sum(file_size),
            largest=F.max(file_size),
        )

    def compact(self, target_bytes: int = TARGET_BYTES) -> None:
        """Rewrite partitions whose files average under half the target size, or with a file over twice the target."""
        has_too_many_files = F.col("files") > F.ceil(
            F.col("bytes") / (target_bytes / 2)
        )
        needs_rewrite = has_too_many_files | (F.col("largest") > 2 * target_bytes)
        for _ in range(_MAX_PASSES):
            # Safe to collect: at most one row per calendar day.
            if not (partitions := self.sizes().filter(needs_rewrite).collect()):
                return
            plan = from_rows(
                self._spark,
                _assign_writers(partitions, target_bytes),
                "event_date date, first int, files int",
            )
            # Filter on literal dates so that partition pruning skips the other days.
            dates = [partition.event_date for partition in partitions]
            date_filter = F.col("event_date").isin([date for date in dates if date])
            events = self.read().filter(
                date_filter | (F.col("event_date").isNull() & (None in dates))
            )
            round_robin_key = F.pmod(
                F.hash("_metadata.file_path") + F.col("_metadata.row_index"),
                F.lit(2**30),
            )
            events = join_null_safe(
                events.withColumn("turn", round_robin_key.cast("int")),
                plan,
                ["event_date"],
            )
            self._table.replace(
                events.withColumn(
                    "writer", F.col("first") + F.col("turn") % F.col("files")
                )
            )
        raise RuntimeError(
            f"Some days cannot be stored in files of about {target_bytes} bytes"
        )


def _assign_writers(partitions: list[Row], target_bytes: int) -> Iterator[tuple]:
    """Yield each partition's date, first writer id and output file count."""
    first_writer_id = 0
    for partition in partitions:
        num_files = math.ceil(partition.bytes / target_bytes)
        yield partition.event_date, first_writer_id, num_files
        first_writer_id += num_files
