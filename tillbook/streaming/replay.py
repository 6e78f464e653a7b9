"""Replay stored data through a streaming job: a backfill on the first run, then incremental loads."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.columns import sum_or_zero
from tillbook.functions.times import epoch_seconds
from tillbook.operators.aggregates import collect_metrics
from tillbook.operators.reshape import empty_dataframe
from tillbook.session import limit_shuffle_partitions
from tillbook.sources.uploads import UPLOAD_KEYS
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder
from tillbook.streaming.job import StreamJob

DEFAULT_BATCH_COUNT = 3
MAX_BATCH_BYTES = 64 << 30

# State store partitions are never coalesced, and each is written in every batch.
_ROWS_PER_STATE_PARTITION = 500_000
_BYTES_PER_LINE = 100


def replay_table(
    job: StreamJob,
    path: str,
    schema: StructType,
    batches: int = DEFAULT_BATCH_COUNT,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a Parquet table's unprocessed files through a job and return the job's output.

    The table is split into about ``batches`` micro-batches, or more if they would exceed ``batch_bytes``.
    Batches consist of whole files, so a table with too few is staged as smaller files in the job's landing
    zone. The first run makes this choice permanently, because a stream cannot change its source.
    """
    spark = job.spark
    source_df = job.spark.read.schema(schema).parquet(path)
    row_count = source_df.count()
    has_checkpoint = paths.exists(spark, job.path("checkpoint"))
    landing_zone = _LandingZone(job, ["source_file"])
    if (
        paths.exists(spark, landing_zone.folder)
        or not has_checkpoint
        and _listed(spark, path).files < max(batches, 2)
    ):
        source_df = source_df.withColumn("source_file", F.col("_metadata.file_path"))
        with ScratchFolder(spark) as scratch:
            if not (
                pending_keys_df := scratch.store(landing_zone.lacking(source_df))
            ).isEmpty():
                rows_per_file = math.ceil(
                    row_count / (batches * spark.sparkContext.defaultParallelism)
                )
                landing_zone.deliver(source_df, pending_keys_df, rows_per_file)
        path = landing_zone.folder
        options = {"recursiveFileLookup": True}
    else:
        options = {}

    file_stats = _listed(spark, path)
    if file_stats.size > batches * batch_bytes:
        options["maxBytesPerTrigger"] = batch_bytes
    else:
        options["maxFilesPerTrigger"] = max(math.ceil(file_stats.files / batches), 1)
    with limit_shuffle_partitions(spark, row_count // _ROWS_PER_STATE_PARTITION):
        job.catch_up(spark.readStream.options(**options).schema(schema).parquet(path))
    return job.read()


def replay_uploads(
    job: StreamJob,
    uploads_df: DataFrame,
    batches: int = DEFAULT_BATCH_COUNT,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream unprocessed uploads through a job in upload order and return the job's output.

    A large upload spans many files, so batches cannot be split on file boundaries. Instead, the upload log
    is split into time periods, and the job restarts from its checkpoint after each period's new uploads
    are staged.
    """
    landing_zone = _LandingZone(job, UPLOAD_KEYS)
    upload_seconds = epoch_seconds("uploaded_at")
    stats = collect_metrics(
        uploads_df,
        first=F.min(upload_seconds),
        last=F.max(upload_seconds),
        lines=F.count("*"),
    )
    num_periods = max(batches, math.ceil(stats.lines * _BYTES_PER_LINE / batch_bytes))
    period = F.floor(
        (upload_seconds - stats.first)
        * num_periods
        / (F.lit(stats.last) - stats.first + 1)
    )

    def process_staged_uploads() -> None:
        reader = job.spark.readStream.option("recursiveFileLookup", True)
        job.catch_up(reader.schema(schemas.UPLOADS).parquet(landing_zone.folder))

    with ScratchFolder(job.spark) as scratch:
        pending_keys_df = scratch.store(landing_zone.lacking(uploads_df))
        pending_periods = collect_metrics(
            pending_keys_df, periods=F.collect_set(period)
        ).periods
        for period_index in sorted(pending_periods):
            landing_zone.deliver(
                uploads_df.filter(period == period_index), pending_keys_df
            )
            process_staged_uploads()
    if not pending_periods:
        process_staged_uploads()
    return job.read()


def _listed(spark: SparkSession, path: str) -> Row:
    """Return the count (``files``) and total bytes (``size``) of the data files under a path."""
    files_df = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return collect_metrics(files_df, files=F.count("*"), size=sum_or_zero("length"))


class _LandingZone:
    """A job's dedicated source directory, where rows are staged in groups identified by ``keys``.

    A file source treats rewritten files as new data, so a completed delivery is never rewritten. An
    incomplete delivery has not been streamed yet, and the next delivery overwrites it.
    """

    def __init__(self, job: StreamJob, keys: Sequence[str]):
        self._spark, self._keys = job.spark, list(keys)
        self.folder = job.path("inbox")

    def lacking(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys in ``df`` that have not been staged yet."""
        paths.make_folder(self._spark, self.folder)
        keys_df = df.select(self._keys).distinct()
        staged_paths = self._finished()
        reader = self._spark.read.schema(keys_df.schema)
        staged_df = (
            reader.parquet(*staged_paths)
            if staged_paths
            else empty_dataframe(self._spark, keys_df.schema)
        )
        return keys_df.join(staged_df.distinct(), self._keys, "left_anti")

    def deliver(
        self, df: DataFrame, keys_df: DataFrame, rows_per_file: int = 0
    ) -> None:
        """Stage the rows of ``df`` that match ``keys_df`` as a single delivery."""
        folder = paths.join(self.folder, f"delivery-{len(self._finished())}")
        writer = df.join(keys_df, self._keys, "left_semi").write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(folder, mode="overwrite")
        paths.touch(self._spark, paths.join(folder, "_DELIVERED"))

    def _finished(self) -> list[str]:
        folders = [
            paths.join(self.folder, name)
            for name in paths.list_names(self._spark, self.folder)
        ]
        return [
            folder
            for folder in folders
            if paths.exists(self._spark, paths.join(folder, "_DELIVERED"))
        ]
