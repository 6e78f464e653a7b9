"""Track which upload of each file has already been loaded into a folder."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.uploads import UPLOAD_KEYS, find_newer_uploads
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder


class UploadLedger:
    """An append-only log of processed uploads, stored in a hidden directory of the target folder.

    An entry is added only after the upload's rows are written, so the next run retries an interrupted
    load and skips a completed one.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path = paths.join(folder, "_ledger", "uploads")
        paths.make_folder(spark, self._path)

    def pending(self, uploads: DataFrame, scratch: ScratchFolder) -> DataFrame:
        """Return the header row of each file's latest upload, unless it or a newer one is in the ledger."""
        processed = self._spark.read.schema(uploads.select(UPLOAD_KEYS).schema).parquet(
            self._path
        )
        return find_newer_uploads(uploads, processed, scratch.store)

    def record(self, headers: DataFrame) -> None:
        """Mark the given uploads as processed."""
        headers.select(UPLOAD_KEYS).write.mode("append").parquet(self._path)
