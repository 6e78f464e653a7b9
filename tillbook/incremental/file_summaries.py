"""Per-file partial aggregates used to update stored reports incrementally."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.sources.uploads import (
    UPLOAD_KEYS,
    parse_records,
    find_newer_uploads,
    select_file_version,
)
from tillbook.storage import paths
from tillbook.storage.batches import BatchPartitionedTable
from tillbook.storage.scratch import ScratchFolder

_HEADERS_SCHEMA = (
    "file_name string, uploaded_at timestamp_ntz, header_line_no long, header string"
)


class FileSummaries:
    """Parses and aggregates each upload once, using only the latest upload of each file.

    Deliveries can therefore repeat, overlap or correct earlier ones. ``summarize`` converts typed
    records to partial aggregates and must include ``file_name`` and ``uploaded_at`` in its grouping keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        summarize: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._folder = paths.join(folder, "summaries")
        self._uploads = BatchPartitionedTable(
            spark, paths.join(folder, "uploads"), _HEADERS_SCHEMA
        )
        self._schema = schema
        self._summarize = summarize

    def take_in(self, uploads: DataFrame, version: int) -> DataFrame | None:
        """Ingest new uploads and return the latest summaries of all files, or None if nothing is new.

        ``version`` is the report version about to be committed. If the commit never happens, the next call
        reuses the version and overwrites this call's output, keeping the uploads and report consistent.
        """
        summary_table = self._store(uploads, version)
        if summary_table is None:
            return None
        return summary_table.read().join(
            select_file_version(self._uploads.read()), UPLOAD_KEYS, "left_semi"
        )

    def changes(self, uploads: DataFrame, version: int) -> DataFrame | None:
        """Like ``take_in``, but return only the new summaries (``sign`` 1) and those they supersede (-1)."""
        summary_table = self._store(uploads, version)
        if summary_table is None:
            return None
        added = summary_table.read_batch(version).withColumn("sign", F.lit(1))
        previous_uploads = select_file_version(self._uploads.read(before=version))
        superseded = previous_uploads.join(
            self._uploads.read_batch(version), "file_name", "left_semi"
        )
        if superseded.isEmpty():
            return added
        retracted = summary_table.read(before=version).join(
            superseded, UPLOAD_KEYS, "left_semi"
        )
        return added.unionByName(retracted.withColumn("sign", F.lit(-1)))

    def _store(self, uploads: DataFrame, version: int) -> BatchPartitionedTable | None:
        with ScratchFolder(self._spark) as scratch:
            new_uploads = find_newer_uploads(
                uploads, self._uploads.read(before=version), scratch.store
            )
            new_uploads = self._uploads.write(new_uploads, version)
        if new_uploads.isEmpty():
            return None
        summaries = self._summarize(parse_records(uploads, new_uploads, self._schema))
        summary_table = BatchPartitionedTable(
            self._spark, self._folder, summaries.schema
        )
        summary_table.write(summaries, version)
        return summary_table
