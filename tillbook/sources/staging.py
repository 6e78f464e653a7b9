"""Stage uploaded CSV files in shared storage, preserving every line."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate
from tillbook.session import get_shuffle_partitions
from tillbook.sources.ledger import UploadLedger
from tillbook.sources.uploads import UPLOAD_KEYS
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder

# About 20 MB of typical lines.
LINES_PER_PART = 250_000


def stage_uploads(
    uploads: DataFrame,
    folder: str,
    sources: Sequence[str] = (),
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write each file's latest upload to ``folder/file_name=<name>/``, leaving other partitions untouched.

    A newer upload overwrites the staged one, even if it is shorter or empty; already staged and older
    uploads are skipped. Line content and line endings are preserved.

    A file of up to ``lines_per_part`` lines is written as one part. Longer files are split into consecutive
    parts that are written in parallel and whose names sort in line order. Each part starts with the header,
    so it is a standalone CSV file; without the repeated headers, the parts concatenate to the uploaded bytes.

    Nothing is written if ``folder`` contains the input uploads or overlaps one of ``sources``.
    """
    spark = uploads.sparkSession
    paths.check_no_input_overlap(uploads, folder)
    for source in sources:
        paths.check_no_overlap(spark, source, folder)
    paths.make_folder(spark, folder)
    num_partitions = get_shuffle_partitions(spark)

    def get_partition_id(line_no: Column) -> Column:
        line_count = F.col("last_line_no") - F.col("header_line_no") + 1
        num_parts = F.least(F.ceil(line_count / lines_per_part), F.lit(num_partitions))
        part_id = F.greatest(
            F.floor((line_no - F.col("header_line_no")) * num_parts / line_count),
            F.lit(0),
        )
        return (
            F.pmod(F.hash("file_name"), num_partitions - num_parts + 1) + part_id
        ).cast("int")

    ledger = UploadLedger(spark, folder)
    with ScratchFolder(spark) as scratch:
        upload_lengths = aggregate(uploads, UPLOAD_KEYS, last_line_no=F.max("line_no"))
        pending = scratch.store(
            ledger.pending(uploads, scratch).join(upload_lengths, UPLOAD_KEYS)
        )
        lines = uploads.join(pending, UPLOAD_KEYS).withColumn(
            "writer", get_partition_id(F.col("line_no"))
        )
        overflow_lines = lines.filter(
            F.col("writer") != get_partition_id(F.col("header_line_no"))
        )
        extra_parts = overflow_lines.select(
            "file_name", "writer", "header_line_no", "header"
        ).distinct()
        header_copies = extra_parts.withColumnsRenamed(
            {"header_line_no": "line_no", "header": "line"}
        )
        (
            lines.select(header_copies.columns)
            .unionByName(header_copies)
            .repartitionById(num_partitions, "writer")
            .sortWithinPartitions("file_name", "line_no")
            .select("file_name", "line")
            .write.partitionBy("file_name")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", 0)
            .mode("overwrite")
            .text(folder, lineSep="\n")
        )
        ledger.record(pending)
