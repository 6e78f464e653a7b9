"""File sinks that overwrite a directory. Each rejects an output directory that contains its input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.columns import ColumnOrName
from tillbook.storage import paths

# Standard CSV: quotes are doubled, not backslash-escaped, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(frame: DataFrame, folder: str) -> None:
    """Write one CSV file with a header per partition; the file names sort in partition order."""
    paths.check_no_input_overlap(frame, folder)
    frame.write.options(**_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        folder, mode="overwrite"
    )


def write_single_csv(
    frame: DataFrame, folder: str, order_by: Sequence[ColumnOrName]
) -> None:
    """Write a single sorted CSV file, with a header even if there are no rows.

    Intended for aggregated reports. Rows are computed in parallel and then shuffled to a single
    writer task, whereas ``coalesce(1)`` would also run the final aggregation in that task.
    """
    write_csv(frame.repartition(1).sortWithinPartitions(*order_by), folder)


def read_csv_output(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the part files written by a CSV sink, ignoring markers and any other files.

    Empty strings are read as null. A header mismatch or malformed value fails the read.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, lineSep="\n", enforceSchema=False
    )
    return reader.csv(folder, schema, mode="FAILFAST", pathGlobFilter="part-*.csv")


def write_parquet(
    frame: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    paths.check_no_input_overlap(frame, folder)
    writer = frame.write.option("partitionOverwriteMode", "static")
    writer.parquet(folder, mode="overwrite", partitionBy=list(partition_by) or None)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
