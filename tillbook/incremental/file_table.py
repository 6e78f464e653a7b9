"""A typed table containing the records from the latest upload of each file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.reshape import union_by_name
from tillbook.sources.ledger import UploadLedger
from tillbook.sources.uploads import parse_records
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder


class FilePartitionedTable:
    """A Parquet table partitioned by ``file_name``, so a load overwrites only its own files' partitions.

    Every partition also contains one placeholder row (``is_record`` is false). Without it, a file
    re-uploaded with no records would not overwrite its partition, leaving stale rows behind.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._ledger = UploadLedger(spark, folder)
        paths.make_folder(spark, folder)

    def load(self, uploads: DataFrame) -> None:
        """Add new files and replace re-uploaded ones, skipping already loaded or stale uploads.

        Loads are idempotent: deliveries can repeat or arrive out of order, and an interrupted load can be rerun.
        """
        paths.check_no_input_overlap(uploads, self.folder)
        with ScratchFolder(self.spark) as scratch:
            pending_files = self._ledger.pending(uploads, scratch)
            records = parse_records(uploads, pending_files, self.schema)
            records = records.select(
                "file_name", *self.schema.names, F.lit(True).alias("is_record")
            )
            placeholders = pending_files.select(
                "file_name", F.lit(False).alias("is_record")
            )
            # Rebalance so that small files get one task and large ones are split across tasks.
            rows = union_by_name([records, placeholders]).hint("rebalance", "file_name")
            writer = rows.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(self.folder, mode="overwrite", partitionBy="file_name")
            self._ledger.record(pending_files)

    def read(self) -> DataFrame:
        """Return all records with their source ``file_name``."""
        table_schema = (
            StructType(list(self.schema))
            .add("is_record", "boolean")
            .add("file_name", "string")
        )
        rows = (
            self.spark.read.schema(table_schema)
            .parquet(self.folder)
            .filter("is_record")
        )
        # An empty file name is stored as the null partition.
        return rows.select(
            F.coalesce("file_name", F.lit("")).alias("file_name"), *self.schema.names
        )
