"""Append-only tables with idempotent batch writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.times import to_calendar_date
from tillbook.operators.reshape import empty_dataframe
from tillbook.storage import paths


class BatchPartitionedTable:
    """A Parquet table partitioned by batch ID. Rewriting a batch overwrites its partition."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths.make_folder(spark, folder)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return it read back from storage."""
        rows.select(self._schema.names).write.parquet(
            self._partition(batch_id), mode="overwrite"
        )
        return self.read_batch(batch_id)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._spark.read.schema(self._schema).parquet(self._partition(batch_id))

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        storage_schema = StructType(list(self._schema)).add("batch", "long")
        df = self._spark.read.schema(storage_schema).parquet(self._folder)
        return (df if before is None else df.filter(F.col("batch") < before)).drop(
            "batch"
        )

    def _partition(self, batch_id: int) -> str:
        return paths.join(self._folder, f"batch={batch_id}")


class DayPartitionedTable:
    """Like ``BatchPartitionedTable``, but partitioned first by the ``day`` of each row's ``timestamp``.

    Reading specific days does not open or list files in other day partitions.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths.make_folder(spark, folder)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch, rebalancing so small days get one file and large days are split across tasks."""
        self._replace(self._with_day(rows).hint("rebalance", "day"), batch_id)

    def write_ranges(self, rows: DataFrame, batch_id: int) -> None:
        """Write a batch that is already range-partitioned by time, without a shuffle."""
        self._replace(self._with_day(rows), batch_id)

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self._scan([self._folder]).select(self._schema.names)

    def read_days(self, days: Iterable[str | None], before: int) -> DataFrame:
        """Read ``days`` from batches with an ID less than ``before``. A day of None selects undated rows."""
        requested_partitions = {
            f"day={day or '__HIVE_DEFAULT_PARTITION__'}" for day in days
        }
        partitions = sorted(
            requested_partitions.intersection(
                paths.list_names(self._spark, self._folder)
            )
        )
        if not partitions:
            return empty_dataframe(self._spark, self._schema)
        df = self._scan(
            [paths.join(self._folder, partition) for partition in partitions]
        )
        return df.filter(F.col("batch") < before).select(self._schema.names)

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *self._schema.names, to_calendar_date("timestamp").alias("day")
        )

    def _replace(self, rows: DataFrame, batch_id: int) -> None:
        writer = rows.withColumn("batch", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self._folder, mode="overwrite", partitionBy=["day", "batch"])

    def _scan(self, folders: list[str]) -> DataFrame:
        storage_schema = (
            StructType(list(self._schema)).add("day", "string").add("batch", "long")
        )
        return (
            self._spark.read.schema(storage_schema)
            .option("basePath", self._folder)
            .parquet(*folders)
        )
