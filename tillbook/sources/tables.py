"""The sales and events datasets, and the four Parquet tables that store them in a data directory."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.operators.reshape import union_with_label
from tillbook.session import map_concurrently
from tillbook.sources.uploads import Version, read_records
from tillbook.storage import paths


@dataclass(frozen=True)
class Dataset:
    """A dataset stored as a typed history table and a log of newly uploaded CSV files."""

    name: str
    schema: StructType
    time_column: str
    history_table: str
    uploads_table: str

    def history_path(self, data_dir: str) -> str:
        """Return the path of the history table, either a Parquet file or a directory."""
        return paths.join(data_dir, f"{self.history_table}.parquet")

    def uploads_path(self, data_dir: str) -> str:
        """Return the path of the upload log, either a Parquet file or a directory."""
        return paths.join(data_dir, f"{self.uploads_table}.parquet")

    def history(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the history table with the dataset's schema."""
        return spark.read.schema(self.schema).parquet(self.history_path(data_dir))

    def uploads(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the raw lines of all uploads, including superseded ones."""
        return spark.read.schema(schemas.UPLOADS).parquet(self.uploads_path(data_dir))

    def records(
        self, spark: SparkSession, data_dir: str, version: Version = "current"
    ) -> DataFrame:
        """Read the uploaded files as typed records, with their ``file_name`` and ``uploaded_at``."""
        return read_records(self.uploads(spark, data_dir), self.schema, version)


SALES = Dataset("sales", schemas.SALES, "date", "sales_data", "sales_csv")
EVENTS = Dataset("events", schemas.EVENTS, "timestamp", "user_events", "events_csv")
DATASETS = (SALES, EVENTS)


def for_both_datasets(
    spark: SparkSession, job: Callable[[Dataset], DataFrame]
) -> DataFrame:
    """Run a job on the sales and events datasets and union the results, labeled by a ``dataset`` column."""
    results = map_concurrently(spark, job, DATASETS)
    return union_with_label(
        "dataset", {d.name: df for d, df in zip(DATASETS, results, strict=True)}
    )
