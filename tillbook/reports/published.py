"""Report outputs. Each report is published as a single sorted CSV file in its own directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.columns import ColumnOrName
from tillbook.reports.definitions import DEVICE_KEYS, SALES_KEYS, SUMMARY_METRICS
from tillbook.sinks.files import read_csv_output, write_single_csv
from tillbook.storage import paths


@dataclass(frozen=True)
class Report:
    """A published report's directory name, schema and sort order."""

    name: str
    schema: StructType
    order: Callable[[], Sequence[ColumnOrName]]

    def folder(self, output_dir: str) -> str:
        """Return the report's directory under ``output_dir``."""
        return paths.join(output_dir, self.name)

    def publish(self, df: DataFrame, output_dir: str) -> DataFrame:
        """Overwrite the published report with ``df`` and read it back."""
        write_single_csv(
            df.select(self.schema.names), self.folder(output_dir), self.order()
        )
        return self.read(df.sparkSession, output_dir)

    def read(self, spark: SparkSession, output_dir: str) -> DataFrame:
        """Read the published report with its declared schema."""
        return read_csv_output(spark, self.folder(output_dir), self.schema)


SALES_REPORT = Report("daily_sales_summary", schemas.DAILY_SALES, lambda: SALES_KEYS)
DEVICE_REPORT = Report("device_analysis", schemas.DEVICE_COUNTS, lambda: DEVICE_KEYS)
SUMMARY_REPORT = Report(
    "summary_report",
    schemas.SUMMARY,
    lambda: [F.array_position(F.lit(list(SUMMARY_METRICS)), F.col("metric"))],
)
REPORTS = (SALES_REPORT, DEVICE_REPORT, SUMMARY_REPORT)
