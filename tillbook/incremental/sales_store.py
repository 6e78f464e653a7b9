"""Materialized daily sales reports that handle late-arriving data by upsert or backfill."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.incremental.file_summaries import FileSummaries
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import align_by_keys, union_by_name
from tillbook.reports.definitions import (
    SALES_KEYS,
    sales_merge_measures,
    daily_sales,
    aggregate_sales,
    with_rounded_revenue,
)
from tillbook.sources.uploads import UPLOAD_KEYS
from tillbook.storage import paths
from tillbook.storage.versioned import VersionedTable

_METRICS_SCHEMA = StructType(
    [field for field in schemas.DAILY_SALES if field.name not in SALES_KEYS]
)


class IncrementalDailySales:
    """Daily sales report that merges uploaded files without rescanning historical data.

    Each row stores the unrounded historical sums, so rounding errors do not accumulate across merges.
    A re-uploaded file replaces its previous contribution.
    """

    def __init__(self, spark: SparkSession, folder: str):
        report_schema = (
            StructType(list(schemas.DAILY_SALES))
            .add("action", "string")
            .add("history", _METRICS_SCHEMA)
        )
        self._report = VersionedTable(
            spark, paths.join(folder, "report"), report_schema, SALES_KEYS
        )
        aggregate_per_file = partial(aggregate_sales, keys=[*UPLOAD_KEYS, *SALES_KEYS])
        self._files = FileSummaries(spark, folder, schemas.SALES, aggregate_per_file)

    def read(self) -> DataFrame:
        """Return the report. Each row's ``action`` is ``kept`` (history only), ``updated`` or ``inserted``."""
        return self._report.read().drop("history")

    def load_history(self, sales: DataFrame) -> None:
        """Initialize the report from historical sales. No-op if it is already initialized."""
        if not self._report.commits():
            tracking_columns = {
                "action": F.lit("kept"),
                "history": F.struct(*_METRICS_SCHEMA.names),
            }
            self._report.replace(
                with_rounded_revenue(
                    aggregate_sales(sales).withColumns(tracking_columns)
                ),
                0,
            )

    def merge(self, uploads: DataFrame) -> None:
        """Atomically upsert the rows affected by uploaded files, without rewriting other rows."""
        version = self._report.next_version()
        file_summaries = self._files.take_in(uploads, version)
        if file_summaries is None:
            return
        existing = self._report.read().select(
            *SALES_KEYS, "action", "history", "history.*"
        )
        in_files = F.count("file_name") > 0
        in_history = F.count("history") > 0
        merged = aggregate(
            union_by_name([existing, file_summaries]),
            SALES_KEYS,
            **sales_merge_measures(),
            action=F.when(~in_files, "kept")
            .when(in_history, "updated")
            .otherwise("inserted"),
            history=F.max("history"),
            touched=in_files | F.bool_or(F.col("action") != "kept"),
        )
        changes = with_rounded_revenue(merged.filter("touched"))
        self._report.merge(
            changes, version, remove_where=F.col("transaction_count") == 0
        )


class BackfilledDailySales:
    """Daily sales report that handles late-arriving sales by recomputing date ranges."""

    def __init__(self, spark: SparkSession, folder: str):
        report_schema = StructType(list(schemas.DAILY_SALES)).add("rebuilt", "boolean")
        self._report = VersionedTable(
            spark, paths.join(folder, "report"), report_schema, SALES_KEYS
        )

    def read(self) -> DataFrame:
        """Return the report, with a ``rebuilt`` flag marking backfilled rows."""
        return self._report.read()

    def load_history(self, sales: DataFrame) -> None:
        """Initialize the report from historical sales. No-op if it is already initialized."""
        if not self._report.commits():
            self._report.replace(
                daily_sales(sales).withColumn("rebuilt", F.lit(False)), 0
            )

    def rebuild(self, sales: DataFrame, first_day: date, last_day: date) -> None:
        """Recompute and overwrite an inclusive date range from ``sales``, without rewriting other dates."""
        in_range = F.col("date").between(first_day, last_day)
        recomputed = daily_sales(sales.filter(in_range)).withColumn(
            "rebuilt", F.lit(True)
        )
        existing_keys = self._report.read(only=in_range).select(*SALES_KEYS)
        changes = align_by_keys([recomputed, existing_keys], SALES_KEYS)
        self._report.merge(
            changes, self._report.next_version(), remove_where=F.col("rebuilt").isNull()
        )
