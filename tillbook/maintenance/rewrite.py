"""Safely overwrite partitions of a Parquet table with data derived from those same partitions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import empty_dataframe, union_by_name
from tillbook.storage import paths


class RewritableTable:
    """A partitioned table that can recover from an interrupted rewrite.

    New rows are first staged in a write-ahead journal next to the table. Partitions are overwritten only
    once the journal is complete and validated, and the journal is cleared once they are validated too.
    If a complete journal exists when the table is opened, it is replayed.

    Replacement rows carry a zero-based ``writer`` ID; each partition gets one file per ID.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, partition_col: str
    ):
        self.spark, self.folder = spark, folder
        self._schema = schema
        self._partition = partition_col
        self._data = paths.join(folder, "data")
        self._journal = paths.join(folder, "journal")
        if paths.exists(spark, self._journal):
            self._apply_journal()

    def is_loaded(self) -> bool:
        """Return whether the initial ``load`` has completed."""
        return paths.exists(self.spark, paths.join(self.folder, "_LOADED"))

    def load(self, df: DataFrame) -> None:
        """Run the initial load, writing one file per table partition from each partition of ``df``."""
        paths.check_no_input_overlap(df, self.folder)
        self._write(df, "static")
        paths.touch(self.spark, paths.join(self.folder, "_LOADED"))

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.spark.read.schema(self._schema).parquet(self._data)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others unchanged."""
        df.select(*self._schema.names, "writer").write.parquet(
            self._journal, mode="overwrite"
        )
        self._require_same(df, self._journalled())
        paths.touch(self.spark, self._marker(self._journalled().count()))
        self._apply_journal()

    def _apply_journal(self) -> None:
        journal_df = self._journalled()
        partitions = F.collect_set(self._partition_text())
        stats = collect_metrics(
            journal_df, rows=F.count("*"), last=F.max("writer"), partitions=partitions
        )
        if not stats.rows:
            return
        if paths.exists(self.spark, self._marker(stats.rows)):
            self._write(journal_df.repartitionById(stats.last + 1, "writer"), "dynamic")
            self._require_same(
                journal_df,
                self.read().filter(self._partition_text().isin(stats.partitions)),
            )
        empty_dataframe(self.spark, journal_df.schema).write.parquet(
            self._journal, mode="overwrite"
        )

    def _marker(self, row_count: int) -> str:
        """Return the commit marker path. Its row count keeps a partially cleared journal from looking complete."""
        return paths.join(self._journal, f"_CHECKED_{row_count}")

    def _journalled(self) -> DataFrame:
        schema = StructType(list(self._schema)).add("writer", "integer")
        return self.spark.read.schema(schema).parquet(self._journal)

    def _partition_text(self) -> Column:
        return F.coalesce(F.col(self._partition).cast("string"), F.lit(""))

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.select(self._schema.names).write
        writer = writer.options(
            partitionOverwriteMode=overwrite_mode, maxRecordsPerFile=0
        )
        writer.parquet(self._data, mode="overwrite", partitionBy=self._partition)

    def _require_same(self, expected: DataFrame, actual: DataFrame) -> None:
        """Raise if any partition's row count or checksum (sum of row hashes) differs."""
        # Include a null indicator for each column, because the hash function skips null values.
        hash_inputs = [
            expr
            for name in self._schema.names
            for expr in (F.col(name), F.col(name).isNull())
        ]
        row_hash = F.xxhash64(*hash_inputs).cast("decimal(20, 0)")
        signed_df = union_by_name(
            df.withColumn("_sign", F.lit(sign))
            for df, sign in ((expected, 1), (actual, -1))
        )
        diff_df = aggregate(
            signed_df,
            [self._partition],
            rows=F.sum("_sign"),
            hashes=F.sum(row_hash * F.col("_sign")),
        )
        if mismatch := diff_df.filter("rows != 0 OR hashes != 0").head():
            raise RuntimeError(
                f"The rewritten rows of {self._partition} {mismatch[0]} are not the same"
            )
