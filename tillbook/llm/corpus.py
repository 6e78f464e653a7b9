"""Document normalization and intermediate table storage shared by the corpus operators.

These rules apply to every operator that reads its input through ``documents``:

- A null text is treated as an empty string. Texts are never truncated.
- A document is identified by its id and text. Rows that match on both are the same document and get the
  same result. Rows that share only the id are different documents, ordered by a hash of their texts.
- Null ids are allowed and sort last.
- Other columns are never read, so their names cannot collide with an operator's internal columns.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.reshape import project
from tillbook.session import sql_defaults
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SCRATCH_STORAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(paths.join(data_dir, f"{name}.parquet"))


def documents(docs: DataFrame) -> DataFrame:
    """Normalize each row to ``key``, ``doc_id``, ``text``, ``utf8`` bytes and the original input ``row``.

    The key identifies and orders documents, and is never null. The optimizer prunes unused columns.
    """
    doc_id = F.col("doc_id").cast("long")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    key = F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("hash"),
    )
    return project(
        docs,
        key=key,
        doc_id=doc_id,
        text=text,
        utf8=text.cast("binary"),
        row=F.struct("*"),
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator, so the optimizer cannot inline it at each reference."""
    return df.select("*", F.explode(F.array(expr)).alias(name))


@contextmanager
def scratch_workspace(spark: SparkSession) -> Iterator[ScratchFolder]:
    """Yield a scratch folder for a multi-step job that materializes each intermediate result.

    A step's shuffle files are not needed once its table is written, so Spark cleans them up immediately.
    """
    with sql_defaults(spark, _SCRATCH_STORAGE_CONF), ScratchFolder(spark) as scratch:
        yield scratch
