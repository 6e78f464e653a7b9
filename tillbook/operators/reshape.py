"""Helpers for creating, projecting, unioning and unpivoting DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.functions.columns import ColumnOrName, as_column
from tillbook.functions.money import format_metric


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local tuples, using Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def project(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Select columns and expressions, aliased to their keyword names."""
    return df.select(
        [as_column(column).alias(name) for name, column in columns.items()]
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def align_by_keys(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames that have one row per key and disjoint non-key columns.

    Equivalent to a null-safe full outer join. Without keys, it combines single-row aggregates into
    one row without a cross join or a collect.
    """
    combined_df = union_by_name(dfs)
    agg_exprs = [
        F.max(name).alias(name) for name in combined_df.columns if name not in keys
    ]
    return combined_df.groupBy(*keys).agg(*agg_exprs)


def format_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format all non-key columns as plain decimal strings."""
    metrics = [field for field in df.schema if field.name not in keys]
    return df.select(
        *keys, *[format_metric(m.name, m.dataType).alias(m.name) for m in metrics]
    )


def unpivot_metrics(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot all non-key columns into (``metric``, ``value``) rows, preserving null values."""
    return format_metrics(df, keys).unpivot(list(keys), None, "metric", "value")
