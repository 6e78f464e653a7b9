"""Column profiling and label normalization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillbook.functions.columns import sum_or_zero
from tillbook.functions.text import normalize_label
from tillbook.operators.aggregates import aggregate, aggregate_grouping_sets
from tillbook.operators.reshape import from_rows, union_by_name
from tillbook.storage.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null, distinct and most-frequent-value counts for each column.

    String columns also get an empty string count and a maximum length. The profile is derived from
    value counts computed for all columns in a single pass.
    """
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    counts_df = aggregate_grouping_sets(
        df, {name: [name] for name in df.columns}, _rows=F.count("*")
    )
    # In each grouping set, all input columns except the grouping column are null.
    value_stats_df = counts_df.select(
        F.col("level").alias("column_name"),
        F.col("_rows").alias("rows"),
        F.coalesce(
            *[F.when(F.col(c).isNotNull(), F.col("_rows")) for c in df.columns]
        ).alias("filled"),
        F.length(F.coalesce(*string_columns, F.lit(None).cast("string"))).alias(
            "length"
        ),
    )
    column_names_df = from_rows(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    empty_count = sum_or_zero(F.when(F.col("length") == 0, F.col("rows")))
    return aggregate(
        union_by_name([value_stats_df, column_names_df]),
        ["column_name"],
        row_count=sum_or_zero("rows"),
        null_count=sum_or_zero("rows") - sum_or_zero("filled"),
        distinct_count=F.count("filled"),
        top_count=F.zeroifnull(F.max("filled")),
        empty_count=F.when(F.col("column_name").isin(string_columns), empty_count),
        max_length=F.max("length"),
    )


def normalize_labels(df: DataFrame, column: str) -> DataFrame:
    """Replace each label in a column with its canonical form (``usual_label``), preserving nulls."""
    variants_df = spellings(df, [column]).filter("label != usual_label")
    mapping_df = materialize(
        variants_df.select(F.col("label").alias(column), "usual_label")
    )
    normalized_df = df.join(mapping_df, column, "left").withColumn(
        column, F.coalesce("usual_label", column)
    )
    return normalized_df.select(df.columns)


def spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each label in the given columns to its most frequent variant (``usual_label``).

    Variants differ only in leading or trailing spaces, Unicode form or case; ties go to the label that
    sorts first. Labels are counted first, so normalization and the window only process distinct labels.
    """
    labels_df = df.unpivot([], list(columns), "column_name", "label").filter(
        "label IS NOT NULL"
    )
    counts_df = aggregate(labels_df, ["column_name", "label"], row_count=F.count("*"))
    variant_window = Window.partitionBy("column_name", "folded")
    return counts_df.withColumn("folded", normalize_label("label")).select(
        *counts_df.columns,
        F.min_by("label", F.struct(-F.col("row_count"), "label"))
        .over(variant_window)
        .alias("usual_label"),
        F.count("*").over(variant_window).alias("variant_count"),
    )
