"""Infer the column types of each uploaded file from all of its values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

from tillbook.functions.csv_fields import column_names, unquote_field, parse_field
from tillbook.operators.aggregates import aggregate
from tillbook.sources.binding import with_fields
from tillbook.sources.uploads import get_file_headers, get_record_lines

# Candidate types, narrowest first. A field that parses as none of them falls back to string.
_CANDIDATE_TYPES = {
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampNTZType(),
}
_TYPE_NAMES = [*_CANDIDATE_TYPES, "string"]


def infer_column_types(uploads: DataFrame) -> DataFrame:
    """Return the column name, value count and inferred type for each current file and header position.

    The inferred type is the narrowest that fits every value. Mixed numeric types are widened; columns with
    any other mix of types, or with no values, fall back to string.
    """
    headers = get_file_headers(uploads)
    records = with_fields(get_record_lines(uploads, headers))
    fields = records.select("file_name", F.posexplode("fields").alias("index", "text"))
    fields = fields.withColumn("text", unquote_field("text"))

    string_rank = F.lit(_TYPE_NAMES.index("string"))
    type_ranks = [
        F.when(parse_field("text", data_type).isNotNull(), rank)
        for rank, data_type in enumerate(_CANDIDATE_TYPES.values())
    ]
    # Values of every candidate type start with a minus sign or digit, so most strings can skip parsing.
    may_parse = F.ascii("text").between(ord("-"), ord("9"))
    ranked = fields.withColumn(
        "rank",
        F.when(may_parse, F.coalesce(*type_ranks, string_rank)).when(
            ~may_parse, string_rank
        ),
    )
    column_stats = aggregate(
        ranked,
        ["file_name", "index"],
        values=F.count("rank"),
        narrowest=F.min("rank"),
        widest=F.max("rank"),
    )

    widest = F.col("widest")
    is_compatible = (widest <= _TYPE_NAMES.index("double")) | (
        widest == F.col("narrowest")
    )
    columns = headers.select(
        "file_name", F.posexplode(column_names("header")).alias("index", "name")
    )
    return columns.join(column_stats, ["file_name", "index"], "left").select(
        "file_name",
        (F.col("index") + 1).alias("position"),
        F.col("name").alias("column_name"),
        F.zeroifnull("values").alias("value_count"),
        F.get(
            F.lit(_TYPE_NAMES), F.when(is_compatible, widest).otherwise(string_rank)
        ).alias("inferred_type"),
    )
