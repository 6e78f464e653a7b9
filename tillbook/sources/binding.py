"""Map CSV fields to schema columns using each file's own header.

Source files may reorder, add or omit columns. ``with_column_positions`` resolves column names once per
file, so ``bind_columns`` only has to select each line's fields by position.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.functions.csv_fields import (
    column_names,
    unquote_field,
    parse_field,
    split_fields,
)


def raw_column_name(name: str) -> str:
    """Return the name of the column in which ``bind_columns`` keeps a typed column's raw text."""
    return f"_text_{name}"


def with_column_positions(headers: DataFrame, schema: StructType) -> DataFrame:
    """Add ``header_width`` and the position of every schema column to each ``header`` row."""
    parsed_headers = headers.withColumns(
        {"_names": column_names("header"), "_declared": F.lit(schema.names)}
    )
    return parsed_headers.selectExpr(
        "* EXCEPT (_names, _declared)",
        "size(_names) AS header_width",
        "transform(_declared, name -> int(array_position(_names, name)) - 1) AS _positions",
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split ``line`` into a new ``fields`` array column."""
    # Exploding a single-element array leaves the rows unchanged, but stops the optimizer from inlining
    # the split into every filter on a parsed column, where it would run dozens of times per line.
    return lines.withColumn("fields", F.explode(F.array(split_fields("line"))))


def bind_columns(lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the typed schema columns to lines joined with their file's ``with_column_positions`` output.

    Missing, empty and unparseable fields become null, and no line is dropped. Columns that a query
    does not use are never parsed.
    """
    raw_columns = {
        raw_column_name(name): F.expr(f"get(fields, _positions[{i}])")
        for i, name in enumerate(schema.names)
    }
    unquoted_columns = {column: unquote_field(column) for column in raw_columns}
    typed_columns = {
        field.name: parse_field(raw_column_name(field.name), field.dataType)
        for field in schema
    }
    return (
        with_fields(lines)
        .withColumns(raw_columns)
        .withColumns(unquoted_columns)
        .withColumns(typed_columns)
    )
