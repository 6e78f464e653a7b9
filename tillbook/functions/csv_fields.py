"""Expressions for parsing a CSV line into typed fields.

Fields are comma-delimited. A double-quoted field may contain commas, and quotes are escaped by doubling.
Multiline fields are not supported, backslashes are literal and whitespace is not trimmed.

``from_csv`` is not used because it requires one schema for all rows and does not expose a line's field
count, while every uploaded file has its own header. The expressions are built for every column of every
read, so they are written as SQL strings, which need one JVM call instead of dozens.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    TimestampNTZType,
)

# Matches a field and its trailing comma. Possessive quantifiers avoid regex stack overflow on long fields.
_FIELD_PATTERN = '("(?:[^"]++|"")*+"|[^,]*+),'

# Accepted format for each type. A plain cast would also accept "1e3", " 7" or "2023-1".
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    IntegerType(): r"-?\d+",
    LongType(): r"-?\d+",
    DoubleType(): r"-?\d+(?:\.\d+)?",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _DATE_PATTERN + r"T\d\d:\d\d:\d\d",
}


def has_content(line: str) -> Column:
    """Return false for lines that are null, empty or contain only spaces before the line ending."""
    return F.expr(f"`{line}` IS NOT NULL AND ltrim(`{line}`) NOT IN ('', char(13))")


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.expr(_strip_carriage_return_sql(f"`{line}`"))


def split_fields(line: str) -> Column:
    """Split a line into fields, preserving quotes. Only lines containing a quote use the slower regex."""
    return F.expr(_split_fields_sql(f"`{line}`"))


def unquote_field(field: str) -> Column:
    """Unquote a field, returning null if the result is empty."""
    return F.expr(_unquote_field_sql(f"`{field}`"))


def column_names(header: str) -> Column:
    """Parse a header line into column names, in order. Missing names become empty strings."""
    return F.expr(
        f"transform({_split_fields_sql(f'`{header}`')}, field -> coalesce({_unquote_field_sql('field')}, ''))"
    )


def parse_field(field: str, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is malformed or out of range."""
    cast_sql = f"try_cast(`{field}` AS {data_type.simpleString()})"
    if data_type in _TYPE_PATTERNS:
        cast_sql = rf"CASE WHEN `{field}` RLIKE r'\A{_TYPE_PATTERNS[data_type]}\z' THEN {cast_sql} END"
    return F.expr(cast_sql)


def _strip_carriage_return_sql(line: str) -> str:
    return f"if(endswith({line}, char(13)), left({line}, length({line}) - 1), {line})"


def _split_fields_sql(line: str) -> str:
    regex_split_sql = f"regexp_extract_all({_strip_carriage_return_sql(line)} || ',', '{_FIELD_PATTERN}')"
    return f"""if(contains({line}, '"'), {regex_split_sql}, split({_strip_carriage_return_sql(line)}, ','))"""


def _unquote_field_sql(field: str) -> str:
    return f"""
        CASE WHEN {field} IN ('', '""') THEN NULL
             WHEN startswith({field}, '"') AND endswith({field}, '"')
             THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field} END"""
