"""Read folders of CSV files, either as delivered or as written by ``staging``."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.csv_fields import has_content, parse_field
from tillbook.functions.times import timestamp_literal
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import from_rows, union_by_name
from tillbook.sources.binding import bind_columns, with_column_positions
from tillbook.storage import paths
from tillbook.storage.scratch import materialize

_STAGED_PATH_PATTERN = r"/file_name=([^/]*)/[^/]*$"
_BYTE_ORDER_MARK = "\ufeff"

# Matches a line of plain names with at least one schema column. Records contain digits, so they fail fast.
# Only used to decide whether an extra pass can be skipped; it does not affect results.
_COLUMN_NAME_PATTERN = "|".join(schemas.SALES.names + schemas.EVENTS.names)
_HEADER_PATTERN = rf'^(?=[A-Za-z_", ]*+\r?$).*\b({_COLUMN_NAME_PATTERN})\b'


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files that share the same header, failing on a header mismatch.

    With a schema this takes a single pass: columns are matched by name, and missing or unparseable fields
    become null. Without one, types are inferred in an extra pass, which turns the ID ``007`` into 7.
    """
    reader = spark.read.options(header=True, escape='"', enforceSchema=False)
    if schema is None:
        return reader.csv(path, inferSchema=True, recursiveFileLookup=True)
    raw_df = reader.csv(path, recursiveFileLookup=True)
    missing_columns = [name for name in schema.names if name not in raw_df.columns]
    raw_df = raw_df.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return raw_df.select(
        [parse_field(field.name, field.dataType).alias(field.name) for field in schema]
    )


def read_csv_by_header(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose headers may differ, mapping each file's columns by its own header.

    Headers are extracted in an initial pass that neither parses nor shuffles the lines.
    """
    lines = read_raw_lines(spark, path)
    headers = with_column_positions(_extract_headers(lines), schema)
    return bind_columns(_drop_header_lines(lines, headers), schema).select(schema.names)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every non-blank ``line`` with its ``file_name``. A multipart file's header is returned once."""
    lines = read_raw_lines(spark, path)
    headers = _extract_headers(lines).withColumn("file_name", extract_file_name("path"))
    header_lines = headers.select("file_name", F.col("header").alias("line")).distinct()
    return header_lines.unionByName(
        _drop_header_lines(lines, headers).select("file_name", "line")
    )


def import_uploads(
    spark: SparkSession, folder: str, uploaded_at: datetime | None = None
) -> DataFrame:
    """Convert a source folder to upload log rows, so that any upload job can read it.

    File names are paths relative to ``folder``, and the upload time defaults to now. Lines are numbered
    within each input split and then offset by the line count of the preceding splits, so no file has to
    be processed by a single task.
    """
    uploaded_at = uploaded_at or datetime.now(UTC).replace(tzinfo=None)
    raw_lines = read_raw_lines(spark, folder)
    lines = materialize(with_row_id(raw_lines).drop("size"))
    splits = aggregate(
        lines, ["path", "offset"], lines=F.count("*"), first=F.min("row")
    )
    running_count = F.sum("lines").over(Window.partitionBy("path").orderBy("offset"))
    line_offsets = splits.withColumn(
        "shift", running_count - F.col("lines") - F.col("first") + 1
    )
    numbered_lines = lines.join(materialize(line_offsets), ["path", "offset"])
    numbered_lines = numbered_lines.select(
        "path", (F.col("row") + F.col("shift")).alias("line_no"), "line"
    )
    empty_files = list_files(raw_lines).join(splits, "path", "left_anti")

    root = paths.resolve_path(spark, folder)[1].toUri().getRawPath().rstrip("/")
    relative_path = F.substr(
        F.regexp_replace("path", r"^\w+:(//[^/]*)?", ""), F.lit(len(root) + 2)
    )
    name = F.when(relative_path != "", _percent_decode(relative_path)).otherwise(
        extract_file_name("path")
    )
    return (
        union_by_name([numbered_lines, empty_files.withColumn("line_no", F.lit(1))])
        .withColumns({"file_name": name, "uploaded_at": timestamp_literal(uploaded_at)})
        .select(schemas.UPLOADS.names)
    )


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read each raw ``line`` with its file's ``path`` and ``size`` and its split's ``offset``."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").alias("line"),
    )


def with_row_id(lines: DataFrame) -> DataFrame:
    """Add a ``row`` ID to the output of ``read_raw_lines``. IDs are consecutive within each input split."""
    return lines.withColumn("row", F.monotonically_increasing_id())


def has_stripped_bom() -> Column:
    """Return an aggregate that checks whether a ``path`` is a staged file starting with a BOM (U+FEFF).

    Spark strips a leading BOM, so it is detected by comparing the file size with the bytes read.
    """
    unread_bytes = F.max("size") - F.sum(F.octet_length("line") + 1)
    return F.col("path").rlike(_STAGED_PATH_PATTERN) & (
        unread_bytes == len(_BYTE_ORDER_MARK.encode())
    )


def list_files(lines: DataFrame) -> DataFrame:
    """List the ``path`` of every ``read_raw_lines`` input file, including empty files that yield no rows."""
    uris = [(uri.replace(":///", ":/", 1),) for uri in lines.inputFiles()]
    return from_rows(lines.sparkSession, uris, "path string")


def extract_file_name(path: str) -> Column:
    """Return the original file name: the partition value for a staged file, otherwise the base name."""
    partition_value = _percent_decode(
        _percent_decode(F.regexp_extract(path, _STAGED_PATH_PATTERN, 1))
    )
    return (
        F.when(
            ~F.col(path).rlike(_STAGED_PATH_PATTERN),
            _percent_decode(F.substring_index(path, "/", -1)),
        )
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(partition_value)
    )


def logical_file_path(path: str) -> Column:
    """Map all parts of a staged file to their partition directory, leaving other paths unchanged."""
    return F.regexp_replace(path, _STAGED_PATH_PATTERN, "/file_name=$1")


def _percent_decode(encoded: Column) -> Column:
    """Decode a percent-encoded path, preserving plus signs instead of converting them to spaces."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header`` (its first non-blank line) and whether it ``may_repeat`` in the file.

    The header is unknown until the pass completes, so the pass counts lines matching the header pattern.
    If the header is the only match, it cannot be repeated.

    A stripped BOM is restored in ``header`` but not in ``header_as_read``.
    """
    line_order = F.struct("offset", "row")
    first_non_blank = F.min_by("line", F.when(has_content("line"), line_order))
    has_bom = has_stripped_bom()
    raw_header = F.when(has_bom, F.min_by("line", line_order)).otherwise(
        first_non_blank
    )
    headers = aggregate(
        with_row_id(lines),
        ["path"],
        header=F.when(has_bom, F.concat(F.lit(_BYTE_ORDER_MARK), raw_header)).otherwise(
            raw_header
        ),
        header_as_read=raw_header,
        may_repeat=(F.count_if(F.col("line").rlike(_HEADER_PATTERN)) > 1)
        | ~raw_header.rlike(_HEADER_PATTERN),
        # Including a collection aggregate makes Spark use hash aggregation for strings instead of sorting.
        splits=F.collect_set("offset"),
    )
    return materialize(headers.filter("header IS NOT NULL")).drop("splits")


def _drop_header_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the non-blank lines to ``headers`` and drop one header line per file.

    Text files have no stable line numbers across scans, so the header is matched by its text. Duplicates
    of that line count as records and are recovered in an extra pass, but only if there may be any.
    """
    lines = (
        lines.filter(has_content("line")).select("path", "line").join(headers, "path")
    )
    records = lines.filter("line != header_as_read")
    if headers.filter("may_repeat").isEmpty():
        return records
    header_lines = headers.withColumn("line", F.col("header_as_read")).select(
        lines.columns
    )
    return records.unionByName(
        lines.filter("line = header_as_read").exceptAll(header_lines)
    )
