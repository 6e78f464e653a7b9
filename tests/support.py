"""Test helpers for building small DataFrames, running SQL on DuckDB and comparing rows."""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillbook import schemas
from tillbook.operators.reshape import from_rows

TABLES = ("sales_data", "user_events", "sales_csv", "events_csv")
SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}
SALES_HEADER = ",".join(schemas.SALES.names)
EVENTS_HEADER = ",".join(schemas.EVENTS.names)
NOON = datetime(2023, 6, 1, 12)


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def event(
    event_type="view", time=NOON, user="u", session="s", page="/", device="phone"
) -> tuple:
    """Build a row for the events table."""
    return user, event_type, time, page, session, device


def upload(
    file_name: str, uploaded_at: datetime, lines: Sequence[str | None]
) -> list[tuple]:
    """Build the upload log rows for one file. An empty file produces one row with a null line."""
    return [
        (file_name, uploaded_at, line_number, line)
        for line_number, line in enumerate(lines or [None], 1)
    ]


def make_sales_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return from_rows(spark, rows, schemas.SALES)


def make_events_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return from_rows(spark, rows, schemas.EVENTS)


def make_uploads_df(spark: SparkSession, *uploads: list[tuple]) -> DataFrame:
    return from_rows(spark, [row for rows in uploads for row in rows], schemas.UPLOADS)


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``sql`` in DuckDB over ``data_dir`` and return the (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        result = conn.execute(sql)
        columns = [(name, str(dtype)) for name, dtype, *_ in result.description]
        return [
            (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in columns
        ], result.fetchall()


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats may differ by rounding error."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_same, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _same(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return found == wanted and type(found) is type(wanted)
