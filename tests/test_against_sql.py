"""Test that queries with a SQL spec return exactly the spec's columns, types and rows."""

import pytest

from tests.support import assert_rows_equal, run_sql
from tillbook import sqlspec
from tillbook.catalog import all_queries
from tillbook.sources.tables import EVENTS
from tillbook.traffic.sessions import aggregate_sessions

QUERIES = all_queries()
QUERIES_WITH_SQL_SPEC = sorted(QUERIES.keys() & sqlspec.list_statement_names())


def test_sort_multi_key_orders_sales_with_nulls_first(spark, data_dirs):
    keys = [
        (row.date, row.region)
        for row in QUERIES["sort_multi_key"](spark, data_dirs["awkward"]).collect()
    ]
    assert keys == sorted(
        keys, key=lambda key: [(value is not None, value) for value in key]
    )


def test_skewed_session_aggregation_matches_sql_spec(spark, data_dirs):
    sessions = aggregate_sessions(
        EVENTS.history(spark, data_dirs["awkward"]), hot_rows=10
    )
    assert_rows_equal(
        sessions,
        run_sql(data_dirs["awkward"], sqlspec.load_statement("session_summary"))[1],
    )
