"""Tests comparing approximate aggregations and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import assert_rows_equal, run_sql
from tillbook import sqlspec
from tillbook.sketches import queries
from tillbook.sources.tables import EVENTS
from tillbook.traffic.queries import session_sample
from tillbook.traffic.sessions import in_session_sample


@pytest.fixture(params=["sf0.1", "awkward", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def assert_estimates_close(result_df, exact_rows, num_exact_columns):
    """Assert that the leading columns match exactly and the remaining columns are within tolerance.

    The tolerance is 3% or 1, whichever is larger. An estimate must be 0 if and only if the exact value is 0.
    """
    estimates = {
        row[:num_exact_columns]: row[num_exact_columns:] for row in result_df.collect()
    }
    assert estimates.keys() == {row[:num_exact_columns] for row in exact_rows}
    for row in exact_rows:
        for estimate, exact in zip(
            estimates[row[:num_exact_columns]], row[num_exact_columns:], strict=True
        ):
            assert abs(estimate - exact) <= max(0.03 * exact, 1) and (
                estimate == 0
            ) == (exact == 0)


def test_device_estimates(spark, data_dir):
    _, exact_rows = run_sql(data_dir, sqlspec.load_statement("history_device_counts"))
    assert_estimates_close(
        queries.approx_device_analysis(spark, data_dir), exact_rows, 3
    )


def test_reach_estimates(spark, data_dir):
    _, exact_rows = run_sql(
        data_dir,
        """
        SELECT grain, date_trunc(nullif(grain, 'all'), timestamp)::DATE, device_type,
               count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain FROM user_events)
        WHERE timestamp IS NOT NULL
        GROUP BY ALL
        """,
    )
    assert_estimates_close(queries.approx_reach_rollup(spark, data_dir), exact_rows, 4)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    _, groups = run_sql(
        data_dir,
        """
        SELECT date_trunc('month', date)::DATE, region, list_sort(list(quantity * price))
        FROM sales_data WHERE quantity * price IS NOT NULL GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_amount_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(groups)
    for month, region, amounts in groups:
        count, *quantiles = estimates[month, region]
        assert count == len(amounts)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_heavy_hitters_have_no_false_negatives_or_false_positives(spark, data_dir):
    _, exact_counts = run_sql(
        data_dir,
        """
        SELECT name, value, count(*), sum(count(*)) OVER (PARTITION BY name)
        FROM user_events UNPIVOT (value FOR name IN (user_id, session_id, page)) GROUP BY name, value
        """,
    )
    estimates = {
        row[:2]: row[2:]
        for row in queries.approx_heavy_hitters(spark, data_dir).collect()
    }
    assert estimates.keys() <= {row[:2] for row in exact_counts}
    for name, value, count, total in exact_counts:
        if (name, value) in estimates:
            estimate, row_count = estimates[name, value]
            assert (
                row_count == total
                and count >= total / 1000
                and abs(estimate - count) <= total / 1000
            )
        else:
            assert count < total / 500


def test_sample_includes_ten_percent_of_short_and_long_sessions_with_all_events(
    spark, data_dir
):
    sessions = session_sample(spark, data_dir).collect()
    event_counts_sql = "SELECT session_id, count(*) FROM user_events WHERE session_id IS NOT NULL GROUP BY 1"
    assert_rows_equal(
        [row[:2] for row in sessions], run_sql(data_dir, event_counts_sql)[1]
    )
    assert all(row.rows_written == row.event_count * row.sampled for row in sessions)
    for is_short in (True, False):
        sampled_flags = [
            row.sampled for row in sessions if (row.event_count <= 5) == is_short
        ]
        assert (
            abs(sum(sampled_flags) - len(sampled_flags) / 10)
            <= 1.5 * math.sqrt(len(sampled_flags)) + 2
        )


def test_higher_fraction_yields_superset_and_different_seed_changes_sample(
    spark, data_dirs
):
    events_df = EVENTS.history(spark, data_dirs["sf0.001"])

    def sample_session_ids(fraction, seed=1):
        return {
            row.session_id
            for row in events_df.filter(in_session_sample(fraction, seed)).collect()
        }

    assert (
        set()
        == sample_session_ids(0)
        < sample_session_ids(0.1)
        < sample_session_ids(0.3)
        < sample_session_ids(1)
    )
    assert sample_session_ids(1) == {row.session_id for row in events_df.collect()} - {
        None
    }
    assert sample_session_ids(0.1, seed=2) != sample_session_ids(0.1)
