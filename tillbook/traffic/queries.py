"""Queries on the event history."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.sinks.files import write_parquet
from tillbook.sources.tables import EVENTS
from tillbook.storage.scratch import resolve_output_path
from tillbook.traffic import audience, navigation, purchases, sessions


def device_event_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device report with subtotals and a grand total that count each user and session once."""
    return audience.device_cube(EVENTS.history(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of new users and of daily, trailing weekly and trailing monthly active users."""
    return audience.active_users(EVENTS.history(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention, with users assigned to cohorts by their first active week."""
    return audience.retention(EVENTS.history(spark, data_dir))


def device_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user overlap between device types, which makes per-device user counts non-additive."""
    return audience.device_overlap(EVENTS.history(spark, data_dir))


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of user accounts linked by shared sessions."""
    return audience.group_linked_users(EVENTS.history(spark, data_dir))


def session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the session table, including duration, event count, landing page and purchases."""
    output_path = resolve_output_path(spark, output_dir, "sessions")
    return write_parquet(
        sessions.aggregate_sessions(EVENTS.history(spark, data_dir)), output_path
    )


def page_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user, session, entry, exit and bounce counts per page."""
    return sessions.aggregate_pages(EVENTS.history(spark, data_dir))


def session_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 1,
) -> DataFrame:
    """Write all events for a deterministic sample of sessions and return the coverage per session."""
    events = EVENTS.history(spark, data_dir)
    is_sampled = sessions.in_session_sample(fraction, seed)
    output_path = resolve_output_path(spark, output_dir, "session_sample")
    return sessions.compute_sample_coverage(
        events, write_parquet(events.filter(is_sampled), output_path), is_sampled
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts per device type at each funnel step: view, basket add, buy."""
    return purchases.build_funnel(EVENTS.history(spark, data_dir))


def purchase_attribution(
    spark: SparkSession, data_dir: str, lookback_days: int = 7
) -> DataFrame:
    """Attribute each purchase to the same user's most recent search, across sessions and devices."""
    events = EVENTS.history(spark, data_dir)
    return purchases.attribute_to_last_search(events, timedelta(days=lookback_days))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page-to-page transition counts within sessions."""
    return navigation.compute_page_transitions(EVENTS.history(spark, data_dir))


def page_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """Return each page's PageRank over the observed transitions, to a tolerance of 0.1%."""
    return navigation.compute_page_ranks(EVENTS.history(spark, data_dir), damping)


def page_click_depth(
    spark: SparkSession, data_dir: str, start_page: str = "/"
) -> DataFrame:
    """Return the minimum number of transitions from ``start_page`` to each page."""
    return navigation.compute_click_depths(EVENTS.history(spark, data_dir), start_page)


def frequent_page_sets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.005,
    min_sessions: int = 5,
) -> DataFrame:
    """Return all sets of pages that are frequently visited in the same session."""
    return navigation.find_covisited_pages(
        EVENTS.history(spark, data_dir), min_support, min_sessions
    )
