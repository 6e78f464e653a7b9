"""Purchase analysis: conversion funnel, search attribution and basket abandonment."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_event, all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.joins import asof_join
from tillbook.operators.reshape import union_by_name
from tillbook.storage.scratch import ScratchFolder, materialize


def build_funnel(events: DataFrame) -> DataFrame:
    """Count sessions per device type, in total and at each ordered funnel step: view, basket add, buy.

    Steps with equal timestamps count as in order. A session is evaluated separately for each device type.
    """
    keys = ["session_id", "device_type"]
    valid_events = events.filter(all_not_null("session_id", "timestamp"))
    view_ts, add_ts, buy_ts = (
        F.when(is_event(t), F.col("timestamp")) for t in ("view", "basket_add", "buy")
    )
    step_aggs = {
        "first_view": F.min(view_ts),
        "added": F.max(add_ts) >= F.min(view_ts),
        "last_buy": F.max(buy_ts),
    }
    with ScratchFolder(events.sparkSession) as scratch:
        sessions = scratch.store(aggregate(valid_events, keys, **step_aggs))
        # The exact basket add time is only needed for sessions with a purchase after a view.
        candidates = sessions.filter("added AND last_buy >= first_view")
        basket_adds = _distinct_event_times(
            valid_events, "basket_add", keys, "added_at"
        )
        candidates = asof_join(
            candidates, basket_adds, keys, "first_view", "added_at", "forward"
        )
        converted = candidates.filter("added_at <= last_buy").select(
            "device_type", "added_at"
        )
        counts = aggregate(
            union_by_name([sessions, converted]),
            ["device_type"],
            session_count=F.count("session_id"),
            viewed=F.count("first_view"),
            added=F.count_if("added"),
            bought=F.count("added_at"),
        )
        return materialize(
            counts.withColumn("conversion", F.try_divide("bought", "viewed"))
        )


def attribute_to_last_search(
    events: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Attribute each purchase to the same user's latest search within ``lookback``.

    Unmatched purchases have null search columns. Timestamp ties are broken by the minimum page.
    """
    valid_events = events.filter(all_not_null("user_id", "timestamp"))
    searches = aggregate(
        valid_events.filter(is_event("search") & all_not_null("page")),
        ["user_id", F.col("timestamp").alias("searched_at")],
        search_page=F.min("page"),
    )
    purchases = _distinct_event_times(valid_events, "buy", ["user_id"], "bought_at")
    return asof_join(
        purchases, searches, ["user_id"], "bought_at", "searched_at", tolerance=lookback
    )


def match_baskets_to_purchases(
    events: DataFrame, timeout: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Match each basket add to its session's next purchase within ``timeout``, or flag it as ``abandoned``."""
    valid_events = events.filter(all_not_null("session_id", "timestamp"))
    basket_adds = _distinct_event_times(
        valid_events, "basket_add", ["session_id", "page"], "added_at"
    )
    purchases = _distinct_event_times(valid_events, "buy", ["session_id"], "bought_at")
    matched = asof_join(
        basket_adds,
        purchases,
        ["session_id"],
        "added_at",
        "bought_at",
        "forward",
        timeout,
    )
    is_abandoned = F.col("bought_at").isNull().alias("abandoned")
    return matched.select("session_id", "added_at", "page", "bought_at", is_abandoned)


def _distinct_event_times(
    events: DataFrame, event_type: str, keys: list[str], output_col: str
) -> DataFrame:
    """Return the distinct timestamps of ``event_type`` events per key, aliased as ``output_col``."""
    return (
        events.filter(is_event(event_type))
        .select(*keys, F.col("timestamp").alias(output_col))
        .distinct()
    )
