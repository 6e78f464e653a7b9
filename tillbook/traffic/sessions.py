"""Session metrics and entry and exit pages, based on the session ids assigned by the source.

Sessions can be unbounded, so the rows of a large session are never shuffled into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_event, all_not_null
from tillbook.functions.times import seconds_between
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import align_by_keys
from tillbook.operators.skew import HOT_KEY_THRESHOLD, transform_with_skew_split
from tillbook.reports.definitions import aggregate_device_counts

_SAMPLE_BITS = 53


def aggregate_sessions(
    events: DataFrame, hot_rows: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return each session's time range and counts of events, purchases and distinct users, devices and pages.

    ``landing_page`` comes from the earliest event with a non-null timestamp and page. Ties are broken
    by the minimum page.
    """
    rows = (
        events.filter(all_not_null("session_id"))
        .withColumn("bought", is_event("buy"))
        .drop("event_type")
    )
    return transform_with_skew_split(
        rows,
        "session_id",
        _aggregate_regular_sessions,
        _aggregate_hot_sessions,
        hot_rows,
    )


def _aggregate_regular_sessions(rows: DataFrame) -> DataFrame:
    """Aggregate non-skewed sessions in one shuffle; their distinct values are few enough for ``collect_set``."""
    landing_candidate = F.when(
        all_not_null("timestamp", "page"), F.struct("timestamp", "page")
    )
    return aggregate(
        rows.repartition("session_id"),
        ["session_id"],
        event_count=F.count("*"),
        buy_count=F.count_if("bought"),
        user_count=F.size(F.collect_set("user_id")).cast("long"),
        device_count=F.size(F.collect_set("device_type")).cast("long"),
        page_count=F.size(F.collect_set("page")).cast("long"),
        started_at=F.min("timestamp"),
        ended_at=F.max("timestamp"),
        duration_seconds=seconds_between(F.min("timestamp"), F.max("timestamp")),
        landing_page=F.min(landing_candidate)["page"],
    )


def _aggregate_hot_sessions(rows: DataFrame) -> DataFrame:
    """Aggregate skewed sessions in two stages, grouping by column value first to spread each across tasks."""
    distinct_cols = ["user_id", "device_type", "page"]
    partial_aggs = aggregate(
        rows.unpivot(
            ["session_id", "timestamp", "bought"], distinct_cols, "column", "value"
        ),
        ["session_id", "column", "value"],
        events=F.count("*"),
        buys=F.count_if("bought"),
        first=F.min("timestamp"),
        last=F.max("timestamp"),
    )
    is_user, is_device, is_page = (F.col("column") == name for name in distinct_cols)
    landing_candidate = F.when(
        is_page & all_not_null("first", "value"), F.struct("first", "value")
    )
    return aggregate(
        partial_aggs,
        ["session_id"],
        event_count=F.sum(F.when(is_page, F.col("events"))),
        buy_count=F.sum(F.when(is_page, F.col("buys"))),
        user_count=F.count_if(is_user & all_not_null("value")),
        device_count=F.count_if(is_device & all_not_null("value")),
        page_count=F.count_if(is_page & all_not_null("value")),
        started_at=F.min("first"),
        ended_at=F.max("last"),
        duration_seconds=seconds_between(F.min("first"), F.max("last")),
        landing_page=F.min(landing_candidate)["value"],
    )


def aggregate_pages(events: DataFrame) -> DataFrame:
    """Return event, user, session, entry, exit and bounce counts per page.

    A session counts as a bounce if all of its timestamped events are on the same page.
    """
    sort_key = F.struct("timestamp", "page")
    sessions = aggregate(
        events.filter(all_not_null("session_id", "timestamp", "page")),
        ["session_id"],
        entry=F.min(sort_key)["page"],
        exit=F.max(sort_key)["page"],
        bounced=F.min("page") == F.max("page"),
    )
    is_entry = F.col("end") == "entry"
    entry_exit_counts = aggregate(
        sessions.unpivot("bounced", ["entry", "exit"], "end", "page"),
        ["page"],
        entry_count=F.count_if(is_entry),
        exit_count=F.count_if(~is_entry),
        bounce_count=F.count_if(is_entry & F.col("bounced")),
    )
    traffic_counts = aggregate_device_counts(
        events.filter(all_not_null("page")), ["page"]
    )
    return align_by_keys([traffic_counts, entry_exit_counts], ["page"]).fillna(0)


def in_session_sample(fraction: float, seed: int) -> Column:
    """Return a predicate that is true for rows of sampled sessions.

    Sampling is based on a hash of the session id, so it needs no shuffle and is stable when rows are
    added or tasks are retried. A larger fraction includes every session sampled by a smaller one.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The chance must lie between 0 and 1, not {fraction}")
    session_hash = F.xxhash64(F.lit(seed).cast("long"), "session_id")
    hash_bucket = F.shiftrightunsigned(session_hash, 64 - _SAMPLE_BITS)
    return all_not_null("session_id") & (hash_bucket < int(fraction * 2**_SAMPLE_BITS))


def compute_sample_coverage(
    events: DataFrame, sample: DataFrame, is_sampled: Column
) -> DataFrame:
    """Return each session's event count, whether it was sampled, and its row count in ``sample``."""
    rows = events.select("session_id", F.lit(False).alias("written"))
    rows = rows.unionByName(sample.select("session_id", F.lit(True).alias("written")))
    return aggregate(
        rows.filter(all_not_null("session_id")),
        ["session_id"],
        event_count=F.count_if(~F.col("written")),
        sampled=is_sampled,
        rows_written=F.count_if("written"),
    )
