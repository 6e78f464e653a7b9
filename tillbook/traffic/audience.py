"""Exact distinct user counts by device, over time and across linked accounts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.times import to_calendar_date, period_start
from tillbook.operators.aggregates import aggregate
from tillbook.operators.graphs import connected_components
from tillbook.operators.reshape import project, union_by_name
from tillbook.reports.definitions import (
    DEVICE_KEYS,
    device_count_measures,
    count_events_by_id,
)
from tillbook.session import estimate_partition_count
from tillbook.storage.scratch import materialize

_LEVELS = """stack(4,
    'device_event', device_type, event_type,
    'device',       device_type, NULL,
    'event',        NULL,        event_type,
    'total',        NULL,        NULL
) AS (level, device_type, event_type)"""

_EVENTS_PER_CUBE_TASK = 250_000
_TRAILING_WINDOW_DAYS = (1, 7, 30)


def device_cube(events: DataFrame) -> DataFrame:
    """Build the device report with subtotals and a grand total, using exact distinct user and session counts.

    Events are pre-aggregated to distinct ids per group, because cubing the raw events would expand
    each row twelve times. Ids take far more space in memory than in a shuffle, so the partitions that
    hold them for all grouping levels are sized by event count rather than by shuffle bytes.
    """
    num_partitions = estimate_partition_count(
        events.sparkSession, events.count(), _EVENTS_PER_CUBE_TASK
    )
    # Co-locate each id's few rows so the per-level aggregation needs no extra shuffle.
    id_counts = count_events_by_id(events).repartition(num_partitions, "is_user", "id")
    expanded = id_counts.selectExpr(_LEVELS, "is_user", "id", "events")
    per_level = aggregate(
        expanded, ["level", *DEVICE_KEYS, "is_user", "id"], events=F.sum("events")
    )
    total_placeholder = events.sparkSession.range(1).select(
        F.lit("total").alias("level")
    )
    return aggregate(
        union_by_name([per_level, total_placeholder]),
        ["level", *DEVICE_KEYS],
        **device_count_measures(),
    )


def active_users(events: DataFrame) -> DataFrame:
    """Count new users and trailing 1-, 7- and 30-day distinct users for each day with activity.

    On any date, a user is counted through their most recent active day, so each user-day covers the
    interval until that user's next active day. Intervals with the same start and length are aggregated
    before being exploded into dates, which avoids replicating every user-day thirty times.
    """
    max_window_days = max(_TRAILING_WINDOW_DAYS)
    user_days = (
        _filter_valid_user_events(events)
        .select("user_id", to_calendar_date("timestamp").alias("day"))
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    interval_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
    )
    user_days = project(
        user_days,
        day="day",
        reach=interval_days,
        first=F.lag("day").over(user_window).isNull(),
    )
    intervals = aggregate(
        user_days, ["day", "reach"], users=F.count("*"), new=F.count_if("first")
    )

    day_offset = F.col("age")
    return aggregate(
        intervals.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("reach") - 1))
        ),
        [F.date_add("day", day_offset).alias("date")],
        new_users=F.sum(F.when(day_offset == 0, F.col("new"))),
        **{
            f"users_{n}d": F.sum(F.when(day_offset < n, F.col("users")))
            for n in _TRAILING_WINDOW_DAYS
        },
    ).filter(all_not_null("new_users"))


def retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention, with users assigned to cohorts by their first active week."""
    user_weeks = (
        _filter_valid_user_events(events)
        .select("user_id", period_start("timestamp", "week"))
        .distinct()
    )
    user_weeks = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_counts = aggregate(
        user_weeks, ["cohort_week", week_offset], active_users=F.count("*")
    )
    # Every user in a cohort is active in its first week, so the maximum weekly count is the cohort size.
    cohort_size = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_week"))
        .alias("cohort_size")
    )
    cohort_counts = cohort_counts.select(
        "cohort_week", "weeks_later", cohort_size, "active_users"
    )
    return cohort_counts.withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def device_overlap(events: DataFrame) -> DataFrame:
    """Compute audience sizes and Jaccard similarity for each pair of device types with shared users.

    Users are grouped by their set of device types, whose size is bounded by the number of device types.
    Pairs are then generated from the few distinct sets rather than from per-user rows.
    """
    user_devices = (
        events.filter(all_not_null("user_id", "device_type"))
        .select("user_id", "device_type")
        .distinct()
    )
    users = aggregate(
        user_devices, ["user_id"], devices=F.sort_array(F.collect_list("device_type"))
    )
    device_sets = materialize(aggregate(users, ["devices"], users=F.count("*")))

    exploded = device_sets.select("*", F.posexplode("devices").alias("at", "device_a"))
    remaining_devices = F.slice("devices", F.col("at") + 2, F.size("devices"))
    pairs = exploded.withColumn("device_b", F.explode(remaining_devices))
    pairs = aggregate(pairs, ["device_a", "device_b"], shared_users=F.sum("users"))
    audience_sizes = aggregate(exploded, ["device_a"], users_a=F.sum("users"))
    pairs = pairs.join(audience_sizes, "device_a").join(
        audience_sizes.toDF("device_b", "users_b"), "device_b"
    )

    shared_users = F.col("shared_users")
    jaccard = (
        shared_users / (F.col("users_a") + F.col("users_b") - shared_users)
    ).alias("overlap")
    return pairs.select(
        "device_a", "device_b", "users_a", "users_b", shared_users, jaccard
    )


def group_linked_users(events: DataFrame) -> DataFrame:
    """Group user ids into connected components linked by shared sessions. Empty ids create no links.

    Each user in a session is linked only to the session's minimum user id. This yields the same
    components as linking all pairs, with just one edge per user in the session.
    """
    identified_events = events.filter(F.col("user_id") != "")
    session_id = F.nullif("session_id", F.lit("")).alias("session_id")
    session_users = materialize(
        identified_events.select(session_id, "user_id").distinct()
    )
    sessions = aggregate(
        session_users, ["session_id"], source=F.min("user_id"), users=F.count("*")
    )
    shared_sessions = materialize(sessions.filter("users > 1"))
    edges = project(
        session_users.join(shared_sessions, "session_id"),
        source="source",
        target="user_id",
    )

    components = connected_components(edges).withColumnRenamed("node", "user_id")
    component_sizes = aggregate(components, ["component"], group_size=F.count("*") + 1)
    users = (
        session_users.select("user_id").distinct().join(components, "user_id", "left")
    )
    users = users.withColumn("component", F.coalesce("component", "user_id"))
    return project(
        users.join(materialize(component_sizes), "component", "left"),
        user_id="user_id",
        group_id="component",
        group_size=F.coalesce("group_size", F.lit(1)),
    )


def _filter_valid_user_events(events: DataFrame) -> DataFrame:
    return events.filter(all_not_null("user_id", "timestamp"))
