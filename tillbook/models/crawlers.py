"""Crawler detection on unlabelled event logs."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.times import epoch_seconds
from tillbook.models.classifier import predict_probability
from tillbook.operators.aggregates import aggregate
from tillbook.storage.scratch import materialize

# Event types that require physical interaction with the device.
_INTERACTION_EVENT_TYPES = ("tap", "scroll", "basket_add", "buy")

# High-confidence labelling rules. Humans don't view dozens of pages without interacting, at five seconds each
# or at fixed intervals. A low rate alone marks only short sessions as human, as rate-limited crawlers are slow too.
_AUTOMATED_TIMING_RULE = "(pages_per_minute >= 12 OR regularity >= 0.6)"
_CRAWLER_LABEL_RULE = (
    f"page_count >= 25 AND gesture_share <= 0.05 AND {_AUTOMATED_TIMING_RULE}"
)
_HUMAN_LABEL_RULE = "gesture_share >= 0.15 OR pages_per_minute <= 5 AND page_count < 15"

# Gaps between events are computed per time bucket to bound window partition size for very long sessions.
_TIME_BUCKET = timedelta(minutes=15)
# A few equal gaps can occur by chance, so regularity is smoothed with this many irregular pseudo-observations.
_REGULARITY_SMOOTHING = 5

# A session ID shared by many users is human traffic, but not a representative training example.
_SHARED_SESSION_RULE = "pages_per_minute >= 12 AND gesture_share >= 0.15"

# Rule-labelled sessions are perfectly separable; regularization keeps borderline scores from saturating.
_REGULARIZATION = 0.1


def compute_crawler_scores(events: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return one row per session with its features, ``crawler_probability`` and ``is_crawler`` flag.

    Rules label only the high-confidence sessions. A model trained on their page rate, timing regularity,
    size, interactions and revisits then scores the unlabelled sessions, such as short or slow crawls.
    Page rate counts active minutes only, so outlier timestamps and long idle gaps do not dilute it.
    """
    sessions = materialize(_build_session_features(events))
    rule_label = F.when(F.expr(_CRAWLER_LABEL_RULE), True).when(
        F.expr(_HUMAN_LABEL_RULE), False
    )
    features = {
        "size": F.round(F.log1p("page_count"), 1),
        "pace": F.round(F.log1p("pages_per_minute"), 1),
        "gestures": F.round(F.sqrt("gesture_share"), 1),
        "regularity": F.round("regularity", 1),
        "untouched": F.round(
            F.log1p(F.expr("page_count / (1 + gesture_share * event_count)")), 1
        ),
        "novelty": F.round(F.col("page_count") / F.col("event_count"), 1),
    }
    train_df = sessions.filter(f"NOT ({_SHARED_SESSION_RULE})").withColumn(
        "crawler", rule_label
    )
    scored_df = predict_probability(
        train_df, sessions, features, "crawler", "crawler_probability", _REGULARIZATION
    )
    probability = F.coalesce(rule_label.cast("double"), "crawler_probability")
    scored_df = scored_df.withColumn("crawler_probability", probability)
    return scored_df.withColumn("is_crawler", F.col("crawler_probability") > threshold)


def exclude_crawlers(events: DataFrame, scores: DataFrame) -> DataFrame:
    """Drop events from sessions flagged by ``compute_crawler_scores``. Events with no session ID are kept."""
    crawlers = materialize(scores.filter("is_crawler").select("session_id"))
    return events.join(crawlers, "session_id", "left_anti").select(events.columns)


def _build_session_features(events: DataFrame) -> DataFrame:
    events = events.filter(all_not_null("session_id"))
    page_count = F.count_distinct("page")
    active_minutes = F.count_distinct(F.floor(epoch_seconds("timestamp") / 60))
    sessions = aggregate(
        events,
        ["session_id"],
        event_count=F.count("*"),
        page_count=page_count,
        pages_per_minute=F.zeroifnull(F.try_divide(page_count, active_minutes)),
        gesture_share=F.count_if(F.col("event_type").isin(*_INTERACTION_EVENT_TYPES))
        / F.count("*"),
    )
    return sessions.join(
        _compute_timing_regularity(events), "session_id", "left"
    ).fillna(0.0, ["regularity"])


def _compute_timing_regularity(events: DataFrame) -> DataFrame:
    """Compute each session's ``regularity``: near 1 for many evenly spaced events, near 0 for random timing."""
    second = epoch_seconds("timestamp").alias("second")
    event_times = (
        events.filter(all_not_null("timestamp")).select("session_id", second).distinct()
    )
    window = Window.partitionBy(
        "session_id", F.floor(F.col("second") / _TIME_BUCKET.seconds)
    ).orderBy("second")
    gaps = event_times.withColumn(
        "pause", F.col("second") - F.lag("second").over(window)
    )
    raw_regularity = F.greatest(1 - F.stddev_pop("pause") / F.avg("pause"), F.lit(0.0))
    shrinkage_factor = F.count("pause") / (F.count("pause") + _REGULARITY_SMOOTHING)
    return aggregate(gaps, ["session_id"], regularity=raw_regularity * shrinkage_factor)
