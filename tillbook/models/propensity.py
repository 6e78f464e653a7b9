"""Purchase propensity scoring based on early session activity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_event, all_not_null
from tillbook.functions.times import timestamp_literal, interval_literal
from tillbook.models.classifier import predict_probability
from tillbook.operators.aggregates import aggregate
from tillbook.operators.skew import with_key_aggregates
from tillbook.storage.scratch import materialize

_EVENT_TYPES = ("view", "search", "tap", "scroll", "basket_add", "sign_in")

# Top-level path segments of the shop's URLs.
_SECTIONS = ("p", "c", "basket", "pay", "account", "help", "talk")


def predict_purchase_probabilities(
    events: DataFrame, cutoff: date, feature_window: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Return ``buy_probability`` and the ``bought`` label for each session starting at or after the cutoff.

    The model is trained on events before the cutoff. Features are the device, the landing page and the
    activity within ``feature_window`` of the first non-purchase event. Purchases never leak into the features,
    even by setting the start of the window, and all purchase-only sessions get the same probability.
    """
    sessions = materialize(
        _build_early_session_features(events, cutoff, feature_window)
    )
    count_cols = [
        name for name in sessions.columns if name.startswith(("did_", "saw_"))
    ]
    features = {
        "device": "device",
        "landing": "landing",
        **{name: F.log1p(name) for name in count_cols},
    }
    scored_df = predict_probability(
        sessions.filter("earlier"),
        sessions.filter("NOT earlier"),
        features,
        "bought",
        "buy_probability",
    )
    return scored_df.select("session_id", "bought", "buy_probability")


def _build_early_session_features(
    events: DataFrame, cutoff: date, feature_window: timedelta
) -> DataFrame:
    valid_events = events.filter(all_not_null("session_id", "timestamp"))
    is_purchase = F.col("event_type").eqNullSafe("buy")
    window_start = F.min(F.when(~is_purchase, F.col("timestamp")))
    df = with_key_aggregates(
        valid_events, "session_id", start=F.min("timestamp"), opened=window_start
    )
    df = df.withColumn("earlier", F.col("start") < timestamp_literal(cutoff))

    # Truncate training sessions that span the cutoff to avoid leaking future events.
    is_observable = ~F.col("earlier") | (F.col("timestamp") < timestamp_literal(cutoff))
    df = df.filter(
        is_observable
        & (
            is_purchase
            | (F.col("timestamp") <= F.col("opened") + interval_literal(feature_window))
        )
    )
    df = df.withColumn(
        "section", F.when(~is_purchase, F.regexp_extract("page", r"^/([a-z]*)", 1))
    )

    def get_earliest_value(column: str) -> Column:
        return F.min(
            F.when(~is_purchase & all_not_null(column), F.struct("timestamp", column))
        )[column]

    return aggregate(
        df,
        ["session_id", "earlier"],
        bought=F.bool_or(is_purchase),
        device=get_earliest_value("device_type"),
        landing=get_earliest_value("section"),
        **{f"did_{name}": F.count_if(is_event(name)) for name in _EVENT_TYPES},
        **{f"saw_{name}": F.count_if(F.col("section") == name) for name in _SECTIONS},
    )
