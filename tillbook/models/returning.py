"""Retention prediction for known users."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.times import to_calendar_date
from tillbook.models.classifier import predict_probability
from tillbook.operators.aggregates import aggregate
from tillbook.storage.scratch import materialize


def predict_return_probabilities(
    events: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each user seen before the cutoff returns within the horizon.

    The model is trained on a snapshot from one horizon earlier, so all training labels precede the cutoff.
    Features cover recency, frequency and tenure. The result also includes the actual outcome.
    """
    daily_activity = aggregate(
        events.filter(all_not_null("user_id", "timestamp")),
        ["user_id", to_calendar_date("timestamp").alias("day")],
        last_at=F.max("timestamp"),
    )
    daily_activity = materialize(daily_activity)
    features = {
        name: F.log1p(name) for name in ("idle", "tenure", "active", "active_lately")
    }
    features["missed"] = F.log1p(F.col("idle") * F.col("active") / F.col("tenure"))
    train_df = _build_user_features(
        daily_activity, cutoff - timedelta(days=horizon_days), horizon_days
    )
    users = _build_user_features(daily_activity, cutoff, horizon_days)
    scored_df = predict_probability(
        train_df, users, features, "returned", "return_probability"
    )
    return scored_df.select("user_id", "last_seen_at", "returned", "return_probability")


def _build_user_features(
    daily_activity: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build each user's features (in days) from activity before the cutoff, plus the ``returned`` label."""
    days_before_cutoff = F.datediff(F.lit(cutoff), "day")
    is_before_cutoff = days_before_cutoff > 0
    return aggregate(
        daily_activity,
        ["user_id"],
        last_seen_at=F.max(F.when(is_before_cutoff, F.col("last_at"))),
        idle=F.min(F.when(is_before_cutoff, days_before_cutoff)),
        tenure=F.max(days_before_cutoff),
        active=F.count_if(is_before_cutoff),
        active_lately=F.count_if(days_before_cutoff.between(1, horizon_days)),
        returned=F.bool_or(days_before_cutoff.between(1 - horizon_days, 0)),
    ).filter("active > 0")
