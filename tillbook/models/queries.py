"""Queries that train models on historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.crawlers import compute_crawler_scores, exclude_crawlers
from tillbook.models.forecast import forecast_revenue
from tillbook.models.propensity import predict_purchase_probabilities
from tillbook.models.recommendations import recommend_pages
from tillbook.models.returning import predict_return_probabilities
from tillbook.models.segments import segment_users
from tillbook.reports.definitions import aggregate_device_counts
from tillbook.sources.tables import EVENTS, SALES

# Models train on data before this date; the rest is held out for evaluation.
CUTOFF = date(2023, 11, 1)


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast four weeks of revenue per region, alongside actuals and a naive baseline."""
    return forecast_revenue(SALES.history(spark, data_dir), cutoff)


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict each session's purchase probability from its first minute of activity."""
    return predict_purchase_probabilities(EVENTS.history(spark, data_dir), cutoff)


def user_return_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Predict the probability that each known user returns within four weeks."""
    return predict_return_probabilities(EVENTS.history(spark, data_dir), cutoff)


def user_segments(
    spark: SparkSession, data_dir: str, min_events: int = 20
) -> DataFrame:
    """Cluster active users into four segments by event type distribution."""
    return segment_users(EVENTS.history(spark, data_dir), min_events=min_events)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unvisited product pages for each user."""
    return recommend_pages(EVENTS.history(spark, data_dir), cutoff)


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's crawler probability and the features used to classify it."""
    return compute_crawler_scores(EVENTS.history(spark, data_dir))


def human_device_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device report with crawler sessions excluded."""
    events = EVENTS.history(spark, data_dir)
    return aggregate_device_counts(
        exclude_crawlers(events, compute_crawler_scores(events))
    )
