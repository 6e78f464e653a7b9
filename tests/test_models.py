"""Tests for model quality on held-out data and for data leakage from after the cutoff."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    at,
    event,
    make_events_df,
    run_sql,
    make_sales_df,
)
from tillbook import sqlspec
from tillbook.functions.times import timestamp_literal
from tillbook.models import queries
from tillbook.models.classifier import predict_probability
from tillbook.models.crawlers import compute_crawler_scores, exclude_crawlers
from tillbook.models.forecast import forecast_revenue
from tillbook.models.propensity import predict_purchase_probabilities
from tillbook.models.queries import CUTOFF
from tillbook.models.recommendations import recommend_pages
from tillbook.models.returning import predict_return_probabilities
from tillbook.models.segments import segment_users
from tillbook.sources.tables import EVENTS

# Per model: the query, the reference SQL statement for its non-predicted columns, and the prediction bounds.
MODELS = [
    (queries.revenue_forecast, "forecast_days", 0, 1e18),
    (queries.purchase_propensity, "later_sessions", 0, 1),
    (queries.user_return_prediction, "known_users", 0, 1),
    (queries.user_segments, "event_shares", 0, 3),
]


def table(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def area_under_curve(labels, scores):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def product_visits(data_dir, comparison_op):
    sql = f"""
        SELECT user_id, page FROM user_events
        WHERE user_id IS NOT NULL AND page LIKE '/p/%' AND timestamp {comparison_op} '{CUTOFF}'
    """
    pages_by_user = defaultdict(set)
    for user, page in run_sql(data_dir, sql)[1]:
        pages_by_user[user].add(page)
    return pages_by_user


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
@pytest.mark.parametrize(("query", "facts", "lowest", "highest"), MODELS)
def test_observed_columns_match_sql_and_predictions_are_in_range(
    spark, data_dirs, data, query, facts, lowest, highest
):
    rows = query(spark, data_dirs[data]).collect()
    assert_rows_equal(
        [row[:-1] for row in rows],
        run_sql(data_dirs[data], sqlspec.load_statement(facts))[1],
    )
    assert all(lowest <= row[-1] <= highest for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, data_dirs):
    forecast = table(queries.revenue_forecast(spark, data_dirs["sf0.1"]))
    errors = (
        forecast[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue < 0.8 * errors.baseline_revenue


def test_forecast_ignores_outliers_missing_days_and_future_data(spark):
    def typical_revenue(day: date) -> float:
        return 10.0 * (day.weekday() + 1)

    days = [CUTOFF + timedelta(days=n) for n in range(-400, 28) if n != -3]
    rows = [
        (
            day,
            "N",
            "p",
            1000 if (day - CUTOFF).days in (-5, 2) else 1,
            typical_revenue(day),
            "r",
        )
        for day in days
    ]
    forecast = forecast_revenue(make_sales_df(spark, rows), CUTOFF).select(
        "date", "forecast_revenue"
    )
    assert_rows_equal(
        forecast, [(day, typical_revenue(day)) for day in days if day >= CUTOFF]
    )


def test_forecast_trains_on_full_history(spark):
    recent = [
        (CUTOFF - timedelta(days=n), "N", "p", 1, 10.0, "r") for n in range(1, 400)
    ]
    older = [
        (CUTOFF - timedelta(days=n), "N", "p", 1, 30.0, "r") for n in range(400, 900)
    ]
    forecasts = [
        forecast_revenue(make_sales_df(spark, sales), CUTOFF).head()
        for sales in (recent, recent + older)
    ]
    assert forecasts[0].forecast_revenue == 10 != forecasts[1].forecast_revenue


def test_classifier_handles_high_cardinality_categorical_features(spark):
    train_df = spark.range(40_000).selectExpr(
        "string(id % 40) AS kind", "id div 40 % 50 <= id % 40 AS outcome"
    )
    rates = predict_probability(
        train_df,
        train_df.select("kind").distinct(),
        {"kind": "kind"},
        "outcome",
        "rate",
    )
    assert dict(rates.collect()) == pytest.approx(
        {str(n): (n + 1) / 50 for n in range(40)}, abs=0.005
    )


@pytest.mark.parametrize("copies", [1, 5000])
def test_classifier_rates_are_independent_of_training_set_size(spark, copies):
    df = spark.range(300 * copies).selectExpr(
        "string(id % 3) AS kind", "id div 3 % 100 AS draw"
    )
    train_df = df.selectExpr("kind", "draw < array(2, 10, 60)[int(kind)] AS outcome")
    rates = predict_probability(
        train_df, df.select("kind").distinct(), {"kind": "kind"}, "outcome", "rate"
    )
    assert dict(rates.collect()) == pytest.approx(
        {"0": 0.02, "1": 0.1, "2": 0.6}, abs=0.005
    )


def test_purchase_model_meets_auc_and_calibration_thresholds(spark, data_dirs):
    sessions = table(queries.purchase_propensity(spark, data_dirs["sf0.1"]))
    assert area_under_curve(sessions.bought, sessions.buy_probability) > 0.73
    assert sessions.buy_probability.mean() == pytest.approx(
        sessions.bought.mean(), abs=0.01
    )


def test_purchase_probability_ignores_purchases_and_events_after_feature_window(
    spark, data_dirs
):
    start = 200 * 86_400
    rows = [
        event("view", at(start), session=name)
        for name in ("plain", "buyer", "slow", "quick")
    ]
    rows += [
        event("buy", at(start), session="buyer", page="/", device="computer"),
        event("basket_add", at(start + 61), session="slow", page="/basket"),
        event("basket_add", at(start + 60), session="quick", page="/basket"),
    ]
    events = EVENTS.history(spark, data_dirs["sf0.01"]).union(
        make_events_df(spark, rows)
    )
    probabilities = dict(
        predict_purchase_probabilities(events, CUTOFF).drop("bought").collect()
    )
    assert (
        probabilities["plain"]
        == probabilities["buyer"]
        == probabilities["slow"]
        < probabilities["quick"]
    )


def test_leading_purchase_does_not_start_feature_window(spark, data_dirs):
    start = 200 * 86_400
    rows = [
        event("buy", at(start - 90), session=name) for name in ("led", "only", "twice")
    ]
    rows += [event("buy", at(start), session="twice", page="/pay", device="tv")]
    for name in ("led", "unled"):
        rows += [
            event(None, at(start), session=name),
            event("basket_add", at(start + 60), session=name),
        ]
    events = EVENTS.history(spark, data_dirs["sf0.01"]).union(
        make_events_df(spark, rows)
    )
    probabilities = dict(
        predict_purchase_probabilities(events, CUTOFF).drop("bought").collect()
    )
    assert (
        probabilities["led"]
        == probabilities["unled"]
        != probabilities["only"]
        == probabilities["twice"]
    )


def test_return_model_meets_auc_and_calibration_thresholds(spark, data_dirs):
    users = table(queries.user_return_prediction(spark, data_dirs["sf0.1"]))
    assert area_under_curve(users.returned, users.return_probability) > 0.8
    assert users.return_probability.mean() == pytest.approx(
        users.returned.mean(), abs=0.03
    )


def test_return_probabilities_ignore_events_after_cutoff(spark, data_dirs):
    events = EVENTS.history(spark, data_dirs["sf0.01"])
    with_future, without_future = (
        dict(
            predict_return_probabilities(df, CUTOFF)
            .select("user_id", "return_probability")
            .collect()
        )
        for df in (events, events.where(F.col("timestamp") < timestamp_literal(CUTOFF)))
    )
    assert with_future == pytest.approx(without_future, abs=1e-9)


def test_segmentation_converges_to_compact_clusters(spark, data_dirs):
    users = table(queries.user_segments(spark, data_dirs["sf0.1"]))
    features = users.filter(like="_share")
    centroids = features.groupby(users.segment).mean().to_numpy()
    distances = np.square(features.to_numpy()[:, None] - centroids).sum(axis=2)
    assert len(centroids) == 4
    assert (distances.argmin(axis=1) == users.segment).mean() > 0.99
    assert (
        distances.min(axis=1).sum()
        < 0.55 * np.square(features - features.mean()).to_numpy().sum()
    )


@pytest.mark.parametrize("kinds", [["view"], ["view", "tap", None]])
def test_identical_users_share_segment_with_fewer_distinct_points_than_clusters(
    spark, kinds
):
    rows = [
        event(event_type, user=f"{event_type} {suffix}")
        for event_type in kinds
        for suffix in "ab"
    ] * 20
    users = table(segment_users(make_events_df(spark, rows)))
    assert list(users.segment.value_counts()) == [2] * len(kinds)


@pytest.mark.parametrize("data", ["sf0.001", "awkward", "empty"])
def test_recommends_up_to_ten_unseen_pages_per_user(spark, data_dirs, data):
    pages_by_user = product_visits(data_dirs[data], "<")
    all_pages = set().union(*pages_by_user.values())
    recommendations = defaultdict(dict)
    for user, position, page in queries.product_recommendations(
        spark, data_dirs[data]
    ).collect():
        recommendations[user][position] = page
    assert recommendations.keys() <= pages_by_user.keys()
    for user, seen in pages_by_user.items():
        pages = set(recommendations[user].values())
        assert pages <= all_pages - seen and len(pages) == min(
            10, len(all_pages - seen)
        )
        assert sorted(recommendations[user]) == list(range(1, len(pages) + 1))


def test_recommendations_beat_popularity_baseline(spark, data_dirs):
    train_visits, holdout_visits = (
        product_visits(data_dirs["sf0.1"], op) for op in ("<", ">=")
    )
    visitor_counts = Counter(page for pages in train_visits.values() for page in pages)
    popular = sorted(visitor_counts, key=lambda page: (-visitor_counts[page], page))
    baseline_hits = sum(
        len(
            holdout_visits[user].intersection(
                [page for page in popular[: len(seen) + 10] if page not in seen][:10]
            )
        )
        for user, seen in train_visits.items()
    )
    recommendations = queries.product_recommendations(
        spark, data_dirs["sf0.1"]
    ).collect()
    assert (
        sum(row.page in holdout_visits[row.user_id] for row in recommendations)
        > 1.35 * baseline_hits
    )


def test_recommendations_ignore_row_order_and_visits_after_cutoff(spark, data_dirs):
    events = EVENTS.history(spark, data_dirs["sf0.01"])
    pre_cutoff_events = events.where(
        F.col("timestamp") < timestamp_literal(CUTOFF)
    ).repartition(5)
    assert_rows_equal(
        recommend_pages(pre_cutoff_events, CUTOFF), recommend_pages(events, CUTOFF)
    )


def test_excludes_fast_short_and_slow_crawlers_without_false_positives(spark):
    rng = random.Random(1)

    def generate_session(session_id, length, mean_gap_seconds, event_types, num_pages):
        time = rng.randrange(10**6)
        for _ in range(length):
            time += rng.expovariate(1 / mean_gap_seconds)
            yield event(
                rng.choice(event_types),
                at(time),
                session=session_id,
                page=f"/p/{rng.randrange(num_pages)}",
            )

    rows = [event(session=None), event(session="undated", time=None)]
    for i in range(500):
        rows += generate_session(
            f"person {i}", rng.randrange(1, 30), 30, ["view", "view", "tap"], 15
        )
    for length in (*range(18, 25), *range(25, 200, 10)):
        rows += generate_session(f"crawler {length}", length, 1, ["view"], 5000)
    for length in (60, 300, 2000):
        rows += generate_session(f"slow crawler {length}", length, 40, ["view"], 10**6)
        rows += [
            event(time=at(15 * n), session=f"steady crawler {length}", page=f"/p/{n}")
            for n in range(length)
        ]
        rows += generate_session(
            f"keen person {length}", length, 40, ["view", "view", "tap"], 500
        )
    rows += generate_session(
        "shared by a crowd", 30_000, 0.02, ["view", "view", "tap"], 10**6
    )
    events = make_events_df(spark, rows)
    human_rows = [row for row in rows if "crawler" not in str(row[4])]
    assert_rows_equal(
        exclude_crawlers(events, compute_crawler_scores(events)), human_rows
    )


@pytest.mark.parametrize(
    ("data", "lowest", "highest"),
    [("sf0.1", 0.005, 0.03), ("awkward", 0, 0), ("empty", 0, 0)],
)
def test_human_report_excludes_only_crawler_events(
    spark, data_dirs, data, lowest, highest
):
    total = EVENTS.history(spark, data_dirs[data]).count()
    crawler_sessions = queries.automated_traffic_detection(
        spark, data_dirs[data]
    ).where("is_crawler")
    crawler_total = sum(row.event_count for row in crawler_sessions.collect())
    human_total = sum(
        row.event_count
        for row in queries.human_device_analysis(spark, data_dirs[data]).collect()
    )
    assert (
        human_total + crawler_total == total
        and lowest * total <= crawler_total <= highest * total
    )


def test_crawler_detection_meets_precision_and_recall_thresholds(spark, data_dirs):
    labels = spark.read.parquet(f"{data_dirs['sf0.1']}/session_labels.parquet").dropna()
    labels = labels.groupBy("session_id").agg(
        (F.avg(F.col("is_crawler").cast("int")) > 0.5).alias("labelled")
    )
    sessions = table(
        queries.automated_traffic_detection(spark, data_dirs["sf0.1"]).join(
            labels, "session_id"
        )
    )
    assert sessions.labelled[sessions.is_crawler].mean() >= 0.95
    assert sessions.is_crawler[sessions.labelled].mean() >= 0.9
