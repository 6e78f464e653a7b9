"""Behavioural user segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import is_event, all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.session import map_concurrently
from tillbook.storage.scratch import materialize

_EVENT_TYPES = ("view", "search", "tap", "scroll", "basket_add", "buy")

# About one in five initializations converges to a clearly worse local optimum, so keep the best of several runs.
_KMEANS_RUNS = 3


def segment_users(
    events: DataFrame, num_segments: int = 4, min_events: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster users with at least ``min_events`` events by event type distribution, using k-means.

    Returns fewer than ``num_segments`` segments only if there are fewer distinct feature vectors.
    """
    shares = {
        f"{name}_share": F.count_if(is_event(name)) / F.count("*")
        for name in _EVENT_TYPES
    }
    users = aggregate(
        events.filter(all_not_null("user_id")),
        ["user_id"],
        event_count=F.count("*"),
        **shares,
    )
    users = materialize(users.filter(F.col("event_count") >= min_events))
    num_segments = users.select(*shares).distinct().limit(num_segments).count()
    if num_segments < 2:
        return users.withColumn("segment", F.lit(0))
    features_df = VectorAssembler(inputCols=list(shares), outputCol="point").transform(
        users
    )
    kmeans = KMeans(
        k=num_segments, maxIter=100, featuresCol="point", predictionCol="segment"
    )
    param_maps = [{kmeans.seed: seed + run} for run in range(_KMEANS_RUNS)]
    models = map_concurrently(
        events.sparkSession, lambda params: kmeans.fit(features_df, params), param_maps
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("point")
