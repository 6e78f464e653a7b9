"""PageRank by power iteration, with a guaranteed per-node error bound.

Links are partitioned and sorted once, so each iteration shuffles only scores. The outgoing links of
a hub (a high-degree node) are sharded, and the hub's score is replicated to each shard.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.caching import cached
from tillbook.operators.reshape import project, union_by_name
from tillbook.session import limit_shuffle_partitions, get_shuffle_partitions
from tillbook.storage.scratch import ScratchFolder, materialize

LINKS_PER_SHARD = 500_000

# Iterations chained in one plan before scores are written to shared storage and checked for convergence.
_ITERATIONS_PER_CHECKPOINT = 8

# ID of the virtual node that redistributes the scores of dangling nodes.
_VIRTUAL_NODE_ID = -1


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` to within a relative error of ``tolerance``.

    Edges (``source``, ``target``) are followed with probability proportional to their ``weight``.
    From a dangling node (one with no outgoing edges), the walk teleports to a random node.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("damping must lie in [0, 1) and tolerance must be positive")

    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.store(
            project(edges, node="source", target="target", weight="weight")
        )
        num_shards = F.ceil(F.count("weight") / links_per_shard)
        nodes = aggregate(
            union_by_name([nodes, edges]),
            ["node"],
            out_weight=F.sum("weight"),
            shards=num_shards,
        )
        nodes = scratch.store(nodes.withColumn("id", F.monotonically_increasing_id()))
        num_nodes = max(nodes.count(), 1)
        links = scratch.store(_build_links(nodes, num_nodes, edges, links_per_shard))
        threshold = _convergence_threshold(num_nodes + 1, damping, tolerance)
        with limit_shuffle_partitions(
            edges.sparkSession, links.count() // links_per_shard
        ):
            scores = _run_power_iteration(links, damping, threshold, scratch).filter(
                F.col("id") != _VIRTUAL_NODE_ID
            )
        normalized_score = F.col("score") / F.lit(
            collect_metrics(scores, total=F.sum("score")).total
        )
        return materialize(
            project(nodes.join(scores, "id"), node="node", score=normalized_score)
        )


def _convergence_threshold(num_nodes: int, damping: float, tolerance: float) -> Column:
    """Return a per-node bound on the last ``score`` delta that, if met by all, guarantees the tolerance.

    The errors are the last deltas propagated along the links indefinitely, just as the scores are the
    propagated constant ``1 - damping``. Deltas within a fraction of that constant therefore bound the
    errors to the same fraction of the scores. Hubs can only quickly reach deltas within a fraction of
    the scores themselves. Those accumulate at most ``max_path_length`` times, because all longer paths
    combined contribute less than the smallest score.
    """
    # The error appears twice: in each score and in the sum used to normalize the scores.
    max_error = tolerance / (2 + tolerance)
    max_path_length = 2 + math.log(num_nodes / (1 - damping) ** 2) / (1 - damping)
    return max_error * (
        0.9 * (1 - damping) + 0.1 * F.col("score") / (max_path_length * (1 + max_error))
    )


def _build_links(
    nodes: DataFrame, num_nodes: int, edges: DataFrame, links_per_shard: int
) -> DataFrame:
    """Build the transition matrix between node IDs as (``id``, ``shard``, ``target``, ``share``) rows.

    Dangling nodes link to a virtual node, which links uniformly to all nodes. This gives the same
    relative scores as teleporting directly, without a global aggregation between iterations.
    """
    edge_links = (
        edges.join(nodes, "node")
        .join(project(nodes, target="node", target_id="id"), "target")
        .selectExpr(
            "id", "shards", "target_id AS target", "weight / out_weight AS share"
        )
    )
    virtual_id = F.lit(_VIRTUAL_NODE_ID)
    one = F.lit(1)
    dangling_links = project(
        nodes.filter("shards = 0"), id="id", shards=one, target=virtual_id, share=one
    )
    num_shards = F.lit(math.ceil(num_nodes / links_per_shard))
    teleport_links = project(
        nodes, id=virtual_id, shards=num_shards, target="id", share=one / num_nodes
    )
    links = union_by_name([edge_links, dangling_links, teleport_links])
    return links.selectExpr(
        "id", "pmod(xxhash64(target), shards) AS shard", "target", "share"
    )


def _run_power_iteration(
    links: DataFrame, damping: float, threshold: Column, scratch: ScratchFolder
) -> DataFrame:
    """Initialize all scores to 1 and iterate until none changes by more than ``threshold``."""
    initial_delta = damping * (F.sum("share") - 1)
    scores = aggregate(
        links,
        [F.col("target").alias("id")],
        score=1 + initial_delta,
        change=initial_delta,
    )

    hubs = scratch.store(
        aggregate(links.filter("shard > 0"), ["id"], last_shard=F.max("shard"))
    )
    join_keys = ["id"] if hubs.isEmpty() else ["id", "shard"]
    partitioned_links = links.repartition(
        get_shuffle_partitions(links.sparkSession), *join_keys
    ).sortWithinPartitions(*join_keys)
    shard_ids = F.expr("explode(sequence(0, coalesce(last_shard, 0)))")
    # Deltas propagate along the links like scores, which avoids joining consecutive iterations.
    agg_exprs = [
        (1 - damping + damping * F.expr("sum(score * share)")).alias("score"),
        (damping * F.expr("sum(change * share)")).alias("change"),
    ]

    with cached(partitioned_links):
        while True:
            for _ in range(_ITERATIONS_PER_CHECKPOINT):
                if "shard" in join_keys:
                    scores = scores.join(hubs, "id", "left").withColumn(
                        "shard", shard_ids
                    )
                contributions = partitioned_links.join(scores.hint("merge"), join_keys)
                scores = (
                    contributions.groupBy("target")
                    .agg(*agg_exprs)
                    .withColumnRenamed("target", "id")
                )
            scores = scratch.store(scores)
            if scores.filter(F.abs("change") > threshold).isEmpty():
                return scores
