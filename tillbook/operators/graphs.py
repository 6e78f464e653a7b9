"""Iterative algorithms on tables of edges (``source``, ``target``).

They run until they converge, without a limit on the steps. Progress is stored in the shared folder,
so plans stay short and a lost executor costs a few steps at most. No node's neighbours are ever
collected: a hub only meets aggregates, which combine early, and joins, which can be split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project, union_by_name
from tillbook.storage.batches import BatchPartitionedTable
from tillbook.storage.scratch import ScratchFolder, materialize

# How many hops are chained in one plan before the result is stored and checked.
_HOPS_PER_CHECKPOINT = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each ``node`` its ``component``, the smallest node that undirected edges connect it to.

    That smallest node itself gets no row. Uses the alternating large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): they never add edges, and
    the number of steps is polylogarithmic even for one long chain.
    """
    ends = ("source", "target")
    links = project(edges, high=F.greatest(*ends), low=F.least(*ends)).filter(
        "high != low"
    )
    with ScratchFolder(edges.sparkSession) as scratch:

        def lowest_neighbours(links: DataFrame) -> DataFrame:
            return scratch.store(aggregate(links, ["high"], lowest=F.min("low")))

        links, moved = scratch.store(links.distinct()), True
        while moved:
            # Large star: every edge skips to the lowest neighbour of its lower end.
            skips = lowest_neighbours(links).withColumnRenamed("high", "low")
            links = project(
                links.join(skips, "low", "left"),
                high="high",
                low=F.coalesce("lowest", "low"),
                moved=F.col("lowest").isNotNull(),
            )
            # Small star: a node keeps its lowest neighbour and hands the others over to it.
            handed_over = F.col("low") != F.col("lowest")
            links = project(
                links.join(lowest_neighbours(links), "high"),
                high=F.when(handed_over, F.col("low")).otherwise(F.col("high")),
                low="lowest",
                moved=F.col("moved") | handed_over,
            )
            links = scratch.store(
                aggregate(links, ["high", "low"], moved=F.bool_or("moved"))
            )
            moved = not links.filter("moved").isEmpty()
        return materialize(project(links, node="high", component="low"))


def shortest_path_lengths(edges: DataFrame, starts: DataFrame) -> DataFrame:
    """The ``depth``, in directed edges, of every ``node`` that can be reached from the start nodes.

    Edges into nodes that have been reached are dropped on the way, so the long tail of the search
    works on a small rest of the graph, and each step writes only the nodes that it finds.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = project(edges, node="source", target="target").distinct()
        starts = project(starts, node="node", depth=F.lit(0)).distinct()
        reached = BatchPartitionedTable(
            edges.sparkSession, scratch.folder("reached"), starts.schema
        )
        found, horizon = reached.write(starts, 0), 0
        while collect_metrics(found, depth=F.max("depth")).depth == horizon:
            edges = scratch.store(
                edges.join(project(found, target="node"), "target", "left_anti")
            )
            # With the same filter in every hop, the hops share one shuffle of the edges.
            edges = edges.filter(all_not_null("node", "target"))
            levels = [found.filter(F.col("depth") == horizon)]
            for _ in range(_HOPS_PER_CHECKPOINT):
                onward = levels[-1].join(edges, "node")
                levels.append(
                    onward.selectExpr("target AS node", "depth + 1 AS depth").distinct()
                )
            horizon += _HOPS_PER_CHECKPOINT
            found = reached.write(
                aggregate(union_by_name(levels[1:]), ["node"], depth=F.min("depth")),
                horizon,
            )
        return materialize(reached.read())
