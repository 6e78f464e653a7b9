"""Product page recommendations based on popularity and each user's affinity for page clusters."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.functions.text import is_product_page
from tillbook.functions.times import timestamp_literal
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import top_n_per_group, with_global_row_number
from tillbook.operators.reshape import project, union_by_name
from tillbook.storage.scratch import ScratchFolder, materialize

# Smoothing prior: each user gets this many pseudo-visits that follow the overall distribution.
_SMOOTHING_VISITS = 8

# Large candidate ranges for a single user are split into blocks of this size and distributed across tasks.
_BLOCK_SIZE = 10_000


def recommend_pages(
    events: DataFrame,
    cutoff: date,
    count: int = 10,
    num_clusters: int = 64,
    sweeps: int = 3,
) -> DataFrame:
    """Return the top ``count`` unvisited pages for each user with product visits before the cutoff.

    Pages are grouped into up to ``num_clusters`` clusters by co-visitation. A page's score is its visitor count
    times the user's lift for its cluster. All visits are used and any visited page is eligible, but no page
    pairs are generated, so the cost stays linear even for a user who has visited every page.
    """
    is_eligible = (
        all_not_null("user_id")
        & is_product_page()
        & (F.col("timestamp") < timestamp_literal(cutoff))
    )
    with ScratchFolder(events.sparkSession) as scratch:
        visits = scratch.store(
            aggregate(
                events.filter(is_eligible), ["user_id", "page"], times=F.count("*")
            )
        )
        popularity = aggregate(visits, ["page"], visitors=F.count("*"))
        # Use each page's popularity rank as its item ID and as the tiebreaker from here on.
        pages = with_global_row_number(
            popularity, [F.desc("visitors"), "page"]
        ).withColumnRenamed("position", "item")
        pages = scratch.store(pages)
        visits = scratch.store(
            visits.join(pages, "page").select("user_id", "item", "times")
        )
        pages = pages.join(
            _cluster_pages(visits, num_clusters, sweeps, scratch), "item", "left"
        ).fillna(0, ["group"])
        # The "shelf" index gives each cluster a contiguous range, with its most popular pages first.
        pages = scratch.store(
            with_global_row_number(pages, ["group", "item"]).withColumnRenamed(
                "position", "shelf"
            )
        )

        candidates = aggregate(
            union_by_name([_score_candidates(visits, pages, count), visits]),
            ["user_id", "item"],
            score=F.max("score"),
            visited=F.count("times") > 0,
        )
        top_items = top_n_per_group(
            candidates.filter("NOT visited"),
            ["user_id"],
            [F.desc("score"), "item"],
            count,
        )
        return materialize(
            top_items.join(pages, "item").select("user_id", "position", "page")
        )


def _cluster_pages(
    visits: DataFrame, num_clusters: int, sweeps: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each ``item`` a cluster (``group``) by label propagation, seeded with the most popular items.

    An item's visitors vote based on their other visits, and the item joins the cluster whose votes most exceed
    the expected count. Votes are integers, so their sums do not depend on row order.
    """
    visits = visits.withColumn("weight", F.floor(100 * F.sqrt("times")))
    user_totals = scratch.store(aggregate(visits, ["user_id"], total=F.sum("weight")))
    assignments = (
        visits.filter(F.col("item") <= num_clusters)
        .selectExpr("item", "item AS group")
        .distinct()
    )
    assignments = scratch.store(assignments)
    for _ in range(sweeps):
        affinities = aggregate(
            visits.join(assignments, "item"),
            ["user_id", "group"],
            taste=F.sum("weight"),
        )
        affinities = scratch.store(affinities.join(user_totals, "user_id"))
        voters = visits.join(
            assignments.withColumnRenamed("group", "own"), "item", "left"
        )
        voters = voters.join(affinities, "user_id")
        vote = F.expr(
            "floor(1e3 * (taste - if(own <=> group, weight, 0)) * weight / total)"
        )
        votes = scratch.store(
            aggregate(voters, ["item", "group"], votes=F.sum(vote)).filter("votes > 0")
        )
        # Each window partition holds at most one row per cluster.
        expected_votes = F.sum("votes").over(Window.partitionBy("item")) * _group_share(
            votes, "votes"
        )
        residuals = votes.withColumn(
            "excess", (F.col("votes") - expected_votes) / F.sqrt(expected_votes)
        )
        best_cluster = F.max(F.struct("excess", "group"))["group"]
        assignments = scratch.store(aggregate(residuals, ["item"], group=best_cluster))
    return assignments


def _score_candidates(visits: DataFrame, pages: DataFrame, count: int) -> DataFrame:
    """Score a candidate set that is guaranteed to contain each user's top pages.

    Within a cluster, scores follow popularity, so for a user who has visited n of its pages only the top
    n + ``count`` need scoring. The same bound on the global ranking covers clusters the user never visited.
    """
    cluster_ranges = aggregate(
        pages, ["group"], first=F.min("shelf"), end=F.max("shelf")
    )
    affinities = aggregate(
        visits.join(pages, "item"),
        ["user_id", "group"],
        seen=F.count("*"),
        times=F.sum("times"),
    )
    affinities = project(
        # Small enough to broadcast: one row per cluster.
        affinities.join(F.broadcast(cluster_ranges), "group"),
        user_id="user_id",
        lift=F.col("times") / _group_share(pages, "visitors"),
        first="first",
        last=F.least("end", F.col("first") + F.col("seen") + count - 1),
    )
    users = aggregate(
        visits, ["user_id"], lift=F.lit(0.0), first=F.lit(1), last=F.count("*") + count
    )
    candidate_dfs = [
        _numbers(affinities, "shelf").join(pages, "shelf"),
        _numbers(users, "item").join(pages, "item"),
    ]
    score = (F.col("lift") + _SMOOTHING_VISITS) * F.col("visitors")
    return project(
        union_by_name(candidate_dfs), user_id="user_id", item="item", score=score
    )


def _numbers(ranges: DataFrame, output_col: str) -> DataFrame:
    """Explode each inclusive range from ``first`` to ``last`` into one row per integer."""
    blocks = ranges.withColumn(
        "first", F.explode(F.sequence("first", "last", F.lit(_BLOCK_SIZE)))
    )
    indices = F.sequence("first", F.least("last", F.col("first") + _BLOCK_SIZE - 1))
    return blocks.repartition("user_id", "first").withColumn(
        output_col, F.explode(indices)
    )


def _group_share(df: DataFrame, column: str) -> Column:
    """Return an expression for the fraction of the ``column`` total that belongs to each row's ``group``."""
    totals = dict(aggregate(df, ["group"], total=F.sum(column)).collect())
    shares = [
        totals.get(group, 0) / sum(totals.values())
        for group in range(max(totals, default=-1) + 1)
    ]
    return F.lit(shares).cast("array<double>")[F.col("group")]
