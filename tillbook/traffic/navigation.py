"""Page navigation analysis.

A page transition (move) is a pair of consecutive events in a session, ordered by timestamp and then
page, whose pages differ.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.columns import all_not_null
from tillbook.operators.aggregates import aggregate
from tillbook.operators.graphs import shortest_path_lengths
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.pagerank import page_rank
from tillbook.operators.reshape import project
from tillbook.operators.sequences import find_value_transitions
from tillbook.storage.scratch import materialize


def moves(events: DataFrame) -> DataFrame:
    """Return one row (``session_id``, ``source``, ``target``) per page transition."""
    return find_value_transitions(events, "session_id", "timestamp", "page")


def compute_page_transitions(events: DataFrame) -> DataFrame:
    """Compute each page pair's transition count, session count and share of the source's outgoing transitions."""
    pair_counts = aggregate(
        moves(events),
        ["source", "target"],
        moves=F.count("*"),
        sessions=F.count_distinct("session_id"),
    )
    pair_counts = materialize(pair_counts)
    # Use a join instead of a window to avoid skew: the home page leads to most other pages.
    outgoing_totals = materialize(
        aggregate(pair_counts, ["source"], leaving=F.sum("moves"))
    )
    return project(
        pair_counts.join(outgoing_totals, "source"),
        from_page="source",
        to_page="target",
        move_count="moves",
        session_count="sessions",
        move_share=F.col("moves") / F.col("leaving"),
    )


def compute_page_ranks(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each page's PageRank, with edges weighted by observed transition counts."""
    edges = aggregate(moves(events), ["source", "target"], weight=F.count("*"))
    return page_rank(
        _distinct_pages(events), edges, damping, tolerance
    ).withColumnRenamed("node", "page")


def compute_click_depths(events: DataFrame, start_page: str = "/") -> DataFrame:
    """Compute the shortest path length from ``start_page`` to each page, or null if unreachable.

    A path may combine transitions from different sessions.
    """
    pages = materialize(_distinct_pages(events))
    depths = shortest_path_lengths(
        moves(events), pages.filter(F.col("node") == start_page)
    )
    return project(pages.join(depths, "node", "left"), page="node", depth="depth")


def find_covisited_pages(
    events: DataFrame, min_support: float, min_sessions: int
) -> DataFrame:
    """Find sets of two or more pages visited in the same session that meet ``min_support`` and ``min_sessions``."""
    return project(
        find_frequent_itemsets(events, "session_id", "page", min_support, min_sessions),
        pages="items",
        set_size=F.size("items"),
        session_count="basket_count",
        support="support",
    )


def _distinct_pages(events: DataFrame) -> DataFrame:
    return project(
        events.filter(all_not_null("session_id", "timestamp", "page")), node="page"
    ).distinct()
