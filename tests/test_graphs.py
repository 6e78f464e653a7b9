"""Test graph and frequent itemset algorithms against reference solutions."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import assert_rows_equal, run_sql
from tillbook import sqlspec
from tillbook.operators.graphs import connected_components, shortest_path_lengths
from tillbook.operators.itemsets import find_frequent_itemsets
from tillbook.operators.pagerank import page_rank
from tillbook.operators.reshape import from_rows
from tillbook.traffic import queries


def exact_page_rank(nodes, edges, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] += weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - damping * transitions / transitions.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.ones(len(nodes)))
    return dict(zip(nodes, scores / scores.sum()))


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = list(range(1500))
    random.Random(1).shuffle(nodes)
    chain = nodes[:1000]
    star = nodes[1000:1490]
    cycle = nodes[1490:]
    edges = [
        *pairwise(chain),
        *[(max(star), leaf) for leaf in star],
        *pairwise(cycle * 2),
    ]
    result = connected_components(from_rows(spark, edges, "source long, target long"))
    assert_rows_equal(
        result,
        [
            (n, min(group))
            for group in (chain, star, cycle)
            for n in group
            if n != min(group)
        ],
    )


def test_shortest_paths_respect_edge_direction_and_use_fewest_hops(spark):
    edges = [*pairwise(range(15)), (2, 5), (9, 1), (99, 0), (3, 3)]
    start_nodes = from_rows(spark, [(0,)], "node long")
    result = shortest_path_lengths(
        from_rows(spark, edges, "source long, target long"), start_nodes
    )
    assert_rows_equal(
        result, [(node, node if node < 5 else node - 2) for node in range(15)]
    )


@pytest.mark.parametrize("links_per_shard", [7, 1000], ids=["hubs split", "hubs whole"])
def test_page_rank_handles_dangling_nodes_spider_trap_and_isolated_nodes(
    spark, links_per_shard
):
    rng = random.Random(1)
    nodes = list(range(60))
    edges = [(0, target, rng.randrange(1, 9)) for target in range(1, 50)]
    edges += [(source, rng.randrange(30), 1) for source in range(1, 30)] + [
        (49, 50, 1),
        (50, 49, 5),
    ]
    scores = page_rank(
        from_rows(spark, [(node,) for node in nodes], "node long"),
        from_rows(spark, edges, "source long, target long, weight long"),
        links_per_shard=links_per_shard,
    )
    assert dict(scores.collect()) == pytest.approx(
        exact_page_rank(nodes, edges), rel=1e-3
    )


@pytest.mark.parametrize("data", ["sf0.01", "awkward", "empty"])
def test_page_rank_query_matches_exact_solution_within_tolerance(
    spark, data_dirs, data
):
    _, pages = run_sql(
        data_dirs[data],
        sqlspec.expand_includes("SELECT DISTINCT page FROM {{session_steps}}"),
    )
    _, transitions = run_sql(
        data_dirs[data], sqlspec.load_statement("page_transitions")
    )
    expected = exact_page_rank(
        [page for (page,) in pages], [transition[:3] for transition in transitions]
    )
    scores = dict(queries.page_rank(spark, data_dirs[data]).collect())
    assert scores == pytest.approx(expected, rel=1e-3)
    assert sum(scores.values()) == pytest.approx(sum(expected.values()), abs=1e-12)


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(1)
    baskets = [set(rng.choices("abcdefghij", k=rng.randrange(1, 6))) for _ in range(93)]
    baskets += [set("abcdxyz")] * 7
    counts = Counter(
        s
        for basket in baskets
        for n in range(2, 8)
        for s in combinations(sorted(basket), n)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ] * 2
    df = from_rows(
        spark, [*rows, (None, "a"), (1000, None)], "basket long, item string"
    )
    expected = [
        (list(items), count, count / 100)
        for items, count in counts.items()
        if count >= 7
    ]
    assert_rows_equal(
        find_frequent_itemsets(df, "basket", "item", min_support=0.07), expected
    )
