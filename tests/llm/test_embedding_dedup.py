"""Test binary codes against their error bound, and duplicate groups against an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    find_component_ids,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm.binary_codes import Quantiser, normalize_rows
from tillbook.llm.corpus_queries import embedding_groups
from tillbook.llm.embedding_dedup import (
    SimilaritySearchConfig,
    find_near_duplicate_vectors,
)
from tillbook.operators.reshape import from_rows


def embeddings(spark, rows):
    return with_conflicting_columns(
        from_rows(spark, rows, "vec_id long, embedding array<double>").coalesce(2)
    )


def make_vectors_at_cosine(unit_vectors, cosines, rng):
    """For each unit vector, generate a random one with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_groups(ids, vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    groups = find_component_ids(ids, lambda a, b: adjacency[a, b])
    return [
        (i, int(n_links) - 1, group, i == group)
        for i, n_links, group in zip(ids, adjacency.sum(axis=1), groups)
    ]


@pytest.mark.parametrize("dimension", [20, 64, 200])
def test_estimates_are_unbiased_and_within_error_bound(dimension):
    rng = np.random.default_rng(1)
    errors = []
    bounds = []
    for seed in range(20):
        unit_vectors = normalize_rows(rng.standard_normal((200, dimension)))
        quantiser = Quantiser(dimension, seed)
        codes, factors = quantiser.encode(unit_vectors)
        errors += list(
            quantiser.estimate(
                make_vectors_at_cosine(unit_vectors, 0.95, rng), codes, factors
            ).diagonal()
            - 0.95
        )
        bounds += list(quantiser.error_bound(factors, 0.95, deviations=1))
    z_scores = np.array(errors) / bounds
    assert (
        abs(z_scores.mean()) < 0.06
        and 0.9 < z_scores.std() < 1.05
        and z_scores.min() > -5
    )


def test_embedding_groups_matches_brute_force(spark, data_dirs):
    ids, vectors = zip(
        *read_table_rows(data_dirs["sf0.01"], "embeddings", "vec_id", "embedding")
    )
    assert_rows_equal(
        embedding_groups(spark, data_dirs["sf0.01"]),
        brute_force_groups(ids, np.array(vectors)),
    )


def test_high_recall_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(2)
    unit_vectors = normalize_rows(rng.standard_normal((2000, 64)))
    cosines = np.where(np.arange(2000) % 2, 0.9500001, 0.9499999)[:, None]
    vectors = np.concatenate(
        [unit_vectors, make_vectors_at_cosine(unit_vectors, cosines, rng)]
    )
    actual = find_near_duplicate_vectors(embeddings(spark, enumerate(vectors.tolist())))
    duplicates = actual.filter("NOT kept").collect()
    assert all(
        row.vec_id % 2 and row.component_id == row.vec_id - 2000 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) / 1000 >= 0.97


def test_dense_cluster_is_tiled_without_double_counting_links(spark):
    rng = np.random.default_rng(3)
    background = normalize_rows(rng.standard_normal((200, 48)))
    cluster = make_vectors_at_cosine(
        np.tile(background[0], (300, 1)), rng.uniform(0.93, 0.999, (300, 1)), rng
    )
    vectors = np.concatenate([background, cluster, cluster[:20], 3 * cluster[:5]])
    actual = find_near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())),
        SimilaritySearchConfig(recall=1 - 1e-7, bucket_rows=64),
    )
    assert_rows_equal(actual, brute_force_groups(range(len(vectors)), vectors))


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 0.0]), (20, [1.0, 0.0]), (21, [1e300, 1e299])]
    rows += [(None, [1e-300, 0.0]), (22, [1.0, 0.0, 0.0])]
    expected = [(n, 0, n, True) for n in (*range(12), 22)] + [(20, 3, 20, True)] * 2
    expected += [(21, 3, 20, False), (None, 3, 20, False), (None, 0, None, True)]
    assert_rows_equal(
        find_near_duplicate_vectors(embeddings(spark, [*rows, (None, [-1.0, 0.0])])),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).collect() == []
