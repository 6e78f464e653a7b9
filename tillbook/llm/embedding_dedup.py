"""Near-duplicate embedding detection, prefiltered by binary codes with confidence bounds.

Identical vectors are deduplicated first. Random hyperplane LSH (Charikar, 2002) buckets the rest, with
enough bands to reach the target recall on any data. Within a bucket, the codes estimate cosine similarity,
and only pairs whose confidence bound reaches the threshold are recomputed exactly. A pair is counted only in
the first band where it collides, so tasks emit link counts and spanning edges instead of all pairs. Skewed
buckets are split into slices, and each pair of slices forms a tile small enough for one task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import merge_components
from tillbook.llm.binary_codes import Quantiser, normalize_rows
from tillbook.llm.corpus import scratch_workspace
from tillbook.llm.groups import assign_component_ids
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project, union_by_name
from tillbook.storage.scratch import ScratchFolder, materialize

# Limits how many times the vectors are replicated in a single shuffle.
_BANDS_PER_PASS = 8


@dataclass(frozen=True)
class SimilaritySearchConfig:
    """Similarity threshold and accuracy settings for the LSH search.

    A pair exactly at ``threshold`` shares a bucket with probability ``recall``; closer pairs are more likely
    to. A pair is still recomputed if its estimate is up to ``deviations`` standard deviations below the
    threshold. ``bucket_rows`` is the target bucket size, and a tile holds at most about twice that.
    """

    threshold: float = 0.95
    recall: float = 0.99
    deviations: float = 5.0
    bucket_rows: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or not 0 < self.recall < 1:
            raise ValueError("The threshold and the recall must lie between 0 and 1")

    def banding(self, num_vectors: int) -> tuple[int, int]:
        """Return the number of bands and of hyperplanes per band for ``num_vectors`` distinct vectors."""
        planes = max(4, math.ceil(math.log2(max(num_vectors, 1) / self.bucket_rows)))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** planes
        return (
            math.ceil(math.log(1 - self.recall) / math.log1p(-collision_prob)),
            planes,
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame, config: SimilaritySearchConfig = SimilaritySearchConfig()
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose double-precision cosine similarity reaches the threshold.

    Returns each row's ``vec_id``, ``n_links`` to other rows, ``component_id`` (the minimum id in its connected
    component) and ``kept`` (whether the row has that id). Pairs below the threshold are never linked.

    Null, empty and zero vectors, and vectors with a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Duplicate rows are preserved and link to each other. ``component_id`` is
    null only if all ids in the component are null. The threshold is inclusive. Other columns are ignored,
    and empty input gives an empty result.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: (F.abs(x) < math.inf).eqNullSafe(True))
    content_hash = F.unhex(
        F.format_string("%016x%016x", F.xxhash64(vector), F.xxhash64(F.lit(1), vector))
    )
    node = F.when(is_finite & F.exists(vector, lambda x: x != 0), content_hash)
    rows = project(
        embeddings, vec_id=F.col("vec_id").cast("long"), vector=vector, node=node
    )
    with scratch_workspace(embeddings.sparkSession) as scratch:
        nodes = aggregate(
            rows,
            ["node"],
            vector=F.first("vector"),
            copies=F.count("*"),
            first=F.min("vec_id"),
        )
        nodes = scratch.store(nodes.filter("node IS NOT NULL"))
        edges = _build_similarity_edges(nodes, config, scratch)
        degrees = aggregate(edges, ["node"], others=F.sum("others"))
        nodes = assign_component_ids(
            nodes.drop("vector"), edges.withColumnRenamed("node", "source"), scratch
        )
        nodes = materialize(nodes.join(degrees, "node", "left"))
    valid_rows = project(
        rows.join(nodes, "node"),
        vec_id="vec_id",
        n_links=F.col("copies") - 1 + F.coalesce("others", F.lit(0)),
        component_id="leader",
    )
    invalid_rows = project(
        rows.filter("node IS NULL"),
        vec_id="vec_id",
        n_links=F.lit(0),
        component_id="vec_id",
    )
    return valid_rows.unionByName(invalid_rows).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def _build_similarity_edges(
    nodes: DataFrame, config: SimilaritySearchConfig, scratch: ScratchFolder
) -> DataFrame:
    """Return, per tile and linked ``node``, its linked row count (``others``) and a ``target`` in its component."""
    bands, planes = config.banding(nodes.count())
    nodes = nodes.select("node", "vector", "copies")
    encoded = nodes.mapInArrow(
        partial(_encode, bands=bands, planes=planes, seed=config.seed),
        f"{nodes.schema.toDDL()}, code array<long>, factor float, sides array<long>",
    )
    encoded = scratch.store(encoded)
    edges_by_pass = []
    quantisers = {}

    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        dimension, band, _, low, high = (value.as_py() for value in key)
        if dimension not in quantisers:
            quantisers[dimension] = Quantiser(dimension, config.seed)
        return _compare_tile(tile, band, low, high, quantisers[dimension], config)

    bucket_cols = ["dimension", "band", "side"]
    bucketed = encoded.select(
        "*",
        F.size("vector").alias("dimension"),
        F.posexplode("sides").alias("band", "side"),
    )
    slice_counts = aggregate(
        bucketed,
        bucket_cols,
        slices=F.ceil(F.count("*") / config.bucket_rows).cast("int"),
    )
    bucketed = bucketed.join(
        scratch.store(slice_counts.filter("slices > 2")), bucket_cols, "left"
    ).fillna(1, ["slices"])
    bucketed = bucketed.withColumn("slice", F.pmod(F.hash("node"), F.col("slices")))
    bucketed = bucketed.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    bucketed = bucketed.withColumns(
        {"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}
    )
    for first_band in range(0, bands, _BANDS_PER_PASS):
        tiles = bucketed.filter(
            F.col("band").between(first_band, first_band + _BANDS_PER_PASS - 1)
        )
        edges = tiles.groupBy(*bucket_cols, "low", "high").applyInArrow(
            compare, "node binary, others long, target binary"
        )
        edges_by_pass.append(scratch.store(edges))
    return union_by_name(edges_by_pass)


def _encode(
    batches: Iterable[pa.RecordBatch], bands: int, planes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    """Add each vector's binary code, correction factor and per-band LSH signatures (``sides``)."""

    @cache
    def get_quantiser_and_normals(dimension: int) -> tuple[Quantiser, np.ndarray]:
        normals = np.random.default_rng([seed, 1]).standard_normal(
            (dimension, bands * planes)
        )
        return Quantiser(dimension, seed), normals

    for batch in batches:
        dimensions = pc.list_value_length(batch["vector"]).to_numpy()
        for dimension in np.unique(dimensions).tolist():
            rows, (quantiser, normals) = batch.filter(
                dimensions == dimension
            ), get_quantiser_and_normals(dimension)
            unit_vectors = normalize_rows(_to_matrix(rows["vector"]))
            codes, factors = quantiser.encode(unit_vectors)
            signatures = (unit_vectors @ normals > 0).reshape(
                len(rows), bands, planes
            ) @ (1 << np.arange(planes))
            new_columns = {
                "code": list(codes),
                "factor": factors,
                "sides": list(signatures),
            }
            yield pa.record_batch(
                dict(zip(rows.schema.names, rows.columns)) | new_columns
            )


def _compare_tile(
    tile: pa.Table,
    band: int,
    low: int,
    high: int,
    quantiser: Quantiser,
    config: SimilaritySearchConfig,
) -> pa.Table:
    """Link similar vectors in slices ``low`` and ``high``, skipping pairs that collided in an earlier band."""
    unit_vectors = normalize_rows(_to_matrix(tile["vector"]))
    factors = tile["factor"].to_numpy()
    left, right = (
        np.flatnonzero(tile["slice"].to_numpy() == slice_id) for slice_id in (low, high)
    )
    estimates = quantiser.estimate(
        unit_vectors[left], _to_matrix(tile["code"])[right], factors[right]
    )
    bounds = quantiser.error_bound(factors[right], config.threshold, config.deviations)
    is_candidate = estimates >= config.threshold - bounds
    if low == high:
        is_candidate &= left[:, None] < right

    rows = is_candidate.any(axis=1)
    columns = is_candidate.any(axis=0)
    left = left[rows]
    right = right[columns]
    is_candidate = is_candidate[rows][:, columns]
    for earlier_signatures in _to_matrix(tile["sides"]).T[:band]:
        is_candidate &= earlier_signatures[left, None] != earlier_signatures[right]
    rows, columns = np.nonzero(
        is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= config.threshold)
    )
    left, right = left[rows], right[columns]

    copies = tile["copies"].to_numpy()
    labels = np.arange(len(tile))
    degrees = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    merge_components(labels, left, right)
    columns = {
        "node": tile["node"],
        "others": degrees.astype(np.int64),
        "target": tile["node"].take(labels),
    }
    return pa.table(columns).filter(degrees > 0)


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
