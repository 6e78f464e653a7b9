"""Near-duplicate document detection using SimHash fingerprints and pivot distance tables.

Hamming distance obeys the triangle inequality, so the difference between two fingerprints' distances to a
fixed pivot is a lower bound on the distance between them. Each task computes its fingerprints' distances to
many pivots, prunes the pairs whose bound is too large for any pivot, and verifies the remaining candidates.

Fingerprints within ``d`` bits agree on at least one of any ``d + 1`` disjoint blocks of bits. Fingerprints
are bucketed by these blocks, and an oversized bucket is split by the same rule on its remaining bits.
No match is missed, and no bucket is larger than ``bucket_rows``.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import merge_components, run_start_mask, rebatch_by_key
from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.llm.groups import assign_component_ids
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project, union_by_name
from tillbook.storage.scratch import ScratchFolder, materialize

_HASH_SEED = 42
_PIVOTS_PER_BATCH = 8
_ROWS_PER_TABLE = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    pivots: int = 32,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Return each row's ``doc_id``, its 64-bit ``fingerprint`` and its group's ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. A group is identified
    by its smallest id, or null if it has none. Texts without words, including nulls, have fingerprint zero
    and so form one group. Duplicate rows are kept and get identical results; empty input gives empty output.
    Long texts are hashed in full, a tied vote sets the bit to 0, and other columns are ignored.
    """
    groups_df = _group_by_fingerprint(
        docs, shingle_words, max_distance, pivots, bucket_rows
    )
    return project(
        groups_df, doc_id="key.doc_id", fingerprint="node", component_id="leader.doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    pivots: int = 32,
    bucket_rows: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` group, with all its columns.

    Ties between rows with the same id and text are broken by the smallest hash of all columns. Only those
    rows are aggregated with their texts; the rest are just anti-joined against the dropped and duplicate keys.
    """
    groups_df = _group_by_fingerprint(
        docs, shingle_words, max_distance, pivots, bucket_rows
    )
    keys_df = aggregate(
        groups_df,
        ["key"],
        leads=F.bool_or(F.col("key") == F.col("leader")),
        rows=F.count("*"),
    )
    duplicate_keys_df = materialize(keys_df.filter("rows > 1 OR NOT leads"))
    texts_df = documents(docs)
    deduplicated_df = texts_df.join(duplicate_keys_df, "key", "left_anti").select("row")
    if not (tied_keys_df := duplicate_keys_df.filter("leads")).isEmpty():
        min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
        deduplicated_df = deduplicated_df.union(
            aggregate(
                texts_df.join(tied_keys_df, "key", "left_semi"),
                ["key"],
                row=min_hash_row,
            ).drop("key")
        )
    return deduplicated_df.select("row.*")


def fingerprint(utf8: Column, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: each bit is the strict majority of that bit in its shingles' XXH64 hashes.

    Shingles are word n-grams with ASCII letters lower-cased. A text with fewer than ``shingle_words`` words
    is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(utf8)


def build_hamming_edges(
    nodes_df: DataFrame,
    max_distance: int,
    pivots: int,
    bucket_rows: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Build edges between distinct fingerprints (``node``).

    The edges give the same connected components as the full set of pairs within ``max_distance``.
    """
    if bucket_rows < 2**max_distance or pivots < 1:
        raise ValueError(
            "A search needs a pivot, and buckets of at least 2 ** max_distance rows"
        )
    references = np.random.default_rng(0).integers(0, 2**64, pivots, np.uint64)
    buckets_df = _buckets(nodes_df, max_distance + 1, bucket_rows, scratch)
    search = partial(_search_buckets, references=references, max_distance=max_distance)
    return (
        buckets_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(search, "source long, target long")
    )


def _group_by_fingerprint(
    docs: DataFrame,
    shingle_words: int,
    max_distance: int,
    pivots: int,
    bucket_rows: int,
) -> DataFrame:
    """Return each row's ``key``, fingerprint (``node``) and group representative (``leader``).

    Fingerprints are deduplicated before the search.
    """
    with scratch_workspace(docs.sparkSession) as scratch:
        fingerprints_df = project(
            documents(docs), key="key", node=fingerprint(F.col("utf8"), shingle_words)
        )
        fingerprints_df = materialize(fingerprints_df)
        nodes_df = scratch.store(
            aggregate(fingerprints_df, ["node"], first=F.min("key"))
        )
        edges_df = build_hamming_edges(
            nodes_df, max_distance, pivots, bucket_rows, scratch
        )
        return fingerprints_df.join(
            materialize(
                assign_component_ids(nodes_df, edges_df, scratch).drop("first")
            ),
            "node",
        )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _buckets(
    nodes_df: DataFrame, num_blocks: int, bucket_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Assign each fingerprint to one ``bucket`` per block, splitting oversized buckets until they fit."""
    pending_df, masks, bucketed_dfs = (
        project(nodes_df, node="node", mask=F.lit(0).cast("long")),
        [0],
        [],
    )
    while masks:
        refined_masks = [
            F.when(F.col("mask") == mask, F.lit(_refine_masks(mask, num_blocks)))
            for mask in masks
        ]
        masked_df = project(
            pending_df,
            node="node",
            mask=F.explode(F.coalesce(*refined_masks).cast("array<long>")),
        )
        masked_df = masked_df.withColumn(
            "bits", F.col("node").bitwiseAND(F.col("mask"))
        )
        bucket_sizes_df = aggregate(masked_df, ["mask", "bits"], rows=F.count("*"))
        oversized_df = scratch.store(
            bucket_sizes_df.filter(F.col("rows") > bucket_rows)
        )
        if masks := collect_metrics(oversized_df, masks=F.collect_set("mask")).masks:
            pending_df = scratch.store(
                masked_df.join(oversized_df, ["mask", "bits"], "left_semi")
            )
            masked_df = masked_df.join(oversized_df, ["mask", "bits"], "left_anti")
        bucketed_dfs.append(
            project(masked_df, node="node", bucket=F.xxhash64("mask", "bits"))
        )
    return union_by_name(bucketed_dfs)


def _refine_masks(mask: int, num_blocks: int) -> list[int]:
    """Split the bits outside ``mask`` into blocks round-robin, and return ``mask`` extended by each block."""
    bits = np.int64(1) << np.arange(64)
    free_bits = bits[bits & mask == 0]
    return [
        mask | int(np.bitwise_or.reduce(free_bits[block::num_blocks]))
        for block in range(num_blocks)
    ]


def _search_buckets(
    batches: Iterable[pa.RecordBatch], references: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Find the close pairs in each bucket, and emit only one edge per linked fingerprint."""
    for batch in rebatch_by_key(batches, "bucket", _ROWS_PER_TABLE):
        fingerprints = batch["node"].to_numpy()
        nodes, node_indices = np.unique(fingerprints, return_inverse=True)
        labels = np.arange(len(nodes))
        bucket_ids = np.cumsum(run_start_mask(batch["bucket"].to_numpy()))
        for left, right in _find_close_pairs(
            fingerprints.view(np.uint64), bucket_ids, references, max_distance
        ):
            merge_components(labels, node_indices[left], node_indices[right])
        is_non_root = labels != np.arange(len(nodes))
        yield pa.record_batch(
            {"source": nodes[is_non_root], "target": nodes[labels[is_non_root]]}
        )


def _find_close_pairs(
    fingerprints: np.ndarray,
    bucket_ids: np.ndarray,
    references: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of fingerprints that share a bucket and are within ``max_distance``.

    Each bucket is scanned in order of distance to the first pivot, which already prunes most pairs.
    """
    pivot_distances = np.bitwise_count(fingerprints[:, None] ^ references).astype(
        np.int8
    )
    sort_keys = bucket_ids * 256 + pivot_distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    active = np.arange(len(fingerprints))
    for offset in count(1):
        active = active[sort_keys[active + offset] - sort_keys[active] <= max_distance]
        if not len(active):
            return
        left = order[active]
        right = order[active + offset]
        for pivot_start in range(1, len(references), _PIVOTS_PER_BATCH):
            distances = pivot_distances[
                :, pivot_start : pivot_start + _PIVOTS_PER_BATCH
            ]
            is_candidate = (
                np.abs(distances[left] - distances[right]).max(axis=1) <= max_distance
            )
            left = left[is_candidate]
            right = right[is_candidate]
        is_close = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        yield left[is_close], right[is_close]
