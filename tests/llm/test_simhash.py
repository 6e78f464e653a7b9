"""Test SimHash grouping against reference fingerprints and a brute-force pairwise comparison."""

import random
import re

import xxhash

from tests.llm.support import corpus, find_component_ids, generate_text, read_table_rows
from tests.support import assert_rows_equal, get_final_plan
from tillbook.llm.corpus import scratch_workspace
from tillbook.llm.corpus_queries import simhash_groups
from tillbook.llm.simhash import (
    drop_near_duplicates,
    build_hamming_edges,
    find_near_duplicates,
)
from tillbook.operators.reshape import from_rows

LONG_TEXT = generate_text(1, 30_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "one  TWO"),
    (6, "one\ntwo"),
    (7, "Éa b c d"),
    (8, "éa b c d"),
    (9, LONG_TEXT),
    (10, LONG_TEXT + " more"),
    (11, generate_text(2, 50)),
    (11, generate_text(2, 50)),
    (11, generate_text(3, 50)),
    (None, generate_text(3, 50)),
    (None, generate_text(4, 50)),
]


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(rows):
    ids = [doc_id for doc_id, _ in rows]
    hashes = [reference_simhash(text) for _, text in rows]
    return zip(
        ids,
        hashes,
        find_component_ids(ids, lambda a, b: (hashes[a] ^ hashes[b]).bit_count() <= 2),
    )


def test_query_matches_brute_force(spark, data_dirs):
    expected = brute_force_groups(
        read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "text")
    )
    assert_rows_equal(
        simhash_groups(spark, data_dirs["sf0.01"]),
        [(i, f"{h:016x}", c) for i, h, c in expected],
    )


def test_find_near_duplicates_handles_edge_case_rows(spark):
    actual = find_near_duplicates(corpus(spark, EDGE_CASE_ROWS)).collect()
    assert_rows_equal(
        [(doc_id, bits % 2**64, group) for doc_id, bits, group in actual],
        brute_force_groups(EDGE_CASE_ROWS),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = corpus(spark, EDGE_CASE_ROWS)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [EDGE_CASE_ROWS[n] for n in (0, 3, 4, 6, 7, 8, 10, 12, 14)],
    )


def test_dropping_few_duplicates_does_not_sort_or_shuffle_texts(spark):
    deduped_df = drop_near_duplicates(
        corpus(spark, [(n, generate_text(n % 20, 40)) for n in range(25)])
    )
    assert not re.search("Sort|hashpartitioning", get_final_plan(deduped_df))
    assert_rows_equal(deduped_df.select("doc_id"), [(n,) for n in range(20)])


def test_skewed_buckets_preserve_connected_components(spark):
    rng = random.Random(0)
    centre = rng.getrandbits(64)
    cluster = {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(500)
    }
    hashes = sorted(
        (bits ^ 2**63) - 2**63
        for bits in cluster | {rng.getrandbits(64) for _ in range(100)}
    )
    with scratch_workspace(spark) as scratch:
        nodes = from_rows(spark, [(bits,) for bits in hashes], "node long").coalesce(2)
        edges = set(
            map(
                frozenset,
                build_hamming_edges(
                    nodes, 2, pivots=32, bucket_rows=40, scratch=scratch
                ).collect(),
            )
        )
    expected = find_component_ids(
        hashes, lambda a, b: ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= 2
    )
    assert (
        find_component_ids(hashes, lambda a, b: {hashes[a], hashes[b]} in edges)
        == expected
    )
    assert 100 < len(set(expected)) < len(hashes) - 100


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(corpus(spark, [])).collect() == []
