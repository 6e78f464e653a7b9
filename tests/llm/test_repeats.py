"""Test repeated substring removal against a brute-force sliding-window reference."""

import hashlib
import os

import numpy as np
import pytest

from tests.llm.support import corpus, generate_text, read_table_rows
from tests.support import assert_rows_equal
from tillbook.llm import repeats
from tillbook.llm.corpus import documents
from tillbook.llm.corpus_queries import repeated_substrings
from tillbook.llm.repeats import remove_repeated_substrings
from tillbook.llm.suffix_index import IndexLayout, SuffixIndex


def brute_force_repeats(ordered_rows, length):
    """Return (doc_id, byte count, spans, retained bytes) per row. Duplicate rows count as one document."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results[doc_id, text] = (
            doc_id,
            len(data),
            list(zip(boundaries[::2], boundaries[1::2])),
            retained_bytes,
        )
    return [results[row] for row in ordered_rows]


def test_repeated_substrings_matches_brute_force(spark, data_dirs):
    rows = sorted(read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeats(rows, 100)
    ]
    assert_rows_equal(repeated_substrings(spark, data_dirs["sf0.01"]), expected)


@pytest.mark.parametrize(
    "length, seed_bytes, batches, group_rows", [(100, 24, 3, 5), (30, 8, 1, 100_000)]
)
def test_handles_edge_case_rows_and_skewed_seeds(
    spark, length, seed_bytes, batches, group_rows
):
    passage = generate_text(1, 60)
    ascii_text = generate_text(2, 80, "ab cd ef gh ij kl mn op".split())
    rows = [
        (100 - n, f"{generate_text(100 + n, n)} {passage} {generate_text(200 + n, 9)}")
        for n in range(30)
    ]
    rows += [
        (-5, ascii_text),
        (1, f"<{ascii_text[:length]}>"),
        (2, f"[{ascii_text[150 : 149 + length]}]"),
        (3, ascii_text[200 : 200 + length] + ascii_text[20 : 20 + length]),
        (4, "a" * 3000),
        (5, "é\x00" * 400),
        (6, None),
        (7, ""),
        (8, generate_text(3, 50)),
        (8, generate_text(3, 50)),
        (9, generate_text(4, 50) + " one"),
        (9, generate_text(4, 50) + " other"),
        (None, passage + generate_text(5, 40)),
        (2**62, generate_text(6, 60_000) + generate_text(5, 40) + passage),
    ]
    docs = corpus(spark, rows)
    ordered_rows = [
        tuple(row)
        for row in documents(docs).orderBy("key").select("doc_id", "text").collect()
    ]
    actual = remove_repeated_substrings(
        docs, length, seed_bytes, batches, group_rows
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert ordered_rows[-1][0] is None
    assert_rows_equal(actual, brute_force_repeats(ordered_rows, length))


def test_common_line_in_different_contexts_avoids_per_window_processing(
    spark, monkeypatch
):
    materialized_dfs = []
    original_materialize = repeats.materialize

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(repeats, "materialize", materialize_spy)
    rows = [
        (
            n,
            f"{generate_text(100 + n % 50, 30)} {generate_text(1, 12)} {generate_text(200 + n, 30)}",
        )
        for n in range(60)
    ]
    actual = remove_repeated_substrings(
        corpus(spark, rows), batches=1, group_rows=20
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    ]
    assert_rows_equal(actual, brute_force_repeats(rows, 100))
    assert max(len(row.marks) for row in materialized_dfs[0].collect()) < 40


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(corpus(spark, [])).collect() == []


def test_index_levels_merge_geometrically_and_persist_after_reopening(spark, tmp_path):
    def add_document(index, doc_id, text):
        batch = documents(corpus(spark, [(doc_id, text)])).withColumnRenamed(
            "doc_id", "doc"
        )
        return {row.doc for row in index.add(batch).collect()}

    index = SuffixIndex(spark, str(tmp_path), IndexLayout(shards=2))
    assert [
        add_document(index, doc_id, generate_text(doc_id, 80)) for doc_id in (1, 2, 3)
    ] == [set(), set(), set()]
    assert list(index.levels()) == [0, 1] and not list(
        tmp_path.glob("*/batch-1/level=0")
    )

    reopened = SuffixIndex(spark, str(tmp_path), IndexLayout(shards=2))
    assert add_document(reopened, 4, generate_text(1, 80) + generate_text(3, 80)) == {
        1,
        3,
        4,
    }
    assert list(reopened.levels()) == [2] and all(
        map(os.path.exists, index.levels().values())
    )
    assert add_document(reopened, 5, generate_text(2, 80)) == {2, 5}
