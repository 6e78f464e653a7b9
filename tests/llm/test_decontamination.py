"""Test block-max WAND against brute-force BM25, and detection of injected benchmark items."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    corpus,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.corpus_queries import benchmark_leaks
from tillbook.llm.decontamination import drop_contaminated, find_leaks
from tillbook.operators.reshape import from_rows


def brute_force_bm25(items, queries, k1=1.2, b=0.75):
    doc_freq = Counter(word for item in items for word in set(item))
    mean_length = np.mean(list(map(len, items)))
    for item_id, item in enumerate(items):
        length_norm = k1 * (1 - b + b * len(item) / mean_length)
        impacts = {
            word: math.log(
                1 + (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for word, tf in Counter(item).items()
        }
        for query_id, words in enumerate(queries):
            yield query_id, item_id, sum(
                impacts.get(word, 0) for word in set(words)
            ) / sum(impacts.values())


@pytest.mark.parametrize(
    "block_items, threshold", [(1, 0.3), (8, 0.15), (8, 0.5), (64, 1.0)]
)
def test_wand_matches_brute_force_bm25(block_items, threshold):
    rng = np.random.default_rng(0)
    items = [rng.zipf(1.3, rng.integers(1, 30)).astype(np.uint64) for _ in range(150)]
    queries = [
        rng.zipf(1.3, rng.integers(1, 120)).astype(np.uint64) for _ in range(100)
    ] + items[:9]
    index = Bm25Index(items, block_items=block_items)
    terms = index.terms(np.concatenate(queries))
    query_ids = np.repeat(np.arange(109), list(map(len, queries)))
    expected = [
        (q, i, float(score))
        for q, i, score in brute_force_bm25(items, queries)
        if score >= threshold - 1e-9
    ]
    assert len(expected) >= 9
    assert_rows_equal(
        index.search(query_ids[terms >= 0], terms[terms >= 0], threshold), expected
    )


def test_benchmark_leaks_matches_substring_search(spark, data_dirs):
    def read_normalized(table, id_column):
        rows = read_table_rows(data_dirs["sf0.01"], table, id_column, "text")
        return [
            (row_id, f" {' '.join(re.findall(r'\w+', text.lower()))} ")
            for row_id, text in rows
        ]

    items = read_normalized("benchmark", "item_id")
    expected = [
        (doc, item)
        for doc, text in read_normalized("documents", "doc_id")
        for item, words in items
        if words in text
    ]
    assert expected
    assert_rows_equal(
        benchmark_leaks(spark, data_dirs["sf0.01"]).select("doc_id", "item_id"),
        expected,
    )


def test_question_and_answer_are_both_verified(spark):
    question = [f"q{n}" for n in range(20)]
    answer = [f"a{n}" for n in range(16)]
    benchmark = from_rows(
        spark,
        [(7, " ".join(question), " ".join(answer))],
        "item_id long, q string, a string",
    )
    texts = {
        "whole": question + answer,
        "edited": question[:13] + ["x"] + answer[4:],
        "question only": question,
        "answer and a little of the question": question[:4] + answer,
        "most of the question and scattered answer words": question[:14] + answer[::-1],
        "shuffled": (question + answer)[::-1],
    }
    docs = corpus(
        spark, [(n, ", ".join(words).upper()) for n, words in enumerate(texts.values())]
    )
    actual = find_leaks(docs, benchmark, "q", "a").drop("item_id", "score")
    expected = [(True, 1.0, 1.0), (True, 0.65, 0.75), (True, 1.0, 0.0)]
    expected += [(False, 0.2, 1.0), (False, 0.7, 0.0), (False, 0.0, 0.0)]
    assert_rows_equal(actual, [(n, *values) for n, values in enumerate(expected)])


@pytest.mark.parametrize("index_bytes", [1 << 20, 2500])
def test_handles_edge_case_rows_and_leaks_at_any_offset(spark, index_bytes):
    item = generate_text(1, 64)
    long_item = generate_text(2, 300)
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "?!"),
        (None, generate_text(3, 20)),
    ]
    benchmark = with_conflicting_columns(
        from_rows(spark, items, "item_id long, text string")
    )
    contaminated = [
        (100 + n, f"{generate_text(n + 10, n)} {item} {generate_text(n + 300, n % 7)}")
        for n in range(135)
    ]
    contaminated += [
        (None, item),
        (1, f"{generate_text(4, 200_000)} {long_item}"),
        (2, generate_text(3, 20)),
        (2, generate_text(3, 20)),
    ]
    clean = [
        (3, None),
        (4, ""),
        (None, generate_text(5, 90)),
        (2, generate_text(6, 500)),
        (2, generate_text(6, 500)),
    ]
    docs = corpus(spark, contaminated + clean)
    actual = drop_contaminated(docs, benchmark, index_bytes=index_bytes)
    assert actual.columns == docs.columns
    assert_rows_equal(actual.select("doc_id", "text"), clean)


def test_empty_corpus_or_benchmark_returns_no_leaks(spark):
    docs = corpus(spark, [(1, generate_text(1, 30))])
    benchmark = docs.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(docs, benchmark.limit(0)).collect() == []
    assert find_leaks(docs.limit(0), benchmark).collect() == []
