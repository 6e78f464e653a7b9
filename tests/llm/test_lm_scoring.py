"""Test the context-mixing model's probabilities, and the unigram baseline against reference counts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, generate_text, read_table_rows
from tests.support import assert_rows_equal
from tillbook.llm.context_mixing import ContextConfig, train_context_mixing
from tillbook.llm.corpus_queries import language_model_scores
from tillbook.llm.lm_scoring import score_documents

BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]
SMALL_CONTEXT_CONFIG = ContextConfig(order=3, table_bits=16)
TRAINING_ROWS = [(n, generate_text(n, 300)) for n in range(20)] + [
    (None, None),
    (20, "Éa\x00 B"),
]


def reference_unigram_scores(rows, training):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), "end"]

    counts = Counter(token for _, text in training for token in tokenize(text))
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in token_counts
        )
        yield doc_id, len(token_counts), sum(n > 0 for n in token_counts), total, score


def reference_events(text, order):
    data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
    return np.array(
        [
            int.from_bytes(data[n : n + order + 1], "little")
            for n in range(len(data) - order)
        ],
        np.uint64,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixing(corpus(spark, TRAINING_ROWS), SMALL_CONTEXT_CONFIG)


def test_baseline_matches_reference_and_model_beats_zlib_on_held_out_text(
    spark, data_dirs
):
    rows = read_table_rows(data_dirs["sf0.001"], "documents", "doc_id", "text")
    held_out = {
        doc_id: text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 7 == 2
    }
    result = language_model_scores(spark, data_dirs["sf0.001"])
    assert_rows_equal(
        result.select(BASE_COLUMNS),
        reference_unigram_scores(rows, [row for row in rows if row[0] not in held_out]),
    )
    scores = dict(result.filter("held_out").select("doc_id", "score").collect())
    assert scores.keys() == held_out.keys()
    compressed = zlib.compress("".join(held_out.values()).encode().lower(), 9)
    assert -sum(scores.values()) * math.log2(10) < 0.85 * 8 * len(compressed)


def test_bit_counts_match_reference_without_context_collisions(model):
    def iter_context_bits(events, order):
        for *history, byte in (int(event).to_bytes(4, "little") for event in events):
            for position, bit in enumerate(bits := f"{byte:08b}"):
                yield (bytes(history[3 - order :]), bits[:position]), bit

    train_events = np.concatenate(
        [reference_events(text, 3) for _, text in TRAINING_ROWS]
    )
    query_events = np.append(
        np.unique(train_events),
        np.random.default_rng(0).integers(0, 2**32, 2000, np.uint64),
    )
    for order, actual in enumerate(
        model.counters.bit_counts(SMALL_CONTEXT_CONFIG.keys(query_events))
    ):
        counts = Counter(iter_context_bits(train_events, order))
        assert actual.tolist() == [
            [counts[ctx, "0"], counts[ctx, "1"]]
            for ctx, _ in iter_context_bits(query_events, order)
        ]


def test_scores_are_independent_of_counter_table_size(spark):
    rows = [
        *TRAINING_ROWS,
        (30, generate_text(70, 400)),
        (31, generate_text(70, 400)),
        (32, generate_text(71, 99)[::-1]),
        (33, ""),
    ]
    docs = corpus(spark, rows)
    training = corpus(spark, TRAINING_ROWS)
    small_table_config = ContextConfig(table_bits=10)
    expected, actual = (
        dict(
            score_documents(docs, training, config).select("doc_id", "score").collect()
        )
        for config in (ContextConfig(), small_table_config)
    )
    assert actual == pytest.approx(expected, rel=1e-9) and actual[30] == actual[31]
    overflow_model = train_context_mixing(training, small_table_config)
    assert (
        0 < len(overflow_model.counters.keys) <= 1024 < overflow_model.overflow.count()
    )


@pytest.mark.parametrize("context", [b"\xff\xff\xff", b"ten", b" sa", b"\x00q7"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert (2 ** -model.event_bits(events)).sum() == pytest.approx(1)


def test_text_bits_sums_event_bits_and_is_higher_for_reversed_text(spark, model):
    texts = [
        generate_text(50, 200),
        generate_text(50, 200)[::-1],
        "",
        generate_text(51, 250_000),
    ]
    actual = corpus(spark, enumerate(texts)).select(
        "doc_id", model.text_bits(F.encode("text", "UTF-8"))
    )
    events = [
        np.unique(reference_events(text, 3), return_counts=True) for text in texts
    ]
    expected = [
        float(model.event_bits(distinct) @ counts) for distinct, counts in events
    ]
    assert [bits for _, bits in sorted(actual.collect())] == pytest.approx(
        expected, rel=1e-9
    )
    assert expected[1] > 3 * expected[0]


@pytest.mark.parametrize("trained", [True, False])
def test_handles_edge_case_rows_and_rare_words(spark, trained):
    training = [
        *TRAINING_ROWS[-4:],
        TRAINING_ROWS[-3],
        (21, f"end </s> {'x' * 99}\x0bÉA b"),
    ] * trained
    rows = [*TRAINING_ROWS[-5:], TRAINING_ROWS[-1], (1, ""), (1, " \n")]
    rows += [(2, f"END {'x' * 99} éa Éa B"), (3, generate_text(9, 50_000))]
    actual = score_documents(
        corpus(spark, rows),
        corpus(spark, training),
        SMALL_CONTEXT_CONFIG,
        frequent_words=5,
    )
    assert_rows_equal(
        actual.select(BASE_COLUMNS), reference_unigram_scores(rows, training)
    )
    assert all(
        -math.inf < row.score < 0 < row.bits_per_byte for row in actual.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        score_documents(
            corpus(spark, []), corpus(spark, []), SMALL_CONTEXT_CONFIG
        ).collect()
        == []
    )
