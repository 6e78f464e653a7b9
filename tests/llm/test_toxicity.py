"""Test the string kernel against its definition and the classifier on held-out and obfuscated insults."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    corpus,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillbook.llm.corpus_queries import toxicity_scores
from tillbook.llm.sentences import SentenceSplitter
from tillbook.llm.string_kernel import SubsequenceKernel, Landmarks
from tillbook.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tillbook.llm.words import Spans
from tillbook.operators.reshape import from_rows

# The insults and their obfuscated variants are synthetic test data.
INSULTS = ["nitwit", "dunce", "blockhead", "numbskull"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(from_rows(spark, rows, "doc_id long, toxic int"))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, 30)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_text(-n, 30)}"
        for n in range(400)
    ]
    docs = corpus(
        spark,
        [*enumerate(texts), (1, texts[1]), (400, None), (401, ""), (None, "nitwit")],
    )
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (400, 0),
        (999, 1),
    ]
    return train_toxicity(docs, make_labels_df(spark, labels))


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(length=3, decay=0.5, degree=1)]
)
def test_kernel_matches_reference_implementation(kernel):
    def vectorise(word):
        word, weights = f" {word} ", Counter()
        for indices in combinations(range(len(word)), kernel.length):
            weights["".join(word[i] for i in indices)] += kernel.decay ** (
                indices[-1] - indices[0] + 1
            )
        return Counter(
            {
                key: value / math.hypot(*weights.values())
                for key, value in weights.items()
            }
        )

    landmark_words = ["banana", "nab", "éa", "a"]
    words = ["bandana", "banana", "b", "xyzzy", "aaaaé"]
    expected = [
        [
            sum(v * vectorise(b)[k] for k, v in vectorise(a).items()) ** kernel.degree
            for b in landmark_words
        ]
        for a in words
    ]
    landmarks = Landmarks(landmark_words, kernel)
    assert landmarks.weighted_sums(words, np.eye(4)) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    features = [
        landmarks.weighted_sums(batch, landmarks.whitening())
        for batch in (words, landmark_words)
    ]
    assert features[0] @ features[1].T == pytest.approx(np.array(expected), abs=1e-4)


def test_splits_sentences_and_normalises_words():
    texts = [
        "A d.u.n.c.e! Or d u n c e, a b\nN1it-wit",
        "",
        "12 ?",
        "x" * 30 + " go" * 25,
    ]
    result = SentenceSplitter().split(pa.array([text.encode() for text in texts]))
    sentences = [
        [result.spellings[word_id] for word_id in word_ids]
        for word_ids in np.split(result.words, result.starts[1:])
    ]
    long_sentence = ["x" * 24, "x" * 6, *["go"] * 22]
    assert sentences == [
        ["a", "dunce"],
        ["or", "dunce", "a", "b"],
        ["nitwit"],
        long_sentence,
        ["go"] * 3,
    ]
    assert result.texts.tolist() == [0, 0, 0, 3, 3]


def test_held_out_precision_and_recall(spark, data_dirs):
    labels = dict(read_table_rows(data_dirs["sf0.1"], "labels", "doc_id", "toxic"))
    predictions = toxicity_scores(spark, data_dirs["sf0.1"]).collect()
    assert len(predictions) == len(
        read_table_rows(data_dirs["sf0.1"], "documents", "doc_id")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in predictions
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1]) > 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )


def test_detects_obfuscated_insults(spark, model):
    variants = [
        "NITWIT",
        "n i t w i t",
        "d.u.n.c.e",
        "blo0ckhead",
        "blockxhead",
        "nummbskull",
        "num-bsk_ull",
    ]
    rows = [
        (n, f"{generate_text(900 + n, 20)} {word} {generate_text(950 + n, 20)}")
        for n, word in enumerate(variants)
    ]
    rows += [(-1 - n, generate_text(700 + n, 300)) for n in range(20)]
    result = score_toxicity(corpus(spark, rows), model)
    assert_rows_equal(
        result.select("doc_id", "predicted"),
        [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows],
    )


def test_detects_insults_split_by_space_or_joined_by_punctuation(spark, model):
    # These obfuscated variants are synthetic test data.
    variants = [
        "nit wit",
        "du nce",
        "numbs kull",
        "you,dunce",
        "bako/nitwit/salve",
        "you,du nce",
    ]
    rows = [
        (n, f"{generate_text(900 + n, 20)} {word} {generate_text(950 + n, 20)}")
        for n, word in enumerate(variants)
    ]
    rows += [(-1, "ba du. nce ko"), (-2, "ba du"), (-3, "nce ko")]
    result = score_toxicity(corpus(spark, rows), model)
    assert_rows_equal(
        result.select("doc_id", "predicted"),
        [(doc_id, int(doc_id >= 0)) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    "kernel", [SubsequenceKernel(), SubsequenceKernel(length=3, decay=0.5, degree=1)]
)
@pytest.mark.parametrize(
    "more_letters", ["", "".join(map(chr, range(0x4E00, 0x4E80)))], ids=["few", "many"]
)
def test_prefilter_has_no_false_negatives(kernel, more_letters):
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdé", k=rng.randint(1, 48))) for _ in range(200)
    ] + ["a" * 48, "z"]
    landmarks = Landmarks(
        [*(word[:9] for word in words[:90]), "a" * 24, *more_letters], kernel
    )
    weights = np.random.default_rng(0).uniform(-0.1, 1, len(landmarks.words))
    exact_scores = landmarks.weighted_sums(words, weights)
    for threshold in np.quantile(exact_scores, [0.1, 0.5, 0.9, 1]) - 1e-9:
        is_candidate = landmarks.screen(weights, threshold)(Spans.of(words))
        assert is_candidate[exact_scores > threshold].all() and not is_candidate.all()


def test_prefilter_skips_exact_kernel_for_non_toxic_candidates(model, monkeypatch):
    # The obfuscated insult is synthetic test data.
    texts = pa.array(
        [generate_text(1, 5000).encode(), f"{generate_text(2, 20)} nit wit".encode()]
    )
    score_cache = {}
    prefiltered_evidence = model.evidence(texts, {}, score_cache)
    assert "nitwit" in score_cache and len(score_cache) < 50

    monkeypatch.setattr(
        Landmarks, "screen", lambda *_: lambda words: np.ones(len(words.starts), bool)
    )
    assert prefiltered_evidence == pytest.approx(
        model.evidence(texts, {}, {}), rel=1e-12
    )


def test_model_generalises_across_rare_insult_variants(spark):
    variants = [
        f"{INSULTS[2]}{first}{second}" for first in "aeiouy" for second in "lmnrst"
    ]
    seen = variants[:30]
    unseen = variants[30:]
    rng = random.Random(0)

    def make_text(seed, insult=""):
        """Build a text with rare non-toxic words, so rarity alone does not identify the insult."""
        rare = ["".join(rng.choices("cgjpqwxz", k=8)) for _ in range(2)]
        return f"{generate_text(seed, 20)} {rare[0]} ba {rare[0]} ko {rare[1]}. {generate_text(-seed, 20)} {insult}"

    train_texts = [*map(make_text, range(1, 31), seen), *map(make_text, range(31, 200))]
    labels = make_labels_df(
        spark, [(n, int(n < len(seen))) for n in range(len(train_texts))]
    )
    trained_model = train_toxicity(corpus(spark, enumerate(train_texts)), labels)
    test_texts = [
        *map(make_text, range(300, 306), unseen),
        *map(make_text, range(306, 330)),
        "Ba. Ko. Ri.",
    ]
    result = score_toxicity(corpus(spark, enumerate(test_texts)), trained_model)
    assert_rows_equal(
        result.select("doc_id", "predicted"),
        [(n, int(n < len(unseen))) for n in range(len(test_texts))],
    )


def test_scoring_and_filtering_handle_edge_case_rows(spark, model):
    clean_rows = [(1, None), (2, ""), (3, "123 😀"), (None, generate_text(1, 9))]
    clean_rows += [
        (4, generate_text(2, 9)),
        (4, generate_text(2, 9)),
        (5, "z" * 50_000),
    ]
    docs = corpus(
        spark,
        [
            *clean_rows,
            (None, "dunce"),
            (4, "you nitwit"),
            (6, generate_text(3, 250_000) + " blockhead"),
        ],
    )
    assert drop_toxic(docs, model).columns == docs.columns
    assert_rows_equal(drop_toxic(docs, model).select("doc_id", "text"), clean_rows)
    scores = dict(score_toxicity(docs, model).select("doc_id", "score").collect())
    assert scores[1] == scores[2] == min(scores.values())
    assert score_toxicity(corpus(spark, []), model).collect() == []


@pytest.mark.parametrize("labels, expected", [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_score_is_constant_when_trained_on_fewer_than_two_classes(
    spark, labels, expected
):
    docs = corpus(spark, [(1, "some words"), (2, None)])
    result = score_toxicity(docs, train_toxicity(docs, make_labels_df(spark, labels)))
    assert [row.score for row in result.collect()] == pytest.approx(
        [expected] * 2, abs=0.02
    )
