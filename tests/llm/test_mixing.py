"""Test raking (iterative proportional fitting) to target shares, and the resulting sample."""

import random
from collections import Counter

import pytest

from tests.llm.support import corpus
from tests.support import assert_rows_equal
from tillbook.llm.corpus_queries import balanced_sample
from tillbook.llm.mixing import Margin, classify_topic, sample_mixture

EXTRA_COLUMNS_DDL = ", source string, lang string, topic string"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {"a": 0.5, "b": 0.5},
}


def make_skewed_rows(count):
    rng = random.Random(0)
    for doc_id in range(count):
        source = rng.choices(["web", "books", None], [6, 2, 2])[0]
        lang = rng.choices(["en", "de"], [9, 1] if source == "web" else [1, 1])[0]
        yield doc_id, "word " * rng.randint(1, 9), source, lang, rng.choices(
            "ab", [2, 1]
        )[0]


def expected_tokens(rows, sample, column):
    """Return the expected token count per level of ``column``, given each cell's sampling probability."""
    probability = {(row.source, row.lang, row.topic): row.probability for row in sample}
    tokens = Counter()
    for _, text, *cell in rows:
        tokens[cell[list(TARGETS).index(column)]] += len(
            (text or "").split()
        ) * probability.get(tuple(cell), 0)
    return tokens


def test_sample_meets_all_marginal_targets(spark):
    rows = list(make_skewed_rows(20_000))
    margins = [Margin(column, shares) for column, shares in TARGETS.items()]
    sample = sample_mixture(
        corpus(spark, rows, EXTRA_COLUMNS_DDL), margins, keep_share=0.55
    ).collect()
    token_budget = 0.55 * sum(len(row[1].split()) for row in rows)
    assert max(row.probability for row in sample) == 1
    for column, shares in TARGETS.items():
        target_tokens = {level: share * token_budget for level, share in shares.items()}
        assert expected_tokens(rows, sample, column) == pytest.approx(
            target_tokens, rel=1e-3
        )
        sampled_tokens = {
            level: sum(row.n_tokens for row in sample if row[column] == level)
            for level in shares
        }
        assert sampled_tokens == pytest.approx(target_tokens, rel=0.05)


def test_join_based_sample_matches_in_memory_sample(spark):
    docs = corpus(spark, make_skewed_rows(500), EXTRA_COLUMNS_DDL)
    margins = [Margin("source", temperature=0.5), Margin("lang")]
    in_memory = sample_mixture(docs, margins, tolerance=0.05)
    assert_rows_equal(
        sample_mixture(docs.repartition(3), margins, tolerance=0.05, local_cells=0),
        in_memory,
    )


def test_rare_level_is_fully_sampled_including_edge_case_rows(spark):
    rare_rows = [
        (None, "two words"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 100_000),
    ]
    rows = [(*row, "rare", None, None) for row in rare_rows] + [
        (5, "unwanted", "other", None, None)
    ]
    rows += [(10 + n, "word " * 2000, "web", None, None) for n in range(200)]
    docs = corpus(spark, rows, EXTRA_COLUMNS_DDL).withColumnRenamed(
        "score", "probability"
    )
    sample = sample_mixture(
        docs, [Margin("source", {"rare": 3, "web": 1, "absent": 9}), Margin("lang")]
    ).collect()
    assert_rows_equal([row[:2] for row in sample if row.source != "web"], rare_rows)
    assert sum(expected_tokens(rows, sample, "source").values()) == pytest.approx(
        500_005 / 2, rel=1e-3
    )
    assert {row.tokens for row in sample} == {"theirs"}


def test_warns_on_conflicting_targets(spark):
    rows = [
        (n, "word", "web" if n % 2 else "books", "en" if n % 2 else "de", None)
        for n in range(200)
    ]
    margins = [
        Margin("source", {"web": 3, "books": 1}),
        Margin("lang", {"en": 1, "de": 3}),
    ]
    with pytest.warns(UserWarning, match="cannot all be met"):
        sample = sample_mixture(
            corpus(spark, rows, EXTRA_COLUMNS_DDL), margins
        ).collect()
    assert expected_tokens(rows, sample, "lang") == pytest.approx({"en": 25, "de": 75})


def test_classifies_topics_by_keyword(spark):
    docs = corpus(
        spark, [(1, "Licensed SOFTWARE"), (2, "my Password"), (3, "plain"), (4, None)]
    )
    assert_rows_equal(
        docs.select("doc_id", classify_topic("text")),
        [(1, "legal"), (2, "technical"), (3, "general"), (4, "general")],
    )


def test_balanced_sample_keeps_about_half_and_upweights_low_resource_languages(
    spark, data_dirs
):
    docs = spark.read.parquet(f"{data_dirs['sf0.1']}/documents.parquet")
    sample = balanced_sample(spark, data_dirs["sf0.1"])
    before, after = (
        dict(df.groupBy("lang").sum("n_chars").collect()) for df in (docs, sample)
    )
    assert sum(after.values()) / sum(before.values()) == pytest.approx(0.5, abs=0.03)
    assert after["es"] / before["es"] > 1.4 * after["en"] / before["en"]


def test_empty_input_returns_no_rows(spark):
    assert (
        sample_mixture(
            corpus(spark, [], EXTRA_COLUMNS_DDL), [Margin("source")]
        ).collect()
        == []
    )
