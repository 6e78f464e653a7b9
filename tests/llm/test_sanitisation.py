"""Test PII identifier detection against Python regexes and disclosure scores against manual counts."""

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import corpus, read_table_rows
from tests.support import assert_rows_equal, get_final_plan
from tillbook.llm.corpus_queries import personal_data
from tillbook.llm.identifiers import find_identifiers
from tillbook.llm.sanitisation import (
    DisclosurePolicy,
    find_personal_data,
    find_revealing_terms,
    sanitise,
)
from tillbook.operators.joins import sparse_left_join
from tillbook.session import sql_settings

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# All names, addresses and numbers in these tests are synthetic.
NON_PII_ROWS = [
    (100 + n, "write to or call the quiet clerk at example org on day 1 2 3 4")
    for n in range(40)
]
PII_ROWS = [
    (
        1,
        "😀 write to Quillfeather at qf@example.org or call the quiet clerk on day 1. QUILLFEATHER",
    ),
    (2, "call Quillfeather or Zyx at QF@example.org"),
    (2, "call Quillfeather or Zyx at QF@example.org"),
    (3, "the Quillfeather"),
    (None, "call +1.22.33.44.555 or"),
    (4, None),
    (5, ""),
]


def reference_spans(text):
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text or ""):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn = sum(
                sum(divmod(digit * (1 + pos % 2), 10))
                for pos, digit in enumerate(digits[::-1])
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0)
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_query_includes_reference_spans_and_flags_no_other_documents(spark, data_dirs):
    result = personal_data(spark, data_dirs["sf0.01"])
    assert not re.search("Python|Pandas|Arrow", get_final_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    docs_with_extra_spans = 0
    for doc_id, text in read_table_rows(
        data_dirs["sf0.01"], "documents", "doc_id", "text"
    ):
        spans, row = list(reference_spans(text)), rows_by_id.pop(doc_id)
        base_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(base_spans.encode()).hexdigest()
        assert row.spans.startswith(base_spans) and bool(row.spans) == bool(base_spans)
        docs_with_extra_spans += row.spans != base_spans
    assert docs_with_extra_spans and not rows_by_id


def test_finds_identifiers_in_random_and_very_long_texts(spark):
    rng = random.Random(0)
    fragments = [*"@@...+- ()😀é\n_a", "b.c", "a@b.c", "1.2.3.4", "0", "255", "256"]
    fragments += ["0000000000007", "+49 30", "4111111111111111"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += ["1 " * 100_000, "x@y" + ".z" * 100_000, "a@b.c 1.1.1.1 " * 10_000]
    expected = [list(reference_spans(text)) for text in texts] + [[]]
    docs = corpus(spark, enumerate([*texts, "a" * 500_000 + "7" * 500_000]))
    actual = sorted(docs.select("doc_id", find_identifiers(F.col("text"))).collect())
    assert [
        [(span.kind, span.start, span.end) for span in spans] for _, spans in actual
    ] == expected
    assert {span[0] for spans in expected for span in spans} == set(PATTERNS)


def test_disclosure_is_fraction_of_entity_information_content(spark):
    rows_by_term = {
        row.term: row
        for row in find_revealing_terms(
            corpus(spark, NON_PII_ROWS + PII_ROWS), DisclosurePolicy(0.85)
        ).collect()
    }
    num_docs = len(NON_PII_ROWS + PII_ROWS)
    assert rows_by_term["quillfeather"].disclosure == pytest.approx(
        math.log(3 / 4 / (3 / num_docs)) / -math.log(3 / num_docs)
    )
    assert (
        rows_by_term["quillfeather"].replacement,
        rows_by_term["zyx"].replacement,
    ) == ("qui*", "[REMOVED]")
    assert not rows_by_term.keys() & set(NON_PII_ROWS[0][1].split())


@pytest.mark.parametrize("everywhere", [False, True])
def test_sanitise_handles_edge_case_rows(spark, everywhere):
    docs = corpus(spark, NON_PII_ROWS + PII_ROWS)
    result = sanitise(docs, DisclosurePolicy(0.85, everywhere=everywhere))
    expected = [
        (1, "😀 write to qui* at [EMAIL] or call the quiet clerk on day 1. qui*"),
        *[(2, "call qui* or [REMOVED] at [EMAIL]")] * 2,
        (3, "the qui*"),
        (None, "call [PHONE] or"),
        (4, None),
        (5, ""),
    ]
    assert result.columns == docs.columns
    assert_rows_equal(result.select("doc_id", "text"), NON_PII_ROWS + expected)


def test_scores_terms_far_from_identifier_or_separated_by_number(spark):
    filler = NON_PII_ROWS[0][1]
    rows = [
        (1, f"Marrowgate {filler} mg@example.org"),
        (2, f"mg@example.org {filler} Marrowgate Loneword"),
        (3, "Farword Thistledown day 12 to call 4111 1111 1111 1111 or 34 Wickerby"),
    ]
    scores = dict(
        find_revealing_terms(corpus(spark, NON_PII_ROWS + rows))
        .select("term", "disclosure")
        .collect()
    )
    assert [
        scores.get(term) for term in ("marrowgate", "thistledown", "wickerby")
    ] == pytest.approx([1] * 3)
    assert not scores.keys() & {"loneword", "farword", *filler.split()}


@pytest.mark.parametrize("everywhere", [False, True])
def test_term_linked_to_identifier_in_multiple_documents_is_masked_globally(
    spark, everywhere
):
    rows = [
        (1, "Marrowgate mg@example.org"),
        (2, "mg@example.org Marrowgate"),
        (3, "Wickerby w@example.org"),
    ]
    docs = corpus(
        spark,
        [
            *NON_PII_ROWS,
            *rows,
            (4, "Marrowgate or Wickerby"),
            *[(5, "market wick")] * 9,
        ],
    )
    result = sanitise(docs, DisclosurePolicy(0.8, everywhere=everywhere)).where(
        "doc_id = 4"
    )
    assert_rows_equal(
        result.select("text"), [("mar* or wic*" if everywhere else "mar* or Wickerby",)]
    )


def test_texts_without_pii_are_not_shuffled(spark):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    # The synthetic noise contains no terms and compresses poorly.
    rng, size = random.Random(0), 50_000
    noisy_rows = [
        (n, f"{text} {''.join(rng.choices('!#$&*,/:;<=>?[]^', k=size))}")
        for n, text in NON_PII_ROWS
    ]
    docs = corpus(spark, noisy_rows + PII_ROWS)
    bytes_before = get_shuffle_write_bytes()
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        texts_by_id = dict(
            sanitise(docs, DisclosurePolicy(0.85)).select("doc_id", "text").collect()
        )
    assert 0 < get_shuffle_write_bytes() - bytes_before < len(noisy_rows) * size / 10
    assert texts_by_id[3] == "the qui*" and all(
        texts_by_id[n] == text for n, text in noisy_rows
    )


@pytest.mark.parametrize("words", [1, 4096])
def test_sparse_left_join_is_exact_regardless_of_bitmap_saturation(spark, words):
    left = spark.range(600).selectExpr("nullif(id % 500, 7) AS key", "id AS own")
    right = spark.range(60).selectExpr("nullif(id % 50 * 11, 22) AS key", "id AS other")
    assert_rows_equal(
        sparse_left_join(left, right, "key", words), left.join(right, "key", "left")
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(corpus(spark, [])).collect() == []
