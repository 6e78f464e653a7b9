"""Test rank-order language profiles: a hand-computed distance, held-out accuracy and edge cases."""

import zlib

import pytest

from tests.llm.support import corpus, generate_text, read_table_rows
from tests.support import assert_rows_equal
from tillbook.llm.corpus_queries import document_languages
from tillbook.llm.language_id import identify_languages, train_language_profiles

LANG_COLUMN_DDL = ", lang string"
CYRILLIC_SYLLABLES = "да ни про ст ов ка".split()


def test_held_out_accuracy(spark, data_dirs):
    labels = dict(read_table_rows(data_dirs["sf0.01"], "documents", "doc_id", "lang"))
    predictions = document_languages(spark, data_dirs["sf0.01"]).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        and 0 <= row.score <= 1
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.95


def test_out_of_place_distance(spark):
    profiles = train_language_profiles(
        corpus(
            spark, [(1, "aaaa bbb cc d", "x"), (2, "eee aa f", "y")], LANG_COLUMN_DDL
        ),
        3,
        1,
    )
    # Against the profile (a, b, c), b and a are each one rank off, and the missing d incurs a penalty of 3.
    assert_rows_equal(
        identify_languages(corpus(spark, [(1, "BBB aa, d")]), profiles),
        [(1, "x", 1 - 5 / 9)],
    )


def test_handles_edge_case_rows(spark):
    training = [
        (1, generate_text(1, 500), "b"),
        (None, generate_text(1, 500), "a"),
        (3, None, "d"),
        (4, "123", "e"),
    ]
    training += [(2, generate_text(2, 300, CYRILLIC_SYLLABLES), "c")] * 2 + [
        (5, generate_text(3, 900, CYRILLIC_SYLLABLES), None)
    ]
    profiles = train_language_profiles(corpus(spark, training, LANG_COLUMN_DDL))
    assert profiles.languages == ["a", "b", "c"]
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, "12 + 3 😀", "a"),
        (None, generate_text(4, 30), "c"),
        (4, "語", "c"),
    ]
    rows += [(5, generate_text(5, 20, CYRILLIC_SYLLABLES).upper(), "a")] * 2
    rows += [
        (
            6,
            generate_text(6, 20_000) + generate_text(7, 200_000, CYRILLIC_SYLLABLES),
            None,
        )
    ]
    actual = identify_languages(corpus(spark, rows, LANG_COLUMN_DDL), profiles)
    actual = actual.selectExpr("doc_id", "lang_pred", "score > 0")
    undetermined = [(n, "und", False) for n in (1, 2, 3)]
    assert_rows_equal(
        actual,
        [
            *undetermined,
            (None, "a", True),
            (4, "a", False),
            *[(n, "c", True) for n in (5, 5, 6)],
        ],
    )


def test_empty_tables(spark):
    empty_df = corpus(spark, [], LANG_COLUMN_DDL)
    profiles = train_language_profiles(empty_df)
    assert identify_languages(empty_df, profiles).collect() == []
    assert_rows_equal(
        identify_languages(corpus(spark, [(1, "text")]), profiles), [(1, "und", 0.0)]
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_profiles(
            corpus(spark, [(n, "text", str(n)) for n in range(3)], LANG_COLUMN_DDL),
            max_languages=2,
        )
