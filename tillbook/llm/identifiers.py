"""Column expressions that find direct identifiers (PII) and their offsets in text.

A *span* is a struct of ``start``, exclusive ``end`` (both zero-based, in code points), ``kind`` and ``value``.
"""

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class _IdentifierKind(NamedTuple):
    pattern: str
    is_valid: Callable[[Column], Column]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: (octet.try_cast("int") <= 255).eqNullSafe(True),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (1 + index_from_right % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.length(_digits(value)).between(16, 19) & passes_luhn


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear-time
# and avoid a JVM stack overflow on very long runs of letters or digits.
_KINDS = {
    "email": _IdentifierKind(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": _IdentifierKind(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    "card": _IdentifierKind(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    "phone": _IdentifierKind(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(8, 15),
    ),
}
KINDS = tuple(_KINDS)


def may_contain_identifiers(text: Column) -> Column:
    """Cheap prefilter that is true for every text containing an identifier."""
    return text.rlike("[0-9@]")


def find_identifiers(text: Column, context_words: int | None = None) -> Column:
    """Return the spans of all email addresses, IP addresses, card and phone numbers, ordered by kind and start.

    Matches of one kind are leftmost and non-overlapping, and those that fail validation are dropped. Matches
    of different kinds may overlap. If ``context_words`` is set, each span also has a ``context`` field: the
    match, any text directly attached to it, and that many space-separated words on either side.
    """
    spans = F.concat(
        *(
            _find_spans_of_kind(text, name, kind, context_words)
            for name, kind in _KINDS.items()
        )
    )
    return F.when(may_contain_identifiers(text), spans).otherwise(F.array())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of an array in O(log n) passes (Hillis-Steele scan)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda k: F.pow(2, k).cast("int")), array, scan_step
        )

    return let(values, scan)


def transform_matches(
    text: Column,
    pattern: str,
    func: Callable[..., Column],
    length: Callable[[Column], Column] = F.length,
) -> Column:
    """Apply ``func(start, end, value, text_before, text_after)`` to each match of a pattern.

    ``text_before`` and ``text_after`` extend to the adjacent matches. Spark has no function that returns all
    match offsets, so they are computed as a prefix sum of the ``length`` of the matches and the gaps between.
    """

    def apply_with_offsets(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return F.transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: func(
                end - length(matches[i]), end, matches[i], gaps[i], gaps[i + 1]
            ),
        )

    def split_and_apply(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: apply_with_offsets(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), split_and_apply)


def _find_spans_of_kind(
    text: Column, name: str, kind: _IdentifierKind, context_words: int | None
) -> Column:
    def build_span(start: Column, end: Column, value: Column, *_gaps: Column) -> Column:
        fields = {"start": start, "end": end, "kind": F.lit(name), "value": value}
        return F.struct(*(column.alias(field) for field, column in fields.items()))

    spans = transform_matches(text, kind.pattern, build_span)
    if context_words is not None:
        contexts = _find_matches_with_context(text, kind.pattern, context_words)
        spans = F.zip_with(
            spans, contexts, lambda span, context: span.withField("context", context)
        )
    return F.filter(spans, lambda span: kind.is_valid(span["value"]))


def _find_matches_with_context(
    text: Column, pattern: str, context_words: int
) -> Column:
    """Return each match with its surrounding words. Nearby matches count as ordinary words."""

    def tokenize(fragment: Column) -> Column:
        return F.regexp_extract_all(fragment, F.lit("[^ ]+"), 0)

    def extract_contexts(words: Column) -> Column:
        def build_context(
            start: Column, end: Column, value: Column, before: Column, after: Column
        ) -> Column:
            window_start = F.greatest(
                start - context_words - (~before.endswith(" ")).cast("int"), F.lit(0)
            )
            window_end = end + context_words + (~after.startswith(" ")).cast("int")
            return F.array_join(
                F.transform(
                    F.sequence(window_start, window_end - 1), lambda i: F.get(words, i)
                ),
                " ",
            )

        return transform_matches(
            text, pattern, build_context, lambda fragment: F.size(tokenize(fragment))
        )

    return let(tokenize(F.regexp_replace(text, pattern, " $0 ")), extract_contexts)
