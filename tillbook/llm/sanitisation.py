"""Information-theoretic sanitisation of personal data (Sánchez and Batet, "C-sanitized", 2016).

The protected entities are the identifiers found in the corpus. Redacting them is not enough if other terms
allow re-identification, such as a rare surname that only ever appears next to one address. With
probabilities estimated from document frequencies, a term ``t`` discloses this fraction of an entity ``e``:

    PMI(e; t) / IC(e)  =  log(p(e | t) / p(e)) / -log p(e)

A term whose disclosure reaches the threshold is generalised to a prefix, or removed if the prefix also
reaches the threshold. Only built-in column functions are used, so no Python runs on the executors.
"""

import codecs
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import with_column_computed_once, documents, scratch_workspace
from tillbook.llm.identifiers import (
    find_identifiers,
    let,
    transform_matches,
    prefix_scan,
)
from tillbook.operators.aggregates import aggregate
from tillbook.operators.joins import split_by_bloom_filter, sparse_left_join
from tillbook.operators.reshape import project
from tillbook.storage.scratch import ScratchFolder, materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# The most frequent safe terms are broadcast, within these limits, to keep hot keys out of the join.
_FREQUENT_TERMS = 20_000
_FREQUENT_TERM_LETTERS = 64


@dataclass(frozen=True)
class DisclosurePolicy:
    """The disclosure threshold and the settings used to estimate disclosure.

    A term co-occurs with an entity in every document that contains both, and must do so in at least
    ``min_support`` documents. If these all have the same text, the term must also be part of the entity or
    within ``context_words`` of it, since one text is not enough to link all its rare words to an identifier.

    A revealing term is replaced throughout all documents that contain any identifier. It is also replaced in
    other documents if several distinct texts support its disclosure, or if ``everywhere`` is set.
    """

    max_disclosure: float = 0.9
    context_words: int = 5
    min_support: int = 1
    stem_letters: int = 3
    everywhere: bool = False


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``spans`` to redact in text order, and the ``sanitised`` text.

    A span has a ``start``, an exclusive ``end``, a ``kind`` and a ``replacement``. Every identifier is a
    span, as is every revealing term outside the identifiers. Overlapping identifiers are all reported, but
    one nested inside another is not replaced separately.

    Null and empty texts have no spans and are returned as empty strings. Duplicate rows and rows with a null
    id are kept and count towards the estimates. Empty input gives empty output. Long texts are searched in
    full in near-linear time, and other columns are ignored.
    """
    annotated_df = _with_redaction_spans(docs, policy)
    return project(
        annotated_df,
        doc_id="doc_id",
        spans="spans",
        sanitised=_replace_spans(annotated_df.text, annotated_df.spans),
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Redact the spans found by ``find_personal_data`` in ``text``, keeping all rows and columns.

    A text without spans is left unchanged, even if it is null.
    """
    annotated_df = _with_redaction_spans(docs, policy)
    text = F.when(
        F.size("spans") > 0, _replace_spans(annotated_df.text, annotated_df.spans)
    ).otherwise(F.col("row.text"))
    return project(annotated_df, row=F.col("row").withField("text", text)).select(
        "row.*"
    )


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each lower-cased ``term`` that reaches the disclosure threshold.

    Rows include the term's ``disclosure``, ``kind`` and ``replacement``. A term is ``corroborated`` if it
    co-occurs with an entity it discloses in several distinct texts.
    """
    with scratch_workspace(docs.sparkSession) as scratch:
        return materialize(_score_term_disclosure(documents(docs), policy, scratch)[0])


def _with_redaction_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the documents with a ``spans`` column of the identifiers and revealing terms to redact."""
    texts_df = documents(docs)
    with scratch_workspace(docs.sparkSession) as scratch:
        term_spans_df = materialize(_find_term_spans(texts_df, policy, scratch))

    def to_redaction_span(span: Column) -> Column:
        return _make_span(
            span["start"],
            span["end"],
            span["kind"],
            F.format_string("[%s]", F.upper(span["kind"])),
        )

    identifier_spans = F.transform(find_identifiers(F.col("text")), to_redaction_span)
    spans = _merge_spans(identifier_spans, F.coalesce("terms", F.array()))
    return with_column_computed_once(
        sparse_left_join(texts_df, term_spans_df, "key"), "spans", spans
    ).drop("terms")


def _score_term_disclosure(
    texts_df: DataFrame, policy: DisclosurePolicy, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Return the revealing terms and the document frequency (``mentions``) of every term."""
    num_docs = texts_df.count()
    terms_df = project(texts_df, term=F.explode(_distinct_terms(F.col("text"))))
    vocabulary_df = scratch.store(aggregate(terms_df, ["term"], mentions=F.count("*")))

    # Deduplicate texts so each is processed once, weighted by its row count.
    pii_texts_df = texts_df.filter(F.size(find_identifiers(F.col("text"))) > 0)
    pii_texts_df = aggregate(pii_texts_df, ["text"], rows=F.count("*")).withColumn(
        "digest", F.xxhash64("text")
    )
    pii_texts_df = scratch.store(pii_texts_df)
    matches_df = pii_texts_df.select(
        "digest",
        "rows",
        F.inline(find_identifiers(F.col("text"), policy.context_words)),
    )
    context_terms = _distinct_terms(F.col("context"))
    matches_df = scratch.store(
        project(
            matches_df,
            digest="digest",
            rows="rows",
            entity=_normalize_entity(),
            terms=context_terms,
        )
    )

    # Entities that occur in exactly the same texts have the same counts. Score them as one group
    # (``circle``), so that a long list of addresses is not joined to its own terms once per address.
    entities_df = matches_df.drop("terms").distinct()
    entity_groups_df = scratch.store(
        aggregate(
            entities_df, ["entity"], circle=F.bit_xor("digest"), holders=F.sum("rows")
        )
    )
    matches_df = matches_df.join(entity_groups_df, "entity")

    # Score each stem like a term, using the combined counts of all the terms that share it.
    stem = F.concat(F.substring("term", 1, policy.stem_letters), F.lit("*"))
    forms = F.explode(F.array("term", stem))
    text_terms_df = project(
        pii_texts_df,
        digest="digest",
        rows="rows",
        term=F.explode(_distinct_terms(F.col("text"))),
    )
    text_terms_df = scratch.store(
        aggregate(
            text_terms_df.withColumn("form", forms),
            ["digest", "form"],
            rows=F.sum("rows"),
        )
    )
    pairs_df = text_terms_df.join(
        scratch.store(matches_df.select("digest", "circle", "holders").distinct()),
        "digest",
    )
    pairs_df = aggregate(
        pairs_df,
        ["circle", "holders", "form"],
        together=F.sum("rows"),
        texts=F.count("*"),
    )
    context_forms_df = project(
        matches_df.withColumn("term", F.explode("terms")), circle="circle", form=forms
    ).distinct()
    pairs_df = pairs_df.join(
        context_forms_df.withColumn("near", F.lit(True)), ["circle", "form"], "left"
    )
    is_associated = (F.col("texts") > 1) | F.col("near").isNotNull()
    pairs_df = scratch.store(
        pairs_df.filter(is_associated & (F.col("together") >= policy.min_support))
    )
    mentions_df = scratch.store(
        aggregate(
            vocabulary_df.withColumn("form", forms),
            ["form"],
            mentions=F.sum("mentions"),
        )
    )
    information_content = F.log(num_docs / F.col("holders"))
    disclosure = F.try_divide(
        F.log(F.col("together") / F.col("mentions")) + information_content,
        information_content,
    )
    pairs_df = pairs_df.join(mentions_df, "form").filter(
        disclosure >= policy.max_disclosure
    )
    unsafe_forms_df = aggregate(
        pairs_df,
        ["form"],
        disclosure=F.max(disclosure),
        corroborated=F.max("texts") > 1,
    )
    unsafe_forms_df = scratch.store(unsafe_forms_df)

    revealing_df = unsafe_forms_df.filter(
        ~F.col("form").endswith("*")
    ).withColumnRenamed("form", "term")
    revealing_df = revealing_df.join(
        unsafe_forms_df.select("form"), stem == F.col("form"), "left"
    )
    is_stem_safe = F.col("form").isNull() & (F.length("term") > policy.stem_letters)
    revealing_df = project(
        revealing_df,
        term="term",
        disclosure="disclosure",
        corroborated="corroborated",
        kind=F.when(is_stem_safe, GENERALISED).otherwise(REMOVED),
        replacement=F.when(is_stem_safe, stem).otherwise("[REMOVED]"),
    )
    return scratch.store(revealing_df), vocabulary_df


def _find_term_spans(
    texts_df: DataFrame, policy: DisclosurePolicy, scratch: ScratchFolder
) -> DataFrame:
    """Return the spans of the revealing ``terms`` for each document ``key``."""

    def make_token(
        start: Column, end: Column, value: Column, *context: Column
    ) -> Column:
        return F.struct(
            start.alias("start"), end.alias("end"), F.lower(value).alias("term")
        )

    revealing_df, vocabulary_df = _score_term_disclosure(texts_df, policy, scratch)
    short_terms_df = vocabulary_df.filter(F.length("term") <= _FREQUENT_TERM_LETTERS)
    frequent_terms_df = short_terms_df.orderBy(F.desc("mentions"), "term").limit(
        _FREQUENT_TERMS
    )
    safe_terms_df = F.broadcast(
        frequent_terms_df.join(revealing_df, "term", "left_anti")
    )

    def join_revealing_terms(df: DataFrame) -> DataFrame:
        return df.join(safe_terms_df, "term", "left_anti").join(revealing_df, "term")

    # Offsets are expensive, so compute them only for documents that may contain a revealing term.
    terms_df = project(
        texts_df, key="key", term=F.explode(_distinct_terms(F.col("text")))
    )
    candidates_df, _ = split_by_bloom_filter(
        texts_df, join_revealing_terms(terms_df), "key"
    )
    is_exposed = F.lit(policy.everywhere) | (
        F.size(find_identifiers(F.col("text"))) > 0
    )
    candidates_df = with_column_computed_once(candidates_df, "exposed", is_exposed)
    tokens_df = candidates_df.select(
        "key",
        "exposed",
        F.inline(transform_matches(F.col("text"), _TERM_PATTERN, make_token)),
    )
    matches_df = join_revealing_terms(tokens_df).filter(
        F.col("exposed") | F.col("corroborated")
    )
    return aggregate(
        matches_df,
        ["key"],
        terms=F.collect_set(F.struct("start", "end", "kind", "replacement")),
    )


def _distinct_terms(text: Column) -> Column:
    tokens = F.array_distinct(F.regexp_extract_all(text, F.lit(_TERM_PATTERN), 0))
    return F.array_distinct(F.transform(tokens, lambda token: F.lower(token)))


def _normalize_entity() -> Column:
    """Strip separators from card and phone numbers, and lower-case all other identifiers."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    return F.when(F.col("kind").isin("card", "phone"), digits).otherwise(
        F.lower("value")
    )


def _make_span(start: Column, end: Column, kind: Column, replacement: Column) -> Column:
    return F.struct(
        start.alias("start"),
        end.alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span and after the last, for spans in text order."""
    return prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest)


def _merge_spans(identifier_spans: Column, term_spans: Column) -> Column:
    """Combine identifier and term spans in text order, dropping terms that overlap an identifier."""

    def drop_overlapping_terms(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            ends_before_next = F.coalesce(
                span["end"] <= F.get(spans, i + 1)["start"], F.lit(True)
            )
            return (
                ~span["kind"].isin(GENERALISED, REMOVED)
                | (max_ends[i] <= span["start"]) & ends_before_next
            )

        return F.filter(spans, should_keep)

    sorted_spans = F.sort_array(F.concat(identifier_spans, term_spans))
    return let(
        sorted_spans,
        lambda spans: let(
            _running_max_end(spans),
            lambda max_ends: drop_overlapping_terms(spans, max_ends),
        ),
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. Encoding as UTF-32 allows slicing by code point without a scan."""

    def build_redacted_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder drops a leading byte order mark, so prepend one to preserve any in the text itself.
            chunk = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = slice_text(max_ends[i], span["start"])
            return F.when(
                span["end"] > max_ends[i], F.concat(preceding_text, span["replacement"])
            )

        trailing_text = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""), trailing_text
        )

    utf32 = F.encode(F.make_valid_utf8(text), "UTF-32")
    redacted = let(
        utf32,
        lambda utf32: let(
            _running_max_end(spans),
            lambda max_ends: build_redacted_text(utf32, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
