"""Benchmark decontamination: find training documents that quote test items.

The items are indexed with BM25. Each document passage is run as a query, and each retrieved item is
verified by word n-gram overlap: the passage must overlap both its question and its answer.
Passages overlap by half and are at least twice as long as the items, so every quotation fits in one passage.
The search does not shuffle the documents; the index is shipped to the tasks in chunks of bounded size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import concat_ranges, slices, find_true_runs
from tillbook.llm.bm25 import Bm25Index
from tillbook.llm.corpus import documents
from tillbook.llm.words import build_case_folding_table, concat_code_points, hash_spans
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project, union_by_name
from tillbook.storage.scratch import materialize

_MIN_STRIDE = 64
_TEXT_BYTES_PER_BATCH = 1 << 20
_MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "contaminated": pa.bool_(),
        "score": pa.float64(),
        "question_overlap": pa.float64(),
        "answer_overlap": pa.float64(),
    }
)


@dataclass(frozen=True)
class MatchCriteria:
    """Thresholds for retrieving an item and for flagging a passage as contaminated.

    Overlap is the fraction of question or answer words covered by an n-gram of ``run_words`` words that
    also occurs in the passage. Either both overlaps must reach ``min_overlap``, or the question overlap must
    reach ``question_alone``, because a near-verbatim test question is a leak even without its answer.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    question_alone: float = 0.8
    run_words: int = 4


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    words: np.ndarray
    question_words: int


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    question_col: str = "text",
    answer_col: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the best passage match for each row of ``docs`` and each retrieved benchmark item.

    The columns are ``doc_id``, ``item_id``, the ``contaminated`` flag, the BM25 ``score`` from 0 to 1,
    ``question_overlap`` and ``answer_overlap``. Case and punctuation are ignored. If an item has no
    answer, the last quarter of its words (the part a model would complete) is used instead.

    Null or empty texts and items never match, and the result is empty if either input is. Null ids are
    passed through. Duplicate document rows are each reported, while items that share an id are reported
    once. A benchmark larger than ``index_bytes`` is searched in several passes. Long texts are not
    truncated, score ties between passages are broken by overlap, and other columns are ignored.
    """
    return _find_matches(
        docs, benchmark, question_col, answer_col, criteria, index_bytes
    ).select("key.doc_id", "found.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    question_col: str = "text",
    answer_col: str | None = None,
    criteria: MatchCriteria = MatchCriteria(),
    index_bytes: int = 4 << 20,
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    leaks = _find_matches(
        docs, benchmark, question_col, answer_col, criteria, index_bytes
    ).filter("found.contaminated")
    return documents(docs).join(leaks, "key", "left_anti").select("row.*")


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    question_col: str,
    answer_col: str | None,
    criteria: MatchCriteria,
    index_bytes: int,
) -> DataFrame:
    if not 0 < criteria.min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    items = project(
        benchmark,
        item_id=F.col("item_id").cast("long"),
        question=F.coalesce(question_col, F.lit("")).cast("binary"),
        answer=F.coalesce(answer_col or F.lit(""), F.lit("")).cast("binary"),
    )
    texts = documents(docs).select("key", "utf8")
    folding = build_case_folding_table(digits=True)
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, found struct<item_id: long, "
        "contaminated: boolean, score: double, question_overlap: double, answer_overlap: double>"
    )
    search = partial(_search_batches, folding=folding, criteria=criteria)
    chunks = _collect_item_chunks(items, index_bytes)
    return union_by_name(
        materialize(texts.mapInArrow(partial(search, items=chunk), schema))
        for chunk in chunks
    )


def _collect_item_chunks(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Collect items in chunks, checking sizes first. Only a single-id chunk can exceed ``index_bytes``."""
    size_bytes = F.sum(F.length("question") + F.length("answer") + 8)
    num_chunks = math.ceil(
        (collect_metrics(items, size=size_bytes).size or 1) / index_bytes
    )
    while True:
        chunk_id = F.pmod(F.xxhash64("item_id"), F.lit(num_chunks))
        chunk_sizes = aggregate(
            items,
            [chunk_id],
            size=size_bytes,
            ids=F.count_distinct(F.struct("item_id")),
        )
        if (
            num_chunks == 1
            or chunk_sizes.filter(
                (F.col("size") > index_bytes) & (F.col("ids") > 1)
            ).isEmpty()
        ):
            return (items.filter(chunk_id == i).toArrow() for i in range(num_chunks))
        num_chunks += math.ceil(num_chunks / 2)


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    items: pa.Table,
    folding: np.ndarray,
    criteria: MatchCriteria,
) -> Iterator[pa.RecordBatch]:
    items_by_stride = _group_items_by_stride(items, folding)
    indexes = {
        stride: Bm25Index([item.words for item in group])
        for stride, group in items_by_stride.items()
    }
    for batch in batches:
        for rows in (
            batch[row_slice]
            for row_slice in slices(batch["utf8"], _TEXT_BYTES_PER_BATCH)
        ):
            words, offsets = _hash_words(rows["utf8"], folding)
            best_matches = {}
            for stride, index in indexes.items():
                row, start, end = _split_passages(offsets, stride)
                terms = index.terms(words)
                in_vocab_indices = np.flatnonzero(terms >= 0)
                term_start = np.searchsorted(in_vocab_indices, start)
                term_end = np.searchsorted(in_vocab_indices, end)
                query_ids = np.repeat(np.arange(len(row)), term_end - term_start)
                query_terms = terms[in_vocab_indices][
                    concat_ranges(term_start, term_end - term_start)
                ]
                for passage, item_index, score in index.search(
                    query_ids, query_terms, criteria.min_score
                ):
                    item = items_by_stride[stride][item_index]
                    is_contaminated, *overlaps = _verify_match(
                        item, words[start[passage] : end[passage]], criteria
                    )
                    pair, result = (int(row[passage]), item.item_id), (
                        is_contaminated,
                        min(score, 1.0),
                        *overlaps,
                    )
                    best_matches[pair] = max(result, best_matches.get(pair, result))
            keys = rows["key"].take(
                pa.array([row for row, _ in best_matches], pa.int64())
            )
            matches = pa.array(
                [(item_id, *result) for (_, item_id), result in best_matches.items()],
                _MATCH_TYPE,
            )
            yield pa.record_batch({"key": keys, "found": matches})


def _group_items_by_stride(
    items: pa.Table, folding: np.ndarray
) -> dict[int, list[_BenchmarkItem]]:
    """Group items by the stride their length requires, so long items do not widen short items' passages."""
    tokenized = [
        _hash_words(items[name].combine_chunks(), folding)
        for name in ("question", "answer")
    ]
    questions, answers = (
        np.split(words, offsets[1:-1]) for words, offsets in tokenized
    )
    items_by_stride = {}
    for item_id, question, answer in zip(
        items["item_id"].to_pylist(), questions, answers
    ):
        if len(words := np.concatenate([question, answer])):
            question_length = (
                len(question) if len(answer) else len(words) - len(words) // 4
            )
            stride = max(_MIN_STRIDE, 1 << (len(words) - 1).bit_length())
            items_by_stride.setdefault(stride, []).append(
                _BenchmarkItem(item_id, words, question_length)
            )
    return items_by_stride


def _hash_words(texts: pa.Array, folding: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes of all texts and each text's offset into them."""
    code_points, offsets = concat_code_points(texts)
    folded = folding.take(code_points, mode="clip")
    starts, ends = find_true_runs(folded != 0)
    return hash_spans(folded, starts, ends), np.searchsorted(starts, offsets)


def _split_passages(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and the start and end word offsets of each passage of up to two strides."""
    counts = np.maximum((np.diff(offsets) - 1) // stride, 1)
    row = np.repeat(np.arange(len(counts)), counts)
    start = offsets[row] + stride * concat_ranges(np.zeros_like(counts), counts)
    return row, start, np.minimum(start + 2 * stride, offsets[row + 1])


def _verify_match(
    item: _BenchmarkItem, passage: np.ndarray, criteria: MatchCriteria
) -> tuple[bool, float, float]:
    """Return (contaminated, question overlap, answer overlap). An empty part uses the whole item's overlap."""
    ngram_size = min(criteria.run_words, len(item.words))
    passage_ngrams = set(_ngrams(passage.tolist(), ngram_size))
    covered = np.zeros(len(item.words), bool)
    for start, ngram in enumerate(_ngrams(item.words.tolist(), ngram_size)):
        if ngram in passage_ngrams:
            covered[start : start + ngram_size] = True
    parts = np.split(covered, [item.question_words])
    question_overlap, answer_overlap = (
        float((part if len(part) else covered).mean()) for part in parts
    )
    is_contaminated = (
        min(question_overlap, answer_overlap) >= criteria.min_overlap
        or question_overlap >= criteria.question_alone
    )
    return is_contaminated, question_overlap, answer_overlap


def _ngrams(words: list[int], length: int) -> Iterator[tuple[int, ...]]:
    return zip(*(words[offset:] for offset in range(length)))
