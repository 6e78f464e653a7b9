"""Exact substring deduplication: remove long byte strings seen earlier in a corpus (Lee et al., 2022).

The suffix index finds a small set of candidate duplicates. Only their bytes are shuffled, and they are
compared exactly, so the result does not depend on hashing, batching or partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    flatten_binary,
    concat_ranges,
    run_start_mask,
    slices,
    find_true_runs,
    rebatch_by_key,
)
from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.llm.suffix_index import IndexLayout, SuffixIndex
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project, union_by_name
from tillbook.session import get_shuffle_partitions
from tillbook.storage.scratch import ScratchFolder, materialize

_TEXT_BYTES_PER_SHARD = 4 << 20
_TEXT_BYTES_PER_BATCH = 4 << 20
_SEGMENTS_PER_BATCH = 2048
_BANDS_PER_MATCH = 8
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_repeated_substrings(
    docs: DataFrame,
    match_bytes: int = 100,
    seed_bytes: int = 24,
    batches: int = 4,
    group_rows: int = 512,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``match_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same one. Substrings are
    matched on the UTF-8 input, may overlap, and never cross documents. Each output row has ``doc_id``,
    ``n_bytes``, the maximal removed ``spans`` (``start``, exclusive ``end``) and the ``kept`` bytes, which
    may begin or end in the middle of a multi-byte character.

    Nothing is removed from null or short texts. Duplicate rows count as one document, so they do not match
    each other and get the same result. Null ids sort last, and empty input returns empty output. Documents
    are indexed in ``batches`` batches. To limit skew, a seed with more than ``group_rows`` suffixes is never
    collected in a single task.
    """
    texts = documents(docs).select(
        "key", "doc_id", "utf8", F.xxhash64("key").alias("doc")
    )
    with scratch_workspace(docs.sparkSession) as scratch:
        with ScratchFolder(docs.sparkSession) as temp_scratch:
            candidates = _find_candidate_suffixes(
                texts, match_bytes, seed_bytes, batches, group_rows, temp_scratch
            )
            segments = scratch.store(_extract_segments(texts, candidates, match_bytes))
        unskewed_marks = scratch.store(
            _mark_windows_by_seed(segments.filter("NOT crowded"), match_bytes)
        )
        skewed_marks = _mark_skewed_seed_windows(
            segments.filter("crowded"), match_bytes, group_rows, scratch
        )
        marks = unskewed_marks.unionByName(skewed_marks)
        mark = F.struct("start", "windows", "original")
        marks = materialize(aggregate(marks, ["key"], marks=F.collect_list(mark)))
    marked_texts = texts.join(marks, "key", "left").select("doc_id", "utf8", "marks")
    return marked_texts.mapInArrow(
        partial(_remove_marked_spans, match_bytes=match_bytes),
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_candidate_suffixes(
    texts: DataFrame,
    match_bytes: int,
    seed_bytes: int,
    batches: int,
    group_rows: int,
    scratch: ScratchFolder,
) -> DataFrame:
    """Build a suffix index of the corpus and return, per ``doc``, the ``suffixes`` that share a seed."""
    spark = texts.sparkSession
    quantiles = [batch / batches for batch in range(batches)]
    stats = collect_metrics(
        texts,
        size=F.sum(F.length("utf8")),
        ids=F.percentile_approx("doc_id", quantiles),
    )
    n_shards = max(
        (stats.size or 0) // _TEXT_BYTES_PER_SHARD, 2 * get_shuffle_partitions(spark)
    )
    with ScratchFolder(spark) as index_scratch:
        index = SuffixIndex(
            spark,
            index_scratch.folder("index"),
            IndexLayout(n_shards, match_bytes, seed_bytes),
        )
        matched = union_by_name(
            [
                index.add(texts.filter(cond))
                for cond in _build_id_range_filters((stats.ids or [])[1:])
            ]
        )
        skew_flags = aggregate(matched, ["seed"], crowded=F.count("*") > group_rows)
        matched = matched.join(
            index_scratch.store(skew_flags.filter("crowded")), "seed", "left"
        )
        suffix = F.struct(
            "seed", "start", "windows", F.col("crowded").isNotNull().alias("crowded")
        )
        return scratch.store(
            aggregate(matched.distinct(), ["doc"], suffixes=F.collect_list(suffix))
        )


def _build_id_range_filters(bounds: list[int]) -> list[Column]:
    """Build disjoint ``doc_id`` filters covering all rows. Predicate pushdown lets each batch skip files."""
    doc_id, bounds = F.col("doc_id"), sorted(set(bounds))
    if not bounds:
        return [F.lit(True)]
    inner_ranges = [(doc_id >= low) & (doc_id < high) for low, high in pairwise(bounds)]
    return [doc_id < bounds[0], *inner_ranges, (doc_id >= bounds[-1]) | doc_id.isNull()]


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, match_bytes: int
) -> DataFrame:
    """Extract the ``segment`` of text covered by each suffix's windows.

    Segments of skewed (``crowded``) seeds also get ``lead``, the seed's byte offset in the segment. A window
    selects the leftmost of equal seeds, so searching for the first occurrence finds the right one.
    """
    suffixes = texts.join(candidates, "doc").select("key", "utf8", F.inline("suffixes"))
    segment = F.substring(
        "utf8", F.col("start") + 1, F.col("windows") + (match_bytes - 1)
    )
    # If two texts collide on the ``doc`` hash, this filter drops the suffixes that belong to the other text.
    segments = suffixes.withColumn("segment", segment).filter(
        F.contains("segment", "seed")
    )
    seed_offset = (
        F.instr(F.decode("segment", "ISO-8859-1"), F.decode("seed", "ISO-8859-1")) - 1
    )
    segments = segments.withColumns(
        {"lead": F.when(F.col("crowded"), seed_offset), "seed": F.xxhash64("seed")}
    )
    return segments.select(
        "seed", "key", "start", "windows", "segment", "crowded", "lead"
    )


def _mark_windows_by_seed(
    segments: DataFrame, match_bytes: int, original: bool = False
) -> DataFrame:
    """Partition by seed, sort in corpus order and mark duplicate windows, or first occurrences if ``original``."""
    sorted_segments = segments.repartition("seed").sortWithinPartitions(
        "seed", "key", "start"
    )
    runs = sorted_segments.withColumn("doc", F.xxhash64("key")).mapInArrow(
        partial(_find_window_runs, match_bytes=match_bytes, original=original),
        segments.select("key", "start", "windows").schema,
    )
    return runs.withColumn("original", F.lit(original))


def _mark_skewed_seed_windows(
    segments: DataFrame, match_bytes: int, group_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Mark all windows of skewed seeds, and exempt the first occurrence of each as ``original``.

    Segments are deduplicated, then split into smaller groups using longer seeds. Windows are shuffled
    individually only for groups that are still skewed.
    """
    bands = _with_longer_seeds(
        _get_first_occurrences(segments, "segment", "windows", "lead"), match_bytes
    )
    bands = scratch.store(_get_first_occurrences(bands, "seed", "segment", "windows"))
    skew_flags = aggregate(bands, ["seed"], crowded=F.count("*") > group_rows)
    skewed_seeds = scratch.store(skew_flags.filter("crowded"))
    all_windows = segments.selectExpr(
        "key", "start", "windows", "false AS original"
    ).distinct()
    unskewed_originals = _mark_windows_by_seed(
        bands.join(skewed_seeds, "seed", "left_anti"), match_bytes, original=True
    )
    skewed_originals = _mark_first_occurrences(
        bands.join(skewed_seeds, "seed", "left_semi"), match_bytes
    )
    return union_by_name([all_windows, unskewed_originals, skewed_originals])


def _with_longer_seeds(segments: DataFrame, match_bytes: int) -> DataFrame:
    """Split segments into bands of a few windows, deriving ``seed`` from the bytes common to a full band.

    Bands are aligned to the previous seed. Identical windows contain it at the same offset, so they stay in
    the same group.
    """
    band_width = math.ceil(match_bytes / _BANDS_PER_MATCH)
    band_starts = F.sequence(
        F.col("lead") % band_width - (band_width - 1),
        F.col("windows") - 1,
        F.lit(band_width),
    )
    band = F.col("band")
    first_window = F.greatest(band, F.lit(0))
    n_windows = F.least(band + band_width, "windows") - first_window
    return project(
        segments.withColumn("band", F.explode(band_starts)),
        seed=F.xxhash64(
            F.substring("segment", band + band_width, match_bytes - band_width + 1),
            F.col("lead") - band,
        ),
        key="key",
        start=F.col("start") + first_window,
        windows=n_windows,
        segment=F.substring("segment", first_window + 1, n_windows + (match_bytes - 1)),
    )


def _mark_first_occurrences(segments: DataFrame, match_bytes: int) -> DataFrame:
    """Mark the first occurrence of each window without collecting all of a seed's rows in one task."""
    windows = project(
        segments.withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.col("windows") - 1))
        ),
        content=F.substring("segment", F.col("shift") + 1, match_bytes),
        key="key",
        start=F.col("start") + F.col("shift"),
    )
    return _get_first_occurrences(windows, "content").selectExpr(
        "key", "start", "1 AS windows", "true AS original"
    )


def _get_first_occurrences(rows: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the ``key`` and ``start`` of the first occurrence."""
    return aggregate(rows, columns, place=F.min(F.struct("key", "start"))).select(
        *columns, "place.*"
    )


def _find_window_runs(
    batches: Iterable[pa.RecordBatch], match_bytes: int, original: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "seed", _SEGMENTS_PER_BATCH):
        batch = batch.filter(
            run_start_mask(batch["doc"].to_numpy())
            | run_start_mask(batch["start"].to_numpy())
        )
        data, offsets = flatten_binary(batch["segment"])
        window_counts = batch["windows"].to_numpy()
        is_marked = np.zeros(len(data), bool)
        is_duplicate = _duplicate_mask(batch["segment"])
        is_marked[
            concat_ranges(offsets[:-1][is_duplicate], window_counts[is_duplicate])
        ] = True

        # Individual windows only need comparing when a seed has multiple distinct segments.
        distinct_rows = np.flatnonzero(~is_duplicate)
        is_group_start = run_start_mask(batch["seed"].to_numpy()[distinct_rows])
        rows_to_compare = distinct_rows[~(is_group_start & np.roll(is_group_start, -1))]
        window_starts = concat_ranges(
            offsets[rows_to_compare], window_counts[rows_to_compare]
        )
        window_buffer = pa.py_buffer(
            sliding_window_view(data, match_bytes)[window_starts].ravel()
        )
        windows = pa.Array.from_buffers(
            pa.binary(match_bytes), len(window_starts), [None, window_buffer]
        )
        is_marked[window_starts] = _duplicate_mask(windows)

        if original:
            is_marked[concat_ranges(offsets[:-1], window_counts)] ^= True
        run_starts, run_ends = find_true_runs(is_marked)
        row_indices = np.searchsorted(offsets, run_starts, "right") - 1
        doc_offsets = (
            batch["start"].to_numpy()[row_indices] + run_starts - offsets[row_indices]
        )
        runs = {
            "start": doc_offsets.astype(np.int32),
            "windows": (run_ends - run_starts).astype(np.int32),
        }
        yield pa.record_batch({"key": batch["key"].take(row_indices), **runs})


def _duplicate_mask(values: pa.Array) -> np.ndarray:
    """Flag values equal to an earlier one. Relies on dictionary codes increasing in order of first appearance."""
    return ~run_start_mask(
        np.maximum.accumulate(values.dictionary_encode().indices.to_numpy())
    )


def _remove_marked_spans(
    batches: Iterable[pa.RecordBatch], match_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slices(batch["utf8"], _TEXT_BYTES_PER_BATCH)
        ):
            texts = chunk["utf8"].to_pylist()
            spans = [
                _get_spans_to_remove(marks.values, match_bytes)
                for marks in chunk["marks"]
            ]
            columns = {
                "doc_id": chunk["doc_id"],
                "n_bytes": pa.array(map(len, texts), pa.int64()),
                "spans": pa.array(spans, _SPANS_TYPE),
                "kept": pa.array(map(_remove_spans, texts, spans), pa.binary()),
            }
            yield pa.record_batch(columns)


def _get_spans_to_remove(
    marks: pa.StructArray | None, match_bytes: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by marked windows that are not flagged as ``original``."""
    if marks is None:
        return []
    starts, window_counts, is_original = (
        field.to_numpy(zero_copy_only=False) for field in marks.flatten()
    )
    is_duplicate = np.zeros((starts + window_counts).max(), bool)
    is_duplicate[concat_ranges(starts, window_counts)] = True
    is_duplicate[concat_ranges(starts[is_original], window_counts[is_original])] = False
    spans = []
    for start, end in zip(
        *(bounds.tolist() for bounds in find_true_runs(is_duplicate))
    ):
        if spans and start <= spans[-1][1]:
            start = spans.pop()[0]
        spans.append((start, end - 1 + match_bytes))
    return spans


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
