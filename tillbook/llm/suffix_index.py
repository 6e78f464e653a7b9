"""An incremental index of sparse suffix arrays, stored in levels using the Bentley-Saxe logarithmic method.

Each new batch of texts gets a suffix array and is merge-scanned against the existing levels. It then
becomes a level, and levels with the same number of batches merge like carries in a binary counter. After
``n`` batches there are at most ``log2(n) + 1`` levels, and no suffix has been rewritten more often than that.

The arrays are sparse. Every *window* of ``match_bytes`` selects one of its suffixes based only on its content
(a minimizer), so identical windows select suffixes with the same first ``seed_bytes``, called the *seed*.
Adjacent windows usually select the same suffix. The arrays are sorted by seed and sharded by its hash.
Each seed is stored only once, so even a passage that occurs in a third of all texts causes no skew.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    flatten_binary,
    concat_ranges,
    run_start_mask,
    hash_uint64,
    slices,
)
from tillbook.operators.reshape import union_by_name
from tillbook.storage import paths

# Suffixes are shuffled as packed runs. A run's level is log2 of its batch count, or one of these sentinels.
_NEW, _MATCHED = -1, -2
_RUNS_SCHEMA = "shard int, suffixes binary, level int"

_TEXT_BYTES_PER_RUN = 16 << 20
_TEXT_BYTES_PER_BATCH = 128 << 10


@dataclass(frozen=True)
class IndexLayout:
    """Settings that are fixed for the lifetime of an index. One shard across all levels must fit in a task."""

    shards: int
    match_bytes: int = 100
    seed_bytes: int = 24

    def __post_init__(self) -> None:
        if (
            self.seed_bytes < 8
            or self.seed_bytes % 8
            or not 0 <= self.match_bytes - self.seed_bytes < 255
        ):
            raise ValueError(
                "A seed has a multiple of 8 bytes, and a match up to 254 bytes more"
            )

    @property
    def entry(self) -> np.dtype:
        """The dtype of a suffix: its seed, document, the windows that selected it, and a ``reported`` flag."""
        location_fields = [("doc", "<i8"), ("start", "<i4"), ("windows", "u1")]
        return np.dtype(
            [("seed", f"S{self.seed_bytes}"), *location_fields, ("reported", "?")]
        )


class SuffixIndex:
    """A suffix index with its levels stored in a folder. Reopening it resumes after the last completed batch."""

    def __init__(self, spark: SparkSession, folder: str, layout: IndexLayout):
        self._spark, self._layout = spark, layout
        self._folder = paths.join(
            folder, f"{layout.match_bytes}-{layout.seed_bytes}-{layout.shards}"
        )
        self._own_levels: set[str] = set()
        self.batches = 0
        while paths.exists(spark, self._path(self.batches + 1, "_COMPLETE")):
            self.batches += 1

    def levels(self) -> dict[int, str]:
        """Return the folder of each active level. Level ``k`` holds ``2 ** k`` batches."""
        active_levels = [
            level
            for level in range(self.batches.bit_length())
            if self.batches >> level & 1
        ]
        return {
            level: self._path(self.batches >> level << level, f"level={level}")
            for level in active_levels
        }

    def add(self, batch_df: DataFrame) -> DataFrame:
        """Index texts (``doc``, ``utf8``) and return the new or existing suffixes that now share a seed.

        Each row has the ``seed``, the ``doc``, and the ``start`` and count of the ``windows`` that selected
        the suffix. Every duplicate window appears in the result of at least one call.
        """
        layout = self._layout
        levels = self.levels()
        batch_id = self.batches + 1
        target_level = min(set(range(batch_id + 1)) - set(levels))

        def scan(runs: pa.Table) -> pa.Table:
            return _scan_shard(runs, layout, target_level)

        new_runs_df = batch_df.select("doc", "utf8").mapInArrow(
            lambda batches: _build_sorted_runs(batches, layout), _RUNS_SCHEMA
        )
        level_dfs = [
            self._read(folder).withColumn("level", F.lit(level))
            for level, folder in levels.items()
        ]
        scanned_df = (
            union_by_name([new_runs_df, *level_dfs])
            .groupBy("shard")
            .applyInArrow(scan, _RUNS_SCHEMA)
        )
        # Rows are megabytes in size, so Parquet must check its buffer size after every row.
        writer = scanned_df.write.option(
            "parquet.page.size.row.check.min", 1
        ).partitionBy("level")
        writer.parquet(self._path(batch_id), mode="overwrite", compression="zstd")
        # A batch with no windows writes no partitions but still counts as a level, so create the folders.
        for level in (target_level, _MATCHED):
            paths.make_folder(self._spark, self._path(batch_id, f"level={level}"))
        paths.touch(self._spark, self._path(batch_id, "_COMPLETE"))
        self.batches = batch_id
        self._release_merged(self.levels()[target_level])
        return self._read(self._path(batch_id, f"level={_MATCHED}")).mapInArrow(
            lambda runs: _unpack_runs(runs, layout),
            "seed binary, doc long, start int, windows int",
        )

    def _release_merged(self, new_level_folder: str) -> None:
        """Delete the levels written by this instance that have been merged into a larger level."""
        for folder in self._own_levels - set(self.levels().values()):
            file_system, path = paths.resolve_path(self._spark, folder)
            file_system.delete(path, True)
            self._own_levels.remove(folder)
        self._own_levels.add(new_level_folder)

    def _path(self, batch_id: int, *parts: str) -> str:
        return paths.join(self._folder, f"batch-{batch_id}", *parts)

    def _read(self, folder: str) -> DataFrame:
        return self._spark.read.schema("shard int, suffixes binary").parquet(folder)


def _build_sorted_runs(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    """Sort a task's suffixes into runs. Local matches are sharded by document and offset, never by seed."""
    for batch in batches:
        for chunk in (
            batch[rows] for rows in slices(batch["utf8"], _TEXT_BYTES_PER_RUN)
        ):
            row_slices = slices(chunk["utf8"], _TEXT_BYTES_PER_BATCH)
            unique_suffixes, matched = _deduplicate_by_seed(
                _merge_sorted(
                    [_select_minimizers(chunk[rows], layout) for rows in row_slices]
                )
            )
            seed_hashes = np.zeros(len(unique_suffixes), np.uint64)
            for seed_part in (
                unique_suffixes["seed"]
                .copy()
                .view("<u8")
                .reshape(-1, layout.seed_bytes // 8)
                .T
            ):
                seed_hashes = hash_uint64(seed_hashes ^ seed_part)
            yield _partition_runs_by_shard(
                unique_suffixes, seed_hashes, layout.shards, _NEW
            )
            location_hashes = hash_uint64(
                (matched["doc"] ^ matched["start"]).view(np.uint64)
            )
            yield _partition_runs_by_shard(
                matched, location_hashes, layout.shards, _MATCHED
            )


def _select_minimizers(texts: pa.RecordBatch, layout: IndexLayout) -> np.ndarray:
    """Select each window's minimizer: the first suffix with the smallest hash whose seed fits in the window."""
    data, offsets = flatten_binary(texts["utf8"])
    window_starts = concat_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - layout.match_bytes + 1, 0)
    )
    # Pack the hash into the high 32 bits and the position into the low 32, so the min also gives the argmin.
    minima = (sliding_uint64(data) * GOLDEN_RATIO_64 >> 32 << 32) | np.arange(
        len(data), dtype=np.uint64
    )
    width = 1
    num_candidates = layout.match_bytes - layout.seed_bytes + 1
    while step := min(width, num_candidates - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width += step
    minimizer_positions = minima.astype(np.uint32)[window_starts]
    run_starts = np.flatnonzero(run_start_mask(minimizer_positions))
    text_indices = np.searchsorted(offsets, window_starts[run_starts], "right") - 1
    suffixes = np.zeros(len(run_starts), layout.entry)
    if len(run_starts):
        seeds = sliding_window_view(data, layout.seed_bytes)[
            minimizer_positions[run_starts]
        ]
        suffixes["seed"] = seeds.view(layout.entry["seed"]).ravel()
        suffixes["doc"] = texts["doc"].to_numpy()[text_indices]
        suffixes["start"] = window_starts[run_starts] - offsets[text_indices]
        suffixes["windows"] = np.diff(run_starts, append=len(window_starts))
    return suffixes


def _scan_shard(runs: pa.Table, layout: IndexLayout, target_level: int) -> pa.Table:
    """Scan one shard of a batch against each level, and merge new seeds with the levels below ``target_level``."""
    runs_by_level = {_NEW: [np.zeros(0, layout.entry)], _MATCHED: []}
    for level, run in zip(runs["level"].to_pylist(), runs["suffixes"]):
        runs_by_level.setdefault(level, []).append(
            np.frombuffer(run.as_buffer(), layout.entry)
        )
    new, batch_matches = _deduplicate_by_seed(_merge_sorted(runs_by_level.pop(_NEW)))
    matched = [batch_matches, *runs_by_level.pop(_MATCHED)]
    for (existing,) in runs_by_level.values():
        if len(existing):
            # Both sides are sorted, so the search only moves forward through the level.
            candidates = existing.take(
                np.searchsorted(existing["seed"], new["seed"]), mode="clip"
            )
            is_match = candidates["seed"] == new["seed"]
            matched += [
                new[is_match & ~new["reported"]],
                candidates[is_match & ~candidates["reported"]],
            ]
            new = new.compress(~is_match)
    merged = _merge_sorted(
        [
            new,
            *(
                existing
                for level, (existing,) in runs_by_level.items()
                if level < target_level
            ),
        ]
    )
    packed_runs = [merged.tobytes(), b"".join(part.tobytes() for part in matched)]
    return pa.table(
        _make_runs_batch(
            [runs["shard"][0].as_py()] * 2, packed_runs, [target_level, _MATCHED]
        )
    )


def _merge_sorted(arrays: list[np.ndarray]) -> np.ndarray:
    """Combine the arrays into one sorted by seed. The stable sort merges runs that are already sorted."""
    suffixes = np.frombuffer(
        b"".join(array.view(np.uint8) for array in arrays), arrays[0].dtype
    )
    return suffixes.take(np.argsort(suffixes["seed"], kind="stable"))


def _deduplicate_by_seed(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first suffix for each seed in a sorted array, and all unreported suffixes that share a seed."""
    is_first = run_start_mask(suffixes["seed"])
    is_duplicated = ~(is_first & np.roll(is_first, -1))
    unique_suffixes = suffixes.compress(is_first)
    unique_suffixes["reported"] |= is_duplicated[is_first]
    return unique_suffixes, suffixes.compress(is_duplicated & ~suffixes["reported"])


def _partition_runs_by_shard(
    suffixes: np.ndarray, hashes: np.ndarray, num_shards: int, level: int
) -> pa.RecordBatch:
    shard_ids = (hashes >> 32) % num_shards
    order = np.argsort(shard_ids, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    runs = [run.tobytes() for run in np.split(suffixes.take(order), run_starts)[1:]]
    return _make_runs_batch(
        shard_ids[order[run_starts]].tolist(), runs, [level] * len(runs)
    )


def _make_runs_batch(
    shard_ids: list[int], runs: list[bytes], levels: list[int]
) -> pa.RecordBatch:
    columns = [
        pa.array(shard_ids, pa.int32()),
        pa.array(runs, pa.binary()),
        pa.array(levels, pa.int32()),
    ]
    return pa.record_batch(columns, ["shard", "suffixes", "level"])


def _unpack_runs(
    batches: Iterable[pa.RecordBatch], layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in batch["suffixes"]:
            suffixes = np.frombuffer(run.as_buffer(), layout.entry)
            seeds = pa.array(
                suffixes["seed"].copy(), pa.binary(layout.seed_bytes)
            ).cast(pa.binary())
            location_columns = {
                name: suffixes[name].astype(np.int32) for name in ("start", "windows")
            }
            yield pa.record_batch(
                {"seed": seeds, "doc": suffixes["doc"].copy(), **location_columns}
            )
