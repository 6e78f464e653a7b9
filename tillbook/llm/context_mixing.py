"""Bit-level language model based on logistic context mixing (Mahoney, 2005).

Each bit of a text is predicted from contexts of 0 to ``order`` preceding bytes. A mixer computes a weighted
sum of the predicted log-odds, with weights gated on the bit position and the contexts' observation counts.
An adaptive probability map then refines the result. The mixer and the map are trained online, in
mini-batches of a few hundred bytes.

A sequential pass on one machine does not scale, so the corpus is first losslessly aggregated into *events*:
distinct (context, byte) pairs with their counts. The predictors' counters are built from all events. The
events are then shuffled into shards (lanes) that train in parallel, and the shard states are averaged. The
model depends only on the texts, not on their order or partitioning, and scoring never updates it.

Each context has its own counters, so the model grows with the corpus. A bounded number of counters is shipped
to the tasks. Those of rarer contexts stay in an overflow table, joined to the distinct events that need them.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64,
    concat_ranges,
    run_start_mask,
    slices,
    sum_by_key,
)
from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project
from tillbook.storage.scratch import ScratchFolder, materialize

# This byte never occurs in UTF-8. It pads the context before a text and serves as the end-of-text marker.
_PADDING_BYTE = b"\xff"
_PRIOR_COUNT = 0.3
# The gate counts how many of these thresholds the contexts' observation counts have reached.
_EVIDENCE_THRESHOLDS = (1, 4, 32)
_MAX_LOG_ODDS = 12
_MAP_KNOTS = 2 * _MAX_LOG_ODDS + 2
_MAP_PRIOR_MASS = 50
_LEARNING_RATE = 0.05

_EVENTS_PER_LANE = 100_000
_EVENTS_PER_UPDATE = 256
_EVENTS_PER_BATCH = 4096
_PIECES_PER_ARRAY = 10_000
_TEXT_BYTES_PER_BATCH = 1 << 20
_CACHE_BITS = 21


@dataclass(frozen=True)
class ContextConfig:
    """Predictor configuration, with one predictor per context length from 0 to ``order``.

    There is one counter per (context, next byte) pair. At most ``2 ** table_bits`` counters are shipped to
    the tasks. This limit bounds task memory and does not affect scores.
    """

    order: int = 5
    table_bits: int = 22

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 6 or not 10 <= self.table_bits <= 26:
            raise ValueError(
                "The order must be 1 to 6, and the table have 10 to 26 bits"
            )

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the events of the ASCII-lowercased texts and the offset of each text's first event."""
        padding = _PADDING_BYTE * self.order
        lowercased = [text.lower() for text in texts.to_pylist()]
        counts = np.array([len(text) + 1 for text in lowercased])
        offsets = np.cumsum(counts) - counts
        windows = sliding_uint64(
            np.frombuffer(padding + padding.join(lowercased) + _PADDING_BYTE, np.uint8)
        )
        windows = windows & np.uint64(256 ** (self.order + 1) - 1)
        return (
            windows[
                concat_ranges(
                    offsets + (self.order - 1) * np.arange(len(counts)), counts
                )
            ],
            offsets,
        )

    def keys(self, events: np.ndarray) -> np.ndarray:
        """Return the counter key for each predictor and event, packing context, context length and byte."""
        byte, history = np.divmod(events.view(np.int64), 256**self.order)
        lengths = np.arange(self.order + 1)[:, None]
        return ((history >> 8 * (self.order - lengths)) * 8 + lengths) * 256 + byte

    def decisions(
        self, events: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the counter keys, plus the partial byte and target bit for all eight bits of each event."""
        keys = self.keys(events)
        prefixes = (keys[0, :, None] | 256) >> np.arange(7, -1, -1)
        return keys, (prefixes >> 1).ravel(), (prefixes & 1).ravel()


class _Counters:
    """Counters sorted by key. Bytes that share a bit prefix are contiguous, so their total is a range sum."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, first_indices = np.unique(keys, return_index=True)
        self._before = np.concatenate([[0], np.cumsum(counts[first_indices])])

    @classmethod
    def from_lists(cls, lists: pa.Array) -> "_Counters":
        """Build from per-event lists of joined counters, deduplicating by key."""
        return cls(*(field.to_numpy() for field in lists.flatten().flatten()))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys whose context is present."""
        return self._below((keys | 255) + 1) > self._below(keys & ~255)

    def bit_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the observed counts of zeros and ones for each predictor and each bit of the keys' bytes."""
        # Sorted events share their shorter contexts, so each run of equal keys is looked up once.
        is_run_start = run_start_mask(keys.ravel())
        lookup_keys = keys.ravel()[is_run_start]
        shifts = np.arange(7, -1, -1)
        midpoints = (lookup_keys[:, None] >> shifts | 1) << shifts
        *sums, low, high = self._below(
            np.column_stack([midpoints, lookup_keys & ~255, (lookup_keys | 255) + 1])
        ).T
        counts = np.empty((len(lookup_keys), 8, 2), np.float32)
        for bit_index, middle in enumerate(sums):
            counts[:, bit_index, 0], counts[:, bit_index, 1] = (
                middle - low,
                high - middle,
            )
            bit = lookup_keys >> shifts[bit_index] & 1
            low = np.where(bit, middle, low)
            high = np.where(bit, high, middle)
        return counts.take(np.cumsum(is_run_start) - 1, axis=0).reshape(
            len(keys), -1, 2
        )

    def _below(self, keys: np.ndarray) -> np.ndarray:
        return self._before[np.searchsorted(self.keys, keys)]


class _Mixer:
    """Gated mixer weights and an adaptive probability map, stored as ``ones`` and total ``mass`` per knot."""

    def __init__(self, num_predictors: int):
        self.weights = np.full(
            (num_predictors, 8 * (num_predictors * len(_EVIDENCE_THRESHOLDS) + 1)),
            1 / num_predictors,
        )
        self.ones, self.mass = np.zeros((2, 256 * _MAP_KNOTS))
        self._squared_gradients = np.ones_like(self.weights)
        self._prior = (
            np.tile(_sigmoid(np.arange(_MAP_KNOTS) - _MAX_LOG_ODDS), 256)
            * _MAP_PRIOR_MASS
        )

    def code(
        self,
        counts: np.ndarray,
        partial_byte: np.ndarray,
        bit: np.ndarray,
        learn: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each bit's code length in bits. If ``learn`` gives sample weights, also update the state."""
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))
        totals = zeros + ones
        gate = (
            8
            * sum(
                (totals >= threshold).sum(axis=0) for threshold in _EVIDENCE_THRESHOLDS
            )
            + np.arange(len(bit)) % 8
        )
        log_odds = (
            (inputs * self.weights.take(gate, axis=1))
            .sum(axis=0)
            .clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        mixed_prob = _sigmoid(log_odds)

        fraction, lower_knot = np.modf(log_odds + _MAX_LOG_ODDS)
        knots = partial_byte * _MAP_KNOTS + lower_knot.astype(np.int64) + [[0], [1]]
        knot_weights = np.stack([1 - fraction, fraction])
        refined_prob = (
            knot_weights
            * ((self.ones + self._prior) / (self.mass + _MAP_PRIOR_MASS))[knots]
        ).sum(axis=0)
        final_prob = (mixed_prob + refined_prob) / 2

        if learn is not None:
            errors = inputs * ((bit - mixed_prob) * learn / learn.mean())
            gradients = np.stack(
                [np.bincount(gate, error, self.weights.shape[1]) for error in errors]
            )
            self._squared_gradients += gradients**2
            self.weights += (
                _LEARNING_RATE * gradients / np.sqrt(self._squared_gradients)
            )
            self.ones += np.bincount(
                knots.ravel(), (knot_weights * learn * bit).ravel(), len(self.ones)
            )
            self.mass += np.bincount(
                knots.ravel(), (knot_weights * learn).ravel(), len(self.mass)
            )
        return -np.log2(np.where(bit, final_prob, 1 - final_prob))


@dataclass(frozen=True)
class ContextMixingModel:
    """Trained model, with in-memory ``counters`` shipped to the tasks and an optional ``overflow`` table."""

    contexts: ContextConfig
    counters: _Counters
    mixer: _Mixer
    overflow: DataFrame | None = None
    complete: bool = True

    def for_tasks(self) -> "ContextMixingModel":
        """Return a copy without the overflow table. ``complete`` still indicates if it has all counters."""
        return replace(self, overflow=None)

    def event_bits(
        self, events: np.ndarray, joined_counters: _Counters | None = None
    ) -> np.ndarray:
        """Return each event's code length, or NaN if it needs ``joined_counters`` and none were given."""
        bits = np.full(len(events), np.nan)
        scorable_indices = np.arange(len(events))
        if not self.complete and joined_counters is None:
            # A context's suffixes are at least as frequent as it is, so checking the longest is enough.
            scorable_indices = scorable_indices[
                self.counters.holds(self.contexts.keys(events)[-1])
            ]
        for start in range(0, len(scorable_indices), _EVENTS_PER_BATCH):
            batch_indices = scorable_indices[start : start + _EVENTS_PER_BATCH]
            keys, partial_byte, bit = self.contexts.decisions(events[batch_indices])
            costs = self.mixer.code(
                _bit_counts(keys, self.counters, joined_counters), partial_byte, bit
            )
            bits[batch_indices] = costs.reshape(-1, 8).sum(axis=1)
        return bits

    def deferred_bits(
        self, deferred_events: DataFrame, scratch: ScratchFolder
    ) -> DataFrame:
        """Add the code length ``bits`` to rows with an ``event`` that a ``TextCoder`` has deferred."""
        model = self.for_tasks()

        def score_events(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                events = batch["event"].to_numpy().view(np.uint64)
                bits = model.event_bits(events, _Counters.from_lists(batch["joined"]))
                yield pa.record_batch({"event": batch["event"], "bits": bits})

        events = scratch.store(deferred_events.select("event").distinct())
        events = _join_overflow_counters(
            events, self.contexts, self.counters, self.overflow
        )
        return deferred_events.join(
            scratch.store(events.mapInArrow(score_events, "event long, bits double")),
            "event",
        )

    def text_bits(self, utf8: Column) -> Column:
        """Return each text's code length, including its end marker. Requires a model with no overflow."""
        if not self.complete:
            raise ValueError("A model of this size needs a join: use score_documents")

        @F.arrow_udf("double")
        def code_length(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(pa.array, map(TextCoder(self).bits, batches))

        return code_length(utf8)


class TextCoder:
    """Scores texts within one task. Most events recur, so recent results are cached in a hash table."""

    def __init__(self, model: ContextMixingModel):
        self._model = model
        self._events = np.full(1 << _CACHE_BITS, 2**64 - 1, np.uint64)
        self._costs = np.zeros(1 << _CACHE_BITS)

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each UTF-8 text's code length with its end marker, or NaN if it needs overflow counters."""
        totals, deferred = self.code(texts)
        return np.where(deferred.value_lengths().to_numpy() > 0, np.nan, totals)

    def code(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return each text's code length over locally scorable events, and a list of its deferred events."""
        totals = np.zeros(len(texts))
        deferred_counts = np.zeros(len(texts), np.int64)
        deferred = [np.zeros(0, np.int64)]
        for rows in slices(texts, _TEXT_BYTES_PER_BATCH):
            events, offsets = self._model.contexts.events(texts[rows])
            slots = (events * GOLDEN_RATIO_64 >> 64 - _CACHE_BITS).view(np.int64)
            costs = self._costs[slots]
            misses = np.flatnonzero(self._events[slots] != events)
            uncached_events, inverse = np.unique(events[misses], return_inverse=True)
            costs[misses] = self._model.event_bits(uncached_events)[inverse]
            self._events[slots[misses]], self._costs[slots[misses]] = (
                events[misses],
                costs[misses],
            )
            if (is_deferred := np.isnan(costs)).any():
                costs[is_deferred], deferred_counts[rows] = 0, np.add.reduceat(
                    is_deferred, offsets, dtype=np.int64
                )
                deferred.append(events[is_deferred].view(np.int64))
            totals[rows] = np.add.reduceat(costs, offsets)
        return totals, pa.ListArray.from_arrays(
            np.cumsum([0, *deferred_counts]), np.concatenate(deferred)
        )


def train_context_mixing(
    docs: DataFrame, contexts: ContextConfig = ContextConfig()
) -> ContextMixingModel:
    """Train on every byte of every row. With empty input, the model assigns about eight bits per byte."""
    with scratch_workspace(docs.sparkSession) as scratch:
        texts = documents(docs).select("utf8")
        events = texts.mapInArrow(
            partial(_count_events, contexts=contexts), "event long, n long"
        )
        events = scratch.store(aggregate(events, ["event"], n=F.sum("n")))
        counters, overflow = _build_context_counters(events, contexts, scratch)
        mixer = _train_mixer(events, contexts, counters, overflow)
        return ContextMixingModel(
            contexts, counters, mixer, overflow, complete=overflow is None
        )


def _count_events(
    batches: Iterable[pa.RecordBatch], contexts: ContextConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        events = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for rows in slices(batch["utf8"], _TEXT_BYTES_PER_BATCH):
            slice_events, slice_counts = np.unique(
                contexts.events(batch["utf8"][rows])[0], return_counts=True
            )
            events, counts = sum_by_key(
                np.concatenate([events, slice_events]),
                np.concatenate([counts, slice_counts]),
            )
        yield pa.record_batch({"event": events.view(np.int64), "n": counts})


def _build_context_counters(
    events: DataFrame, contexts: ContextConfig, scratch: ScratchFolder
) -> tuple[_Counters, DataFrame | None]:
    """Return the most frequent contexts' counters and, if needed, an overflow table keyed by ``context``."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = contexts.keys(batch["event"].to_numpy())
            keys, counts = sum_by_key(
                keys.ravel(), np.tile(batch["n"].to_numpy(), len(keys))
            )
            yield pa.record_batch({"key": keys, "n": counts})

    def collect_counters(df: DataFrame) -> _Counters:
        table = df.toArrow()
        return _Counters(table["key"].to_numpy(), table["n"].to_numpy())

    max_counters = 1 << contexts.table_bits
    counters = scratch.store(
        aggregate(
            events.mapInArrow(count_keys, "key long, n long"), ["key"], n=F.sum("n")
        )
    )
    if counters.count() <= max_counters:
        return collect_counters(counters), None

    counters = counters.withColumn("context", F.shiftright("key", 8))
    grouped = aggregate(
        counters,
        ["context"],
        seen=F.sum("n"),
        counters=F.collect_list(F.struct("key", "n")),
    )
    grouped = scratch.store(grouped)
    # Safe to collect: the number of distinct frequencies grows at most as the square root of the corpus size.
    histogram = aggregate(grouped, ["seen"], size=F.sum(F.size("counters"))).toArrow()
    histogram = histogram.sort_by([("seen", "descending")])
    overflow_frequencies = histogram["seen"].to_numpy()[
        np.cumsum(histogram["size"].to_numpy()) > max_counters
    ]
    is_frequent = F.col("seen") > int(overflow_frequencies[0])
    overflow = materialize(grouped.filter(~is_frequent).drop("seen"))
    return (
        collect_counters(grouped.filter(is_frequent).select(F.inline("counters"))),
        overflow,
    )


def _join_overflow_counters(
    events: DataFrame, contexts: ContextConfig, counters: _Counters, overflow: DataFrame
) -> DataFrame:
    """Add overflow counters to distinct events as ``joined``. Frequent contexts are filtered out first."""

    def find_missing_contexts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = contexts.keys(batch["event"].to_numpy())
            is_missing = ~counters.holds(keys)
            lookup_events = batch["event"].take(np.nonzero(is_missing)[1])
            yield pa.record_batch(
                {"event": lookup_events, "context": keys[is_missing] >> 8}
            )

    matches = (
        events.select("event")
        .mapInArrow(find_missing_contexts, "event long, context long")
        .join(overflow, "context")
    )
    event_counters = aggregate(
        matches, ["event"], joined=F.flatten(F.collect_list("counters"))
    )
    return events.join(event_counters, "event", "left").withColumn(
        "joined", F.coalesce("joined", F.array())
    )


def _bit_counts(
    keys: np.ndarray, counters: _Counters, joined_counters: _Counters | None
) -> np.ndarray:
    counts = counters.bit_counts(keys)
    return (
        counts if joined_counters is None else counts + joined_counters.bit_counts(keys)
    )


def _train_mixer(
    events: DataFrame,
    contexts: ContextConfig,
    counters: _Counters,
    overflow: DataFrame | None,
) -> _Mixer:
    mixer = _Mixer(contexts.order + 1)
    corpus_stats = collect_metrics(events, events=F.count("*"), size=F.sum("n"))
    if not corpus_stats.events:
        return mixer
    if overflow is not None:
        events = _join_overflow_counters(events, contexts, counters, overflow)

    # Split frequent events into chunks of the mean frequency, so every lane gets a representative sample.
    chunk_size = math.ceil(corpus_stats.size / corpus_stats.events)
    num_lanes = math.ceil(2 * corpus_stats.events / _EVENTS_PER_LANE)
    block_size = _PIECES_PER_ARRAY * chunk_size
    blocks = events.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("n") - 1, F.lit(block_size)))
    )
    block_end = F.least(F.col("block") + block_size, F.col("n")) - 1
    chunks = project(
        blocks.withColumn(
            "dealt", F.explode(F.sequence("block", block_end, F.lit(chunk_size)))
        ),
        lane=F.pmod(F.xxhash64("event", "dealt"), F.lit(num_lanes)),
        event="event",
        n=F.least(F.col("n") - F.col("dealt"), F.lit(chunk_size)),
        **({} if overflow is None else {"joined": "joined"}),
    )

    def train_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by([("event", "ascending"), ("n", "ascending")])
        lane_events = lane["event"].to_numpy().view(np.uint64)
        sample_weights = lane["n"].to_numpy()
        joined_counters = None
        if "joined" in lane.column_names:
            joined_counters = _Counters.from_lists(lane["joined"].combine_chunks())
        permutation = np.random.default_rng(0).permutation(len(lane))
        lane_mixer = _Mixer(contexts.order + 1)
        for batch_indices in np.array_split(
            permutation, math.ceil(len(permutation) / _EVENTS_PER_UPDATE)
        ):
            keys, partial_byte, bit = contexts.decisions(lane_events[batch_indices])
            # Leave-one-out: the counters already include this bit, so subtract it to simulate unseen text.
            loo_counts = (
                _bit_counts(keys, counters, joined_counters)
                - np.eye(2, dtype=np.float32)[bit]
            )
            lane_mixer.code(
                loo_counts,
                partial_byte,
                bit,
                learn=np.repeat(sample_weights[batch_indices], 8),
            )
        state = np.concatenate(
            [
                lane_mixer.weights.ravel() * sample_weights.sum() / corpus_stats.size,
                lane_mixer.ones,
                lane_mixer.mass,
            ]
        )
        return pa.table({"place": np.flatnonzero(state), "value": state[state != 0]})

    lane_states = chunks.groupBy("lane").applyInArrow(
        train_lane, "place long, value double"
    )
    state_sums = aggregate(lane_states, ["place"], value=F.sum("value")).toArrow()
    state = np.zeros(mixer.weights.size + 2 * len(mixer.mass))
    state[state_sums["place"].to_numpy()] = state_sums["value"].to_numpy()
    mixer.weights.flat, mixer.ones, mixer.mass = np.split(
        state, [mixer.weights.size, -len(mixer.mass)]
    )
    return mixer


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
