"""A BM25 inverted index with block-max WAND search (Ding and Suel, 2011).

Scores are normalized by each item's score against its own text, so one threshold works for short and long
items. Queries traverse the index in vectorized batches, with one cursor per query term.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from tillbook.llm.arrays import concat_ranges, run_start_mask

_CURSORS_PER_BATCH = 1 << 16


class Bm25Index:
    """Inverted index over items given as arrays of word hashes, in blocks of ``block_items`` item IDs.

    An *entry* holds one term's postings within one block. Entries are ordered by block and then by term,
    and a cursor is an entry index, so sorting cursors orders them by block. A zero-score sentinel entry
    terminates every posting list.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        k1: float = 1.2,
        b: float = 0.75,
        block_items: int = 8,
    ):
        lengths = np.array([len(item) for item in items])
        vocabulary, term_ids = np.unique(np.concatenate(items), return_inverse=True)
        postings = term_ids * len(items) + np.repeat(np.arange(len(items)), lengths)
        postings, term_freq = np.unique(postings, return_counts=True)
        term_ids, item_ids = np.divmod(postings, len(items))

        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = k1 * (1 - b + b * lengths[item_ids] / lengths.mean())
        impact = idf * term_freq * (k1 + 1) / (term_freq + saturation)
        impact /= np.bincount(item_ids, impact)[item_ids]

        entries, entry_ids = np.unique(
            item_ids // block_items * len(vocabulary) + term_ids, return_inverse=True
        )
        entry_block, entry_term = np.divmod(entries, len(vocabulary))
        self._vocabulary = pd.Index(vocabulary)
        self._end = len(entries)
        self._blocks = int(entry_block[-1]) + 1
        self._block = np.append(entry_block, self._blocks)
        self._block_start = np.searchsorted(
            self._block, np.arange(self._blocks + 1)
        ).astype(np.int32)
        self._impacts = np.zeros((len(entries) + 1, block_items))
        self._impacts[entry_ids, item_ids % block_items] = impact
        self._block_max = self._impacts.max(axis=1)

        term_order = np.argsort(entry_term, kind="stable")
        is_term_start = run_start_mask(entry_term[term_order])
        self._first = term_order[is_term_start]
        self._next = np.full(len(entries) + 1, self._end, np.int32)
        self._next[term_order[:-1]] = np.where(
            is_term_start[1:], self._end, term_order[1:]
        )
        term_max = np.maximum.reduceat(
            self._block_max[term_order], np.flatnonzero(is_term_start)
        )
        self._term_max = np.append(term_max[entry_term], 0)

    def terms(self, hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each word hash, or -1 if it is out of vocabulary."""
        return self._vocabulary.get_indexer(hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each (query ID, item ID, score) that meets the threshold, given (query ID, term ID) pairs."""
        pairs = np.sort(query_ids << 32 | term_ids)
        pairs = pairs[run_start_mask(pairs)]
        starts = np.flatnonzero(run_start_mask(pairs >> 32))
        term_counts = np.diff(starts, append=len(pairs))
        # Batch queries with similar term counts to minimize padding.
        pending = np.argsort(-term_counts)
        while len(pending):
            width = term_counts[pending[0]]
            batch, pending = np.split(pending, [max(1, _CURSORS_PER_BATCH // width)])
            cursors = np.full((len(batch), width), self._end, np.int32)
            batch_terms = (
                pairs[concat_ranges(starts[batch], term_counts[batch])] & 0xFFFFFFFF
            )
            cursors[np.arange(width) < term_counts[batch, None]] = self._first[
                batch_terms
            ]
            # Subtract a tolerance so that rounding error cannot exclude a score equal to the threshold.
            yield from self._traverse(
                pairs[starts[batch]] >> 32, cursors, threshold - 1e-9
            )

    def _traverse(
        self, query_ids: np.ndarray, cursors: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        while len(query_ids):
            # The pivot is the first cursor at which the cumulative term upper bounds reach the threshold.
            cursors.sort(axis=1)
            meets_threshold = self._term_max.take(cursors).cumsum(axis=1) >= threshold
            active = meets_threshold[:, -1]
            query_ids = query_ids[active]
            cursors = cursors[active]
            pivot_block = self._block[
                cursors[np.arange(len(cursors)), meets_threshold[active].argmax(axis=1)]
            ]

            # No earlier block can contain a match, so advance lagging cursors to the pivot block.
            flat_cursors = cursors.reshape(-1)
            to_advance = np.flatnonzero(
                cursors < self._block_start[pivot_block + 1, None]
            )
            rows = to_advance // cursors.shape[1]
            entry_ids = flat_cursors[to_advance]
            block_start = self._block_start[pivot_block][rows]
            lagging = np.flatnonzero(entry_ids < block_start)
            while len(lagging):
                entry_ids[lagging] = self._next[entry_ids[lagging]]
                lagging = lagging[entry_ids[lagging] < block_start[lagging]]
            in_block = entry_ids < self._block_start[pivot_block + 1][rows]
            flat_cursors[to_advance] = np.where(
                in_block, self._next[entry_ids], entry_ids
            )
            rows = rows[in_block]
            entry_ids = entry_ids[in_block]

            # Score a block's postings only if the sum of its block-max scores also reaches the threshold.
            is_candidate = (
                np.bincount(rows, self._block_max[entry_ids])[rows] >= threshold
            )
            rows = rows[is_candidate]
            entry_ids = entry_ids[is_candidate]
            row_starts = np.flatnonzero(run_start_mask(rows))
            scores = np.add.reduceat(self._impacts.take(entry_ids, axis=0), row_starts)
            for hit, offset in zip(*np.nonzero(scores >= threshold)):
                query_row = rows[row_starts[hit]]
                item_id = pivot_block[query_row] * scores.shape[1] + offset
                yield int(query_ids[query_row]), int(item_id), float(
                    scores[hit, offset]
                )
