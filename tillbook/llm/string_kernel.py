"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and a support vector machine using it.

The similarity of two words depends on the letter subsequences they share, contiguous or not. Each skipped
letter multiplies a subsequence's weight by ``decay``. Inserting letters into a word preserves all its
subsequences.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd

from tillbook.llm.words import Spans, to_code_points

_WORDS_PER_BATCH = 128
_SCREENING_BATCH_SIZE = 256
_MAX_ENUMERATED_SUBSEQUENCES = 1 << 20
_UPPER_BOUND_STEPS = 256
_UPPER_BOUND_GAPS = 16
_NUM_CLUSTERS = 32
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel parameters. Subsequences have ``length`` characters, and words are padded with a space each side.

    The kernel is normalised and raised to the power ``degree`` to separate similar words from dissimilar ones.
    """

    length: int = 2
    decay: float = 0.9
    degree: int = 12


class _Block(NamedTuple):
    """A batch of equal-length words, one per column, with their indices, ``subsequences`` and ``norms``.

    Subsequence ids start at 1, and 0 marks one that no landmark has. ``gaps`` counts the letters each skips.
    """

    rows: np.ndarray
    subsequences: np.ndarray
    gaps: np.ndarray
    norms: np.ndarray

    def select(self, mask: np.ndarray) -> "_Block":
        return _Block(
            self.rows[mask],
            self.subsequences.compress(mask, 1),
            self.gaps,
            self.norms[mask],
        )


class _KernelUpperBound:
    """An upper bound on the weighted sum of kernel values, for landmarks with positive weights.

    Each cluster is represented by its landmarks' total weight and their maximum profile value per subsequence.
    Values are quantised by rounding up to small integers, which are fast to sum.
    """

    def __init__(
        self,
        profiles: np.ndarray,
        weights: np.ndarray,
        cluster_ids: np.ndarray,
        kernel: SubsequenceKernel,
    ):
        self._weights = np.bincount(cluster_ids, weights)
        self._degree = kernel.degree
        max_profiles = np.zeros((len(profiles) + 1, len(self._weights)))
        np.maximum.at(max_profiles[1:].T, cluster_ids, profiles.T * _UPPER_BOUND_STEPS)
        decays = kernel.decay ** np.arange(_UPPER_BOUND_GAPS)
        self._shares = np.concatenate(
            [np.ceil(max_profiles * decay).astype(np.uint16) for decay in decays]
        )
        self._first_of_gap = np.arange(_UPPER_BOUND_GAPS) * len(max_profiles)

    def of(self, block: _Block) -> np.ndarray:
        indices = (
            block.subsequences
            + self._first_of_gap.take(block.gaps, mode="clip")[:, None]
        )
        sum_dtype = np.min_scalar_type(len(indices) * (_UPPER_BOUND_STEPS + 1))
        dot_products = np.add.reduce(
            self._shares.take(indices, axis=0), dtype=sum_dtype
        )
        # The 0.999 factor more than compensates for rounding error in single-precision norms.
        cosines = (
            dot_products
            / (block.norms.astype(np.float64) * _UPPER_BOUND_STEPS * 0.999)[:, None]
        )
        return _integer_power(cosines, self._degree) @ self._weights


class Landmarks:
    """Computes the kernel between arbitrary words and fixed landmark words from their shared subsequences."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel):
        self.words, self._kernel = list(words), kernel
        alphabet = np.unique(to_code_points(" " + "".join(words)))
        # Letters outside the landmark alphabet all map to the last digit.
        self._base = len(alphabet) + 1
        self._digits = np.full(alphabet[-1] + 2, len(alphabet))
        self._digits[alphabet] = np.arange(len(alphabet))
        codes = [
            self._numbers(letters) for _, letters in self._by_size(Spans.of(words))
        ]
        self._known = pd.Index(
            sorted({code for block in codes for code in block.flat}), np.int64
        )
        num_codes = self._base**kernel.length
        self._listed = None
        if num_codes <= _MAX_ENUMERATED_SUBSEQUENCES:
            self._listed = self._subsequences(np.arange(num_codes))
        self._profiles = np.zeros((len(self._known), len(words)))
        for block in self._expand(Spans.of(words)):
            self._profiles[:, block.rows] = self._profile(block).T

    def weighted_sums(self, words: Sequence[str], weights: np.ndarray) -> np.ndarray:
        """Multiply each word's kernel values by a weight vector or matrix with one row per landmark."""
        sums = np.zeros((len(words), *weights.shape[1:]), weights.dtype)
        for block in self._expand(Spans.of(words)):
            cosines = self._profile(block) @ self._profiles
            sums[block.rows] = (
                _integer_power(cosines, self._kernel.degree).astype(weights.dtype)
                @ weights
            )
        return sums

    def screen(
        self, weights: np.ndarray, threshold: float
    ) -> Callable[[Spans], np.ndarray]:
        """Build a cheap prefilter for words whose ``weighted_sums`` exceed the threshold.

        It has no false negatives and few false positives. Kernel values are non-negative, so the landmarks
        with positive weights give an upper bound. The bound is computed first over clusters of similar
        landmarks, and then over individual landmarks for the remaining candidates.
        """
        profiles, weights = self._profiles[:, weights > 0], weights[weights > 0]
        clusterings = _cluster_landmarks(profiles, _NUM_CLUSTERS), np.arange(
            len(weights)
        )
        upper_bounds = [
            _KernelUpperBound(profiles, weights, cluster_ids, self._kernel)
            for cluster_ids in clusterings
        ]

        def may_exceed(words: Spans) -> np.ndarray:
            is_candidate = np.zeros(len(words.starts), bool)
            for block in self._expand(words, _SCREENING_BATCH_SIZE, np.float32):
                for upper_bound in upper_bounds:
                    block = block.select(upper_bound.of(block) > threshold)
                is_candidate[block.rows] = True
            return is_candidate

        return may_exceed

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping kernel values to Nyström features, whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.weighted_sums(self.words, np.eye(len(self.words)))
        )
        return eigenvectors[:, eigenvalues > 1e-5] / np.sqrt(
            eigenvalues[eigenvalues > 1e-5]
        )

    def _expand(
        self, words: Spans, batch_size: int = _WORDS_PER_BATCH, dtype: type = float
    ) -> Iterator[_Block]:
        for rows, letters in self._by_size(words, batch_size):
            gaps = _subsequence_indices(len(letters), self._kernel.length)[1]
            norms = np.sqrt(self._self_similarity(letters, dtype))
            yield _Block(rows, self._subsequences(self._numbers(letters)), gaps, norms)

    def _by_size(
        self, words: Spans, batch_size: int = _WORDS_PER_BATCH
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of equal-length words as their indices and one space-padded column of letters each."""
        sizes = words.ends - words.starts + 2
        for size in np.unique(sizes[sizes >= self._kernel.length]).tolist():
            word_indices = np.flatnonzero(sizes == size)
            for rows in np.array_split(
                word_indices, math.ceil(len(word_indices) / batch_size)
            ):
                letters = np.full((size, len(rows)), ord(" "), np.uint32)
                letters[1:-1] = words.letters.take(
                    words.starts[rows] + np.arange(size - 2)[:, None]
                )
                yield rows, letters

    def _numbers(self, letters: np.ndarray) -> np.ndarray:
        """Encode each subsequence of each column as an integer with one digit per letter."""
        digits = self._digits.take(letters, mode="clip")
        indices = _subsequence_indices(len(letters), self._kernel.length)[0]
        return reduce(
            np.add,
            (
                (digits * self._base**n).take(positions, axis=0)
                for n, positions in enumerate(indices)
            ),
        )

    def _subsequences(self, codes: np.ndarray) -> np.ndarray:
        if self._listed is not None:
            return self._listed.take(codes)
        return self._known.get_indexer(codes.ravel()).reshape(codes.shape) + 1

    def _profile(self, block: _Block) -> np.ndarray:
        """Return each word's total normalised weight for every subsequence that occurs in a landmark."""
        num_rows = len(block.rows)
        num_cols = len(self._known) + 1
        flat_indices = block.subsequences + num_cols * np.arange(num_rows)
        weights = (self._kernel.decay**block.gaps)[:, None] / block.norms
        return np.bincount(
            flat_indices.ravel(), weights.ravel(), num_rows * num_cols
        ).reshape(num_rows, num_cols)[:, 1:]

    def _self_similarity(self, letters: np.ndarray, dtype: type) -> np.ndarray:
        """Compute each column's unnormalised kernel with itself by dynamic programming over matching letters."""
        decays = _decay_matrix(len(letters), self._kernel.decay).astype(dtype)
        partial_sums = matches = (letters[:, None] == letters).astype(dtype)
        for _ in range(self._kernel.length - 1):
            partial_sums = matches * (decays @ (decays @ partial_sums).swapaxes(0, 1))
        return partial_sums.sum(axis=(0, 1))


def _cluster_landmarks(profiles: np.ndarray, num_clusters: int) -> np.ndarray:
    """Cluster landmarks by farthest-first traversal: each new centre is the least similar to earlier ones."""
    cosines = profiles.T @ profiles
    cluster_ids = np.zeros(len(cosines), np.int64)
    max_similarity = np.full(len(cosines), -1.0)
    for cluster_id in range(min(num_clusters, len(cosines))):
        centre_similarity = cosines[max_similarity.argmin()]
        cluster_ids[centre_similarity > max_similarity] = cluster_id
        max_similarity = np.maximum(max_similarity, centre_similarity)
    return cluster_ids


@cache
def _subsequence_indices(size: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return every combination of ``length`` positions in a word, one per column, and how many each skips."""
    indices = np.array(list(combinations(range(size), length))).T
    return indices, indices[-1] - indices[0] - (length - 1)


@cache
def _decay_matrix(size: int, decay: float) -> np.ndarray:
    """Return the gap decay weight between each position in a word and each earlier position."""
    gaps = np.subtract.outer(*[np.arange(size)] * 2) - 1
    return np.where(gaps >= 0, decay**gaps, 0)


def _integer_power(values: np.ndarray, degree: int) -> np.ndarray:
    """Raise to an integer power by repeated squaring, which is many times faster than the general routine."""
    if degree == 1:
        return values
    return (
        _integer_power(values, degree - 1) * values
        if degree % 2
        else _integer_power(values * values, degree // 2)
    )


def fit_svm(
    features: np.ndarray, is_positive: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM and return its weights and bias.

    Minimises the squared hinge loss with Newton's method (Chapelle, 2007).
    """
    labels = np.where(is_positive, 1.0, -1.0)
    penalty = np.append(np.ones(features.shape[1]), 1e-6)

    def compute_slack(params: np.ndarray) -> np.ndarray:
        return np.maximum(
            1 - labels * (features @ params[:-1].astype(features.dtype) + params[-1]), 0
        )

    def compute_loss(params: np.ndarray) -> float:
        return penalty @ params**2 + costs @ compute_slack(params) ** 2

    params = np.zeros(len(penalty))
    for _ in range(_NEWTON_STEPS):
        hessian = np.diag(penalty)
        rhs = np.zeros(len(penalty))
        support_indices = np.flatnonzero(compute_slack(params))
        for rows in np.array_split(support_indices, len(support_indices) // 4096 + 1):
            block = np.column_stack([features[rows], np.ones(len(rows))])
            hessian += block.T @ (block * costs[rows, None])
            rhs += (costs * labels)[rows] @ block
        step, previous_loss = np.linalg.solve(hessian, rhs) - params, compute_loss(
            params
        )
        params = min(
            (params + step / 2**halvings for halvings in range(6)), key=compute_loss
        )
        if previous_loss - compute_loss(params) < 1e-5 * previous_loss:
            break
    return params[:-1], float(params[-1])
