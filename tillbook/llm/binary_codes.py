"""Binary quantization of unit vectors with an error bound (Gao and Long, "RaBitQ", 2024).

Each vector is randomly rotated and encoded as one sign bit per dimension, plus a correction factor: the
inner product of the vector and its code. A query's inner product with the code, divided by that factor,
is an unbiased estimate of its inner product with the vector.
"""

import math

import numpy as np


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in float64, rescaling first to avoid overflow and underflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Quantiser:
    """RaBitQ encoder for a given dimensionality. The rotation is seeded, so it is identical in every task."""

    def __init__(self, dimension: int, seed: int):
        self.bits = 64 * math.ceil(dimension / 64)
        q, r = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((self.bits, dimension))
        )
        self._rotation = (q * np.sign(np.diag(r))).T.astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the binary codes, packed as rows of 64-bit words, and their correction factors."""
        rotated = self._rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1).view(np.int64), np.abs(rotated).sum(
            1
        ) / math.sqrt(self.bits)

    def estimate(
        self, queries: np.ndarray, codes: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        """Estimate the inner product of each unit query (rows) with each encoded vector (columns)."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        return (
            self._rotate(queries)
            @ (signs / (factors[:, None] * math.sqrt(self.bits))).T
        )

    def error_bound(
        self, factors: np.ndarray, min_cosine: float, deviations: float
    ) -> np.ndarray:
        """Return each code's error bound at ``deviations`` standard deviations, for similarity >= ``min_cosine``."""
        variance = (
            (1 - min_cosine**2) * np.maximum(1 / factors**2 - 1, 0) / (self.bits - 1)
        )
        # The constant allows for float32 rounding error.
        return deviations * np.sqrt(variance) + 1e-4

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors.astype(np.float32) @ self._rotation
