"""Vectorised tokenisation helpers that avoid allocating a Python object per word."""

import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import GOLDEN_RATIO_64

# The first four Unicode planes contain every letter and digit.
_CODE_POINTS = 0x40000


class Spans(NamedTuple):
    """Words stored as offsets (``starts`` and exclusive ``ends``) into the code point array ``letters``."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> "Spans":
        """Build spans by concatenating the words."""
        offsets = np.cumsum([0, *map(len, words)])
        return cls(to_code_points("".join(words)), offsets[:-1], offsets[1:])

    def select(self, rows: np.ndarray) -> "Spans":
        """Select words by index or boolean mask."""
        return Spans(self.letters, self.starts[rows], self.ends[rows])

    def spellings(self) -> list[str]:
        """Return the words as strings."""
        text = self.letters.tobytes().decode("utf-32-le")
        return [
            text[start:end]
            for start, end in zip(self.starts.tolist(), self.ends.tolist())
        ]


def build_case_folding_table(digits: bool) -> np.ndarray:
    """Build a lookup table mapping letters, combining marks and optionally digits to lowercase, and the rest to 0."""
    categories = "LMN" if digits else "LM"
    characters = map(chr, range(_CODE_POINTS))
    folded = [
        ord(c.lower()[0]) if unicodedata.category(c)[0] in categories else 0
        for c in characters
    ]
    return np.array(folded, np.uint32)


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def concat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate UTF-8 texts with a newline after each, and return the code points and text offsets."""
    decoded = [text.decode(errors="replace") + "\n" for text in texts.to_pylist()]
    return to_code_points("".join(decoded)), np.cumsum([0, *map(len, decoded)])


def hash_spans(
    code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span using prefix sums."""
    sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(
        _powers(int(GOLDEN_RATIO_64), len(code_points)) * code_points, out=sums[1:]
    )
    return (sums[ends] - sums[starts]) * _powers(
        pow(int(GOLDEN_RATIO_64), -1, 2**64), len(code_points)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)
