"""Split texts into sentences of normalised words, undoing common word obfuscations."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.llm.arrays import concat_ranges, run_start_mask, find_true_runs
from tillbook.llm.words import (
    Spans,
    build_case_folding_table,
    concat_code_points,
    hash_spans,
)

# Longer words and sentences are split into chunks of these sizes.
_MAX_WORD_LETTERS = 24
_MAX_SENTENCE_WORDS = 24
_MIN_SPACED_LETTERS = 4


class Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    ``spellings`` is the vocabulary and ``words`` is the token sequence as indices into it. For each sentence,
    ``starts`` holds its offset in ``words`` and ``texts`` the index of its source text.
    """

    spellings: list[str]
    words: np.ndarray
    starts: np.ndarray
    texts: np.ndarray


class AlternativeSegmentations(NamedTuple):
    """Alternative tokenisations of the same letters.

    ``words`` holds indices into ``distinct``. Each one covers the original words ``first`` to ``last``.
    """

    distinct: Spans
    words: np.ndarray
    first: np.ndarray
    last: np.ndarray


class SentenceSplitter:
    """Tokenises on whitespace and keeps only letters, so ``i.d.i.o.t`` becomes ``idiot``.

    Four or more consecutive single letters are also joined into one word. A sentence ends at a newline, or
    at a word that ends in a full stop, a question mark or an exclamation mark.
    """

    def __init__(self) -> None:
        self._folding = build_case_folding_table(digits=False)
        self._is_space = np.array(
            [chr(code_point).isspace() for code_point in range(0x3002)]
        )

    def split(self, texts: pa.Array) -> Sentences:
        """Split UTF-8 texts into sentences, recording the first word and source text of each."""
        return self._split(texts)[0]

    def split_with_readings(
        self, texts: pa.Array
    ) -> tuple[Sentences, AlternativeSegmentations]:
        """Return the sentences and their alternative segmentations.

        The alternatives split words at their punctuation and join adjacent tokens within a sentence.
        """
        sentences, letters, char_positions, word_starts = self._split(texts)
        letter_indices = np.flatnonzero(letters)
        letters = letters[letter_indices]
        word_starts = np.searchsorted(letter_indices, word_starts)
        is_part_start = run_start_mask(
            char_positions[letter_indices] - np.arange(len(letter_indices))
        )
        is_part_start[word_starts] = True
        word_bounds = np.append(word_starts, len(letter_indices))
        part_bounds = np.append(np.flatnonzero(is_part_start), len(letter_indices))
        is_word_bound = np.isin(part_bounds, word_bounds)
        is_subword = ~(is_word_bound[:-1] & is_word_bound[1:])
        is_subword_pair = ~(is_word_bound[:-2] & is_word_bound[2:])
        starts = np.concatenate(
            [
                word_bounds[:-2],
                part_bounds[:-1][is_subword],
                part_bounds[:-2][is_subword_pair],
            ]
        )
        ends = np.concatenate(
            [
                word_bounds[2:],
                part_bounds[1:][is_subword],
                part_bounds[2:][is_subword_pair],
            ]
        )
        word_ranges = np.searchsorted(word_starts, [starts, ends - 1], "right") - 1
        same_sentence = np.equal(
            *np.searchsorted(sentences.starts, word_ranges, "right")
        )
        return sentences, AlternativeSegmentations(
            *_deduplicate_spellings(
                letters, starts[same_sentence], ends[same_sentence]
            ),
            *word_ranges[:, same_sentence]
        )

    def _split(
        self, texts: pa.Array
    ) -> tuple[Sentences, np.ndarray, np.ndarray, np.ndarray]:
        """Return the sentences, the kept letters and spaces, their source positions, and the word starts."""
        code_points, offsets = concat_code_points(texts)
        folded = self._folding.take(code_points, mode="clip")
        is_space = self._is_space.take(code_points, mode="clip")
        is_terminator = (
            (code_points == ord("."))
            | (code_points == ord("!"))
            | (code_points == ord("?"))
        )
        is_sentence_break = (code_points == ord("\n")) | is_space & np.roll(
            is_terminator, 1
        )

        char_positions = np.flatnonzero(is_space | (folded != 0))
        is_space_after_letter = (code_points == ord(" ")) & np.roll(folded != 0, 1)
        char_positions = np.delete(
            char_positions,
            _find_intraword_spaces(
                folded[char_positions], is_space_after_letter[char_positions]
            ),
        )
        letters = folded[char_positions]
        starts, ends = find_true_runs(letters != 0)
        chunk_counts = (ends - starts - 1) // _MAX_WORD_LETTERS + 1
        if len(chunk_counts) and chunk_counts.max() > 1:
            starts = np.repeat(
                starts, chunk_counts
            ) + _MAX_WORD_LETTERS * concat_ranges(
                np.zeros_like(chunk_counts), chunk_counts
            )
            ends = np.minimum(starts + _MAX_WORD_LETTERS, np.repeat(ends, chunk_counts))

        vocabulary, word_ids = _deduplicate_spellings(letters, starts, ends)
        sentence_starts = np.flatnonzero(
            run_start_mask(
                np.cumsum(is_sentence_break, dtype=np.int32)[char_positions[starts]]
            )
        )
        index_in_sentence = concat_ranges(
            np.zeros_like(sentence_starts),
            np.diff(sentence_starts, append=len(word_ids)),
        )
        sentence_starts = np.flatnonzero(index_in_sentence % _MAX_SENTENCE_WORDS == 0)
        text_indices = (
            np.searchsorted(offsets, char_positions[starts[sentence_starts]], "right")
            - 1
        )
        return (
            Sentences(vocabulary.spellings(), word_ids, sentence_starts, text_indices),
            letters,
            char_positions,
            starts,
        )


def _deduplicate_spellings(
    letters: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[Spans, np.ndarray]:
    """Return the first span of each distinct spelling, and each input span's index into those."""
    word_ids = pd.factorize(hash_spans(letters, starts, ends))[0]
    first_indices = np.flatnonzero(run_start_mask(np.maximum.accumulate(word_ids)))
    return Spans(letters, starts[first_indices], ends[first_indices]), word_ids


def _find_intraword_spaces(
    letters: np.ndarray, is_space_after_letter: np.ndarray
) -> np.ndarray:
    """Return the positions of the spaces inside words that are spelled out letter by letter."""
    starts, ends = find_true_runs(letters != 0)
    is_single_letter = ends - starts == 1
    one_space_apart = (starts[1:] == ends[:-1] + 1) & is_space_after_letter[ends[:-1]]
    first, last = find_true_runs(
        is_single_letter[:-1] & is_single_letter[1:] & one_space_apart
    )
    is_spelled_out = last - first + 1 >= _MIN_SPACED_LETTERS
    return ends[concat_ranges(first[is_spelled_out], (last - first)[is_spelled_out])]
