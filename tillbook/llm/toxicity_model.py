"""Sentence-level toxicity classifier: a string-kernel SVM with a Nystroem approximation.

The kernel between two sentences is the sum of the subsequence kernel over their words. A sentence's margin is
therefore a sum of word scores, and each task scores a distinct word only once. A text is scored from its two
highest sentence margins, which Platt scaling (Platt, 1999) converts to a probability.

An insult can be obfuscated by splitting it with a space or attaching it to a neighbour with punctuation. The
kernel therefore also scores alternative tokenisations ("readings"): adjacent words merged and single words
split. A reading can replace a word's score if it is toxic on its own. Readings rarely repeat, so they are
pruned with an upper bound before the exact kernel is computed.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.llm.arrays import concat_ranges, run_start_mask, slices
from tillbook.llm.sentences import Sentences, SentenceSplitter
from tillbook.llm.string_kernel import SubsequenceKernel, Landmarks, fit_svm

_TEXT_BYTES_PER_BATCH = 1 << 20
_WORD_CACHE_SIZE = 400_000
_SENTENCES_PER_BATCH = 16_384
_MISSPELLINGS_PER_WORD = 24
_STEM_LENGTHS = (5, 7)
_MAX_OCCURRENCES_PER_TEXT = 2
_TOP_K_SENTENCES = 2
_SATURATION = 4.0
# Target margins for training: the upper bound for clean sentences and the lower bound for toxic ones.
_CLEAN, _TOXIC = -1.0, 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: one weight per landmark, a bias, and the probability calibration coefficients."""

    splitter: SentenceSplitter
    landmarks: Landmarks
    weights: np.ndarray
    bias: float
    calibration: np.ndarray

    def probabilities(self, batches: Iterable[pa.Array]) -> Iterator[np.ndarray]:
        """Yield an array of toxicity probabilities for each batch of UTF-8 texts."""
        word_cache, reading_cache = {}, {}
        for texts in batches:
            yield _sigmoid(
                self.evidence(texts, word_cache, reading_cache) @ self.calibration
            )

    def evidence(
        self, texts: pa.Array, word_cache: dict, reading_cache: dict
    ) -> np.ndarray:
        """Return each text's calibration features. The caches map tokens to scores and are updated in place."""
        features = np.zeros((len(texts), len(self.calibration)))
        may_be_toxic = self.landmarks.screen(self.weights, -self.bias)
        for batch in slices(texts, _TEXT_BYTES_PER_BATCH):
            sentences, readings = self.splitter.split_with_readings(texts[batch])
            scores = self._values(sentences.spellings, word_cache)[sentences.words]
            candidates = may_be_toxic(readings.distinct)
            reading_scores = np.full(len(candidates), -np.inf)
            reading_scores[candidates] = self._values(
                readings.distinct.select(candidates).spellings(), reading_cache
            )
            reading_scores = reading_scores[readings.words]
            # Apply a reading only to the higher-scoring of its words to avoid double-counting an insult.
            target_idx = np.where(
                scores[readings.first] > scores[readings.last],
                readings.first,
                readings.last,
            )
            is_toxic = reading_scores + self.bias > 0
            np.maximum.at(scores, target_idx[is_toxic], reading_scores[is_toxic])
            features[batch] = _compute_calibration_features(
                scores, self.bias, sentences, batch.stop - batch.start
            )
        return features

    def _values(self, words: list[str], cache: dict) -> np.ndarray:
        if len(cache) > _WORD_CACHE_SIZE:
            cache.clear()
        uncached = [word for word in words if word not in cache]
        cache.update(
            zip(uncached, self.landmarks.weighted_sums(uncached, self.weights).tolist())
        )
        return np.fromiter(map(cache.get, words), np.float64)


def fit_toxicity_model(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    kernel: SubsequenceKernel,
    num_landmarks: int,
    cost: float,
) -> ToxicityModel:
    """Fit the model on a sample. ``sample_weights`` is the number of labelled texts each sampled text represents.

    Labels are per text, but most sentences in a toxic text are harmless, so sentence labels are derived first.
    Every sentence in a clean text is negative. In a toxic text, a sentence is positive if it contains a word
    significantly associated with the label or, failing that, the word with the text's highest toxicity rate.
    The remaining sentences are left unlabelled.
    """
    splitter = SentenceSplitter()
    sentences = _split_texts(splitter, texts)
    in_toxic_text = is_toxic[sentences.texts]
    model = ToxicityModel(
        splitter, Landmarks([], kernel), np.zeros(0), _CLEAN, np.zeros(2)
    )
    if in_toxic_text.any() and not in_toxic_text.all():
        toxic_rates, is_significant, clean_counts = _compute_word_statistics(
            sentences, in_toxic_text
        )
        max_rates = np.maximum.reduceat(toxic_rates[sentences.words], sentences.starts)
        sort_order = np.lexsort((-max_rates, sentences.texts))
        is_positive = np.logical_or.reduceat(
            is_significant[sentences.words], sentences.starts
        )
        is_positive[sort_order[run_start_mask(sentences.texts[sort_order])]] = True
        labelled_ids = np.flatnonzero(is_positive | ~in_toxic_text)

        landmarks = _choose_landmarks(
            sentences.spellings,
            toxic_rates,
            is_significant,
            clean_counts,
            kernel,
            num_landmarks,
        )
        whitening = landmarks.whitening().astype(np.float32)
        misspellings = _generate_misspellings(
            [sentences.spellings[i] for i in np.flatnonzero(is_significant)]
        )
        features = _compute_nystrom_features(
            landmarks, whitening, sentences, labelled_ids, misspellings
        )
        labels = np.concatenate(
            [in_toxic_text[labelled_ids], np.ones(len(misspellings), bool), [False]]
        )
        # Weight the empty sentence as much as all others combined, or one-word insults make short sentences look toxic.
        costs = cost * np.append(np.ones(len(labels) - 1), len(labels))
        weights, bias = fit_svm(features, labels, costs)
        model = replace(
            model, landmarks=landmarks, weights=whitening @ weights, bias=bias
        )
    return replace(
        model,
        calibration=_calibrate(model.evidence(texts, {}, {}), is_toxic, sample_weights),
    )


def _split_texts(splitter: SentenceSplitter, texts: pa.Array) -> Sentences:
    """Split texts into sentences in batches, mapping their words to a shared vocabulary."""
    vocab = {}
    chunks = [np.zeros((3, 0), np.int64)]
    word_offset = 0
    for batch in slices(texts, _TEXT_BYTES_PER_BATCH):
        sentences = splitter.split(texts[batch])
        global_ids = np.array(
            [vocab.setdefault(word, len(vocab)) for word in sentences.spellings],
            np.int64,
        )
        chunks.append(
            (
                global_ids[sentences.words],
                sentences.starts + word_offset,
                sentences.texts + batch.start,
            )
        )
        word_offset += len(sentences.words)
    return Sentences(list(vocab), *map(np.concatenate, zip(*chunks)))


def _compute_word_statistics(
    sentences: Sentences, in_toxic_text: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's smoothed toxicity rate, whether that rate is significant, and its count in clean texts.

    Occurrences are counted once per distinct bigram and capped by document frequency, so neither duplicated
    nor long texts can make their words look toxic. A word absent from clean texts is also scored together with
    all words that share its stem, because each inflected form of an insult may be rare.
    """
    vocab_size = len(sentences.spellings)
    lengths = np.diff(sentences.starts, append=len(sentences.words))
    is_toxic = np.repeat(in_toxic_text, lengths)
    bigrams = sentences.words * vocab_size + np.roll(sentences.words, -1)
    toxic_counts, clean_counts = (
        np.bincount(np.unique(bigrams[mask]) // vocab_size, minlength=vocab_size)
        for mask in (is_toxic, ~is_toxic)
    )
    base_rate = toxic_counts.sum() / (toxic_counts + clean_counts).sum()
    toxic_texts = np.repeat(sentences.texts, lengths)[is_toxic]
    toxic_words = sentences.words[is_toxic]

    def score_groups(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_freq = np.bincount(
            np.unique(toxic_texts * vocab_size + groups[toxic_words]) % vocab_size,
            minlength=vocab_size,
        )
        num_toxic = np.minimum(
            np.bincount(groups, toxic_counts, vocab_size),
            _MAX_OCCURRENCES_PER_TEXT * doc_freq,
        )[groups]
        num_clean = np.bincount(groups, clean_counts)[groups]
        rate = num_toxic / (num_toxic + num_clean)
        log_likelihood_ratio = num_toxic * np.log(np.maximum(rate, 1e-9) / base_rate)
        log_likelihood_ratio += num_clean * np.log(
            np.maximum(1 - rate, 1e-9) / (1 - base_rate)
        )
        group_significant = (log_likelihood_ratio > np.log(vocab_size) - 2) & (
            1 - rate < (1 - base_rate) / 5
        )
        return (num_toxic + 4 * base_rate) / (
            num_toxic + num_clean + 4
        ), group_significant

    toxic_rates, is_significant = score_groups(np.arange(vocab_size))
    for stem_length in _STEM_LENGTHS:
        stem_rates, stem_significant = score_groups(
            pd.factorize(pd.Index(sentences.spellings).str[:stem_length])[0]
        )
        toxic_rates = np.where(
            clean_counts == 0, np.maximum(toxic_rates, stem_rates), toxic_rates
        )
        is_significant |= stem_significant & (clean_counts == 0)
    return toxic_rates, is_significant, clean_counts


def _choose_landmarks(
    vocab: list[str],
    toxic_rates: np.ndarray,
    is_significant: np.ndarray,
    clean_counts: np.ndarray,
    kernel: SubsequenceKernel,
    count: int,
) -> Landmarks:
    """Select landmarks near the decision boundary: the most toxic words and the clean words most similar to them."""
    toxic_ids = np.lexsort((-toxic_rates, ~is_significant))[
        : np.clip(is_significant.sum(), count // 4, count // 2)
    ]
    clean_ids = np.setdiff1d(np.flatnonzero(clean_counts), toxic_ids)
    similarity = Landmarks([vocab[i] for i in toxic_ids], kernel).weighted_sums(
        [vocab[i] for i in clean_ids], np.where(is_significant[toxic_ids], 1.0, 0.5)
    )
    hard_negative_ids = clean_ids[
        np.argsort(-(similarity**2) * np.log1p(clean_counts[clean_ids]), kind="stable")
    ]
    return Landmarks(
        [vocab[i] for i in np.append(toxic_ids, hard_negative_ids)[:count]], kernel
    )


def _generate_misspellings(words: list[str]) -> list[str]:
    """Generate variants with one letter doubled or inserted, to make the model robust to such misspellings."""
    rng, misspellings = np.random.default_rng(0), []
    for word in words:
        for i, position in enumerate(
            rng.integers(1, max(len(word), 2), _MISSPELLINGS_PER_WORD)
        ):
            extra_char = (
                word[position - 1]
                if i % 3 == 0
                else chr(rng.integers(ord("a"), ord("z") + 1))
            )
            misspellings.append(word[:position] + extra_char + word[position:])
    return misspellings


def _compute_nystrom_features(
    landmarks: Landmarks,
    whitening: np.ndarray,
    sentences: Sentences,
    sentence_ids: np.ndarray,
    extra_words: list[str],
) -> np.ndarray:
    """Return Nystroem features for the selected sentences, each extra word and the empty sentence, in that order."""
    features = np.zeros(
        (len(sentence_ids) + len(extra_words) + 1, whitening.shape[1]), np.float32
    )
    features[len(sentence_ids) : -1] = landmarks.weighted_sums(extra_words, whitening)
    all_lengths = np.diff(sentences.starts, append=len(sentences.words))
    for start in range(0, len(sentence_ids), _SENTENCES_PER_BATCH):
        batch = sentence_ids[start : start + _SENTENCES_PER_BATCH]
        lengths = all_lengths[batch]
        word_ids = sentences.words[concat_ranges(sentences.starts[batch], lengths)]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_features = landmarks.weighted_sums(
            [sentences.spellings[i] for i in unique_ids], whitening
        )
        for position in range(lengths.max()):
            rows = np.flatnonzero(lengths > position)
            features[start + rows] += word_features[
                inverse[(np.cumsum(lengths) - lengths)[rows] + position]
            ]
    return features


def _compute_calibration_features(
    word_scores: np.ndarray, bias: float, sentences: Sentences, num_texts: int
) -> np.ndarray:
    """Return two features per text: an intercept and its top sentences' tanh-scaled excess over the clean margin.

    Word scores are capped at the margin width, so plain and obfuscated insults carry the same weight.
    """
    capped_scores = np.minimum(word_scores, _TOXIC - bias)
    text_ids = sentences.texts
    margins = np.add.reduceat(capped_scores, sentences.starts) + bias
    excess = np.maximum(margins[np.lexsort((-margins, text_ids))] - _CLEAN, 0)
    is_top_k = (
        np.arange(len(text_ids)) - np.searchsorted(text_ids, text_ids)
        < _TOP_K_SENTENCES
    )
    total_excess = np.bincount(text_ids[is_top_k], excess[is_top_k], num_texts)
    return np.column_stack([np.ones(num_texts), np.tanh(total_excess / _SATURATION)])


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression. A small L2 penalty keeps the coefficients finite with only one class.

    With both classes, Platt's smoothed targets prevent overconfidence on a small, separable sample.
    """
    targets = is_toxic
    if is_toxic.any() and not is_toxic.all():
        targets = np.where(
            is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
        )
    weights = sample_weights * len(sample_weights) / max(sample_weights.sum(), 1)
    penalty = np.array([1e-3, 0.01])
    coefficients = np.zeros(features.shape[1])
    # Using a global bound on the Hessian guarantees that every step improves the fit.
    inv_hessian_bound = np.linalg.inv(
        features.T @ (features * weights[:, None]) / 4 + np.diag(penalty)
    )
    for _ in range(1000):
        residuals = weights * (targets - _sigmoid(features @ coefficients))
        coefficients += inv_hessian_bound @ (
            residuals @ features - penalty * coefficients
        )
        coefficients[1] = max(coefficients[1], 0)
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
