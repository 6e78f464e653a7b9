"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams in descending order of frequency. Each document is assigned the
language whose profile is nearest to its own by out-of-place distance: the sum of the rank differences of
the document's n-grams, with the maximum penalty for an n-gram missing from the language's profile.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import GOLDEN_RATIO_64, run_start_mask, slices
from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.llm.words import to_code_points, build_case_folding_table
from tillbook.operators.aggregates import aggregate
from tillbook.operators.ordering import top_n_per_group
from tillbook.operators.reshape import project

UNDETERMINED = "und"

_TEXT_BYTES_PER_BATCH = 1 << 20
_MAX_BUFFERED_COUNTS = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """A ``ranks`` matrix of ``grams`` (rows) by ``languages`` (columns). A rank of ``size`` means absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int


def train_language_profiles(
    docs: DataFrame,
    profile_size: int = 400,
    max_ngram_length: int = 4,
    max_languages: int = 500,
) -> LanguageProfiles:
    """Count n-grams per ``lang`` and keep the ``profile_size`` most frequent for each language.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are each counted. Frequency ties
    are broken by n-gram hash. The profiles are sent to every task, so exceeding ``max_languages`` raises
    ``ValueError``.
    """
    labelled = project(
        documents(docs), lang=F.col("row.lang").cast("string"), utf8="utf8"
    ).dropna()
    count_fn = partial(
        _count_partition_ngrams,
        folding=build_case_folding_table(digits=False),
        longest=max_ngram_length,
    )
    counts = labelled.mapInArrow(count_fn, "lang string, gram long, n long")
    with scratch_workspace(docs.sparkSession) as scratch:
        counts = scratch.store(aggregate(counts, ["lang", "gram"], n=F.sum("n")))
        thresholds = scratch.store(_compute_count_thresholds(counts, profile_size))
        if thresholds.count() > max_languages:
            raise ValueError(f"The documents have more than {max_languages} languages")
        candidates = counts.join(F.broadcast(thresholds), "lang").where("n >= floor")
        top_ngrams = top_n_per_group(
            candidates, ["lang"], [F.desc("n"), "gram"], profile_size
        ).toArrow()
    languages, language_indices = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    ngrams, ngram_indices = np.unique(
        top_ngrams["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full(
        (len(ngrams), len(languages)), profile_size, np.min_scalar_type(profile_size)
    )
    ranks[ngram_indices, language_indices] = top_ngrams["position"].to_numpy() - 1
    return LanguageProfiles(
        languages.tolist(), ngrams, ranks, profile_size, max_ngram_length
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is ``1 - distance / maximum possible distance``. Ties are broken alphabetically. Null texts and
    texts without letters get ``und`` with score 0, as do all texts if ``profiles`` has no languages. Null ids
    and duplicate rows are preserved, and empty input returns empty output. Long texts are not truncated,
    and other columns are ignored.
    """
    predict_fn = partial(
        _predict, profiles=profiles, folding=build_case_folding_table(digits=False)
    )
    texts = documents(docs).select("doc_id", "utf8")
    return texts.mapInArrow(predict_fn, "doc_id long, lang_pred string, score double")


def _compute_count_thresholds(counts: DataFrame, profile_size: int) -> DataFrame:
    """Return a per-language count threshold that at least ``profile_size`` n-grams meet, or 0.

    N-grams below the threshold can be pruned before ranking. It is derived from the maximum counts of a fixed
    number of hash buckets, which avoids collecting all of a language's n-grams in one task.
    """
    bucket_maxima = aggregate(
        counts, ["lang", F.pmod(F.hash("gram"), F.lit(4 * profile_size))], n=F.max("n")
    )
    counts_desc = F.sort_array(F.collect_list("n"), asc=False)
    return aggregate(
        bucket_maxima,
        ["lang"],
        floor=F.zeroifnull(F.get(counts_desc, profile_size - 1)),
    )


def _count_text_ngrams(
    text: str, folding: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes and their counts, padding each word with a space on both sides."""
    letters = folding.take(to_code_points(f" {text} "), mode="clip")
    is_letter = letters != 0
    hashes = (letters + 1) * GOLDEN_RATIO_64
    ngrams = [hashes[is_letter]]
    for n in range(2, longest + 1):
        hashes = (hashes[:-1] ^ letters[n - 1 :]) * GOLDEN_RATIO_64
        # N-grams must not cross word boundaries: each needs a letter and may have spaces only at its ends.
        if n == 2:
            within_word = is_letter[:-1] | is_letter[1:]
        else:
            within_word = (
                is_letter[1:-1] if n == 3 else within_word[:-1] & within_word[1:]
            )
        ngrams.append(hashes[within_word])
    ngrams = np.concatenate(ngrams).view(np.int64)
    ngrams.sort()
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    return ngrams[run_starts], np.diff(run_starts, append=len(ngrams))


def _count_partition_ngrams(
    batches: Iterable[pa.RecordBatch], folding: np.ndarray, longest: int
) -> Iterator[pa.RecordBatch]:
    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.rename_columns({"n_sum": "n"})
            .select(["lang", "gram", "n"])
            .to_batches()
        )

    buffer = []
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["utf8"].filter(pc.equal(batch["lang"], lang))
            for row_slice in slices(texts, _TEXT_BYTES_PER_BATCH):
                text = b" ".join(texts[row_slice].to_pylist()).decode(errors="replace")
                ngrams, counts = _count_text_ngrams(text, folding, longest)
                buffer.append(
                    pa.table(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )
                )
                if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                    yield from merge_counts(buffer)
                    buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _predict(
    batches: Iterable[pa.RecordBatch], profiles: LanguageProfiles, folding: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ngram_index = pd.Index(profiles.grams)

    def predict_language(text: str) -> tuple[str, float]:
        if not profiles.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        ngrams, counts = _count_text_ngrams(text, folding, profiles.longest_gram)
        profile_rows = ngram_index.get_indexer(
            ngrams[np.argsort(-counts, kind="stable")[: profiles.size]]
        )
        doc_ranks = np.flatnonzero(profile_rows >= 0)
        lang_ranks = profiles.ranks[profile_rows[doc_ranks]]
        out_of_place = np.where(
            lang_ranks < profiles.size,
            np.abs(lang_ranks - doc_ranks[:, None]),
            profiles.size,
        )
        similarity = (profiles.size - out_of_place).sum(axis=0)
        return profiles.languages[similarity.argmax()], similarity.max() / (
            len(profile_rows) * profiles.size
        )

    for batch in batches:
        languages, scores = zip(
            *(
                predict_language(text.as_py().decode(errors="replace"))
                for text in batch["utf8"]
            )
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": languages, "score": scores}
        )
