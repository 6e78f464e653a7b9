"""Score documents by their likelihood under a language model.

The main score comes from the context-mixing model. A word unigram model with add-one smoothing provides an
easily reproducible baseline. Its vocabulary stays distributed: only the most frequent words are sent to the
tasks, which also keeps hot keys out of the join that looks up the remaining words.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import slices
from tillbook.llm.context_mixing import (
    ContextMixingModel,
    ContextConfig,
    TextCoder,
    train_context_mixing,
)
from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import project
from tillbook.storage.scratch import materialize

_TEXT_BYTES_PER_BATCH = 2 << 20
# With ``frequent_words``, this caps the lookup table sent to tasks. Longer words are resolved by the join.
_FREQUENT_WORD_BYTES = 64
_SUMMARY_SCHEMA = (
    "doc_id long, size long, bits double, deferred array<long>, "
    "n_words long, known long, log_sum double, rare array<binary>"
)


def score_documents(
    docs: DataFrame,
    training: DataFrame,
    contexts: ContextConfig = ContextConfig(),
    frequent_words: int = 100_000,
) -> DataFrame:
    """Score each row of ``docs`` with models trained on all rows of ``training``.

    - ``score`` is the log10 probability of the text plus its end marker; ``bits_per_byte`` is its code length.
    - ``n_tokens`` counts the ASCII-lowercased words plus one end marker; ``n_known`` those seen in training.
    - ``base_score`` sums ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over the tokens.

    A null or empty text is scored as the end marker alone. Null ids and duplicate rows are preserved, and
    every training row is counted. With an empty training set, no tokens are known and the base score is 0.
    Empty input returns empty output. Long texts are not truncated, identical texts get identical scores, and
    other columns are ignored.
    """
    model = train_context_mixing(training, contexts)
    with scratch_workspace(docs.sparkSession) as scratch:
        counts = (
            documents(training)
            .select("utf8")
            .mapInArrow(_count_words, "word binary, n long")
        )
        vocabulary = scratch.store(aggregate(counts, ["word"], n=F.sum("n")))
        totals = collect_metrics(vocabulary, words=F.sum("n"), distinct=F.count("*"))
        n_train_docs = training.count()
        train_tokens = (totals.words or 0) + n_train_docs
        vocab_size = totals.distinct + (n_train_docs > 0)

        short_words = vocabulary.filter(F.length("word") <= _FREQUENT_WORD_BYTES)
        top_words = (
            short_words.orderBy(F.desc("n"), "word").limit(frequent_words).toArrow()
        )
        summarise_fn = partial(_summarise, model=model.for_tasks(), frequent=top_words)
        summaries = (
            documents(docs)
            .select("doc_id", "utf8")
            .mapInArrow(summarise_fn, _SUMMARY_SCHEMA)
        )
        # Materialize the nondeterministic row ids so that both sides of the join below see the same values.
        summaries = scratch.store(
            summaries.withColumn("row", F.monotonically_increasing_id())
        )
        rare_stats = project(summaries, row="row", word=F.explode("rare")).join(
            vocabulary, "word"
        )
        rare_stats = aggregate(
            rare_stats,
            ["row"],
            rare_known=F.count("*"),
            rare_sum=F.sum(F.log10(F.col("n") + 1)),
        )
        if not model.complete:
            deferred = model.deferred_bits(
                project(summaries, row="row", event=F.explode("deferred")), scratch
            )
            # Decimal sums are order-independent, so identical texts still get identical scores.
            deferred_bits = F.sum(F.col("bits").cast("decimal(18,14)")).cast("double")
            summaries = summaries.join(
                aggregate(deferred, ["row"], late_bits=deferred_bits), "row", "left"
            )
            summaries = summaries.withColumn(
                "bits", F.col("bits") + F.coalesce("late_bits", F.lit(0.0))
            )
        n_tokens = F.col("n_words") + 1
        log_sum = (
            F.col("log_sum")
            + F.coalesce("rare_sum", F.lit(0.0))
            + math.log10(n_train_docs + 1)
        )
        scores = project(
            summaries.join(rare_stats, "row", "left"),
            doc_id="doc_id",
            n_tokens=n_tokens,
            n_known=F.col("known")
            + F.coalesce("rare_known", F.lit(0))
            + int(n_train_docs > 0),
            train_tokens=F.lit(train_tokens).cast("long"),
            base_score=log_sum - n_tokens * math.log10(train_tokens + vocab_size + 1),
            score=-F.col("bits") * math.log10(2),
            bits_per_byte=F.col("bits") / F.col("size"),
        )
        return materialize(scores)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the ASCII-lowercased words of UTF-8 texts as bytes, along with each word's row index."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.binary()).view(pa.string()))
    )
    words = word_lists.flatten().view(pa.binary())
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        pc.list_value_length(word_lists).to_numpy(),
    )
    return words.filter(is_nonempty), row_indices[is_nonempty]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices(batch["utf8"], _TEXT_BYTES_PER_BATCH):
            yield pa.record_batch(
                _tokenize(batch["utf8"][row_slice])[0].value_counts().flatten(),
                ["word", "n"],
            )


def _summarise(
    batches: Iterable[pa.RecordBatch], model: ContextMixingModel, frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each text's partial code length, frequent-word statistics, deferred events and rare words."""
    coder = TextCoder(model)
    top_words = frequent["word"].combine_chunks()
    log_counts = np.log10(frequent["n"].to_numpy() + 1)
    for batch in batches:
        for chunk in (
            batch[row_slice]
            for row_slice in slices(batch["utf8"], _TEXT_BYTES_PER_BATCH)
        ):
            words, word_rows = _tokenize(chunk["utf8"])
            word_ids = pc.index_in(words, top_words).fill_null(-1).to_numpy()
            found = word_ids >= 0
            n_words, n_frequent = (
                np.bincount(rows, minlength=len(chunk))
                for rows in (word_rows, word_rows[found])
            )
            bits, deferred = coder.code(chunk["utf8"])
            columns = {
                "doc_id": chunk["doc_id"],
                "size": pc.binary_length(chunk["utf8"]).to_numpy() + np.int64(1),
                "bits": bits,
                "deferred": deferred,
                "n_words": n_words,
                "known": n_frequent,
                "log_sum": np.bincount(
                    word_rows[found], log_counts[word_ids[found]], len(chunk)
                ).astype(np.float64),
                "rare": pa.ListArray.from_arrays(
                    np.cumsum([0, *n_words - n_frequent]), words.filter(~found)
                ),
            }
            yield pa.record_batch(columns)
