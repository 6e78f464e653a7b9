"""Toxicity scoring for documents, using a classifier trained on a bounded sample of labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import documents, scratch_workspace
from tillbook.llm.string_kernel import SubsequenceKernel
from tillbook.llm.toxicity_model import ToxicityModel, fit_toxicity_model
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project

THRESHOLD = 0.7


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 3 << 20,
    kernel: SubsequenceKernel = SubsequenceKernel(),
    num_landmarks: int = 256,
    cost: float = 4.0,
) -> ToxicityModel:
    """Train a classifier on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Samples at most ``sample_rows`` untruncated texts per class, totalling at most ``sample_bytes``. Sampling is
    by text hash, so it is independent of ids and partitioning. Null labels and ids are ignored, identical texts
    are deduplicated, and conflicting labels resolve to toxic. With only one class, the model scores every text
    close to that label; with no labels, it scores 0.5.
    """
    toxic = F.col("toxic").cast("int")
    doc_labels = aggregate(
        labels.filter(toxic.isin(0, 1)), ["doc_id"], toxic=F.max(toxic) == 1
    )
    texts = documents(docs).withColumn("draw", F.col("key.hash"))
    with scratch_workspace(docs.sparkSession) as scratch:
        labelled = project(texts, doc_id="doc_id", draw="draw", size=F.length("utf8"))
        labelled = labelled.filter(F.col("size") <= sample_bytes).join(
            doc_labels, "doc_id"
        )
        labelled = scratch.store(labelled.drop("doc_id").distinct())
        class_counts = dict(aggregate(labelled, ["toxic"], rows=F.count("*")).collect())
        # Sample very long texts last so that a few of them cannot exhaust the byte budget.
        sort_keys, label_by_hash = [F.col("size") > sample_bytes / 20, "draw"], {}
        for label in sorted(class_counts):
            candidates = (
                labelled.filter(F.col("toxic") == label)
                .orderBy(*sort_keys)
                .limit(sample_rows)
                .toArrow()
            )
            within_budget = np.cumsum(candidates["size"].to_numpy()) <= sample_bytes
            label_by_hash |= dict.fromkeys(
                candidates["draw"].filter(within_budget).to_pylist(), label
            )
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(list(label_by_hash), pa.int64())})
    )
    sample = (
        texts.join(F.broadcast(sample_keys), "draw").select("draw", "utf8").distinct()
    )
    sample = sample.toArrow().sort_by("draw")
    is_toxic = np.array(
        [label_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()], bool
    )
    sample_weights = np.zeros(len(sample))
    for label, row_count in class_counts.items():
        sample_weights[is_toxic == label] = row_count / max(
            (is_toxic == label).sum(), 1
        )
    return fit_toxicity_model(
        sample["utf8"].combine_chunks(),
        is_toxic,
        sample_weights,
        kernel,
        num_landmarks,
        cost,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, a ``score`` in [0, 1], and ``predicted`` (1 if ``score >= threshold``).

    The score depends only on the full text, so identical texts get identical scores and other columns are
    ignored. Null or empty texts get the model's minimum score. Null ids and duplicate rows are preserved, and
    empty input returns an empty result.
    """
    scores = project(
        documents(docs),
        doc_id="doc_id",
        score=_predict_probability(F.col("utf8"), model),
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, with all their columns. Requires no shuffle."""
    return (
        documents(docs)
        .filter(_predict_probability(F.col("utf8"), model) < threshold)
        .select("row.*")
    )


def _predict_probability(utf8: Column, model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(pa.array, model.probabilities(batches))

    return predict_toxicity(utf8)
