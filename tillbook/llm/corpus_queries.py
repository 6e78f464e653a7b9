"""Queries that run the corpus operators on a data directory; each takes ``(spark, data_dir)``.

Queries that train on the corpus hold out one fold for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import in_fold, read_table, scratch_workspace
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.embedding_dedup import (
    SimilaritySearchConfig,
    find_near_duplicate_vectors,
)
from tillbook.llm.identifiers import KINDS
from tillbook.llm.language_id import identify_languages, train_language_profiles
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.mixing import Margin, classify_topic, sample_mixture
from tillbook.llm.repeats import remove_repeated_substrings
from tillbook.llm.sanitisation import GENERALISED, REMOVED, find_personal_data
from tillbook.llm.simhash import find_near_duplicates
from tillbook.llm.toxicity import score_toxicity, train_toxicity
from tillbook.llm.toxicity_model import ToxicityModel
from tillbook.llm.warc import read_warc
from tillbook.llm.web_archive import WebArchive, resolve_page_captures
from tillbook.operators.reshape import project
from tillbook.storage import paths
from tillbook.storage.scratch import resolve_output_path


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 100+ bytes; return each document's removal counts and remaining text hash."""
    return project(
        remove_repeated_substrings(
            read_table(spark, data_dir, "documents"), match_bytes=100
        ),
        doc_id="doc_id",
        n_bytes="n_bytes",
        n_removed=F.col("n_bytes") - F.length("kept"),
        n_spans=F.size("spans").cast("long"),
        kept_sha256=F.sha2("kept", 256),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair with verified contamination."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).filter("contaminated")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII identifier counts by kind, a hash of their spans, and all spans to redact.

    Spans are formatted as ``kind:start:end``, ordered by kind and then by start offset.
    """

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = F.concat(*map(filter_spans, kinds))
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return project(
        find_personal_data(read_table(spark, data_dir, "documents")),
        doc_id="doc_id",
        **{f"n_{kind}": F.size(filter_spans(kind)).cast("long") for kind in KINDS},
        base_sha256=F.sha2(format_spans(*KINDS), 256),
        spans=format_spans(*KINDS, GENERALISED, REMOVED),
    )


def balanced_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that ``balance`` samples from the corpus."""
    return balance(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash of 3-word shingles and its duplicate group (Hamming distance <= 2)."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages, export the rebuilt records as WARC files, and return the captures in those files."""
    output_path = resolve_output_path(spark, output_dir)
    archive = WebArchive(spark, paths.join(output_path, "archive"))
    warc_dir = paths.join(output_path, "warc")
    with scratch_workspace(spark):
        archive.add_pages(
            read_table(spark, data_dir, "pages"), delivery="pages", revisit_bytes=1000
        )
        archive.export(warc_dir)
        return resolve_page_captures(read_warc(spark, warc_dir)).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(4, 2)
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    )
    return _with_held_out_flag(predictions, is_held_out)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under models trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    return _with_held_out_flag(
        score_documents(docs, training=docs.filter(~is_held_out)), is_held_out
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using the model from ``toxicity_classifier``."""
    scores = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_classifier(spark, data_dir)
    )
    return _with_held_out_flag(scores, _is_toxicity_held_out())


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"),
        SimilaritySearchConfig(threshold=0.95),
    )


def toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on two of three folds of the labelled documents."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_toxicity_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def balance(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented topics, languages and sources."""
    docs = docs.withColumn("topic", classify_topic("text"))
    return sample_mixture(
        docs, [Margin("topic"), Margin("lang"), Margin("source")], keep_share=0.5
    )


def _is_toxicity_held_out() -> Column:
    return in_fold(3, 1)


def _with_held_out_flag(scores: DataFrame, is_held_out: Column) -> DataFrame:
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )
