"""Five-stage pipeline that turns raw documents into a training sample.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory with the auxiliary tables,
and processes the full output of the previous stage. Each result is materialized as Parquet, so losing an
executor never requires recomputing more than part of one stage.

Every stage handles texts of any length without truncation, accepts nulls in any column, returns empty output
for empty input, and passes through unknown columns. Duplicate rows are kept or dropped together, except in
the second stage, which deduplicates them.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import read_table, scratch_workspace
from tillbook.llm.corpus_queries import balance, toxicity_classifier
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.sanitisation import sanitise
from tillbook.llm.simhash import drop_near_duplicates
from tillbook.llm.toxicity import drop_toxic
from tillbook.session import build_session
from tillbook.storage.scratch import materialize


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts get the classifier's lowest score."""
    return drop_toxic(docs, toxicity_classifier(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each SimHash group. Duplicate rows form a group, as do texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and recompute ``n_chars``. No rows are dropped."""
    return sanitise(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def sample_to_target_mix(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the documents, adding ``topic``, ``n_tokens`` and ``probability``. Null is its own category."""
    return balance(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated_documents),
    ("pii", redact_personal_data),
    ("mixing", sample_to_target_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Intermediate tables are cleaned up on return."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_workspace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """The entry point for ``spark-submit``."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training sample."
    )
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="new folder to which the sample is written as Parquet"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
