"""Synthetic test corpora and reference implementations shared by several operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.reshape import from_rows

SYLLABLES = "ba ko ri ten mu sal ve di ón la pre zu ni ha fo gä".split()

# Column names that the operators use themselves.
CONFLICTING_COLUMNS = (
    "key row utf8 node doc seed start spans kept score term cell tokens draw n payload address vector first "
    "component_id fingerprint lang_pred held_out toxic size word rank kind found levels"
).split()


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        }
    )


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns_ddl: str = ""
) -> DataFrame:
    """Build a two-partition DataFrame of ``doc_id`` and ``text``, plus columns that test name collisions."""
    return with_conflicting_columns(
        from_rows(spark, rows, f"doc_id long, text string{extra_columns_ddl}").coalesce(
            2
        )
    )


def read_table_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(table[column].to_pylist() for column in columns)))


def find_component_ids(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[int | None]:
    """For each position, return the lowest non-null ID in its connected component."""
    labels = list(range(len(ids)))
    for left in range(len(ids)):
        for right in range(left):
            if labels[left] != labels[right] and has_edge(left, right):
                labels = [
                    labels[right] if label == labels[left] else label
                    for label in labels
                ]
    label_id_pairs = [
        (label, node_id) for label, node_id in zip(labels, ids) if node_id is not None
    ]
    min_id_by_label = dict(sorted(label_id_pairs, reverse=True))
    return [min_id_by_label.get(label) for label in labels]
