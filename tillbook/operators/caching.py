"""Caching for DataFrames with multiple consumers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for the duration of the ``with`` block and unpersist it on exit, even on error.

    Lineage is preserved, so partitions lost to an executor failure are recomputed.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
