"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

What is stored there outlives any executor, so a lost machine never sends a job back to its input.
"""

import itertools
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tillbook.storage import paths


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return paths.join(
        get_checkpoint_root(spark), "tillbook", f"{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_path(
    spark: SparkSession, output_dir: str | None, *parts: str
) -> str:
    """Return a path under ``output_dir``, or under a new scratch directory if none is given."""
    return paths.join(output_dir or new_scratch_path(spark, "output"), *parts)


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a Parquet table that is deleted on application exit, and read it back.

    This truncates lineage and is also used to prepare the smaller side of a join. The planner sees
    the table's actual size and broadcasts it only within ``spark.sql.autoBroadcastJoinThreshold``.
    Above that, both sides are shuffled immediately before the join, the only plan shape in which
    AQE can split a skewed key; it cannot do so when an aggregate feeds the join directly.
    """
    folder = new_scratch_path(frame.sparkSession, "table")
    materialized_df = _store(frame, folder)
    file_system, hadoop_path = paths.resolve_path(frame.sparkSession, folder)
    file_system.deleteOnExit(hadoop_path)
    return materialized_df


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage, preserving its partitions and their row order."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_root(frame.sparkSession))
    return frame.checkpoint()


def _store(
    frame: DataFrame, folder: str, read_session: SparkSession | None = None
) -> DataFrame:
    """Write ``frame`` as Parquet to a directory that does not exist yet, and read it back."""
    frame.write.parquet(folder)
    return (
        (read_session or frame.sparkSession).read.schema(frame.schema).parquet(folder)
    )


class ScratchFolder:
    """A temporary directory for the tables of a loop or micro-batch, deleted when the context exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._numbers = itertools.count(1)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        file_system, hadoop_path = paths.resolve_path(self._spark, self._folder)
        file_system.delete(hadoop_path, True)

    def folder(self, prefix: str) -> str:
        """Return a unique path inside the scratch directory."""
        return paths.join(self._folder, f"{prefix}-{next(self._numbers)}")

    def store(self, frame: DataFrame) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the context exits."""
        return _store(frame, self.folder("table"), self._spark)
