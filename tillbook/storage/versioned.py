"""A keyed Parquet table that writes each update to a new, immutable version directory."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.operators.reshape import empty_dataframe
from tillbook.storage import paths


class Commit(NamedTuple):
    """A completed write: either a snapshot (``full``) or a delta (``changes``)."""

    version: int
    kind: str


class VersionedTable:
    """Upserts on plain Parquet, for incremental jobs and streaming sinks.

    Version ``n`` is written to ``version=n`` and becomes visible once its marker exists in ``_commits``.
    A failed write therefore leaves the previous state readable and can safely be retried. A merge
    writes only a delta; after ``max_changes`` consecutive merges, the next one compacts the table into
    a full snapshot to limit read amplification. Files are sorted by ``sort_by`` to enable data skipping
    for filters on those columns. Assumes a single writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        sort_by: Sequence[str] = (),
        max_changes: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.keys = list(keys)
        self.sort_by = list(sort_by)
        self.max_changes = max_changes
        self._written: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return the commits, oldest first."""
        markers = paths.list_names(self.spark, paths.join(self.folder, "_commits"))
        parts = (marker.split("-") for marker in markers if marker[0].isdigit())
        return [Commit(int(version), kind) for version, kind in parts]

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there are no commits."""
        return max((commit.version for commit in self.commits()), default=-1) + 1

    def read(self, before: int | None = None, only: Column | None = None) -> DataFrame:
        """Return the latest row per key, optionally considering only versions less than ``before``.

        The ``only`` predicate is applied at scan time, before deduplication by key. Once it matches a
        row, it must therefore match all later versions of that row.
        """
        live_commits = self._live_commits(before)
        if not live_commits:
            return empty_dataframe(self.spark, self.schema)
        storage_schema = (
            StructType(list(self.schema))
            .add("removed", "boolean")
            .add("version", "long")
        )
        rows = self.spark.read.schema(storage_schema).option("basePath", self.folder)
        rows = rows.parquet(
            *[self._version_folder(commit.version) for commit in live_commits]
        )
        if only is not None:
            rows = rows.filter(only)
        return (
            self._latest(rows) if len(live_commits) > 1 else rows.filter("NOT removed")
        ).select(self.schema.names)

    def replace(self, df: DataFrame, version: int) -> None:
        """Replace the table's contents by committing ``df`` as a full snapshot."""
        self._commit(self._flag(df, F.lit(False)), Commit(version, "full"))

    def merge(
        self, df: DataFrame, version: int, remove_where: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key), deleting the keys of rows that match ``remove_where``."""
        changes_df = self._flag(
            df, F.lit(False) if remove_where is None else remove_where
        )
        if len(self._live_commits(version)) <= self.max_changes:
            self._commit(changes_df, Commit(version, "changes"))
        else:
            previous_df = self._flag(self.read(version), F.lit(False)).withColumn(
                "version", F.lit(version - 1)
            )
            combined_df = previous_df.unionByName(
                changes_df.withColumn("version", F.lit(version))
            )
            self.replace(self._latest(combined_df), version)

    def _latest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key, dropping keys whose latest row is a tombstone."""
        value_cols = [name for name in self.schema.names if name not in self.keys]
        latest = F.max_by(F.struct(*value_cols, "removed"), "version").alias("latest")
        return (
            df.groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "latest.*")
            .filter("NOT removed")
        )

    def _flag(self, df: DataFrame, is_removed: Column) -> DataFrame:
        columns = [F.col(field.name).cast(field.dataType) for field in self.schema]
        return df.select(*columns, is_removed.alias("removed"))

    def _live_commits(self, before: int | None) -> list[Commit]:
        """Return the latest snapshot commit and the deltas that follow it."""
        commits = [
            commit
            for commit in self.commits()
            if before is None or commit.version < before
        ]
        start = max(
            (index for index, commit in enumerate(commits) if commit.kind == "full"),
            default=0,
        )
        return commits[start:]

    def _version_folder(self, version: int) -> str:
        return paths.join(self.folder, f"version={version}")

    def _marker(self, commit: Commit) -> str:
        return paths.join(
            self.folder, "_commits", f"{commit.version:012d}-{commit.kind}"
        )

    def _commit(self, df: DataFrame, commit: Commit) -> None:
        if commit.version < self.next_version():
            # This retried micro-batch is already committed, but a stateful stream must still execute it.
            df.write.format("noop").mode("overwrite").save()
            return
        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        df.write.mode("overwrite").parquet(self._version_folder(commit.version))
        paths.touch(self.spark, self._marker(commit))
        self._written.append(commit)
        self._expire()

    def _expire(self) -> None:
        """Delete this writer's versions that precede its last two snapshots, as a stream progresses."""
        snapshot_indices = [
            index for index, commit in enumerate(self._written) if commit.kind == "full"
        ]
        for _ in range(snapshot_indices[-2] if len(snapshot_indices) > 1 else 0):
            commit = self._written.pop(0)
            for path in (self._marker(commit), self._version_folder(commit.version)):
                file_system, hadoop_path = paths.resolve_path(self.spark, path)
                file_system.delete(hadoop_path, True)
