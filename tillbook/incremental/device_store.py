"""Incrementally maintained device report with exact distinct counts."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.columns import all_not_null, sum_or_zero
from tillbook.incremental.file_summaries import FileSummaries
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project, union_by_name
from tillbook.reports.definitions import (
    DEVICE_KEYS,
    device_count_measures,
    count_events_by_id,
)
from tillbook.session import get_shuffle_partitions
from tillbook.sinks.warehouse import register_partitioned_table
from tillbook.sources.uploads import UPLOAD_KEYS
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder
from tillbook.storage.versioned import VersionedTable

_ID_KEYS = [*DEVICE_KEYS, "is_user", "id"]


class IncrementalDeviceCounts:
    """Device report that stores event counts per group and ID, because distinct counts are not additive.

    A merge looks up only the IDs in the incoming files and applies the deltas to the report. The ID table
    is bucketed so that the lookup never shuffles it. The bucket count is fixed on the first run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        report_schema = StructType(list(schemas.DEVICE_COUNTS)).add("new_users", "long")
        self._report = VersionedTable(
            spark, paths.join(folder, "report"), report_schema, DEVICE_KEYS
        )
        aggregate_per_file = partial(
            count_events_by_id, keys=[*UPLOAD_KEYS, *DEVICE_KEYS]
        )
        self._files = FileSummaries(spark, folder, schemas.EVENTS, aggregate_per_file)
        ids_root = paths.join(folder, "ids_by_buckets")
        self._buckets = int(
            min(
                paths.list_names(spark, ids_root), default=get_shuffle_partitions(spark)
            )
        )
        self._ids = register_partitioned_table(
            spark,
            paths.join(ids_root, str(self._buckets)),
            "key STRING, events BIGINT, version INT",
            partition_by="version",
            bucketing=f"CLUSTERED BY (key) SORTED BY (key) INTO {self._buckets} BUCKETS",
        )

    def read(self) -> DataFrame:
        """Return the report. ``new_users`` counts users in a group's uploads but not in its history."""
        return self._report.read()

    def load_history(self, events: DataFrame) -> None:
        """Initialize the report from historical events. No-op if it is already initialized."""
        if not self._report.commits():
            with ScratchFolder(self._spark) as scratch:
                ids = scratch.store(count_events_by_id(events))
                self._commit(
                    ids,
                    aggregate(
                        ids, DEVICE_KEYS, **device_count_measures(), new_users=F.lit(0)
                    ),
                    0,
                )

    def merge(self, uploads: DataFrame) -> None:
        """Atomically merge new and re-uploaded files into the report."""
        version = max(self._report.next_version(), 1)
        summaries = self._files.changes(uploads, version)
        if summaries is None:
            return
        with ScratchFolder(self._spark) as scratch:
            ids = scratch.store(
                aggregate(
                    summaries, _ID_KEYS, events=F.sum(F.col("events") * F.col("sign"))
                )
            )
            # An ID contributes +1 when its event count becomes positive and -1 when all its events are retracted.
            distinct_delta = F.when(
                all_not_null("id"), F.expr("int(before + events > 0) - int(before > 0)")
            )
            deltas = project(
                self.with_earlier_events(ids, version),
                **{key: key for key in DEVICE_KEYS},
                event_count=F.when(F.col("is_user"), F.col("events")),
                unique_users=F.when(F.col("is_user"), distinct_delta),
                unique_sessions=F.when(~F.col("is_user"), distinct_delta),
                new_users=F.when(
                    F.col("is_user") & ~F.col("in_history"), distinct_delta
                ),
            )
            sums = {
                name: sum_or_zero(name)
                for name in deltas.columns
                if name not in DEVICE_KEYS
            }
            report = aggregate(
                union_by_name([self.read(), deltas]), DEVICE_KEYS, **sums
            )
            self._commit(ids, report.filter("event_count > 0"), version)

    def with_earlier_events(self, ids: DataFrame, version: int) -> DataFrame:
        """Add each ID's event count ``before`` a version and an ``in_history`` flag to per-ID counts."""
        ids = ids.withColumn("key", _key())
        stored_ids = self._spark.table(self._ids).filter(F.col("version") < version)
        matched_ids = stored_ids.join(ids, "key", "left_semi")
        prior_counts = aggregate(
            matched_ids,
            ["key"],
            before=F.sum("events"),
            in_history=F.min("version") == 0,
        )
        return ids.join(prior_counts, "key", "left").fillna(
            {"before": 0, "in_history": False}
        )

    def _commit(self, ids: DataFrame, report: DataFrame, version: int) -> None:
        self._spark.sql(
            "INSERT OVERWRITE IDENTIFIER(:table) PARTITION (version = :version) SELECT * FROM {ids}",
            {"table": self._ids, "version": version},
            ids=project(ids, key=_key(), events="events").repartition(
                self._buckets, "key"
            ),
        )
        self._report.replace(report, version)


def _key() -> Column:
    """Build a non-null composite key from the group and ID columns."""
    return F.to_json(F.array(*(F.col(name).cast("string") for name in _ID_KEYS)))
