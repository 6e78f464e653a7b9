"""Delete the events of users who have been inactive for longer than the retention period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.functions.times import to_calendar_date, timestamp_literal
from tillbook.maintenance.rewrite import RewritableTable
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.ordering import sort_rows
from tillbook.operators.reshape import from_rows, align_by_keys, union_by_name
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder


class RetainedEvents:
    """Events sorted by timestamp, with one data file per partition (``part``).

    This layout lets a delete rewrite only the files that contain affected rows. Recent files cannot contain
    inactive users and are left untouched. Each rewritten file includes one placeholder row, because an empty
    partition would not be written and the old file would remain.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        schema = (
            StructType(list(schemas.EVENTS))
            .add("is_event", "boolean")
            .add("part", "integer")
        )
        self._table = RewritableTable(spark, folder, schema, "part")

    def load(self, events: DataFrame, files: int | None = None) -> None:
        """Load the events. No-op if already loaded. By default Spark chooses the number of files."""
        if not self._table.is_loaded():
            sorted_events = sort_rows(events, ["timestamp"], files)
            self._table.load(
                sorted_events.withColumns(
                    {"is_event": F.lit(True), "part": F.spark_partition_id()}
                )
            )

    def read(self) -> DataFrame:
        """Return the retained events, excluding placeholder rows."""
        return self._table.read().filter("is_event").select(schemas.EVENTS.names)

    def erase_lapsed_users(self, cutoff: date) -> DataFrame:
        """Delete all rows of users with no events on or after the cutoff. Null and empty ids do not count as users.

        Returns, per ``event_date``, the counts of rows and users deleted for this cutoff and of those retained.
        Only these counts are persisted for the deleted rows. The call is idempotent and returns them on a rerun.
        """
        audit_path = paths.join(self._folder, "erasures", f"before-{cutoff}")
        events = self._table.read().filter("is_event")
        with ScratchFolder(self._spark) as scratch:
            recent_event_count = F.count_if(
                F.col("timestamp") >= timestamp_literal(cutoff)
            )
            user_activity = aggregate(
                events.filter("user_id != ''"),
                ["user_id"],
                seen_since=recent_event_count,
            )
            inactive_users = scratch.store(
                user_activity.filter("seen_since = 0").select("user_id")
            )
            events_to_delete = events.join(inactive_users, "user_id", "left_semi")
            if not paths.exists(self._spark, paths.join(audit_path, "_RECORDED")):
                _count_by_day(events_to_delete, "erased").write.parquet(
                    audit_path, mode="overwrite"
                )
                paths.touch(self._spark, paths.join(audit_path, "_RECORDED"))
            # Safe to collect: ``sort_rows`` bounds the number of partitions.
            if partition_ids := collect_metrics(
                events_to_delete, parts=F.collect_set("part")
            ).parts:
                retained = events.filter(F.col("part").isin(partition_ids)).join(
                    inactive_users, "user_id", "left_anti"
                )
                placeholders = from_rows(
                    self._spark,
                    [(part, False) for part in partition_ids],
                    "part int, is_event boolean",
                )
                self._table.replace(
                    union_by_name([retained, placeholders]).withColumn(
                        "writer", F.col("part")
                    )
                )
        daily_counts = [
            self._spark.read.parquet(audit_path),
            _count_by_day(self.read(), "kept"),
        ]
        return align_by_keys(daily_counts, ["event_date"]).fillna(0)


def _count_by_day(events: DataFrame, suffix: str) -> DataFrame:
    user_count = F.count_distinct(F.nullif("user_id", F.lit("")))
    aggregations = {f"rows_{suffix}": F.count("*"), f"users_{suffix}": user_count}
    return aggregate(
        events, [to_calendar_date("timestamp").alias("event_date")], **aggregations
    )
