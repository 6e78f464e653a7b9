"""Event-level streaming jobs: deduplication, sessionization and basket-to-purchase matching."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.columns import is_event, all_not_null
from tillbook.functions.times import to_calendar_date, time_bucket
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import union_by_name
from tillbook.operators.sequences import with_run_start
from tillbook.operators.skew import transform_with_skew_split
from tillbook.session import estimate_partition_count
from tillbook.storage.batches import DayPartitionedTable
from tillbook.storage.scratch import ScratchFolder
from tillbook.storage.versioned import VersionedTable
from tillbook.streaming.job import StreamJob
from tillbook.streaming.state import collect_affected_days, affected_days_filter
from tillbook.traffic.purchases import match_baskets_to_purchases


class DedupStream(StreamJob):
    """Deduplicates events, no matter how late a duplicate arrives.

    Duplicates share a timestamp, so a batch is compared only with existing output for the same days,
    and the job needs no state besides its output. Both are range-partitioned by time in a single
    shuffle, which serves the deduplication and also keeps the number of files per day low.
    """

    _EVENTS_PER_TASK = 500_000

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._events = DayPartitionedTable(spark, self.path("events"), schemas.EVENTS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write_ranges(self.unseen(batch_df, batch_id), batch_id)

    def unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct events not written before ``batch_id``, range-partitioned by time."""
        cols = schemas.EVENTS.names
        daily_counts_df = aggregate(
            df, [to_calendar_date("timestamp").alias("day")], size=F.count("*")
        )
        counts = dict(daily_counts_df.selectExpr("string(day)", "size").collect())
        seen_df = self._events.read_days(counts, before=batch_id)
        num_tasks = estimate_partition_count(
            self.spark, sum(counts.values()) + seen_df.count(), self._EVENTS_PER_TASK
        )

        # Range partitioning cannot split identical rows, so deduplicate heavily repeated events first.
        df = df.select(*cols, F.xxhash64(*cols).alias("digest"))
        df = transform_with_skew_split(
            df, "digest", ordinary=lambda rows: rows, hot=lambda rows: rows.distinct()
        )
        union_df = union_by_name(
            [
                df.selectExpr(*cols, "false AS seen"),
                seen_df.selectExpr(*cols, "true AS seen"),
            ]
        )
        union_df = union_df.repartitionByRange(
            num_tasks, "timestamp", *(name for name in cols if name != "timestamp")
        )
        return (
            aggregate(union_df, cols, seen=F.bool_or("seen"))
            .filter("NOT seen")
            .select(cols)
        )

    def read(self) -> DataFrame:
        return self._events.read()


class SessionizationStream(StreamJob):
    """Sessionizes each user's events into visits separated by more than ``gap`` of inactivity.

    Events in the same time bucket of width ``gap`` always share a visit, so each batch is pre-aggregated
    to one interval per user and bucket. This reduces the shared guest account to 48 rows a day, whereas
    ``session_window`` would sort all its events in one task. The intervals are then merged with existing
    visits for the same users and days, so a late event can extend a visit or merge two.
    """

    _COLUMNS = (
        "user_id string, started_at timestamp_ntz, ended_at timestamp_ntz, "
        "event_count long, buy_count long, day date"
    )

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self._gap = gap
        keys = ["user_id", "started_at"]
        self._visits = VersionedTable(
            spark, self.path("visits"), self._COLUMNS, keys, sort_by=["day"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(all_not_null("user_id", "timestamp")).select(
            "user_id", "timestamp", "event_type"
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        intervals_df = aggregate(
            batch_df,
            ["user_id", time_bucket("timestamp", self._gap).alias("slot")],
            started_at=F.min("timestamp"),
            ended_at=F.max("timestamp"),
            event_count=F.count("*"),
            buy_count=F.count_if(is_event("buy")),
        )
        with ScratchFolder(self.spark) as scratch:
            intervals_df = scratch.store(intervals_df.drop("slot"))
            # Visits that cross midnight have a null ``day`` and are merge candidates in every batch.
            is_candidate = (
                affected_days_filter(intervals_df, "started_at", 2 * self._gap)
                | F.col("day").isNull()
            )
            existing_df = self._visits.read(batch_id, is_candidate).join(
                intervals_df, "user_id", "left_semi"
            )
            day = F.when(
                to_calendar_date("started_at") == to_calendar_date("ended_at"),
                to_calendar_date("started_at"),
            )
            changes_df = self._changed_visits(existing_df, intervals_df).withColumn(
                "day", day
            )
            self._visits.merge(changes_df, batch_id, remove_where=F.col("swallowed"))

    def read(self) -> DataFrame:
        return self._visits.read().drop("day")

    def _changed_visits(
        self, existing_df: DataFrame, intervals_df: DataFrame
    ) -> DataFrame:
        """Return new and updated visits, plus the existing visits they supersede (flagged ``swallowed``)."""
        df = union_by_name(
            [
                existing_df.withColumn("new", F.lit(False)),
                intervals_df.withColumn("new", F.lit(True)),
            ]
        )
        df = with_run_start(df, ["user_id"], "started_at", "ended_at", self._gap)
        # Each row contributes to its visit; a superseded visit also emits a tombstone under its old key.
        is_superseded = "NOT new AND started_at != run_start"
        start_keys = F.expr(
            f"explode(if({is_superseded}, array(run_start, started_at), array(run_start)))"
        )
        visits_df = aggregate(
            df.withColumn("started_at", start_keys),
            ["user_id", "started_at", "run_start"],
            ended_at=F.max("ended_at"),
            event_count=F.sum("event_count"),
            buy_count=F.sum("buy_count"),
            new=F.bool_or("new"),
        )
        return visits_df.withColumn("swallowed", F.expr(is_superseded)).filter(
            "new OR swallowed"
        )


class BasketStream(StreamJob):
    """Matches basket additions to the first purchase in the same session within ``max_wait``.

    A stream-stream join would need a watermark to emit abandoned baskets. Instead, additions and
    purchases are logged by day, and each batch recomputes the outcomes it can affect: those in its own
    time buckets and the immediately preceding ones, where each bucket is ``max_wait`` wide.
    """

    _LOGGED = (
        "session_id string, event_type string, timestamp timestamp_ntz, page string"
    )
    _COLUMNS = (
        "session_id string, added_at timestamp_ntz, page string, "
        "bought_at timestamp_ntz, abandoned boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_wait: timedelta = timedelta(minutes=30),
    ):
        super().__init__(spark, folder)
        self._wait = max_wait
        self._log = DayPartitionedTable(spark, self.path("log"), self._LOGGED)
        keys = ["session_id", "added_at", "page"]
        self._outcomes = VersionedTable(
            spark, self.path("outcomes"), self._COLUMNS, keys
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        is_relevant = all_not_null("session_id", "timestamp") & (
            is_event("basket_add") | is_event("buy")
        )
        return stream_df.filter(is_relevant).drop("user_id", "device_type")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        width = max(self._wait, timedelta(seconds=1))
        bucket = time_bucket("timestamp", width)
        # Bucket offsets covering the affected additions and every purchase they could match.
        offsets = [
            ("basket_add", -1),
            ("basket_add", 0),
            ("buy", -1),
            ("buy", 0),
            ("buy", 1),
        ]
        lookup_keys = [
            F.struct(F.lit(t).alias("event_type"), (F.col("slot") + n).alias("slot"))
            for t, n in offsets
        ]
        with ScratchFolder(self.spark) as scratch:
            batch_df = scratch.store(batch_df)
            history_df = self._log.read_days(
                collect_affected_days(batch_df, "timestamp", 2 * width), before=batch_id
            )
            batch_buckets_df = batch_df.select(
                "session_id", bucket.alias("slot")
            ).distinct()
            lookup_keys_df = scratch.store(
                batch_buckets_df.select("session_id", F.inline(F.array(*lookup_keys)))
            )
            candidates_df = union_by_name([history_df, batch_df]).withColumn(
                "slot", bucket
            )
            candidates_df = candidates_df.join(
                lookup_keys_df, lookup_keys_df.columns, "left_semi"
            )
            self._outcomes.merge(
                match_baskets_to_purchases(scratch.store(candidates_df), self._wait),
                batch_id,
            )
            self._log.write(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._outcomes.read()
