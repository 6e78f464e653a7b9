"""A warehouse table of all events, partitioned by date."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook import schemas
from tillbook.functions.times import to_calendar_date
from tillbook.operators.aggregates import aggregate, collect_metrics
from tillbook.operators.reshape import union_by_name
from tillbook.sinks.warehouse import register_partitioned_table
from tillbook.sources.uploads import parse_records, find_newer_uploads
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder
from tillbook.storage.versioned import VersionedTable

HISTORY, FILES = "history", "file"


class EventArchive:
    """A catalog table partitioned by ``origin``, ``load`` and ``event_date`` to allow pruning by date.

    Late-arriving events are partitioned by event time; those without a timestamp go to the null partition.
    Each load writes its own partitions and is committed once the file manifest references it, so an
    interrupted load can be rerun. The table name is derived from the folder unless ``name`` is given.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark, self.folder = spark, folder
        columns = f"{schemas.EVENTS.toDDL()}, file_name STRING, origin STRING, load INT, event_date DATE"
        self.name = register_partitioned_table(
            spark,
            paths.join(folder, "events"),
            columns,
            "origin, load, event_date",
            name,
        )
        manifest_schema = "file_name string, uploaded_at timestamp_ntz, load int"
        self._files = VersionedTable(
            spark, paths.join(folder, "files"), manifest_schema, ["file_name"]
        )
        self._hide_unlisted_loads()

    def load_history(self, events: DataFrame) -> None:
        """Load historical events. No-op if they are already loaded."""
        marker = paths.join(self.folder, "_HISTORY_LOADED")
        if not paths.exists(self.spark, marker):
            paths.check_no_input_overlap(events, self.folder)
            self._write(events.withColumn("file_name", F.lit(None)), HISTORY, 0)
            paths.touch(self.spark, marker)

    def load_files(self, uploads: DataFrame) -> None:
        """Add new files and replace re-uploaded ones, skipping already loaded or stale uploads.

        Only loads that contain a replaced file are rewritten; their other files are copied into the new load.
        """
        paths.check_no_input_overlap(uploads, self.folder)
        manifest = self._files.read()
        load_id = self._files.next_version()
        with ScratchFolder(self.spark) as scratch:
            files = find_newer_uploads(uploads, manifest, scratch.store)
            if files.isEmpty():
                return
            rows = parse_records(uploads, files, schemas.EVENTS)
            if stale_loads := collect_metrics(
                manifest.join(files, "file_name"), loads=F.collect_set("load")
            ).loads:
                in_stale_load = F.col("load").isin(stale_loads)
                existing_rows = self.read().filter(
                    in_stale_load & (F.col("origin") == FILES)
                )
                rows = union_by_name(
                    [
                        rows,
                        scratch.store(
                            existing_rows.join(files, "file_name", "left_anti")
                        ),
                    ]
                )
                files = union_by_name(
                    [
                        files,
                        manifest.filter(in_stale_load).join(
                            files, "file_name", "left_anti"
                        ),
                    ]
                )
            self._write(rows, FILES, load_id)
            self._files.merge(files.withColumn("load", F.lit(load_id)), load_id)
        self._hide_unlisted_loads()

    def read(self) -> DataFrame:
        """Return all events with their ``file_name``, ``origin``, ``load`` and ``event_date``."""
        return self.spark.table(self.name)

    def days(self) -> DataFrame:
        """Return row counts by origin, distinct users and the first and last timestamps for each date."""
        return aggregate(
            self.read(),
            ["event_date"],
            history_rows=F.count_if(F.col("origin") == HISTORY),
            file_rows=F.count_if(F.col("origin") != HISTORY),
            unique_users=F.count_distinct("user_id"),
            first_at=F.min("timestamp"),
            last_at=F.max("timestamp"),
        )

    def _write(self, events: DataFrame, origin: str, load_id: int) -> None:
        dated = events.select(
            *schemas.EVENTS.names,
            "file_name",
            to_calendar_date("timestamp").alias("event_date"),
        )
        # Rebalance so that small partitions get one file and large ones are split across tasks.
        self.spark.sql(
            "INSERT OVERWRITE IDENTIFIER(:table) PARTITION (origin = :origin, load = :load, event_date) "
            "SELECT /*+ REBALANCE(event_date) */ * FROM {dated}",
            {"table": self.name, "origin": origin, "load": load_id},
            dated=dated,
        )

    def _hide_unlisted_loads(self) -> None:
        """Drop partitions of superseded and uncommitted loads from the catalog, keeping their data files."""
        if not paths.exists(
            self.spark, paths.join(self.folder, "events", f"origin={FILES}")
        ):
            return
        active_loads = set(
            collect_metrics(self._files.read(), loads=F.collect_set("load")).loads
        )
        sql_args = {"table": self.name}
        orphaned_specs = []
        for (partition,) in self.spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:table)", sql_args
        ).collect():
            origin, load_id, day = (part.split("=")[1] for part in partition.split("/"))
            if origin == FILES and int(load_id) not in active_loads:
                day = "null" if day.startswith("_") else f"'{day}'"
                orphaned_specs.append(
                    f"PARTITION (origin = '{FILES}', load = {load_id}, event_date = {day})"
                )
        for batch in batched(orphaned_specs, 1000):
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) DROP {', '.join(batch)}", sql_args
            )
