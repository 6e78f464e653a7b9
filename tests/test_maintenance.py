"""Tests for the stored output of compaction and erasure, including recovery from interrupted rewrites."""

import math
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.support import assert_rows_equal, at, event, make_events_df, run_sql
from tillbook import schemas, sqlspec
from tillbook.maintenance.compaction import TARGET_BYTES, DailyEvents
from tillbook.maintenance.queries import compact_event_table
from tillbook.maintenance.retention import RetainedEvents
from tillbook.maintenance.rewrite import RewritableTable
from tillbook.sources.tables import EVENTS

SECONDS_PER_DAY = 86_400
DAILY_UPLOADS_SQL = sqlspec.expand_includes("""
    SELECT timestamp::DATE, count(DISTINCT file_name), count(*), count(DISTINCT session_id)
    FROM {{event_records}} WHERE is_current GROUP BY 1
""")


def list_data_files(folder):
    return set(folder.rglob("data/*/*.parquet"))


@pytest.fixture
def stops_while_replacing(monkeypatch, tmp_path):
    """Run a rewrite that fails after deleting a partition but before writing its replacement files."""

    def run_interrupted_rewrite(partition, rewrite):
        def failing_write(*args):
            shutil.rmtree(tmp_path / "data" / partition)
            raise OSError

        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(RewritableTable, "_write", failing_write)
            rewrite()

    return run_interrupted_rewrite


@pytest.mark.parametrize(
    ("data", "target"),
    [("sf0.01", 12_000), ("awkward", TARGET_BYTES), ("empty", TARGET_BYTES)],
)
def test_compaction_respects_size_limits_preserves_rows_and_is_idempotent(
    spark, data_dirs, tmp_path, data, target
):
    daily_stats = compact_event_table(
        spark, data_dirs[data], str(tmp_path), target
    ).collect()
    assert_rows_equal(
        [(*row[:2], *row[4:]) for row in daily_stats],
        run_sql(data_dirs[data], DAILY_UPLOADS_SQL)[1],
    )
    files = list_data_files(tmp_path)
    assert all(
        1 <= row.files_after <= math.ceil(2 * row.bytes_after / target)
        for row in daily_stats
    )
    assert sum(row.bytes_after for row in daily_stats) == sum(
        file.stat().st_size for file in files
    )
    assert all(file.stat().st_size <= 2 * target for file in files)
    compact_event_table(spark, data_dirs[data], str(tmp_path), target)
    assert list_data_files(tmp_path) == files


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, data_dirs, tmp_path, stops_while_replacing
):
    table = DailyEvents(spark, str(tmp_path))
    table.load(EVENTS.uploads(spark, data_dirs["awkward"]))
    stops_while_replacing("event_date=__HIVE_DEFAULT_PARTITION__", table.compact)
    stored_df = DailyEvents(spark, str(tmp_path)).read().drop("event_date")
    assert_rows_equal(
        stored_df,
        EVENTS.records(spark, data_dirs["awkward"]).select(schemas.EVENTS.names),
    )


def test_erasure_purges_lapsed_users_and_rewrites_only_affected_files(
    spark, tmp_path, stops_while_replacing
):
    lapsed = [event(user="gone", time=time) for time in (None, *map(at, range(150)))]
    retained = [
        event(user=user, time=at(SECONDS_PER_DAY + second))
        for user in ("stays", "", None)
        for second in range(50)
    ]
    retained += [event(user="stays", time=at(9 * SECONDS_PER_DAY))] * 2
    retained += [event(user="new", time=at(9 * SECONDS_PER_DAY + s)) for s in range(99)]
    table, cutoff = RetainedEvents(spark, str(tmp_path)), date(2023, 6, 5)
    table.load(make_events_df(spark, lapsed + retained), files=4)
    files_before = list_data_files(tmp_path)
    stops_while_replacing("part=1", lambda: table.erase_lapsed_users(cutoff))

    table = RetainedEvents(spark, str(tmp_path))
    daily_stats = table.erase_lapsed_users(cutoff).collect()
    assert sum(row.rows_erased for row in daily_stats) == len(lapsed)
    assert_rows_equal(table.read(), retained)
    assert {file.parent.name for file in files_before & list_data_files(tmp_path)} == {
        "part=2",
        "part=3",
    }
    assert not any(
        "gone" in str(pq.ParquetFile(file).read().to_pylist())
        for file in tmp_path.rglob("*.parquet")
    )
