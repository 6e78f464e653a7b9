"""Tests for the files and tables written by the sinks."""

import csv
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal
from tillbook.operators.reshape import from_rows
from tillbook.plans.report_run import ReportRun
from tillbook.session import sql_settings
from tillbook.sinks.event_export import export_events
from tillbook.sinks.files import (
    read_csv_output,
    write_csv,
    write_parquet,
    write_single_csv,
)
from tillbook.sinks.queries import warehouse_table
from tillbook.sinks.warehouse import publish_table
from tillbook.sources.tables import EVENTS
from tillbook.storage.paths import OverlapError

SCHEMA = "key string, value long"


def test_single_csv_is_sorted_has_header_and_overwrites_previous_output(
    spark, tmp_path
):
    (tmp_path / "part-stale.csv").write_text("key,value\nz,9\n")
    write_single_csv(
        from_rows(spark, [("b", 1), (None, 2), ("a", None)], SCHEMA),
        str(tmp_path),
        ["key"],
    )
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == [
        "key,value\n,2\na,\nb,1\n"
    ]
    write_single_csv(from_rows(spark, [], SCHEMA), str(tmp_path), ["key"])
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["key,value\n"]


def test_csv_round_trip_preserves_text_and_ignores_unrelated_files(spark, tmp_path):
    keys = [
        " a ",
        " ",
        'b,"c"',
        '"',
        "d\\",
        "#e",
        "f\ng",
        "h\r\ni",
        "j\r",
        "e\u0301",
        "key",
        "null",
        None,
    ]
    rows = [(key, index) for index, key in enumerate(keys)]
    write_single_csv(
        from_rows(spark, [*rows, ("", -1)], SCHEMA), str(tmp_path), ["key"]
    )
    (tmp_path / "notes.csv").write_text("key,value\nstray,1\n")
    assert_rows_equal(
        read_csv_output(spark, str(tmp_path), StructType.fromDDL(SCHEMA)),
        [*rows, (None, -1)],
    )


def publish(frame, folder):
    publish_table(frame, Path(folder).name, str(Path(folder).parent))


def report(frame, folder):
    ReportRun(str(Path(folder).parent)).protect(frame)


@pytest.mark.parametrize("write", [write_csv, write_parquet, publish, report])
@pytest.mark.parametrize("form", ["plain", "cached", "subquery", "pattern"])
def test_sink_does_not_overwrite_its_input(spark, tmp_path, write, form):
    source = tmp_path / "100% raw" / "summary_report" / "input.csv"
    source.parent.mkdir(parents=True)
    source.write_text("key\na\n")
    df = spark.read.csv(
        f"{tmp_path}/*/*/*.csv" if form == "pattern" else str(source)
    ).distinct()
    if form == "cached":
        df.cache().count()
    with pytest.raises(OverlapError):
        write(
            spark.range(1).filter(df.exists()) if form == "subquery" else df,
            str(source.parent),
        )
    df.unpersist()
    assert source.exists()


def test_partitioned_table_is_fully_overwritten_even_in_dynamic_mode(spark, tmp_path):
    with sql_settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        write_parquet(from_rows(spark, [("a", 1)], SCHEMA), str(tmp_path), ["value"])
        stored_df = write_parquet(
            from_rows(spark, [("b", 2)], SCHEMA), str(tmp_path), ["value"]
        )
    assert_rows_equal(stored_df, [("b", 2)])


def test_publish_table_overwrites_existing_table_and_orphaned_directory(
    spark, tmp_path
):
    spark.range(5).write.parquet(str(tmp_path / "published"))
    for rows in ([("a", 1), ("b", 2)], [("", 3), (None, 4)]):
        publish_table(from_rows(spark, rows, SCHEMA), "published", str(tmp_path))
        assert_rows_equal(spark.sql("SELECT * FROM published"), rows)


def test_publish_table_defaults_to_session_warehouse(spark):
    publish_table(spark.range(0, 1, numPartitions=1), "at_home")
    assert "/warehouse/at_home/" in spark.table("at_home").inputFiles()[0]


def test_published_report_is_stored_and_overwritten_in_warehouse(spark, data_dirs):
    for dataset in ("awkward", "empty"):
        published_df = warehouse_table(spark, data_dirs[dataset])
        assert all(
            "/warehouse/daily_sales/" in path for path in published_df.inputFiles()
        )
    assert spark.table("daily_sales").isEmpty()


def test_export_is_globally_sorted_in_file_name_order(spark, data_dirs, tmp_path):
    (tmp_path / "part-99999.csv").write_text("position\n0\n")
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported_df = export_events(
            EVENTS.history(spark, data_dirs["awkward"]), str(tmp_path)
        )
    files = [
        list(csv.reader(path.read_text().splitlines()))
        for path in sorted(tmp_path.glob("*.csv"))
    ]
    assert len(files) > 1 and all(lines[0] == exported_df.columns for lines in files)
    expected = [
        ["" if value is None else str(value) for value in row]
        for row in sorted(exported_df.collect())
    ]
    assert [line for lines in files for line in lines[1:]] == expected
