"""Tests for reading, importing, staging and listing CSV files. The malformed lines are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import SALES_HEADER, assert_rows_equal, at, upload, make_uploads_df
from tillbook import schemas
from tillbook.session import sql_settings
from tillbook.sources.csv_folders import (
    import_uploads,
    read_csv,
    read_csv_by_header,
    read_lines,
)
from tillbook.sources.inference import infer_column_types
from tillbook.sources.manifest import build_folder_manifest
from tillbook.sources.mirror import build_file_chunks, mirror_folder, restore_files
from tillbook.sources.staging import stage_uploads
from tillbook.sources.uploads import UPLOAD_KEYS, find_newer_uploads, read_records
from tillbook.storage.paths import OverlapError

DAY = date(2023, 12, 1)
SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "1",
}


def read_staged_text(staging_dir, file_name):
    return [
        path.read_bytes().decode()
        for path in sorted((staging_dir / f"file_name={file_name}").glob("part-*"))
    ]


@pytest.mark.parametrize("read", [read_csv, read_csv_by_header])
def test_columns_resolve_by_name_and_malformed_fields_become_null(
    spark, tmp_path, read
):
    lines = [
        "price,extra,region,date,quantity,product",
        '2.5,x, N ,2023-12-01,abc,"a ""b"", c\\"',
        "1,x,S",
    ]
    (tmp_path / "sales.csv").write_text("\r\n".join(lines))
    expected = [
        (DAY, " N ", 'a "b", c\\', None, 2.5, None),
        (None, "S", None, None, 1.0, None),
    ]
    assert_rows_equal(read(spark, str(tmp_path), schemas.SALES), expected)


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "sales.csv").write_text(
        f"{SALES_HEADER}\n2023-12-01,N,bolt,3,2.50,ann\n"
    )
    assert read_csv(spark, str(tmp_path / "sales.csv")).schema == schemas.SALES


def test_mismatched_headers_fail_read_csv_but_not_read_csv_by_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("region,product\nN,bolt\n")
    (tmp_path / "b.csv").write_text("product,region\nnut,S\n")
    sales_df = read_csv_by_header(spark, str(tmp_path), schemas.SALES)
    assert_rows_equal(
        sales_df.select("region", "product"), [("N", "bolt"), ("S", "nut")]
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.SALES).collect()


def test_header_is_detected_in_file_with_multiple_splits(spark, tmp_path):
    lines = [*[""] * 500, "quantity", *map(str, range(500)), "quantity"]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    with sql_settings(spark, SMALL_SPLITS_CONF):
        quantities_df = read_csv_by_header(spark, str(tmp_path), schemas.SALES).select(
            "quantity"
        )
        assert_rows_equal(
            quantities_df, [(quantity,) for quantity in (*range(500), None)]
        )


def test_import_assigns_line_numbers_across_splits(spark, tmp_path):
    source_dir = tmp_path / "in box"
    lines = [f"line {number}\r" for number in range(300)]
    for name, text in {
        "a+b %.csv": "\n".join(lines),
        "east/a.csv": "x\n\ny\n",
        "empty.csv": "",
    }.items():
        (source_dir / name).parent.mkdir(exist_ok=True)
        (source_dir / name).write_text(text)
    expected = upload("a+b %.csv", at(0), lines) + upload(
        "east/a.csv", at(0), ["x", "", "y"]
    )
    with sql_settings(spark, SMALL_SPLITS_CONF):
        assert_rows_equal(
            import_uploads(spark, str(source_dir), at(0)),
            expected + upload("empty.csv", at(0), []),
        )
    single_file_df = import_uploads(spark, str(source_dir / "east" / "a.csv"), at(0))
    assert_rows_equal(single_file_df, upload("a.csv", at(0), ["x", "", "y"]))


def test_staging_preserves_bytes_and_overwrites_only_with_newer_uploads(
    spark, tmp_path
):
    older_batch = [
        upload(name, at(0), ["h\r", " 1 ", "", '"2"'])
        for name in ("kept", "shortened", "emptied")
    ]
    newer_batch = [upload("shortened", at(1), ["h"]), upload("emptied", at(1), [])]
    staging_dir = tmp_path / "not" / "there"
    for batch in (older_batch, newer_batch, newer_batch, older_batch):
        stage_uploads(make_uploads_df(spark, *batch), str(staging_dir))
    assert read_staged_text(staging_dir, "kept") == ['h\r\n 1 \n\n"2"\n']
    assert read_staged_text(staging_dir, "shortened") == ["h\n"]
    expected = [("kept", 12, 2), ("shortened", 2, 0), ("emptied", 1, 0)]
    assert_rows_equal(build_folder_manifest(spark, str(staging_dir)), expected)


def test_large_file_is_staged_with_header_in_each_part(spark, tmp_path):
    lines = ["quantity", *map(str, range(200)), "quantity"]
    stage_uploads(
        make_uploads_df(spark, upload("long", at(0), ["", *lines])),
        str(tmp_path),
        lines_per_part=10,
    )
    parts = read_staged_text(tmp_path, "long")
    assert len(parts) == 8 and all(
        part.lstrip().startswith("quantity\n") for part in parts
    )
    assert_rows_equal(
        read_lines(spark, str(tmp_path)), [("long", line) for line in lines]
    )
    uploaded_text = "\n".join(["", *lines, ""])
    assert (
        parts[0] + "".join(part.removeprefix("quantity\n") for part in parts[1:])
        == uploaded_text
    )
    assert_rows_equal(
        build_folder_manifest(spark, str(tmp_path)), [("long", len(uploaded_text), 201)]
    )


def test_staging_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = ["\ufeffdate,quantity", *(f"2023-12-01,{number}" for number in range(20))]
    uploads_df = make_uploads_df(spark, upload("a", at(0), lines))
    stage_uploads(uploads_df, str(tmp_path), lines_per_part=10)
    assert_rows_equal(read_lines(spark, str(tmp_path)), [("a", line) for line in lines])
    expected_df = read_records(uploads_df, schemas.SALES).drop(*UPLOAD_KEYS)
    assert_rows_equal(
        read_csv_by_header(spark, str(tmp_path), schemas.SALES), expected_df
    )
    assert_rows_equal(
        build_folder_manifest(spark, str(tmp_path)),
        [("a", len("\n".join(lines).encode()) + 1, 20)],
    )


def test_header_is_detected_after_any_number_of_blank_lines(spark):
    padded_upload = upload("a", at(0), [*[" "] * 10_000, "quantity", "1"])
    short_upload = upload("b", at(0), ["", "quantity", "2"])
    uploads_df = make_uploads_df(
        spark, padded_upload, short_upload[1:], upload("c", at(0), ["quantity", "3"])
    )
    assert_rows_equal(
        read_records(uploads_df, schemas.SALES).select("quantity"), [(1,), (2,), (3,)]
    )


def test_mirror_preserves_names_and_bytes_and_copies_only_changed_files(
    spark, tmp_path
):
    source = tmp_path / "in box"
    mirror = tmp_path / "not" / "there"
    files = {
        "a b.csv": ["\ufeffh\r", "", None, "e\u0301"],
        "_same.csv.gz": ["x"],
        "empty.csv": [],
    }
    restore_files(
        make_uploads_df(
            spark, *(upload(name, at(0), lines) for name, lines in files.items())
        ),
        str(source),
    )
    mirror_folder(spark, str(source), str(mirror))
    mirrored_files = {
        path.name: path.read_bytes().decode() for path in mirror.iterdir()
    }
    assert mirrored_files == {
        "a b.csv": "\ufeffh\r\n\ne\u0301\n",
        "_same.csv.gz": "x\n",
        "empty.csv": "",
    }

    original_inode = (mirror / "a b.csv").stat().st_ino
    (source / "_same.csv.gz").write_text("y\n")
    (source / "empty.csv").rename(source / "new.csv")
    actions = [
        ("a b.csv", "kept"),
        ("_same.csv.gz", "replaced"),
        ("empty.csv", "kept"),
        ("new.csv", "added"),
    ]
    assert_rows_equal(
        mirror_folder(spark, str(source), str(mirror)).select("file_name", "action"),
        actions,
    )
    assert (mirror / "a b.csv").stat().st_ino == original_inode and (
        mirror / "_same.csv.gz"
    ).read_text() == "y\n"
    with pytest.raises(OverlapError):
        mirror_folder(spark, str(source), str(source / "inner"))


def test_large_file_is_sorted_across_partitions_and_restored_in_order(spark, tmp_path):
    uploads_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "'long.csv' AS file_name",
        "TIMESTAMP_NTZ '2023-12-02' AS uploaded_at",
        "id * 7919 % 30000 + 1 AS line_no",
        "string(line_no) AS line",
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = (
            build_file_chunks(uploads_df).selectExpr("spark_partition_id()").collect()
        )
        restore_files(uploads_df, str(tmp_path / "files"))
    assert 4 < len(set(partition_ids)) <= len(partition_ids) < 30
    assert (tmp_path / "files" / "long.csv").read_text() == "".join(
        f"{n}\n" for n in range(1, 30_001)
    )


@pytest.mark.parametrize("destination", ["", "log", "log/staged"])
def test_staging_rejects_destination_overlapping_source(spark, tmp_path, destination):
    source = str(tmp_path / "log")
    make_uploads_df(spark, upload("a", at(0), ["h"])).write.parquet(source)
    original_paths = set(tmp_path.rglob("*"))
    with pytest.raises(OverlapError):
        stage_uploads(spark.read.parquet(source), str(tmp_path / destination), [source])
    assert set(tmp_path.rglob("*")) == original_paths


def test_manifest_includes_empty_files_and_excludes_marker_files(spark, tmp_path):
    files = {
        "a b.csv": "h\n1\n\n2\n",
        "header.csv": "h\n",
        "empty.csv": "",
        "_SUCCESS": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    expected = [("a b.csv", 7, 2), ("header.csv", 2, 0), ("empty.csv", 0, 0)]
    assert_rows_equal(build_folder_manifest(spark, str(tmp_path)), expected)


def test_one_field_can_change_the_inferred_type(spark):
    columns = {
        "int": ("007", "-1"),
        "bigint": ("1", "2147483648"),
        "double": ("1", "9" * 20),
        "date": ("2024-02-29", ""),
        "timestamp": ('"2024-02-29T23:59:59"', ""),
        "string": ("2024-02-29", "2024-02-29T23:59:59"),
    }
    lines = [",".join(fields) for fields in (columns, *zip(*columns.values()))]
    inferred_df = infer_column_types(make_uploads_df(spark, upload("a", at(0), lines)))
    assert_rows_equal(
        inferred_df.select("column_name", "inferred_type"),
        [(name, name) for name in columns],
    )


def test_selects_only_uploads_newer_than_existing_ones(spark):
    existing_df = make_uploads_df(
        spark,
        *[upload(name, at(1), []) for name in ("older", "same", "newer", "absent")],
    )
    upload_times = [
        ("older", 0),
        ("same", 1),
        ("newer", 2),
        ("newer", 3),
        ("unknown", 0),
    ]
    incoming_df = make_uploads_df(
        spark, *[upload(name, at(time), []) for name, time in upload_times]
    )
    assert_rows_equal(
        find_newer_uploads(incoming_df, existing_df).select(UPLOAD_KEYS),
        [("newer", at(3)), ("unknown", at(0))],
    )
