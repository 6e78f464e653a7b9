"""Tests for path overlap checks, scratch storage and the versioned table."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tillbook.operators.reshape import from_rows
from tillbook.session import sql_defaults, sql_settings
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder, materialize, get_checkpoint_root
from tillbook.storage.versioned import VersionedTable

SCHEMA = "key string, value long"


@pytest.mark.parametrize(
    "destination", ["data", "data/", "data/inner", ".", "other/../data", "link"]
)
def test_overlapping_paths_are_rejected(spark, tmp_path, destination):
    (tmp_path / "data").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "data")
    with pytest.raises(paths.OverlapError):
        paths.check_no_overlap(
            spark, f"file://{tmp_path}/data", f"{tmp_path}/{destination}"
        )


def test_sibling_paths_with_common_prefix_do_not_overlap(spark, tmp_path):
    paths.check_no_overlap(spark, f"{tmp_path}/data", f"{tmp_path}/data2")


def test_materialize_writes_to_checkpoint_directory(spark):
    (file_path,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert file_path.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchFolder(spark) as scratch:
        (file_path,) = scratch.store(spark.range(0, 3, numPartitions=1)).inputFiles()
        assert paths.exists(spark, file_path)
    assert not paths.exists(spark, file_path)


def test_cluster_requires_configured_checkpoint_directory():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)


def test_temporary_settings_are_reverted_and_defaults_do_not_override(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with sql_defaults(spark, {configured_key: "3", unset_key: "3"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    with sql_settings(spark, {configured_key: "3"}):
        assert spark.conf.get(configured_key) == "3"
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


def test_merges_match_reference_dict_across_compactions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"], max_changes=1)
    expected = {}
    updates = [
        {"a": 1, None: 2},
        {"a": 3, "b": 4},
        {None: -1},
        {"a": -1},
        {"a": 5, None: 6},
        {},
        {"c": -1},
    ]
    for version, update in enumerate(updates):
        table.merge(
            from_rows(spark, update.items(), SCHEMA),
            version,
            remove_where=F.col("value") < 0,
        )
        assert_rows_equal(table.read(before=version), expected.items())
        expected = {
            key: value for key, value in (expected | update).items() if value >= 0
        }
        assert_rows_equal(table.read(), expected.items())
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=4",
        "version=5",
        "version=6",
    ]


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(from_rows(spark, [("a", 1)], SCHEMA), 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(paths, "touch", Mock(side_effect=OSError))
        table.merge(from_rows(spark, [("a", 2), ("b", 2)], SCHEMA), 1)
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.next_version() == 1

    table.merge(from_rows(spark, [("a", 3)], SCHEMA), table.next_version())
    assert_rows_equal(table.read(), [("a", 3)])
    assert table.next_version() == 2


def test_writer_retains_versions_from_previous_writers(spark, tmp_path):
    df = from_rows(spark, [("a", 1)], SCHEMA)
    VersionedTable(spark, str(tmp_path), SCHEMA, ["key"]).replace(df, 0)
    second_writer = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for version in (1, 2, 3):
        second_writer.replace(df, version)
    assert sorted(path.name for path in tmp_path.glob("version=*")) == [
        "version=0",
        "version=2",
        "version=3",
    ]
    assert [commit.version for commit in second_writer.commits()] == [0, 2, 3]
