"""Path operations on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

import os
import re
from collections.abc import Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


class OverlapError(ValueError):
    """Raised when a destination would overwrite its source data or is nested inside it."""


def join(folder: str, *parts: str) -> str:
    """Append path components to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    file_system, hadoop_path = resolve_path(spark, path)
    file_system.create(hadoop_path, True).close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def check_no_overlap(spark: SparkSession, source: str, destination: str) -> None:
    """Raise ``OverlapError`` if the paths are equal or one is nested inside the other."""
    source_uri = _canonical_path(spark, source)
    destination_uri = _canonical_path(spark, destination)
    if source_uri.startswith(destination_uri) or destination_uri.startswith(source_uri):
        raise OverlapError(
            f"The destination {destination} overlaps the source {source}"
        )


def check_no_input_overlap(df: DataFrame, *destinations: str) -> None:
    """Raise ``OverlapError`` if any destination overlaps an input path of ``df``."""
    destination_uris = {
        path: _canonical_path(df.sparkSession, path) for path in destinations
    }
    for source in map(_resolve_symlinks, _source_paths(df)):
        for path, destination in destination_uris.items():
            if source.startswith(destination) or destination.startswith(source):
                raise OverlapError(f"Writing to {path} would change the input {source}")


def _source_paths(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the DataFrame's data sources.

    The paths come from the analyzed plan. ``inputFiles`` is unsuitable because it uses the optimized
    plan, where a cached DataFrame has no files, and because it lists every individual file.
    """
    plan = df._jdf.queryExecution().analyzed()
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for query in (plan, *as_java(plan.subqueriesAll())):
        for leaf in as_java(query.collectLeaves()):
            node_name = leaf.nodeName()
            if (
                node_name == "LogicalRelation"
                and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
            ):
                yield from filter(
                    None,
                    leaf.relation().location().rootPaths().mkString("\0").split("\0"),
                )
            elif node_name == "DataSourceV2Relation" and "fileIndex" in dir(
                leaf.table()
            ):
                yield from filter(
                    None,
                    leaf.table().fileIndex().rootPaths().mkString("\0").split("\0"),
                )
            elif node_name == "HiveTableRelation":
                yield unquote(leaf.tableMeta().location().toString())


def _canonical_path(spark: SparkSession, path: str) -> str:
    return _resolve_symlinks(resolve_path(spark, path)[1].toString())


def _resolve_symlinks(qualified: str) -> str:
    """Normalize a URI and resolve local symlinks. A trailing slash makes prefixes match whole components."""
    qualified = re.sub(r"^(\w+):///", r"\1:/", qualified)
    if qualified.startswith("file:"):
        qualified = "file:" + os.path.realpath(qualified.removeprefix("file:"))
    return qualified.rstrip("/") + "/"
