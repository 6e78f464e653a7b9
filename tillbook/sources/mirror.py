"""Restore plain files from the upload log and mirror them, preserving their names and exact bytes.

Spark's writers only produce directories of part files, so tasks stream the files directly through Arrow's
file systems (local, HDFS, S3, GCS and Azure). A file's lines are sorted and encoded into chunks in parallel;
only concatenating the chunks and computing the SHA-256 run in a single task. Each file is written to a
sibling folder and moved into place once complete, so an interruption never leaves a partial file at the
final path.
"""

import hashlib
import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import from_rows
from tillbook.session import get_shuffle_partitions
from tillbook.sources.uploads import UPLOAD_KEYS
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchFolder, materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Invalid file names, such as empty ones or those containing a slash, are percent-encoded with this prefix.
_ESCAPE_PREFIX = "%%"
_CHUNK_BYTES = 1 << 20


def restore_files(uploads: DataFrame, folder: str) -> None:
    """Write each file's latest upload as a single file of its non-null lines, in order and LF-terminated."""
    spark = uploads.sparkSession
    paths.check_no_input_overlap(uploads, folder)
    with ScratchFolder(spark) as scratch:
        latest = scratch.store(
            aggregate(uploads, ["file_name"], uploaded_at=F.max("uploaded_at"))
        )
        chunks = build_file_chunks(uploads.join(latest, UPLOAD_KEYS))
        chunks = chunks.repartition("file_name").sortWithinPartitions(
            "file_name", "line_no"
        )
        restore = partial(_restore_partition, target=_prepare_folder(spark, folder))
        chunks.select("file_name", "content").mapInArrow(
            restore, "file_name string"
        ).count()


def build_file_chunks(lines: DataFrame) -> DataFrame:
    """Pack consecutive lines into binary ``content`` chunks, keyed by ``file_name`` and first ``line_no``."""
    content = (
        F.coalesce(F.concat("line", F.lit("\n")), F.lit(""))
        .cast("binary")
        .alias("content")
    )
    sort_keys = ["file_name", "line_no"]
    lines = (
        lines.select(*sort_keys, content)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    return lines.mapInArrow(_pack_chunks, lines.schema)


def mirror_folder(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Copy new and changed files to ``destination`` and return a listing of all files there.

    Each row has the ``file_name``, ``action`` (added, replaced or kept), ``size_bytes`` and ``sha256``. Every
    copy is read back and verified against its source before it replaces the existing file. Files that exist
    only in the destination are kept. Nothing is changed if the folders overlap.
    """
    paths.check_no_overlap(spark, source, destination)
    if not paths.exists(spark, source):
        raise FileNotFoundError(source)
    folders = {
        "origin": _resolve_uri(spark, source),
        "target": _prepare_folder(spark, destination),
    }
    uris = from_rows(spark, [(uri,) for uri in folders.values()], "uri string")
    names = (
        uris.mapInArrow(_list_files, "name string")
        .repartition(get_shuffle_partitions(spark), "name")
        .distinct()
    )
    # Materialize the plan before modifying any files, so that a retried task reports the same action.
    plan_schema = (
        "name string, file_name string, action string, size_bytes long, sha256 string"
    )
    plan = materialize(
        names.mapInArrow(partial(_compare_files, **folders), plan_schema)
    )
    files_to_copy = plan.filter("action != 'kept'").repartition(
        get_shuffle_partitions(spark), "name"
    )
    files_to_copy.mapInArrow(partial(_copy_files, **folders), "name string").count()
    return plan.drop("name")


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    return paths.resolve_path(spark, folder)[1].toUri().toASCIIString()


def _prepare_folder(spark: SparkSession, folder: str) -> str:
    for path in (folder, f"{folder.rstrip('/')}.incoming"):
        paths.make_folder(spark, path)
    return _resolve_uri(spark, folder)


class _ExecutorFolder:
    """Executor-side access to a folder through an Arrow file system."""

    def __init__(self, uri: str):
        self._file_system, self._path = FileSystem.from_uri(uri)

    def names(self) -> list[str]:
        entries = self._file_system.get_file_info(FileSelector(self._path))
        return [entry.base_name for entry in entries if entry.is_file]

    def read(self, name: str) -> Iterator[bytes]:
        return self._chunks(f"{self._path}/{name}")

    def describe(self, name: str) -> tuple[int, str] | None:
        """Return a file's size and SHA-256 digest, or None if it does not exist."""
        exists = self._file_system.get_file_info(f"{self._path}/{name}").is_file
        return _size_and_digest(self.read(name)) if exists else None

    def write(
        self,
        name: str,
        chunks: Iterable[bytes],
        expected: tuple[int, str] | None = None,
    ) -> None:
        temp_path = f"{self._path}.incoming/{uuid.uuid4().hex}"
        with self._file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_CHUNK_BYTES
        ) as file:
            file.writelines(chunks)
        if expected and _size_and_digest(self._chunks(temp_path)) != expected:
            raise OSError(f"The copy of {name} differs from its source")
        self._file_system.move(temp_path, f"{self._path}/{name}")

    def _chunks(self, path: str) -> Iterator[bytes]:
        with self._file_system.open_input_stream(path, compression=None) as file:
            yield from iter(partial(file.read, _CHUNK_BYTES), b"")


def _size_and_digest(chunks: Iterable[bytes]) -> tuple[int, str]:
    size, digest = 0, hashlib.sha256()
    for chunk in chunks:
        size += len(chunk)
        digest.update(chunk)
    return size, digest.hexdigest()


def _pack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        file_ids = batch["file_name"].dictionary_encode().indices.to_numpy()
        content = batch["content"]
        chunk_ids = np.cumsum(pc.binary_length(content).to_numpy()) // _CHUNK_BYTES
        chunk_starts = np.flatnonzero(
            np.diff(file_ids, prepend=-1) | np.diff(chunk_ids, prepend=-1)
        )
        chunk_lines = pa.ListArray.from_arrays(
            np.append(chunk_starts, len(batch)), content
        )
        chunks = pc.binary_join(chunk_lines, pa.scalar(b"", content.type))
        yield batch.drop_columns("content").take(chunk_starts).append_column(
            "content", chunks
        )


def _restore_partition(
    batches: Iterable[pa.RecordBatch], target: str
) -> Iterator[pa.RecordBatch]:
    folder = _ExecutorFolder(target)
    chunks = (chunk for batch in batches for chunk in zip(*batch.to_pydict().values()))
    for name, file_chunks in groupby(chunks, key=lambda chunk: chunk[0]):
        needs_escape = (
            name in ("", ".", "..")
            or "/" in name
            or "\0" in name
            or name.startswith(_ESCAPE_PREFIX)
        )
        stored_name = _ESCAPE_PREFIX + quote(name, safe="") if needs_escape else name
        folder.write(stored_name, (content for _, content in file_chunks))
        yield pa.record_batch({"file_name": [name]})


def _list_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch["uri"].to_pylist():
            yield pa.record_batch(
                {"name": pa.array(_ExecutorFolder(uri).names(), pa.string())}
            )


def _compare_files(
    batches: Iterable[pa.RecordBatch], origin: str, target: str
) -> Iterator[pa.RecordBatch]:
    folders = _ExecutorFolder(origin), _ExecutorFolder(target)
    for name in (name for batch in batches for name in batch["name"].to_pylist()):
        source_info, target_info = (folder.describe(name) for folder in folders)
        action = (
            "kept"
            if source_info in (None, target_info)
            else "replaced" if target_info else "added"
        )
        file_name = (
            unquote(name.removeprefix(_ESCAPE_PREFIX))
            if name.startswith(_ESCAPE_PREFIX)
            else name
        )
        size, digest = source_info or target_info
        row = {
            "name": name,
            "file_name": file_name,
            "action": action,
            "size_bytes": size,
            "sha256": digest,
        }
        yield pa.RecordBatch.from_pylist([row])


def _copy_files(
    batches: Iterable[pa.RecordBatch], origin: str, target: str
) -> Iterator[pa.RecordBatch]:
    source = _ExecutorFolder(origin)
    destination = _ExecutorFolder(target)
    for batch in batches:
        for file in batch.to_pylist():
            destination.write(
                file["name"],
                source.read(file["name"]),
                (file["size_bytes"], file["sha256"]),
            )
        yield batch.select(["name"])
