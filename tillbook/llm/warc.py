"""Read and write WARC 1.1 (ISO 28500) files as DataFrames with one row per record.

A record consists of a ``head`` (the exact bytes before the payload) and a ``payload``. For HTTP messages the
head includes the HTTP headers, which vary between captures even when the content is identical.
Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS and Azure).
"""

import gzip
import io
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.aggregates import collect_metrics
from tillbook.storage import paths

_RECORD_END = b"\r\n\r\n"
_CONTENT_LENGTH = re.compile(rb"^content-length:[ \t]*(\d+)\s*$", re.I | re.M)
_HTTP_CONTENT = re.compile(rb"^content-type:[ \t]*application/http", re.I | re.M)
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_BYTES_PER_BATCH = 4 << 20


def format_header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Format a WARC or HTTP header block, including the terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null. HTTP headers with the same name are ignored."""
    warc_header = F.substring_index(head.cast("string"), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(warc_header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def write_warc(
    records: DataFrame,
    folder: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> int:
    """Write records as ``.warc.gz`` files to a new or empty folder and return the record count.

    Each record is a separate gzip member, as indexing tools expect. Files are renamed into place once complete
    and task retries reuse the same names, so executor loss cannot produce partial or duplicate output.
    """
    spark = records.sparkSession
    if paths.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    paths.make_folder(spark, folder)
    uri = paths.resolve_path(spark, folder)[1].toUri().toASCIIString()
    write_partition = partial(
        _write_files, uri=uri, file_bytes=file_bytes, level=compression_level
    )
    counts_per_file = records.select("head", "payload").mapInArrow(
        write_partition, "records long"
    )
    record_count = (
        collect_metrics(counts_per_file, records=F.sum("records")).records or 0
    )
    paths.touch(spark, paths.join(folder, "_SUCCESS"))
    return record_count


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's ``.warc`` and ``.warc.gz`` files into ``head`` and ``payload`` columns.

    Each task buffers a few megabytes of a file at a time. Truncated or malformed files raise an error.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.load(folder, pathGlobFilter="*.{warc,warc.gz}").select("path")
    return files.mapInArrow(_read_files, "head binary, payload binary")


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, file_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(uri)
    task_context = TaskContext.get()
    gzip_members = (
        gzip.compress(head.as_py() + payload.as_py() + _RECORD_END, level, mtime=0)
        for batch in batches
        for head, payload in zip(batch["head"], batch["payload"])
    )
    for file_index, first_member in enumerate(gzip_members):
        file_name = f"part-{task_context.partitionId():05d}-{file_index:03d}.warc.gz"
        record_count = 0
        temp_path = f"{folder}/.{file_name}.{task_context.taskAttemptId()}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], gzip_members):
                file.write(member)
                record_count += 1
                if file.tell() >= file_bytes:
                    break
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"records": [record_count]})


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        file_system, path = FileSystem.from_uri(quote(uri, safe=":/@"))
        with file_system.open_input_stream(path) as file:
            records = _parse_records(io.BufferedReader(file, 1 << 20), uri)
            for first_record in records:
                heads, payloads, batch_bytes = [], [], 0
                for head, payload in chain([first_record], records):
                    heads.append(head)
                    payloads.append(payload)
                    if (
                        batch_bytes := batch_bytes + len(head) + len(payload)
                    ) >= _BYTES_PER_BATCH:
                        break
                yield pa.record_batch({"head": heads, "payload": payloads})


def _parse_records(file: BinaryIO, file_name: str) -> Iterator[tuple[bytes, bytes]]:
    while header := file.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError(f"{file_name} has no WARC record where one should begin")
        while not header.endswith(_RECORD_END) and (line := file.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        block = file.read(int(length_match[1])) if length_match else b""
        if not length_match or file.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"{file_name} has a record that is cut short or states a wrong length"
            )
        http_header_end = (
            _BLANK_LINE.search(block) if _HTTP_CONTENT.search(header) else None
        )
        payload_offset = http_header_end.end() if http_header_end else 0
        yield header + block[:payload_offset], block[payload_offset:]
