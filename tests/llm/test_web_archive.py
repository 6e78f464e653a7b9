"""Test the content-addressed archive and WARC I/O: exact round trips, corruption and SQL parity."""

import gzip
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import CONFLICTING_COLUMNS, generate_text
from tests.support import assert_rows_equal
from tillbook import sqlspec
from tillbook.llm.corpus_queries import archived_pages
from tillbook.llm.warc import read_warc, write_warc
from tillbook.llm.web_archive import WebArchive

# Synthetic pages, some of which try to inject headers or record boundaries.
FAKE_RECORD_PAYLOAD = "x" * 1000 + "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
EDGE_CASE_PAGES = [
    *[(n, f"http://example.org/{n}", "é" * 500) for n in range(40)],
    *[(n, "http://example.org/small", "y" * 999) for n in (50, 51)],
    *[(60, "http://example.org/twice", FAKE_RECORD_PAYLOAD)] * 2,
    (59, "http://example.org/a b\r\nWARC-Type: revisit", FAKE_RECORD_PAYLOAD),
    (None, None, FAKE_RECORD_PAYLOAD),
    (70, "", None),
    (71, None, ""),
    (None, "http://example.org/long", generate_text(1, 400_000)),
]


def record(warc_type: bytes, content_type: bytes, block: bytes) -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type:  %s\r\nContent-Type: %s\r\ncontent-length:%d\r\n\r\n"
    )
    return header % (warc_type, content_type, len(block)) + block + b"\r\n\r\n"


IMAGE = bytes(range(256)) * 9
THIRD_PARTY_RECORDS = [
    record(b"warcinfo", b"application/warc-fields", b"software: made up\r\n\r\n"),
    record(
        b"response",
        b"application/http",
        b"HTTP/1.1 200 OK\r\nDate: Monday\r\nX: \xff\r\n\r\n" + IMAGE,
    ),
    record(
        b"response", b"application/http", b"HTTP/1.0 200 OK\nDate: Tuesday\n\n" + IMAGE
    ),
    *[record(b"resource", b"image/png", IMAGE)] * 2,
    record(b"metadata", b"text/plain", b""),
]


def query_expected_rows(data_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW pages AS SELECT page_id, url, html FROM '{data_dir}/pages.parquet'"
        )
        return conn.execute(sqlspec.load_statement("archived_pages")).fetchall()


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_query_matches_sql_spec(spark, data_dirs):
    assert_rows_equal(
        archived_pages(spark, data_dirs["sf0.01"]),
        query_expected_rows(data_dirs["sf0.01"]),
    )


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_match_sql_spec_and_payloads_are_deduplicated(
    spark, tmp_path, pages
):
    schema = pa.schema(
        {
            "page_id": pa.int64(),
            **dict.fromkeys(["url", "html", *CONFLICTING_COLUMNS], pa.string()),
        }
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, page)) for page in pages], schema),
        tmp_path / "pages.parquet",
    )
    output = tmp_path / "out put"
    assert_rows_equal(
        archived_pages(spark, str(tmp_path), str(output)), query_expected_rows(tmp_path)
    )
    payloads = [
        bytes(row.payload)
        for row in WebArchive(spark, str(output / "archive")).payloads().collect()
    ]
    assert sorted(payloads) == sorted({html.encode() for _, _, html in pages if html})


@pytest.fixture
def archive(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS[:2]))
    (tmp_path / "in/b.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS[2:]))
    )
    archive = WebArchive(spark, str(tmp_path / "archive"))
    archive.add_records(read_warc(spark, str(tmp_path / "in")), "first")
    return archive


def test_third_party_records_round_trip_byte_for_byte(spark, tmp_path, archive):
    for batch_id in ("first", "second"):
        archive.add_records(read_warc(spark, str(tmp_path / "in")), batch_id)
    assert archive.payloads().count() == 2
    assert write_warc(
        archive.records(), str(tmp_path / "out"), file_bytes=500
    ) == 2 * len(THIRD_PARTY_RECORDS)
    files = list((tmp_path / "out").glob("*.warc.gz"))
    assert len(files) > 4
    assert sorted(
        m for file in files for m in iter_gzip_members(file.read_bytes())
    ) == sorted(2 * THIRD_PARTY_RECORDS)
    with pytest.raises(FileExistsError):
        write_warc(archive.records(), str(tmp_path / "out"))


def test_corrupt_payload_raises(spark, tmp_path, archive):
    # The payloads are corrupted on purpose.
    corrupt_archive = WebArchive(spark, str(tmp_path / "damaged"))
    archive.heads().write.partitionBy("delivery").parquet(
        str(tmp_path / "damaged/heads"), mode="append"
    )
    truncated_df = archive.payloads().selectExpr(
        "address", "substring(payload, 2) AS payload"
    )
    truncated_df.write.parquet(str(tmp_path / "damaged/payloads"), mode="append")
    with pytest.raises(Exception, match="damaged payload"):
        corrupt_archive.records().collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(THIRD_PARTY_RECORDS[1][:-100])
    with pytest.raises(Exception, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()
