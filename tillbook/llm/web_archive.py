"""A content-addressed web archive that reconstructs WARC records byte for byte.

``payloads`` stores deduplicated payloads keyed by SHA-256. ``heads`` stores each record's exact header bytes
and the content address of its payload. Joining the two tables reconstructs the original records.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.corpus import scratch_workspace
from tillbook.llm.warc import format_header_block, get_header_field, write_warc
from tillbook.operators.aggregates import aggregate
from tillbook.operators.reshape import project
from tillbook.storage import paths
from tillbook.storage.scratch import materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Extension field, permitted by the WARC spec, that preserves each page's id in exported files.
_PAGE_ID_HEADER = "Page-ID"


class WebArchive:
    """An archive stored in a folder and loaded in named deliveries. Reusing a name overwrites that delivery.

    Payloads are committed before the heads that reference them, so an interrupted delivery is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._payloads = paths.join(folder, "payloads")
        self._heads = paths.join(folder, "heads")
        for table_path in (self._payloads, self._heads):
            paths.make_folder(spark, table_path)

    def payloads(self) -> DataFrame:
        """Return each stored ``payload`` and its ``address``. Empty payloads are not stored and have no address."""
        return self._spark.read.schema("address binary, payload binary").parquet(
            self._payloads
        )

    def heads(self) -> DataFrame:
        """Return each record's ``head``, payload ``address`` and ``delivery``."""
        return self._spark.read.schema(
            "head binary, address binary, delivery string"
        ).parquet(self._heads)

    def records(self, bucket: int = 0, num_buckets: int = 1) -> DataFrame:
        """Return each record's ``head``, ``payload`` and ``delivery``, optionally for one address hash bucket.

        Evaluating the result raises an error if a payload is missing or corrupt.
        """
        in_bucket = F.pmod(F.xxhash64("address"), F.lit(num_buckets)) == bucket
        joined = (
            self.heads()
            .filter(in_bucket)
            .join(self.payloads().filter(in_bucket), "address", "left")
        )
        digest_matches = _content_address(F.col("payload")).eqNullSafe(F.col("address"))
        integrity_error = F.raise_error(
            F.concat(F.lit("Missing or damaged payload "), F.lower(F.hex("address")))
        )
        payload = F.when(digest_matches, F.coalesce("payload", F.lit(b""))).otherwise(
            integrity_error
        )
        return project(joined, head="head", payload=payload, delivery="delivery")

    def export(self, folder: str, num_passes: int = 2) -> int:
        """Write all records as WARC files under a new folder and return the record count.

        Each pass joins one address hash bucket, so the shuffle never holds all payloads at once.
        """
        with scratch_workspace(self._spark):
            bucket_paths = {
                bucket: paths.join(folder, f"segment-{bucket}")
                for bucket in range(num_passes)
            }
            return sum(
                write_warc(self.records(bucket, num_passes), path)
                for bucket, path in bucket_paths.items()
            )

    def add_records(self, records: DataFrame, delivery: str) -> None:
        """Store records (``head``, ``payload``) unchanged, including duplicates."""
        self._store(
            project(records, head="head", address=_content_address(F.col("payload"))),
            records,
            delivery,
        )

    def add_pages(
        self,
        pages: DataFrame,
        delivery: str,
        revisit_bytes: int = 1000,
        captured_at: datetime | None = None,
    ) -> None:
        """Store one record per row of ``page_id``, ``url`` and ``html``; other columns are ignored.

        When pages share a payload of at least ``revisit_bytes``, the page with the largest id is stored as a
        response and the rest as revisits of it. All other pages are responses. Null html becomes an empty
        payload, a null url becomes ``about:blank``, and null ids sort lowest. Rows tied for the largest id,
        such as duplicate rows, are all responses. Payloads are never truncated, and empty input produces an
        empty delivery.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        pages = project(
            pages,
            page_id=F.col("page_id").cast("long"),
            uri=_sanitise_url(F.col("url")),
            payload=payload,
        )
        warc_date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with scratch_workspace(self._spark) as scratch:
            captures = project(
                pages,
                capture=F.struct("page_id", "uri"),
                address=_content_address(F.col("payload")),
                size=F.length("payload"),
                sha1=F.sha1("payload"),
            )
            captures = scratch.store(captures)
            large_captures = captures.filter(F.col("size") >= revisit_bytes)
            payload_groups = aggregate(
                large_captures,
                ["address"],
                original=F.max("capture"),
                copies=F.count("*"),
            )
            captures = captures.join(
                scratch.store(payload_groups.filter("copies > 1")), "address", "left"
            )
            self._store(_build_page_headers(captures, warc_date), pages, delivery)

    def _store(self, heads: DataFrame, payloads: DataFrame, delivery: str) -> None:
        if not delivery.replace("-", "_").isidentifier():
            raise ValueError(
                "A delivery's name begins with a letter and has only letters, digits, - and _"
            )
        payloads = payloads.filter(F.length("payload") > 0)
        incoming = project(
            payloads, address=_content_address(F.col("payload")), payload="payload"
        )
        # Detect hash collisions: the min and max payload for a digest match only if all its payloads are identical.
        deduplicated = aggregate(
            incoming, ["address"], least=F.min("payload"), greatest=F.max("payload")
        )
        verified_payload = F.when(F.col("least") == F.col("greatest"), F.col("least"))
        verified_payload = verified_payload.otherwise(
            F.raise_error("Different payloads have the same SHA-256")
        )
        new_payloads = deduplicated.join(self.payloads(), "address", "left_anti")
        new_payloads = project(
            new_payloads, address="address", payload=verified_payload
        )
        with scratch_workspace(self._spark):
            new_payloads.write.parquet(self._payloads, mode="append")
            heads.write.parquet(
                paths.join(self._heads, f"delivery={delivery}"), mode="overwrite"
            )


def resolve_page_captures(records: DataFrame) -> DataFrame:
    """Extract page metadata from WARC records, resolving each revisit to the response that holds its payload.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-1), ``record_type``, ``refers_to`` (the
    page a revisit references) and ``url``. Size and digest are computed from the payload rather than read from
    the headers, and are null for a revisit whose response is missing. Other record types are dropped.
    """
    head = F.col("head")
    captures = project(
        records,
        page_id=get_header_field(head, _PAGE_ID_HEADER).try_cast("long"),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha1("payload"),
        record_type=get_header_field(head, "WARC-Type"),
        url=get_header_field(head, "WARC-Target-URI"),
        holder=F.coalesce(
            get_header_field(head, "WARC-Refers-To"),
            get_header_field(head, "WARC-Record-ID"),
        ),
    )
    captures = materialize(captures)
    responses = captures.filter("record_type = 'response'")
    content = F.max(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    )
    response_lookup = materialize(
        aggregate(responses, ["holder"], content=content).select("holder", "content.*")
    )
    revisits = captures.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = responses.unionByName(
        revisits.join(response_lookup, "holder", "left"), allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _content_address(payload: Column) -> Column:
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _sanitise_url(url: Column) -> Column:
    """Make a URL safe for a header line: strip control characters, as browsers do, and percent-encode spaces."""
    printable = F.trim(F.regexp_replace(url.cast("string"), r"[\x00-\x1F\x7F]", ""))
    return F.coalesce(
        F.nullif(F.regexp_replace(printable, " ", "%20"), F.lit("")),
        F.lit("about:blank"),
    )


def _build_page_headers(captures: DataFrame, warc_date: str) -> DataFrame:
    """Build the WARC and HTTP headers for each capture. Revisits have no payload, so their address is null."""
    is_revisit = F.col("original").isNotNull() & ~F.col("original.page_id").eqNullSafe(
        F.col("capture.page_id")
    )

    def build_record_id(capture_col: str) -> Column:
        digest = F.md5(
            F.to_json(
                F.struct(
                    f"{capture_col}.page_id",
                    f"{capture_col}.uri",
                    "sha1",
                    F.lit(warc_date),
                )
            )
        )
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = format_header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("capture"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("capture.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        _PAGE_ID_HEADER: F.col("capture.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(format_header_block("WARC/1.1", warc_fields), http_header).cast(
        "binary"
    )
    return project(captures, head=head, address=F.when(~is_revisit, F.col("address")))
