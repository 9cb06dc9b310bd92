"""Store web pages as WARC 1.1 archives, with an index for lookups by URL.

Each record is a separate gzip member, so it can be read by its byte range. Payloads are
deduplicated: duplicate captures are written as ``revisit`` records that reference the original.
"""

import hashlib
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, nvl, sha2, struct, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm import capture_index
from ledgerloom.llm.arrays import batch_slices
from ledgerloom.llm.gzip_members import read_members, write_members
from ledgerloom.llm.prefilter import bloom_filter_condition
from ledgerloom.operators.frames import union_all, with_column_once
from ledgerloom.operators.joins import lookup_join
from ledgerloom.session import get_shuffle_partitions
from ledgerloom.sources.files import Location
from ledgerloom.sources.scratch import materialize, scratch_scope

RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, refers_to_url string, "
    "payload_bytes long, payload_digest string, payload binary"
)

# WARC profile URI for a revisit whose payload digest matches an earlier record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"
_DOUBLE_CRLF = b"\r\n\r\n"
_READ_BYTES = 1 << 20


@dataclass(frozen=True)
class WebArchive:
    """A folder containing ``records/*.warc.gz`` files and their ``index``."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        min_revisit_bytes: int = 100,
        file_bytes: int = 256 << 20,
        block_lines: int = 3000,
    ) -> None:
        """Write and index a record for each row of ``pages`` (``page_id``, ``url``, ``html``).

        The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Among identical
        payloads of at least ``min_revisit_bytes``, those with the smallest id are written as
        responses and the rest as revisits. A page with a null id is never referenced by a revisit.
        A null URL is indexed as an empty URL. Duplicate rows produce duplicate records, and extra
        columns are ignored. Files roll over once they reach ``file_bytes`` uncompressed. Payloads
        are never truncated, and empty input produces an empty archive. Raises ``FileExistsError``
        if the folder already has an index.
        """
        if Location(self.spark, f"{self._index}/files").has_files():
            raise FileExistsError(f"{self.folder} already holds an archive")
        self._records.make_folder()
        folder = self._records.uri
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = StructType(StructType.fromDDL(capture_index.CAPTURE_SCHEMA).fields[1:])
        arrow_schema = to_arrow_schema(schema)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for first_row in rows:
                captures = _write_file(
                    folder, chain([first_row], rows), date, file_bytes
                )
                yield pa.RecordBatch.from_pylist(captures, arrow_schema)

        with scratch_scope():
            captures_df = _with_originals(pages, min_revisit_bytes).mapInArrow(
                write_files, schema
            )
            keyed_df = captures_df.select(
                capture_index.url_key(col("url")).alias("url_key"), "*"
            )
            capture_index.write_index(materialize(keyed_df), self._index, block_lines)

    def captures(self, urls: DataFrame) -> DataFrame:
        """Return the record locations for each ``url``, matched on the normalized URL key."""
        return capture_index.find_captures_by_url(urls, self._index)

    def site_captures(self, sites: DataFrame) -> DataFrame:
        """Return the record locations for the host of each ``url``, including subdomains."""
        return capture_index.find_captures_by_site(sites, self._index)

    def read(self, captures: DataFrame) -> DataFrame:
        """Read the records at the captures' byte ranges as ``RECORD_SCHEMA`` rows.

        Revisits have a null ``payload``, but size and digest always describe the full payload.
        The read fails if a response does not match its recorded digest.
        """
        folder = self._records.uri
        schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for batch_slice in batch_slices(
                    batch["length"].to_numpy(), _READ_BYTES
                ):
                    urls, *ranges = batch[batch_slice].to_pydict().values()
                    records = map(
                        _parse_record, read_members(folder, zip(*ranges, strict=True))
                    )
                    rows = [
                        {"url": url, **row}
                        for url, row in zip(urls, records, strict=True)
                    ]
                    yield pa.RecordBatch.from_pylist(rows, schema)

        ranges_df = captures.select("url", "file", "offset", "length")
        # Range rows are small but trigger large reads, so Spark must not coalesce their partitions.
        offset_bucket = floor(col("offset") / _READ_BYTES)
        partitioned_df = ranges_df.repartition(
            get_shuffle_partitions(self.spark), "file", offset_bucket
        )
        return partitioned_df.sortWithinPartitions("file", "offset").mapInArrow(
            read_ranges, RECORD_SCHEMA
        )

    def pages(self, captures: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and ``html`` for each capture, resolving revisit payloads."""
        records = materialize(self.read(captures))
        revisits = records.where("payload IS NULL").drop("payload")
        references = revisits.select(
            "payload_digest", col("refers_to_url").alias("url")
        ).distinct()
        originals = self.captures(references).where("record_type = 'response'")
        originals = originals.dropDuplicates(["payload_digest"]).join(
            references, "payload_digest", "semi"
        )
        payloads = self.read(originals).select("payload_digest", "payload")
        resolved = records.where("payload IS NOT NULL")
        resolved = resolved.unionByName(
            lookup_join(revisits, payloads, "payload_digest")
        )
        return resolved.select(
            "page_id", "url", col("payload").cast("string").alias("html")
        )

    @property
    def _records(self) -> Location:
        return Location(self.spark, f"{self.folder}/records")

    @property
    def _index(self) -> str:
        return f"{self.folder}/index"


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload and digest and, for revisits, the id and URL of the ``original``."""
    payload = nvl("html", lit("")).cast("binary")
    pages = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    pages = with_column_once(pages, "payload_digest", sha2("payload", 256))
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "url")))
    originals = materialize(
        pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(first_page.alias("original"), count("*").alias("captures"))
        .where("captures > 1")
        .drop("captures")
    )
    is_original = col("original.page_id").eqNullSafe(col("page_id"))
    # Prefilter with a Bloom filter so that only possible duplicates go through the join.
    maybe_duplicate = bloom_filter_condition(originals, "payload_digest")
    matched = lookup_join(
        pages.where(maybe_duplicate), originals, "payload_digest", "left"
    )
    matched = matched.withColumn("original", when(~is_original, col("original")))
    return union_all([pages.where(~maybe_duplicate), matched])


def _write_file(
    folder: str, pages: Iterator[dict], date: str, file_bytes: int
) -> list[dict]:
    """Write pages to one file until it reaches ``file_bytes``, and return their captures."""
    captures = []

    def generate_records() -> Iterator[bytes]:
        bytes_written = 0
        while bytes_written < file_bytes and (page := next(pages, None)):
            page["record_type"] = "revisit" if page["original"] else "response"
            record = _format_record(page, date)
            del page["payload"]
            captures.append(page)
            bytes_written += len(record)
            yield record

    file_name, ranges = write_members(folder, ".warc.gz", generate_records())
    for capture, (offset, length) in zip(captures, ranges, strict=True):
        capture.update(file=file_name, offset=offset, length=length)
    return captures


def _format_record(page: dict, date: str) -> bytes:
    """Serialize a WARC record. ``Page-ID`` and the two ``Original`` fields are extensions."""
    digest = page["payload_digest"]
    original = page["original"]
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if original else page["payload"]
    )
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "Original-Page-ID": original["page_id"],
            "Original-URL": json.dumps(original["url"]),
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + _DOUBLE_CRLF


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_DOUBLE_CRLF)
    fields = _parse_header(warc_header)
    http_header, _, payload = body[: int(fields["Content-Length"])].partition(
        _DOUBLE_CRLF
    )
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    is_revisit = fields["WARC-Type"] == "revisit"
    if not is_revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_type": fields["WARC-Type"],
        "refers_to": int(fields["Original-Page-ID"]) if is_revisit else None,
        "refers_to_url": json.loads(fields["Original-URL"]) if is_revisit else None,
        "payload_bytes": (
            int(_parse_header(http_header)["Content-Length"])
            if is_revisit
            else len(payload)
        ),
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_header(header: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])


def _record_id(page: dict, digest: str, date: str) -> str:
    name = f"{date} {page['page_id']} {page['url']} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(url: str | None) -> str:
    return quote(url or "about:blank", _URL_SAFE_CHARACTERS)
