"""Write web pages to WARC 1.1 archives with payload deduplication, and read them through a capture index."""

from __future__ import annotations

import hashlib
import string
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime, timezone
from functools import lru_cache
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, octet_length, sha2

from dialhouse.llm.batches import (
    Batches,
    Columns,
    as_tuples,
    batch_rows,
    map_batches,
    slice_batches,
)
from dialhouse.llm.capture_index import build_index, lookup_captures
from dialhouse.llm.gzip_members import GzipMemberReader, GzipMemberWriter
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.scratch import materialize, scratch_scope

RESPONSE, REVISIT = "response", "revisit"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_BYTES_PER_READER = 1 << 20
_LOCATION_DDL = "struct<file: string, offset: bigint, length: bigint>"
_CAPTURE_DDL = (
    f"page_id bigint, url string, record {_LOCATION_DDL}, original {_LOCATION_DDL}"
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "digest": pa.string(),
        "is_original": pa.bool_(),
        "is_revisit": pa.bool_(),
        "record": pa.struct(
            {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
        ),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    base_path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    max_file_bytes: int = 1 << 30,
    block_lines: int = 512,
) -> None:
    """Write one record per page (page_id, url, html) to `base_path/warc` and an index to `base_path/index`.

    `base_path` must be an absolute path or URI that Spark and PyArrow can access from every executor. Each
    record is a separate gzip member, and files roll over at `max_file_bytes`. Among pages with identical
    payloads of at least `min_revisit_bytes`, the smallest page_id is written as a response and the rest as
    revisits. Only digests are grouped, so copies of a payload are never shuffled into a single task. The
    index is committed last and references only files from successful task attempts; a lost executor may
    leave orphaned files.

    Null html becomes an empty payload, long html is not truncated, and a null or empty URL is written as
    `about:blank`. A page with a null id can be a revisit but never an original. Duplicate rows each produce
    a record of the same type. Empty input produces an empty index, and other columns are ignored.
    """
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    warc_date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_files(batches: Batches) -> Iterator[tuple]:
        rows = chain.from_iterable(map(as_tuples, slice_batches(batches, "payload")))
        for first_row in rows:
            with GzipMemberWriter(f"{base_path}/warc", ".warc.gz") as writer:
                for digest, page_id, url, payload, original in chain([first_row], rows):
                    refers_to = (
                        original
                        if original and original["page_id"] != page_id
                        else None
                    )
                    byte_range = writer.add(
                        _format_record(
                            page_id, url, payload, digest, refers_to, warc_date
                        )
                    )
                    yield page_id, url, digest, original != refers_to, bool(
                        refers_to
                    ), (writer.name, *byte_range)
                    if writer.size >= max_file_bytes:
                        break

    with scratch_scope():
        payloads = pages.selectExpr(
            "bigint(page_id) AS page_id",
            "make_valid_utf8(string(url)) AS url",
            "binary(coalesce(string(html), '')) AS payload",
        ).withColumn("digest", sha2("payload", 256))
        digest_groups = payloads.filter(
            octet_length("payload") >= min_revisit_bytes
        ).groupBy("digest")
        originals = digest_groups.agg(
            expr("count(*) AS copies"),
            expr(
                "min(struct(page_id, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
        )
        originals = materialize(
            originals.filter("copies > 1").drop("copies"), "originals"
        )
        records = lookup_join(payloads, originals, "digest", "left")
        write_results = map_batches(
            records,
            lambda batches: batch_rows(write_files(batches), _WRITE_RESULT_SCHEMA),
            _WRITE_RESULT_SCHEMA,
        )
        build_index(
            _resolve_revisits(materialize(write_results, "records")),
            f"{base_path}/index",
            block_lines,
        )


def read_captures(ranges: DataFrame, base_path: str) -> DataFrame:
    """Return page_id, url, record_type, refers_to and payload for the captures in the given key ranges.

    Build the ranges with `build_url_ranges` or `build_domain_ranges` from `capture_index`. Only the bytes
    of matching records are read. A revisit gets the payload of the response whose page_id is `refers_to`.
    A length or digest mismatch raises an error. URLs that were never captured produce no rows.
    """

    def read_records(batches: Batches) -> Iterator[tuple]:
        warc_dir = f"{base_path}/warc"
        with closing(GzipMemberReader(warc_dir)) as reader, closing(
            GzipMemberReader(warc_dir)
        ) as original_reader:
            read_original_payload = lru_cache(16)(
                lambda *location: _parse_record(original_reader.read(*location))[1]
            )
            for url, record, original in chain.from_iterable(map(as_tuples, batches)):
                fields, payload = _parse_record(reader.read(*record.values()))
                if fields["WARC-Type"] == REVISIT:
                    payload = read_original_payload(*original.values())
                if (
                    fields["WARC-Payload-Digest"]
                    != f"sha256:{hashlib.sha256(payload).hexdigest()}"
                ):
                    raise ValueError(
                        f"The payload at {record} doesn't match its digest"
                    )
                raw_ids = (fields.get("Page-ID"), fields.get("Refers-To-Page-ID"))
                page_id, refers_to = (
                    None if raw_id is None else int(raw_id) for raw_id in raw_ids
                )
                yield page_id, url, fields["WARC-Type"], refers_to, payload

    def read_partition(batches: Batches) -> Iterator[Columns]:
        return batch_rows(
            read_records(batches), _RECORD_SCHEMA, weigh=lambda row: len(row[-1])
        )

    captures = lookup_captures(ranges, f"{base_path}/index", _CAPTURE_DDL).select(
        "url", "record", "original"
    )
    # An explicit partition count stops AQE from coalescing partitions based on these small pointer rows.
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = captures.repartition(
        num_partitions, "record.file", expr(f"record.offset DIV {_BYTES_PER_READER}")
    )
    return map_batches(
        partitioned.sortWithinPartitions("record"), read_partition, _RECORD_SCHEMA
    )


def _resolve_revisits(write_results: DataFrame) -> DataFrame:
    """Return the captures to index. Revisits include their `original` location to avoid a second lookup."""
    original_locations = (
        write_results.filter("is_original")
        .groupBy("digest")
        .agg(expr("min(record) AS original"))
    )
    resolved = lookup_join(
        write_results,
        materialize(original_locations, "original-places"),
        "digest",
        "left",
    )
    return resolved.selectExpr(
        "page_id", "url", "record", "IF(is_revisit, original, NULL) AS original"
    )


def _format_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    refers_to: dict | None,
    warc_date: str,
) -> bytes:
    fields = {
        "WARC-Type": REVISIT if refers_to else RESPONSE,
        "WARC-Record-ID": _make_record_id(page_id, url, digest, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_fields)
    if refers_to:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(
                refers_to["page_id"], refers_to["url"], digest, warc_date
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(refers_to["url"]),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": refers_to["page_id"],
        }
    else:
        block += payload
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC header fields and HTTP payload."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    content_length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or body[content_length:] != _BLANK_LINE:
        raise ValueError(f"Malformed WARC record {fields.get('WARC-Record-ID')}")
    return fields, body[:content_length].partition(_BLANK_LINE)[2]


def _make_record_id(
    page_id: int | None, url: str | None, digest: str, warc_date: str
) -> str:
    """Build a deterministic record id, so a revisit can reference its original without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest} {warc_date}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=string.punctuation)
