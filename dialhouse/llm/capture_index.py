"""A two-level index of web captures: sorted, compressed blocks plus a sparse block directory.

Each line holds a reversed-host URL key, a space and the capture as JSON. Each index file covers one key
range and stores gzip members of `block_lines` lines, followed by a directory with the first key, last key
and byte range of each block. A small Parquet manifest, written last, lists the files in the same format.
"""

from __future__ import annotations

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from contextlib import closing
from functools import lru_cache
from itertools import chain, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    from_json,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    struct,
    to_json,
)

from dialhouse.llm.batches import (
    Batches,
    Columns,
    rows_to_columns,
    as_tuples,
    batch_rows,
    map_batches,
)
from dialhouse.llm.gzip_members import GzipMemberReader, GzipMemberWriter

_MAX_UNICODE_CHAR = chr(0x10FFFF)
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\.)?([^/?#:]*)(?::(?:80|443)\b)?([^/?#]*)/?([^#]*)"
_BYTE_RANGE_FIELDS = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
_DIRECTORY_ENTRY_SCHEMA = pa.schema(
    {"first": pa.string(), "last": pa.string(), **_BYTE_RANGE_FIELDS}
)
_INDEX_LINE_SCHEMA = pa.schema({"key": pa.string(), "capture": pa.string()})


def url_key(url: Column) -> Column:
    """Build a URL sort key that keeps a domain's pages together: `org,example,blog)/path?query`.

    Ignores case, scheme, credentials, `www.`, ports 80 and 443, and the fragment. Null is treated as empty.
    """
    port, path = (
        regexp_extract(_normalize_url(url), _URL_PATTERN, group) for group in (2, 3)
    )
    return concat(_reverse_host(url), lit(")"), port, lit("/"), path)


def build_url_ranges(urls: DataFrame) -> DataFrame:
    """Build `lookup_captures` key ranges that match each `url`."""
    return urls.select(url_key(col("url")).alias("first")).withColumn(
        "last", col("first")
    )


def build_domain_ranges(domains: DataFrame) -> DataFrame:
    """Build `lookup_captures` key ranges that match each `domain` and its subdomains."""
    hosts = domains.select(_reverse_host(col("domain")).alias("host"))
    prefixes = hosts.selectExpr("explode(array(host || ')', host || ',')) AS first")
    return prefixes.withColumn("last", concat("first", lit(_MAX_UNICODE_CHAR)))


def build_index(captures: DataFrame, index_dir: str, block_lines: int = 512) -> None:
    """Index captures by `url`, storing all columns as JSON. `index_dir` must not already contain an index.

    Rows are sorted by key and then by content, so the captures of a hot URL are spread across files.
    Writes at most one file per shuffle partition.
    """

    def write_partition(batches: Batches) -> Iterator[Columns]:
        lines = chain.from_iterable(map(as_tuples, batches))
        block = list(islice(lines, block_lines))
        if not block:
            return
        directory = []
        with GzipMemberWriter(f"{index_dir}/blocks", ".cdx.gz") as writer:
            while block:
                byte_range = writer.add(
                    "".join(f"{key} {capture}\n" for key, capture in block).encode()
                )
                directory.append((block[0][0], block[-1][0], writer.name, *byte_range))
                block = list(islice(lines, block_lines))
            byte_range = writer.add(json.dumps(directory).encode())
        yield rows_to_columns(
            [(directory[0][0], directory[-1][1], writer.name, *byte_range)],
            _DIRECTORY_ENTRY_SCHEMA,
        )

    lines = captures.select(
        url_key(col("url")).alias("key"), to_json(struct("*")).alias("capture")
    )
    sorted_lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    map_batches(sorted_lines, write_partition, _DIRECTORY_ENTRY_SCHEMA).write.parquet(
        f"{index_dir}/files"
    )


def locate_blocks(key_ranges: DataFrame, index_dir: str) -> DataFrame:
    """Return the file, offset and length of each block that overlaps an inclusive (first, last) key range."""
    manifest = key_ranges.sparkSession.read.parquet(f"{index_dir}/files")
    file_entries = sorted(map(tuple, manifest.collect()))

    def find_blocks(batches: Batches) -> Iterator[Columns]:
        with closing(GzipMemberReader(f"{index_dir}/blocks")) as reader:
            read_directory = lru_cache(4)(
                lambda *location: json.loads(reader.read(*location))
            )
            blocks = (
                (first, last, *block_location)
                for first, last in chain.from_iterable(map(as_tuples, batches))
                for directory_location in _find_overlapping_entries(
                    file_entries, first, last
                )
                for block_location in _find_overlapping_entries(
                    read_directory(*directory_location), first, last
                )
            )
            yield from batch_rows(blocks, _DIRECTORY_ENTRY_SCHEMA)

    unique_ranges = key_ranges.select("first", "last").dropna().distinct()
    return map_batches(
        unique_ranges.repartitionByRange("first").sortWithinPartitions("first"),
        find_blocks,
        _DIRECTORY_ENTRY_SCHEMA,
    )


def lookup_captures(key_ranges: DataFrame, index_dir: str, schema: str) -> DataFrame:
    """Return the captures in each distinct key range, parsed with the DDL `schema`.

    Binary searches the directory for blocks and then each block for lines, so only overlapping blocks
    are read. Blocks are repartitioned before reading to spread a wide range or hot URL across tasks.
    A capture that falls in two different ranges is returned twice.
    """

    def search_blocks(batches: Batches) -> Iterator[Columns]:
        with closing(GzipMemberReader(f"{index_dir}/blocks")) as reader:

            @lru_cache(1)
            def read_block(*location) -> list[list[str]]:
                return [
                    line.split(" ", 1)
                    for line in reader.read(*location).decode().split("\n")[:-1]
                ]

            def read_key_range(first: str, last: str, *location) -> list[list[str]]:
                lines = read_block(*location)
                get_key = itemgetter(0)
                return lines[
                    bisect_left(lines, first, key=get_key) : bisect_right(
                        lines, last, key=get_key
                    )
                ]

            requests = chain.from_iterable(map(as_tuples, batches))
            yield from batch_rows(
                (line for request in requests for line in read_key_range(*request)),
                _INDEX_LINE_SCHEMA,
            )

    blocks = locate_blocks(key_ranges, index_dir).repartition("file", "offset")
    lines = map_batches(
        blocks.sortWithinPartitions("file", "offset"), search_blocks, _INDEX_LINE_SCHEMA
    )
    return lines.select(
        from_json("capture", schema, {"mode": "FAILFAST"}).alias("row")
    ).select("row.*")


def _normalize_url(url: Column) -> Column:
    text = make_valid_utf8(coalesce(url.cast("string"), lit("")))
    return regexp_replace(lower(text), r"[\x00-\x20]", "%20")


def _reverse_host(url: Column) -> Column:
    return array_join(
        reverse(split(regexp_extract(_normalize_url(url), _URL_PATTERN, 1), r"\.")), ","
    )


def _find_overlapping_entries(
    entries: Sequence[Sequence], first: str, last: str
) -> Iterator[Sequence]:
    """Return the (file, offset, length) of each sorted directory entry that overlaps the key range."""
    start = bisect_left(entries, first, key=itemgetter(1))
    stop = bisect_right(entries, last, key=itemgetter(0))
    return (entry[2:] for entry in entries[start:stop])
