import gzip
import re
from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import lit

from dialhouse.llm.capture_index import (
    build_index,
    build_domain_ranges,
    locate_blocks,
    lookup_captures,
    url_key,
    build_url_ranges,
)
from dialhouse.llm.warc import read_captures, write_archives
from dialhouse.operators.frames import create_literal_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset

# Synthetic payload that mimics the boundary between two WARC records.
FAKE_WARC_HEADER_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0" * 5


def test_url_key_normalises_urls_to_sort_by_domain(spark):
    expected_keys = {
        "https://user@WWW.Blog.Example.org:443/A b?q=1#top": "org,example,blog)/a%20b?q=1",
        "http://example.org": "org,example)/",
        "example.org:8080/x": "org,example):8080/x",
        None: ")/",
    }
    assert list(
        spark.range(1).select(*(url_key(lit(url)) for url in expected_keys)).first()
    ) == list(expected_keys.values())


def test_round_trip_preserves_pages_and_resolves_revisits(
    either_spark, make_table, tmp_path
):
    cases = [
        (5, "http://a.test/1", FAKE_WARC_HEADER_PAYLOAD, 0),
        (0, "http://b.test/é \r\nWARC-Type: x", FAKE_WARC_HEADER_PAYLOAD, None),
        (0, "http://b.test/é \r\nWARC-Type: x", FAKE_WARC_HEADER_PAYLOAD, None),
        (None, "http://a.test/1#again", FAKE_WARC_HEADER_PAYLOAD, 0),
        (10, None, "x" * 99, None),
        (11, "", "x" * 99, None),
        (12, "no url", "é" * 50, None),
        (13, "no url", "é" * 50, 12),
        (14, "http://a.test/\u2028", None, None),
        (15, "http://a.test/😀", "", None),
        (None, "http://a.test/long", generate_text(1000, 1) * 1000, None),
    ]
    pages = with_conflicting_columns(make_table("pages", cases, either_spark))
    write_archives(pages, tmp_path.as_uri(), max_file_bytes=700, block_lines=2)
    assert to_multiset(
        map(tuple, read_captures(build_url_ranges(pages), tmp_path.as_uri()).collect())
    ) == to_multiset(
        (
            page_id,
            url,
            "response" if refers_to is None else "revisit",
            refers_to,
            (html or "").encode(),
        )
        for page_id, url, html, refers_to in cases
    )


def test_archives_are_standard_gzipped_warc_and_corruption_is_detected(
    make_table, tmp_path
):
    pages = make_table(
        "pages", [(n, f"http://a.test/{n}", "<p>" * 40) for n in (1, 2)]
    ).coalesce(1)
    write_archives(
        pages, str(tmp_path), datetime(2027, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
    )
    (warc_path,) = (tmp_path / "warc").iterdir()
    remaining = gzip.decompress(warc_path.read_bytes()).decode()
    records = {}
    while remaining:
        header, remaining = remaining.split("\r\n\r\n", 1)
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header))
        length = int(fields["Content-Length"])
        assert (
            header.startswith("WARC/1.1\r\n")
            and remaining[length : length + 4] == "\r\n\r\n"
        )
        records[fields["WARC-Type"]], remaining = (
            fields | {"block": remaining[:length]},
            remaining[length + 4 :],
        )
    response = records["response"]
    revisit = records["revisit"]
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert response["block"] == revisit["block"] + "<p>" * 40
    assert (response["WARC-Date"], response["WARC-Target-URI"]) == (
        "2027-01-02T03:04:05Z",
        "http://a.test/1",
    )
    warc_path.write_bytes(warc_path.read_bytes()[:-6] + bytes(6))
    with pytest.raises(Exception, match="decompressing"):
        read_captures(build_url_ranges(pages), str(tmp_path)).collect()


def test_lookups_read_only_matching_index_blocks(spark, tmp_path):
    hosts = ["a.test", "www.a.test", "sub.a.test", "ab.test", "a-b.test", "test"]
    urls = [f"http://{host}/{n}" for host in hosts for n in range(200)] + [
        "http://hot.test/"
    ] * 600
    index_dir = str(tmp_path / "index")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    build_index(
        create_literal_df(
            session, [{"n": n, "url": url} for n, url in enumerate(urls)]
        ),
        index_dir,
        16,
    )

    def search_index(ranges):
        matched_ids = sorted(
            row.n for row in lookup_captures(ranges, index_dir, "n bigint").collect()
        )
        return matched_ids, locate_blocks(ranges, index_dir).collect()

    lookup_rows = [
        {"url": url}
        for url in ("https://AB.test/7", "http://ab.test/7", "http://zz.test/")
    ]
    matched_ids, blocks = search_index(
        build_url_ranges(create_literal_df(spark, lookup_rows))
    )
    assert matched_ids == [607] and len(blocks) == 1
    matched_ids, blocks = search_index(
        build_url_ranges(create_literal_df(spark, [{"url": "hot.test"}]))
    )
    assert (
        matched_ids == list(range(1200, 1800))
        and len({block.file for block in blocks}) > 1
    )
    matched_ids, blocks = search_index(
        build_domain_ranges(create_literal_df(spark, [{"domain": "a.test"}]))
    )
    assert matched_ids == list(range(600)) and len(blocks) < 50
