"""Tests for the CSV dialect used by feed files and delivered records. Malformed lines are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from dialhouse.plans.staging import InvalidRecordsError, parse_and_quarantine_records
from dialhouse.schema import BILLING, CHANNELS, TARIFFS, USAGE_EVENTS
from dialhouse.sources import csv_files
from dialhouse.sources.csv_files import (
    MalformedFeedError,
    MissingFeedError,
    locate_feed,
    read_feed,
    write_feed,
)
from dialhouse.sources.csv_records import validate_records, parse_records
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.layout import invalid_records_table
from tests.support import to_multiset, records, collect_multiset

VALID_USAGE_FIELDS = "U1,2027-01-04 10:00:00,S1,T1,DATA,C1,5,1,2,3".split(",")


def build_usage_line(**overrides):
    return ",".join(
        (dict(zip(USAGE_EVENTS.columns, VALID_USAGE_FIELDS)) | overrides).values()
    )


def generate_edge_case_strings(count, seed=3):
    rng = random.Random(seed)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "\x00",
        "a",
        "ё",
        "😀",
        "NULL",
    ]
    return [None, ""] + [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(count)
    ]


def test_export_round_trips_without_loss(spark, make_feeds, tmp_path):
    rows = [
        {
            "billing_id": text,
            "op_ts": "2024-03-10 02:30:00",
            "amount": "-0.0001",
            "description": text,
        }
        for text in generate_edge_case_strings(800)
    ]
    billing_df = make_feeds(billing=[*rows, {}, {"amount": "99999999999999.9999"}])[
        "billing"
    ]
    write_feed(billing_df, str(tmp_path), BILLING)
    assert collect_multiset(
        read_feed(spark, str(tmp_path), BILLING)
    ) == collect_multiset(billing_df)


def test_export_uses_feed_csv_dialect(make_feeds, tmp_path):
    row = {
        "billing_id": "",
        "op_ts": "2024-03-10 02:30:01.999",
        "amount": 5,
        "description": ' a "b", c',
    }
    write_feed(make_feeds(billing=[row])["billing"].coalesce(1), str(tmp_path), BILLING)
    (csv_path,) = tmp_path.glob("*.csv")
    assert csv_path.read_text().splitlines() == [
        ",".join(BILLING.columns),
        '"",2024-03-10 02:30:01,,,5.0000,," a ""b"", c"',
    ]


def test_export_overwrites_its_source_and_failed_write_preserves_data(
    spark, make_feeds, tmp_path
):
    path = str(tmp_path)
    write_feed(
        make_feeds(billing=[{"billing_id": "B1"}, {"billing_id": "B2"}])["billing"],
        path,
        BILLING,
    )
    write_feed(
        read_feed(spark, path, BILLING).filter("billing_id = 'B2'"), path, BILLING
    )
    failing_df = read_feed(spark, path, BILLING).filter(
        "raise_error(billing_id) IS NULL"
    )
    with pytest.raises(Exception, match="B2"):
        write_feed(failing_df, path, BILLING)
    assert collect_multiset(
        read_feed(spark, path, BILLING), "billing_id"
    ) == to_multiset([("B2",)])


def test_standard_csv_reader_sees_only_latest_export(spark, make_feeds, tmp_path):
    for billing_ids in (["B1", "B2", "B3"], ["B4"]):
        billing_df = make_feeds(
            billing=[{"billing_id": billing_id} for billing_id in billing_ids]
        )["billing"]
        write_feed(billing_df, str(tmp_path), BILLING)
    for recursive in (False, True):
        raw_df = spark.read.csv(
            str(tmp_path), header=True, recursiveFileLookup=recursive
        )
        assert collect_multiset(raw_df, "billing_id") == to_multiset([("B4",)])


def test_extra_files_in_export_directory_are_read_and_never_deleted(
    spark, make_feeds, tmp_path
):
    channels_df = make_feeds(channels=[{"channel_code": "P1"}])["channels"]
    write_feed(channels_df, str(tmp_path), CHANNELS)
    (tmp_path / "later").mkdir()
    for name in ("P2.csv", "later/P3.csv"):
        (tmp_path / name).write_text(f"header\n{name[-6:-4]},,\n")
    with pytest.raises(FileExistsError, match="P2.csv"):
        write_feed(channels_df, str(tmp_path), CHANNELS)
    assert sorted(
        row[0] for row in read_feed(spark, str(tmp_path), CHANNELS).collect()
    ) == ["P1", "P2", "P3"]
    (tmp_path / "_P4.csv").write_text("header\nP4,,\n")
    with pytest.raises(MalformedFeedError, match="_P4.csv"):
        read_feed(spark, str(tmp_path), CHANNELS)


def test_columns_are_mapped_by_position_and_cast_to_schema_types(spark, tmp_path):
    csv_path = tmp_path / "tariffs.csv"
    csv_path.write_bytes(
        '﻿any,header\r\nT1,"",,t,2024-02-29,\r\nT2," x ",ё,FALSE,,\r\n'.encode()
    )
    assert collect_multiset(read_feed(spark, str(csv_path), TARIFFS)) == to_multiset(
        [
            ("T1", "", None, True, date(2024, 2, 29), None),
            ("T2", " x ", "ё", False, None, None),
        ]
    )


@pytest.mark.parametrize(
    "line", ["T1,a,b,yes,,", "T1,a,b,t,2024,", "T1,a,b,t,2023-02-29,", 'T1,a,b,"",,']
)
def test_invalid_value_raises_with_column_name(spark, tmp_path, line):
    (tmp_path / "tariffs.csv").write_text(f"header\n{line}\n")
    with pytest.raises(
        MalformedFeedError, match="tariffs.(is_active|valid_from): bad_value in line 2"
    ):
        read_feed(spark, str(tmp_path / "tariffs.csv"), TARIFFS).collect()


@pytest.mark.parametrize("line", ["P1,a", "P1,a,b,c", "", "\r", 'P1,"a\nb"'])
def test_wrong_field_count_raises(spark, tmp_path, line):
    (tmp_path / "channels.csv").write_text(f"header\n{line}\n")
    with pytest.raises(
        MalformedFeedError, match="field_count in line 2 of .*channels.csv"
    ):
        read_feed(spark, str(tmp_path / "channels.csv"), CHANNELS).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize(
    "names",
    [["plain, quoted"] * 400, generate_edge_case_strings(400)[1:] + ["long\n" * 900]],
)
def test_large_file_is_split_into_partitions_with_or_without_multiline_fields(
    spark, tmp_path, names, line_end
):
    csv_path = tmp_path / "channels.csv"
    lines = [
        'P{},"{}",'.format(i, name.replace('"', '""')) for i, name in enumerate(names)
    ]
    csv_path.write_bytes(line_end.join(["header", *lines, ""]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    df = read_feed(session, str(csv_path), CHANNELS)
    assert collect_multiset(df) == to_multiset(
        (f"P{i}", name, None) for i, name in enumerate(names)
    )
    assert df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("header", ["", " ", 'un"paired', '"open,', 'a"b,"c'])
def test_header_is_skipped_regardless_of_content(spark, tmp_path, header):
    (tmp_path / "channels.csv").write_bytes(f'{header}\nP1,"a",b\r\nP2,a,b\n'.encode())
    df = read_feed(spark, str(tmp_path / "channels.csv"), CHANNELS)
    assert collect_multiset(df) == to_multiset([("P1", "a", "b"), ("P2", "a", "b")])


@pytest.mark.parametrize("line", ['P1,a,"b', 'P1,a"b,c', 'P1,"a"b,c'])
def test_bad_quoting_raises_instead_of_dropping_rows(spark, tmp_path, line):
    (tmp_path / "channels.csv").write_text(f"header\n{line}\nP2,a,b\n")
    with pytest.raises(
        MalformedFeedError, match="channels: bad_quoting in line 2 of .*channels.csv"
    ):
        read_feed(spark, str(tmp_path / "channels.csv"), CHANNELS).collect()


def test_csv_lines_inside_quoted_field_are_not_parsed_as_records(spark, tmp_path):
    name = "first\n" + "P7,a,b\n" * 300 + 'P8,"",\r\nlast'
    (tmp_path / "channels.csv").write_bytes(
        f'code,name,type\nP1,"{name}",x\nP2,a,b\n'.encode()
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    df = read_feed(session, str(tmp_path / "channels.csv"), CHANNELS)
    assert collect_multiset(df) == to_multiset(
        [("P1", name.replace('""', '"'), "x"), ("P2", "a", "b")]
    )


def test_multiline_field_is_preserved_when_split_size_changes_between_scans(
    spark, tmp_path, monkeypatch
):
    name = "\n".join(["first", *(f"P{i},a,b" for i in range(300)), "last"])
    (tmp_path / "channels.csv").write_text(f'header\nP1,"{name}",x\nP2,a,b\n')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")

    def materialize_then_increase_split_size(df, label):
        materialized_df = materialize(df, label)
        session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        return materialized_df

    monkeypatch.setattr(csv_files, "materialize", materialize_then_increase_split_size)
    channels_df = read_feed(session, str(tmp_path / "channels.csv"), CHANNELS)
    assert collect_multiset(channels_df) == to_multiset(
        [("P1", name, "x"), ("P2", "a", "b")]
    )


def test_single_scan_isolates_only_irregular_lines_and_unmatched_quote_fails_fast(
    spark, tmp_path, monkeypatch
):
    csv_path, steps = tmp_path / "channels.csv", {}

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        steps[label] = (csv_path.as_uri() in df.inputFiles(), materialized_df.count())
        return materialized_df

    monkeypatch.setattr(csv_files, "materialize", materialize_spy)
    body = "P2,a,b\n" * 5000 + 'P3,"two\nlines",c\n'
    csv_path.write_text(f"header\n{body}")
    assert (
        csv_path.as_uri() not in read_feed(spark, str(csv_path), CHANNELS).inputFiles()
    )
    assert steps.pop("staged-channels") == (True, 5003)
    assert all(
        not reads_file and row_count <= 2 for reads_file, row_count in steps.values()
    )
    steps.clear()
    csv_path.write_text(f'header\nP0,a,b\nP1,a,"stray\n{body}')
    with pytest.raises(MalformedFeedError, match="bad_quoting in line 3 of"):
        read_feed(spark, str(csv_path), CHANNELS)
    assert "long-records" not in steps and steps["irregular-lines"] == (False, 3)


def test_locate_feed_resolves_short_name_and_raises_if_missing(spark, tmp_path):
    (tmp_path / "usage.csv").write_text("header\n")
    assert locate_feed(spark, str(tmp_path), USAGE_EVENTS).endswith("/usage.csv")
    with pytest.raises(MissingFeedError, match="billing"):
        locate_feed(spark, str(tmp_path), BILLING)


def test_validate_records_reports_first_matching_reason(make_feeds):
    expected_errors = {
        build_usage_line(): (None, None),
        ",,,,,,,,,": (None, None),
        build_usage_line(event_id='"a,""b""\n"', units='"1.5"'): (None, None),
        build_usage_line(event_id="😀" * 64): (None, None),
        build_usage_line(event_id='"' + 'x""' * 100_000 + '"'): (
            "too_long",
            "event_id",
        ),
        build_usage_line(event_id="x" * 65, units="x"): ("too_long", "event_id"),
        build_usage_line(event_id='a"b') + ",extra": ("bad_quoting", None),
        build_usage_line(event_id='"a"b'): ("bad_quoting", None),
        build_usage_line(revenue_amount='"1"\n'): ("bad_quoting", None),
        build_usage_line() + ",": ("field_count", None),
        "": ("field_count", None),
    }
    bad_values = {
        "event_ts": [
            "2026-02-30 10:00:00",
            "2026-01-01",
            "2026-01-01T10:00:00",
            "2026-01-01 23:59:60",
        ],
        "call_duration_sec": ["12.5", "2147483648", " 1", '""', "٣"],
        "revenue_amount": ["1e3", "1.", ".5", "NaN", "1\n", "99999999999999.99995"],
    }
    for column, values in bad_values.items():
        expected_errors |= {
            build_usage_line(**{column: value}): ("bad_value", column)
            for value in values
        }
    raw_records = records("usage_events", "2027-01-04", *expected_errors)
    raw_records += records("Usage", "2027-01-04", "x", first_id=99)
    validated_rows = validate_records(
        make_feeds(feed_records=raw_records)["feed_records"]
    ).collect()
    assert {
        row.raw_text: (row.reason, row.column_name) for row in validated_rows
    } == expected_errors | {"x": ("unknown_feed", None)}


def test_parse_records_casts_types_without_trimming(make_feeds):
    line = (
        '"",2024-03-10 02:30:00," S,""1""",,DATA ,C1,+007,0.00005,-0.00005,'
        + "0" * 50
        + "1."
        + "4" * 50
    )
    records_df = make_feeds(feed_records=records("usage_events", "2027-01-04", line))[
        "feed_records"
    ]
    non_numeric_values = (
        "",
        datetime(2024, 3, 10, 2, 30),
        ' S,"1"',
        None,
        "DATA ",
        "C1",
    )
    assert parse_records(records_df, USAGE_EVENTS).select(
        USAGE_EVENTS.columns
    ).collect() == [
        (
            *non_numeric_values,
            7,
            Decimal("0.0001"),
            Decimal("-0.0001"),
            Decimal("1.4444"),
        )
    ]


def test_invalid_records_are_quarantined_or_raise_in_strict_mode(make_feeds, store):
    feeds = make_feeds(
        feed_records=records("usage_events", "2027-01-04", build_usage_line(), "oops")
    )
    for _ in range(2):
        with store.transaction() as transaction:
            assert (
                parse_and_quarantine_records(
                    transaction, feeds["feed_records"], USAGE_EVENTS
                ).count()
                == 1
            )
    quarantine_df = store.snapshot().read(invalid_records_table(USAGE_EVENTS))
    assert collect_multiset(
        quarantine_df, "record_no", "raw_text", "reason"
    ) == to_multiset([(3, "oops", "field_count")])
    with pytest.raises(InvalidRecordsError, match="record 3: field_count"):
        with store.transaction() as transaction:
            parse_and_quarantine_records(
                transaction, feeds["feed_records"], USAGE_EVENTS, strict=True
            )
