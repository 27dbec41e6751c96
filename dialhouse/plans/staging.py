"""Stage and export CSV feeds, and parse and validate delivered records."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from dialhouse.schema import BILLING, FEEDS, USAGE_EVENTS, Table
from dialhouse.session import run_concurrently, start
from dialhouse.sources.csv_files import locate_feed, read_feed, write_feed
from dialhouse.sources.csv_records import (
    validate_records,
    invalid_records,
    parse_records,
    filter_valid_records,
)
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import create_scratch_folder
from dialhouse.sources.store import StoredTable, Transaction, open_store
from dialhouse.warehouse.layout import INVALID_RECORDS_DDL, invalid_records_table

log = logging.getLogger(__name__)

INVALID_RECORDS = StoredTable("invalid_records", INVALID_RECORDS_DDL)


class InvalidRecordsError(ValueError):
    """Raised when strict parsing encounters a record that is invalid for its feed."""


def stage_feed_folder(spark: SparkSession, feed_dir: str) -> Feeds:
    """Read the nine CSV feeds into typed staging tables, also queryable as `staged_<feed>`.

    A missing feed is reported before any work starts. Each feed is parsed once and stored as Parquet,
    so downstream steps benefit from column pruning.
    """
    with staging(spark, feed_dir) as feeds:
        return Feeds.of({name: feeds[name] for name in FEEDS})


@contextmanager
def staging(spark: SparkSession, feed_dir: str) -> Iterator[Feeds]:
    """Run `stage_feed_folder` asynchronously, so a job can use small feeds while large ones are being parsed.

    The first access starts staging all feeds. Accessing a feed blocks until it is ready and raises its errors.
    """
    paths = {name: locate_feed(spark, feed_dir, feed) for name, feed in FEEDS.items()}
    futures: dict[str, Future[DataFrame]] = {}
    submit_lock = Lock()

    def stage_feed(name: str) -> DataFrame:
        staged = read_feed(spark, paths[name], FEEDS[name])
        staged.createOrReplaceTempView(f"staged_{name}")
        return staged

    def wait_for_feed(name: str) -> DataFrame:
        with submit_lock:
            if not futures:
                futures.update(
                    {
                        feed: start(pool, spark, partial(stage_feed, feed))
                        for feed in FEEDS
                    }
                )
        return futures[name].result()

    with ThreadPoolExecutor(len(FEEDS)) as pool:
        yield Feeds(wait_for_feed)


def export_feed_folder(spark: SparkSession, feeds: Feeds, feed_dir: str) -> None:
    """Write the nine feeds to a folder in the layout that `stage_feed_folder` expects."""

    def export_feed(feed: Table) -> None:
        write_feed(feeds[feed.name], f"{feed_dir}/{feed.name}.csv", feed)

    run_concurrently(spark, (partial(export_feed, feed) for feed in FEEDS.values()))


def parse_and_quarantine_records(
    transaction: Transaction, records: DataFrame, feed: Table, strict: bool = False
) -> DataFrame:
    """Return a feed's valid records as typed rows, and quarantine invalid ones with their raw text.

    `records` must contain complete deliveries; reprocessing one overwrites its quarantine partition.
    With `strict`, any invalid record raises `InvalidRecordsError` instead.
    """
    parsed = parse_records(records, feed)
    quarantine = invalid_records_table(feed)
    invalid_dates = transaction.replace_partitions(quarantine, invalid_records(parsed))
    if strict and invalid_dates:
        record = (
            transaction.read(quarantine, invalid_dates).orderBy("record_id").first()
        )
        raise InvalidRecordsError(
            f"{record.file_name}, record {record.record_no}: {record.reason} {record.column_name or ''}"
        )
    if invalid_dates:
        log.warning(
            "%s: invalid records on %s; see %s",
            feed.name,
            ", ".join(invalid_dates),
            quarantine.name,
        )
    return filter_valid_records(parsed)


def read_usage_csv(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse delivered usage records into typed rows, quarantining invalid ones in `target`."""
    records = read_feeds(spark, data_dir)["feed_records"]
    with open_store(spark, target).transaction() as transaction:
        usage = parse_and_quarantine_records(transaction, records, USAGE_EVENTS, strict)
    return usage.select("record_id", *USAGE_EVENTS.columns)


def validate_feed_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the delivered records that fail schema validation, and quarantine them in `target`."""
    store = open_store(spark, target)
    records = read_feeds(spark, data_dir)["feed_records"]
    with store.transaction() as transaction:
        transaction.replace(INVALID_RECORDS, invalid_records(validate_records(records)))
    return (
        store.snapshot()
        .read(INVALID_RECORDS)
        .select("record_id", "feed", "reason", "column_name")
    )


def export_feed_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export billing as a CSV feed, overwrite it with a second export, and read it back."""
    billing = read_feeds(spark, data_dir)[BILLING.name]
    path = target or create_scratch_folder(spark, "billing-feed")
    write_feed(billing, path, BILLING)
    write_feed(billing, path, BILLING)
    return read_feed(spark, path, BILLING)
