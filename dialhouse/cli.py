"""The command line: `python -m dialhouse COMMAND`, or `spark-submit` of `__main__.py`."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from dialhouse.plans.backfill import backfill_date_range
from dialhouse.plans.catalog import register_in_catalog, update_catalog
from dialhouse.plans.daily_update import apply_all_deliveries
from dialhouse.plans.full_load import (
    IntegrityError,
    count_rows,
    create_tables,
    load_warehouse,
)
from dialhouse.plans.retention import find_unreferenced_folders
from dialhouse.plans.views import publish_store_views
from dialhouse.schema import FACTS, FEEDS
from dialhouse.session import build_session
from dialhouse.sources.csv_files import (
    MalformedFeedError,
    MissingFeedError,
    locate_feed,
    read_feed,
)
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.lease import ConcurrentWriteError
from dialhouse.sources.store import MissingTableError, Store
from dialhouse.streaming.jobs import STREAM_JOBS, follow_landing_folder
from dialhouse.streaming.runner import CheckpointMismatchError
from dialhouse.streaming.subscribers import SUBSCRIBER_BASE, current_subscribers
from dialhouse.warehouse.checks import audit_warehouse
from dialhouse.warehouse.layout import Star

log = logging.getLogger("dialhouse")

# Failures whose message tells the user all that they need.
_EXPECTED_ERRORS = (
    CheckpointMismatchError,
    ConcurrentWriteError,
    IntegrityError,
    MalformedFeedError,
    MissingFeedError,
    MissingTableError,
)


def create(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the twelve tables where they are absent."""
    create_tables(Store(spark, options.warehouse))


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the warehouse's contents from a folder of the nine CSV feeds."""
    report = load_warehouse(spark, options.feed_dir, options.warehouse, options.strict)
    for fact in FACTS:
        print(f"{fact.name}: {report.row_counts[fact.name]}")


def deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply the subscriber_updates and feed_records tables of a folder to the warehouse."""
    store = Store(spark, options.warehouse, options.wait)
    apply_all_deliveries(store, read_feeds(spark, options.data_dir))
    count_rows(Star(store.snapshot())).show()


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace the facts from first_day to last_day by those in a folder of the four CSV event feeds."""

    def stage(name: str) -> DataFrame:
        return read_feed(
            spark, locate_feed(spark, options.feed_dir, FEEDS[name]), FEEDS[name]
        )

    backfill_date_range(
        Store(spark, options.warehouse),
        Feeds(stage),
        options.first_day,
        options.last_day,
    )


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Give the tables and marts permanent views in a database of the catalog."""
    register_in_catalog(Store(spark, options.warehouse), options.database)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in a folder, with master tables from data_dir."""
    masters = read_feeds(spark, options.data_dir)
    store = Store(spark, options.store)
    query = follow_landing_folder(
        options.job, options.landing_dir, masters, store, options.interval
    )
    query.awaitTermination()


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Check the warehouse's keys, required columns and text lengths; fail on any violation."""
    if violations := audit_warehouse(
        spark, Star(Store(spark, options.warehouse).snapshot())
    ):
        raise IntegrityError(violations)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the small files that appends leave, and list the folders that are no longer used."""
    store = Store(spark, options.store)
    with store.transaction() as transaction:
        for name in transaction.table_names:
            transaction.compact(transaction.describe(name), options.max_writes)
    update_catalog(store.snapshot())
    print(*map(store.root.child, find_unreferenced_folders(store)), sep="\n")


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query on a store's tables and, if it is a warehouse, its mart views."""
    snapshot = Store(spark, options.store).snapshot()
    publish_store_views(snapshot)
    if SUBSCRIBER_BASE.name in snapshot.table_names:
        current_subscribers(snapshot).createOrReplaceTempView("current_subscribers")
    _write_or_show(spark.sql(options.query), options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query, such as analytics.revenue.arpu_trend, on a folder of Parquet input tables."""
    _write_or_show(options.query(spark, options.data_dir), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "dialhouse", description="A mobile operator's warehouse."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[..., None], *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for path in paths:
            added.add_argument(path)
        return added

    add(create, "warehouse")
    add(load, "feed_dir", "warehouse").add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any constraint is violated",
    )
    add(deliver, "data_dir", "warehouse").add_argument(
        "--wait",
        type=float,
        default=0,
        help="seconds to wait for another writer, such as a stream's batch",
    )
    reloading = add(backfill, "feed_dir", "warehouse")
    for day in ("first_day", "last_day"):
        reloading.add_argument(day, type=date.fromisoformat)
    add(register, "warehouse", "database")
    streaming = add(stream, "landing_dir", "data_dir", "store")
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--interval", help="keep running, with a batch every '1 minute' or so"
    )
    add(check, "warehouse")
    add(compact, "store").add_argument(
        "--max-writes",
        type=int,
        default=8,
        help="leave partitions of up to this many writes alone",
    )
    for querying, query_type in (
        (add(sql, "store"), str),
        (add(report, "data_dir"), _find_query),
    ):
        querying.add_argument("query", type=query_type)
        querying.add_argument(
            "--output", help="write all rows to this new Parquet folder"
        )
        querying.add_argument(
            "--rows", type=int, default=20, help="rows to show without --output"
        )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the process's exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        options.command(spark or build_session(), options)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    except (AnalysisException, SparkRuntimeException) as error:
        # These report a bad query or bad input. Their first line says what, the rest is Spark's plan.
        log.error("%s", str(error).strip().splitlines()[0])
        return 1
    return 0


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.rpartition(".")
    try:
        return getattr(importlib.import_module(f"dialhouse.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)
