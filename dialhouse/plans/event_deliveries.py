"""Incremental fact loads: append new deliveries and replay quarantined events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dialhouse.functions.decimals import total
from dialhouse.operators.lookup import lookup_join
from dialhouse.plans.master_deliveries import apply_deliveries, get_delivery_dates
from dialhouse.plans.star_load import extend_calendar, load_star_schema
from dialhouse.schema import DIM_SUBSCRIBER, FACT_USAGE, Fact
from dialhouse.session import run_concurrently
from dialhouse.sources.csv_records import (
    invalid_records,
    parse_records,
    filter_valid_records,
)
from dialhouse.sources.feeds import read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import Snapshot, Store, Transaction, open_store
from dialhouse.warehouse.facts import (
    build_fact,
    get_rejected_events,
    validate_events,
    compute_event_stats,
)
from dialhouse.warehouse.layout import (
    Star,
    applied_records_table,
    delivery_log_table,
    invalid_records_table,
    rejected_rows,
    released_rows,
    stored,
)


def append_deliveries(
    transaction: Transaction, fact: Fact, records: DataFrame
) -> list[date]:
    """Append new raw CSV records to a fact table and return their delivery dates.

    Applied record IDs are committed atomically with the rows, so each record is applied exactly once,
    regardless of which job submits it or how a delivery is split across files and runs. Late-arriving
    events go to the partition for their event month, and existing rows keep their keys. The date and time
    dimensions are extended to cover the new events. Invalid records and rejected events are quarantined.
    """
    new_records, dates = _find_new_records(
        transaction, fact, records.filter(col("feed") == fact.feed.name)
    )
    if not dates:
        return []
    star = Star(transaction)
    parsed = materialize(parse_records(new_records, fact.feed), "parsed")
    events = filter_valid_records(parsed).select(*fact.feed.columns, "record_id")
    run_concurrently(
        transaction.spark,
        [
            lambda: transaction.append(stored(fact), build_fact(fact, events, star)),
            lambda: transaction.append(
                rejected_rows(fact), get_rejected_events(fact, events, star)
            ),
            lambda: transaction.append(
                invalid_records_table(fact.feed), invalid_records(parsed)
            ),
            lambda: transaction.append(applied_records_table(fact), new_records),
            lambda: extend_calendar(
                transaction, materialize(compute_event_stats(fact, events), "tally")
            ),
        ],
    )
    return dates


def daily_usage_totals(snapshot: Snapshot) -> DataFrame:
    """Aggregate the usage fact by date_key: total rows, rows appended from deliveries, and revenue."""
    return (
        snapshot.read(stored(FACT_USAGE))
        .groupBy("date_key")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(record_id) AS appended_rows"),
            total("revenue_amount").alias("revenue"),
        )
    )


def replay_quarantine(transaction: Transaction, fact: Fact) -> None:
    """Move quarantined events that pass validation against the current dimensions into the fact table.

    Rows are removed from quarantine in the same transaction that loads them, so each is released only
    once. Only released rows are materialized, and the quarantine table is rewritten only if there are any.
    """
    star = Star(transaction)
    quarantined = transaction.read(rejected_rows(fact)).drop("reason")
    validated = validate_events(fact, quarantined, star)
    released = materialize(
        validated.filter("reason IS NULL").drop("reason"), "released"
    )
    if released.isEmpty():
        return
    run_concurrently(
        transaction.spark,
        [
            lambda: transaction.append(stored(fact), build_fact(fact, released, star)),
            lambda: transaction.append(released_rows(fact), released),
            lambda: transaction.replace(
                rejected_rows(fact), validated.filter("reason IS NOT NULL")
            ),
        ],
    )


def apply_subscribers_and_replay(store: Store, updates: DataFrame) -> None:
    """Upsert subscriber deliveries and replay quarantined usage events in one transaction."""
    with store.transaction() as transaction:
        apply_deliveries(transaction, DIM_SUBSCRIBER, updates)
        replay_quarantine(transaction, FACT_USAGE)


def released_usage_by_subscriber(snapshot: Snapshot) -> DataFrame:
    """Aggregate released usage by subscriber, with their first accepted delivery date as arrived_on."""
    first_deliveries = (
        snapshot.read(delivery_log_table(DIM_SUBSCRIBER))
        .filter("NOT conflicting")
        .groupBy("subscriber_id")
        .agg(expr("min(delivered_on) AS arrived_on"))
    )
    released_usage = (
        snapshot.read(released_rows(FACT_USAGE))
        .groupBy("subscriber_id")
        .agg(
            expr("count(*) AS released_rows"),
            total("revenue_amount").alias("revenue"),
            expr("min(event_ts) AS first_event"),
            expr("max(event_ts) AS last_event"),
        )
    )
    return first_deliveries.join(released_usage, "subscriber_id")


def replay_rejected_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage, then replay the quarantined rows of late-arriving subscribers."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, None)
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds, [FACT_USAGE])
    apply_subscribers_and_replay(store, feeds["subscriber_updates"])
    return released_usage_by_subscriber(store.snapshot())


def _find_new_records(
    snapshot: Snapshot, fact: Fact, records: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Return deduplicated unapplied records and their delivery dates. Only IDs are shuffled to find them."""
    incoming_ids = records.groupBy("record_id", "delivered_on").agg(
        expr("count(*) AS copies")
    )
    incoming_ids = materialize(incoming_ids, "offered-ids")
    dates, min_id, max_id, max_copies = incoming_ids.selectExpr(
        "collect_set(delivered_on)", "min(record_id)", "max(record_id)", "max(copies)"
    ).first()
    applied_ids = snapshot.read(applied_records_table(fact), dates).filter(
        col("record_id").between(min_id, max_id)
    )
    if not applied_ids.isEmpty():
        new_ids = materialize(
            incoming_ids.join(applied_ids, "record_id", "left_anti"), "new-ids"
        )
        dates = get_delivery_dates(new_ids)
        records = lookup_join(
            records.filter(col("delivered_on").isin(dates)),
            new_ids,
            "record_id",
            "left_semi",
            new_ids,
        )
    return (
        records.dropDuplicates(["record_id"]) if dates and max_copies > 1 else records
    ), sorted(dates)
