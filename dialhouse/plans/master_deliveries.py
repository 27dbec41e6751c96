"""Incremental dimension upserts from master data deliveries.

A delivery is all rows of one feed with the same delivered_on date. Dimensions are SCD Type 1: a
delivered row overwrites the existing member. Delivered rows are kept in a per-dimension delivery log.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from dialhouse.functions.labels import is_non_empty
from dialhouse.operators.keys import latest_per_key, find_new_members
from dialhouse.plans.staging import parse_and_quarantine_records
from dialhouse.plans.star_load import load_dimensions
from dialhouse.schema import (
    DIM_CELL_SITE,
    DIM_CHANNEL,
    DIM_GEO,
    DIM_SERVICE,
    DIM_SUBSCRIBER,
    DIM_TARIFF,
    Dimension,
)
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import (
    Snapshot,
    Store,
    StoredTable,
    Transaction,
    open_store,
)
from dialhouse.warehouse.dimensions import (
    find_new_locations,
    deduplicate_deliveries,
    upsert_dimension,
    with_location_names,
)
from dialhouse.warehouse.layout import (
    deliveries_metadata_key,
    delivery_log_table,
    stored,
)

log = logging.getLogger(__name__)

SUBSCRIBER_KEYS = StoredTable(
    "subscriber_keys", "subscriber_id string, subscriber_key int, first_delivery date"
)


def insert_new_locations(
    transaction: Transaction, source_dfs: Iterable[DataFrame]
) -> None:
    """Insert new locations into dim_geo. Existing locations are never updated or deleted."""
    dim_geo = stored(DIM_GEO)
    transaction.append(
        dim_geo, find_new_locations(transaction.read(dim_geo), source_dfs)
    )


def apply_deliveries(
    transaction: Transaction, dimension: Dimension, delivered: DataFrame
) -> None:
    """Upsert complete deliveries of typed feed rows into a stored dimension, in delivery date order.

    The dimension is rewritten once, regardless of the number of deliveries, using the latest accepted
    row per business key. That row is read from the delivery log, so reapplying a delivery is idempotent
    and a late-arriving one doesn't overwrite newer data. `get_rejected_codes` lists the rejected keys.
    """
    delivery_log = delivery_log_table(dimension)
    dates = transaction.replace_partitions(
        delivery_log, deduplicate_deliveries(delivered, dimension.feed)
    )
    if not dates:
        return
    replay_dates = [
        day for day in transaction.partitions(delivery_log) if day >= dates[0]
    ]
    accepted = transaction.read(delivery_log, replay_dates).filter("NOT conflicting")
    jobs = [
        lambda: materialize(
            latest_per_key(accepted, [dimension.code], ["delivered_on"]), "latest"
        ),
        lambda: transaction.read(delivery_log, dates).filter("conflicting").count(),
    ]
    if dimension.has_place:
        jobs.append(lambda: insert_new_locations(transaction, [accepted]))
    latest, rejected_count, *_ = run_concurrently(transaction.spark, jobs)
    if rejected_count:
        log.warning(
            "%d code(s) rejected for differing rows; see table %s",
            rejected_count,
            delivery_log.name,
        )
    current = transaction.read(stored(dimension))
    dim_geo = transaction.read(stored(DIM_GEO))
    transaction.replace(
        stored(dimension), upsert_dimension(dimension, current, latest, dim_geo)
    )


def apply_csv_deliveries(
    transaction: Transaction, dimension: Dimension, records: DataFrame
) -> None:
    """Parse raw CSV records, quarantine the invalid ones and pass the rest to `apply_deliveries`."""
    apply_deliveries(
        transaction,
        dimension,
        parse_and_quarantine_records(transaction, records, dimension.feed),
    )


def detect_changed_deliveries(
    transaction: Transaction, dimension: Dimension, incoming: DataFrame
) -> list[date]:
    """Return the dates of new or changed deliveries and record their checksums. The caller must apply them."""
    row_hash = (
        f"CAST(xxhash64(to_json(struct({', '.join(incoming.columns)}))) AS decimal(20))"
    )
    checksums = incoming.groupBy("delivered_on").agg(
        expr(f"concat(count(*), ':', sum({row_hash}))")
    )
    applied = transaction.marks.get(deliveries_metadata_key(dimension), {})
    changed = {
        day: checksum
        for day, checksum in checksums.collect()
        if applied.get(str(day)) != checksum
    }
    if changed:
        transaction.marks[deliveries_metadata_key(dimension)] = applied | {
            str(day): changed[day] for day in changed
        }
    return sorted(changed)


def get_rejected_codes(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    """Return the business keys rejected from each delivery because they had conflicting rows."""
    conflicts = snapshot.read(delivery_log_table(dimension)).filter("conflicting")
    return conflicts.select("delivered_on", dimension.code)


def get_current_members(snapshot: Snapshot, dimension: Dimension) -> DataFrame:
    """Return a stored dimension with its location names and each member's last_delivery date, if any."""
    members = snapshot.read(stored(dimension))
    if dimension.has_place:
        members = with_location_names(members, snapshot.read(stored(DIM_GEO)))
    last_deliveries = (
        snapshot.read(delivery_log_table(dimension))
        .filter("NOT conflicting")
        .groupBy(dimension.code)
        .agg(expr("max(delivered_on) AS last_delivery"))
    )
    return members.join(last_deliveries, dimension.code, "left").select(
        *members.columns, "last_delivery"
    )


def register_subscribers(
    store: Store, subscribers: DataFrame, delivered_on: date | None
) -> None:
    """Assign and store surrogate keys for new subscriber IDs, starting above the current maximum key."""
    ids = (
        subscribers.filter(is_non_empty("subscriber_id"))
        .select("subscriber_id")
        .distinct()
    )
    with store.transaction() as transaction:
        new_members = find_new_members(
            transaction.read(SUBSCRIBER_KEYS), ids, "subscriber_key", ids.columns
        )
        transaction.append(
            SUBSCRIBER_KEYS, new_members.withColumn("first_delivery", lit(delivered_on))
        )


def get_delivery_dates(delivered: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        day for (day,) in delivered.select("delivered_on").distinct().collect()
    )


def assign_surrogate_keys(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign stable surrogate keys to the initial subscribers, then to those added by each delivery."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, target)
    updates = feeds["subscriber_updates"]
    register_subscribers(store, feeds["subscribers"], None)
    for day in get_delivery_dates(updates):
        register_subscribers(store, updates.filter(col("delivered_on") == day), day)
    return store.snapshot().read(SUBSCRIBER_KEYS)


def dim_geo_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load subscriber and cell site locations into dim_geo, then insert new ones from later deliveries."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, None)
    with store.transaction() as transaction:
        insert_new_locations(transaction, [feeds["subscribers"], feeds["cell_sites"]])
    max_initial_key = (
        store.snapshot()[DIM_GEO.name].selectExpr("coalesce(max(geo_key), 0)").scalar()
    )
    with store.transaction() as transaction:
        insert_new_locations(transaction, [feeds["subscriber_updates"]])
    return store.snapshot()[DIM_GEO.name].withColumn(
        "added_later", col("geo_key") > max_initial_key
    )


def dim_subscriber_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subscriber dimension and upsert the daily subscriber updates."""
    feeds = read_feeds(spark, data_dir)
    store = _create_store_with_dimension(spark, feeds, DIM_SUBSCRIBER)
    with store.transaction() as transaction:
        apply_deliveries(transaction, DIM_SUBSCRIBER, feeds["subscriber_updates"])
    return get_current_members(store.snapshot(), DIM_SUBSCRIBER)


def dim_tariff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tariff dimension and upsert the delivered CSV records."""
    return _load_and_apply_csv(spark, read_feeds(spark, data_dir), DIM_TARIFF)


def dim_service_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the service dimension and upsert the delivered CSV records."""
    return _load_and_apply_csv(spark, read_feeds(spark, data_dir), DIM_SERVICE)


def dim_channel_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment channel dimension and upsert the delivered CSV records."""
    return _load_and_apply_csv(spark, read_feeds(spark, data_dir), DIM_CHANNEL)


def dim_cell_site_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell site dimension with its locations and upsert the delivered CSV records."""
    return _load_and_apply_csv(spark, read_feeds(spark, data_dir), DIM_CELL_SITE)


def _load_and_apply_csv(
    spark: SparkSession, feeds: Feeds, dimension: Dimension
) -> DataFrame:
    store = _create_store_with_dimension(spark, feeds, dimension)
    with store.transaction() as transaction:
        apply_csv_deliveries(transaction, dimension, feeds["feed_records"])
    return get_current_members(store.snapshot(), dimension)


def _create_store_with_dimension(
    spark: SparkSession, feeds: Feeds, dimension: Dimension
) -> Store:
    store = open_store(spark, None)
    with store.transaction() as transaction:
        load_dimensions(transaction, feeds, [dimension])
    return store
