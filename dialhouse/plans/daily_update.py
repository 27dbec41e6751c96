"""Incremental load job that ingests all deliveries received since the full load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dialhouse.plans.event_deliveries import append_deliveries, replay_quarantine
from dialhouse.plans.full_load import count_rows
from dialhouse.plans.master_deliveries import (
    apply_csv_deliveries,
    apply_deliveries,
    detect_changed_deliveries,
)
from dialhouse.plans.star_load import load_star_schema
from dialhouse.plans.views import refresh_views
from dialhouse.schema import DIM_CELL_SITE, DIM_SUBSCRIBER, DIMENSIONS, FACTS, Dimension
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.store import Store, open_store
from dialhouse.warehouse.layout import Star, require_star_schema


def apply_all_deliveries(store: Store, deliveries: Feeds) -> None:
    """Apply subscriber_updates and feed_records to a loaded warehouse, and publish its views.

    Master data is applied first so that quarantined and new events can resolve against it. All changes
    are committed atomically, and a run with no new data writes nothing. Each master data delivery must
    be complete, and is reapplied if it has changed; event deliveries may be partial.
    """
    records = deliveries["feed_records"]
    with store.transaction() as transaction:
        require_star_schema(transaction)
        updated_dimensions: set[Dimension] = set()

        def update_dimensions(*dimensions: Dimension) -> None:
            for dimension in dimensions:
                if dimension is DIM_SUBSCRIBER:
                    apply_fn = apply_deliveries
                    incoming = deliveries["subscriber_updates"]
                else:
                    apply_fn = apply_csv_deliveries
                    incoming = records.filter(col("feed") == dimension.feed.name)
                if changed_dates := detect_changed_deliveries(
                    transaction, dimension, incoming
                ):
                    apply_fn(
                        transaction,
                        dimension,
                        incoming.filter(col("delivered_on").isin(changed_dates)),
                    )
                    updated_dimensions.add(dimension)

        # Subscriber and cell site updates both insert into dim_geo, so they must run sequentially.
        non_geo_updates = (
            partial(update_dimensions, dimension)
            for dimension in DIMENSIONS
            if not dimension.has_place
        )
        run_concurrently(
            store.spark,
            [
                partial(update_dimensions, DIM_SUBSCRIBER, DIM_CELL_SITE),
                *non_geo_updates,
            ],
        )
        facts_to_replay = [
            fact
            for fact in FACTS
            if updated_dimensions.intersection(fact.required_dimensions)
        ]
        run_concurrently(
            store.spark,
            (partial(replay_quarantine, transaction, fact) for fact in facts_to_replay),
        )
        for fact in FACTS:
            append_deliveries(transaction, fact, records)
    refresh_views(Star(store.snapshot()))


def warehouse_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, apply all later deliveries, and return each table's row counts before and after."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, None)
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds)
    counts_before = count_rows(Star(store.snapshot())).withColumnRenamed(
        "row_count", "rows_before"
    )
    apply_all_deliveries(store, feeds)
    counts_after = count_rows(Star(store.snapshot())).withColumnRenamed(
        "row_count", "rows_after"
    )
    return counts_before.join(counts_after, "table_name")
