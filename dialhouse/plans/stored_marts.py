"""Persisted marts that are updated incrementally, without rescanning previously loaded source rows.

They are partitioned by month, and only the partitions that receive new rows are rewritten. Rows are
enriched with the master data that is current at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dialhouse.functions.calendar import month_key
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, sum_counts, total
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import prefilter
from dialhouse.schema import USAGE_EVENTS
from dialhouse.session import run_concurrently
from dialhouse.sources.csv_records import parse_records, filter_valid_records
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import (
    Snapshot,
    Store,
    StoredTable,
    Transaction,
    open_store,
)
from dialhouse.warehouse.mart_inputs import FromFeeds
from dialhouse.warehouse.marts import (
    NETWORK_AGGREGATES,
    REVENUE_GROUP_KEYS,
    aggregate_network_totals,
    select_network_mart_columns,
    finalize_revenue_mart,
    aggregate_network_by_cell_day,
    revenue_per_subscriber,
)

# `revision` is the version of the store that last added usage to the row.
REVENUE_MART = StoredTable(
    "kpi_monthly",
    f"""tariff_name string, segment string, active_subscribers bigint, total_revenue {TOTAL_DECIMAL_TYPE},
        revision int, month_key int""",
    partition_by="month_key",
)

# Distinct counts are not additive, so this table tracks the subscribers already counted in each mart row.
COUNTED_SUBSCRIBERS = StoredTable(
    "kpi_monthly_subscribers",
    "tariff_name string, segment string, subscriber_key string, month_key int",
    partition_by="month_key",
    sort_by=("subscriber_key",),
)

NETWORK_MART = StoredTable(
    "network_daily",
    f"""date date, technology string, region string,
        {", ".join(f"{name} {TOTAL_DECIMAL_TYPE}" for name in NETWORK_AGGREGATES)},
        avg_success_ratio decimal(9,4), avg_drop_ratio decimal(9,4), month_key int""",
    partition_by="month_key",
)


def get_month_keys(df: DataFrame) -> list[int]:
    """Return the sorted distinct month_key values. The calendar bounds their number, so collecting is safe."""
    return sorted(month for (month,) in df.select("month_key").distinct().collect())


def add_usage_to_mart(transaction: Transaction, feeds: Feeds) -> None:
    """Merge the usage in `feeds` into the stored revenue mart. The result matches a full recompute."""
    join_keys = [*REVENUE_GROUP_KEYS, "subscriber_key"]
    incoming_df = materialize(revenue_per_subscriber(FromFeeds(feeds)), "revenue")
    month_keys = get_month_keys(incoming_df)
    counted_df = prefilter(
        transaction.read(COUNTED_SUBSCRIBERS, month_keys), incoming_df, join_keys
    )
    new_subscribers_df = incoming_df.select(join_keys).join(
        counted_df, join_keys, "left_anti"
    )
    partial_dfs = [
        transaction.read(REVENUE_MART, month_keys),
        incoming_df.selectExpr(
            *REVENUE_GROUP_KEYS,
            "revenue AS total_revenue",
            f"{transaction.version + 1} AS revision",
        ),
        new_subscribers_df.selectExpr(*REVENUE_GROUP_KEYS, "1L AS active_subscribers"),
    ]
    merged_df = (
        union_all(partial_dfs)
        .groupBy(REVENUE_GROUP_KEYS)
        .agg(
            sum_counts("active_subscribers").alias("active_subscribers"),
            total("total_revenue").alias("total_revenue"),
            expr("max(revision) AS revision"),
        )
    )
    run_concurrently(
        transaction.spark,
        [
            lambda: transaction.replace_partitions(REVENUE_MART, merged_df),
            lambda: transaction.append(COUNTED_SUBSCRIBERS, new_subscribers_df),
        ],
    )


def add_measurements_to_mart(transaction: Transaction, feeds: Feeds) -> None:
    """Merge the measurements in `feeds` into the stored network mart. The result matches a full recompute."""

    def aggregate_totals(df: DataFrame) -> DataFrame:
        return aggregate_network_totals(df).withColumn("month_key", month_key("date"))

    incoming_df = materialize(
        aggregate_totals(aggregate_network_by_cell_day(FromFeeds(feeds))), "network"
    )
    existing_df = transaction.read(NETWORK_MART, get_month_keys(incoming_df))
    transaction.replace_partitions(
        NETWORK_MART, aggregate_totals(existing_df.unionByName(incoming_df))
    )


def read_revenue_mart(snapshot: Snapshot) -> DataFrame:
    return finalize_revenue_mart(snapshot.read(REVENUE_MART))


def read_network_mart(snapshot: Snapshot) -> DataFrame:
    return select_network_mart_columns(snapshot.read(NETWORK_MART))


def restate_revenue(store: Store, feeds: Feeds) -> DataFrame:
    """Merge late-arriving usage into the revenue mart; return the updated rows with old and new values."""
    previous_snapshot = store.snapshot()
    with store.transaction() as transaction:
        add_usage_to_mart(transaction, feeds)
    join_keys = ["year", "month", "tariff_name", "segment"]
    previous_df = read_revenue_mart(previous_snapshot).selectExpr(
        *join_keys,
        "active_subscribers AS old_subscribers",
        "total_revenue AS old_revenue",
    )
    updated_df = (
        store.snapshot()
        .read(REVENUE_MART)
        .filter(f"revision > {previous_snapshot.version}")
    )
    return (
        finalize_revenue_mart(updated_df)
        .join(previous_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "coalesce(old_subscribers, 0) AS old_subscribers",
            "coalesce(old_revenue, 0) AS old_revenue",
            "active_subscribers",
            "total_revenue",
            "arpu",
        )
    )


def kpi_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the revenue mart, then return the rows restated by late-arriving usage."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, None)
    with store.transaction() as transaction:
        add_usage_to_mart(transaction, feeds)
    late_usage_df = filter_valid_records(
        parse_records(feeds["feed_records"], USAGE_EVENTS)
    )
    return restate_revenue(store, feeds.replace(usage_events=late_usage_df))
