"""Filters for the feed rows the warehouse accepts, for reports that need columns the facts don't store.

A valid row has a timestamp and a known subscriber or, for a measurement, a known cell. These keys are
high-cardinality and skewed, so there are two ways to validate them. Reports that can pre-aggregate by
the key call `join_summary_to_master` on the result; the others call `join_events_to_master` on raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from dialhouse.operators.lookup import filter_matching_keys, lookup_join
from dialhouse.operators.sizing import estimate_partition_count
from dialhouse.schema import FEEDS
from dialhouse.sources.feeds import Feeds


def join_events_to_master(
    events: DataFrame, feeds: Feeds, master_name: str, *attributes: str
) -> DataFrame:
    """Keep the events whose business code exists in a master table, adding the requested attributes."""
    join_key = FEEDS[master_name].key
    if attributes:
        return lookup_join(events, feeds.members(master_name, *attributes), join_key)
    return filter_matching_keys(events, feeds.codes(master_name), join_key)


def join_summary_to_master(
    summary: DataFrame,
    feeds: Feeds,
    master_name: str,
    *attributes: str,
    spread: bool = False,
) -> DataFrame:
    """Like `join_events_to_master`, for rows already aggregated by the join key, so there are no hot keys.

    Set `spread` when the summary has nearly as many rows as the raw events. The join, and later windows
    and aggregations on the same key, then use more partitions as the input grows instead of larger ones.
    """
    join_key = FEEDS[master_name].key
    members = feeds.members(master_name, *attributes)
    if spread:
        num_partitions = estimate_partition_count(summary, members)
        summary = summary.repartition(num_partitions, join_key)
        # Deduplicate after the shuffle: joining two shuffle outputs directly may change their partitioning.
        repartitioned_feeds = feeds.replace(
            **{master_name: feeds[master_name].repartition(num_partitions, join_key)}
        )
        members = repartitioned_feeds.members(master_name, *attributes)
    return summary.join(members, join_key)


def filter_valid_usage(feeds: Feeds, *service_attributes: str) -> DataFrame:
    """Return usage events with a timestamp and a known service. Subscriber existence is not checked."""
    usage = feeds["usage_events"].filter("event_ts IS NOT NULL AND subscriber_id <> ''")
    return join_events_to_master(usage, feeds, "services", *service_attributes)


def filter_valid_charges(feeds: Feeds) -> DataFrame:
    """Return billing rows with a timestamp and an amount. Subscriber existence is not checked."""
    return feeds["billing"].filter(
        "op_ts IS NOT NULL AND amount IS NOT NULL AND subscriber_id <> ''"
    )


def filter_valid_payments(feeds: Feeds) -> DataFrame:
    """Return payment attempts with a timestamp and an amount. Subscriber existence is not checked."""
    return feeds["payments"].filter(
        "payment_ts IS NOT NULL AND amount IS NOT NULL AND subscriber_id <> ''"
    )


def filter_valid_measurements(feeds: Feeds) -> DataFrame:
    """Return cell measurements with a timestamp. Cell existence is not checked."""
    return feeds["network_kpi"].filter("kpi_ts IS NOT NULL AND cell_id <> ''")


def filter_call_measurements(feeds: Feeds) -> DataFrame:
    """Return the rows of `filter_valid_measurements` for which a call success rate can be computed."""
    return filter_valid_measurements(feeds).filter(
        "call_attempts > 0 AND call_successes IS NOT NULL"
    )
