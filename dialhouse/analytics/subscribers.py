"""Subscriber-level analytics: SCD Type 2 history, profiles, dormancy and shared MSISDNs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    expr,
    isnull,
    lag,
    lead,
    row_number,
    struct,
)

from dialhouse.functions.calendar import PERIOD_END
from dialhouse.functions.decimals import sum_counts, total
from dialhouse.functions.labels import is_non_empty
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, is_active_on
from dialhouse.rules.money import FAILED, IS_SUCCESSFUL
from dialhouse.schema import SUBSCRIBERS
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    filter_valid_payments,
    filter_valid_usage,
)
from dialhouse.warehouse.dimensions import deduplicate_deliveries

TRACKED_ATTRIBUTES = ("customer_type", "segment", "status")


def build_scd2_history(
    feeds: Feeds, tracked_cols: tuple[str, ...] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Build a gapless SCD Type 2 subscriber history, with a new version whenever `tracked_cols` change.

    The master row has a null valid_from, and the current version has a null valid_to.
    A subscriber has at most one state per delivery, which bounds the size of the window sort.
    """
    updates_df = deduplicate_deliveries(
        feeds["subscriber_updates"], SUBSCRIBERS
    ).filter("NOT conflicting")
    states_df = union_all(
        [
            feeds.members("subscribers", *tracked_cols),
            updates_df.selectExpr(
                "subscriber_id", *tracked_cols, "delivered_on AS valid_from"
            ),
        ]
    )
    version_window = Window.partitionBy("subscriber_id").orderBy(
        asc_nulls_first("valid_from")
    )
    state = struct(*tracked_cols)
    return (
        states_df.withColumn(
            "unchanged", lag(state).over(version_window).eqNullSafe(state)
        )
        .filter("NOT unchanged")
        .select(
            "subscriber_id",
            row_number().over(version_window).alias("version"),
            *tracked_cols,
            "valid_from",
            (lead("valid_from").over(version_window) - 1).alias("valid_to"),
        )
        .withColumn("is_current", isnull("valid_to"))
    )


def summarize_subscribers(feeds: Feeds) -> DataFrame:
    """Return one row per known subscriber with usage, billing and payment totals and the most-used cell."""
    usage_df = filter_valid_usage(feeds)
    cell_usage_df = usage_df.groupBy("subscriber_id", "cell_id").agg(
        expr("count(*) AS events"),
        expr("min(event_ts) AS first_use"),
        expr("max(event_ts) AS last_use"),
        expr("sum(call_duration_sec) AS call_seconds"),
        expr("sum(traffic_mb) AS traffic_mb"),
        expr("sum(revenue_amount) AS revenue"),
    )
    cells_df = feeds.members("cell_sites").selectExpr("cell_id", "true AS known_cell")
    activity_df = union_all(
        [
            lookup_join(cell_usage_df, cells_df, "cell_id", "left", keys_from=usage_df),
            filter_valid_charges(feeds)
            .groupBy("subscriber_id")
            .agg(expr("sum(amount) AS billed")),
            filter_valid_payments(feeds)
            .groupBy("subscriber_id")
            .agg(
                total("amount", where=IS_SUCCESSFUL).alias("paid"),
                expr(f"count_if({FAILED}) AS failed"),
            ),
            feeds.members("subscribers", "segment").selectExpr("*", "true AS known"),
        ]
    )
    return (
        activity_df.groupBy("subscriber_id")
        .agg(
            expr("max(segment) AS segment"),
            sum_counts("events").alias("events"),
            expr("min(first_use) AS first_use"),
            expr("max(last_use) AS last_use"),
            sum_counts("call_seconds").alias("call_seconds"),
            total("traffic_mb").alias("traffic_mb"),
            total("revenue").alias("revenue"),
            expr(
                "min(IF(known_cell, struct(-events, cell_id), NULL)).cell_id AS main_cell"
            ),
            total("billed").alias("billed"),
            total("paid").alias("paid"),
            sum_counts("failed").alias("failed_payments"),
            expr("any(known) AS known"),
        )
        .filter("known")
        .drop("known")
    )


def find_dormant_subscribers(
    feeds: Feeds, as_of: date = PERIOD_END, min_idle_days: int = 90
) -> DataFrame:
    """Return subscribers active on `as_of` with no usage or activation for at least `min_idle_days`."""
    last_use_df = (
        filter_valid_usage(feeds)
        .filter(f"date(event_ts) <= DATE '{as_of}'")
        .groupBy("subscriber_id")
        .agg(expr("date(max(event_ts)) AS last_use"))
    )
    idle_days_sql = f"datediff(DATE '{as_of}', greatest(last_use, activation_date))"
    return (
        feeds.members("subscribers", "segment", *LIFETIME_COLUMNS)
        .filter(is_active_on(as_of))
        .join(last_use_df, "subscriber_id", "left")
        .selectExpr(
            "subscriber_id", "segment", "last_use", f"{idle_days_sql} AS idle_days"
        )
        .filter(f"idle_days >= {min_idle_days}")
    )


def find_shared_msisdns(feeds: Feeds) -> DataFrame:
    """Find date ranges in which multiple active subscribers shared an MSISDN, with their count as `holders`.

    last_day is null for an ongoing overlap. Uses a running sum of daily activations and deactivations
    instead of a self-join, so a heavily skewed placeholder number only needs its distinct days sorted.
    """
    lifetimes_df = feeds.members("subscribers", "msisdn", *LIFETIME_COLUMNS)
    day_window = Window.partitionBy("msisdn").orderBy("first_day")
    return (
        lifetimes_df.filter(is_non_empty("msisdn") & is_active_on("activation_date"))
        .selectExpr(
            "msisdn",
            "stack(2, activation_date, 1, deactivation_date + 1, -1) AS (first_day, step)",
        )
        .groupBy("msisdn", "first_day")
        .agg(expr("sum(step) AS step"))
        .filter("first_day IS NOT NULL AND step <> 0")
        .select(
            "msisdn",
            "first_day",
            (lead("first_day").over(day_window) - 1).alias("last_day"),
            F.sum("step").over(day_window).alias("holders"),
        )
        .filter("holders > 1")
    )


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SCD Type 2 history of subscriber type, segment and status, which the dimension overwrites."""
    return build_scd2_history(read_feeds(spark, data_dir))


def subscriber_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one summary row per subscriber across usage, billing and payments."""
    return summarize_subscribers(read_feeds(spark, data_dir))


def dormant_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent churn: subscribers still active at period end but idle for at least 90 days."""
    return find_dormant_subscribers(read_feeds(spark, data_dir))


def shared_phone_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phone numbers that were reassigned while the previous subscriber was still active."""
    return find_shared_msisdns(read_feeds(spark, data_dir))
