"""Revenue assurance: detect duplicate, incorrect and missing charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from dialhouse.analytics.usage import usage_volume_rollup_aggs, usage_volume_aggs
from dialhouse.functions.calendar import PERIOD_END, PERIOD_START, month_start
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, total
from dialhouse.functions.labels import is_non_empty
from dialhouse.operators.frames import union_all
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, explode_active_months
from dialhouse.rules.money import IS_FEE
from dialhouse.rules.pricing import (
    STANDARD_FACTORS,
    PriceFactors,
    price_usage,
    with_list_fee,
)
from dialhouse.schema import USAGE_EVENTS, EventFeed
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    filter_valid_usage,
    join_summary_to_master,
    join_events_to_master,
)


def deduplicate_events(events: DataFrame, feed: EventFeed) -> DataFrame:
    """Deduplicate events by the feed's key, adding a `copies` count and a `conflicting` flag.

    The latest row is kept intact. Ties are broken by the greatest values in column order, with nulls
    lowest. Rows with a null or empty key can't be identified as duplicates, so all of them are kept.
    """
    value_struct = struct(*feed.columns[1:])
    deduplicated = (
        events.filter(is_non_empty(feed.key))
        .groupBy(feed.key)
        .agg(
            F.max(value_struct).alias("latest"),
            F.min(value_struct).alias("earliest"),
            expr("count(*) AS copies"),
        )
        .selectExpr(feed.key, "latest.*", "copies", "earliest <> latest AS conflicting")
    )
    events_without_key = events.filter(~is_non_empty(feed.key))
    return deduplicated.unionByName(
        events_without_key.selectExpr(
            *feed.columns, "1L AS copies", "false AS conflicting"
        )
    )


def audit_monthly_fees(
    feeds: Feeds, first_day: date = PERIOD_START, last_day: date = PERIOD_END
) -> DataFrame:
    """Find subscriber-months whose fee is 'missing', 'doubled' or charged while inactive ('not_live').

    One fee is due for each month in which the subscriber is active at the start of the month.
    """
    expected_fees = explode_active_months(
        feeds.members("subscribers", *LIFETIME_COLUMNS), first_day, last_day
    )
    charged_fees = (
        filter_valid_charges(feeds)
        .filter(IS_FEE)
        .select("subscriber_id", month_start("op_ts").alias("month_start"), "amount")
        .filter(col("month_start").between(first_day, last_day))
    )
    finding_sql = """CASE WHEN NOT due THEN 'not_live' WHEN fee_rows = 0 THEN 'missing'
                      WHEN fee_rows > 1 THEN 'doubled' END"""
    findings = (
        union_all(
            [
                charged_fees,
                expected_fees.selectExpr("subscriber_id", "month_start", "true AS due"),
            ]
        )
        .groupBy("subscriber_id", "month_start")
        .agg(
            expr("count(due) > 0 AS due"),
            expr("count(amount) AS fee_rows"),
            total("amount").alias("fee_amount"),
        )
        .selectExpr(
            "subscriber_id",
            "month_start",
            f"{finding_sql} AS finding",
            "fee_rows",
            "fee_amount",
        )
        .filter("finding IS NOT NULL")
    )
    return join_summary_to_master(findings, feeds, "subscribers")


def compute_rating_variance(
    feeds: Feeds, factors: PriceFactors = STANDARD_FACTORS
) -> DataFrame:
    """Compare charged and re-rated revenue by month, tariff and service, excluding unpriced usage."""
    return (
        price_usage(feeds, factors)
        .groupBy(
            month_start("event_ts").alias("month_start"), "tariff_code", "service_code"
        )
        .agg(
            expr("count(*) AS events"),
            total("revenue_amount").alias("charged"),
            F.sum("rated_amount").cast(TOTAL_DECIMAL_TYPE).alias("rated"),
        )
        # Whether a price exists depends only on tariff and service, so it is safe to filter after aggregating.
        .filter("rated IS NOT NULL")
        .withColumn("difference", expr("charged - rated").cast(TOTAL_DECIMAL_TYPE))
    )


def summarize_inactive_usage(feeds: Feeds) -> DataFrame:
    """Aggregate usage recorded on days when the subscriber was inactive, by month and cause."""
    cause_sql = """CASE WHEN activation_date IS NULL THEN 'no_activation'
                    WHEN date(event_ts) < activation_date THEN 'before_activation'
                    WHEN date(event_ts) > deactivation_date THEN 'after_deactivation' END"""
    return (
        join_events_to_master(
            filter_valid_usage(feeds), feeds, "subscribers", *LIFETIME_COLUMNS
        )
        .withColumn("cause", expr(cause_sql))
        .filter("cause IS NOT NULL")
        .groupBy(month_start("event_ts").alias("month_start"), "cause")
        .agg(
            expr("count(*) AS events"),
            expr("count(DISTINCT subscriber_id) AS subscribers"),
            total("traffic_mb").alias("traffic_mb"),
            total("revenue_amount").alias("revenue"),
        )
    )


def compute_fee_variance(
    feeds: Feeds, factors: PriceFactors = STANDARD_FACTORS, tolerance_pct: int = 10
) -> DataFrame:
    """Compare billed monthly fees with the list fee of the tariff on the charge, by month and tariff.

    `stray_fees` counts fees that deviate by more than `tolerance_pct`. Overbilling and underbilling are
    summed separately over all fees, since they would cancel out in the net difference.
    """
    fees = join_events_to_master(
        filter_valid_charges(feeds).filter(IS_FEE), feeds, "tariffs", "monthly_fee"
    )
    billed_fees = join_events_to_master(
        fees.filter("monthly_fee IS NOT NULL"), feeds, "subscribers", "segment"
    )
    return (
        with_list_fee(
            billed_fees.withColumn("month_start", month_start("op_ts")), factors
        )
        .groupBy("month_start", "tariff_code")
        .agg(
            expr("count(*) AS fees"),
            expr(
                f"count_if(100 * abs(amount - list_fee) > {tolerance_pct} * abs(list_fee)) AS stray_fees"
            ),
            total("amount").alias("billed"),
            total("list_fee").alias("listed"),
            total("amount - list_fee", where="amount > list_fee").alias("overbilled"),
            total("list_fee - amount", where="amount < list_fee").alias("underbilled"),
        )
    )


def summarize_invalid_tariff_usage(feeds: Feeds) -> DataFrame:
    """Aggregate usage on tariffs that were 'not_yet_valid' or 'expired' on the event date, by month and tariff.

    `valid_from` and `valid_to` are inclusive, and a null leaves that side of the range unbounded.
    """
    cause_sql = """CASE WHEN date(event_ts) < valid_from THEN 'not_yet_valid'
                    WHEN date(event_ts) > valid_to THEN 'expired' END"""
    group_keys = ["month_start", "tariff_code", "cause"]
    per_subscriber = (
        join_events_to_master(
            filter_valid_usage(feeds), feeds, "tariffs", "valid_from", "valid_to"
        )
        .withColumns({"cause": expr(cause_sql), "month_start": month_start("event_ts")})
        .filter("cause IS NOT NULL")
        .groupBy(*group_keys, "subscriber_id")
        .agg(*usage_volume_aggs())
    )
    matched_usage = join_summary_to_master(per_subscriber, feeds, "subscribers")
    return matched_usage.groupBy(group_keys).agg(
        expr("count(*) AS subscribers"), *usage_volume_rollup_aggs()
    )


def dedup_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-sent and corrected usage to one row per event, so revenue isn't double-counted."""
    return deduplicate_events(
        read_feeds(spark, data_dir)[USAGE_EVENTS.name], USAGE_EVENTS
    )


def fee_assurance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly fees that are missing, duplicated or charged outside the subscriber's lifetime."""
    return audit_monthly_fees(read_feeds(spark, data_dir))


def rating_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-rate usage at list prices to detect incorrect price lists and revenue leakage."""
    return compute_rating_variance(read_feeds(spark, data_dir))


def inactive_usage_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic and revenue recorded outside subscribers' lifetimes."""
    return summarize_inactive_usage(read_feeds(spark, data_dir))


def fee_amount_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the variance between billed monthly fees and the price list."""
    return compute_fee_variance(read_feeds(spark, data_dir))


def invalid_tariff_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usage charged outside its tariff's validity period, which is not validated at load time."""
    return summarize_invalid_tariff_usage(read_feeds(spark, data_dir))
