"""Subscriber lifetimes.

A subscriber is active from the activation date through the deactivation date, inclusive. It is never
active if the activation date is null or the dates are reversed. The status column is ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, when

from dialhouse.functions.calendar import explode_months, month_start
from dialhouse.functions.decimals import sum_counts
from dialhouse.operators.frames import attach_scalar_columns
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.feeds import Feeds, read_feeds

LIFETIME_COLUMNS = ("activation_date", "deactivation_date")


def is_active_on(day: str | date) -> Column:
    """Return whether the subscriber is active on `day`, a date or a SQL expression. Never null."""
    day = f"DATE '{day}'" if isinstance(day, date) else day
    not_deactivated_sql = f"deactivation_date IS NULL OR deactivation_date >= {day}"
    return expr(
        f"activation_date IS NOT NULL AND activation_date <= {day} AND ({not_deactivated_sql})"
    )


def explode_active_months(
    subscribers_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row per subscriber and month_start in the period on which the subscriber is active."""
    start_sql = _next_month_start(f"greatest(activation_date, DATE '{first_day}')")
    end_sql = f"least(deactivation_date, DATE '{last_day}')"
    activated_df = subscribers_df.filter("activation_date IS NOT NULL")
    return activated_df.withColumn("month_start", explode_months(start_sql, end_sql))


def count_monthly_movements(
    subscribers_df: DataFrame, date_range_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count base_subscribers (active on month_start), activated and churned by month and group.

    `date_range_df` is a single row with the first_day and last_day to cover. Subscribers are
    pre-aggregated into cohorts by activation and deactivation month, and only the cohorts are exploded
    by month, so the work after the first aggregation doesn't grow with the number of subscribers.
    """
    cohorts_df = subscribers_df.groupBy(
        *group_cols,
        month_start("activation_date").alias("joined"),
        expr(f"{_next_month_start('activation_date')} AS first_live"),
        month_start("deactivation_date").alias("departed"),
    ).agg(expr("count(*) AS members"))
    months = explode_months(
        "greatest(least(joined, departed), first_day)",
        "IF(departed IS NULL, last_day, least(greatest(joined, departed), last_day))",
    )
    is_active_sql = (
        "first_live <= month_start AND (departed IS NULL OR departed >= month_start)"
    )
    return (
        attach_scalar_columns(
            cohorts_df.filter("joined IS NOT NULL OR departed IS NOT NULL"),
            date_range_df,
        )
        .withColumn("month_start", months)
        .groupBy("month_start", *group_cols)
        .agg(
            sum_counts("members", where=is_active_sql).alias("base_subscribers"),
            sum_counts("members", where="joined = month_start").alias("activated"),
            sum_counts("members", where="departed = month_start").alias("churned"),
        )
        .filter("base_subscribers + activated + churned > 0")
    )


def flag_usage_in_lifetime(feeds: Feeds) -> DataFrame:
    """Add is_active to every usage row. It is null if event_ts is null or the subscriber is unknown."""
    usage_df = feeds["usage_events"]
    lifetimes_df = feeds.members("subscribers", *LIFETIME_COLUMNS).withColumn(
        "known", lit(True)
    )
    is_active = when(
        expr("known AND event_ts IS NOT NULL"), is_active_on("date(event_ts)")
    )
    joined_df = lookup_join(usage_df, lifetimes_df, "subscriber_id", "left")
    return joined_df.select(*usage_df.columns, is_active.alias("is_active"))


def flag_active_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each usage event falls within its subscriber's lifetime."""
    flagged_df = flag_usage_in_lifetime(read_feeds(spark, data_dir))
    return flagged_df.select(
        "event_id", "event_ts", "subscriber_id", "revenue_amount", "is_active"
    )


def _next_month_start(date_sql: str) -> str:
    """Return SQL for the earliest month start on or after the given date."""
    return f"(last_day({date_sql} - 1) + 1)"
