"""Subscriber churn, cohort retention, survival and activity reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, desc, expr, lead, least, lit, product

from dialhouse.analytics.revenue import aggregate_subscriber_months
from dialhouse.functions.calendar import (
    PERIOD_END,
    PERIOD_START,
    to_date,
    explode_days,
    explode_months,
    month_start,
    calendar_months_between,
)
from dialhouse.functions.decimals import (
    TOTAL_DECIMAL_TYPE,
    sum_counts,
    percentage,
    ratio,
    total,
)
from dialhouse.functions.labels import clean_location_columns
from dialhouse.operators.frames import create_literal_df, union_all
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, count_monthly_movements
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_usage, join_summary_to_master


def compute_churn_breakdown(
    feeds: Feeds, first_day: date = PERIOD_START, last_day: date = PERIOD_END
) -> DataFrame:
    """Compute each month's opening subscriber base, activations and churn by segment and region."""
    subscribers = feeds.members(
        "subscribers", "segment", "country", "region", *LIFETIME_COLUMNS
    )
    cleaned_subscribers = subscribers.withColumn(
        "region", clean_location_columns()["region"]
    )
    date_range = create_literal_df(
        cleaned_subscribers.sparkSession,
        [{"first_day": first_day, "last_day": last_day}],
    )
    return count_monthly_movements(
        cleaned_subscribers, date_range, ["segment", "region"]
    ).withColumn(
        "churn_rate_pct", percentage("churned", "base_subscribers", precision=18)
    )


def compute_cohort_retention(feeds: Feeds, last_day: date = PERIOD_END) -> DataFrame:
    """Compute retained subscribers, active subscribers and revenue by activation cohort and month offset."""
    cohort_month = month_start("activation_date").alias("cohort_month")
    membership = (
        feeds.members("subscribers", *LIFETIME_COLUMNS)
        .groupBy(cohort_month, month_start("deactivation_date").alias("departed"))
        .agg(expr("count(*) AS members"))
        .withColumn("month_start", explode_months("cohort_month", f"DATE '{last_day}'"))
    )
    activity = (
        aggregate_subscriber_months(feeds, "activation_date")
        .select(cohort_month, "month_start", "revenue")
        .filter(f"month_start BETWEEN cohort_month AND DATE '{last_day}'")
    )
    running_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    return (
        union_all([membership, activity])
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month_start").alias(
                "month_offset"
            ),
        )
        .agg(
            sum_counts("members").alias("cohort_size"),
            sum_counts(
                "members", where="departed IS NULL OR departed > month_start"
            ).alias("retained"),
            expr("count(revenue) AS active"),
            total("revenue").alias("revenue"),
        )
        .withColumn(
            "earned", F.sum("revenue").over(running_window).cast(TOTAL_DECIMAL_TYPE)
        )
        .withColumn("value_per_member", ratio("earned", "cohort_size"))
        .drop("earned")
    )


def estimate_survival_curves(feeds: Feeds, as_of: date = PERIOD_END) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of each segment, right-censored at `as_of`."""
    as_of_sql = f"DATE '{as_of}'"
    tenures = (
        feeds.members("subscribers", "segment", *LIFETIME_COLUMNS)
        .withColumn(
            "tenure_days",
            expr(f"datediff(least(deactivation_date, {as_of_sql}), activation_date)"),
        )
        .filter("tenure_days >= 0")
        .groupBy("segment", "tenure_days")
        .agg(
            expr("count(*) AS ended"),
            expr(f"count_if(deactivation_date <= {as_of_sql}) AS leavers"),
        )
    )
    segment_window = Window.partitionBy("segment")
    conditional_survival = expr("1 - leavers / at_risk")
    return (
        tenures.withColumn(
            "at_risk", F.sum("ended").over(segment_window.orderBy(desc("tenure_days")))
        )
        .filter("leavers > 0")
        .select("segment", "tenure_days", "at_risk", "leavers")
        .withColumn(
            "survival",
            product(conditional_survival).over(segment_window.orderBy("tenure_days")),
        )
    )


def count_rolling_active_subscribers(
    feeds: Feeds, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the exact distinct subscriber count in each trailing window for every day.

    Each usage day covers the gap until the subscriber's next usage day, capped at the longest window.
    Subscribers are counted by day and gap, and only those counts are exploded across the calendar,
    which avoids replicating usage rows for each day of a window.
    """
    max_window_days = max(window_days)
    usage_days = (
        filter_valid_usage(feeds)
        .select("subscriber_id", to_date("event_ts").alias("day"))
        .distinct()
    )
    next_day = lead("day").over(Window.partitionBy("subscriber_id").orderBy("day"))
    gap_counts = (
        join_summary_to_master(usage_days, feeds, "subscribers")
        .withColumn("gap", least(datediff(next_day, "day"), lit(max_window_days)))
        .groupBy("day", "gap")
        .agg(expr("count(*) AS subscribers"))
    )
    gap_counts = materialize(gap_counts, "usage-gaps")
    daily_counts = gap_counts.selectExpr(
        "*", "explode(sequence(0, gap - 1)) AS idle"
    ).selectExpr("*", "day + idle AS date")
    date_spine = gap_counts.selectExpr(
        "min(day) AS first_day", "max(day) AS last_day"
    ).select(
        explode_days("first_day", "last_day").alias("date"),
        lit(True).alias("in_calendar"),
    )
    return (
        union_all([daily_counts, date_spine])
        .groupBy("date")
        .agg(
            *(
                sum_counts("subscribers", where=f"idle < {n}").alias(f"active_{n}d")
                for n in window_days
            ),
            expr("any(in_calendar) AS in_calendar"),
        )
        .filter("in_calendar")
        .drop("in_calendar")
    )


def churn_by_segment_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly churn over the reporting period by segment and region."""
    return compute_churn_breakdown(read_feeds(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention, activity and value per member for each activation cohort."""
    return compute_cohort_retention(read_feeds(spark, data_dir))


def subscriber_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report survival curves by segment, treating subscribers who haven't churned as censored."""
    return estimate_survival_curves(read_feeds(spark, data_dir))


def rolling_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rolling 1-, 7- and 30-day active subscriber counts for every day."""
    return count_rolling_active_subscribers(read_feeds(spark, data_dir))
