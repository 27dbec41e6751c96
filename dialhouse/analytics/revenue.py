"""Usage revenue breakdowns and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lag, struct, year

from dialhouse.functions.calendar import month_start
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, percentage, ratio, total
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import with_running_totals, top_n_per_group
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import (
    filter_valid_usage,
    join_summary_to_master,
    join_events_to_master,
)


def aggregate_subscriber_months(feeds: Feeds, *attributes: str) -> DataFrame:
    """Aggregate events and revenue per known subscriber and month, and join the given subscriber attributes."""
    monthly_df = (
        filter_valid_usage(feeds)
        .groupBy("subscriber_id", month_start("event_ts").alias("month_start"))
        .agg(expr("count(*) AS events"), total("revenue_amount").alias("revenue"))
    )
    return join_summary_to_master(monthly_df, feeds, "subscribers", *attributes)


def roll_up_revenue(feeds: Feeds) -> DataFrame:
    """Roll up events, distinct subscribers and revenue by month, quarter, year and grand total.

    Each period has one row per service group and a subtotal row flagged all_groups. The grouping sets
    are built from monthly aggregates already partitioned by subscriber, so the exact distinct counts
    of all eight need no further large shuffle.
    """
    monthly_df = (
        filter_valid_usage(feeds, "service_group")
        .groupBy(
            "subscriber_id", month_start("event_ts").alias("month"), "service_group"
        )
        .agg(expr("count(*) AS events"), total("revenue_amount").alias("revenue"))
        .repartition("subscriber_id")
    )
    periods_sql = """stack(4, 'month', month, 'quarter', trunc(month, 'quarter'),
                          'year', trunc(month, 'year'), 'total', NULL)"""
    group_cols = ["grain", "period_start", "all_groups", "service_group"]
    sum_aggs = [expr("sum(events) AS events"), total("revenue").alias("revenue")]
    return (
        join_summary_to_master(monthly_df, feeds, "subscribers")
        .selectExpr("*", f"{periods_sql} AS (grain, period_start)")
        .selectExpr("*", "explode(array(false, true)) AS all_groups")
        .withColumn("service_group", expr("IF(all_groups, NULL, service_group)"))
        .groupBy(*group_cols, "subscriber_id")
        .agg(*sum_aggs)
        .groupBy(group_cols)
        .agg(*sum_aggs, expr("count(*) AS subscribers"))
        .select(*group_cols, "events", "subscribers", "revenue")
    )


def compute_arpu_trend(feeds: Feeds) -> DataFrame:
    """Compute monthly and year-to-date revenue, ARPU and ARPU percentage changes per segment.

    Month-over-month and year-over-year changes compare against exactly one and twelve calendar months
    earlier. They are null if that month is missing or its ARPU isn't positive.
    """
    month_window = Window.partitionBy("segment").orderBy(
        expr("year(month_start) * 12 + month(month_start)")
    )
    ytd_window = Window.partitionBy("segment", year("month_start")).orderBy(
        "month_start"
    )
    return (
        aggregate_subscriber_months(feeds, "segment")
        .groupBy("month_start", "segment")
        .agg(total("revenue").alias("revenue"), expr("count(*) AS subscribers"))
        .withColumn("arpu", ratio("revenue", "subscribers"))
        .withColumn("month_ago", F.max("arpu").over(month_window.rangeBetween(-1, -1)))
        .withColumn("year_ago", F.max("arpu").over(month_window.rangeBetween(-12, -12)))
        .select(
            "month_start",
            "segment",
            "revenue",
            F.sum("revenue")
            .over(ytd_window)
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("ytd_revenue"),
            "arpu",
            percentage("arpu - month_ago", "month_ago", places=2, precision=26).alias(
                "mom_pct"
            ),
            percentage("arpu - year_ago", "year_ago", places=2, precision=26).alias(
                "yoy_pct"
            ),
        )
    )


def find_top_subscribers(feeds: Feeds, top_n: int = 10) -> DataFrame:
    """Return the top subscribers by revenue per month and segment, breaking ties by subscriber_id."""
    monthly_df = aggregate_subscriber_months(feeds, "segment")
    ranked_df = top_n_per_group(
        monthly_df,
        ["month_start", "segment"],
        [desc("revenue"), "subscriber_id"],
        top_n,
    )
    return ranked_df.select(
        "month_start", "segment", "position", "subscriber_id", "revenue", "events"
    )


def compute_revenue_deciles(feeds: Feeds) -> DataFrame:
    """Split each year's subscribers into deciles by descending revenue and summarize each decile.

    Avoids sorting subscribers. Those with equal revenue are interchangeable, so each distinct amount
    is assigned a range of ranks, which is then allocated across the deciles it overlaps.
    """
    yearly_df = (
        filter_valid_usage(feeds)
        .groupBy("subscriber_id", expr("smallint(year(event_ts)) AS year"))
        .agg(total("revenue_amount").alias("amount"))
    )
    histogram_df = (
        join_summary_to_master(yearly_df, feeds, "subscribers")
        .groupBy("year", "amount")
        .agg(expr("count(*) AS holders"))
    )
    histogram_df = materialize(histogram_df, "yearly-amounts")
    # Log-scale buckets preserve the descending sort order. Each spans about 0.1% of its amounts' magnitude.
    bucket = expr("floor(-1000 * signum(amount) * log1p(abs(amount)))")
    cumulative_df = with_running_totals(
        histogram_df, ["year"], bucket, [desc("amount")], {"through": "holders"}
    )
    year_counts_df = materialize(
        histogram_df.groupBy("year").agg(expr("sum(holders) AS n")), "year-sizes"
    )
    deciles_sql = "explode(sequence(10 * (through - holders) div n + 1, 10 * (through - 1) div n + 1))"
    overlap_sql = """least(through, (decile * n + 9) div 10)
                 - greatest(through - holders, ((decile - 1) * n + 9) div 10)"""
    return (
        lookup_join(cumulative_df, year_counts_df, "year")
        .selectExpr("*", f"{deciles_sql} AS decile")
        .selectExpr(
            "year", "int(decile) AS decile", "amount", f"{overlap_sql} AS members"
        )
        .filter("members > 0")
        .groupBy("year", "decile")
        .agg(
            expr("sum(members) AS subscribers"),
            total("amount * members").alias("revenue"),
            expr("min(amount) AS min_revenue"),
            expr("max(amount) AS max_revenue"),
        )
        .withColumn(
            "year_revenue",
            F.sum("revenue").over(Window.partitionBy("year")).cast(TOTAL_DECIMAL_TYPE),
        )
        .withColumn("share_pct", percentage("revenue", "year_revenue"))
        .drop("year_revenue")
    )


def get_monthly_tariffs(
    events_df: DataFrame, timestamp_col: str, amount_col: str
) -> DataFrame:
    """Return the tariff_code and the sum of `amount_col` per subscriber and month.

    The tariff comes from the month's latest event. Ties are broken by the highest tariff_code.
    """
    return (
        events_df.groupBy(
            "subscriber_id",
            month_start(timestamp_col).alias("month_start"),
            "tariff_code",
        )
        .agg(F.max(timestamp_col).alias("latest"), total(amount_col).alias(amount_col))
        .repartition("subscriber_id")
        .groupBy("subscriber_id", "month_start")
        .agg(
            expr("max(struct(latest, tariff_code)).tariff_code AS tariff_code"),
            total(amount_col).alias(amount_col),
        )
    )


def count_tariff_migrations(feeds: Feeds) -> DataFrame:
    """Count subscribers whose tariff changed since their previous month with usage, and sum their revenue."""
    usage_df = join_events_to_master(filter_valid_usage(feeds), feeds, "tariffs")
    months_df = join_summary_to_master(
        get_monthly_tariffs(usage_df, "event_ts", "revenue_amount"),
        feeds,
        "subscribers",
    )
    month_window = Window.partitionBy("subscriber_id").orderBy("month_start")
    return (
        months_df.withColumn(
            "earlier", lag(struct("tariff_code", "revenue_amount")).over(month_window)
        )
        .filter("earlier.tariff_code <> tariff_code")
        .groupBy(
            "month_start",
            expr("earlier.tariff_code AS from_tariff"),
            expr("tariff_code AS to_tariff"),
        )
        .agg(
            expr("count(*) AS subscribers"),
            total("earlier.revenue_amount").alias("revenue_before"),
            total("revenue_amount").alias("revenue_after"),
        )
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by service group with subtotals, for drilling down from years to months."""
    return roll_up_revenue(read_feeds(spark, data_dir))


def arpu_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report average revenue per user by segment, with month-over-month and year-over-year changes."""
    return compute_arpu_trend(read_feeds(spark, data_dir))


def top_subscribers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten subscribers by revenue for each month and segment."""
    return find_top_subscribers(read_feeds(spark, data_dir))


def revenue_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each year's revenue concentration by subscriber decile."""
    return compute_revenue_deciles(read_feeds(spark, data_dir))


def tariff_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly tariff migrations, with revenue before and after the change."""
    return count_tariff_migrations(read_feeds(spark, data_dir))
