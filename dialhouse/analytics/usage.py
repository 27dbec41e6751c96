"""Network usage analytics: sessionization, hourly load and traffic by region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lag

from dialhouse.functions.calendar import is_weekend, to_epoch_seconds
from dialhouse.functions.decimals import sum_counts, percentage, total
from dialhouse.functions.labels import clean_location_columns
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import filter_valid_usage, join_summary_to_master


def usage_volume_aggs() -> list[Column]:
    """Return aggregate expressions for events, traffic_mb and revenue over usage rows."""
    return [
        expr("count(*) AS events"),
        total("traffic_mb").alias("traffic_mb"),
        total("revenue_amount").alias("revenue"),
    ]


def usage_volume_rollup_aggs() -> list[Column]:
    """Return aggregate expressions that roll up the output of `usage_volume_aggs`."""
    return [
        sum_counts("events").alias("events"),
        total("traffic_mb").alias("traffic_mb"),
        total("revenue").alias("revenue"),
    ]


def sessionize_usage(feeds: Feeds, idle_seconds: int = 1800) -> DataFrame:
    """Return one row per session: a subscriber's consecutive events with no gap above `idle_seconds`.

    Events in the same `idle_seconds` time bucket always share a session, so they are pre-aggregated.
    Only buckets are sorted, so the date range bounds the sort even for a hot key such as a gateway.
    """
    buckets_df = (
        filter_valid_usage(feeds)
        .groupBy(
            "subscriber_id",
            floor(to_epoch_seconds("event_ts") / idle_seconds).alias("slot"),
        )
        .agg(
            expr("min(event_ts) AS first_ts"),
            expr("max(event_ts) AS last_ts"),
            *usage_volume_aggs(),
        )
    )
    bucket_window = Window.partitionBy("subscriber_id").orderBy("slot")
    gap = col("first_ts") - lag("last_ts").over(bucket_window)
    return (
        join_summary_to_master(buckets_df, feeds, "subscribers", spread=True)
        .withColumn("after_break", gap > expr(f"INTERVAL {idle_seconds} SECONDS"))
        .withColumn("session", count_if("after_break").over(bucket_window))
        .groupBy("subscriber_id", "session")
        .agg(
            expr("min(first_ts) AS session_start"),
            expr("max(last_ts) AS session_end"),
            *usage_volume_rollup_aggs(),
        )
        .drop("session")
    )


def compute_hourly_profile(feeds: Feeds) -> DataFrame:
    """Aggregate usage by service, weekday/weekend and hour of day, with each hour's share of events."""
    per_subscriber_df = (
        filter_valid_usage(feeds)
        .groupBy(
            "service_code",
            is_weekend("event_ts").alias("is_weekend"),
            expr("smallint(hour(event_ts)) AS hour"),
            "subscriber_id",
        )
        .agg(
            expr("count(*) AS events"),
            expr("sum(call_duration_sec) AS call_seconds"),
            expr("sum(traffic_mb) AS traffic_mb"),
        )
    )
    return (
        join_summary_to_master(per_subscriber_df, feeds, "subscribers")
        .groupBy("service_code", "is_weekend", "hour")
        .agg(
            expr("sum(events) AS events"),
            expr("count(*) AS subscribers"),
            sum_counts("call_seconds").alias("call_seconds"),
            total("traffic_mb").alias("traffic_mb"),
        )
        .withColumn(
            "all_hours",
            F.sum("events").over(Window.partitionBy("service_code", "is_weekend")),
        )
        .withColumn("share_pct", percentage("events", "all_hours", precision=7))
        .drop("all_hours")
    )


def aggregate_traffic_by_region_pair(feeds: Feeds) -> DataFrame:
    """Aggregate usage by the subscriber's home region and the serving cell's region.

    is_away is null unless both regions are known. Same-named regions in different countries are distinct.
    """

    def build_region_lookup(master_table: str, prefix: str) -> DataFrame:
        master_df = feeds.members(master_table, "country", "region")
        location_cols = clean_location_columns()
        prefixed_cols = (
            location_cols[name].alias(f"{prefix}_{name}")
            for name in ("country", "region")
        )
        return master_df.select(master_df.columns[0], *prefixed_cols)

    per_subscriber_df = (
        lookup_join(
            filter_valid_usage(feeds),
            build_region_lookup("cell_sites", "cell"),
            "cell_id",
            "left",
        )
        .groupBy("subscriber_id", "cell_country", "cell_region")
        .agg(*usage_volume_aggs())
    )
    group_cols = ["home_country", "home_region", "cell_country", "cell_region"]
    is_away_sql = """IF(home_region IS NULL OR cell_region IS NULL, NULL,
                    home_country <> cell_country OR home_region <> cell_region)"""
    return (
        per_subscriber_df.join(
            build_region_lookup("subscribers", "home"), "subscriber_id"
        )
        .groupBy(group_cols)
        .agg(expr("count(*) AS subscribers"), *usage_volume_rollup_aggs())
        .selectExpr(
            *group_cols,
            f"{is_away_sql} AS is_away",
            "events",
            "subscribers",
            "traffic_mb",
            "revenue",
        )
    )


def usage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each subscriber's usage with a 30-minute inactivity timeout."""
    return sessionize_usage(read_feeds(spark, data_dir))


def usage_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each service's load by hour of day."""
    return compute_hourly_profile(read_feeds(spark, data_dir))


def home_away_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report network usage inside and outside subscribers' home regions."""
    return aggregate_traffic_by_region_pair(read_feeds(spark, data_dir))
