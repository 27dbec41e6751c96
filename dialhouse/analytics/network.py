"""Cell-level traffic load and call quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from dialhouse.functions.calendar import (
    SECONDS_PER_HOUR,
    to_date,
    from_epoch_hours,
    to_epoch_hours,
    month_start,
)
from dialhouse.functions.decimals import sum_counts, percentage, total
from dialhouse.operators.ordered import asof_join, top_n_per_group
from dialhouse.rules.outages import with_outage_flag
from dialhouse.rules.quality import IS_LOW_SUCCESS_RATE, call_count_aggregates
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_call_measurements,
    filter_valid_measurements,
    filter_valid_usage,
    join_summary_to_master,
    join_events_to_master,
)


def find_busy_hours(feeds: Feeds) -> DataFrame:
    """Find the measured hour with the most traffic per cell and day, breaking ties by earliest hour."""
    daily_stats = (
        filter_valid_measurements(feeds)
        .groupBy(
            "cell_id",
            to_date("kpi_ts").alias("date"),
            expr("smallint(hour(kpi_ts)) AS hour"),
        )
        .agg(
            total("traffic_mb").alias("traffic_mb"),
            sum_counts("call_attempts").alias("attempts"),
        )
        .groupBy("cell_id", "date")
        .agg(
            expr("max(struct(traffic_mb, -hour, hour, attempts)) AS busiest"),
            total("traffic_mb").alias("day_traffic_mb"),
            expr("int(count(*)) AS measured_hours"),
        )
    )
    return join_summary_to_master(daily_stats, feeds, "cell_sites").selectExpr(
        "cell_id",
        "date",
        "busiest.hour AS busy_hour",
        "busiest.traffic_mb AS busy_traffic_mb",
        "busiest.attempts AS busy_attempts",
        "day_traffic_mb",
        "measured_hours",
    )


def find_worst_cells(
    feeds: Feeds, top_n: int = 10, min_attempts: int = 1000
) -> DataFrame:
    """Find the `top_n` cells with the highest call drop rate per month and technology.

    Measurements with implausible counters and cell-months with fewer than `min_attempts` are excluded.
    """
    monthly_stats = (
        filter_valid_measurements(feeds)
        .filter("call_attempts > 0 AND call_drops BETWEEN 0 AND call_attempts")
        .groupBy("cell_id", month_start("kpi_ts").alias("month_start"))
        .agg(expr("sum(call_attempts) AS attempts"), expr("sum(call_drops) AS drops"))
        .filter(f"attempts >= {min_attempts}")
        .withColumn("drop_pct", percentage("drops", "attempts", precision=7))
    )
    drop_rates = join_summary_to_master(
        monthly_stats, feeds, "cell_sites", "technology"
    )
    ranked = top_n_per_group(
        drop_rates, ["month_start", "technology"], [desc("drop_pct"), "cell_id"], top_n
    )
    return ranked.select(
        "month_start",
        "technology",
        "position",
        "cell_id",
        "attempts",
        "drops",
        "drop_pct",
    )


def find_degradation_episodes(feeds: Feeds, min_hours: int = 3) -> DataFrame:
    """Find runs of consecutive low-success-rate hours per cell, flagging those that overlap an outage ticket."""
    degraded_hours = (
        filter_call_measurements(feeds)
        .groupBy("cell_id", to_epoch_hours("kpi_ts").alias("hour"))
        .agg(*call_count_aggregates())
        .filter(IS_LOW_SUCCESS_RATE)
    )
    flagged = with_outage_flag(
        join_summary_to_master(degraded_hours, feeds, "cell_sites"), feeds
    )
    row_number = F.row_number().over(Window.partitionBy("cell_id").orderBy("hour"))
    return (
        flagged.withColumn("run", col("hour") - row_number)
        .groupBy("cell_id", "run")
        .agg(
            from_epoch_hours("min(hour)").alias("first_hour"),
            from_epoch_hours("max(hour)").alias("last_hour"),
            expr("int(count(*)) AS hours"),
            expr("sum(attempts) AS attempts"),
            expr("sum(successes) AS successes"),
            expr("any(in_outage) AS ticketed"),
        )
        .filter(f"hours >= {min_hours}")
        .drop("run")
    )


def compute_poor_call_exposure(feeds: Feeds, max_age_hours: int = 2) -> DataFrame:
    """Count calls per subscriber and month, classified by the cell's latest measurement within `max_age_hours`."""
    calls = (
        filter_valid_usage(feeds)
        .filter("service_code = 'VOICE'")
        .selectExpr("subscriber_id", "cell_id", "event_ts AS moment")
    )
    measurements = (
        join_events_to_master(filter_call_measurements(feeds), feeds, "cell_sites")
        .groupBy("cell_id", expr("kpi_ts AS moment"))
        .agg(*call_count_aggregates())
        .selectExpr("cell_id", "moment", f"{IS_LOW_SUCCESS_RATE} AS poor")
    )
    monthly_counts = (
        asof_join(
            calls, measurements, "cell_id", "moment", max_age_hours * SECONDS_PER_HOUR
        )
        .groupBy("subscriber_id", month_start("moment").alias("month_start"))
        .agg(
            expr("count(*) AS calls"),
            expr("count(match) AS measured_calls"),
            expr("count_if(match.poor) AS poor_calls"),
        )
    )
    return join_summary_to_master(monthly_counts, feeds, "subscribers")


def cell_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cell's daily busy hour, for capacity planning."""
    return find_busy_hours(read_feeds(spark, data_dir))


def worst_cells_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten cells with the highest call drop rate per month and technology."""
    return find_worst_cells(read_feeds(spark, data_dir))


def degradation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive degraded hours, to identify those without an outage ticket."""
    return find_degradation_episodes(read_feeds(spark, data_dir))


def call_quality_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the calls that each subscriber made on cells with a low call success rate."""
    return compute_poor_call_exposure(read_feeds(spark, data_dir))
