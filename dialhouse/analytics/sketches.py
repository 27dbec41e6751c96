"""Approximate aggregations using mergeable, bounded-size sketches that avoid shuffling raw usage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, hll_sketch_agg

from dialhouse.functions.calendar import to_date, month_start
from dialhouse.schema import AMOUNT
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.store import StoredTable, open_store
from dialhouse.warehouse.accepted import filter_valid_usage, join_events_to_master

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
_REGISTER_BITS = 14

# KLL sketch size that keeps the rank error within 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

DAILY_SUBSCRIBER_SKETCHES = StoredTable(
    "daily_subscriber_sketches", "day date, events bigint, sketch binary"
)


def daily_subscriber_sketches(feeds: Feeds) -> DataFrame:
    """Build an event count and HLL subscriber sketch per day. Late-arriving usage just adds rows for its days."""
    return (
        join_events_to_master(filter_valid_usage(feeds), feeds, "subscribers")
        .groupBy(to_date("event_ts").alias("day"))
        .agg(
            expr("count(*) AS events"),
            hll_sketch_agg("subscriber_id", _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_active_subscribers(sketches_df: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct subscribers per day, month, quarter and year."""
    coarser_grains = ", ".join(
        f"'{grain}', trunc(day, '{grain}')" for grain in ("month", "quarter", "year")
    )
    return (
        sketches_df.selectExpr(
            f"stack(4, 'day', day, {coarser_grains}) AS (grain, period_start)",
            "events",
            "sketch",
        )
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(events) AS events"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS approx_subscribers"),
        )
    )


def estimate_percentiles(feeds: Feeds) -> DataFrame:
    """Estimate monthly `QUANTILES` of call seconds and data megabytes. Each estimate is an observed value."""
    value_sql = "CASE service_code WHEN 'VOICE' THEN call_duration_sec WHEN 'DATA' THEN traffic_mb END"
    values_df = (
        filter_valid_usage(feeds)
        .selectExpr("*", f"{value_sql} AS value")
        .filter("value IS NOT NULL")
    )
    # Scale values by 10,000 and sketch them as integers, since a double can't hold all 18 digits.
    sketch_sql = (
        f"kll_sketch_agg_bigint(bigint(value * 10000), {_QUANTILE_SKETCH_SIZE})"
    )
    quantile_exprs = [
        f"CAST(kll_sketch_get_quantile_bigint(sketch, {quantile}D) * 0.0001 AS {AMOUNT}) AS {name}"
        for name, quantile in QUANTILES.items()
    ]
    return (
        join_events_to_master(values_df, feeds, "subscribers")
        .groupBy(month_start("event_ts").alias("month_start"), "service_code")
        .agg(expr("count(*) AS value_count"), expr(f"{sketch_sql} AS sketch"))
        .selectExpr("month_start", "service_code", "value_count", *quantile_exprs)
    )


def estimate_heavy_hitters(feeds: Feeds, min_share: float = 0.002) -> DataFrame:
    """Return every subscriber with at least `min_share` of a month's events, and none with under half of that.

    The frequent-items sketch is sized to keep the count error below an eighth of `min_share`,
    and the filter threshold is midway between the two bounds.
    """
    num_candidates = round(2 / min_share)
    sketch_sql = f"approx_top_k(subscriber_id, {num_candidates}, {12 * num_candidates})"
    return (
        join_events_to_master(filter_valid_usage(feeds), feeds, "subscribers")
        .groupBy(month_start("event_ts").alias("month_start"))
        .agg(expr("count(*) AS month_events"), expr(f"{sketch_sql} AS frequent"))
        .selectExpr(
            "month_start",
            "inline(frequent) AS (subscriber_id, approx_events)",
            "month_events",
        )
        .filter(col("approx_events") >= col("month_events") * (0.75 * min_share))
    )


def approx_active_subscribers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Persist daily sketches and use them to estimate active subscribers for each period."""
    store = open_store(spark, target)
    with store.transaction() as transaction:
        transaction.replace(
            DAILY_SUBSCRIBER_SKETCHES,
            daily_subscriber_sketches(read_feeds(spark, data_dir)),
        )
    return estimate_active_subscribers(store.snapshot().read(DAILY_SUBSCRIBER_SKETCHES))


def approx_usage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly median and tail percentiles of call duration and data volume."""
    return estimate_percentiles(read_feeds(spark, data_dir))


def approx_heavy_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: subscribers, such as gateways, with a disproportionate share of a month's events."""
    return estimate_heavy_hitters(read_feeds(spark, data_dir))
