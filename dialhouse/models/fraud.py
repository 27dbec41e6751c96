"""Anomaly detection on daily subscriber usage, to flag fraud such as stolen or cloned SIM cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from dialhouse.functions.calendar import to_date
from dialhouse.functions.decimals import sum_counts, total
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.sizing import estimate_partition_count
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_usage, join_summary_to_master

# Daily metrics for each fraud signal. `split_hours` counts hours with events in multiple regions.
SIGNAL_METRICS = {
    "volume": ("events", "call_seconds", "traffic_mb"),
    "timing": ("night_events", "active_hours"),
    "movement": ("cells", "split_hours"),
}
_METRIC_COLUMNS = [metric for metrics in SIGNAL_METRICS.values() for metric in metrics]
_NIGHT_END_HOUR = 6

# Weight, in days, of the global prior in each subscriber's baseline.
_PRIOR_DAYS = 5

# Added to every variance so that, for example, a subscriber's first night call does not raise an alarm.
_VARIANCE_FLOOR = 0.1


def daily_behaviour(feeds: Feeds) -> DataFrame:
    """Compute the `SIGNAL_METRICS` for each known subscriber and day with usage."""
    regions_df = feeds.members("cell_sites", "country", "region").selectExpr(
        "cell_id",
        "cell_id AS known_cell",
        "IF(country <> '' AND region <> '', xxhash64(country, region), NULL) AS region",
    )
    events_df = lookup_join(
        filter_valid_usage(feeds), regions_df, "cell_id", "left"
    ).withColumn("date", to_date("event_ts"))
    # Repartition first: most groups are tiny, so map-side aggregation would hold much of a file split in memory.
    cell_usage_df = (
        events_df.repartition(
            estimate_partition_count(events_df), "subscriber_id", "date"
        )
        .groupBy("subscriber_id", "date", "region", "known_cell")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("sum(call_duration_sec) AS call_seconds"),
            total("traffic_mb").alias("traffic_mb"),
            F.expr(f"count_if(hour(event_ts) < {_NIGHT_END_HOUR}) AS night_events"),
            F.expr("bit_or(1 << hour(event_ts)) AS hours"),
        )
    )
    sum_exprs = [
        sum_counts("events").alias("events"),
        sum_counts("call_seconds").alias("call_seconds"),
        total("traffic_mb").alias("traffic_mb"),
        sum_counts("night_events").alias("night_events"),
    ]
    preceding_regions_window = (
        Window.partitionBy("subscriber_id", "date")
        .orderBy("region")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = (
        cell_usage_df.groupBy("subscriber_id", "date", "region")
        .agg(
            *sum_exprs,
            F.expr("bit_or(hours) AS hours"),
            F.expr("count(known_cell) AS cells"),
        )
        .withColumn("located_hours", F.expr("IF(region IS NULL, 0, hours)"))
        .withColumn(
            "hours_elsewhere", bit_or("located_hours").over(preceding_regions_window)
        )
        .groupBy("subscriber_id", "date")
        .agg(
            *sum_exprs,
            F.expr("bit_count(bit_or(hours)) AS active_hours"),
            sum_counts("cells").alias("cells"),
            F.expr(
                "coalesce(bit_count(bit_or(located_hours & hours_elsewhere)), 0) AS split_hours"
            ),
        )
    )
    return join_summary_to_master(daily_df, feeds, "subscribers", spread=True)


def score_daily_anomalies(feeds: Feeds, alarm_threshold: float = 6.0) -> DataFrame:
    """Score each subscriber-day against a baseline built from that subscriber's other days.

    Each signal's score is the highest z-score among its log-transformed metrics, floored at 0.
    `score` combines the three signals, and `main_signal` names the largest. Per-subscriber
    baselines keep a consistently busy gateway from being flagged for its volume alone.
    """
    daily_df = materialize(daily_behaviour(feeds), "subscriber-days")
    z_score_template = (
        "(log_{0} - mean_{0}) / sqrt(square_{0} - mean_{0} * mean_{0} + {1}D)"
    )
    score_exprs = [
        f"greatest(0D, {', '.join(z_score_template.format(m, _VARIANCE_FLOOR) for m in metrics)}) AS {signal}_score"
        for signal, metrics in SIGNAL_METRICS.items()
    ]
    sum_of_squares = " + ".join(
        f"{signal}_score * {signal}_score" for signal in SIGNAL_METRICS
    )
    signal_structs = ", ".join(
        f"struct({signal}_score AS score, '{signal}' AS signal)"
        for signal in SIGNAL_METRICS
    )
    return (
        _with_baseline_stats(daily_df, estimate_partition_count(feeds["usage_events"]))
        .selectExpr(*daily_df.columns, *score_exprs)
        .selectExpr("*", f"sqrt({sum_of_squares}) AS score")
        .selectExpr(
            "*",
            f"IF(score > 0, greatest({signal_structs}).signal, NULL) AS main_signal",
            f"score >= {alarm_threshold} AS suspicious",
        )
    )


def usage_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score subscriber-days for unusual volume, timing and movement that suggest fraud."""
    return score_daily_anomalies(read_feeds(spark, data_dir))


def _with_baseline_stats(days: DataFrame, num_partitions: int) -> DataFrame:
    """Add each metric's logarithm and its smoothed leave-one-out mean and mean square per subscriber."""
    log_cols = {f"log_{m}": F.expr(f"log1p(greatest({m}, 0))") for m in _METRIC_COLUMNS}
    moments = {f"mean_{m}": f"log_{m}" for m in _METRIC_COLUMNS}
    moments |= {f"square_{m}": f"log_{m} * log_{m}" for m in _METRIC_COLUMNS}
    avg_exprs = (f"nvl(avg({expr}), 0)" for expr in moments.values())
    global_means = days.withColumns(log_cols).selectExpr(*avg_exprs).first()
    over_clause = "OVER (PARTITION BY subscriber_id)"
    baseline_exprs = (
        f"(sum({expr}) {over_clause} - {expr} + {_PRIOR_DAYS * prior}D) / (count(*) {over_clause} - 1 + {_PRIOR_DAYS})"
        for expr, prior in zip(moments.values(), global_means)
    )
    return (
        days.repartition(num_partitions, "subscriber_id")
        .withColumns(log_cols)
        .selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in zip(moments, baseline_exprs))
        )
    )
