"""Supervised fraud prediction and alarm evaluation, using cases confirmed by investigators as labels."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dialhouse.functions.calendar import SECONDS_PER_HOUR, to_date
from dialhouse.functions.decimals import percentage
from dialhouse.models.fraud import SIGNAL_METRICS, score_daily_anomalies
from dialhouse.models.learning import fit_and_score
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import with_previous_row
from dialhouse.operators.sizing import estimate_partition_count
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import filter_valid_usage

FIRST_SCORED_DAY = date(2026, 1, 1)

_SUBSCRIBER_DAY_KEYS = ["subscriber_id", "date"]
_EARTH_DIAMETER_KM = 12742
_NUMERIC_FEATURES = {
    **{f"{signal}_excess": f"{signal}_score" for signal in SIGNAL_METRICS},
    **{
        f"log_{name}": f"log1p(greatest({name}, 0))"
        for names in SIGNAL_METRICS.values()
        for name in names
    },
    "heavy_traffic": "least(log1p(greatest(traffic_mb, 0) / 500), 3)",
    "travelled": "least(impossible_trips, 1)",
}


def count_impossible_trips(
    feeds: Feeds,
    min_km: float = 50,
    max_km_per_hour: float = 900,
    within_hours: int = 6,
) -> DataFrame:
    """Count `impossible_trips` per subscriber_id and date, omitting days without any.

    A trip is a pair of consecutive events on cells with valid coordinates. It is impossible if the cells
    are too far apart to cover the same location and the implied speed is too high for an aircraft.
    """
    cells_df = feeds.members("cell_locations", "latitude", "longitude")
    coordinates_df = cells_df.filter(
        "abs(latitude) <= 90 AND abs(longitude) <= 180"
    ).selectExpr("cell_id", "radians(latitude) AS north", "radians(longitude) AS east")
    located_usage_df = lookup_join(filter_valid_usage(feeds), coordinates_df, "cell_id")
    positions_df = located_usage_df.select("subscriber_id", "event_ts", "north", "east")
    haversine = """pow(sin((north - previous.north) / 2), 2)
        + cos(north) * cos(previous.north) * pow(sin((east - previous.east) / 2), 2)"""
    distance_km = f"{_EARTH_DIAMETER_KM} * asin(sqrt(least({haversine}, 1)))"
    elapsed_hours = f"bigint(event_ts - previous.event_ts) / {SECONDS_PER_HOUR}"
    lookback_seconds = within_hours * SECONDS_PER_HOUR
    trips_df = (
        with_previous_row(
            positions_df,
            "subscriber_id",
            "event_ts",
            ["north", "east"],
            lookback_seconds,
            distinct=True,
        )
        .filter(
            f"previous IS NOT NULL AND {distance_km} > greatest({min_km}, {max_km_per_hour} * {elapsed_hours})"
        )
        .select("subscriber_id", to_date("event_ts").alias("date"))
    )
    return (
        _repartition_by_subscriber_day(trips_df, feeds)
        .groupBy(*_SUBSCRIBER_DAY_KEYS)
        .agg(F.expr("count(*) AS impossible_trips"))
    )


def predict_fraud_cases(
    feeds: Feeds, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability that each subscriber-day from `first_scored_day` on becomes a confirmed case.

    The model is trained on earlier days. `confirmed` is the true label, and `suspicious` is the
    unsupervised alarm from `score_daily_anomalies`.
    """
    labels_df = (
        _repartition_by_subscriber_day(_get_fraud_cases(feeds), feeds)
        .selectExpr(*_SUBSCRIBER_DAY_KEYS, "true AS confirmed")
        .distinct()
    )
    features_df = (
        _repartition_by_subscriber_day(score_daily_anomalies(feeds), feeds)
        .join(count_impossible_trips(feeds), _SUBSCRIBER_DAY_KEYS, "left")
        .join(labels_df, _SUBSCRIBER_DAY_KEYS, "left")
        .fillna({"impossible_trips": 0, "confirmed": False})
        .withColumns({name: F.expr(expr) for name, expr in _NUMERIC_FEATURES.items()})
        .withColumn("training", col("date") < first_scored_day)
        .drop("score")
    )
    scored_df = fit_and_score(
        features_df, "confirmed", list(_NUMERIC_FEATURES), ["main_signal"]
    )
    return scored_df.select(
        *_SUBSCRIBER_DAY_KEYS, "impossible_trips", "suspicious", "score", "confirmed"
    )


def evaluate_alarms(
    feeds: Feeds,
    first_scored_day: date = FIRST_SCORED_DAY,
    alarm_threshold: float = 0.05,
) -> DataFrame:
    """Count the scored days each detector flags, for each kind of fraud and for days without a case.

    The anomaly alarm comes from `score_daily_anomalies`. The model alarm fires when the
    `predict_fraud_cases` score is at least `alarm_threshold`.
    """
    alarm_conditions = {"anomaly": "suspicious", "model": f"score >= {alarm_threshold}"}
    return (
        predict_fraud_cases(feeds, first_scored_day)
        .join(_get_fraud_cases(feeds).distinct(), _SUBSCRIBER_DAY_KEYS, "left")
        .groupBy("confirmed", "kind")
        .agg(
            F.expr("count(*) AS days"),
            *(
                F.expr(f"count_if({condition}) AS {name}_alarms")
                for name, condition in alarm_conditions.items()
            ),
        )
        .withColumns(
            {
                f"{name}_pct": percentage(f"{name}_alarms", "days", precision=7)
                for name in alarm_conditions
            }
        )
    )


def fraud_case_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last year's subscriber-days with a model trained on earlier confirmed fraud."""
    return predict_fraud_cases(read_feeds(spark, data_dir))


def fraud_alarm_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report both detectors' recall for each kind of fraud and their false positive rates."""
    return evaluate_alarms(read_feeds(spark, data_dir))


def _repartition_by_subscriber_day(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Repartition by subscriber-day, sized to the usage feed, so co-partitioned joins need no extra shuffle."""
    return df.repartition(
        estimate_partition_count(feeds["usage_events"]), *_SUBSCRIBER_DAY_KEYS
    )


def _get_fraud_cases(feeds: Feeds) -> DataFrame:
    return feeds["fraud_cases"].selectExpr(
        "subscriber_id", "fraud_date AS date", "kind"
    )
