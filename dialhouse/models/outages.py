"""Hourly outage detection from cell counters, without waiting for a ticket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from dialhouse.functions.calendar import from_epoch_hours, to_epoch_hours, start_of_day
from dialhouse.models.learning import fit_and_score
from dialhouse.rules.outages import with_outage_flag
from dialhouse.rules.quality import call_count_aggregates
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_call_measurements,
    join_summary_to_master,
)

FIRST_SCORED_DAY = date(2026, 7, 1)

_NUMERIC_FEATURES = {
    "failure_rate": "failure_rate",
    "recent_failure_rate": "coalesce(recent_rate, failure_rate)",
    "excess_failure_rate": "failure_rate - coalesce(usual_rate, failure_rate)",
    "drop_rate": "least(greatest(coalesce(drops / attempts, 0), 0), 1)",
    "log_attempts": "ln(attempts)",
}
# Binning the failure rate lets a linear model capture the steep rise in risk from healthy to failing cells.
_CATEGORICAL_FEATURES = {
    "technology": "technology",
    "failure_band": "IF(successes > attempts, -1, least(floor(failure_rate * 25), 8))",
}


def detect_outages(
    feeds: Feeds, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the outage probability of each measured cell-hour from `first_scored_day` on.

    Tickets are used only to label earlier hours for training, and an hour's features never use later
    measurements. `in_outage` is the ticket-based label, for evaluation.
    """
    hourly_df = (
        filter_call_measurements(feeds)
        .groupBy("cell_id", to_epoch_hours("kpi_ts").alias("hour"))
        .agg(*call_count_aggregates(), F.expr("sum(call_drops) AS drops"))
        .withColumn(
            "failure_rate", F.expr("least(greatest(1 - successes / attempts, 0), 1)")
        )
    )
    cell_window = Window.partitionBy("cell_id").orderBy("hour")
    mean_rate = avg("failure_rate")
    features_df = (
        join_summary_to_master(
            with_outage_flag(hourly_df, feeds), feeds, "cell_sites", "technology"
        )
        .withColumns(
            {
                "recent_rate": mean_rate.over(cell_window.rangeBetween(-3, -1)),
                "usual_rate": mean_rate.over(
                    cell_window.rangeBetween(Window.unboundedPreceding, -1)
                ),
                "hour_start": from_epoch_hours("hour"),
                "training": from_epoch_hours("hour") < start_of_day(first_scored_day),
            }
        )
        .selectExpr(
            "cell_id",
            "hour_start",
            "in_outage",
            "training",
            *(
                f"{expr} AS {name}"
                for name, expr in (_NUMERIC_FEATURES | _CATEGORICAL_FEATURES).items()
            ),
        )
    )
    scored_df = fit_and_score(
        features_df, "in_outage", list(_NUMERIC_FEATURES), list(_CATEGORICAL_FEATURES)
    )
    return scored_df.select("cell_id", "hour_start", "score", "in_outage")


def outage_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a cell's outage hours from its counters alone, using a model trained on past tickets."""
    return detect_outages(read_feeds(spark, data_dir))
