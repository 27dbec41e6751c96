"""Failure prediction for payment attempts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dialhouse.functions.calendar import to_epoch_hours, start_of_day
from dialhouse.models.learning import fit_and_score
from dialhouse.operators.lookup import lookup_join
from dialhouse.rules.money import FAILED, IS_SUCCESSFUL
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import filter_valid_payments, join_summary_to_master

FIRST_SCORED_DAY = date(2026, 7, 1)

_CATEGORICAL_FEATURES = ("payment_method", "channel_code", "customer_type", "segment")
_NUMERIC_FEATURES = {
    "log_amount": "log1p(abs(amount))",
    "log_attempts": "log1p(earlier_attempts)",
    "failure_log_odds": "ln((earlier_failures + 0.5) / (earlier_attempts - earlier_failures + 7))",
    "log_recent_failures": "log1p(recent_failures)",
    "is_retry": "least(fresh_failures, 1)",
}
_RECENT_HOURS = 120 * 24
_FRESH_HOURS = 7 * 24


def score_payments(
    feeds: Feeds, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the failure probability of each successful or failed attempt from `first_scored_day` on.

    The model is trained on the attempts before that day. `failed` is the true label.
    """
    attempts_df = (
        filter_valid_payments(feeds)
        .filter(f"{IS_SUCCESSFUL} OR {FAILED}")
        .withColumns({"failed": F.expr(FAILED), "hour": to_epoch_hours("payment_ts")})
    )
    history_df = join_summary_to_master(
        _build_payer_history(attempts_df),
        feeds,
        "subscribers",
        "customer_type",
        "segment",
    )
    features_df = (
        lookup_join(attempts_df, history_df, ["subscriber_id", "hour"])
        .withColumn("training", col("payment_ts") < start_of_day(first_scored_day))
        .selectExpr(
            "payment_id",
            "subscriber_id",
            "payment_ts",
            "failed",
            "training",
            *_CATEGORICAL_FEATURES,
            *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        )
    )
    scored_df = fit_and_score(
        features_df, "failed", list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES
    )
    return scored_df.select(
        "payment_id", "subscriber_id", "payment_ts", "score", "failed"
    )


def payment_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the failure risk of payment attempts from their method, channel and the payer's history."""
    return score_payments(read_feeds(spark, data_dir))


def _build_payer_history(attempts_df: DataFrame) -> DataFrame:
    """Count each payer's attempts and failures before each clock hour.

    Aggregating by hour bounds the window partition size, however many attempts a payer makes.
    """
    payer_window = Window.partitionBy("subscriber_id").orderBy("hour")

    def sum_before(column: str, hours_ago: int = 0) -> Column:
        frame = payer_window.rangeBetween(Window.unboundedPreceding, -hours_ago - 1)
        return coalesce(F.sum(column).over(frame), lit(0))

    return (
        attempts_df.groupBy("subscriber_id", "hour")
        .agg(F.expr("count(*) AS attempts"), F.expr("count_if(failed) AS failures"))
        .select(
            "subscriber_id",
            "hour",
            sum_before("attempts").alias("earlier_attempts"),
            sum_before("failures").alias("earlier_failures"),
            (sum_before("failures") - sum_before("failures", _RECENT_HOURS)).alias(
                "recent_failures"
            ),
            (sum_before("failures") - sum_before("failures", _FRESH_HOURS)).alias(
                "fresh_failures"
            ),
        )
    )
