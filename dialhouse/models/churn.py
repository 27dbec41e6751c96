"""Churn prediction for active subscribers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, months_between

from dialhouse.functions.calendar import (
    start_of_day,
    month_start,
    calendar_months_between,
    shift_months,
)
from dialhouse.models.learning import fit_and_score
from dialhouse.operators.frames import union_all
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, is_active_on
from dialhouse.rules.money import FAILED, IS_DISCOUNT, IS_SUCCESSFUL
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    filter_valid_payments,
    filter_valid_usage,
)

SCORING_DAY = date(2026, 10, 1)

_CATEGORICAL_FEATURES = ("segment", "customer_type", "status")

# Sums within the twelve months before the as-of date: (source column, min months ago, max months ago).
_LOOKBACK_WINDOWS = {
    "month_events": ("events", 1, 1),
    "quarter_events": ("events", 1, 3),
    "earlier_events": ("events", 4, 12),
    "month_failures": ("failures", 1, 1),
    "quarter_failures": ("failures", 1, 3),
    "earlier_failures": ("failures", 4, 12),
    "quarter_discounts": ("discounts", 1, 3),
    "quarter_billed": ("billed", 1, 3),
    "quarter_paid": ("paid", 1, 3),
}

# The subscriber's mean monthly events before the last quarter, smoothed with a prior of one average month.
_BASELINE_EVENTS_SQL = "(earlier_events + 3) / (least(greatest(tenure - 3, 0), 9) + 1)"
_NUMERIC_FEATURES = {
    "log_tenure": "log1p(tenure)",
    "log_usual": f"ln({_BASELINE_EVENTS_SQL})",
    "month_against_usual": f"ln((month_events + 1) / ({_BASELINE_EVENTS_SQL} * least(tenure, 1) + 1))",
    "quarter_against_usual": f"ln((quarter_events + 1) / ({_BASELINE_EVENTS_SQL} * least(tenure, 3) + 1))",
    "log_quarter_events": "log1p(quarter_events)",
    "log_month_failures": "log1p(month_failures)",
    "log_quarter_failures": "log1p(quarter_failures)",
    "log_earlier_failures": "log1p(earlier_failures)",
    "log_discounts": "log1p(quarter_discounts)",
    "unpaid_share": "(quarter_billed - quarter_paid) / (abs(quarter_billed) + abs(quarter_paid) + 1)",
}


def predict_churn(
    feeds: Feeds,
    scoring_day: date = SCORING_DAY,
    horizon_months: int = 3,
    training_periods: int = 7,
) -> DataFrame:
    """Predict the probability that each subscriber active on `scoring_day` churns within the horizon.

    The model is trained on snapshots taken at the start of earlier periods, all of which end before
    `scoring_day`, which must be the first of a month. `churned` is the true label, for evaluation only.
    """
    as_of_dates = [
        shift_months(scoring_day, -horizon_months * offset)
        for offset in range(training_periods + 1)
    ]
    as_of_col = explode(lit(as_of_dates))
    lookback_df = (
        _aggregate_monthly_activity(feeds, as_of_dates[0])
        .withColumn("as_of", as_of_col)
        .withColumn("months_ago", calendar_months_between("month_start", "as_of"))
        .filter("months_ago BETWEEN 1 AND 12")
        .groupBy("subscriber_id", "as_of")
        .agg(
            *(
                F.expr(
                    f"sum(IF(months_ago BETWEEN {min_lag} AND {max_lag}, {column}, 0)) AS {name}"
                )
                for name, (column, min_lag, max_lag) in _LOOKBACK_WINDOWS.items()
            )
        )
    )
    features_df = (
        feeds.members("subscribers", *_CATEGORICAL_FEATURES, *LIFETIME_COLUMNS)
        .withColumn("as_of", as_of_col)
        .filter(is_active_on("as_of"))
        .withColumn("tenure", months_between("as_of", "activation_date"))
        .join(lookback_df, ["subscriber_id", "as_of"], "left")
        .fillna(0, list(_LOOKBACK_WINDOWS))
        .selectExpr(
            "subscriber_id",
            f"as_of < DATE '{as_of_dates[0]}' AS training",
            f"(deactivation_date < add_months(as_of, {horizon_months})) IS TRUE AS churned",
            *_CATEGORICAL_FEATURES,
            *(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items()),
        )
    )
    scored_df = fit_and_score(
        features_df, "churned", list(_NUMERIC_FEATURES), _CATEGORICAL_FEATURES
    )
    return scored_df.select("subscriber_id", "score", "churned")


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active subscriber's churn risk for next quarter from declining usage and failed payments."""
    return predict_churn(read_feeds(spark, data_dir))


def _aggregate_monthly_activity(feeds: Feeds, cutoff_date: date) -> DataFrame:
    events_df = union_all(
        [
            filter_valid_usage(feeds).selectExpr(
                "subscriber_id", "event_ts AS moment", "1 AS events"
            ),
            filter_valid_charges(feeds).selectExpr(
                "subscriber_id",
                "op_ts AS moment",
                "double(amount) AS billed",
                f"int({IS_DISCOUNT}) AS discounts",
            ),
            filter_valid_payments(feeds).selectExpr(
                "subscriber_id",
                "payment_ts AS moment",
                f"IF({IS_SUCCESSFUL}, double(amount), 0) AS paid",
                f"int({FAILED}) AS failures",
            ),
        ]
    )
    return (
        events_df.filter(col("moment") < start_of_day(cutoff_date))
        .groupBy("subscriber_id", month_start("moment").alias("month_start"))
        .agg(*(F.sum(column).alias(column) for column in events_df.columns[2:]))
    )
