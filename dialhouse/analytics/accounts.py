"""Account reports: billing, payments, balances and receivables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr, greatest, lit

from dialhouse.functions.calendar import PERIOD_END, SECONDS_PER_HOUR, month_start
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, percentage, ratio, total
from dialhouse.functions.labels import or_unknown
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import asof_join
from dialhouse.rules.money import (
    FAILED,
    IS_ADJUSTMENT,
    IS_DISCOUNT,
    IS_FEE,
    IS_SUCCESSFUL,
)
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    filter_valid_payments,
    join_summary_to_master,
    join_events_to_master,
)

# Maps each amount column of the billing mart to the predicate selecting the charges it sums.
CHARGE_KINDS = {
    "fees": IS_FEE,
    "discounts": IS_DISCOUNT,
    "adjustments": IS_ADJUSTMENT,
    "other_charges": f"({IS_FEE} OR {IS_DISCOUNT} OR {IS_ADJUSTMENT}) IS NOT TRUE",
    "net_amount": "true",
}

# Maps each bucket column of the aging report to its predicate on debt age in days.
AGE_BANDS = {
    "due_0_30": "age <= 30",
    "due_31_60": "age BETWEEN 31 AND 60",
    "due_61_90": "age BETWEEN 61 AND 90",
    "due_over_90": "age > 90",
}


def build_billing_mart(feeds: Feeds) -> DataFrame:
    """Aggregate signed amounts per charge type and net billing per subscriber by month, tariff and segment."""
    per_subscriber = (
        lookup_join(
            filter_valid_charges(feeds),
            feeds.members("tariffs", "tariff_name"),
            "tariff_code",
            "left",
        )
        .groupBy(
            month_start("op_ts").alias("month_start"),
            or_unknown("tariff_name").alias("tariff_name"),
            "subscriber_id",
        )
        .agg(
            *(
                total("amount", where=predicate).alias(name)
                for name, predicate in CHARGE_KINDS.items()
            )
        )
    )
    return (
        join_summary_to_master(per_subscriber, feeds, "subscribers", "segment")
        .groupBy("month_start", "tariff_name", or_unknown("segment").alias("segment"))
        .agg(
            *(total(name).alias(name) for name in CHARGE_KINDS),
            expr("count(*) AS subscribers"),
        )
        .withColumn("net_per_subscriber", ratio("net_amount", "subscribers"))
    )


def build_payment_mart(feeds: Feeds) -> DataFrame:
    """Aggregate payment attempts, outcomes and amounts collected by month, channel and method."""
    channels = feeds.members("channels", "channel_type").selectExpr(
        "*", "true AS known"
    )
    group_keys = ["month_start", "channel_code", "payment_method", "channel_type"]
    per_subscriber = (
        lookup_join(filter_valid_payments(feeds), channels, "channel_code", "left")
        .withColumn("channel_code", expr("IF(known, channel_code, NULL)"))
        .withColumn("month_start", month_start("payment_ts"))
        .groupBy(*group_keys, "subscriber_id")
        .agg(
            expr("count(*) AS attempts"),
            expr(f"count_if({IS_SUCCESSFUL}) AS succeeded"),
            expr(f"count_if({FAILED}) AS failed"),
            total("amount", where=IS_SUCCESSFUL).alias("collected"),
        )
    )
    return (
        join_summary_to_master(per_subscriber, feeds, "subscribers")
        .groupBy(group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("attempts", "succeeded", "failed")),
            total("collected").alias("collected"),
            expr("count_if(succeeded > 0) AS payers"),
        )
        .withColumn("failure_pct", percentage("failed", "attempts", precision=7))
    )


def get_account_entries(feeds: Feeds) -> DataFrame:
    """Union charges and successful payments as rows of subscriber_id, date and either `charge` or `payment`."""
    charges = filter_valid_charges(feeds).selectExpr(
        "subscriber_id", "date(op_ts) AS date", "amount AS charge"
    )
    payments = (
        filter_valid_payments(feeds)
        .filter(IS_SUCCESSFUL)
        .selectExpr("subscriber_id", "date(payment_ts) AS date", "amount AS payment")
    )
    return union_all([charges, payments])


def build_balance_ledger(feeds: Feeds) -> DataFrame:
    """Compute each subscriber's daily charges, payments and running balance (positive if they owe money).

    Entries are pre-aggregated by day, so even the busiest account has at most one row per day to sort.
    """
    daily_totals = (
        get_account_entries(feeds)
        .groupBy("subscriber_id", "date")
        .agg(total("charge").alias("charged"), total("payment").alias("paid"))
    )
    running_window = Window.partitionBy("subscriber_id").orderBy("date")
    balance = expr("sum(charged - paid)").over(running_window).cast(TOTAL_DECIMAL_TYPE)
    return join_summary_to_master(daily_totals, feeds, "subscribers").withColumn(
        "balance", balance
    )


def age_receivables(feeds: Feeds, as_of: date = PERIOD_END) -> DataFrame:
    """Bucket each subscriber's unpaid charges by age, applying credit to the oldest charges first (FIFO).

    Credit is net successful payments plus negative charges, whether they precede or follow the debt.
    """
    daily_totals = (
        get_account_entries(feeds)
        .filter(col("date") <= as_of)
        .groupBy("subscriber_id", "date")
        .agg(
            total("charge", where="charge > 0").alias("debt"),
            total("coalesce(payment, -least(charge, 0))").alias("credited"),
        )
    )
    running_window = Window.partitionBy("subscriber_id").orderBy("date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        join_summary_to_master(daily_totals, feeds, "subscribers")
        .withColumns(
            {
                "debt_so_far": F.sum("debt")
                .over(running_window)
                .cast(TOTAL_DECIMAL_TYPE),
                "credit": greatest(F.sum("credited").over(full_window), lit(0)).cast(
                    TOTAL_DECIMAL_TYPE
                ),
                "age": datediff(lit(as_of), "date"),
            }
        )
        .withColumn("unpaid", expr("least(debt, greatest(debt_so_far - credit, 0))"))
        .groupBy("subscriber_id")
        .agg(
            *(
                total("unpaid", where=predicate).alias(name)
                for name, predicate in AGE_BANDS.items()
            ),
            expr("min(IF(unpaid > 0, date, NULL)) AS oldest_unpaid"),
            expr("greatest(min(credit - debt_so_far), 0)")
            .cast(TOTAL_DECIMAL_TYPE)
            .alias("unused_credit"),
        )
    )


def find_payment_recoveries(feeds: Feeds, within_hours: int = 168) -> DataFrame:
    """Match each failed payment to the subscriber's next successful payment within `within_hours`, if any.

    Refunds are excluded. If several successful payments share a timestamp, the largest is used.
    """
    payments = filter_valid_payments(feeds)
    failures = payments.filter(FAILED).select(
        "payment_id", "subscriber_id", "payment_ts", "amount"
    )
    successes = (
        payments.filter(f"{IS_SUCCESSFUL} AND amount > 0")
        .groupBy("subscriber_id", "payment_ts")
        .agg(expr("max(amount) AS amount"))
    )
    matched = asof_join(
        join_events_to_master(failures, feeds, "subscribers"),
        successes,
        "subscriber_id",
        "payment_ts",
        within_hours * SECONDS_PER_HOUR,
        look_ahead=True,
    )
    return matched.selectExpr(
        *failures.columns,
        "match.payment_ts AS recovered_ts",
        "match.amount AS recovered_amount",
    )


def billing_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly fees, discounts, adjustments and net billing by tariff and segment."""
    return build_billing_mart(read_feeds(spark, data_dir))


def payment_channel_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly collections and failure rates by payment channel and method."""
    return build_payment_mart(read_feeds(spark, data_dir))


def subscriber_balance_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the running account balance of each subscriber."""
    return build_balance_ledger(read_feeds(spark, data_dir))


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unpaid charges by aging bucket at the end of the reporting period."""
    return age_receivables(read_feeds(spark, data_dir))


def failed_payment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which failed payments were followed by a successful payment within a week."""
    return find_payment_recoveries(read_feeds(spark, data_dir))
