"""Streaming jobs for payments. See `start_job` for `interval` and checkpoint recovery."""

from __future__ import annotations

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, floor, struct
from pyspark.sql.streaming import StreamingQuery

from dialhouse.functions.calendar import (
    to_date,
    explode_days,
    to_epoch_hours,
    month_key,
)
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import lookup_join, prefilter, push_down_value_filter
from dialhouse.plans.stored_marts import get_month_keys
from dialhouse.rules.money import IS_FEE, IS_SUCCESSFUL
from dialhouse.schema import AMOUNT, BILLING, PAYMENTS
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import Store, StoredTable, Transaction
from dialhouse.streaming.runner import start_job
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    filter_valid_payments,
    join_events_to_master,
)

# Placeholder `day` value for payments with a null timestamp.
_NULL_DATE_SENTINEL = "DATE '1900-01-01'"

DISTINCT_PAYMENTS = StoredTable(
    "distinct_payments",
    f"{PAYMENTS.ddl}, day date, month_key int",
    partition_by="month_key",
    sort_by=("payment_ts",),
)
FEES_AND_PAYMENTS = StoredTable(
    "fees_and_payments",
    f"""is_fee boolean, subscriber_id string, row_id string, moment timestamp_ntz, amount {AMOUNT},
        day date, month_key int""",
    partition_by="month_key",
    sort_by=("day", "subscriber_id"),
)
FEE_PAYMENT_PAIRS = StoredTable(
    "fee_payment_pairs",
    f"""subscriber_id string, billing_id string, op_ts timestamp_ntz, fee_amount {AMOUNT},
        payment_id string, payment_ts timestamp_ntz, paid_amount {AMOUNT}""",
)


def start_payment_dedup(
    payments: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate payments, appending each distinct row once regardless of how late a duplicate arrives.

    The output table also serves as the deduplication state. Duplicates share a timestamp, so only that
    day has to be checked. Rows that share an id but differ in other columns are corrections and are kept.
    """
    # Struct equality is null-safe, which duplicate detection requires.
    payment_struct = struct(*PAYMENTS.columns).alias("payment")
    day = expr(f"coalesce(date(payment_ts), {_NULL_DATE_SENTINEL}) AS day")

    def append_new_payments(transaction: Transaction, batch_df: DataFrame) -> None:
        distinct_df = (
            batch_df.distinct()
            .select(payment_struct, day)
            .withColumn("month_key", month_key("day"))
        )
        incoming_df = materialize(distinct_df, "payments")
        existing_df = transaction.read(
            DISTINCT_PAYMENTS, get_month_keys(incoming_df)
        ).select(payment_struct, "day")
        new_df = incoming_df.join(
            prefilter(existing_df, incoming_df, ["day", "payment"]),
            "payment",
            "left_anti",
        )
        transaction.append(
            DISTINCT_PAYMENTS, new_df.select("payment.*", "day", "month_key")
        )

    return start_job("payment_dedup", payments, store, append_new_payments, interval)


def start_fee_payment_match(
    billing: DataFrame,
    payments: DataFrame,
    masters: Feeds,
    store: Store,
    within_hours: int = 336,
    interval: str | None = None,
) -> StreamingQuery:
    """Join each monthly fee to the subscriber's successful payments made up to `within_hours` after it.

    Either side may arrive first. A pair is appended by the batch in which its second row arrives.
    """
    streams = masters.replace(billing=billing, payments=payments)
    fees = filter_valid_charges(streams).filter(IS_FEE)
    successful_payments = filter_valid_payments(streams).filter(IS_SUCCESSFUL)
    fees_and_payments = union_all(
        df.selectExpr(
            f"{feed is BILLING} AS is_fee",
            "subscriber_id",
            f"{feed.key} AS row_id",
            f"{feed.time} AS moment",
            "amount",
        )
        for feed, df in ((BILLING, fees), (PAYMENTS, successful_payments))
    )

    def match_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        valid_df = join_events_to_master(batch_df, masters, "subscribers").withColumn(
            "day", to_date("moment")
        )
        incoming_df = materialize(
            valid_df.withColumn("month_key", month_key("day")), "fees-and-payments"
        )
        candidate_dates = _get_candidate_match_dates(incoming_df, within_hours)
        candidates_df = transaction.read(
            FEES_AND_PAYMENTS, {100 * day.year + day.month for day in candidate_dates}
        )
        existing_df = prefilter(
            push_down_value_filter(candidates_df, "day", candidate_dates),
            incoming_df,
            ["subscriber_id"],
        )
        new_fee_pairs = _join_fees_to_payments(
            incoming_df, existing_df.unionByName(incoming_df), within_hours
        )
        existing_fee_pairs = _join_fees_to_payments(
            existing_df, incoming_df, within_hours
        )
        run_concurrently(
            transaction.spark,
            [
                lambda: transaction.append(FEES_AND_PAYMENTS, incoming_df),
                lambda: transaction.append(
                    FEE_PAYMENT_PAIRS, new_fee_pairs.unionByName(existing_fee_pairs)
                ),
            ],
        )

    return start_job(
        "fee_payment_match", fees_and_payments, store, match_batch, interval
    )


def _join_fees_to_payments(
    fee_source: DataFrame, payment_source: DataFrame, within_hours: int
) -> DataFrame:
    """Range join fees to payments, using the subscriber and a time bucket as the join key.

    Buckets are `within_hours` wide, so each fee only has to be joined to its own bucket and the next.
    """

    def time_bucket(timestamp_column: str) -> Column:
        return floor(to_epoch_hours(timestamp_column) / within_hours)

    fees = (
        fee_source.filter("is_fee")
        .selectExpr(
            "subscriber_id",
            "row_id AS billing_id",
            "moment AS op_ts",
            "amount AS fee_amount",
        )
        .withColumn(
            "period", explode(array(time_bucket("op_ts"), time_bucket("op_ts") + 1))
        )
    )
    payments = (
        payment_source.filter("NOT is_fee")
        .selectExpr(
            "subscriber_id",
            "row_id AS payment_id",
            "moment AS payment_ts",
            "amount AS paid_amount",
        )
        .withColumn("period", time_bucket("payment_ts"))
    )
    in_window = f"payment_ts BETWEEN op_ts AND op_ts + INTERVAL {within_hours} HOURS"
    return lookup_join(payments, fees, ["subscriber_id", "period"]).filter(in_window)


def _get_candidate_match_dates(incoming_df: DataFrame, within_hours: int) -> list[date]:
    """Return the dates that may contain matches, looking forward from fees and back from payments."""
    window_days = ceil(within_hours / 24)
    days = explode_days(
        f"day - IF(is_fee, 0, {window_days})", f"day + IF(is_fee, {window_days}, 0)"
    )
    return [
        day
        for (day,) in incoming_df.select("day", "is_fee")
        .distinct()
        .select(days)
        .distinct()
        .collect()
    ]
