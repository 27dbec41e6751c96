"""Usage rating at list prices and monthly fee billing. Rates and fees come from the tariffs table."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    month,
    try_element_at,
    when,
    year,
)

from dialhouse.functions.calendar import PERIOD_END, PERIOD_START, month_key
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, divide_amount
from dialhouse.operators.lookup import lookup_join
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, explode_active_months
from dialhouse.rules.money import MONTHLY_FEE
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import filter_valid_usage, join_events_to_master

# Precision is kept low so that rate * measure * three factors is exact within 38 digits.
_FACTOR_TYPE = "decimal(3,2)"


@dataclass(frozen=True)
class PriceFactors:
    """Multipliers on tariff prices, as decimal strings. Missing keys default to a factor of 1."""

    voice_by_segment: Mapping[str, str]
    voice_by_month: Mapping[int, str]
    data_by_month_key: Mapping[int, str]
    fee_by_segment: Mapping[str, str]
    voice_and_fee_by_year: Mapping[int, str]

    def __post_init__(self) -> None:
        for factors in vars(self).values():
            for factor in map(Decimal, factors.values()):
                if not 0 <= factor < 10 or factor != round(factor, 2):
                    raise ValueError(
                        f"A factor is below 10 and has two decimals, unlike {factor}"
                    )


# The operator's default factors: segment, seasonality, yearly indexation and one data promotion.
STANDARD_FACTORS = PriceFactors(
    voice_by_segment={"Youth": "1.2", "Premium": "1.7", "Business": "2"},
    voice_by_month={
        1: "0.85",
        2: "0.9",
        3: "1",
        4: "0.95",
        5: "1.05",
        6: "1.1",
        7: "1.15",
        8: "1.2",
        9: "1.05",
        10: "1.1",
        11: "1.15",
        12: "1.35",
    },
    data_by_month_key={202504: "0.85"},
    fee_by_segment={"Youth": "0.9", "Premium": "1.4", "Business": "1.7"},
    voice_and_fee_by_year={2024: "0.85", 2025: "1", 2026: "1.2"},
)


def price_usage(feeds: Feeds, factors: PriceFactors = STANDARD_FACTORS) -> DataFrame:
    """Return valid usage rows with their list price as rated_amount, rounded once to four decimal places.

    Calls are priced per minute, messages per unit and data per megabyte; a null measure counts as 0.
    The price is null for other services, unknown tariffs and missing rates.
    """
    usage_df = filter_valid_usage(feeds)
    rates_df = feeds.members("tariffs", "voice_rate", "sms_rate", "data_rate")
    with_segment_df = join_events_to_master(usage_df, feeds, "subscribers", "segment")
    voice_factor = (
        _lookup_factor(col("segment"), factors.voice_by_segment)
        * _lookup_factor(month("event_ts"), factors.voice_by_month)
        * _lookup_factor(year("event_ts"), factors.voice_and_fee_by_year)
    )
    with_factors_df = lookup_join(
        with_segment_df, rates_df, "tariff_code", "left", keys_from=usage_df
    ).withColumns(
        {
            "voice_factor": voice_factor.cast("decimal(9,6)"),
            "data_factor": _lookup_factor(
                month_key("event_ts"), factors.data_by_month_key
            ),
        }
    )
    voice_base_sql = (
        "CAST(coalesce(call_duration_sec, 0) * voice_rate AS decimal(28,4))"
    )
    data_base_sql = "CAST(coalesce(traffic_mb, 0) * data_rate AS decimal(34,8))"
    price = (
        when(
            expr("service_code = 'VOICE'"),
            divide_amount(f"{voice_base_sql} * voice_factor", 60),
        )
        .when(
            expr("service_code = 'SMS'"), _round_amount("coalesce(units, 0) * sms_rate")
        )
        .when(
            expr("service_code = 'DATA'"),
            _round_amount(f"{data_base_sql} * data_factor"),
        )
    )
    return with_factors_df.select(
        *feeds["usage_events"].columns, price.alias("rated_amount")
    )


def get_latest_tariffs(feeds: Feeds) -> DataFrame:
    """Return each subscriber's most recently used known tariff_code, breaking ties by the greatest code."""
    usage_df = join_events_to_master(
        feeds["usage_events"].filter("event_ts IS NOT NULL"), feeds, "tariffs"
    )
    return (
        usage_df.groupBy("subscriber_id", "tariff_code")
        .agg(expr("max(event_ts) AS last_use"))
        .groupBy("subscriber_id")
        .agg(expr("max(struct(last_use, tariff_code)).tariff_code AS tariff_code"))
    )


def with_list_fee(df: DataFrame, factors: PriceFactors = STANDARD_FACTORS) -> DataFrame:
    """Add list_fee to rows with a month_start, a subscriber's segment and a tariff's monthly_fee."""
    segment_factor = _lookup_factor(col("segment"), factors.fee_by_segment)
    year_factor = _lookup_factor(year("month_start"), factors.voice_and_fee_by_year)
    return df.withColumn(
        "list_fee",
        F.round(col("monthly_fee") * segment_factor * year_factor, 4).cast(
            TOTAL_DECIMAL_TYPE
        ),
    )


def run_monthly_fees(
    feeds: Feeds,
    subscriptions_df: DataFrame,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
    factors: PriceFactors = STANDARD_FACTORS,
) -> DataFrame:
    """Return one fee per subscriber and month_start on which it is active. Fees are not prorated.

    `subscriptions_df` must have at most one tariff_code per subscriber_id. The amount is null if the
    subscriber has no tariff or the tariff has no fee.
    """
    fees_df = lookup_join(
        subscriptions_df, feeds.members("tariffs", "monthly_fee"), "tariff_code", "left"
    )
    subscribers_df = feeds.members("subscribers", "segment", *LIFETIME_COLUMNS)
    active_months_df = explode_active_months(
        subscribers_df.join(fees_df, "subscriber_id", "left"), first_day, last_day
    )
    return with_list_fee(active_months_df, factors).selectExpr(
        "subscriber_id",
        "month_start",
        "tariff_code",
        "list_fee AS amount",
        f"'{MONTHLY_FEE}' AS charge_type",
    )


def rate_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each usage event from its tariff's rates and the standard factors."""
    return price_usage(read_feeds(spark, data_dir)).select(
        "event_id",
        "event_ts",
        "subscriber_id",
        "tariff_code",
        "service_code",
        "rated_amount",
    )


def monthly_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly fees for the reporting period, using each subscriber's latest tariff."""
    feeds = read_feeds(spark, data_dir)
    return run_monthly_fees(feeds, get_latest_tariffs(feeds))


def _lookup_factor(key: Column, factors: Mapping[Any, str]) -> Column:
    default_factor = expr(f"CAST(1 AS {_FACTOR_TYPE})")
    if not factors:
        return default_factor
    values = expr(
        f"CAST(array({', '.join(factors.values())}) AS array<{_FACTOR_TYPE}>)"
    )
    factor_map = map_from_arrays(lit(list(factors)), values)
    return coalesce(try_element_at(factor_map, key), default_factor)


def _round_amount(amount_sql: str) -> Column:
    return expr(f"CAST(round({amount_sql}, 4) AS {TOTAL_DECIMAL_TYPE})")
