import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest

from dialhouse.functions import calendar
from dialhouse.functions.decimals import (
    counter_percentage,
    divide_amount,
    percentage,
    ratio,
    total,
)
from dialhouse.functions.labels import clean_location_columns, is_non_empty, or_unknown
from tests.support import collect_text_rows


def round_half_up(value, places):
    """Round a fraction exactly to the given number of decimal places, with ties away from zero."""
    unscaled = int(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(f"{unscaled if value >= 0 else -unscaled}E-{places}")


def test_ratio_rounds_half_up_without_double_rounding(spark):
    randint = random.Random(1).randint
    just_below_tie = (Decimal("49999999999999.9999"), 10**18)
    cases = [
        (Decimal("2.0101"), 2),
        (Decimal("-2.0101"), 2),
        (Decimal("0.01"), 201),
        just_below_tie,
    ]
    cases += [
        (
            Decimal(randint(-(10**22), 10**22)).scaleb(-4),
            randint(1, 10 ** randint(1, 17)),
        )
        for _ in range(300)
    ]
    df = spark.createDataFrame(cases, "n decimal(28,4), d bigint")
    for n, d, ratio_4dp, ratio_2dp, percent in df.select(
        "n", "d", ratio("n", "d"), ratio("n", "d", places=2), percentage("n", "d")
    ).collect():
        exact = Fraction(n) / d
        assert (ratio_4dp, ratio_2dp, percent) == (
            round_half_up(exact, 4),
            round_half_up(exact, 2),
            round_half_up(100 * exact, 4),
        )


def test_counter_percentage_is_exact_across_bigint_range(spark):
    magnitudes = [1, 2, 3, 800, 20000, 2**33, 10**14 - 1, 10**14, 2**63 - 1]
    cases = [
        (sign * part, whole)
        for part in [0, *magnitudes]
        for whole in magnitudes
        for sign in (1, -1)
    ]
    df = spark.createDataFrame(cases, "part bigint, whole bigint")
    for part, whole, percent in df.select(
        "*", counter_percentage("part", "whole")
    ).collect():
        assert percent == round_half_up(Fraction(100 * part, whole), 2)


def test_divide_amount_is_exact_near_ties_and_beyond_64_bits(spark):
    magnitudes = [
        "0",
        "0.003",
        "0.0029999999",
        "0.0030000001",
        "59.997",
        "922337203685477.5807",
        "1E+22",
    ]
    amounts = [
        (sign * Decimal(magnitude),) for magnitude in magnitudes for sign in (1, -1)
    ]
    df = spark.createDataFrame(amounts, "amount decimal(38,10)")
    for amount, quotient in df.select("amount", divide_amount("amount", 60)).collect():
        assert quotient == round_half_up(Fraction(amount) / 60, 4)


def test_division_returns_null_for_null_input_or_invalid_denominator(spark):
    df = spark.createDataFrame(
        [(1, 0), (1, None), (None, 2), (1, -2)], "n bigint, d bigint"
    )
    quotients_df = df.select(
        ratio("n", "d"), percentage("n", "d"), counter_percentage("n", "d")
    )
    assert collect_text_rows(quotients_df) == ["NULL,NULL,NULL"] * 3 + [
        "-0.5000,NULL,NULL"
    ]


def test_total_is_zero_when_no_rows_match(spark):
    assert collect_text_rows(
        spark.range(3).select(total("id"), total("id", where="id > 5"))
    ) == ["3.0000,0.0000"]


@pytest.mark.parametrize(
    "moment",
    [
        datetime(2024, 3, 10, 2, 30, 59, 999999),
        datetime(2024, 11, 3, 1, 30),
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ],
)
def test_calendar_functions_ignore_session_time_zone(spark, moment):
    df = spark.sql(f"SELECT TIMESTAMP_NTZ '{moment}' AS ts").withColumns(
        {"hour": calendar.to_epoch_hours("ts"), "key": calendar.date_key("ts")}
    )
    assert df.select(
        "key",
        calendar.date_from_key("key"),
        calendar.month_start("ts"),
        calendar.time_key("ts", "minute"),
        calendar.time_key("ts", "hour"),
        calendar.is_weekend("ts"),
        calendar.from_epoch_hours("hour"),
        calendar.to_epoch_seconds("ts"),
    ).first() == (
        int(f"{moment:%Y%m%d}"),
        moment.date(),
        moment.date().replace(day=1),
        int(f"{moment:%H%M}00"),
        moment.hour * 10000,
        moment.isoweekday() >= 6,
        moment.replace(minute=0, second=0, microsecond=0),
        (moment - datetime(1970, 1, 1)) // timedelta(seconds=1),
    )


def test_date_spines_are_inclusive_and_empty_for_reversed_range(spark):
    bounds_df = spark.sql(
        "SELECT DATE '2024-01-31' AS first, DATE '2024-03-01' AS last"
    )
    assert collect_text_rows(
        bounds_df.select(calendar.explode_months("first", "last"))
    ) == [f"2024-0{m}-01" for m in "123"]
    assert bounds_df.select(calendar.explode_days("first", "last")).count() == 31
    assert bounds_df.select(calendar.explode_months("last", "first")).isEmpty()
    assert bounds_df.select(calendar.explode_days("last", "first")).isEmpty()


def test_shift_months_crosses_year_boundary():
    assert calendar.shift_months(date(2026, 1, 31), -2) == date(2025, 11, 1)
    assert calendar.shift_months(date(2026, 7, 1), 5) == date(2026, 12, 1)


def test_labels_distinguish_empty_and_whitespace_strings_from_null(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",)], "code string")
    assert collect_text_rows(df, is_non_empty("code"), or_unknown("code")) == [
        "False,UNKNOWN",
        "False,",
        "True, ",
    ]


def test_location_columns_are_null_without_country(spark):
    df = spark.createDataFrame(
        [("A", "", "c"), ("", "r", "c")], ["country", "region", "city"]
    )
    assert collect_text_rows(df.withColumns(clean_location_columns())) == [
        "A,NULL,c",
        "NULL,NULL,NULL",
    ]
