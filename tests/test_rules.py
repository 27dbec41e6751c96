"""Test edge cases of the business rules and marts against hand-calculated values."""

from dataclasses import replace
from datetime import date

import pytest

from dialhouse.rules.lifetime import flag_usage_in_lifetime
from dialhouse.rules.outages import flag_outage_measurements
from dialhouse.rules.pricing import (
    STANDARD_FACTORS,
    get_latest_tariffs,
    price_usage,
    run_monthly_fees,
)
from dialhouse.sources.feeds import read_feeds
from dialhouse.warehouse import marts
from dialhouse.warehouse.mart_inputs import FromFeeds
from tests.support import SERVICES, subscriber, collect_text_rows, usage

TARIFF = {
    "tariff_code": "T1",
    "monthly_fee": "100.0001",
    "voice_rate": "0.001",
    "data_rate": "0.5",
}


def test_lifetime_includes_full_activation_and_deactivation_days(make_feeds):
    timestamps = [
        "2024-01-01 23:59:59",
        "2024-01-02 00:00:00",
        "2024-01-05 23:59:59",
        "2024-01-06 00:00:00",
    ]
    feeds = make_feeds(
        subscribers=[
            subscriber(
                "S1", activation_date="2024-01-02", deactivation_date="2024-01-05"
            )
        ],
        usage_events=[usage("S1", ts) for ts in [None, *timestamps]],
    )
    flags = [
        row.is_active
        for row in flag_usage_in_lifetime(feeds).orderBy("event_ts").collect()
    ]
    assert flags == [None, False, True, True, False]


def test_pricing_applies_factors_and_rounds_once(make_feeds):
    events = [
        usage("S1", "2025-03-01 00:00:00", service_code="VOICE", call_duration_sec=-3),
        usage("S1", "2025-04-30 23:59:59", traffic_mb=10),
        usage("S1", "2025-05-01 00:00:00", traffic_mb=10),
        usage("S1", "2025-06-01 00:00:00", service_code="SMS", units=1),
        usage(
            "S2", "2026-12-01 00:00:00", service_code="VOICE", call_duration_sec=60000
        ),
    ]
    feeds = make_feeds(
        subscribers=[subscriber("S1"), subscriber("S2", segment="Premium")],
        services=SERVICES,
        tariffs=[TARIFF],
        usage_events=[event | {"tariff_code": "T1"} for event in events],
    )

    def collect_prices(factors):
        return collect_text_rows(
            price_usage(feeds, factors).orderBy("event_ts").select("rated_amount")
        )

    assert collect_prices(STANDARD_FACTORS) == [
        "-0.0001",
        "4.2500",
        "5.0000",
        "NULL",
        "2.7540",
    ]
    assert (
        collect_prices(replace(STANDARD_FACTORS, data_by_month_key={}))[1] == "5.0000"
    )


def test_rejects_factor_that_would_lose_precision():
    with pytest.raises(ValueError, match="1.005"):
        replace(STANDARD_FACTORS, fee_by_segment={"Mass": "1.005"})


def test_fees_are_charged_when_active_at_month_start(make_feeds):
    lifetime = {"activation_date": "2024-11-02", "deactivation_date": "2025-01-01"}
    feeds = make_feeds(
        subscribers=[subscriber("S1", segment="Youth", **lifetime)],
        tariffs=[TARIFF],
        usage_events=[
            usage("S1", f"2024-12-0{day} 10:00:00", tariff_code=f"T{day}")
            for day in (1, 2)
        ],
    )
    fees_df = run_monthly_fees(
        feeds, get_latest_tariffs(feeds), last_day=date(2025, 6, 30)
    ).orderBy("month_start")
    assert collect_text_rows(fees_df) == [
        "S1,2024-12-01,T1,76.5001,monthly_fee",
        "S1,2025-01-01,T1,90.0001,monthly_fee",
    ]


def test_overlapping_outages_flag_measurements_by_hour_without_duplicates(make_feeds):
    windows = [
        ("2024-03-10 01:00:01", "2024-03-10 03:00:00"),
        ("2024-03-10 02:00:00", "2024-03-10 02:10:00"),
    ]
    feeds = make_feeds(
        network_kpi=[
            {"cell_id": "C1", "kpi_ts": f"2024-03-10 0{hour}:30:00"}
            for hour in range(1, 5)
        ],
        cell_outages=[
            {"cell_id": "C1", "start_ts": start, "end_ts": end}
            for start, end in windows
        ],
    )
    flags = [
        row.in_outage
        for row in flag_outage_measurements(feeds).orderBy("kpi_ts").collect()
    ]
    assert flags == [False, True, True, False]


def test_churn_can_exceed_the_opening_base(make_feeds):
    churned = [
        subscriber(sub_id, activation_date="2023-01-10", deactivation_date="2023-01-20")
        for sub_id in "AB"
    ]
    feeds = make_feeds(subscribers=[subscriber("S1"), *churned])
    assert collect_text_rows(marts.churn_mart(FromFeeds(feeds))) == [
        "2023,1,1,2,200.0000"
    ]


def test_mean_percentage_is_rounded_only_once(make_feeds):
    measurement = {
        "cell_id": "C1",
        "kpi_ts": "2024-01-01 00:00:00",
        "call_attempts": 10000,
        "call_drops": 0,
    }
    rows = [measurement] * 200 + [measurement | {"call_drops": 1}]
    feeds = make_feeds(cell_sites=[{"cell_id": "C1"}], network_kpi=rows)
    assert collect_text_rows(marts.network_mart(FromFeeds(feeds))) == [
        "2024-01-01,NULL,NULL,0.0000,NULL,0.0000"
    ]


def test_report_reads_only_required_tables(spark, awkward_dir):
    feeds = read_feeds(spark, awkward_dir).replace(
        billing=None, payments=None, usage_events=None
    )
    assert marts.network_mart(FromFeeds(feeds)).count() > 0
