"""Boundary-condition tests for analytics reports, checked against hand-calculated values."""

import random
from datetime import datetime, timedelta

import pytest

from dialhouse.analytics import outages
from dialhouse.analytics.accounts import receivables_aging
from dialhouse.analytics.outages import cell_availability, outage_impact
from dialhouse.analytics.retention import cohort_retention
from dialhouse.analytics.revenue import revenue_deciles
from dialhouse.analytics.usage import usage_sessions
from dialhouse.sources.scratch import materialize
from tests.support import (
    SERVICES,
    to_multiset,
    collect_multiset,
    subscriber,
    collect_text_rows,
    usage,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    master_tables = {
        "subscribers": [subscriber(f"S{i}") for i in range(40)],
        "services": SERVICES,
        "cell_sites": [{"cell_id": "C1"}],
    }
    return lambda query, **tables: query(
        spark, write_tables(tmp_path, **master_tables | tables)
    )


def tickets(*windows):
    return [
        {"outage_id": outage_id, "cell_id": "C1", "start_ts": start, "end_ts": end}
        for outage_id, (start, end) in enumerate(windows)
    ]


def test_aging_buckets_change_after_30_60_90_days_and_credits_apply_oldest_first(run):
    def make_charge(subscriber_id, age_days, amount):
        op_ts = datetime(2026, 12, 31, 23, 59, 59) - timedelta(days=age_days)
        return {"subscriber_id": subscriber_id, "op_ts": op_ts, "amount": amount}

    def make_payment(
        subscriber_id, amount, status="SUCCESS", payment_ts="2026-12-31 23:59:59"
    ):
        return {
            "subscriber_id": subscriber_id,
            "payment_ts": payment_ts,
            "amount": amount,
            "status": status,
        }

    billing = [
        make_charge("S1", age_days, 2**power)
        for power, age_days in enumerate([0, 30, 31, 60, 61, 90, 91, -1])
    ]
    billing += [
        make_charge("S2", 91, 10),
        make_charge("S2", 60, 10),
        make_charge("S2", 0, -4),
    ]
    billing += [make_charge("S3", 5, 10), make_charge("S4", 5, 10)]
    payments = [
        make_payment("S1", 50, "success"),
        make_payment("S1", 50, payment_ts="2027-01-01 00:00:00"),
    ]
    payments += [make_payment("S2", 6), make_payment("S3", 12), make_payment("S4", -3)]
    assert sorted(
        collect_text_rows(run(receivables_aging, billing=billing, payments=payments))
    ) == [
        "S1,3.0000,12.0000,48.0000,64.0000,2026-10-01,0.0000",
        "S2,0.0000,10.0000,0.0000,0.0000,2026-11-01,0.0000",
        "S3,0.0000,0.0000,0.0000,0.0000,NULL,2.0000",
        "S4,10.0000,0.0000,0.0000,0.0000,2026-12-26,0.0000",
    ]


def test_revenue_deciles_with_eleven_and_three_subscribers(run):
    events = [
        usage(f"S{n}", "2024-12-31 23:59:59", revenue_amount=5 if n < 3 else 1)
        for n in range(11)
    ]
    events += [
        usage(f"S{n}", "2025-01-01 00:00:00", revenue_amount=[2, None, -2][n])
        for n in range(3)
    ]
    assert collect_text_rows(
        run(revenue_deciles, usage_events=events).orderBy("year", "decile")
    ) == [
        "2024,1,2,10.0000,5.0000,5.0000,43.4783",
        "2024,2,1,5.0000,5.0000,5.0000,21.7391",
        *(f"2024,{decile},1,1.0000,1.0000,1.0000,4.3478" for decile in range(3, 11)),
        "2025,1,1,2.0000,2.0000,2.0000,NULL",
        "2025,4,1,0.0000,0.0000,0.0000,NULL",
        "2025,7,1,-2.0000,-2.0000,-2.0000,NULL",
    ]


def test_subscriber_deactivated_on_last_day_of_month_is_not_retained(run):
    subscribers = [
        subscriber("S1", activation_date="2026-10-01", deactivation_date="2026-10-31"),
        subscriber("S2", activation_date="2026-10-31", deactivation_date="2026-11-01"),
        subscriber("S3", activation_date="2026-10-15"),
        subscriber("S4", activation_date="2027-01-01"),
    ]
    events = [
        usage("S1", day, revenue_amount=1)
        for day in ("2026-09-30", "2026-12-01", "2026-12-31")
    ]
    cohorts_df = run(
        cohort_retention,
        subscribers=subscribers,
        usage_events=[*events, usage("S2", "2026-10-01")],
    )
    assert sorted(collect_text_rows(cohorts_df)) == [
        "2026-10-01,0,3,2,1,0.0000,0.0000",
        "2026-10-01,1,3,1,0,0.0000,0.0000",
        "2026-10-01,2,3,1,1,2.0000,0.6667",
    ]


def test_session_spans_exact_30_minute_gap_and_year_boundary(run):
    timestamps = [
        "2024-12-31 23:45:00",
        "2025-01-01 00:15:00",
        "2025-01-01 00:45:00.000001",
    ]
    events = [usage("S1", ts, traffic_mb=1) for ts in [timestamps[0], *timestamps]]
    assert sorted(collect_text_rows(run(usage_sessions, usage_events=events))) == [
        f"S1,{timestamps[0]},{timestamps[1]},3,3.0000,0.0000",
        f"S1,{timestamps[2]},{timestamps[2]},1,1.0000,0.0000",
    ]


def test_downtime_merges_overlaps_and_splits_at_leap_february_month_end(run):
    outage_rows = tickets(
        ("2024-02-29 22:00:00", "2024-03-01 01:00:00"),
        ("2024-02-29 23:00:00", "2024-02-29 23:30:00"),
        ("2024-03-01 01:00:00", "2024-03-01 01:00:01.900"),
        ("2024-04-02 00:00:00", "2024-04-01 00:00:00"),
        (None, "2024-05-01 00:00:00"),
        ("2026-11-30 00:00:00", None),
    )
    assert sorted(
        collect_text_rows(
            run(cell_availability, cell_outages=outage_rows).filter("down_seconds > 0")
        )
    ) == [
        "C1,2024-02-01,7200,99.7126",
        "C1,2024-03-01,3601,99.8656",
        "C1,2026-11-01,86400,96.6667",
        "C1,2026-12-01,2678400,0.0000",
    ]


def test_outage_impact_includes_events_at_start_and_end_timestamps(run):
    noon, one_pm, two_pm = (f"2025-01-01 {hour}:00:00" for hour in (12, 13, 14))
    activity = [
        ("S1", noon),
        ("S1", one_pm),
        ("S2", one_pm),
        ("S3", f"{one_pm}.000001"),
        ("S1", two_pm),
        ("S99", one_pm),
    ]
    events = [
        usage(subscriber_id, ts, cell_id="C1", traffic_mb=2)
        for subscriber_id, ts in activity
    ]
    outage_rows = tickets(
        (noon, one_pm), (one_pm, one_pm), (one_pm, None), (two_pm, noon), (None, two_pm)
    )
    assert sorted(
        collect_text_rows(
            run(outage_impact, usage_events=events, cell_outages=outage_rows)
        )
    ) == [
        "0,C1,3,2,6.0000,0.0000",
        "1,C1,2,2,4.0000,0.0000",
        "2,C1,4,3,8.0000,0.0000",
        "3,C1,0,0,0.0000,0.0000",
        "4,C1,0,0,0.0000,0.0000",
    ]


def test_overlapping_outages_on_skewed_cell_avoid_join_explosion(run, monkeypatch):
    rng, row_counts = random.Random(8), []

    def random_timestamp():
        return datetime(2025, 1, 1) + timedelta(seconds=rng.randrange(20_000))

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(outages, "materialize", materialize_spy)
    events = [
        usage(f"S{rng.randrange(40)}", random_timestamp(), cell_id="C1")
        for _ in range(2000)
    ]
    windows = [sorted([random_timestamp(), random_timestamp()]) for _ in range(1000)]
    impact_df = run(outage_impact, usage_events=events, cell_outages=tickets(*windows))
    affected_by_outage = [
        [
            event["subscriber_id"]
            for event in events
            if start <= event["event_ts"] <= end
        ]
        for start, end in windows
    ]
    assert collect_multiset(
        impact_df, "outage_id", "events", "subscribers"
    ) == to_multiset(
        (outage_id, len(subscriber_ids), len(set(subscriber_ids)))
        for outage_id, subscriber_ids in enumerate(affected_by_outage)
    )
    assert max(row_counts) < sum(map(len, affected_by_outage)) / 20
