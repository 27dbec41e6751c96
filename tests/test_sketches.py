"""Test sketch estimates against exact values, on sample data and on data exceeding sketch capacity."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from dialhouse.analytics import sketches
from dialhouse.sources.feeds import Feeds
from tests.support import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_accepted_usage(data_dir):
    return run_sql(
        data_dir,
        """SELECT event_ts::DATE, subscriber_id, service_code,
                  CASE service_code WHEN 'VOICE' THEN call_duration_sec WHEN 'DATA' THEN traffic_mb END
           FROM usage_events
           WHERE event_ts IS NOT NULL
             AND subscriber_id IN (SELECT nullif(subscriber_id, '') FROM subscribers)
             AND service_code IN (SELECT nullif(service_code, '') FROM services)""",
    )[1]


def test_active_subscriber_estimates_are_within_five_percent(spark, data_dir):
    ids_by_period = defaultdict(list)
    for day, sub_id, _, _ in load_accepted_usage(data_dir):
        ids_by_period["day", day].append(sub_id)
        for grain, months in {"month": 1, "quarter": 3, "year": 12}.items():
            ids_by_period[
                grain, day.replace(month=day.month - (day.month - 1) % months, day=1)
            ].append(sub_id)
    estimates = sketches.approx_active_subscribers(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(ids)) for key, ids in ids_by_period.items()
    )
    for row in estimates:
        assert row.approx_subscribers == pytest.approx(
            len(set(ids_by_period[row[:2]])), rel=0.05, abs=2
        )


def test_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for day, _, service, value in load_accepted_usage(data_dir):
        if value is not None:
            groups[day.replace(day=1), service].append(value)
    estimates = sketches.approx_usage_percentiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in estimates:
        values, n = sorted(groups[row[:2]]), row.value_count
        for name, quantile in sketches.QUANTILES.items():
            candidates = [
                value
                for rank, value in enumerate(values, 1)
                if abs(rank - quantile * n) <= 0.002 * n + 1
            ]
            assert row[name] in candidates


def test_finds_all_heavy_hitters_and_excludes_infrequent_subscribers(spark, data_dir):
    event_counts = Counter(
        (day.replace(day=1), sub_id)
        for day, sub_id, _, _ in load_accepted_usage(data_dir)
    )
    monthly_totals = Counter(month for month, _ in event_counts.elements())
    heavy_hitters = {
        row[:2]: row
        for row in sketches.approx_heavy_subscribers(spark, data_dir).collect()
    }
    assert {
        key
        for key, count in event_counts.items()
        if count >= 0.002 * monthly_totals[key[0]]
    } <= set(heavy_hitters)
    for key, row in heavy_hitters.items():
        assert (
            row.month_events == monthly_totals[key[0]]
            and event_counts[key] >= 0.001 * row.month_events
        )
        assert abs(row.approx_events - event_counts[key]) <= 0.001 * row.month_events


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    num_rows = 600_000
    subscriber_expr = """CASE WHEN id % 3 = 0 THEN 'gateway' WHEN id % 1500 IN (1, 2, 4) THEN 'heavy'
                    WHEN id % 1500 = 5 THEN 'light' ELSE string(id) END"""
    usage_df = spark.range(0, num_rows, 1, 12).selectExpr(
        f"{subscriber_expr} AS subscriber_id",
        "TIMESTAMP_NTZ '2026-01-01 00:00:00' + make_dt_interval(int(id % 31)) AS event_ts",
        "'DATA' AS service_code",
        "0 AS call_duration_sec",
        f"CAST(id * 7919 % {num_rows} + 1 AS decimal(18,4)) AS traffic_mb",
    )
    feeds = Feeds.of(
        dict.fromkeys(["usage_events", "subscribers", "services"], usage_df)
    )
    heavy_hitters = dict(
        row[1:3] for row in sketches.estimate_heavy_hitters(feeds).collect()
    )
    assert heavy_hitters == pytest.approx(
        {"gateway": num_rows / 3, "heavy": num_rows * 0.002}, abs=0.001 * num_rows
    )
    percentiles = sketches.estimate_percentiles(feeds).first()
    for name, quantile in sketches.QUANTILES.items():
        assert abs(percentiles[name] - Decimal(quantile * num_rows)) <= 0.002 * num_rows
    active_df = sketches.estimate_active_subscribers(
        sketches.daily_subscriber_sketches(feeds)
    )
    exact_count = usage_df.select("subscriber_id").distinct().count()
    assert active_df.filter(
        "grain = 'year'"
    ).first().approx_subscribers == pytest.approx(exact_count, rel=0.05)
