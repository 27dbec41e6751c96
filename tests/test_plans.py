"""Test the physical plan properties that the reports need in order to scale."""

import re

import pytest

from dialhouse.analytics import accounts, network, outages, retention, revenue, usage
from dialhouse.rules import outages as outage_rules
from dialhouse.rules import pricing
from dialhouse.warehouse import marts
from dialhouse.warehouse.mart_inputs import FromFeeds
from tests.support import get_executed_plan

# Queries whose naive SQL translation would run as a nested loop join or in a single task.
RANGE_AND_ORDER_QUERIES = [
    marts.churn_monthly,
    pricing.monthly_charges,
    outage_rules.flag_outages,
    accounts.failed_payment_recovery,
    network.call_quality_exposure,
    outages.cell_availability,
    outages.outage_impact,
    retention.cohort_retention,
    retention.rolling_active_subscribers,
    revenue.revenue_deciles,
    usage.usage_sessions,
]


@pytest.mark.parametrize(
    "query", RANGE_AND_ORDER_QUERIES, ids=lambda query: query.__name__
)
def test_plan_has_no_nested_loop_python_udf_unbounded_broadcast_or_global_window(
    shuffling_spark, awkward_dir, query
):
    plan = (
        query(shuffling_spark, awkward_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoop|EvalPython", plan)
    assert all("_hot_" in join for join in re.findall("BroadcastHashJoin.*", plan))
    assert not re.search(r"Sort [^\n]*\n[^\n]*Exchange SinglePartition", plan)


def test_revenue_mart_prunes_columns_and_aggregates_usage_before_shuffle(
    spark, sample_dir
):
    plan = get_executed_plan(marts.kpi_monthly(spark, sample_dir))
    (scanned_columns,) = re.findall(r"FileScan parquet \[(event_ts[^\]]*)\]", plan)
    assert (
        re.sub(r"#\d+", "", scanned_columns)
        == "event_ts,subscriber_id,tariff_code,service_code,revenue_amount"
    )
    assert re.search(r"PushedFilters: \[[^\n]*IsNotNull\(event_ts\)", plan)
    (shuffle_input,) = re.findall(
        r"Exchange hashpartitioning\(month_key.*subscriber_key.*\n(.*)", plan
    )
    assert "partial_sum" in shuffle_input


def test_network_latest_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject(limit=20" in get_executed_plan(
        marts.network_latest(spark, sample_dir)
    )


def test_revenue_report_pushes_down_year_filter(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(marts.revenue_report(session, sample_dir))
    assert "GreaterThanOrEqual(event_ts,2024-01-01T00:00)" in plan
    assert "LessThan(event_ts,2027-01-01T00:00)" in plan


@pytest.mark.parametrize(
    "last_known_day, first_days_read", [(30, [29]), (25, [29, 15]), (3, [29, 15, None])]
)
def test_latest_network_rows_widen_lookback_only_as_needed(
    make_feeds, last_known_day, first_days_read
):
    measurements = [
        {
            "kpi_ts": f"2026-12-{day:02d} 10:00:00",
            "cell_id": "C1" if day <= last_known_day else "C9",
        }
        for day in range(1, 31)
    ]
    requested_start_days = []

    class SpyMartInputs(FromFeeds):
        def measurements(self, since=None):
            requested_start_days.append(since and since.day)
            return super().measurements(since)

    inputs = SpyMartInputs(
        make_feeds(cell_sites=[{"cell_id": "C1"}], network_kpi=measurements)
    )
    latest_rows = marts.get_latest_network_rows(inputs, rows=2).collect()
    assert [row.date.day for row in latest_rows] == [last_known_day, last_known_day - 1]
    assert requested_start_days == first_days_read
