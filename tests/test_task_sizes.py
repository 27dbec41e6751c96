"""Tests that steps keeping roughly one row per event scale task count, not task size, with their input."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import count_distinct, input_file_name, spark_partition_id

from dialhouse.analytics.mobility import count_moves
from dialhouse.analytics.usage import sessionize_usage
from dialhouse.models import fraud, learning
from dialhouse.models.fraud_cases import (
    count_impossible_trips,
    predict_fraud_cases,
    evaluate_alarms,
)
from dialhouse.operators.ordered import with_previous_row
from dialhouse.operators.sizing import TASK_INPUT_SETTING, estimate_partition_count
from dialhouse.sources.feeds import read_feeds
from dialhouse.sources.scratch import materialize
from tests.support import (
    SERVICES,
    to_multiset,
    get_executed_plan,
    collect_multiset,
    subscriber,
    usage,
    write_tables,
)

SUBSCRIBER_IDS = [f"S{number}" for number in range(1000)]
TIMESTAMPS = [
    datetime(2026, 5, 4, hour, minute) for hour, minute in ((9, 20), (9, 50), (10, 21))
]
NUM_TASKS = 32
MAX_SUBSCRIBERS_PER_TASK = 2 * len(SUBSCRIBER_IDS) / NUM_TASKS


@pytest.fixture(scope="module", params=["10m", "-1"], ids=["broadcast", "shuffled"])
def feeds(request, spark, tmp_path_factory):
    """Return feeds with usage sized for `NUM_TASKS` tasks, duplicate subscriber rows and one unknown subscriber."""
    folder = write_tables(
        tmp_path_factory.mktemp("feeds"),
        subscribers=[subscriber(subscriber_id) for subscriber_id in SUBSCRIBER_IDS * 2],
        services=SERVICES,
        usage_events=[
            usage(subscriber_id, ts, traffic_mb=2)
            for subscriber_id in [*SUBSCRIBER_IDS, "X"]
            for ts in TIMESTAMPS
        ],
    )
    input_bytes = sum(
        file.stat().st_size for file in Path(folder, "usage_events.parquet").iterdir()
    )
    session = spark.newSession()
    session.conf.set(TASK_INPUT_SETTING, str(input_bytes // NUM_TASKS))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    return read_feeds(session, folder)


def get_max_subscribers_per_task(df, task_col):
    return max(
        count
        for _, count in df.groupBy(task_col)
        .agg(count_distinct("subscriber_id"))
        .collect()
    )


def test_partition_count_scales_with_input_size_when_known(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(TASK_INPUT_SETTING, "800")
    session.conf.set("spark.sql.shuffle.partitions", "37")
    assert estimate_partition_count(session.range(1)) == cores
    assert (
        estimate_partition_count(session.range(300 * cores), session.range(200 * cores))
        == 5 * cores
    )
    assert (
        estimate_partition_count(
            session.createDataFrame(spark.sparkContext.emptyRDD(), "id long")
        )
        == 37
    )


def test_sessionization_scales_tasks_with_input(feeds):
    sessions_df = sessionize_usage(feeds)
    assert (
        get_max_subscribers_per_task(
            sessions_df.withColumn("task", spark_partition_id()), "task"
        )
        < MAX_SUBSCRIBERS_PER_TASK
    )
    expected_sessions = [
        (TIMESTAMPS[0], TIMESTAMPS[1], 2, 4, 0),
        (TIMESTAMPS[2], TIMESTAMPS[2], 1, 2, 0),
    ]
    assert collect_multiset(sessions_df) == to_multiset(
        (subscriber_id, *session)
        for subscriber_id in SUBSCRIBER_IDS
        for session in expected_sessions
    )


@pytest.fixture
def daily_task_sizes(monkeypatch):
    """Record the maximum number of subscribers written by one task for each materialized daily behaviour table."""
    sizes = []

    def materialize_spy(df, label):
        materialized_df = materialize(df, label)
        sizes.append(
            get_max_subscribers_per_task(
                materialized_df.withColumn("file", input_file_name()), "file"
            )
        )
        return materialized_df

    monkeypatch.setattr(fraud, "materialize", materialize_spy)
    return sizes


def test_alarm_evaluation_daily_aggregation_scales_tasks_with_input(
    feeds, daily_task_sizes
):
    # With no earlier days to train on, every predicted probability is 0.5, which counts as a model alarm.
    assert [row[:5] for row in evaluate_alarms(feeds).collect()] == [
        (False, None, len(SUBSCRIBER_IDS), 0, len(SUBSCRIBER_IDS))
    ]
    assert max(daily_task_sizes) < MAX_SUBSCRIBERS_PER_TASK


def test_case_prediction_daily_aggregation_scales_tasks_with_input(
    feeds, daily_task_sizes
):
    predictions = collect_multiset(
        predict_fraud_cases(feeds),
        "subscriber_id",
        "date",
        "impossible_trips",
        "confirmed",
    )
    assert predictions == to_multiset(
        (subscriber_id, date(2026, 5, 4), 0, False) for subscriber_id in SUBSCRIBER_IDS
    )
    assert max(daily_task_sizes) < MAX_SUBSCRIBERS_PER_TASK


def test_fraud_scoring_daily_aggregation_scales_tasks_with_input(
    feeds, daily_task_sizes
):
    daily_scores = collect_multiset(
        fraud.score_daily_anomalies(feeds),
        "subscriber_id",
        "events",
        "traffic_mb",
        "active_hours",
        "score",
    )
    assert daily_scores == to_multiset(
        (subscriber_id, 3, 6, 2, 0.0) for subscriber_id in SUBSCRIBER_IDS
    )
    assert max(daily_task_sizes) < MAX_SUBSCRIBERS_PER_TASK


@pytest.fixture(scope="module")
def travel_feeds(feeds, tmp_path_factory):
    """Return feeds where the same subscribers each move to a cell 1,100 km from home. Every event is duplicated."""
    visits = list(zip(TIMESTAMPS, ("home", "far", "far"))) * 2
    cells = [
        {"cell_id": cell_id, "latitude": latitude, "longitude": 9}
        for cell_id, latitude in (("home", 50), ("far", 60))
    ]
    folder = write_tables(
        tmp_path_factory.mktemp("travel"),
        subscribers=[subscriber(subscriber_id) for subscriber_id in SUBSCRIBER_IDS],
        services=SERVICES,
        cell_sites=cells,
        cell_locations=cells,
        usage_events=[
            usage(subscriber_id, ts, cell_id=cell_id)
            for subscriber_id in SUBSCRIBER_IDS
            for ts, cell_id in visits
        ],
        fraud_cases=[{"subscriber_id": "S1", "fraud_date": "2026-05-04"}] * 2,
    )
    return read_feeds(feeds["usage_events"].sparkSession, folder)


@pytest.mark.parametrize(
    "step", [fraud.daily_behaviour, count_impossible_trips, count_moves]
)
def test_events_are_repartitioned_before_any_aggregate_or_sort(travel_feeds, step):
    plan_above_scan, _ = re.split(
        r"FileScan parquet \[event_ts", get_executed_plan(step(travel_feeds))
    )
    assert (
        "REPARTITION_BY_NUM"
        in re.findall(r"(?:Exchange |Aggregate\(|Sort ).*", plan_above_scan)[-1]
    )


@pytest.mark.parametrize("distinct, copies", [(False, 2), (True, 1)])
def test_with_previous_row_scales_tasks_with_input(travel_feeds, distinct, copies):
    visits_df = travel_feeds["usage_events"].select(
        "subscriber_id", "event_ts", "cell_id"
    )
    lagged_df = with_previous_row(
        visits_df, "subscriber_id", "event_ts", ["cell_id"], 3600, distinct=distinct
    )
    assert (
        get_max_subscribers_per_task(
            lagged_df.withColumn("task", spark_partition_id()), "task"
        )
        < MAX_SUBSCRIBERS_PER_TASK
    )
    assert lagged_df.count() == copies * len(TIMESTAMPS) * len(SUBSCRIBER_IDS)


def test_count_moves_ignores_duplicate_events(travel_feeds):
    assert count_moves(travel_feeds).collect() == [("home", "far", len(SUBSCRIBER_IDS))]


def test_anomaly_baselines_scale_tasks_with_input(feeds):
    scored_df = materialize(
        fraud.score_daily_anomalies(feeds).withColumn("task", spark_partition_id()),
        "scored",
    )
    assert get_max_subscribers_per_task(scored_df, "task") < MAX_SUBSCRIBERS_PER_TASK


def test_joining_days_to_trips_and_cases_scales_tasks_with_input(
    travel_feeds, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(learning, "materialize", materialize_spy)
    predictions = collect_multiset(
        predict_fraud_cases(travel_feeds),
        "subscriber_id",
        "impossible_trips",
        "confirmed",
    )
    assert predictions == to_multiset(
        (subscriber_id, 1, subscriber_id == "S1") for subscriber_id in SUBSCRIBER_IDS
    )
    (examples_df,) = materialized_dfs
    assert (
        get_max_subscribers_per_task(
            examples_df.withColumn("file", input_file_name()), "file"
        )
        < MAX_SUBSCRIBERS_PER_TASK
    )
