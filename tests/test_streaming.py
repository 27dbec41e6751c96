"""Tests for streaming jobs, run one micro-batch at a time and restarted from their checkpoints in between."""

import shutil
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from dialhouse.operators.lookup import prefilter
from dialhouse.plans.event_deliveries import append_deliveries
from dialhouse.plans.star_load import load_dimensions
from dialhouse.plans.stored_marts import read_network_mart, read_revenue_mart
from dialhouse.schema import FACT_USAGE
from dialhouse.sources.store import Store, StoredTable
from dialhouse.streaming import runner
from dialhouse.streaming.jobs import STREAM_JOBS, follow_landing_folder
from dialhouse.streaming.network import start_cell_alerts, start_network_mart
from dialhouse.streaming.payments import start_fee_payment_match, start_payment_dedup
from dialhouse.streaming.runner import (
    CheckpointMismatchError,
    read_landing_stream,
    start_job,
)
from dialhouse.streaming.subscribers import current_subscribers, start_subscriber_upsert
from dialhouse.streaming.usage import (
    read_appended_facts,
    start_data_cap_alerts,
    start_fact_append,
    start_revenue_mart,
)
from tests.support import (
    SERVICES,
    records,
    collect_scan_metrics,
    subscriber,
    collect_text_rows,
    usage,
    write_table,
)


@pytest.fixture
def masters(make_feeds):
    return make_feeds(
        subscribers=[
            subscriber("S1", segment="Mass"),
            subscriber("S2", segment="Mass"),
        ],
        services=SERVICES,
        cell_sites=[{"cell_id": "C1", "technology": "4G"}],
    )


@pytest.fixture
def arrive(spark, store, tmp_path):
    """Return a helper that lands one file per table, runs a job until it catches up, and returns a store snapshot."""

    def land_and_run(start_query, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            folder = tmp_path / name
            folder.mkdir(exist_ok=True)
            write_table(folder / f"{len(list(folder.iterdir()))}.parquet", name, rows)
            streams.append(read_landing_stream(spark, str(folder), name))
        start_query(*streams, store=store).awaitTermination()
        return store.snapshot()

    return land_and_run


def lines(df):
    return sorted(collect_text_rows(df.drop("month_key")))


def make_measurement(moment, attempts, successes):
    return {
        "kpi_ts": moment,
        "cell_id": "C1",
        "call_attempts": attempts,
        "call_successes": successes,
    }


def test_batch_is_applied_exactly_once_when_job_fails_before_or_after_commit(
    arrive, store
):
    table = StoredTable("seen", "payment_id string")
    attempts = []

    def append_failing_once(transaction, batch_df):
        transaction.append(table, batch_df)
        attempts.append(batch_df)
        if len(attempts) == 1:
            raise ConnectionError

    start_query = partial(start_job, "copy", apply_batch=append_failing_once)
    with pytest.raises(StreamingQueryException):
        arrive(start_query, payments=[{"payment_id": "P1"}])
    assert store.snapshot().read(table).isEmpty()
    assert lines(arrive(start_query, payments=[{"payment_id": "P2"}])["seen"]) == [
        "P1",
        "P2",
    ]
    # Without its commit file, Spark treats the last batch as incomplete and replays it.
    for file in Path(store.root.child("_streams/copy/commits")).glob("*1*"):
        file.unlink()
    assert lines(arrive(start_query, payments=[{"payment_id": "P3"}])["seen"]) == [
        "P1",
        "P2",
        "P3",
    ]


@pytest.mark.parametrize(
    "lost, complaint", [("_streams", "doesn't know batch 0"), ("_manifests", "lacks")]
)
def test_partially_restored_store_raises_checkpoint_mismatch(
    spark, arrive, store, tmp_path, lost, complaint
):
    arrive(start_payment_dedup, payments=[{"payment_id": "P1"}])
    restored_dir = shutil.copytree(
        store.root.path, tmp_path / "restored", ignore=shutil.ignore_patterns(lost)
    )
    stream = read_landing_stream(spark, str(tmp_path / "payments"), "payments")
    with pytest.raises(CheckpointMismatchError, match=complaint):
        start_payment_dedup(stream, Store(spark, str(restored_dir)))


def test_stream_and_daily_job_load_each_record_once(arrive, make_feeds, masters, store):
    line = "U1,2027-01-04 10:15:30,S1,,DATA,,,,,2"
    files = [
        records("usage_events", "2027-01-04", line, first_id=first_id)
        for first_id in (1, 11, 21)
    ]

    def run_daily_job(feed_records):
        with store.transaction() as transaction:
            append_deliveries(
                transaction,
                FACT_USAGE,
                make_feeds(feed_records=feed_records)["feed_records"],
            )

    with store.transaction() as transaction:
        load_dimensions(transaction, masters, FACT_USAGE.dimensions)
    run_daily_job(files[0])
    arrive(start_fact_append, feed_records=files[0] + files[1])
    run_daily_job(sum(files, []))
    assert lines(store.snapshot()["fact_usage"].select("record_id")) == [
        "12",
        "2",
        "22",
    ]


def test_two_jobs_share_a_store(spark, masters, store, tmp_path):
    row_by_table = {
        "payments": {"payment_id": "P1"},
        "network_kpi": make_measurement("2024-01-05 10:00:00", 10, 9),
    }
    for table, row in row_by_table.items():
        (tmp_path / table).mkdir()
        write_table(tmp_path / table / "1.parquet", table, [row])
    start_query = partial(
        follow_landing_folder, landing_dir=str(tmp_path), masters=masters, store=store
    )
    for query in [start_query("payment_dedup"), start_query("network_daily")]:
        query.awaitTermination()
    assert store.snapshot().table_names == ["distinct_payments", "network_daily"]


@pytest.mark.parametrize(
    "job, memory, days_read",
    [
        ("payment_dedup", "distinct_payments", 2),
        ("fee_payment_match", "fees_and_payments", 2 * 15),
        ("cell_alerts", "cell_windows", 2),
        ("data_cap_alerts", "data_traffic", 1),
    ],
)
def test_small_late_batch_scans_only_affected_days(
    spark, arrive, masters, monkeypatch, job, memory, days_read
):
    start_query, tables, needs_masters = STREAM_JOBS[job]
    scan_metrics = []

    def ingest_days(days):
        values = {"status": "SUCCESS", "amount": 1, "traffic_mb": 50}
        timestamps = [f"2024-{day} 10:00:00" for day in days]
        rows = [
            usage("S1", ts, payment_ts=ts, **values) | make_measurement(ts, 9, 9)
            for ts in timestamps
        ]
        bound_start_query = (
            partial(start_query, masters=masters) if needs_masters else start_query
        )
        return arrive(bound_start_query, **dict.fromkeys(tables, rows))

    def prefilter_spy(*args):
        filtered_df = prefilter(*args)
        scan_metrics.extend(collect_scan_metrics(filtered_df, memory))
        return filtered_df

    # At full scale a day spans many row groups, so write one row group per row here.
    spark.conf.set("parquet.block.row.count.limit", "1")
    try:
        history = ingest_days(
            f"{month:02d}-{day:02d}" for month in (1, 2, 3) for day in range(1, 29)
        )
    finally:
        spark.conf.unset("parquet.block.row.count.limit")
    monkeypatch.setattr(f"{start_query.__module__}.prefilter", prefilter_spy)
    ingest_days(["01-20", "03-28"])
    assert [scan["numOutputRows"] for scan in scan_metrics] == [
        history[memory].count() * days_read // 84
    ]


def test_subscriber_changes_are_appended_until_merge_threshold(arrive, make_feeds):
    masters = make_feeds(subscribers=[subscriber(f"S{number}") for number in range(30)])
    start_query = partial(start_subscriber_upsert, masters=masters)
    base_files = []
    for batch_id, numbers in enumerate([[1], [1, 2], [3, 40]]):
        updates = [
            subscriber(f"S{number}", update_id=batch_id, delivered_on="2027-01-04")
            for number in numbers
        ]
        snapshot = arrive(start_query, subscriber_updates=updates)
        base_files.append(snapshot["subscriber_base"].inputFiles())
        assert current_subscribers(snapshot).filter(
            f"update_id = {batch_id}"
        ).count() == len(numbers)
    assert (
        base_files[0] == base_files[1] != base_files[2]
        and current_subscribers(snapshot).count() == 31
    )


def test_window_sums_are_compacted_after_max_writes(arrive, masters, monkeypatch):
    monkeypatch.setattr(runner, "MAX_WRITES", 1)
    start_query = partial(start_cell_alerts, masters=masters)
    for _ in range(2):
        snapshot = arrive(
            start_query, network_kpi=[make_measurement("2024-01-05 10:00:00", 60, 1)]
        )
    for table in ("cell_windows", "cell_alerts"):
        assert lines(snapshot[table].select("attempts", "successes")) == ["120,2"] * 3


def test_running_job_processes_new_files_and_cleans_up_scratch(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    landing_dir.mkdir()
    scratch_before = set(checkpoint_dir.iterdir())
    query = start_payment_dedup(
        read_landing_stream(spark, str(landing_dir), "payments"),
        store,
        interval="1 second",
    )
    try:
        for number in range(2):
            write_table(
                tmp_path / "sent",
                "payments",
                [{"payment_id": "P0"}, {"payment_id": f"P{number}"}],
            )
            (tmp_path / "sent").rename(landing_dir / f"{number}.parquet")
            query.processAllAvailable()
            assert store.snapshot()["distinct_payments"].count() == number + 1
    finally:
        query.stop()
    assert set(checkpoint_dir.iterdir()) == scratch_before


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_each_job_starts_with_empty_landing_folder(masters, store, tmp_path, name):
    for table in STREAM_JOBS[name].tables:
        (tmp_path / table).mkdir()
    assert follow_landing_folder(name, str(tmp_path), masters, store).awaitTermination(
        120
    )


def test_records_stream_into_fact_and_quarantine_tables(arrive, masters, store):
    with store.transaction() as transaction:
        load_dimensions(transaction, masters, FACT_USAGE.dimensions)
    line = "U1,2027-01-04 10:15:30,S1,T9,DATA,C1,,1.5,,2"
    arrive(
        start_fact_append,
        feed_records=records("usage_events", "2027-01-04", line, "oops"),
    )
    second_batch = records(
        "usage_events", "2027-01-05", line, line.replace("S1", "S9"), first_id=10
    )
    second_batch += records("billing", "2027-01-05", "x", first_id=20)
    snapshot = arrive(start_fact_append, feed_records=second_batch)
    assert lines(read_appended_facts(snapshot)) == [
        f"{record_id},20270104,101500,S1,NULL,DATA,C1,0,1.5000,0.0000,2.0000"
        for record_id in (11, 2)
    ]
    assert lines(snapshot["invalid_usage_events"].select("record_id", "reason")) == [
        "3,field_count"
    ]
    assert lines(snapshot["rejected_usage_events"].select("record_id", "reason")) == [
        "12,unknown_subscriber"
    ]


def test_revenue_mart_counts_distinct_subscribers_across_batches(arrive, masters):
    start_query = partial(start_revenue_mart, masters=masters)
    make_event = partial(usage, moment="2024-01-05 10:00:00", revenue_amount=1)
    snapshot = arrive(start_query, usage_events=[make_event("S1"), make_event("S9")])
    assert lines(read_revenue_mart(snapshot)) == ["2024,1,UNKNOWN,Mass,1,1.0000,1.0000"]
    snapshot = arrive(start_query, usage_events=[make_event("S1"), make_event("S2")])
    assert lines(read_revenue_mart(snapshot)) == ["2024,1,UNKNOWN,Mass,2,3.0000,1.5000"]


def test_network_mart_averages_over_rows_not_batches(arrive, masters):
    start_query = partial(start_network_mart, masters=masters)
    arrive(
        start_query, network_kpi=[make_measurement("2024-01-05 10:00:00", 10, 10)] * 2
    )
    late_rows = [
        make_measurement("2024-01-05 01:00:00", 10, successes)
        for successes in (0, None, 100)
    ]
    snapshot = arrive(start_query, network_kpi=late_rows)
    assert lines(read_network_mart(snapshot)) == [
        "2024-01-05,4G,NULL,0.0000,66.6667,NULL"
    ]


def test_late_measurements_retract_alerts_across_month_boundary(arrive, masters):
    start_query = partial(start_cell_alerts, masters=masters)
    snapshot = arrive(
        start_query, network_kpi=[make_measurement("2024-02-01 00:30:00", 100, 89)]
    )
    assert snapshot["cell_alerts"].count() == 3
    snapshot = arrive(
        start_query, network_kpi=[make_measurement("2024-01-31 23:00:00", 100, 91)]
    )
    assert lines(snapshot["cell_alerts"]) == ["C1,2024-02-01 00:00:00,100,89,89.00"]


def test_late_usage_moves_data_cap_alert_earlier(arrive, masters):
    start_query = partial(start_data_cap_alerts, masters=masters)
    initial_events = [
        usage(subscriber_id, "2024-01-20 10:00:00", traffic_mb=1024)
        for subscriber_id in ("S1", "S2")
    ]
    arrive(
        start_query,
        usage_events=[
            *initial_events,
            usage("S1", "2024-01-10 10:00:00", traffic_mb=1000),
        ],
    )
    snapshot = arrive(
        start_query, usage_events=[usage("S1", "2024-01-10 10:00:00", traffic_mb=4200)]
    )
    assert lines(snapshot["data_cap_alerts"]) == [
        "S1,2024-01-01,1024,2024-01-10 10:00:00,5200.0000",
        "S1,2024-01-01,5120,2024-01-10 10:00:00,5200.0000",
        "S2,2024-01-01,1024,2024-01-20 10:00:00,1024.0000",
    ]


def test_subscriber_upsert_ignores_stale_updates(arrive, masters):
    def make_update(subscriber_id, update_id, day, segment):
        return subscriber(
            subscriber_id,
            update_id=update_id,
            delivered_on=f"2027-01-0{day}",
            segment=segment,
        )

    start_query = partial(start_subscriber_upsert, masters=masters)
    first_batch = [
        make_update("S1", 1, 6, None),
        make_update("S3", 2, 5, "a"),
        make_update("", 3, 5, "x"),
    ]
    arrive(start_query, subscriber_updates=first_batch)
    snapshot = arrive(
        start_query,
        subscriber_updates=[
            make_update("S1", 9, 4, "old"),
            make_update("S3", 4, 5, ""),
        ],
    )
    assert lines(
        current_subscribers(snapshot).select("subscriber_id", "update_id", "segment")
    ) == [
        "S1,1,NULL",
        "S2,NULL,Mass",
        "S3,4,",
    ]


def test_payment_dedup_drops_late_duplicates_and_keeps_corrections(arrive):
    payment = {"payment_id": "P1", "payment_ts": "2024-01-05 10:00:00", "amount": 5}
    arrive(
        start_payment_dedup,
        payments=[
            payment,
            payment,
            {},
            payment | {"payment_ts": "2026-12-31 10:00:00"},
        ],
    )
    snapshot = arrive(
        start_payment_dedup,
        payments=[payment, {}, {"status": ""}, payment | {"amount": 6}],
    )
    assert lines(
        snapshot["distinct_payments"].selectExpr("year(payment_ts)", "amount", "status")
    ) == [
        "2024,5.0000,NULL",
        "2024,6.0000,NULL",
        "2026,5.0000,NULL",
        "NULL,NULL,",
        "NULL,NULL,NULL",
    ]


def test_fees_and_payments_match_regardless_of_arrival_order(arrive, masters):
    common_fields = {"subscriber_id": "S1", "amount": 1}

    def make_fee(billing_id, ts):
        return {
            "billing_id": billing_id,
            "op_ts": ts,
            "charge_type": "monthly_fee",
            **common_fields,
        }

    def make_payment(payment_id, ts):
        return {
            "payment_id": payment_id,
            "payment_ts": ts,
            "status": "SUCCESS",
            **common_fields,
        }

    start_query = partial(start_fee_payment_match, masters=masters)
    arrive(
        start_query,
        billing=[make_fee("B1", "2024-12-25 12:00:00")],
        payments=[make_payment("P1", "2025-01-08 12:00:00")],
    )
    snapshot = arrive(
        start_query,
        billing=[make_fee("B2", "2024-12-31 00:00:00")] * 2,
        payments=[
            make_payment("P2", "2024-12-25 12:00:00"),
            make_payment("P3", "2025-01-08 12:00:01"),
        ],
    )
    pairs = lines(snapshot["fee_payment_pairs"].select("billing_id", "payment_id"))
    assert pairs == ["B1,P1", "B1,P2", "B2,P1", "B2,P1", "B2,P3", "B2,P3"]
