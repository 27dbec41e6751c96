"""Tests for incremental warehouse loads: upserts, appends, replays and restatements."""

from datetime import date
from pathlib import Path

import pytest

from dialhouse.plans.daily_update import apply_all_deliveries, warehouse_daily_update
from dialhouse.plans.event_deliveries import (
    append_deliveries,
    apply_subscribers_and_replay,
)
from dialhouse.plans.full_load import count_rows, load_warehouse
from dialhouse.plans.master_deliveries import (
    apply_deliveries,
    assign_surrogate_keys,
    get_current_members,
    get_rejected_codes,
)
from dialhouse.plans.star_load import load_dimensions, load_star_schema
from dialhouse.plans.stored_marts import (
    REVENUE_MART,
    add_usage_to_mart,
    restate_revenue,
    read_revenue_mart,
)
from dialhouse.schema import DIM_SUBSCRIBER, FACT_USAGE
from dialhouse.sources.store import MissingTableError, Store
from dialhouse.warehouse.checks import audit_warehouse
from dialhouse.warehouse.layout import Star
from dialhouse.warehouse.mart_inputs import FromFeeds
from dialhouse.warehouse.marts import revenue_mart
from tests.support import (
    SERVICES,
    assert_matches_sql,
    to_multiset,
    records,
    collect_multiset,
    read_reference_sql,
    subscriber,
    collect_text_rows,
    usage,
)
from tests.worked_example import EXPECTED_ROW_COUNTS, write_feed_folder


def test_upserts_preserve_keys_and_ignore_duplicate_and_late_deliveries(
    make_feeds, store
):
    feeds = make_feeds(
        subscribers=[
            subscriber("S1", segment="Mass", country="A"),
            subscriber("S2", segment="Mass"),
        ],
        subscriber_updates=[
            subscriber("S1", delivered_on="2027-01-04", segment="Youth", country="B"),
            subscriber("S2", delivered_on="2027-01-04", city=""),
            subscriber("S2", delivered_on="2027-01-04", city=None),
            subscriber("S1", delivered_on="2027-01-05", country="C", region=""),
            *[subscriber("S3", delivered_on="2027-01-05", segment="New")] * 2,
        ],
    )

    def upsert_delivery(day):
        with store.transaction() as transaction:
            delivery_df = feeds["subscriber_updates"].filter(f"delivered_on = '{day}'")
            apply_deliveries(transaction, DIM_SUBSCRIBER, delivery_df)
        return get_current_members(store.snapshot(), DIM_SUBSCRIBER)

    with store.transaction() as transaction:
        load_dimensions(transaction, feeds, [DIM_SUBSCRIBER])
    initial_snapshot = store.snapshot()
    upsert_delivery("2027-01-04")
    members_df = upsert_delivery("2027-01-05")
    assert collect_multiset(
        members_df, "subscriber_id", "segment", "country", "region", "last_delivery"
    ) == to_multiset(
        [
            ("S1", None, "C", None, date(2027, 1, 5)),
            ("S2", "Mass", None, None, None),
            ("S3", "New", None, None, date(2027, 1, 5)),
        ]
    )
    key_columns = ("subscriber_id", "subscriber_key")
    assert collect_multiset(members_df, *key_columns) == collect_multiset(
        initial_snapshot["dim_subscriber"], *key_columns
    ) + to_multiset([("S3", 3)])
    assert (
        collect_multiset(upsert_delivery("2027-01-05"))
        == collect_multiset(upsert_delivery("2027-01-04"))
        == collect_multiset(members_df)
    )
    assert collect_multiset(
        store.snapshot()["dim_geo"], "geo_key", "country"
    ) == to_multiset([(1, "A"), (2, "B"), (3, "C")])
    assert collect_text_rows(get_rejected_codes(store.snapshot(), DIM_SUBSCRIBER)) == [
        "2027-01-04,S2"
    ]


def test_surrogate_keys_start_contiguous_follow_delivery_order_and_are_stable_on_rerun(
    spark, awkward_dir, store
):
    key_rows = (
        assign_surrogate_keys(spark, awkward_dir, store.root.path)
        .orderBy("subscriber_key")
        .collect()
    )
    assert [row.subscriber_key for row in key_rows] == list(range(1, len(key_rows) + 1))
    delivery_dates = [row.first_delivery or date.min for row in key_rows]
    assert delivery_dates == sorted(delivery_dates) and len(set(delivery_dates)) > 1
    assert collect_multiset(
        assign_surrogate_keys(spark, awkward_dir, store.root.path)
    ) == to_multiset(key_rows)


def test_append_is_idempotent_and_extends_date_and_time_dimensions(
    spark, make_feeds, store
):
    lines = ["U2,2022-12-30 23:59:00,S1,,DATA,,,,,2"] * 2 + [
        "U3,2027-01-04 08:00:00,S9,,DATA,,,,,3",
        "oops",
    ]
    feeds = make_feeds(
        subscribers=[subscriber("S1")],
        services=SERVICES,
        usage_events=[usage("S1", "2026-12-31 10:00:00")],
        feed_records=records("usage_events", "2027-01-04", *lines),
    )
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds, [FACT_USAGE])
    initial_fact_df = store.snapshot()["fact_usage"]
    for expected_days in ([date(2027, 1, 4)], []):
        with Store(spark, store.root.path).transaction() as transaction:
            assert (
                append_deliveries(transaction, FACT_USAGE, feeds["feed_records"])
                == expected_days
            )
    snapshot = store.snapshot()
    assert collect_multiset(snapshot["fact_usage"], "date_key") == to_multiset(
        [(20261231,), (20221230,), (20221230,)]
    )
    assert len(collect_multiset(snapshot["fact_usage"], "usage_key")) == 3
    assert set(initial_fact_df.inputFiles()) < set(snapshot["fact_usage"].inputFiles())
    assert (
        snapshot["dim_date"].count() == (date(2027, 1, 4) - date(2022, 12, 30)).days + 1
    )
    assert collect_multiset(snapshot["dim_time"], "time_key") == to_multiset(
        [(80000,), (100000,), (235900,)]
    )
    assert collect_text_rows(
        snapshot["rejected_usage_events"], "event_id", "reason"
    ) == ["U3,unknown_subscriber"]
    assert collect_text_rows(
        snapshot["invalid_usage_events"], "raw_text", "reason"
    ) == ["oops,field_count"]


def test_second_file_for_processed_day_loads_exactly_once(make_feeds, store):
    line = "U1,2027-01-04 08:00:00,S1,,DATA,,,,,1"
    first_file, second_file = (
        records("usage_events", "2027-01-04", line, "oops", first_id=n) for n in (1, 11)
    )
    with store.transaction() as transaction:
        load_star_schema(
            transaction,
            make_feeds(subscribers=[subscriber("S1")], services=SERVICES),
            [FACT_USAGE],
        )
    for batch in (first_file, first_file + second_file + second_file, second_file):
        with store.transaction() as transaction:
            append_deliveries(
                transaction, FACT_USAGE, make_feeds(feed_records=batch)["feed_records"]
            )
    snapshot = store.snapshot()
    assert (
        collect_multiset(snapshot["fact_usage"], "record_id")
        == to_multiset([(2,), (12,)])
        and snapshot.version == 3
    )
    assert collect_multiset(
        snapshot["invalid_usage_events"], "record_id"
    ) == to_multiset([(3,), (13,)])


def test_quarantined_usage_is_replayed_exactly_once(make_feeds, store):
    feeds = make_feeds(
        subscribers=[subscriber("S1")],
        services=SERVICES,
        usage_events=[
            usage(subscriber_id, "2026-12-31 10:00:00")
            for subscriber_id in ("S1", "S2", "S2", "S3")
        ],
        subscriber_updates=[subscriber("S2", delivered_on="2027-01-04")],
    )
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds, [FACT_USAGE])
    for _ in range(2):
        apply_subscribers_and_replay(store, feeds["subscriber_updates"])
        snapshot = store.snapshot()
        assert collect_multiset(
            snapshot["fact_usage"], "subscriber_key"
        ) == to_multiset([(1,), (2,), (2,)])
        assert collect_text_rows(
            snapshot["released_usage_events"].select("subscriber_id")
        ) == ["S2", "S2"]
        assert collect_text_rows(
            snapshot["rejected_usage_events"].select("subscriber_id")
        ) == ["S3"]


def test_restatement_matches_full_recompute_and_rewrites_only_affected_months(
    make_feeds, store
):
    master_tables = {
        "subscribers": [subscriber("S1"), subscriber("S2")],
        "services": SERVICES,
    }
    initial_events = [
        usage("S1", f"2026-{month}-01 00:00:00", revenue_amount=1)
        for month in (10, 11, 12)
    ]
    late_events = [
        usage("S1", "2026-11-02 00:00:00"),
        usage("S2", "2026-12-02 00:00:00", revenue_amount=2),
    ]
    with store.transaction() as transaction:
        add_usage_to_mart(
            transaction, make_feeds(usage_events=initial_events, **master_tables)
        )
    october_files = store.snapshot().read(REVENUE_MART, [202610]).inputFiles()
    assert collect_text_rows(
        restate_revenue(
            store, make_feeds(usage_events=late_events, **master_tables)
        ).orderBy("month")
    ) == [
        "2026,11,UNKNOWN,UNKNOWN,1,1.0000,1,1.0000,1.0000",
        "2026,12,UNKNOWN,UNKNOWN,1,1.0000,2,3.0000,1.5000",
    ]
    recomputed_df = revenue_mart(
        FromFeeds(
            make_feeds(usage_events=initial_events + late_events, **master_tables)
        )
    )
    assert collect_multiset(read_revenue_mart(store.snapshot())) == collect_multiset(
        recomputed_df
    )
    assert store.snapshot().read(REVENUE_MART, [202610]).inputFiles() == october_files


def test_daily_update_passes_audit_and_is_idempotent(
    spark, make_feeds, store, tmp_path
):
    line_by_feed = {
        "services": "FAX,Fax,voice,f",
        "cell_sites": "C9,Borea,,,4G,Site 9",
        "billing": "B4,2024-03-02 03:00:00,S9,T1,5,monthly_fee,",
        "network_kpi": "K6,2024-03-03 05:10:00,C9,1,1,1,0",
    }
    deliveries = make_feeds(
        subscriber_updates=[
            subscriber("S9", delivered_on="2024-03-04", activation_date="2024-03-01")
        ],
        feed_records=[
            record
            for i, (feed, line) in enumerate(line_by_feed.items())
            for record in records(feed, "2024-03-04", line, first_id=10 * i)
        ],
    )
    with pytest.raises(MissingTableError):
        apply_all_deliveries(store, deliveries)
    load_warehouse(spark, write_feed_folder(tmp_path / "feeds"), store.root.path)
    added_counts = {"dim_date": 2, "dim_tariff": 0, "dim_channel": 0}
    added_counts |= {"fact_usage": 2, "fact_payment": 0, "fact_network_kpi": 2}
    files_per_run = []
    for _ in range(2):
        apply_all_deliveries(store, deliveries)
        files_per_run.append(set(Path(store.root.path).rglob("*")))
        row_counts = dict(count_rows(Star(store.snapshot())).collect())
        assert row_counts == {
            name: count + added_counts.get(name, 1)
            for name, count in EXPECTED_ROW_COUNTS.items()
        }
    assert files_per_run[0] == files_per_run[1]
    assert audit_warehouse(spark, Star(store.snapshot())) == []
    assert spark.table("fact_usage").count() == row_counts["fact_usage"]


def test_daily_update_matches_reference_sql(spark, awkward_dir):
    actual = warehouse_daily_update(spark, awkward_dir).toArrow()
    assert_matches_sql(actual, awkward_dir, read_reference_sql(warehouse_daily_update))
