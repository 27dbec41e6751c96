"""Test catalog registration, partition pruning and backfills from a reader's perspective."""

from datetime import date

import pytest

from dialhouse.plans.backfill import backfill_date_range
from dialhouse.plans.catalog import PUBLISHED_NAMES, register_in_catalog
from dialhouse.plans.full_load import create_tables, refresh_warehouse
from dialhouse.plans.retention import vacuum_store
from dialhouse.schema import FACT_USAGE
from dialhouse.sources.feeds import read_feeds
from dialhouse.sources.store import Store
from dialhouse.warehouse.checks import audit_warehouse
from dialhouse.warehouse.layout import Star, stored
from tests.support import (
    SERVICES,
    collect_multiset,
    collect_scan_metrics,
    subscriber,
    collect_text_rows,
    usage,
)


@pytest.fixture(scope="module")
def loader(spark, sample_dir, tmp_path_factory):
    """Return a session that has loaded the sample data and registered it as the `sample` database."""
    session = spark.newSession()
    store = Store(session, str(tmp_path_factory.mktemp("published")))
    refresh_warehouse(store, read_feeds(session, sample_dir))
    register_in_catalog(store, "sample")
    return session


@pytest.fixture(scope="module")
def stranger(loader):
    """Return a separate session that accesses the warehouse only through the catalog."""
    session = loader.newSession()
    session.catalog.setCurrentDatabase("sample")
    return session


@pytest.mark.parametrize("name", PUBLISHED_NAMES)
def test_catalog_entry_matches_loader_view(loader, stranger, name):
    assert stranger.table(name).dtypes == loader.table(name).dtypes
    assert collect_multiset(stranger.table(name)) == collect_multiset(
        loader.table(name)
    )


@pytest.mark.parametrize("reader", ["loader", "stranger"])
@pytest.mark.parametrize(
    "source, fact, months",
    [
        ("fact_usage WHERE date_key = 20261230", "fact_usage", 1),
        (
            "fact_billing WHERE date_key BETWEEN 20250320 AND 20250409",
            "fact_billing",
            2,
        ),
        (
            "fact_usage JOIN dim_date USING (date_key) WHERE year = 2024",
            "fact_usage",
            12,
        ),
        (
            "fact_usage JOIN dim_date USING (date_key) WHERE year = 2025 AND quarter = 2",
            "fact_usage",
            3,
        ),
        (
            "fact_payment JOIN dim_date USING (date_key) WHERE full_date = '2025-05-05'",
            "fact_payment",
            1,
        ),
        ("v_network_daily WHERE date = '2026-12-30'", "fact_network_kpi", 1),
        ("v_kpi_monthly WHERE year = 2026 AND month = 2", "fact_usage", 1),
    ],
)
def test_date_filters_prune_monthly_partitions(request, reader, source, fact, months):
    df = request.getfixturevalue(reader).sql(f"SELECT * FROM {source}")
    assert [scan["numFiles"] for scan in collect_scan_metrics(df, fact)] == [months]


def test_backfill_replaces_only_requested_days_and_updates_catalog(
    spark, make_feeds, store
):
    def make_events(sub_id, revenue, *days):
        return [
            usage(sub_id, f"2026-{day} 23:59:59", revenue_amount=revenue)
            for day in days
        ]

    def read_published():
        return spark.newSession().table("repaired.fact_usage").orderBy("date_key")

    def fail_on_billing(table_name):
        if table_name == "fact_billing":
            raise InterruptedError

    spark.sql("CREATE DATABASE repaired")
    spark.sql("CREATE VIEW repaired.unrelated AS SELECT 1 AS one")
    create_tables(store)
    register_in_catalog(store, "repaired")
    assert read_published().isEmpty()
    initial_events = make_events(
        "S1", 1, "01-31", "02-08", "02-09", "03-15", "04-20", "04-21"
    )
    initial_events += [*make_events("S9", 1, "02-08", "02-09"), usage("S1", None)]
    master_data = {"subscribers": [subscriber("S1")], "services": SERVICES}
    refresh_warehouse(store, make_feeds(usage_events=initial_events, **master_data))
    before = store.snapshot()
    date_range = (date(2026, 2, 9), date(2026, 4, 20))
    backfill_feeds = make_feeds(
        usage_events=make_events("S1", 2, "02-08", "02-09", "04-20")
        + make_events("S9", 2, "03-01")
    )
    with pytest.raises(InterruptedError):
        backfill_date_range(
            store, backfill_feeds, *date_range, progress=fail_on_billing
        )
    assert store.snapshot().version == before.version
    for _ in range(2):
        backfill_date_range(store, backfill_feeds, *date_range)
    after = store.snapshot()
    key_cols = ("date_key", "usage_key")
    assert collect_multiset(
        read_published().filter("revenue_amount = 1"), *key_cols
    ) <= collect_multiset(before["fact_usage"], *key_cols)
    assert before.folders(stored(FACT_USAGE))[0] in after.folders(stored(FACT_USAGE))
    vacuum_store(store, keep_versions=0)
    assert collect_text_rows(read_published(), "date_key", "revenue_amount") == [
        "20260131,1.0000",
        "20260208,1.0000",
        "20260209,2.0000",
        "20260420,2.0000",
        "20260421,1.0000",
    ]
    quarantined_df = after["rejected_usage_events"].selectExpr("date(event_ts)")
    assert sorted(collect_text_rows(quarantined_df)) == [
        "2026-02-08",
        "2026-03-01",
        "NULL",
    ]
    assert (
        audit_warehouse(spark, Star(after)) == []
        and spark.table("repaired.unrelated").count() == 1
    )
