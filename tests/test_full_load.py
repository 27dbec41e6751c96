import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from dialhouse.operators.integrity import infer_foreign_keys
from dialhouse.plans import star_load
from dialhouse.plans.full_load import (
    IntegrityError,
    count_rows,
    load_reconciliation,
    load_warehouse,
    reconcile_load,
    refresh_warehouse,
    warehouse_audit,
    yearly_fact_totals,
)
from dialhouse.plans.retention import find_unreferenced_folders
from dialhouse.plans.staging import export_feed_folder, stage_feed_folder
from dialhouse.plans.views import publish_views
from dialhouse.schema import FACT_USAGE, FACTS, FEEDS, STAR_TABLES
from dialhouse.sources.csv_files import MissingFeedError
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.store import Store
from dialhouse.warehouse.checks import (
    PARENT_TABLES,
    UNIQUE_COLUMNS,
    audit_warehouse,
    check_not_null,
    profile_feeds,
)
from dialhouse.warehouse.facts import build_fact
from dialhouse.warehouse.layout import Star, rejected_rows
from dialhouse.warehouse.mart_inputs import StarMartInputs
from dialhouse.warehouse.marts import (
    get_earliest_churn_rows,
    get_latest_network_rows,
    build_sorted_revenue_report,
)
from tests.support import (
    to_multiset,
    get_executed_plan,
    collect_multiset,
    run_sql,
    collect_text_rows,
)
from tests.worked_example import EXPECTED_ROW_COUNTS, write_feed_folder


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    """Load the worked example in strict mode and return its snapshot, with views in a dedicated session."""
    session = spark.newSession()
    base_dir = tmp_path_factory.mktemp("example")
    report = load_warehouse(
        session,
        write_feed_folder(base_dir / "feeds"),
        str(base_dir / "store"),
        strict=True,
    )
    assert (report.row_counts, report.violations) == (EXPECTED_ROW_COUNTS, [])
    return Store(session, str(base_dir / "store")).snapshot()


def test_tables_match_declared_schemas(example):
    for table in STAR_TABLES:
        assert example.spark.table(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]


def test_mart_views_match_hand_calculated_values(example):
    sql = example.spark.sql
    assert collect_text_rows(sql("SELECT * FROM v_kpi_monthly ORDER BY month")) == [
        "2024,1,Basic,Mass,2,2.0101,1.0051",
        "2024,2,UNKNOWN,UNKNOWN,1,0.0000,0.0000",
    ]
    assert collect_text_rows(sql("SELECT * FROM v_churn_monthly")) == [
        "2024,1,3,0,0.0000",
        "2024,2,3,2,66.6667",
        "2024,3,2,0,0.0000",
    ]
    assert collect_text_rows(
        sql("SELECT * FROM v_network_daily ORDER BY technology")
    ) == [
        "2024-01-06,4G,North,150.5000,83.3350,14.4433",
        "2024-01-06,5G,NULL,7.0000,NULL,NULL",
    ]


def test_reports_read_from_stored_warehouse(example):
    inputs = StarMartInputs(Star(example))
    assert collect_text_rows(build_sorted_revenue_report(inputs)) == [
        "2024,1,Basic,Mass,2.0101,2,1.01",
        "2024,2,NULL,NULL,0.0000,1,0.00",
    ]
    assert build_sorted_revenue_report(inputs, 2025, 2026).isEmpty()
    assert "PartitionFilters: [isnotnull(month_key" in get_executed_plan(
        build_sorted_revenue_report(inputs)
    )
    assert collect_text_rows(get_earliest_churn_rows(inputs, months=1)) == [
        "2024,1,3,0,0.0000"
    ]
    assert [
        row.technology for row in get_latest_network_rows(inputs, rows=1).collect()
    ] == ["4G"]


def test_ad_hoc_sql_joins_star_schema_on_surrogate_keys(example):
    query = """SELECT full_date, full_time, subscriber_id, tariff_code, city, is_weekend, is_month_end
               FROM fact_usage JOIN dim_date USING (date_key) JOIN dim_time USING (time_key)
               JOIN dim_subscriber USING (subscriber_key) LEFT JOIN dim_tariff USING (tariff_key)
               LEFT JOIN dim_geo USING (geo_key) ORDER BY full_date"""
    assert collect_text_rows(example.spark.sql(query)) == [
        "2024-01-06,10:05:00,S1,T1,Alpha,True,False",
        "2024-01-06,10:05:00,S1,T1,Alpha,True,False",
        "2024-01-31,23:59:00,S2,T2,NULL,False,True",
        "2024-02-15,08:00:00,S3,NULL,NULL,False,False",
    ]


def test_global_temp_views_are_visible_to_other_sessions(example):
    publish_views(Star(example), all_sessions=True)
    assert example.spark.newSession().table("global_temp.v_churn_monthly").count() == 3


def test_rejected_events_are_quarantined_with_all_columns(example):
    assert collect_text_rows(
        example.read(rejected_rows(FACT_USAGE)).drop("record_id").orderBy("event_id")
    ) == [
        "U4,2024-03-01 12:30:00,S9,T1,VOICE,C1,10,0.0000,1.0000,9.0000,unknown_subscriber",
        "U5,2024-01-07 10:05:00,S1,T1,FAX,C1,0,0.0000,1.0000,9.0000,unknown_service",
    ]


def test_loaded_facts_reconcile_with_staged_feeds(example):
    staged_feeds = Feeds(lambda name: example.spark.table(f"staged_{name}"))
    assert sorted(collect_text_rows(reconcile_load(Star(example), staged_feeds))) == [
        "fact_billing,3,2,1,450.0000,450.0000,0.0000",
        "fact_network_kpi,5,4,1,158.5000,157.5000,1.0000",
        "fact_payment,2,2,0,550.0000,550.0000,0.0000",
        "fact_usage,6,4,2,20.0101,2.0101,18.0000",
    ]


def test_dropped_fact_rows_fail_reconciliation_and_abort_load(
    spark, awkward_dir, store, monkeypatch
):
    def build_fact_with_missing_rows(fact, *args):
        fact_df = build_fact(fact, *args)
        return fact_df.filter("date_key % 2 = 0") if fact is FACT_USAGE else fact_df

    monkeypatch.setattr(star_load, "build_fact", build_fact_with_missing_rows)
    unreconciled_df = load_reconciliation(spark, awkward_dir).filter(
        "staged_rows > loaded_rows + rejected_rows"
    )
    assert collect_text_rows(unreconciled_df, "table_name") == ["fact_usage"]
    with pytest.raises(
        IntegrityError, match="fact_usage.revenue_amount breaks balance"
    ):
        refresh_warehouse(store, read_feeds(spark, awkward_dir))
    assert store.snapshot().version == 0


def test_load_without_broadcast_joins_scans_usage_at_most_four_times(
    shuffling_spark, awkward_dir, tmp_path
):
    feeds = read_feeds(shuffling_spark, awkward_dir)
    rows_read = shuffling_spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    usage_df = feeds["usage_events"]
    instrumented_feeds = feeds.replace(
        usage_events=usage_df.mapInArrow(count_batch_rows, usage_df.schema)
    )
    refresh_warehouse(Store(shuffling_spark, str(tmp_path)), instrumented_feeds)
    assert 0 < rows_read.value <= 4 * usage_df.count()


def test_audit_null_violations_match_feed_not_null_check(spark, awkward_dir):
    audit_nulls_df = (
        warehouse_audit(spark, awkward_dir).filter("rule = 'not_null'").drop("rule")
    )
    feed_nulls_df = check_not_null(spark, awkward_dir).filter("NOT passed")
    assert collect_multiset(audit_nulls_df) == collect_multiset(
        feed_nulls_df, "table_name", "column_name", "null_rows"
    )


def test_audit_covers_all_declared_keys_and_detects_injected_violations(example):
    assert sum(map(len, UNIQUE_COLUMNS.values())) == 12 + 5
    assert sum(map(len, infer_foreign_keys(STAR_TABLES, PARENT_TABLES).values())) == 17
    star = {table.name: Star(example)[table.name] for table in STAR_TABLES}
    star["dim_channel"] = star["dim_channel"].union(star["dim_channel"])
    star["fact_usage"] = star["fact_usage"].union(star["fact_usage"].limit(1))
    star["dim_geo"] = star["dim_geo"].filter("city IS NOT NULL")
    star["fact_billing"] = star["fact_billing"].withColumn("amount", lit(None))
    star["fact_payment"] = star["fact_payment"].withColumn("status", lit("x" * 31))
    assert to_multiset(audit_warehouse(example.spark, star)) == to_multiset(
        [
            ("unique", "dim_channel", "channel_key", 2),
            ("unique", "dim_channel", "channel_code", 2),
            ("unique", "fact_usage", "usage_key", 2),
            ("foreign_key", "dim_subscriber", "geo_key", 1),
            ("not_null", "fact_billing", "amount", 2),
            ("max_length", "fact_payment", "status", 2),
        ]
    )


def test_failed_loads_leave_warehouse_unchanged_and_rerun_overwrites_it(
    spark, store, tmp_path
):
    def run_load(feed_dir, **options):
        return load_warehouse(spark, feed_dir, store.root.path, **options)

    def interrupt_before_payments(table_name):
        if table_name == "fact_payment":
            raise InterruptedError

    dirty_dir = write_feed_folder(
        tmp_path / "dirty",
        channels=["DESK,,counter"],
        payments=["P3,2024-01-03 09:15:00,S1,APP,,card,SUCCESS"],
        network_kpi=["K6,2024-01-06 11:00:00,C1,1,1,10,0"],
        usage_events=["U6,2023-12-31 10:05:00,S1,T1,VOICE,C1,1,1,1,1"],
    )
    initial_report = run_load(dirty_dir)
    assert [row[:2] for row in initial_report.violations] == [
        ("not_null", "dim_channel"),
        ("not_null", "fact_payment"),
        ("range", "fact_network_kpi"),
    ]
    clean_dir = write_feed_folder(tmp_path / "clean")
    with pytest.raises(MissingFeedError, match="subscribers"):
        run_load(str(tmp_path))
    with pytest.raises(IntegrityError, match="channel_name"):
        run_load(dirty_dir, strict=True)
    with pytest.raises(IntegrityError, match="tariff_code"):
        run_load(
            write_feed_folder(tmp_path / "ambiguous", tariffs=["T1,Other,voice,True,,"])
        )
    orphan_count_before = sum(
        folder.startswith("fact_") for folder in find_unreferenced_folders(store)
    )
    with pytest.raises(InterruptedError):
        run_load(clean_dir, progress=interrupt_before_payments)
    assert (
        sum(folder.startswith("fact_") for folder in find_unreferenced_folders(store))
        == orphan_count_before + 3
    )
    assert (
        dict(count_rows(Star(store.snapshot())).collect()) == initial_report.row_counts
    )
    assert spark.table("v_kpi_monthly").count() == 3

    assert run_load(clean_dir).row_counts == EXPECTED_ROW_COUNTS
    assert spark.table("v_kpi_monthly").count() == 2
    assert {row.year for row in yearly_fact_totals(spark).collect()} == {2024}
    assert [
        spark.table(fact.name).agg(F.min(fact.key)).first()[0] for fact in FACTS
    ] == [1] * 4


def test_staged_feed_profile_matches_source_tables(spark, awkward_dir, tmp_path):
    export_feed_folder(spark, read_feeds(spark, awkward_dir), str(tmp_path))
    staged_feeds = stage_feed_folder(spark, str(tmp_path))
    expected = []
    for name, feed in FEEDS.items():
        rows = run_sql(awkward_dir, f"SELECT {', '.join(feed.columns)} FROM {name}")[1]
        assert spark.table(f"staged_{name}").count() == len(rows)
        for column, values in zip(feed.columns, zip(*rows)):
            values = [
                v.replace(microsecond=0) if v and column.endswith("_ts") else v
                for v in values
            ]
            counts = (
                len(values),
                values.count(None),
                values.count(""),
                len({*values} - {None}),
            )
            expected.append((name, column, *counts))
    assert collect_multiset(profile_feeds(staged_feeds)) == to_multiset(expected)


def test_header_only_feeds_load_fallback_calendar(spark, empty_dir, store, tmp_path):
    export_feed_folder(spark, read_feeds(spark, empty_dir), str(tmp_path / "feeds"))
    report = load_warehouse(
        spark, str(tmp_path / "feeds"), store.root.path, strict=True
    )
    assert report.row_counts == dict.fromkeys(EXPECTED_ROW_COUNTS, 0) | {
        "dim_date": 1096
    }
    assert {
        row[2:] for row in profile_feeds(read_feeds(spark, empty_dir)).collect()
    } == {(0, 0, 0, 0)}
