"""Create the warehouse tables and run a full load."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from dialhouse.functions.decimals import total
from dialhouse.operators.frames import create_literal_df, create_empty_df, union_all
from dialhouse.plans.staging import staging
from dialhouse.plans.star_load import (
    ProgressCallback,
    load_dimensions,
    load_star_schema,
)
from dialhouse.plans.views import (
    daily_totals,
    refresh_views,
    publish_views,
    summarize_views,
)
from dialhouse.schema import (
    CHANNELS,
    DIM_CHANNEL,
    DIMENSIONS,
    FACTS,
    STAR_TABLES,
    TARIFFS,
    Table,
)
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.store import Snapshot, Store, Transaction, open_store
from dialhouse.warehouse.checks import Violation, audit_warehouse
from dialhouse.warehouse.layout import (
    Star,
    applied_records_table,
    deliveries_metadata_key,
    delivery_log_table,
    invalid_records_table,
    rejected_rows,
    released_rows,
    stored,
)

log = logging.getLogger(__name__)

# Periods queried by `warehouse_period_query`: an inclusive (start, end) date range, or a year.
STANDARD_PERIODS = {
    "day": (date(2026, 12, 30), date(2026, 12, 30)),
    "range": (date(2025, 3, 20), date(2025, 4, 9)),
    "year": 2024,
}

# Violating these means rows were lost or duplicated, or would be in joins, so even a non-strict load fails.
_FATAL_RULES = ("unique", "foreign_key", "balance")

# Events quarantined for these reasons break a column constraint, so they are reported as violations.
_VIOLATIONS_BY_REJECT_REASON = {
    "no_amount": ("not_null", "amount"),
    "ratio_overflow": ("range", "success_ratio or drop_ratio"),
}


@dataclass(frozen=True)
class LoadReport:
    """Row counts and constraint violations for the twelve tables after a load."""

    row_counts: dict[str, int]
    violations: list[Violation]


class IntegrityError(ValueError):
    """Raised when a load violates constraints and is not committed."""

    def __init__(self, violations: list[Violation]):
        self.violations = violations
        super().__init__("; ".join(map(str, violations)))


def create_tables(store: Store) -> None:
    """Create any missing star schema tables as empty tables, leaving existing ones unchanged."""
    with store.transaction() as transaction:
        for table in STAR_TABLES:
            transaction.create(stored(table))


def load_warehouse(
    spark: SparkSession,
    feed_dir: str,
    target: str,
    strict: bool = False,
    progress: ProgressCallback | None = None,
) -> LoadReport:
    """Load a folder of the nine CSV feeds into the warehouse at `target`; see `refresh_warehouse`."""
    with staging(spark, feed_dir) as feeds:
        return refresh_warehouse(Store(spark, target), feeds, strict, progress)


def refresh_warehouse(
    store: Store,
    feeds: Feeds,
    strict: bool = False,
    progress: ProgressCallback | None = None,
) -> LoadReport:
    """Create or replace all twelve tables from the feeds, validate them and publish the views.

    Surrogate keys restart from 1, and state from earlier deliveries is dropped. The tables are
    committed atomically: if the load is interrupted or fails, readers still see the last complete
    version, and the load can be rerun without cleanup.

    Missing required values and overlong strings are reported, and fail the load if `strict` is set.
    The load always fails if a fact's loaded and quarantined rows don't reconcile with its feed.
    """
    with store.transaction() as transaction:
        _drop_delivery_state(transaction)
        load_star_schema(transaction, feeds, progress=progress)
        star = Star(transaction)
        run_concurrently(
            store.spark,
            (partial(star.with_storage_columns, table.name) for table in STAR_TABLES),
        )
        table_violations, quarantine_violations, balance_violations, row_counts = (
            run_concurrently(
                store.spark,
                [
                    lambda: audit_warehouse(store.spark, star),
                    lambda: _find_quarantine_violations(transaction),
                    lambda: _find_reconciliation_violations(star, feeds),
                    lambda: count_rows(star).collect(),
                ],
            )
        )
        report = LoadReport(
            dict(row_counts),
            sorted(table_violations + quarantine_violations + balance_violations),
        )
        if fatal_violations := [
            v for v in report.violations if strict or v.rule in _FATAL_RULES
        ]:
            raise IntegrityError(fatal_violations)
        transaction.marks["last_load"] = asdict(report)
    refresh_views(star)
    for violation in report.violations:
        log.warning("%s", violation)
    log.info(
        "Loaded %s",
        ", ".join(f"{fact.name}: {report.row_counts[fact.name]}" for fact in FACTS),
    )
    return report


def reconcile_load(star: Star, feeds: Feeds) -> DataFrame:
    """Return the staged, loaded and rejected row counts and measure totals for each fact."""
    metrics = union_all(
        df.select(
            lit(fact.name).alias("table_name"),
            expr(f"count(*) AS {status}_rows"),
            total(fact.measure).alias(f"{status}_total"),
        )
        for fact in FACTS
        for status, df in (
            ("staged", feeds[fact.feed.name]),
            ("loaded", star[fact.name]),
            ("rejected", star.snapshot.read(rejected_rows(fact))),
        )
    )
    metric_cols = [
        f"{status}_{metric}"
        for metric in ("rows", "total")
        for status in ("staged", "loaded", "rejected")
    ]
    return metrics.groupBy("table_name").agg(
        *(F.max(name).alias(name) for name in metric_cols)
    )


def count_rows(star: Star, tables: Iterable[Table] = STAR_TABLES) -> DataFrame:
    """Return the table_name and row_count of each given table."""
    return union_all(
        star[table.name].selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS row_count"
        )
        for table in tables
    )


def describe_tables(star: Star) -> DataFrame:
    """Return the key_column, column_count and row_count of each stored star schema table."""

    def describe_table(name: str) -> DataFrame:
        df = star[name]
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"'{df.columns[0]}' AS key_column",
            f"{len(df.columns)} AS column_count",
            "count(*) AS row_count",
        )

    return union_all(describe_table(table.name) for table in STAR_TABLES)


def yearly_fact_totals(spark: SparkSession) -> DataFrame:
    """Return the row_count and measure total of each published fact by calendar year."""
    return union_all(
        spark.table(fact.name)
        .groupBy(
            lit(fact.name).alias("table_name"),
            expr("smallint(date_key div 10000) AS year"),
        )
        .agg(expr("count(*) AS row_count"), total(fact.measure).alias("total"))
        for fact in FACTS
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, load its payment channels, rerun table creation and describe the tables."""
    store = open_store(spark, None)
    create_tables(store)
    with store.transaction() as transaction:
        load_dimensions(transaction, read_feeds(spark, data_dir), [DIM_CHANNEL])
    create_tables(store)
    return describe_tables(Star(store.snapshot()))


def publish_bi_views(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse, republish its views from the store and query each data mart by name."""
    store = open_store(spark, target)
    refresh_warehouse(store, read_feeds(spark, data_dir))
    publish_views(Star(store.snapshot()))
    return summarize_views(spark)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts, then reconcile loaded and quarantined counts and totals against the staged feeds."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, None)
    # Tariffs and channels don't affect whether an event is loaded or rejected.
    empty_feeds = {
        feed.name: create_empty_df(spark, feed.ddl) for feed in (TARIFFS, CHANNELS)
    }
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds.replace(**empty_feeds))
    return reconcile_load(Star(store.snapshot()), feeds)


def warehouse_period_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse and return daily fact totals for each of the `STANDARD_PERIODS`."""
    refresh_warehouse(open_store(spark, None), read_feeds(spark, data_dir))
    return union_all(
        daily_totals(spark, period).select(lit(name).alias("period"), "*")
        for name, period in STANDARD_PERIODS.items()
    )


def warehouse_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the warehouse and return the constraint violations that would fail a strict load."""
    report = refresh_warehouse(open_store(spark, target), read_feeds(spark, data_dir))
    rows = [violation._asdict() for violation in report.violations]
    column_types = {
        "rule": "string",
        "table_name": "string",
        "column_name": "string",
        "row_count": "int64",
    }
    return create_literal_df(spark, rows, **column_types)


def _drop_delivery_state(transaction: Transaction) -> None:
    for dimension in DIMENSIONS:
        transaction.drop(delivery_log_table(dimension))
        transaction.drop(invalid_records_table(dimension.feed))
        transaction.marks.pop(deliveries_metadata_key(dimension), None)
    for fact in FACTS:
        transaction.drop(released_rows(fact))
        transaction.drop(invalid_records_table(fact.feed))
        transaction.drop(applied_records_table(fact))


def _find_reconciliation_violations(star: Star, feeds: Feeds) -> list[Violation]:
    diffs = reconcile_load(star, feeds).selectExpr(
        "table_name",
        *(
            f"abs(staged_{metric} - loaded_{metric} - rejected_{metric})"
            for metric in ("rows", "total")
        ),
    )
    measures = {fact.name: fact.measure for fact in FACTS}
    return [
        Violation("balance", table_name, measures[table_name], row_diff)
        for table_name, row_diff, total_diff in diffs.collect()
        if row_diff or total_diff
    ]


def _find_quarantine_violations(snapshot: Snapshot) -> list[Violation]:
    reject_reasons = union_all(
        snapshot.read(rejected_rows(fact)).selectExpr(
            f"'{fact.name}' AS fact", "reason"
        )
        for fact in FACTS
    )
    violations = []
    for fact_name, reason, row_count in (
        reject_reasons.groupBy("fact", "reason").count().collect()
    ):
        if reason in _VIOLATIONS_BY_REJECT_REASON:
            rule, column = _VIOLATIONS_BY_REJECT_REASON[reason]
            violations.append(Violation(rule, fact_name, column, row_count))
    return violations
