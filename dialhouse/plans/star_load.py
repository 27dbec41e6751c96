"""Load star schema tables from the feeds, overwriting their existing contents."""

from __future__ import annotations

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import fits_broadcast
from dialhouse.schema import (
    DIM_DATE,
    DIM_GEO,
    DIM_TIME,
    DIMENSIONS,
    FACT_BILLING,
    FACT_NETWORK_KPI,
    FACT_PAYMENT,
    FACT_USAGE,
    FACTS,
    Dimension,
    Fact,
    Table,
)
from dialhouse.session import run_concurrently, start
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import Transaction, open_store
from dialhouse.warehouse.calendar import (
    DATE_COLUMNS,
    build_dim_date,
    build_dim_time,
    get_column_date_ranges,
    extract_time_keys,
    get_overall_date_range,
    get_calendar_date_range,
)
from dialhouse.warehouse.dimensions import build_dim_geo, build_dimension
from dialhouse.warehouse.facts import (
    build_fact,
    get_rejected_events,
    build_stub_dimensions,
    compute_event_stats,
    with_business_codes,
)
from dialhouse.warehouse.layout import Star, rejected_rows, stored

# Called with a table's name just before it is written. Raising an exception aborts the load.
ProgressCallback = Callable[[str], None]


def load_dimensions(
    transaction: Transaction,
    feeds: Feeds,
    dimensions: Collection[Dimension] = DIMENSIONS,
    progress: ProgressCallback | None = None,
) -> None:
    """Load dimensions from their master feeds with surrogate keys from 1, plus dim_geo if any has locations."""
    write = partial(_write, transaction, progress)

    def load_dimension(dimension: Dimension) -> None:
        dim_geo = transaction.read(stored(DIM_GEO))
        write(
            dimension, build_dimension(dimension, feeds[dimension.feed.name], dim_geo)
        )

    def load_with_locations(geo_dimensions: list[Dimension]) -> None:
        write(
            DIM_GEO,
            build_dim_geo(feeds[dimension.feed.name] for dimension in geo_dimensions),
        )
        run_concurrently(
            transaction.spark,
            (partial(load_dimension, dimension) for dimension in geo_dimensions),
        )

    jobs = [
        partial(load_dimension, dimension)
        for dimension in dimensions
        if not dimension.has_place
    ]
    if geo_dimensions := [dimension for dimension in dimensions if dimension.has_place]:
        jobs.append(partial(load_with_locations, geo_dimensions))
    run_concurrently(transaction.spark, jobs)


def load_star_schema(
    transaction: Transaction,
    feeds: Feeds,
    facts: Collection[Fact] = FACTS,
    progress: ProgressCallback | None = None,
) -> None:
    """Load facts and the dimensions they reference, and quarantine rejected events.

    Surrogate keys are looked up in the written dimensions. Independent tables are written concurrently, and
    no fact blocks on another fact's feed. Regardless of dimension size, each event feed is scanned three
    times: to compute statistics, to load the fact and to quarantine rejected events.
    """
    spark = transaction.spark
    star = Star(transaction)
    write = partial(_write, transaction, progress)
    dimensions = [d for d in DIMENSIONS if any(d in fact.dimensions for fact in facts)]
    large_dimensions = [d for d in dimensions if not fits_broadcast(feeds[d.feed.name])]

    def compute_stats(fact: Fact) -> DataFrame:
        code_cols = [
            dimension.code
            for dimension in fact.dimensions
            if dimension in large_dimensions
        ]
        return materialize(
            compute_event_stats(fact, feeds[fact.feed.name], code_cols), "tally"
        )

    def wait_for_stats() -> list[DataFrame]:
        return [stats_futures[fact].result() for fact in facts]

    def load_dim_date() -> None:
        dim_ranges = [
            get_column_date_ranges(feeds, [d.feed.name])
            for d in dimensions
            if d.feed.name in DATE_COLUMNS
        ]
        write(
            DIM_DATE,
            build_dim_date(
                get_overall_date_range(union_all([*wait_for_stats(), *dim_ranges]))
            ),
        )

    def load_dim_time() -> None:
        write(DIM_TIME, build_dim_time(union_all(wait_for_stats())))

    def load_fact(fact: Fact) -> None:
        dimensions_future.result()
        write(
            fact,
            build_fact(fact, feeds[fact.feed.name], star, stats_futures[fact].result()),
        )

    def quarantine_rejected(fact: Fact) -> None:
        dimensions_future.result()
        rejected = get_rejected_events(
            fact, feeds[fact.feed.name], star, stats_futures[fact].result()
        )
        transaction.replace(rejected_rows(fact), rejected)

    with ThreadPoolExecutor(len(facts) + 1) as pool:
        dimensions_future = start(
            pool,
            spark,
            partial(load_dimensions, transaction, feeds, dimensions, progress),
        )
        stats_futures = {
            fact: start(pool, spark, partial(compute_stats, fact)) for fact in facts
        }
        fact_jobs = (
            partial(step, fact)
            for step in (load_fact, quarantine_rejected)
            for fact in facts
        )
        run_concurrently(spark, [*fact_jobs, load_dim_date, load_dim_time])


def extend_calendar(transaction: Transaction, event_stats: DataFrame) -> None:
    """Extend dim_date and dim_time to cover the events in a materialized `compute_event_stats` result."""
    dim_date = stored(DIM_DATE)
    dim_time = stored(DIM_TIME)
    date_range = get_overall_date_range(
        union_all([get_calendar_date_range(transaction.read(dim_date)), event_stats])
    )
    run_concurrently(
        transaction.spark,
        [
            lambda: transaction.replace(dim_date, build_dim_date(date_range)),
            lambda: transaction.replace(
                dim_time,
                build_dim_time(union_all([transaction.read(dim_time), event_stats])),
            ),
        ],
    )


def dim_date_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a contiguous date dimension covering all dates in the feeds."""
    date_range = get_overall_date_range(
        get_column_date_ranges(read_feeds(spark, data_dir))
    )
    return _write_and_read_back(DIM_DATE, build_dim_date(date_range), target)


def dim_time_build(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return a time dimension with the times of day that occur in the event feeds."""
    return _write_and_read_back(
        DIM_TIME, build_dim_time(extract_time_keys(read_feeds(spark, data_dir))), target
    )


def load_single_fact(spark: SparkSession, feeds: Feeds, fact: Fact) -> DataFrame:
    """Load one fact and its dimensions into a new store, and read it back with business keys."""
    store = open_store(spark, None)
    with store.transaction() as transaction:
        load_star_schema(transaction, feeds, [fact])
    star = Star(store.snapshot())
    return with_business_codes(fact, star[fact.name], star)


def fact_usage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usage events that have a timestamp, a known subscriber and a known service."""
    return load_single_fact(spark, read_feeds(spark, data_dir), FACT_USAGE)


def fact_billing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fees, discounts and adjustments that have a timestamp, an amount and a known subscriber."""
    return load_single_fact(spark, read_feeds(spark, data_dir), FACT_BILLING)


def fact_payment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payment attempts, including failed ones, that have a timestamp, an amount and a known subscriber."""
    return load_single_fact(spark, read_feeds(spark, data_dir), FACT_PAYMENT)


def fact_network_kpi_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load network measurements for known cell sites, with their call success and drop percentages."""
    return load_single_fact(spark, read_feeds(spark, data_dir), FACT_NETWORK_KPI)


def rejected_fact_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine all events that a load would reject, and return them with their rejection reasons."""
    feeds = read_feeds(spark, data_dir)
    store = open_store(spark, target)

    def quarantine_rejected(transaction: Transaction, fact: Fact) -> None:
        rejected = get_rejected_events(
            fact, feeds[fact.feed.name], build_stub_dimensions(fact, feeds)
        )
        transaction.replace(rejected_rows(fact), rejected)

    with store.transaction() as transaction:
        run_concurrently(
            spark, (partial(quarantine_rejected, transaction, fact) for fact in FACTS)
        )
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(rejected_rows(fact)).selectExpr(
            f"'{fact.feed.name}' AS feed",
            f"{fact.feed.key} AS row_id",
            f"{fact.feed.time} AS row_ts",
            f"{fact.required_dimensions[0].code} AS code",
            "reason",
        )
        for fact in FACTS
    )


def _write(
    transaction: Transaction,
    progress: ProgressCallback | None,
    table: Table,
    rows: DataFrame,
) -> None:
    if progress:
        progress(table.name)
    transaction.replace(stored(table), rows)


def _write_and_read_back(
    table: Table, rows: DataFrame, target: str | None
) -> DataFrame:
    store = open_store(rows.sparkSession, target)
    with store.transaction() as transaction:
        transaction.replace(stored(table), rows)
    return store.snapshot()[table.name]
