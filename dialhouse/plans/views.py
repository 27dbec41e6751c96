"""SQL views over the warehouse, for reporting tools and ad hoc queries."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, year

from dialhouse.functions.calendar import date_from_key
from dialhouse.functions.decimals import total
from dialhouse.operators.frames import union_all
from dialhouse.plans.catalog import update_catalog
from dialhouse.schema import FACTS, STAR_TABLES
from dialhouse.session import run_concurrently
from dialhouse.sources.store import Snapshot
from dialhouse.warehouse.layout import Star, has_star_schema
from dialhouse.warehouse.mart_inputs import StarMartInputs
from dialhouse.warehouse.marts import churn_mart, network_mart, revenue_mart

# (view name, builder function, primary measure column) for each mart.
MART_VIEWS = (
    ("v_kpi_monthly", revenue_mart, "total_revenue"),
    ("v_churn_monthly", churn_mart, "churned_subscribers"),
    ("v_network_daily", network_mart, "traffic_mb"),
)


def publish_views(star: Star, all_sessions: bool = False) -> None:
    """Create or replace a view for each of the twelve tables and the three marts.

    The views read from one snapshot, so they stay consistent with each other while a load runs. With
    `all_sessions` they are registered in `global_temp`, which the application's sessions share.
    """
    view_builders = {
        table.name: partial(star.published, table) for table in STAR_TABLES
    }
    view_builders |= {
        name: partial(build_mart, StarMartInputs(star))
        for name, build_mart, _ in MART_VIEWS
    }
    for name, df in zip(
        view_builders, run_concurrently(star.snapshot.spark, view_builders.values())
    ):
        if all_sessions:
            df.createOrReplaceGlobalTempView(name)
        else:
            df.createOrReplaceTempView(name)


def refresh_views(star: Star) -> None:
    """Refresh the catalog views and this session's temp views after a job has changed the warehouse."""
    update_catalog(star.snapshot)
    publish_views(star)


def publish_store_views(snapshot: Snapshot) -> None:
    """Register a temp view for every table in a store, including quarantine and log tables.

    The mart views are also registered if the store contains a star schema.
    """
    remaining_tables = set(snapshot.table_names)
    if has_star_schema(snapshot):
        publish_views(Star(snapshot))
        remaining_tables -= {table.name for table in STAR_TABLES}
    for name in remaining_tables:
        snapshot[name].createOrReplaceTempView(name)


def daily_totals(spark: SparkSession, period: tuple[date, date] | int) -> DataFrame:
    """Return the daily row_count and total of each published fact table and the network mart.

    `period` is a year or an inclusive (start, end) date range. Only the months it covers are read.
    """
    network_df = spark.table("v_network_daily")
    if isinstance(period, int):
        date_keys_df = (
            spark.table("dim_date").filter(col("year") == period).select("date_key")
        )
        fact_dfs = {
            fact: spark.table(fact.name).join(date_keys_df, "date_key")
            for fact in FACTS
        }
        network_df = network_df.filter(year("date") == period)
    else:
        in_period = col("date_key").between(
            *(int(day.strftime("%Y%m%d")) for day in period)
        )
        fact_dfs = {fact: spark.table(fact.name).filter(in_period) for fact in FACTS}
        network_df = network_df.filter(col("date").between(*period))
    sources = [
        (fact.name, df.withColumn("date", date_from_key("date_key")), fact.measure)
        for fact, df in fact_dfs.items()
    ]
    return union_all(
        df.groupBy(lit(name).alias("source"), "date").agg(
            expr("count(*) AS row_count"), total(measure).alias("total")
        )
        for name, df, measure in [
            *sources,
            ("v_network_daily", network_df, "traffic_mb"),
        ]
    )


def summarize_views(spark: SparkSession) -> DataFrame:
    """Return the row_count and primary measure total of each published mart view."""
    return union_all(
        spark.table(name).select(
            lit(name).alias("view_name"),
            expr("count(*) AS row_count"),
            total(measure).alias("total"),
        )
        for name, _, measure in MART_VIEWS
    )
