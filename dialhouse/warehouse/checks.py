"""Pre-load data quality checks on the feeds and post-load integrity checks on the warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from dialhouse.functions.decimals import sum_counts, percentage
from dialhouse.operators.frames import create_literal_df, union_all
from dialhouse.operators.integrity import (
    TableProvider,
    count_constraint_violations,
    unpivot_columns,
    profile_duplicate_keys,
    build_length_metrics,
    aggregate_column_metrics,
    count_nulls,
    find_orphan_keys,
    repeated_keys,
    find_tables_with_duplicate_keys,
)
from dialhouse.schema import (
    DIM_DATE,
    DIM_GEO,
    DIM_TIME,
    DIMENSIONS,
    EVENT_FEEDS,
    FACTS,
    FEEDS,
    MASTER_FEEDS,
    NETWORK_KPI,
    STAR_TABLES,
    Dimension,
    Fact,
)
from dialhouse.session import run_concurrently
from dialhouse.sources.csv_records import validate_records
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.warehouse.accepted import join_events_to_master
from dialhouse.warehouse.facts import (
    CALL_RATIOS,
    PERCENT_OVERFLOW_THRESHOLD,
    with_call_ratios,
)

# The warehouse's twelve primary keys and five business keys.
UNIQUE_COLUMNS = {
    table.name: [table.key, table.code] if isinstance(table, Dimension) else [table.key]
    for table in STAR_TABLES
}
PARENT_TABLES = (DIM_DATE, DIM_TIME, DIM_GEO, *DIMENSIONS)


class Violation(NamedTuple):
    """A constraint violation on a column, with the number of affected rows."""

    rule: str
    table_name: str
    column_name: str
    row_count: int

    def __str__(self) -> str:
        return f"{self.table_name}.{self.column_name} breaks {self.rule} in {self.row_count} row(s)"


def audit_warehouse(spark: SparkSession, star: TableProvider) -> list[Violation]:
    """Check every declared constraint on the twelve tables and return any violations.

    The rules are 'unique', 'foreign_key', 'not_null' and 'max_length'. Use `repeated_keys` and
    `find_orphan_keys` to list the offending values for the first two.
    """

    def aggregate_violations(rule: str, violations_df: DataFrame) -> DataFrame:
        return violations_df.groupBy(lit(rule), "table_name", "column_name").agg(
            F.sum("row_count")
        )

    def count_duplicates(table_names: Iterable[str]) -> list[Row]:
        keys = {name: UNIQUE_COLUMNS[name] for name in table_names}
        return (
            aggregate_violations("unique", repeated_keys(star, keys)).collect()
            if keys
            else []
        )

    # Only run the per-key aggregation on fact tables already known to contain duplicates.
    fact_keys = {fact.name: fact.key for fact in FACTS}
    check_results = run_concurrently(
        spark,
        [
            lambda: count_duplicates(
                name
                for (name,) in find_tables_with_duplicate_keys(
                    star, fact_keys
                ).collect()
            ),
            lambda: count_duplicates(table.name for table in PARENT_TABLES),
            lambda: aggregate_violations(
                "foreign_key", find_orphan_keys(star, STAR_TABLES, PARENT_TABLES)
            ).collect(),
            lambda: count_constraint_violations(star, STAR_TABLES).collect(),
        ],
    )
    return sorted(Violation(*row) for rows in check_results for row in rows)


def profile_feeds(feeds: Feeds) -> DataFrame:
    """Count rows, nulls, empty strings and distinct values for each column of each feed."""
    value_counts = (
        union_all(
            unpivot_columns(feeds[name], name, feed.columns)
            for name, feed in FEEDS.items()
        )
        .groupBy("table_name", "column_name", "value")
        .agg(expr("count(*) AS copies"))
    )
    all_columns = [
        {"table_name": name, "column_name": column}
        for name, feed in FEEDS.items()
        for column in feed.columns
    ]
    return (
        union_all(
            [value_counts, create_literal_df(value_counts.sparkSession, all_columns)]
        )
        .groupBy(expr("table_name AS feed"), "column_name")
        .agg(
            sum_counts("copies").alias("row_count"),
            sum_counts("copies", where="value IS NULL").alias("null_count"),
            sum_counts("copies", where="value = ''").alias("empty_count"),
            expr("count(value) AS distinct_count"),
        )
    )


def find_duplicate_feed_keys(feeds: Feeds) -> DataFrame:
    """Find business codes and row IDs that occur more than once in their feed."""
    keys = {name: [feed.key] for name, feed in FEEDS.items()}
    return profile_duplicate_keys(feeds, keys).drop("column_name")


def find_unknown_codes(feeds: Feeds) -> DataFrame:
    """Find codes in the event feeds that are missing from the corresponding master table."""
    return find_orphan_keys(feeds, EVENT_FEEDS, MASTER_FEEDS)


def count_missing_required_values(feeds: Feeds) -> DataFrame:
    """Count nulls in required columns, excluding rows that the load would drop for other reasons."""
    null_counts = []
    for dimension in DIMENSIONS:
        if columns := _get_required_feed_columns(dimension):
            members = feeds.members(dimension.feed.name, *columns)
            null_counts.append(count_nulls(members, dimension.name, columns))
    for fact in FACTS:
        if columns := _get_required_feed_columns(fact):
            events = feeds[fact.feed.name].filter(f"{fact.feed.time} IS NOT NULL")
            for dimension in fact.required_dimensions:
                events = join_events_to_master(events, feeds, dimension.feed.name)
            null_counts.append(count_nulls(events, fact.name, columns))
    return union_all(null_counts).selectExpr("*", "null_rows = 0 AS passed")


def count_out_of_range_values(feeds: Feeds) -> DataFrame:
    """Count strings that exceed their column's maximum length and call percentages that overflow."""
    violation_counts = []
    for name, feed in FEEDS.items():
        feed_df = feeds[name]
        metrics = build_length_metrics(feed)
        if feed is NETWORK_KPI:
            feed_df = with_call_ratios(feed_df)
            for column in CALL_RATIOS:
                overflow_count_sql = (
                    f"count_if(abs({column}) >= {PERCENT_OVERFLOW_THRESHOLD})"
                )
                metrics[column] = {
                    "violations": overflow_count_sql,
                    "max_length": "int(NULL)",
                }
        violation_counts.append(aggregate_column_metrics(feed_df, name, metrics))
    return union_all(violation_counts)


def summarize_delivery_quality(records: DataFrame) -> DataFrame:
    """Count files, total records, invalid records and duplicate records per delivery."""
    delivery_keys = ["feed", "delivered_on"]
    file_counts = records.groupBy(delivery_keys).agg(
        expr("count(DISTINCT file_name) AS files")
    )
    record_counts = (
        validate_records(records)
        .groupBy(*delivery_keys, expr("unhex(sha2(raw_text, 256))"), "reason")
        .agg(expr("count(*) AS copies"))
    )
    return (
        union_all([file_counts, record_counts])
        .groupBy(delivery_keys)
        .agg(
            sum_counts("files").alias("files"),
            sum_counts("copies").alias("records"),
            sum_counts("copies", where="reason IS NOT NULL").alias("invalid_records"),
            sum_counts("copies - 1").alias("repeated_records"),
        )
        .withColumn(
            "invalid_pct", percentage("invalid_records", "records", precision=7)
        )
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate codes and row IDs, distinguishing exact duplicates from conflicting rows."""
    return find_duplicate_feed_keys(read_feeds(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event codes with no matching dimension member."""
    return find_unknown_codes(read_feeds(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed values that would violate the warehouse's NOT NULL constraints."""
    return count_missing_required_values(read_feeds(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that exceed the declared string lengths or percentage range."""
    return count_out_of_range_values(read_feeds(spark, data_dir))


def delivery_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics for each CSV delivery, to trace bad data to a source and date."""
    return summarize_delivery_quality(read_feeds(spark, data_dir)["feed_records"])


def _get_required_feed_columns(table: Dimension | Fact) -> list[str]:
    """Return the required columns that a load copies from the feed without filtering on them."""
    return [
        f.name for f in table.fields if f.required and f.name in table.feed.columns[1:]
    ]
