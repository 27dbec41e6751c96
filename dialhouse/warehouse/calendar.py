"""Date and time dimensions. They cover all feed rows, including those rejected from the fact tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dialhouse.functions.calendar import (
    PERIOD_END,
    PERIOD_START,
    date_key,
    explode_days,
    is_weekend,
    time_key,
)
from dialhouse.operators.frames import union_all
from dialhouse.operators.integrity import aggregate_column_metrics
from dialhouse.schema import EVENT_FEEDS, SUBSCRIBERS, EventFeed
from dialhouse.sources.feeds import Feeds, read_feeds

# Columns that determine the calendar's date range. Tariff validity dates are excluded.
DATE_COLUMNS = {
    **{feed.name: (feed.time,) for feed in EVENT_FEEDS},
    SUBSCRIBERS.name: ("activation_date", "deactivation_date"),
}


def get_column_date_ranges(
    feeds: Feeds, feed_names: Iterable[str] = tuple(DATE_COLUMNS)
) -> DataFrame:
    """Return first_day and last_day for each date column of the given feeds, or nulls if it has no values."""

    def get_feed_date_ranges(name: str) -> DataFrame:
        metrics = {
            column: {
                "first_day": f"date(min({column}))",
                "last_day": f"date(max({column}))",
            }
            for column in DATE_COLUMNS[name]
        }
        return aggregate_column_metrics(feeds[name], name, metrics)

    return union_all(
        get_feed_date_ranges(name) for name in feed_names if name in DATE_COLUMNS
    )


def get_overall_date_range(
    date_ranges: DataFrame, fallback: tuple[date, date] = (PERIOD_START, PERIOD_END)
) -> DataFrame:
    """Return one row with the overall first_day and last_day, or `fallback` if there are no dates."""
    return date_ranges.selectExpr(
        f"coalesce(min(first_day), DATE '{fallback[0]}') AS first_day",
        f"coalesce(max(last_day), DATE '{fallback[1]}') AS last_day",
    )


def get_calendar_date_range(dim_date: DataFrame) -> DataFrame:
    """Return one row with the first_day and last_day of the date dimension."""
    return dim_date.selectExpr(
        "min(full_date) AS first_day", "max(full_date) AS last_day"
    )


def build_dim_date(date_range: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day in the inclusive date range."""
    return date_range.select(
        explode_days("first_day", "last_day").alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        *(
            expr(f"smallint({part}(full_date)) AS {part}")
            for part in ("year", "quarter", "month", "day")
        ),
        expr("day(full_date) = 1 AS is_month_start"),
        expr("full_date = last_day(full_date) AS is_month_end"),
        is_weekend("full_date").alias("is_weekend"),
    )


def extract_time_keys(
    feeds: Feeds, event_feeds: Iterable[EventFeed] = EVENT_FEEDS
) -> DataFrame:
    """Return the time_key of every timestamped event, at the grain of its feed."""
    return union_all(
        feeds[feed.name]
        .filter(f"{feed.time} IS NOT NULL")
        .select(time_key(feed.time, feed.time_grain).alias("time_key"))
        for feed in event_feeds
    )


def build_dim_time(time_keys: DataFrame) -> DataFrame:
    """Build the time dimension with one row per distinct time_key (at most 1,440 rows)."""
    return (
        time_keys.select("time_key")
        .dropna()
        .distinct()
        .selectExpr(
            "time_key",
            "smallint(time_key div 10000) AS hour",
            "smallint(time_key div 100 % 100) AS minute",
        )
        .selectExpr(
            "time_key",
            "format_string('%02d:%02d:00', hour, minute) AS full_time",
            "hour",
            "minute",
            "0S AS second",
        )
    )


def describe_date_coverage(feeds: Feeds) -> DataFrame:
    """Return the date range and day_count of each date column and of the resulting date dimension."""
    date_ranges = get_column_date_ranges(feeds)
    column_ranges = date_ranges.selectExpr(
        "concat(table_name, '.', column_name) AS source", "first_day", "last_day"
    )
    calendar_range = get_overall_date_range(date_ranges).selectExpr(
        "'dim_date' AS source", "*"
    )
    day_count = expr("coalesce(datediff(last_day, first_day) + 1L, 0)")
    return column_ranges.unionByName(calendar_range).withColumn("day_count", day_count)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calendar's date range and which feeds determine its bounds."""
    return describe_date_coverage(read_feeds(spark, data_dir))
