"""The ARPU, churn and network quality marts, and the reports built on them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr

from dialhouse.functions.calendar import PERIOD_END, PERIOD_START
from dialhouse.functions.decimals import percentage, ratio, total
from dialhouse.functions.labels import or_unknown
from dialhouse.operators.lookup import lookup_join
from dialhouse.rules.lifetime import count_monthly_movements
from dialhouse.sources.feeds import read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.mart_inputs import FromFeeds, MartInputs

REVENUE_GROUP_KEYS = ["month_key", "tariff_name", "segment"]
NETWORK_GROUP_KEYS = ["date", "technology", "region"]

# Partial aggregates behind the network mart. They are additive across cells and across batches.
NETWORK_AGGREGATES = {
    "traffic_mb": "sum(traffic_mb)",
    "success_sum": "sum(success_ratio)",
    "success_count": "count(success_ratio)",
    "drop_sum": "sum(drop_ratio)",
    "drop_count": "count(drop_ratio)",
}


def revenue_per_subscriber(
    inputs: MartInputs, label_nulls: bool = True, years: range | None = None
) -> DataFrame:
    """Return usage revenue per subscriber_key and `REVENUE_GROUP_KEYS`.

    Usage is pre-aggregated before the join to subscribers. This reduces skew from hot subscriber keys
    ahead of the shuffle, and turns the distinct count of subscribers into a plain row count.
    """
    label_column = or_unknown if label_nulls else col
    return (
        lookup_join(inputs.usage(years), inputs.tariffs(), "tariff_key", "left")
        .groupBy(
            "month_key",
            label_column("tariff_name").alias("tariff_name"),
            "subscriber_key",
        )
        .agg(total("revenue_amount").alias("revenue"))
        .join(inputs.subscribers("segment"), "subscriber_key")
        .withColumn("segment", label_column("segment"))
    )


def year_and_month_columns() -> list[Column]:
    """Derive the year and month columns of the revenue reports from month_key."""
    return [
        expr("smallint(month_key div 100) AS year"),
        expr("smallint(month_key % 100) AS month"),
    ]


def finalize_revenue_mart(totals_df: DataFrame) -> DataFrame:
    """Build the revenue mart from active_subscribers and total_revenue per `REVENUE_GROUP_KEYS`."""
    return totals_df.select(
        *year_and_month_columns(),
        "tariff_name",
        "segment",
        "active_subscribers",
        "total_revenue",
        ratio("total_revenue", "active_subscribers").alias("arpu"),
    )


def revenue_mart(inputs: MartInputs) -> DataFrame:
    """Return usage revenue, distinct active subscribers and ARPU by month, tariff and segment.

    Tariffs with the same name are grouped together, and missing labels are reported as 'UNKNOWN'.
    """
    return finalize_revenue_mart(
        revenue_per_subscriber(inputs)
        .groupBy(REVENUE_GROUP_KEYS)
        .agg(
            expr("count(*) AS active_subscribers"),
            total("revenue").alias("total_revenue"),
        )
    )


def build_sorted_revenue_report(
    inputs: MartInputs,
    first_year: int = PERIOD_START.year,
    last_year: int = PERIOD_END.year,
) -> DataFrame:
    """Like `revenue_mart` for a year range, but sorted, with null labels kept and ARPU to two decimals."""
    return (
        revenue_per_subscriber(
            inputs, label_nulls=False, years=range(first_year, last_year + 1)
        )
        .groupBy(REVENUE_GROUP_KEYS)
        .agg(
            total("revenue").alias("revenue_total"),
            expr("count(*) AS active_subscribers"),
        )
        .select(
            *year_and_month_columns(),
            "tariff_name",
            "segment",
            "revenue_total",
            "active_subscribers",
            ratio("revenue_total", "active_subscribers", places=2, precision=26).alias(
                "arpu"
            ),
        )
        .orderBy(
            "year", "month", asc_nulls_last("tariff_name"), asc_nulls_last("segment")
        )
    )


def churn_mart(inputs: MartInputs) -> DataFrame:
    """Return each calendar month's deactivations as a percentage of subscribers active on its first day.

    A subscriber who joins and leaves within a month counts as churned but not towards the base, so the
    rate can exceed 100. Months that start with no subscribers are omitted.
    """
    lifetimes_df = inputs.subscribers("activation_date", "deactivation_date")
    return (
        count_monthly_movements(lifetimes_df, inputs.calendar_span())
        .filter("base_subscribers > 0")
        .select(
            expr("year(month_start) AS year"),
            expr("month(month_start) AS month"),
            "base_subscribers",
            expr("churned AS churned_subscribers"),
            percentage("churned", "base_subscribers", precision=18).alias(
                "churn_rate_pct"
            ),
        )
        .orderBy("year", "month")
    )


def aggregate_network_by_cell_day(
    inputs: MartInputs, since: date | None = None
) -> DataFrame:
    """Compute `NETWORK_AGGREGATES` per known cell and day, with the cell's technology and region."""
    return (
        inputs.measurements(since)
        .groupBy("date", "cell_key")
        .agg(
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in NETWORK_AGGREGATES.items()
            )
        )
        .join(inputs.cells(), "cell_key")
        .drop("cell_key")
    )


def aggregate_network_totals(partial_aggregates_df: DataFrame) -> DataFrame:
    """Sum `NETWORK_AGGREGATES` by `NETWORK_GROUP_KEYS` and add the average success and drop ratios."""
    return (
        partial_aggregates_df.groupBy(NETWORK_GROUP_KEYS)
        .agg(*(total(name).alias(name) for name in NETWORK_AGGREGATES))
        .withColumns(
            {
                "avg_success_ratio": ratio("success_sum", "success_count", precision=9),
                "avg_drop_ratio": ratio("drop_sum", "drop_count", precision=9),
            }
        )
    )


def select_network_mart_columns(totals_df: DataFrame) -> DataFrame:
    """Select the network mart's columns from the output of `aggregate_network_totals`."""
    return totals_df.select(
        *NETWORK_GROUP_KEYS, "traffic_mb", "avg_success_ratio", "avg_drop_ratio"
    )


def network_mart(inputs: MartInputs, since: date | None = None) -> DataFrame:
    """Return traffic and unweighted mean success and drop percentages by day, technology and region."""
    return select_network_mart_columns(
        aggregate_network_totals(aggregate_network_by_cell_day(inputs, since))
    )


def get_earliest_churn_rows(inputs: MartInputs, months: int = 12) -> DataFrame:
    """Return the earliest `months` rows of the churn mart."""
    return churn_mart(inputs).limit(months)


def get_latest_network_rows(inputs: MartInputs, rows: int = 20) -> DataFrame:
    """Return the latest rows of the network mart, breaking ties within a day by technology and region.

    Every day with a valid measurement yields a row, so only the last `rows` measured days are aggregated.
    If rejected measurements leave too few rows, the lookback window is widened.
    """
    sort_order = (desc("date"), asc_nulls_last("technology"), asc_nulls_last("region"))
    days = sorted(day for (day,) in inputs.measured_days().collect())
    lookback_days = max(rows, 1)
    while lookback_days < len(days):
        latest_df = materialize(
            network_mart(inputs, days[-lookback_days]).orderBy(*sort_order).limit(rows),
            "latest",
        )
        if latest_df.count() == rows:
            return latest_df.orderBy(*sort_order).limit(rows)
        lookback_days *= 8
    return network_mart(inputs).orderBy(*sort_order).limit(rows)


def kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ARPU by tariff and segment."""
    return revenue_mart(FromFeeds(read_feeds(spark, data_dir)))


def revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main report: sorted monthly revenue and ARPU over the reporting period."""
    return build_sorted_revenue_report(FromFeeds(read_feeds(spark, data_dir)))


def churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly churn over the full calendar range."""
    return churn_mart(FromFeeds(read_feeds(spark, data_dir)))


def churn_first_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve earliest months of churn, as a post-load sanity check."""
    return get_earliest_churn_rows(FromFeeds(read_feeds(spark, data_dir)))


def network_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic and call quality by technology and region."""
    return network_mart(FromFeeds(read_feeds(spark, data_dir)))


def network_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest network quality rows, as a post-load sanity check."""
    return get_latest_network_rows(FromFeeds(read_feeds(spark, data_dir)))
