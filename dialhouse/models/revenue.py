"""Revenue forecasting and tariff mix projection."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    month,
    regr_intercept,
    regr_slope,
    try_divide,
)

from dialhouse.analytics.revenue import get_monthly_tariffs, aggregate_subscriber_months
from dialhouse.functions.calendar import (
    PERIOD_END,
    explode_months,
    start_of_day,
    calendar_months_between,
    shift_months,
)
from dialhouse.functions.decimals import total
from dialhouse.functions.labels import or_unknown
from dialhouse.operators.frames import union_all
from dialhouse.operators.graph import propagate_mass
from dialhouse.rules.money import IS_FEE
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import (
    filter_valid_charges,
    join_summary_to_master,
    join_events_to_master,
)

FIRST_FORECAST_MONTH = date(2026, 7, 1)


def forecast_revenue(
    feeds: Feeds,
    first_month: date = FIRST_FORECAST_MONTH,
    months: int = 6,
    trend_months: int = 24,
) -> DataFrame:
    """Return forecast_revenue and actual_revenue per segment for the months from `first_month` on.

    Uses classical decomposition: the seasonal index is the ratio of revenue to its trend line, pooled
    across segments. Each segment's recent trend is then fitted to seasonally adjusted revenue and
    extrapolated. A segment's first month is usually partial and is only used if there is no other.
    """
    start_sql = f"DATE '{first_month}'"
    end_sql = f"DATE '{shift_months(first_month, months - 1)}'"
    revenue_df = (
        aggregate_subscriber_months(feeds, "segment")
        .filter(f"month_start <= {end_sql}")
        .groupBy(or_unknown("segment").alias("segment"), "month_start")
        .agg(total("revenue").alias("revenue"))
    )
    revenue_df = materialize(revenue_df, "segment-revenue")
    month_spine_df = (
        revenue_df.groupBy("segment")
        .agg(expr("min(month_start) AS opening"))
        .filter(f"opening < {start_sql}")
        .withColumn(
            "month_start",
            explode_months(f"least(add_months(opening, 1), {start_sql} - 1)", end_sql),
        )
    )
    series_df = (
        month_spine_df.join(revenue_df, ["segment", "month_start"], "left")
        .withColumn("actual_revenue", expr("coalesce(revenue, 0)"))
        .withColumn("t", calendar_months_between(start_sql, "month_start"))
        .withColumn(
            "observed", expr("IF(t < 0, double(greatest(actual_revenue, 0)), NULL)")
        )
    )
    season_window = Window.partitionBy(month("month_start"))
    seasonal_index = try_divide(
        F.sum("observed").over(season_window),
        expr("sum(IF(t < 0, trend, NULL))").over(season_window),
    )
    recent_adjusted = expr(
        f"IF(t >= -{trend_months}, try_divide(observed, season), NULL)"
    )
    return (
        series_df.withColumn("trend", _predict_linear_trend("observed"))
        .withColumn("season", coalesce(seasonal_index, lit(1.0)))
        .withColumn("adjusted", recent_adjusted)
        .withColumn(
            "forecast_revenue", _predict_linear_trend("adjusted") * col("season")
        )
        .filter("t >= 0")
        .select("segment", "month_start", "forecast_revenue", "actual_revenue")
    )


def project_tariff_mix(
    feeds: Feeds, year: int = PERIOD_END.year, months: int = 12
) -> DataFrame:
    """Project expected_subscribers per known tariff for `months` months from December of `year`.

    Uses a Markov chain with the year's month-to-month transition rates, derived from monthly fees.
    Subscribers without a fee in the next month count as permanently churned, no new subscribers are
    added, and a tariff without history retains all of its subscribers.
    """
    year_start = start_of_day(date(year, 1, 1))
    year_end = start_of_day(date(year + 1, 1, 1))
    in_year = (col("op_ts") >= year_start) & (col("op_ts") < year_end)
    fees_df = filter_valid_charges(feeds).filter(IS_FEE).filter(in_year)
    monthly_tariffs_df = get_monthly_tariffs(
        join_events_to_master(fees_df, feeds, "tariffs"), "op_ts", "amount"
    )
    next_month_window = (
        Window.partitionBy("subscriber_id")
        .orderBy(month("month_start"))
        .rangeBetween(1, 1)
    )
    transition_counts_df = (
        join_summary_to_master(monthly_tariffs_df, feeds, "subscribers")
        .withColumn("target", F.max("tariff_code").over(next_month_window))
        .groupBy("tariff_code", "target")
        .agg(
            expr("count_if(month(month_start) < 12) AS switches"),
            expr("count_if(month(month_start) = 12) AS in_december"),
        )
    )
    self_loops_df = feeds.members("tariffs").selectExpr(
        "tariff_code", "tariff_code AS target", "0L AS switches", "0L AS in_december"
    )
    tariff_window = Window.partitionBy("tariff_code")
    transition_rate = try_divide("switches", F.sum("switches").over(tariff_window))
    transitions_df = union_all(
        [transition_counts_df, self_loops_df.withColumn("is_tariff", lit(True))]
    ).select(
        expr("tariff_code AS source"),
        "target",
        "is_tariff",
        coalesce(transition_rate, expr("IF(is_tariff, 1D, 0D)")).alias("share"),
        F.sum("in_december").over(tariff_window).alias("mass"),
    )
    transitions_df = materialize(
        transitions_df.filter("target IS NOT NULL"), "tariff-chain"
    )
    initial_state_df = transitions_df.filter("is_tariff").selectExpr(
        "source AS node", "mass"
    )
    return propagate_mass(initial_state_df, transitions_df, months).selectExpr(
        "node AS tariff_code", "step AS months_ahead", "mass AS expected_subscribers"
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each segment's monthly usage revenue six months ahead from trend and seasonality."""
    return forecast_revenue(read_feeds(spark, data_dir))


def tariff_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the tariff mix of currently billed subscribers twelve months ahead."""
    return project_tariff_mix(read_feeds(spark, data_dir))


def _predict_linear_trend(column: str) -> Column:
    """Fit a least-squares line to each segment's non-null values and evaluate it at t, floored at 0."""
    window = Window.partitionBy("segment")
    trend = regr_intercept(column, "t").over(window) + regr_slope(column, "t").over(
        window
    ) * col("t")
    return greatest(coalesce(trend, avg(column).over(window)), lit(0.0))
