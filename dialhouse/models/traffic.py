"""Hourly traffic forecasting per cell.

Log traffic is modelled as a network-wide calendar effect (trend, month, weekday and hour) plus each
cell's level and daily profile. The calendar effect is a linear regression; the rest are per-cell means.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    hour,
    isnotnull,
    lit,
    when,
)

from dialhouse.functions.calendar import (
    from_epoch_hours,
    to_epoch_hours,
    is_weekend,
    start_of_day,
)
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import (
    filter_valid_measurements,
    join_summary_to_master,
)

FIRST_FORECAST_DAY = date(2026, 12, 29)

# Per-cell effects as (grouping columns, prior weight), each fitted to the residuals of the previous ones.
# The weight acts as that many extra observations of zero, which shrinks effects with little data.
_CELL_EFFECTS = (
    ((), 0.1),
    (("weekend",), 2.0),
    (("hour_of_day",), 0.5),
    (("hour_of_day", "weekend"), 4.0),
)

# Possible values of each categorical calendar feature, for one-hot encoding.
_CALENDAR_CATEGORIES = {
    "month(hour_start)": range(1, 13),
    "weekday(hour_start)": range(7),
    "hour(hour_start)": range(24),
}


def forecast_traffic(
    feeds: Feeds, first_day: date = FIRST_FORECAST_DAY, days: int = 3
) -> DataFrame:
    """Return forecast_mb and actual_mb for each measured cell-hour in the `days` days from `first_day`.

    The model is fitted only on measurements before `first_day`. Cells without history fall back to
    the network-wide forecast.
    """
    hourly_df = (
        filter_valid_measurements(feeds)
        .filter(
            isnotnull("traffic_mb")
            & (col("kpi_ts") < start_of_day(first_day + timedelta(days)))
        )
        .groupBy("cell_id", to_epoch_hours("kpi_ts").alias("hour"))
        .agg(expr("double(sum(traffic_mb)) / count(*) AS actual_mb"))
        .select("cell_id", from_epoch_hours("hour").alias("hour_start"), "actual_mb")
    )
    is_training = col("hour_start") < start_of_day(first_day)
    observed = when(is_training, expr("log1p(greatest(actual_mb, 0))"))
    hourly_df = materialize(
        join_summary_to_master(hourly_df, feeds, "cell_sites")
        .withColumn("observed", observed)
        .withColumn("cell_mean", avg("observed").over(Window.partitionBy("cell_id"))),
        "cell-hours",
    )
    fitted_df = lookup_join(
        hourly_df, _fit_calendar_effects(hourly_df, first_day), "hour_start"
    ).withColumns(
        {"weekend": is_weekend("hour_start"), "hour_of_day": hour("hour_start")}
    )
    for group_cols, prior_weight in _CELL_EFFECTS:
        window = Window.partitionBy("cell_id", *group_cols)
        residual_sum = coalesce(expr("sum(observed - fitted)").over(window), lit(0.0))
        effect = residual_sum / (count("observed").over(window) + prior_weight)
        fitted_df = fitted_df.withColumn("fitted", col("fitted") + effect)
    return fitted_df.filter(~is_training).selectExpr(
        "cell_id",
        "hour_start",
        "expm1(least(greatest(fitted, 0), 40)) AS forecast_mb",
        "actual_mb",
    )


def cell_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each cell's hourly traffic three days ahead, for capacity planning."""
    return forecast_traffic(read_feeds(spark, data_dir))


def _fit_calendar_effects(hourly_df: DataFrame, first_day: date) -> DataFrame:
    """Return the `fitted` log traffic of an average cell for each past or future hour_start.

    Each cell is centred on its own mean, so the fit is not biased by which cells were measured in an hour.
    """
    global_mean = hourly_df.agg(avg("observed")).first()[0]
    network_df = hourly_df.groupBy("hour_start").agg(
        expr("avg(observed - cell_mean) AS label"), expr("count(observed) AS weight")
    )
    if global_mean is None:
        return network_df.selectExpr("hour_start", "0D AS fitted")
    feature_exprs = [f"datediff(hour_start, DATE '{first_day}') / 365D"]
    for date_part, values in _CALENDAR_CATEGORIES.items():
        feature_exprs += [f"double({date_part} = {value})" for value in values]
    network_df = materialize(network_df, "network-hours")
    network_df = network_df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(feature_exprs)})"))
    )
    regression = LinearRegression(weightCol="weight", regParam=0.001, solver="normal")
    effects_df = regression.fit(network_df.filter("weight > 0")).transform(network_df)
    return effects_df.select(
        "hour_start", (col("prediction") + global_mean).alias("fitted")
    )
