"""Difference-in-differences estimates of the uplift from the data promotion and billing discounts.

The unit is a subscriber-month. The counterfactual assumes that treated units would have had the same
relative month-over-month change as comparable untreated units:

- The promotion applied to everyone, so its controls are the same calendar month in other years.
- A discount's controls are the subscribers who received no discount in that month.

Comparisons are stratified by segment. The estimates are causal only under the parallel trends
assumption. Discounts are compared within a month, so their standard errors come from the variance between
subscribers. The promotion is also exposed to month-level shocks, so its standard error is at least
the dispersion of the same estimate over placebo months without a promotion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lit,
    month,
    sqrt,
    try_divide,
    when,
    year,
)

from dialhouse.functions.calendar import (
    PERIOD_END,
    PERIOD_START,
    month_start,
    shift_months,
)
from dialhouse.operators.frames import union_all
from dialhouse.rules.lifetime import LIFETIME_COLUMNS, explode_active_months
from dialhouse.rules.money import IS_DISCOUNT
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_charges, filter_valid_usage

PROMOTION_MONTH = date(2025, 4, 1)

# Usage outcome metrics, each mapped to the SQL expression for one event's contribution.
USAGE_METRICS = {
    "events": "1D",
    "data_mb": "IF(service_code = 'DATA', double(traffic_mb), 0)",
    "data_revenue": "IF(service_code = 'DATA', double(revenue_amount), 0)",
    "revenue": "double(revenue_amount)",
}
_Z_95 = 1.96

# Summed over units, these are the sufficient statistics for a stratum's estimate and variance.
_SUM_EXPRESSIONS = {
    "n": "1L",
    "before": "before",
    "after": "after",
    "before_squared": "before * before",
    "after_squared": "after * after",
    "product": "before * after",
}


def build_subscriber_month_panel(
    feeds: Feeds, first_day: date, last_day: date, retention_months: int
) -> DataFrame:
    """Build one row per subscriber and month, for those active at the start of it and of the previous month.

    Includes each of the `USAGE_METRICS` for both months, `discounted`, and `retained`: 1 if still active
    `retention_months` after the month start, 0 if not, and null if that date is beyond the period.
    """
    retention_date = f"add_months(month_start, {retention_months})"
    retained_sql = f"IF({retention_date} > DATE '{last_day}' + 1, NULL, IF(deactivation_date < {retention_date}, 0D, 1D))"
    subscribers_df = feeds.members("subscribers", "segment", *LIFETIME_COLUMNS)
    active_months_df = explode_active_months(
        subscribers_df, first_day, last_day
    ).withColumn("retained", F.expr(retained_sql))
    usage_df = filter_valid_usage(feeds).select(
        "subscriber_id",
        month_start("event_ts").alias("month_start"),
        *(F.expr(f"{expr} AS {metric}") for metric, expr in USAGE_METRICS.items()),
    )
    discounts_df = (
        filter_valid_charges(feeds)
        .filter(IS_DISCOUNT)
        .select("subscriber_id", month_start("op_ts").alias("month_start"), "amount")
    )
    activity_df = (
        union_all([usage_df, discounts_df])
        .groupBy("subscriber_id", "month_start")
        .agg(
            F.expr("count(amount) > 0 AS discounted"),
            *(F.sum(m).alias(m) for m in USAGE_METRICS),
        )
    )
    subscriber_window = Window.partitionBy("subscriber_id").orderBy("month_start")
    return (
        active_months_df.join(activity_df, ["subscriber_id", "month_start"], "left")
        .fillna({"discounted": False, **dict.fromkeys(USAGE_METRICS, 0.0)})
        .withColumns(
            {
                f"{metric}_before": lag(metric).over(subscriber_window)
                for metric in USAGE_METRICS
            }
        )
        .filter("events_before IS NOT NULL")
    )


def estimate_uplift(
    feeds: Feeds,
    promotion_month: date = PROMOTION_MONTH,
    first_day: date = PERIOD_START,
    last_day: date = PERIOD_END,
    retention_months: int = 3,
) -> DataFrame:
    """Return the observed value, expected value and uplift for each intervention and metric.

    `treated` and `controls` count the subscriber-months compared. Treated units whose segment has no
    controls to estimate a trend from are counted as `unmatched`. `significant` is at the 95% level.
    """
    sums_df = aggregate_outcomes(
        build_subscriber_month_panel(feeds, first_day, last_day, retention_months)
    )
    promotion_df = estimate_promotion_effects(sums_df, promotion_month).filter(
        col("month_start") == promotion_month
    )
    return union_all(
        effects_df.select(lit(name).alias("intervention"), "*")
        for name, effects_df in (
            ("data_promotion", promotion_df.drop("month_start")),
            ("billing_discount", _compare_within_months(sums_df, "discounted")),
        )
    )


def compare_with_holdout(
    feeds: Feeds, promotion_month: date = PROMOTION_MONTH, retention_months: int = 3
) -> DataFrame:
    """Estimate the promotion's effect on each metric against the randomized holdout group.

    Both groups are observed in the same month, so seasonality and month-level shocks do not confound
    the estimate. The columns are those of `estimate_uplift`, without `intervention`.
    """
    holdout_feeds = feeds.replace(
        subscribers=feeds["holdout_subscribers"], usage_events=feeds["holdout_usage"]
    )
    period = shift_months(promotion_month, -1), shift_months(
        promotion_month, retention_months
    )
    panel_df = union_all(
        build_subscriber_month_panel(group, *period, retention_months).withColumn(
            "promoted", lit(group is feeds)
        )
        for group in (feeds, holdout_feeds)
    )
    sums_df = aggregate_outcomes(
        panel_df.filter(col("month_start") == promotion_month), "promoted"
    )
    return _compare_within_months(sums_df, "promoted")


def aggregate_outcomes(
    panel_df: DataFrame, treatment_col: str = "discounted"
) -> DataFrame:
    """Materialize a panel's sums by metric, month_start, segment and the boolean `treatment_col`."""
    outcomes = [f"'{metric}', {metric}_before, {metric}" for metric in USAGE_METRICS]
    outcomes.append("'retained', 1D, retained")
    sums_df = (
        panel_df.selectExpr(
            "*",
            f"stack({len(outcomes)}, {', '.join(outcomes)}) AS (metric, before, after)",
        )
        .filter("after IS NOT NULL")
        .groupBy("metric", "month_start", "segment", treatment_col)
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in _SUM_EXPRESSIONS.items()
            )
        )
    )
    return materialize(sums_df, "outcome-sums")


def estimate_promotion_effects(sums_df: DataFrame, promotion_month: date) -> DataFrame:
    """Estimate the effect per metric and month_start, treating each month as if it had the promotion.

    All months serve as controls and placebos except the promotion month and the next, whose baseline it is.
    Each month is tested against the placebos of other calendar months, which share no controls with it.
    """
    is_control = ~col("month_start").isin(
        promotion_month, shift_months(promotion_month, 1)
    )
    monthly_df = sums_df.groupBy("metric", "month_start", "segment").agg(
        *(F.sum(s).alias(s) for s in _SUM_EXPRESSIONS)
    )
    season_window = Window.partitionBy(
        "metric", "segment", month("month_start")
    ).orderBy(year("month_start"))
    control_sums = {
        f"control_{name}": _sum_excluding_peers(
            when(is_control, col(name)), season_window
        )
        for name in _SUM_EXPRESSIONS
    }
    placebo_window = Window.partitionBy("metric").orderBy(month("month_start"))
    squared_error = when(is_control, F.expr("pow(uplift_pct / 100, 2)"))
    return _with_significance(
        _compare(monthly_df.withColumns(control_sums), "metric", "month_start")
        .withColumn(
            "placebos",
            _sum_excluding_peers(isnotnull(squared_error).cast("int"), placebo_window),
        )
        .withColumn(
            "spread",
            sqrt(
                try_divide(
                    _sum_excluding_peers(squared_error, placebo_window), "placebos"
                )
            ),
        )
        .withColumn(
            "standard_error", F.expr("greatest(standard_error, spread * abs(expected))")
        )
        # First-order approximation of the Student's t quantile. Placebos from the same calendar month
        # share controls, so the degrees of freedom are halved.
        .withColumn(
            "critical", F.expr(f"{_Z_95} + coalesce(try_divide(2.4, placebos / 2), 0)")
        )
        .drop("placebos", "spread")
    )


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in usage, revenue and retention from the data promotion and from discounts."""
    return estimate_uplift(read_feeds(spark, data_dir))


def promotion_holdout_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data promotion's uplift against its randomized holdout group."""
    return compare_with_holdout(read_feeds(spark, data_dir))


def _compare_within_months(sums_df: DataFrame, treatment_col: str) -> DataFrame:
    strata_df = sums_df.groupBy("metric", "month_start", "segment").agg(
        *(
            F.expr(f"sum(IF({treatment_col}, {name}, NULL)) AS {name}")
            for name in _SUM_EXPRESSIONS
        ),
        *(
            F.expr(f"sum(IF({treatment_col}, NULL, {name})) AS control_{name}")
            for name in _SUM_EXPRESSIONS
        ),
    )
    return _with_significance(
        _compare(strata_df.filter("n > 0"), "metric").withColumn("critical", lit(_Z_95))
    )


def _sum_excluding_peers(column: Column, window: WindowSpec) -> Column:
    """Sum `column` over the window partition, excluding rows with the current row's ordering value."""
    frames = ((Window.unboundedPreceding, -1), (1, Window.unboundedFollowing))
    return sum(
        coalesce(F.sum(column).over(window.rangeBetween(*frame)), lit(0))
        for frame in frames
    )


def _compare(strata_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate strata into an uplift estimate and standard error per group.

    Each stratum has the `_SUM_EXPRESSIONS` columns for its treated units and, prefixed with `control_`,
    for its controls.
    """

    def build_rss_sql(prefix: str) -> str:
        return f"abs({prefix}after_squared - 2 * trend * {prefix}product + trend * trend * {prefix}before_squared)"

    centred_rss = f"abs({build_rss_sql('')} - pow(after - trend * before, 2) / n)"
    variance = f"{centred_rss} + pow(try_divide(before, control_before), 2) * {build_rss_sql('control_')}"
    return (
        strata_df.withColumn(
            "trend",
            F.expr("IF(control_before > 0, control_after / control_before, NULL)"),
        )
        .groupBy(*group_cols)
        .agg(
            F.expr("sum(IF(trend IS NULL, 0, n)) AS treated"),
            F.expr("sum(IF(trend IS NULL, n, 0)) AS unmatched"),
            F.expr("sum(IF(trend IS NULL, 0, control_n)) AS controls"),
            F.expr("sum(IF(trend IS NULL, NULL, after)) AS observed"),
            F.expr("sum(before * trend) AS expected"),
            F.expr("sum(after - before * trend) AS uplift"),
            F.expr(
                "try_divide(100 * sum(after - before * trend), sum(before * trend)) AS uplift_pct"
            ),
            F.expr(f"sqrt(sum({variance})) AS standard_error"),
        )
    )


def _with_significance(effects_df: DataFrame) -> DataFrame:
    is_significant = F.expr("abs(uplift) > critical * standard_error")
    return effects_df.withColumn("significant", is_significant).drop("critical")
