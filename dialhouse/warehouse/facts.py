"""Transform events into fact rows and assign a reject reason to invalid events.

Fact tables retain duplicate events and don't store the source row ID. Date and time keys are computed
rather than joined, because the calendar dimensions are built to cover every event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from dialhouse.functions.calendar import date_key, month_key, time_key
from dialhouse.functions.decimals import counter_percentage
from dialhouse.operators.integrity import TableProvider
from dialhouse.operators.lookup import ROW_COUNT, lookup_join, flag_matching_keys
from dialhouse.schema import FACT_NETWORK_KPI, Fact
from dialhouse.sources.feeds import Feeds

# Maps each derived ratio in the network fact (a percentage of call attempts) to its numerator column.
CALL_RATIOS = {"success_ratio": "call_successes", "drop_ratio": "call_drops"}

# The smallest absolute value that overflows the stored percentage type.
PERCENT_OVERFLOW_THRESHOLD = 1000
HAS_RATIO_OVERFLOW = " OR ".join(
    f"abs({name}) >= {PERCENT_OVERFLOW_THRESHOLD}" for name in CALL_RATIOS
)


def with_call_ratios(measurements: DataFrame) -> DataFrame:
    """Add the `CALL_RATIOS` columns. Each is null unless call_attempts is positive and its counter is set."""
    return measurements.withColumns(
        {
            name: counter_percentage(counter, "call_attempts")
            for name, counter in CALL_RATIOS.items()
        }
    )


def compute_event_stats(
    fact: Fact, events: DataFrame, code_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the feed statistics needed by the calendar dimensions and lookup joins in a single pass.

    Events are counted by time_key and, separately, by each code column; `counted_by` identifies the
    grouping set. Each row also includes the first_day and last_day of its events.
    """
    ts_column = fact.feed.time
    group_columns = ["time_key", *code_columns]
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in group_columns
    )
    return (
        events.withColumn("time_key", time_key(ts_column, fact.feed.time_grain))
        .groupingSets([[name] for name in group_columns], *group_columns)
        .agg(
            expr(f"CASE {when_clauses} END AS counted_by"),
            expr(f"count(*) AS {ROW_COUNT}"),
            expr(f"date(min({ts_column})) AS first_day"),
            expr(f"date(max({ts_column})) AS last_day"),
        )
    )


def build_fact(
    fact: Fact,
    events: DataFrame,
    dimensions: TableProvider,
    event_stats: DataFrame | None = None,
) -> DataFrame:
    """Build fact rows from valid events, adding calendar and dimension keys and defaulting null measures to 0.

    An unknown code yields a null key for optional dimensions. The fact's surrogate key is assigned on
    write. Pass materialized `compute_event_stats` output to avoid rescanning the events for each lookup.
    """
    ts_column = fact.feed.time
    derived_columns = {
        "date_key": date_key(ts_column),
        "month_key": month_key(ts_column),
    }
    if "time_key" in fact.columns:
        derived_columns["time_key"] = time_key(ts_column, fact.feed.time_grain)
    for field in fact.fields:
        if field.default is not None:
            derived_columns[field.name] = expr(
                f"coalesce({field.name}, {field.default})"
            )
        elif field.name in CALL_RATIOS:
            derived_columns[field.name] = expr(
                f"try_cast({field.name} AS {field.type})"
            )
    keyed_df = events
    for dimension in fact.dimensions:
        members = dimensions[dimension.name].select(dimension.code, dimension.key)
        keyed_df = lookup_join(
            keyed_df,
            members,
            dimension.code,
            "left",
            _get_key_source(dimension.code, events, event_stats),
        )
    return (
        _with_reject_reason(fact, keyed_df)
        .filter("reason IS NULL")
        .drop("reason")
        .withColumns(derived_columns)
    )


def validate_events(
    fact: Fact,
    events: DataFrame,
    dimensions: TableProvider,
    event_stats: DataFrame | None = None,
) -> DataFrame:
    """Add a `reason` column with the first validation rule each event fails, or null if it is valid.

    Only the dimensions' business codes are needed: a match flag is used in place of each surrogate key.
    """
    flagged_df = events
    for dimension in fact.required_dimensions:
        key_source = _get_key_source(dimension.code, events, event_stats)
        flagged_df = flag_matching_keys(
            flagged_df,
            dimensions[dimension.name],
            dimension.code,
            dimension.key,
            key_source,
        )
    return _with_reject_reason(fact, flagged_df).select(*events.columns, "reason")


def get_rejected_events(
    fact: Fact,
    events: DataFrame,
    dimensions: TableProvider,
    event_stats: DataFrame | None = None,
) -> DataFrame:
    """Return the events that `build_fact` rejects, with all their original columns and a `reason`."""
    return validate_events(fact, events, dimensions, event_stats).filter(
        "reason IS NOT NULL"
    )


def with_business_codes(
    fact: Fact, fact_df: DataFrame, dimensions: TableProvider
) -> DataFrame:
    """Replace the dimension surrogate keys in stored fact rows with their business codes.

    The first column stays first, followed by the calendar keys and then the feed's columns.
    """
    joined_df = fact_df
    for dimension in fact.dimensions:
        members = dimensions[dimension.name].select(dimension.key, dimension.code)
        joined_df = lookup_join(
            joined_df, members, dimension.key, "left", keys_from=fact_df
        )
    column_order = [
        fact_df.columns[0],
        "date_key",
        "time_key",
        *fact.feed.columns,
        *CALL_RATIOS,
    ]
    return joined_df.select(
        [column for column in column_order if column in joined_df.columns]
    )


def build_stub_dimensions(fact: Fact, feeds: Feeds) -> TableProvider:
    """Build code-only dimensions from the master tables, for validating events without a warehouse."""
    return {
        dimension.name: feeds.codes(dimension.feed.name)
        for dimension in fact.required_dimensions
    }


def _get_key_source(
    code_column: str, events: DataFrame, event_stats: DataFrame | None
) -> DataFrame:
    return (
        events
        if event_stats is None or code_column not in event_stats.columns
        else event_stats.filter(col("counted_by") == code_column)
    )


def _with_reject_reason(fact: Fact, df: DataFrame) -> DataFrame:
    rules = {"no_timestamp": f"{fact.feed.time} IS NULL"}
    for dimension in fact.required_dimensions:
        rules[f"unknown_{dimension.key.removesuffix('_key')}"] = (
            f"{dimension.key} IS NULL"
        )
    for field in fact.fields:
        if field.required and field.name in fact.feed.columns:
            rules[f"no_{field.name}"] = f"{field.name} IS NULL"
    if fact is FACT_NETWORK_KPI:
        df = with_call_ratios(df)
        rules["ratio_overflow"] = HAS_RATIO_OVERFLOW
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return df.withColumn("reason", expr(f"CASE {when_clauses} END"))
