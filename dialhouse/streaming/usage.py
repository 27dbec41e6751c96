"""Streaming jobs for usage events. See `start_job` for `interval` and restart behavior."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hour
from pyspark.sql.streaming import StreamingQuery

from dialhouse.functions.calendar import to_date, month_key, month_start
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, total
from dialhouse.operators.lookup import lookup_join, prefilter
from dialhouse.operators.ordered import with_running_totals
from dialhouse.plans.event_deliveries import append_deliveries
from dialhouse.plans.stored_marts import add_usage_to_mart, get_month_keys
from dialhouse.schema import FACT_USAGE, Fact
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import Snapshot, Store, StoredTable, Transaction
from dialhouse.streaming.runner import append_and_compact, replace_rows, start_job
from dialhouse.warehouse.accepted import filter_valid_usage, join_events_to_master
from dialhouse.warehouse.facts import with_business_codes
from dialhouse.warehouse.layout import Star, stored

WARNING_LEVELS_MB = (1024, 5120, 10240)

_SUBSCRIBER_MONTH_KEYS = ["subscriber_id", "month_key"]
_SUBSCRIBER_DAY_KEYS = ["day", *_SUBSCRIBER_MONTH_KEYS]

DATA_TRAFFIC = StoredTable(
    "data_traffic",
    f"subscriber_id string, event_ts timestamp_ntz, traffic_mb {TOTAL_DECIMAL_TYPE}, day date, month_key int",
    partition_by="month_key",
    sort_by=("day", "subscriber_id"),
)
DAILY_TRAFFIC = StoredTable(
    "daily_data_traffic",
    f"subscriber_id string, traffic_mb {TOTAL_DECIMAL_TYPE}, day date, month_key int",
    partition_by="month_key",
    sort_by=("subscriber_id",),
)
DATA_CAP_ALERTS = StoredTable(
    "data_cap_alerts",
    f"""subscriber_id string, month_start date, level_mb int, crossed_at timestamp_ntz,
        used_mb {TOTAL_DECIMAL_TYPE}, month_key int""",
    partition_by="month_key",
)


def start_fact_append(
    records: DataFrame,
    store: Store,
    fact: Fact = FACT_USAGE,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse incoming CSV records and append them to a fact table. Dimensions must already be loaded.

    Invalid records and rejected events are quarantined with a reason in the same transaction. The
    daily update may receive the same records; whichever job runs second skips them.
    """
    feed_records = records.filter(col("feed") == fact.feed.name)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_deliveries(transaction, fact, batch_df)

    return start_job(
        fact.name, feed_records, store, process_batch, interval, changes_warehouse=True
    )


def read_appended_facts(snapshot: Snapshot, fact: Fact = FACT_USAGE) -> DataFrame:
    """Read the fact rows loaded from delivered records, with their record_id and business codes."""
    fact_df = snapshot.read(stored(fact)).filter("record_id IS NOT NULL")
    return with_business_codes(
        fact, fact_df.select("record_id", *fact.columns[1:]), Star(snapshot)
    )


def start_revenue_mart(
    usage: DataFrame, masters: Feeds, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the revenue mart, keeping all metrics exact, including distinct counts."""
    input_df = usage.select(
        "event_ts", "subscriber_id", "tariff_code", "service_code", "revenue_amount"
    )

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        add_usage_to_mart(transaction, masters.replace(usage_events=batch_df))

    return start_job("kpi_monthly", input_df, store, process_batch, interval)


def start_data_cap_alerts(
    usage: DataFrame,
    masters: Feeds,
    store: Store,
    levels_mb: Sequence[int] = WARNING_LEVELS_MB,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain a table of when each subscriber's monthly data usage reached each threshold.

    Late-arriving rows can move a crossing earlier, so both event-level traffic and daily totals are stored.
    The totals identify the day of each crossing a batch may affect, and only those days' events are read.
    """
    data_usage = usage.filter("service_code = 'DATA' AND traffic_mb > 0")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        valid_df = join_events_to_master(
            filter_valid_usage(masters.replace(usage_events=batch_df)),
            masters,
            "subscribers",
        )
        dated_df = valid_df.withColumns(
            {"day": to_date("event_ts"), "month_key": month_key("event_ts")}
        )
        new_traffic = materialize(
            _aggregate_daily_traffic(dated_df, "event_ts"), "traffic"
        )
        month_keys = get_month_keys(new_traffic)
        daily_totals = prefilter(
            transaction.read(DAILY_TRAFFIC, month_keys),
            new_traffic,
            _SUBSCRIBER_MONTH_KEYS,
        )
        crossing_days = materialize(
            _find_crossing_days(daily_totals, new_traffic, levels_mb), "crossing-days"
        )
        stored_traffic = prefilter(
            transaction.read(DATA_TRAFFIC, month_keys),
            crossing_days,
            _SUBSCRIBER_DAY_KEYS,
        )
        crossings = materialize(
            _find_threshold_crossings(
                stored_traffic.unionByName(new_traffic), crossing_days, levels_mb
            ),
            "crossings",
        )
        alert_keys = crossings.select(*_SUBSCRIBER_MONTH_KEYS, "level_mb")
        run_concurrently(
            transaction.spark,
            [
                lambda: transaction.append(DATA_TRAFFIC, new_traffic),
                lambda: append_and_compact(
                    transaction,
                    DAILY_TRAFFIC,
                    _aggregate_daily_traffic(new_traffic),
                    _aggregate_daily_traffic,
                ),
                lambda: replace_rows(
                    transaction, DATA_CAP_ALERTS, alert_keys, crossings
                ),
            ],
        )

    input_df = data_usage.select(
        "event_ts", "subscriber_id", "service_code", "traffic_mb"
    )
    return start_job("data_cap_alerts", input_df, store, process_batch, interval)


def _aggregate_daily_traffic(traffic: DataFrame, *also_by: str) -> DataFrame:
    return traffic.groupBy(*_SUBSCRIBER_DAY_KEYS, *also_by).agg(
        total("traffic_mb").alias("traffic_mb")
    )


def _crossed_thresholds_sql(levels_mb: Sequence[int]) -> str:
    """Build SQL for the thresholds reached when a row's traffic_mb brings the running total to used_mb."""
    thresholds_sql = f"array({', '.join(map(str, levels_mb))})"
    return f"filter({thresholds_sql}, level -> level > used_mb - traffic_mb AND level <= used_mb)"


def _find_crossing_days(
    daily_totals: DataFrame, new_traffic: DataFrame, levels_mb: Sequence[int]
) -> DataFrame:
    """Find the days with a threshold crossing, starting from each subscriber-month's earliest new row.

    The used_before column holds the month-to-date usage at the start of the day.
    """
    first_days = new_traffic.groupBy(_SUBSCRIBER_MONTH_KEYS).agg(
        expr("min(day) AS first_day")
    )
    return (
        _aggregate_daily_traffic(daily_totals.unionByName(new_traffic.drop("event_ts")))
        .join(first_days, _SUBSCRIBER_MONTH_KEYS)
        .withColumn(
            "used_mb",
            F.sum("traffic_mb").over(
                Window.partitionBy(_SUBSCRIBER_MONTH_KEYS).orderBy("day")
            ),
        )
        .filter(f"day >= first_day AND size({_crossed_thresholds_sql(levels_mb)}) > 0")
        .selectExpr(*_SUBSCRIBER_DAY_KEYS, "used_mb - traffic_mb AS used_before")
    )


def _find_threshold_crossings(
    traffic: DataFrame, crossing_days: DataFrame, levels_mb: Sequence[int]
) -> DataFrame:
    """Find the timestamp of each threshold crossing on the days from `_find_crossing_days`.

    Each day is sorted in hourly buckets to limit skew from high-volume subscribers such as gateways.
    """
    traffic_by_ts = _aggregate_daily_traffic(
        lookup_join(traffic, crossing_days, _SUBSCRIBER_DAY_KEYS),
        "used_before",
        "event_ts",
    )
    return (
        with_running_totals(
            traffic_by_ts,
            _SUBSCRIBER_DAY_KEYS,
            hour("event_ts"),
            ["event_ts"],
            {"today": "traffic_mb"},
        )
        .withColumn(
            "used_mb", expr(f"CAST(used_before + today AS {TOTAL_DECIMAL_TYPE})")
        )
        .select(
            "subscriber_id",
            month_start("day").alias("month_start"),
            expr(f"explode({_crossed_thresholds_sql(levels_mb)}) AS level_mb"),
            expr("event_ts AS crossed_at"),
            "used_mb",
            "month_key",
        )
    )
