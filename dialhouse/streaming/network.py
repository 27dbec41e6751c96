"""Streaming jobs for cell measurements. See `start_job` for `interval` and checkpoint recovery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from dialhouse.functions.calendar import to_date, month_key
from dialhouse.functions.decimals import percentage
from dialhouse.operators.frames import union_all
from dialhouse.operators.lookup import prefilter
from dialhouse.plans.stored_marts import add_measurements_to_mart, get_month_keys
from dialhouse.rules.quality import IS_LOW_SUCCESS_RATE, call_count_aggregates
from dialhouse.session import run_concurrently
from dialhouse.sources.feeds import Feeds
from dialhouse.sources.scratch import materialize
from dialhouse.sources.store import Store, StoredTable, Transaction
from dialhouse.streaming.runner import append_and_compact, replace_rows, start_job
from dialhouse.warehouse.accepted import (
    filter_call_measurements,
    join_summary_to_master,
)

_WINDOW_KEYS = ["day", "cell_id", "window_start", "month_key"]
_WINDOW_TOTALS_DDL = (
    "cell_id string, window_start timestamp_ntz, attempts bigint, successes bigint"
)

# Holds partial aggregates: sum a window's rows to get its totals, since each batch after the last
# compaction may have appended one.
CELL_WINDOWS = StoredTable(
    "cell_windows",
    f"{_WINDOW_TOTALS_DDL}, day date, month_key int",
    partition_by="month_key",
    sort_by=("window_start", "cell_id"),
)
CELL_ALERTS = StoredTable(
    "cell_alerts",
    f"{_WINDOW_TOTALS_DDL}, success_pct decimal(26,2), month_key int",
    partition_by="month_key",
)


def start_network_mart(
    measurements: DataFrame, masters: Feeds, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the daily network mart from a stream of measurements."""

    def update_mart(transaction: Transaction, batch_df: DataFrame) -> None:
        add_measurements_to_mart(transaction, masters.replace(network_kpi=batch_df))

    return start_job(
        "network_daily", measurements.drop("kpi_id"), store, update_mart, interval
    )


def start_cell_alerts(
    measurements: DataFrame,
    masters: Feeds,
    store: Store,
    window_hours: int = 3,
    min_attempts: int = 100,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain alerts for the windows, sliding hourly, in which a cell had a low call success rate.

    Every window affected by a batch is re-evaluated, so late data can both raise and retract alerts.
    """
    sliding_window = window("kpi_ts", f"{window_hours} hours", "1 hour")

    def update_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        call_counts = (
            filter_call_measurements(masters.replace(network_kpi=batch_df))
            .groupBy("cell_id", sliding_window["start"].alias("window_start"))
            .agg(*call_count_aggregates())
            .withColumns(
                {"day": to_date("window_start"), "month_key": month_key("window_start")}
            )
        )
        incoming_df = materialize(
            join_summary_to_master(call_counts, masters, "cell_sites"), "windows"
        )
        existing_df = prefilter(
            transaction.read(CELL_WINDOWS, get_month_keys(incoming_df)),
            incoming_df,
            _WINDOW_KEYS,
        )
        is_alert = expr(f"attempts >= {min_attempts} AND {IS_LOW_SUCCESS_RATE}")
        previous_totals = (
            _aggregate_windows(existing_df)
            .join(incoming_df.select(_WINDOW_KEYS), _WINDOW_KEYS)
            .withColumn("was_alert", is_alert)
        )
        updated_totals = _aggregate_windows(
            union_all([previous_totals, incoming_df]),
            expr("any(was_alert) AS was_alert"),
        )
        changed_df = materialize(
            updated_totals.filter(is_alert | col("was_alert")).drop("day", "was_alert"),
            "alerts",
        )
        success_pct = percentage("successes", "attempts", places=2, precision=26)
        alerts = changed_df.filter(is_alert).withColumn("success_pct", success_pct)
        run_concurrently(
            transaction.spark,
            [
                lambda: append_and_compact(
                    transaction, CELL_WINDOWS, incoming_df, _aggregate_windows
                ),
                lambda: replace_rows(
                    transaction,
                    CELL_ALERTS,
                    changed_df.select(_WINDOW_KEYS[1:]),
                    alerts,
                ),
            ],
        )

    projected_df = measurements.select(
        "kpi_ts", "cell_id", "call_attempts", "call_successes"
    )
    return start_job("cell_alerts", projected_df, store, update_alerts, interval)


def _aggregate_windows(windows: DataFrame, *more: Column) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("attempts", "successes"))
    return windows.groupBy(_WINDOW_KEYS).agg(*sum_exprs, *more)
