"""Outage reports: cell downtime and the usage affected by each outage ticket."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lit

from dialhouse.analytics.usage import usage_volume_rollup_aggs, usage_volume_aggs
from dialhouse.functions.calendar import (
    PERIOD_END,
    PERIOD_START,
    SECONDS_PER_DAY,
    to_date,
    explode_days,
    explode_months,
    to_epoch_hours,
    to_epoch_seconds,
)
from dialhouse.functions.decimals import TOTAL_DECIMAL_TYPE, sum_counts, percentage
from dialhouse.operators.frames import union_all, attach_scalar_columns
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import with_running_totals
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize
from dialhouse.warehouse.accepted import filter_valid_usage, join_events_to_master

_TICKET_WINDOW_KEYS = ["cell_id", "start_ts", "end_ts"]
_IMPACT_METRIC_TYPES = {
    "events": "bigint",
    "subscribers": "bigint",
    "traffic_mb": TOTAL_DECIMAL_TYPE,
    "revenue": TOTAL_DECIMAL_TYPE,
}
_SLOTS_PER_BLOCK = 4096


def compute_monthly_availability(
    feeds: Feeds, first_day: date = PERIOD_START, last_day: date = PERIOD_END
) -> DataFrame:
    """Compute `down_seconds` and availability per known cell and month, counting overlapping outages once.

    Tickets are split at month boundaries and those with the same start time are merged, so each
    window partition sorts only one cell's distinct start times within one month.
    """
    first_day_sql = f"DATE '{first_day}'"
    last_day_sql = f"DATE '{last_day}'"
    intervals = (
        feeds["cell_outages"]
        .filter("cell_id <> '' AND start_ts IS NOT NULL")
        .withColumn(
            "month_start",
            explode_months(
                f"greatest(start_ts, {first_day_sql})", f"least(end_ts, {last_day_sql})"
            ),
        )
        .groupBy(
            "cell_id",
            "month_start",
            to_epoch_seconds("greatest(start_ts, month_start)").alias("start"),
        )
        .agg(
            F.max(to_epoch_seconds("least(end_ts, add_months(month_start, 1))")).alias(
                "stop"
            )
        )
    )
    preceding_window = (
        Window.partitionBy("cell_id", "month_start")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    downtime = (
        intervals.withColumn("covered_until", F.max("stop").over(preceding_window))
        .groupBy("cell_id", "month_start")
        .agg(
            expr(
                "sum(greatest(stop - greatest(start, covered_until), 0)) AS down_seconds"
            )
        )
    )
    month_seconds = f"day(last_day(month_start)) * {SECONDS_PER_DAY}"
    return (
        feeds.members("cell_sites")
        .withColumn("month_start", explode_months(first_day_sql, last_day_sql))
        .join(downtime, ["cell_id", "month_start"], "left")
        .fillna(0, ["down_seconds"])
        .withColumn(
            "availability_pct",
            percentage(f"{month_seconds} - down_seconds", month_seconds, precision=7),
        )
    )


def compute_outage_impact(feeds: Feeds) -> DataFrame:
    """Compute the events, distinct subscribers, traffic and revenue on the affected cell during each ticket.

    Start and end are inclusive, and an event counts toward every ticket that covers it. To avoid a range
    join of events to tickets, each cell's timeline is split into numbered slots at its ticket boundaries
    and usage is aggregated to one visit per subscriber and slot. A ticket's metrics are then the
    difference between the running totals at its two boundaries.
    """
    # Clamp tickets to the time range of the usage data, to bound open-ended and very long tickets.
    usage_period = feeds["usage_events"].selectExpr(
        "min(event_ts) AS first_ts", "max(event_ts) AS last_ts"
    )
    tickets = attach_scalar_columns(feeds["cell_outages"], usage_period).selectExpr(
        "outage_id",
        "cell_id",
        "IF(start_ts < first_ts, first_ts, start_ts) AS start_ts",
        "IF(end_ts < last_ts, end_ts, last_ts) AS end_ts",
    )
    tickets = materialize(tickets, "tickets")
    valid_tickets = join_events_to_master(
        tickets.filter("start_ts <= end_ts"), feeds, "cell_sites"
    )
    ticket_windows = valid_tickets.select(_TICKET_WINDOW_KEYS).distinct()
    boundaries = ticket_windows.selectExpr(
        *_TICKET_WINDOW_KEYS,
        "stack(2, start_ts, -1, end_ts + INTERVAL 1 MICROSECOND, 1) AS (moment, sign)",
    )
    timeline = _assign_slots(
        join_events_to_master(filter_valid_usage(feeds), feeds, "subscribers"),
        ticket_windows,
        boundaries,
    )
    boundary_slots = timeline.filter("subscriber_id IS NULL").select(
        "cell_id", "moment", "slot"
    )
    boundaries = materialize(
        lookup_join(boundaries, boundary_slots, ["cell_id", "moment"]), "borders"
    )
    grouped_usage = timeline.filter("subscriber_id IS NOT NULL").groupBy(
        "cell_id", "subscriber_id", "slot"
    )
    impact = _aggregate_window_impact(
        grouped_usage.agg(*usage_volume_rollup_aggs()), boundaries
    )
    metric_exprs = (
        f"CAST(coalesce({name}, 0) AS {data_type}) AS {name}"
        for name, data_type in _IMPACT_METRIC_TYPES.items()
    )
    return lookup_join(tickets, impact, _TICKET_WINDOW_KEYS, "left").selectExpr(
        "outage_id", "cell_id", *metric_exprs
    )


def cell_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly availability of each cell over the reporting period."""
    return compute_monthly_availability(read_feeds(spark, data_dir))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the subscribers, traffic and revenue affected by each outage ticket."""
    return compute_outage_impact(read_feeds(spark, data_dir))


def _assign_slots(
    usage: DataFrame, ticket_windows: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Union usage on outage days with the distinct boundaries, adding `slot`: the cell's running boundary count."""
    spans = ticket_windows.groupBy("cell_id", to_date("start_ts").alias("first")).agg(
        expr("max(end_ts) AS last")
    )
    outage_days = materialize(
        spans.select("cell_id", explode_days("first", "last").alias("day")).distinct(),
        "days",
    )
    usage_by_timestamp = (
        lookup_join(
            usage.withColumn("day", to_date("event_ts")),
            outage_days,
            ["cell_id", "day"],
            "left_semi",
        )
        .groupBy("cell_id", "subscriber_id", expr("event_ts AS moment"))
        .agg(*usage_volume_aggs())
    )
    timeline = materialize(
        union_all(
            [usage_by_timestamp, boundaries.select("cell_id", "moment").distinct()]
        ),
        "moments",
    )
    sort_keys = ["moment", "subscriber_id"]
    boundary_counter = {"slot": "int(subscriber_id IS NULL)"}
    slotted_timeline = with_running_totals(
        timeline, ["cell_id"], to_epoch_hours("moment"), sort_keys, boundary_counter
    )
    return materialize(slotted_timeline, "slots")


def _aggregate_window_impact(visits: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Compute each ticket window's metrics as the difference of the exclusive running totals at its boundaries.

    The metrics are listed in `_IMPACT_METRIC_TYPES`. A subscriber is counted at their first visit in a window,
    i.e. the visit whose previous slot is less than the window's start slot. As in a Fenwick tree, this prefix
    query decomposes into dyadic slot ranges, one per set bit of the start slot. Each range has its own
    running total, so the cost is O(visits * log(tickets)).
    """
    subscriber_window = Window.partitionBy("cell_id", "subscriber_id").orderBy("slot")
    visits = visits.withColumn(
        "previous", lag("slot", default=0).over(subscriber_window)
    )
    visit_ranges = visits.selectExpr(
        "cell_id",
        "slot",
        "1L AS subscribers",
        _dyadic_ranges_sql("previous", "slot", bit=0),
    )
    start_slots = boundaries.filter("sign < 0").selectExpr(
        *_TICKET_WINDOW_KEYS, "slot AS opens"
    )
    boundary_ranges = boundaries.join(start_slots, _TICKET_WINDOW_KEYS).selectExpr(
        *boundaries.columns, _dyadic_ranges_sql("opens", "opens", bit=1)
    )
    # The other metrics are additive, so they are accumulated under the reserved range 0.
    probes = union_all([boundary_ranges, boundaries.withColumn("range", lit(0))])
    partition_keys = ["cell_id", "range"]
    deltas = (
        union_all(
            [
                visit_ranges,
                visits.withColumn("range", lit(0)),
                probes.select(*partition_keys, "slot"),
            ]
        )
        .groupBy(*partition_keys, "slot")
        .agg(
            sum_counts("subscribers").alias("subscribers"), *usage_volume_rollup_aggs()
        )
    )
    cumulative_columns = {f"{name}_through": name for name in _IMPACT_METRIC_TYPES}
    block_id = expr(f"slot div {_SLOTS_PER_BLOCK}")
    running_totals = with_running_totals(
        materialize(deltas, "changes"),
        partition_keys,
        block_id,
        ["slot"],
        cumulative_columns,
    )
    return (
        lookup_join(probes, running_totals, [*partition_keys, "slot"])
        .groupBy(_TICKET_WINDOW_KEYS)
        .agg(
            *(
                expr(f"sum(sign * ({name}_through - {name})) AS {name}")
                for name in _IMPACT_METRIC_TYPES
            )
        )
    )


def _dyadic_ranges_sql(slot: str, upper_bound: str, bit: int) -> str:
    """Build SQL that emits one dyadic `range` id for each bit position at which `slot` has the value `bit`.

    Only positions within the bit length of `upper_bound` are checked. Each id encodes the position and the
    higher-order bits, so a < b if and only if a's ranges for bit 0 and b's ranges for bit 1 share an id.
    """
    bit_positions = f"filter(sequence(1, length(bin({upper_bound}))), digit -> getbit({slot}, digit - 1) = {bit})"
    return f"explode(transform({bit_positions}, digit -> shiftright({slot}, digit) * 64 + digit)) AS range"
