"""Flag the clock hours in which a cell is covered by an outage ticket.

An hour is covered if it starts between start_ts and end_ts, inclusive. A ticket with a null end_ts
is still open; one with a null start_ts or reversed timestamps covers no hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least, shiftright

from dialhouse.functions.calendar import to_epoch_hours
from dialhouse.operators.frames import attach_scalar_columns
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.feeds import Feeds, read_feeds
from dialhouse.sources.scratch import materialize

# Hours are grouped into blocks of 2^6, so that each block fits one 64-bit mask with a bit per hour.
_BLOCK_BITS = 6
_LAST_BIT = 63


def with_outage_flag(df: DataFrame, feeds: Feeds) -> DataFrame:
    """Add a non-null in_outage flag to rows with a cell_id and a measurement's epoch `hour`.

    Tickets are aggregated into one bitmask per cell and block of hours. Each row then needs a single
    equi-join lookup, regardless of how many tickets its cell has or how they overlap.
    """
    bitmasks_df = materialize(_build_outage_bitmasks(feeds), "outage-hours")
    with_block_df = df.withColumn("block", shiftright("hour", _BLOCK_BITS))
    return (
        lookup_join(with_block_df, bitmasks_df, ["cell_id", "block"], "left")
        .withColumn("in_outage", expr(f"bit_get(mask, hour & {_LAST_BIT}) <=> 1"))
        .select(*df.columns, "in_outage")
    )


def flag_outage_measurements(feeds: Feeds) -> DataFrame:
    """Add in_outage to every cell measurement, based on the clock hour of its timestamp."""
    measurements_df = feeds["network_kpi"].withColumn("hour", to_epoch_hours("kpi_ts"))
    return with_outage_flag(measurements_df, feeds).drop("hour")


def flag_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each measurement that was taken during an outage of its cell."""
    flagged_df = flag_outage_measurements(read_feeds(spark, data_dir))
    return flagged_df.select("kpi_id", "kpi_ts", "cell_id", "in_outage")


def _build_outage_bitmasks(feeds: Feeds) -> DataFrame:
    # Clamp tickets to the measured period to give open tickets an end and bound very long ones.
    measured_range_df = feeds["network_kpi"].select(
        to_epoch_hours("min(kpi_ts)").alias("first_measured"),
        to_epoch_hours("max(kpi_ts)").alias("last_measured"),
    )
    tickets_df = feeds["cell_outages"].filter("cell_id <> '' AND start_ts IS NOT NULL")
    first_full_hour = to_epoch_hours("start_ts - INTERVAL 1 MICROSECOND") + 1
    intervals_df = (
        attach_scalar_columns(tickets_df, measured_range_df)
        .filter("last_measured IS NOT NULL")
        .groupBy(
            "cell_id",
            least(to_epoch_hours("end_ts"), "last_measured").alias("last_hour"),
        )
        .agg(F.min(greatest(first_full_hour, "first_measured")).alias("first_hour"))
        .filter("first_hour <= last_hour")
    )
    blocks_sql = (
        f"explode(sequence(first_hour >> {_BLOCK_BITS}, last_hour >> {_BLOCK_BITS}))"
    )
    low_bit_sql = f"greatest(first_hour - (block << {_BLOCK_BITS}), 0)"
    high_bit_sql = f"least(last_hour - (block << {_BLOCK_BITS}), {_LAST_BIT})"
    mask_sql = f"(-1L << {low_bit_sql}) & (-1L >>> ({_LAST_BIT} - {high_bit_sql}))"
    return (
        intervals_df.selectExpr("*", f"{blocks_sql} AS block")
        .groupBy("cell_id", "block")
        .agg(expr(f"bit_or({mask_sql}) AS mask"))
    )
