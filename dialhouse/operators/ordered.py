"""Window operations and as-of joins for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lag,
    last,
    row_number,
    sequence,
    struct,
)

from dialhouse.functions.calendar import to_epoch_seconds
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.sizing import estimate_partition_count

# Time block length as a multiple of the tolerance. About one row in this many is copied to an adjacent block.
_LOOKBACKS_PER_BLOCK = 8


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[str | Column],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add inclusive running totals per non-null key. `totals` maps output names to the SQL expressions to sum.

    Rows are ordered by ascending `block`, then by `order_by`, which must have no ties. Each block
    is summed independently and then offset by the totals of the preceding blocks, so a window
    partition holds at most one block of a key, or one row per block.
    """
    blocked = df.withColumn("_block", block)
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        blocked.groupBy(*keys, "_block")
        .agg(
            *(
                expr(f"sum({value_expr}) AS {name}")
                for name, value_expr in totals.items()
            )
        )
        .select(
            *keys,
            "_block",
            *(F.sum(name).over(preceding_blocks).alias(f"_{name}") for name in totals),
        )
    )
    block_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: expr(f"sum({value_expr})").over(block_window)
        + expr(f"coalesce(_{name}, 0)")
        for name, value_expr in totals.items()
    }
    return (
        blocked.join(block_offsets, [*keys, "_block"])
        .withColumns(running_totals)
        .drop("_block", *(f"_{name}" for name in totals))
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with a 1-based `position` column.

    For `n` up to spark.sql.optimizer.windowGroupLimitThreshold, Spark applies the limit within each
    input partition before the shuffle, so no single task receives all of a large group.
    """
    position = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(f"position <= {n}")


def with_previous_row(
    df: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    tolerance_seconds: int,
    distinct: bool = False,
) -> DataFrame:
    """Add `previous`: a struct of the time and values of the key's previous row, if within the tolerance.

    Rows are ordered by `time_col`, then by `value_cols`. They are partitioned into time blocks, each overlapping
    the end of the previous one, so a hot key is spread across many tasks. The task count scales with input
    size to keep tasks small. With `distinct`, the same tasks also deduplicate the rows.
    """
    blocked = _assign_time_blocks(df, time_col, tolerance_seconds, look_ahead=False)
    blocked = blocked.repartition(estimate_partition_count(df), key, "_block")
    if distinct:
        blocked = blocked.distinct()
    block_window = Window.partitionBy(key, "_block").orderBy(time_col, *value_cols)
    return (
        blocked.withColumn(
            "previous", lag(struct(time_col, *value_cols)).over(block_window)
        )
        .filter(col("_block") == _time_block(time_col, tolerance_seconds))
        .withColumn(
            "previous", _null_outside_tolerance("previous", time_col, tolerance_seconds)
        )
        .drop("_block")
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time_col: str,
    tolerance_seconds: int,
    look_ahead: bool = False,
) -> DataFrame:
    """Add `match`: the key's latest `right` row at or before each `left` row's time, if within the tolerance.

    With `look_ahead`, match the earliest row strictly after instead. `right` must have one row per key
    and time, and `match` is a struct of its non-key columns.

    Only the distinct timestamps of `left` are sorted together with `right`, in time blocks, and no
    `left` row is ever joined to more than one `right` row.
    """
    value_cols = [column for column in right.columns if column != key]
    candidates = right.select(key, time_col, struct(*value_cols).alias("match"))
    probes = (
        left.select(key, time_col)
        .distinct()
        .withColumn("_block", _time_block(time_col, tolerance_seconds))
    )
    timeline = _assign_time_blocks(
        candidates, time_col, tolerance_seconds, look_ahead
    ).unionByName(probes, allowMissingColumns=True)
    order_by = [desc(time_col), desc("_probe")] if look_ahead else [time_col, "_probe"]
    fill_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matches = (
        timeline.withColumn("_probe", isnull("match"))
        .withColumn("match", last("match", ignorenulls=True).over(fill_window))
        .filter("_probe")
        .select(
            key,
            time_col,
            _null_outside_tolerance("match", time_col, tolerance_seconds).alias(
                "match"
            ),
        )
        .filter("match IS NOT NULL")
    )
    return lookup_join(left, matches, [key, time_col], "left")


def _time_block(
    time_col: str, tolerance_seconds: int, offset_seconds: int = 0
) -> Column:
    return floor(
        (to_epoch_seconds(time_col) + offset_seconds)
        / (tolerance_seconds * _LOOKBACKS_PER_BLOCK)
    )


def _assign_time_blocks(
    df: DataFrame, time_col: str, tolerance_seconds: int, look_ahead: bool
) -> DataFrame:
    """Assign each row to its time block, and copy it to the adjacent block if rows there could match it."""
    own_block = _time_block(time_col, tolerance_seconds)
    overlap_block = _time_block(
        time_col,
        tolerance_seconds,
        -tolerance_seconds if look_ahead else tolerance_seconds,
    )
    return df.withColumn("_block", explode(sequence(own_block, overlap_block)))


def _null_outside_tolerance(
    struct_col: str, time_col: str, tolerance_seconds: int
) -> Column:
    within_tolerance = f"abs({time_col} - {struct_col}.{time_col}) <= INTERVAL {tolerance_seconds} SECONDS"
    return expr(f"IF({within_tolerance}, {struct_col}, NULL)")
