"""Skew-tolerant joins between event rows and lookup tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, isnotnull, lit, try_divide

from dialhouse.operators.sizing import get_source_sizes, estimate_partition_count
from dialhouse.session import get_bucket_count
from dialhouse.sources.scratch import materialize

BROADCAST_LIMIT_SETTING = "spark.dialhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

# Optional column of a pre-aggregated key source: the number of input rows that each row represents.
ROW_COUNT = "_rows"

_BITMAP_WORDS = 1 << 20
_MAX_PUSHDOWN_VALUES = 200
# Parquet pushes down each value of an IN list up to this length, but only the min/max of a longer one.
_VALUES_PER_IN_LIST = 10
_EXPLODE_SALTS_SQL = "explode(sequence(0, _pieces - 1))"


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Equi-join `rows` to `lookup_df`; `how` is 'inner', 'left', 'left_semi' or 'left_anti'.

    Broadcasts `lookup_df` if its source files fit the broadcast limit, and otherwise uses `salted_join`.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    return salted_join(rows, lookup_df, keys, how, keys_from)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Run a `lookup_join` as a shuffle join, salting the hot keys of `rows` to spread them across tasks.

    Detecting hot keys requires a count by join key. `keys_from` can supply a cheaper source of the same keys.
    """
    if how in ("left_semi", "left_anti"):
        lookup_df = lookup_df.select(keys).distinct()
    hot_keys_df = materialize(
        hot_keys(rows if keys_from is None else keys_from, keys), "hot-keys"
    )
    if hot_keys_df.isEmpty():
        return rows.join(lookup_df, keys, how)
    # Salting by input partition ID spreads even exact duplicates and, unlike a random salt, sends
    # a row to the same partition when a failed task is retried.
    salted = _with_salt(rows, hot_keys_df, keys, "pmod(spark_partition_id(), _pieces)")
    return salted.join(
        _with_salt(lookup_df, hot_keys_df, keys, _EXPLODE_SALTS_SQL),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


@contextmanager
def repeated_lookup(
    rows: DataFrame, *keys: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins materialized, distinct `rows` to a lookup table, for use in a loop.

    `rows` is partitioned, sorted and cached once, so each join shuffles only the lookup table. It is also
    salted, unless it is too small to overload a task. Neither side is broadcast, regardless of size: a
    broadcast lasts for only one query, so it would be collected and resent on every iteration.
    """
    if fits_broadcast(rows):
        with _cached_merge_join(
            rows, list(keys), estimate_partition_count(rows)
        ) as join:
            yield join
        return
    hot_keys_df = materialize(hot_keys(rows, keys), "hot-keys")
    on = [*keys, "_salt"]
    salted = _with_salt(
        rows, hot_keys_df, keys, f"pmod(hash({', '.join(rows.columns)}), _pieces)"
    )
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with _cached_merge_join(salted, on, partitions) as join:
        yield lambda lookup_df: join(
            _with_salt(lookup_df, hot_keys_df, keys, _EXPLODE_SALTS_SQL)
        ).drop("_salt")


def filter_matching_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join `rows` to `lookup_df`, optimized for the case where nearly all keys match.

    If `lookup_df` is too large to broadcast, this anti-joins against the few missing keys instead.
    Finding them shuffles only distinct keys, so `rows` itself usually avoids a shuffle.
    """
    if fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, key, "left_semi")
    return lookup_join(
        rows.filter(isnotnull(key)),
        _find_missing_keys(rows, lookup_df, key),
        key,
        "left_anti",
    )


def flag_matching_keys(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    flag_col: str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Like `filter_matching_keys`, but keep all rows and add `flag_col`: true for a match, otherwise null."""
    lookup_keys = lookup_df.selectExpr(key, f"true AS {flag_col}").distinct()
    if fits_broadcast(lookup_keys):
        return lookup_join(rows, lookup_keys, key, "left")
    keys_from = rows if keys_from is None else keys_from
    missing_keys = _find_missing_keys(keys_from, lookup_df, key).selectExpr(
        key, f"false AS {flag_col}"
    )
    is_matched = expr(f"IF({key} IS NOT NULL AND {flag_col} IS NULL, true, NULL)")
    return lookup_join(rows, missing_keys, key, "left", keys_from).withColumn(
        flag_col, is_matched
    )


def prefilter(history: DataFrame, batch: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prune `history` rows whose keys are absent from a materialized batch, without shuffling `history`.

    Spark can't broadcast a small batch on the left of an outer or anti join, so filtering first avoids most
    of the history shuffle. If the batch has few values of the first key, they are pushed down to the scan,
    enabling data skipping in files sorted by that key. A batch too large to broadcast is replaced by a
    fixed-size bitmap. False positives may remain, so the join itself is still required.
    """
    key_rows = batch.select(on[0]).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
    history = push_down_value_filter(history, on[0], [value for (value,) in key_rows])
    if fits_broadcast(batch.select(*on)):
        return history.join(broadcast(batch.select(*on)), list(on), "left_semi")
    return bitmap_filter(history, batch, on)


def bitmap_filter(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep rows whose keys may be in `lookup_df`, using a fixed-size broadcast bitmap of key hashes."""
    hash_expr = f"xxhash64({', '.join(on)})"
    word_index = expr(f"pmod({hash_expr} >> 6, {_BITMAP_WORDS})")
    bit_mask = f"1L << int({hash_expr} & 63)"
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _bits")
    )
    is_set = (word_index == col("_word")) & expr(f"_bits & ({bit_mask}) <> 0")
    return rows.join(broadcast(bitmap), is_set, "left_semi")


def push_down_value_filter(rows: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Filter with IN predicates that let the scan skip pages. Return `rows` unchanged if there are too many values."""
    if len(values) > _MAX_PUSHDOWN_VALUES:
        return rows
    chunks = (
        values[start : start + _VALUES_PER_IN_LIST]
        for start in range(0, len(values), _VALUES_PER_IN_LIST)
    )
    return rows.filter(reduce(or_, map(col(column).isin, chunks), lit(False)))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the source files of a DataFrame fit within the broadcast limit.

    Each source's size is scaled by the largest fraction of its columns that `df` could retain. Sources of
    unknown size never fit. Materialize `df` first if it fans out its input.
    """
    limit = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    width = len(df.columns)
    return sum(
        size * width / max(source_width, width)
        for size, source_width in get_source_sizes(df)
    ) <= int(limit)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the skewed keys that would overload a task, with the number of salt buckets (`_pieces`) each needs.

    A hot key holds more than one bucket's share of the rows, so for any input there are fewer hot keys
    than buckets. The bucket count is a small multiple of the number of shuffle partitions.
    """
    counts = rows.groupBy(*keys).agg(
        F.sum(ROW_COUNT if ROW_COUNT in rows.columns else lit(1)).alias("_n")
    )
    row_fraction = try_divide("_n", counts.agg(F.sum("_n")).scalar())
    num_salts = ceil(row_fraction * get_bucket_count(rows.sparkSession)).cast("int")
    return (
        counts.select(*keys, num_salts.alias("_pieces"))
        .filter("_pieces > 1")
        .hint("rebalance")
    )


@contextmanager
def _cached_merge_join(
    rows: DataFrame, on: list[str], partitions: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    cached = rows.repartition(partitions, *on).sortWithinPartitions(on).persist()
    try:
        yield lambda lookup_df: cached.join(lookup_df.hint("merge"), on)
    finally:
        cached.unpersist()


def _find_missing_keys(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    row_keys = rows.select(key).distinct()
    lookup_keys = lookup_df.select(key).distinct()
    return materialize(
        row_keys.join(lookup_keys, key, "left_anti").hint("rebalance"), "absent-keys"
    )


def _with_salt(
    rows: DataFrame, hot_keys_df: DataFrame, keys: Sequence[str], salt_expr: str
) -> DataFrame:
    salt_counts = hot_keys_df.selectExpr(
        *(f"{key} AS _hot_{key}" for key in keys), "_pieces"
    )
    join_condition = expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    joined = rows.join(broadcast(salt_counts), join_condition, "left").fillna(
        1, ["_pieces"]
    )
    return joined.select(*rows.columns, expr(f"{salt_expr} AS _salt"))
