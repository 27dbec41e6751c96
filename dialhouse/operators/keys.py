"""Surrogate keys and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, struct, xxhash64

from dialhouse.operators.frames import create_literal_df, union_all
from dialhouse.session import get_bucket_count


def add_surrogate_keys(
    members: DataFrame, surrogate_key: str, natural_keys: Sequence[str]
) -> DataFrame:
    """Assign surrogate keys 1 to n to n dimension members, which must be unique on `natural_keys`.

    Members are numbered in parallel within hash buckets, and only the bucket sizes are collected
    to compute offsets. The keys don't depend on row order or partitioning, so recomputing them
    after an executor failure gives the same result.
    """
    spark = members.sparkSession
    num_buckets = get_bucket_count(spark)
    bucketed = members.withColumn(
        "_bucket", pmod(xxhash64(*natural_keys), lit(num_buckets))
    )
    bucket_sizes = dict(bucketed.groupBy("_bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(num_buckets - 1)), initial=0
    )
    offsets_df = create_literal_df(
        spark, [{"_bucket": bucket, "_before": n} for bucket, n in enumerate(offsets)]
    )
    row_number = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(*natural_keys)
    )
    return bucketed.join(broadcast(offsets_df), "_bucket").select(
        (col("_before") + row_number).cast("int").alias(surrogate_key), *members.columns
    )


def find_new_members(
    current: DataFrame,
    incoming: DataFrame,
    surrogate_key: str,
    natural_keys: Sequence[str],
) -> DataFrame:
    """Return the incoming members missing from `current`, with surrogate keys continuing from its maximum.

    The `natural_keys` columns are compared with null-safe equality.
    """
    existing_keys = current.selectExpr(
        *(f"{column} AS known_{column}" for column in natural_keys)
    )
    join_condition = expr(
        " AND ".join(f"{column} <=> known_{column}" for column in natural_keys)
    )
    new_members = add_surrogate_keys(
        incoming.join(existing_keys, join_condition, "left_anti"),
        surrogate_key,
        natural_keys,
    )
    max_key = current.selectExpr(f"coalesce(max({surrogate_key}), 0)").scalar()
    return new_members.withColumn(surrogate_key, col(surrogate_key) + max_key)


def upsert(
    current: DataFrame, incoming: DataFrame, surrogate_key: str, natural_key: str
) -> DataFrame:
    """Upsert `incoming`, which must have one row per natural key, into `current` (SCD Type 1).

    A matched row overwrites every attribute of its member, even with null. An unmatched row is inserted.
    Existing members keep their surrogate keys, and those absent from `incoming` are unchanged.
    """
    unchanged = current.join(incoming.select(natural_key), natural_key, "left_anti")
    updated = current.select(surrogate_key, natural_key).join(incoming, natural_key)
    inserted = find_new_members(current, incoming, surrogate_key, [natural_key])
    return union_all([unchanged, updated, inserted]).select(current.columns)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order_by` values. Nulls rank lowest.

    Ties are broken by the remaining columns. Using an aggregate rather than a window lets Spark
    partially aggregate hot keys before the shuffle.
    """
    other_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_columns)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)
