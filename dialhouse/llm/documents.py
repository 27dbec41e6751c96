"""Shared helpers for document DataFrames, which have at least `doc_id` and `text` columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from dialhouse.operators.lookup import bitmap_filter, fits_broadcast


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return the `text` column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def row_key() -> Column:
    """Build a join key that distinguishes documents even when their ids are null or duplicated."""
    return concat_ws(":", col("doc_id").cast("string"), xxhash64("text")).alias(
        "row_key"
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return `row_key` plus the original columns, nested in a `row` struct to avoid name collisions."""
    return docs.select(row_key(), struct("*").alias("row"))


def join_on_unique_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a unique key, which needs no skew handling. The key must have the same type on both sides.

    Broadcasts `lookup_df` if it is small enough. Otherwise, inner and semi joins pre-filter `df` with a
    broadcast bitmap of the keys, so fetching a few documents doesn't shuffle the text of the whole corpus.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), key, how)
    if how in ("inner", "left_semi"):
        df = bitmap_filter(df, lookup_df, [key])
    return df.join(lookup_df, key, how)


def filter_by_row_keys(docs: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep documents whose `row_key` is in ('left_semi') or not in ('left_anti') the materialized `keys_df`."""
    return join_on_unique_key(
        with_row_key(docs), keys_df.select("row_key"), "row_key", how
    ).select("row.*")


def aggregate_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Average the 0/1 labels into one `label` per `doc_id`, ignoring other values and null ids."""
    typed_labels = labels.select(doc_id(), col(label_col).cast("double").alias("label"))
    return (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("avg(label) AS label"))
    )
