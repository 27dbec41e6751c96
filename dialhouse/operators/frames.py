"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[dict[str, Any]], **arrow_types: str
) -> DataFrame:
    """Create a small DataFrame inlined in the query plan. Pass `arrow_types` if `rows` may be empty."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(rows), pa.schema(arrow_types) if arrow_types else None
        )
    )


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create a DataFrame with the given DDL schema that the optimizer knows is empty."""
    return spark.range(0).select().to(StructType.fromDDL(ddl)).limit(0)


def attach_scalar_columns(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    """Add the columns of a single-row DataFrame, such as a global aggregate, to every row."""
    scalars = single_row_df.selectExpr("struct(*)").scalar()
    return (
        rows.withColumn("_scalars", scalars).select("*", "_scalars.*").drop("_scalars")
    )
