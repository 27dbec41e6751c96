"""The geography dimension and the five dimensions keyed by a business code."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from dialhouse.functions.labels import clean_location_columns, is_non_empty
from dialhouse.operators.frames import union_all
from dialhouse.operators.keys import find_new_members, add_surrogate_keys, upsert
from dialhouse.operators.lookup import lookup_join
from dialhouse.schema import DIM_GEO, LOCATION_FIELDS, Dimension, Table

LOCATION_COLUMNS = [field.name for field in LOCATION_FIELDS]


def get_distinct_locations(tables: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct locations in the tables. Country is required; empty strings count as null."""
    locations = union_all(table.select(LOCATION_COLUMNS) for table in tables)
    return (
        locations.filter(is_non_empty("country"))
        .withColumns(clean_location_columns())
        .distinct()
    )


def build_dim_geo(tables: Iterable[DataFrame]) -> DataFrame:
    """Build the geography dimension by assigning a surrogate key to each distinct location."""
    return add_surrogate_keys(
        get_distinct_locations(tables), DIM_GEO.key, LOCATION_COLUMNS
    )


def find_new_locations(dim_geo: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Return the rows to insert for locations that appear in the tables but not in dim_geo."""
    return find_new_members(
        dim_geo, get_distinct_locations(tables), DIM_GEO.key, LOCATION_COLUMNS
    )


def build_dimension(
    dimension: Dimension, master_df: DataFrame, dim_geo: DataFrame
) -> DataFrame:
    """Build a dimension from its master feed, dropping exact duplicates and rows without a code."""
    deduplicated_df = (
        master_df.select(dimension.feed.columns)
        .filter(is_non_empty(dimension.code))
        .distinct()
    )
    keyed_df = add_surrogate_keys(deduplicated_df, dimension.key, [dimension.code])
    return _with_geo_key(dimension, keyed_df, dim_geo, master_df).select(
        dimension.columns
    )


def upsert_dimension(
    dimension: Dimension,
    current_df: DataFrame,
    incoming_df: DataFrame,
    dim_geo: DataFrame,
) -> DataFrame:
    """Return the dimension with the incoming feed rows upserted. Expects one incoming row per code."""
    updates_df = _with_geo_key(dimension, incoming_df, dim_geo, incoming_df)
    return upsert(
        current_df,
        updates_df.select(dimension.columns[1:]),
        dimension.key,
        dimension.code,
    )


def deduplicate_deliveries(deliveries: DataFrame, feed: Table) -> DataFrame:
    """Deduplicate delivered master rows to one per delivered_on and non-empty code.

    Exact duplicates are collapsed. If a delivery has differing rows for a code, the correct one is
    ambiguous, so the code is flagged as `conflicting` and must not be applied.
    """
    attributes = struct(*feed.columns[1:])
    return (
        deliveries.filter(is_non_empty(feed.key))
        .groupBy("delivered_on", feed.key)
        .agg(F.min(attributes).alias("least"), F.max(attributes).alias("greatest"))
        .selectExpr(
            "delivered_on", feed.key, "greatest.*", "least <> greatest AS conflicting"
        )
    )


def with_location_names(members: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Replace a dimension's geo_key with country, region and city, preserving column order."""
    geo_key_index = members.columns.index(DIM_GEO.key)
    columns = [
        *members.columns[:geo_key_index],
        *LOCATION_COLUMNS,
        *members.columns[geo_key_index + 1 :],
    ]
    return lookup_join(members, dim_geo, DIM_GEO.key, "left").select(columns)


def _with_geo_key(
    dimension: Dimension, df: DataFrame, dim_geo: DataFrame, keys_from: DataFrame
) -> DataFrame:
    if not dimension.has_place:
        return df
    df, locations, keys_from = (
        table.fillna("", ["region", "city"]) for table in (df, dim_geo, keys_from)
    )
    return lookup_join(df, locations, LOCATION_COLUMNS, "left", keys_from)
