"""Read the raw input tables as typed DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from dialhouse.functions.labels import is_non_empty
from dialhouse.schema import INPUT_TABLES


class Feeds:
    """Input tables by name. Tables are loaded lazily, so only those a job reads have to exist."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Feeds:
        """Create feeds from existing DataFrames."""
        return cls(tables.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replace(self, **tables: DataFrame) -> Feeds:
        """Return a copy with the given tables overridden, for example by a streaming micro-batch."""
        return Feeds(lambda name: tables[name] if name in tables else self[name])

    def codes(self, master_table: str) -> DataFrame:
        """Return a master table's non-empty keys without deduplicating, which suffices for a semi join."""
        key_column = INPUT_TABLES[master_table].key
        return self[master_table].filter(is_non_empty(key_column)).select(key_column)

    def members(self, master_table: str, *attributes: str) -> DataFrame:
        """Return one row per non-empty key of a master table, assuming rows sharing a key are duplicates."""
        key_column = INPUT_TABLES[master_table].key
        return (
            self[master_table]
            .filter(is_non_empty(key_column))
            .select(key_column, *attributes)
            .distinct()
        )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read input tables from `<data_dir>/<name>.parquet`, each of which may be a file or a folder."""

    def read_table(name: str) -> DataFrame:
        return spark.read.schema(INPUT_TABLES[name].ddl).parquet(
            f"{data_dir}/{name}.parquet"
        )

    return Feeds(read_table)
