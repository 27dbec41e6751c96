"""Storage layout of the star schema and its auxiliary tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame

from dialhouse.schema import FEED_RECORDS, STAR_TABLES, Dimension, Fact, Table
from dialhouse.sources.store import MissingTableError, Snapshot, StoredTable
from dialhouse.warehouse.view_sql import build_table_sql

# Schema for delivered records that aren't valid CSV for their feed, stored as received.
INVALID_RECORDS_DDL = f"{FEED_RECORDS.ddl}, reason string, column_name string"

# Extra columns stored with each fact table: the ID of the source record, which is null after a
# full load, and the partition column.
STORAGE_COLUMNS = {"record_id": "bigint", "month_key": "int"}


def stored(table: Table) -> StoredTable:
    """Return the storage definition of a star schema table.

    Facts are partitioned by month and sorted by day and subscriber or cell.
    """
    if not isinstance(table, Fact):
        return StoredTable(table.name, table.ddl)
    storage_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in STORAGE_COLUMNS.items()
    )
    return StoredTable(
        table.name,
        f"{table.ddl}, {storage_ddl}",
        partition_by="month_key",
        sort_by=("date_key", table.required_dimensions[0].key),
        serial=table.key,
    )


def rejected_rows(fact: Fact) -> StoredTable:
    """Return a fact's quarantine table, which holds complete rejected feed rows and their reject reasons."""
    ddl = f"{fact.feed.ddl}, record_id bigint, reason string"
    return StoredTable(f"rejected_{fact.feed.name}", ddl)


def released_rows(fact: Fact) -> StoredTable:
    """Return the log table of events that were released from quarantine and loaded into the fact."""
    return StoredTable(
        f"released_{fact.feed.name}", f"{fact.feed.ddl}, record_id bigint"
    )


def applied_records_table(fact: Fact) -> StoredTable:
    """Return the table of delivered record IDs that any job has loaded into the fact or quarantined."""
    ddl = "record_id bigint, delivered_on date"
    return StoredTable(
        f"applied_{fact.feed.name}",
        ddl,
        partition_by="delivered_on",
        sort_by=("record_id",),
    )


def deliveries_metadata_key(dimension: Dimension) -> str:
    """Return the store metadata key for the fingerprints of the deliveries applied to a dimension."""
    return f"deliveries/{dimension.feed.name}"


def invalid_records_table(feed: Table) -> StoredTable:
    """Return the quarantine table for a feed's delivered records that failed parsing."""
    return StoredTable(
        f"invalid_{feed.name}", INVALID_RECORDS_DDL, partition_by="delivered_on"
    )


def delivery_log_table(dimension: Dimension) -> StoredTable:
    """Return the log table of a dimension's attributes per delivery and code, with conflicts flagged."""
    ddl = f"{dimension.feed.ddl}, conflicting boolean, delivered_on date"
    return StoredTable(
        f"delivered_{dimension.feed.name}", ddl, partition_by="delivered_on"
    )


def has_star_schema(snapshot: Snapshot) -> bool:
    """Return whether the snapshot contains all twelve star schema tables."""
    return {table.name for table in STAR_TABLES} <= set(snapshot.table_names)


def require_star_schema(snapshot: Snapshot) -> None:
    if not has_star_schema(snapshot):
        raise MissingTableError(
            f"There is no warehouse in {snapshot.root.path}; load one first"
        )


class Star:
    """Access to a snapshot's twelve star schema tables by name, with only their declared columns.

    Each table is opened on first access and reused, so it does not reflect later writes.
    """

    def __init__(self, snapshot: Snapshot):
        self.snapshot = snapshot
        self._open = cache(snapshot.__getitem__)

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_storage_columns(name).drop(*STORAGE_COLUMNS)

    def published(self, table: Table) -> DataFrame:
        """Return the table's published view, in which date filters prune a fact's month partitions."""
        query = build_table_sql(
            table, "{rows}", self.snapshot.partitions(stored(table))
        )
        return self.snapshot.spark.sql(
            query, rows=self.with_storage_columns(table.name)
        )

    def with_storage_columns(self, name: str) -> DataFrame:
        """Return the table with its storage columns. Filtering a fact on month_key prunes partitions."""
        return self._open(name)
