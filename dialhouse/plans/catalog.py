"""Persistent catalog views of the warehouse, for applications that do not use this library."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dialhouse.operators.frames import union_all
from dialhouse.schema import STAR_TABLES, Table
from dialhouse.session import run_concurrently
from dialhouse.sources.store import Snapshot, Store
from dialhouse.warehouse.layout import require_star_schema, stored
from dialhouse.warehouse.view_sql import MART_SQL, build_table_sql

PUBLISHED_NAMES = (*(table.name for table in STAR_TABLES), *MART_SQL)

_DATABASES_METADATA_KEY = "catalog/databases"


def register_in_catalog(store: Store, database: str) -> None:
    """Create permanent views for the twelve tables and three marts in a database, and keep them up to date.

    The database is recorded in the store's metadata, and every job that modifies the warehouse finishes
    by pointing the views at the new files. Other objects in the database are unaffected.
    """
    with store.transaction() as transaction:
        require_star_schema(transaction)
        _create_views(transaction, database)
        transaction.marks[_DATABASES_METADATA_KEY] = sorted(
            {*transaction.marks.get(_DATABASES_METADATA_KEY, ()), database}
        )


def update_catalog(snapshot: Snapshot) -> None:
    """Point the views of every registered database at a published snapshot.

    Each view is replaced atomically, but the update is not atomic across views.
    """
    for database in snapshot.marks.get(_DATABASES_METADATA_KEY, ()):
        _create_views(snapshot, database)


def count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    """Return the object_name and row_count of each published view in a registered database."""
    return union_all(
        spark.sql(
            f"SELECT '{name}' AS object_name, count(*) AS row_count FROM {_quote_identifier(database)}.{name}"
        )
        for name in PUBLISHED_NAMES
    )


def _create_views(snapshot: Snapshot, database: str) -> None:
    spark = snapshot.spark
    db = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
    table_queries = {
        table.name: build_table_sql(
            table,
            _published_table_sql(snapshot, table),
            snapshot.partitions(stored(table)),
        )
        for table in STAR_TABLES
    }
    for queries in (
        table_queries,
        {name: query.format(db=db) for name, query in MART_SQL.items()},
    ):
        statements = (
            f"CREATE OR REPLACE VIEW {db}.{name} AS {query}"
            for name, query in queries.items()
        )
        run_concurrently(
            spark, (partial(spark.sql, statement) for statement in statements)
        )


def _published_table_sql(snapshot: Snapshot, table: Table) -> str:
    """Build a subquery that unions the table's write directories, each filtered to its published month partitions."""
    months_by_write_dir = defaultdict(list)
    for folder in snapshot.folders(stored(table)):
        write_dir, *month = folder.split("/month_key=")
        months_by_write_dir[write_dir] += month
    selects = [
        f"SELECT * FROM parquet.{_quote_identifier(f'{snapshot.root.uri}/{table.name}/{write_dir}')}"
        + (f" WHERE month_key IN ({', '.join(months)})" if months else "")
        for write_dir, months in months_by_write_dir.items()
    ]
    null_columns = ", ".join(
        f"CAST(NULL AS {field.type}) AS {field.name}" for field in table.fields
    )
    return f"({' UNION ALL '.join(selects) or f'SELECT {null_columns} LIMIT 0'})"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
