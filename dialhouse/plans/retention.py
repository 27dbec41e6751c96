"""Vacuum superseded and uncommitted writes from a store to reclaim storage."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dialhouse.operators.frames import create_literal_df, union_all
from dialhouse.plans.catalog import update_catalog
from dialhouse.plans.full_load import count_rows
from dialhouse.schema import STAR_TABLES
from dialhouse.sources.store import Store
from dialhouse.warehouse.layout import Star


@dataclass(frozen=True)
class CleanupReport:
    """Bytes freed per table, and the unreferenced paths skipped because another run created them."""

    freed_bytes: Counter[str]
    left: list[str]


def find_unreferenced_folders(store: Store, keep_versions: int = 0) -> list[str]:
    """Return the folders not referenced by the latest version or the `keep_versions` versions before it.

    These are entire writes that were superseded or never committed, and overwritten partitions of other
    writes. Paths are relative to the store root. Folders of in-progress writes are also included.
    """
    latest_version = store.snapshot().version
    snapshots = map(
        store.snapshot,
        range(max(latest_version - keep_versions, 1), latest_version + 1),
    )
    referenced = {
        f"{name}/{folder}"
        for snapshot in snapshots
        for name in snapshot.table_names
        for folder in snapshot.folders(snapshot.describe(name))
    }
    referenced_parents = {folder.rpartition("/")[0] for folder in referenced}

    def list_children(folder: str, pattern: str) -> list[str]:
        return [f"{folder}/{name}" for name in store.root.names(f"{folder}/{pattern}")]

    write_dirs = (
        path
        for table in store.root.names("[^_.]*")
        for path in list_children(table, "write=*")
    )
    candidates = (
        list_children(path, "*=*") if path in referenced_parents else [path]
        for path in write_dirs
    )
    return [
        folder
        for folders in candidates
        for folder in folders
        if folder not in referenced
    ]


def vacuum_store(store: Store, keep_versions: int = 1) -> CleanupReport:
    """Delete the unreferenced folders written by this application run, and report the others.

    Call this periodically from a long-running loader. Folders from earlier runs are never deleted here;
    pass those paths to the storage system's retention tools. Readers of an expired version may fail. The
    vacuum holds the store's lease, so no load runs concurrently, and it is safe to interrupt at any point.
    """
    report = CleanupReport(Counter(), [])
    with store.transaction() as transaction:
        update_catalog(transaction)
        for folder in find_unreferenced_folders(store, keep_versions):
            if store.root.is_own(folder):
                report.freed_bytes[folder.partition("/")[0]] += store.root.size(folder)
                store.root.remove_own(folder)
            else:
                report.left.append(store.root.child(folder))
    return report


def describe_storage(store: Store, report: CleanupReport) -> DataFrame:
    """Return each warehouse table's committed row_count, file_rows across all data files, and freed_bytes."""
    freed = [
        {"table_name": table.name, "freed_bytes": report.freed_bytes[table.name]}
        for table in STAR_TABLES
    ]
    metric_dfs = [
        count_rows(Star(store.snapshot())),
        create_literal_df(store.spark, freed).withColumn("file_rows", lit(0)),
    ]
    for table in STAR_TABLES:
        if store.root.has(table.name):
            reader = store.spark.read.schema(table.ddl).option(
                "recursiveFileLookup", True
            )
            file_rows = reader.parquet(
                store.root.child(table.name), pathGlobFilter="part-*.parquet"
            )
            metric_dfs.append(
                file_rows.selectExpr(
                    f"'{table.name}' AS table_name", "count(*) AS file_rows"
                )
            )
    agg_exprs = (
        expr(f"sum({name}) AS {name}")
        for name in ("row_count", "file_rows", "freed_bytes")
    )
    return union_all(metric_dfs).groupBy("table_name").agg(*agg_exprs)
