"""Versioned Parquet tables with atomic multi-table transactions.

Every write goes to a new folder, and a versioned manifest lists the folders that make up each
table. Readers use the latest manifest, so a job that fails midway commits nothing and is safe
to rerun. Files are never overwritten, and only `plans.retention` deletes them::

    <root>/_manifests/0000000002.json
    <root>/fact_usage/write=w3f9c.../month_key=202401/part-....parquet
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, monotonically_increasing_id
from pyspark.sql.types import StructType

from dialhouse.operators.frames import create_empty_df
from dialhouse.sources.files import Folder
from dialhouse.sources.lease import ConcurrentWriteError, sole_writer
from dialhouse.sources.scratch import create_scratch_folder


@dataclass(frozen=True)
class StoredTable:
    """The schema and physical layout of a stored table.

    `serial` names a bigint surrogate key column. On write, its nulls are filled with unique keys
    greater than all previous ones.
    """

    name: str
    ddl: str
    partition_by: str | None = None
    sort_by: tuple[str, ...] = ()
    serial: str | None = None


class MissingTableError(LookupError):
    """The requested table does not exist in the store."""


class Snapshot:
    """A view of all tables in a store at one version. `marks` holds job progress metadata."""

    def __init__(
        self, spark: SparkSession, root: Folder, version: int, manifest: dict[str, Any]
    ):
        self.spark = spark
        self.version = version
        self.marks: dict[str, Any] = manifest["marks"]
        self.root = root
        self._tables: dict[str, dict[str, Any]] = manifest["tables"]

    @property
    def table_names(self) -> list[str]:
        return sorted(self._tables)

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table by name, using the schema and layout recorded in the manifest."""
        return self.read(self.describe(name))

    def describe(self, name: str) -> StoredTable:
        if name not in self._tables:
            raise MissingTableError(f"There is no table {name} in {self.root.path}")
        layout = self._tables[name]["layout"]
        return StoredTable(**{**layout, "sort_by": tuple(layout["sort_by"])})

    def read(
        self, table: StoredTable, partitions: Iterable[Any] | None = None
    ) -> DataFrame:
        """Read a table, optionally pruned to `partitions`. A table that was never written is empty."""
        folders = self.folders(table)
        if partitions is not None:
            partition_values = {str(value) for value in partitions}
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._read_folders(table, folders)

    def folders(self, table: StoredTable) -> list[str]:
        """Return the table's data folders, oldest first, relative to the table's base path."""
        return self._tables.get(table.name, {}).get("folders", [])

    def partitions(self, table: StoredTable) -> list[str]:
        """Return the values of the table's non-empty partitions as sorted strings."""
        return _list_partition_values(self.folders(table))

    def manifest(self) -> str:
        return json.dumps({"tables": self._tables, "marks": self.marks}, sort_keys=True)

    def _read_folders(self, table: StoredTable, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table.ddl)
        base_path = self.root.child(table.name)
        reader = self.spark.read.schema(table.ddl).option("basePath", base_path)
        return reader.load(
            [f"{base_path}/{folder}" for folder in folders], "parquet"
        ).drop("write")


class Transaction(Snapshot):
    """A writable snapshot that reads its own writes. Different tables may be written concurrently.

    Input columns are matched to the table schema by name, and missing columns are filled with null.
    """

    def drop(self, table: StoredTable) -> None:
        """Drop a table if it exists. Its files are retained for earlier snapshots."""
        self._tables.pop(table.name, None)

    def create(self, table: StoredTable) -> None:
        """Create an empty table if it does not exist."""
        self._tables.setdefault(table.name, _empty_manifest_entry(table))

    def replace(self, table: StoredTable, rows: DataFrame) -> None:
        """Overwrite the whole table with `rows`. Surrogate keys restart from 1."""
        new_folders = self._write(table, rows, first_key=1)
        self._tables[table.name] = _empty_manifest_entry(table) | {
            "folders": new_folders
        }

    def append(self, table: StoredTable, rows: DataFrame) -> list[str]:
        """Append rows without rewriting existing data. Returns the partitions written."""
        new_folders = self._write(
            table, rows, first_key=self._settle_last_key(table) + 1
        )
        self._swap_folders(table, (), new_folders)
        return _list_partition_values(new_folders)

    def replace_partitions(
        self, table: StoredTable, rows: DataFrame, partitions: Iterable[Any] = ()
    ) -> list[str]:
        """Overwrite the partitions present in `rows`, and truncate any others listed in `partitions`.

        Returns the partitions written.
        """
        new_folders = self._write(
            table, rows, first_key=self._settle_last_key(table) + 1
        )
        self._swap_folders(
            table,
            {*map(str, partitions), *_list_partition_values(new_folders)},
            new_folders,
        )
        return _list_partition_values(new_folders)

    def compact(
        self,
        table: StoredTable,
        max_writes: int = 1,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Compact the partitions that span more than `max_writes` writes, applying `merge` if given."""
        write_counts = Counter(map(_parse_partition_value, self.folders(table)))
        if fragmented_partitions := {
            partition for partition, count in write_counts.items() if count > max_writes
        }:
            self._settle_last_key(table)
            rows = self.read(table, fragmented_partitions)
            rows = merge(rows) if merge else rows
            rows = rows if table.partition_by else rows.hint("rebalance")
            self._swap_folders(
                table, fragmented_partitions, self._write(table, rows, first_key=None)
            )

    def _write(
        self, table: StoredTable, rows: DataFrame, first_key: int | None
    ) -> list[str]:
        partition_columns = [table.partition_by] if table.partition_by else []
        rows = rows.to(StructType.fromDDL(table.ddl))
        if partition_columns:
            # Rebalancing splits skewed partitions and coalesces small ones into evenly sized files.
            rows = rows.hint("rebalance", *partition_columns)
            rows = rows.sortWithinPartitions(*partition_columns, *table.sort_by)
        if table.serial and first_key:
            # Generate keys after the last shuffle so that task retries can't cause key collisions.
            generated_key = monotonically_increasing_id() + first_key
            rows = rows.withColumn(table.serial, coalesce(table.serial, generated_key))
        write_folder = self.root.new_name(f"{table.name}/write=w").removeprefix(
            f"{table.name}/"
        )
        rows.write.partitionBy(partition_columns).parquet(
            self.root.child(f"{table.name}/{write_folder}")
        )
        if not partition_columns:
            return [write_folder]
        partition_folders = self.root.names(
            f"{table.name}/{write_folder}/{table.partition_by}=*"
        )
        return [f"{write_folder}/{name}" for name in partition_folders]

    def _settle_last_key(self, table: StoredTable) -> int:
        """Update and return the surrogate key high-water mark. Only the latest write has to be scanned."""
        self.create(table)
        entry = self._tables[table.name]
        folders = self.folders(table)
        if table.serial and folders:
            latest_folders = [
                folder
                for folder in folders
                if _parse_write_id(folder) == _parse_write_id(folders[-1])
            ]
            max_key = (
                self._read_folders(table, latest_folders)
                .agg(F.max(table.serial))
                .first()[0]
            )
            entry["last_key"] = max(entry["last_key"], max_key or 0)
        return entry["last_key"]

    def _swap_folders(
        self,
        table: StoredTable,
        dropped_partitions: Container[str],
        new_folders: list[str],
    ) -> None:
        retained_folders = [
            folder
            for folder in self.folders(table)
            if _parse_partition_value(folder) not in dropped_partitions
        ]
        self._tables[table.name]["folders"] = retained_folders + new_folders


class Store:
    """A folder of tables that supports concurrent readers and a single writer.

    If another writer is active, a transaction waits up to `wait_seconds` and then fails without writing.
    """

    def __init__(self, spark: SparkSession, path: str, wait_seconds: float = 0):
        self.spark = spark
        self.root = Folder(spark, path)
        self._manifests = Folder(spark, self.root.child("_manifests"))
        self._leases = Folder(spark, self.root.child("_leases"))
        self._wait_seconds = wait_seconds

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the latest commit or of the given version, isolated from later writes."""
        return Snapshot(self.spark, self.root, *self._manifest(version))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the `with` block atomically, or none of them if it raises."""
        with sole_writer(self._leases, self._wait_seconds):
            transaction = Transaction(self.spark, self.root, *self._manifest())
            initial_manifest = transaction.manifest()
            yield transaction
            if transaction.manifest() == initial_manifest:
                return
            try:
                self._manifests.publish_text(
                    _manifest_name(transaction.version + 1), transaction.manifest()
                )
            except FileExistsError as error:
                raise ConcurrentWriteError(
                    f"{self.root.path} changed during the write"
                ) from error

    def _manifest(self, version: int | None = None) -> tuple[int, dict[str, Any]]:
        name = (
            self._manifests.last_name("*.json")
            if version is None
            else _manifest_name(version)
        )
        if name is None:
            return 0, {"tables": {}, "marks": {}}
        return int(name.removesuffix(".json")), json.loads(
            self._manifests.read_text(name)
        )


def open_store(spark: SparkSession, path: str | None) -> Store:
    """Open the store at `path`, or create a temporary one in a scratch folder if no path is given."""
    return Store(spark, path or create_scratch_folder(spark, "store"))


def _manifest_name(version: int) -> str:
    return f"{version:010d}.json"


def _empty_manifest_entry(table: StoredTable) -> dict[str, Any]:
    return {"layout": asdict(table), "folders": [], "last_key": 0}


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.partition("/")[2].partition("=")[2]


def _list_partition_values(folders: list[str]) -> list[str]:
    return sorted({_parse_partition_value(folder) for folder in folders} - {""})
