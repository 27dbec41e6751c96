"""Write streams to a store with exactly-once micro-batch processing.

Rows can arrive months late and none may be dropped, so a watermark could never evict state. Jobs
therefore keep their state in tables rather than on the executors. State tables are partitioned by month
and sorted by day, and each batch pushes a filter on its days down to the scan to read only affected data.
Batches append to the state tables, whose partitions are compacted once they exceed `MAX_WRITES` writes.

Master tables passed as `Feeds` are loaded once, so a job only picks up changes to them after a restart.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dialhouse.plans.catalog import update_catalog
from dialhouse.plans.stored_marts import get_month_keys
from dialhouse.schema import INPUT_TABLES
from dialhouse.sources.files import Folder
from dialhouse.sources.scratch import scratch_scope
from dialhouse.sources.store import Store, StoredTable, Transaction

MAX_BATCH_BYTES = 64 * 1024**3
MAX_WRITES = 16


class CheckpointMismatchError(RuntimeError):
    """A job's checkpoint is inconsistent with the batches committed to its store."""


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    table: str,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files of an input table as they land in a folder or its subfolders."""
    return (
        spark.readStream.schema(INPUT_TABLES[table].ddl)
        .options(maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True)
        .parquet(landing_dir)
    )


def start_job(
    name: str,
    stream: DataFrame,
    store: Store,
    apply_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    changes_warehouse: bool = False,
) -> StreamingQuery:
    """Apply each micro-batch of a stream to a store, resuming from the named job's checkpoint.

    With a trigger `interval` such as '1 minute' the job keeps running; without one it processes the
    available data and stops. The batch id is committed atomically with the batch's writes, so a batch
    replayed after a crash is skipped. Batch ids are specific to a checkpoint, so one that is missing,
    behind or ahead of the store raises `CheckpointMismatchError` before any data is read.
    Each batch blocks until no other writer holds the store's lease.
    """
    progress_key = f"streams/{name}"
    checkpoint = Folder(store.spark, store.root.child(f"_streams/{name}"))
    _verify_checkpoint(checkpoint, store.snapshot().marks.get(progress_key))
    blocking_store = Store(store.spark, store.root.path, wait_seconds=math.inf)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(), blocking_store.transaction() as transaction:
            fingerprint = _fingerprint_batch(checkpoint, batch_id)
            if transaction.marks.get(progress_key) != fingerprint:
                apply_batch(transaction, batch_df)
                transaction.marks[progress_key] = fingerprint
        if changes_warehouse:
            update_catalog(store.snapshot())

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint.path)
        .trigger(**trigger)
        .start()
    )


def replace_rows(
    transaction: Transaction, table: StoredTable, keys_df: DataFrame, rows: DataFrame
) -> None:
    """Delete the rows matching `keys_df` and insert `rows`, rewriting only the keys' month partitions."""
    if month_keys := get_month_keys(keys_df):
        unchanged_df = transaction.read(table, month_keys).join(
            keys_df, keys_df.columns, "left_anti"
        )
        transaction.replace_partitions(
            table, unchanged_df.unionByName(rows), month_keys
        )
    transaction.create(table)


def append_and_compact(
    transaction: Transaction,
    table: StoredTable,
    rows: DataFrame,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Append rows to a table, then use `merge` to compact partitions with more than `MAX_WRITES` writes."""
    transaction.append(table, rows)
    transaction.compact(table, MAX_WRITES, merge)


def _fingerprint_batch(checkpoint: Folder, batch_id: int) -> dict[str, int | str]:
    """Return the batch id and a hash of its offset log entry, which records its offsets and start time."""
    offset_log_entry = (
        checkpoint.read_text(f"offsets/{batch_id}")
        if checkpoint.has(f"offsets/{batch_id}")
        else ""
    )
    return {
        "batch": batch_id,
        "offsets": hashlib.sha256(offset_log_entry.encode()).hexdigest(),
    }


def _verify_checkpoint(checkpoint: Folder, last_applied: dict | None) -> None:
    batch_id = last_applied["batch"] if last_applied else -1
    if last_applied and _fingerprint_batch(checkpoint, batch_id) != last_applied:
        reason = f"doesn't know batch {batch_id}, which the store has applied"
    elif any(int(name) > batch_id for name in checkpoint.names("commits/[0-9]*")):
        reason = "has finished batches that the store lacks"
    else:
        return
    raise CheckpointMismatchError(
        f"{checkpoint.path} {reason}. Restore both from one backup, or run the job into a new store."
    )
