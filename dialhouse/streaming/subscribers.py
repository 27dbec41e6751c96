"""Streaming upserts of subscriber changes. See `start_job` for `interval` and checkpoint recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dialhouse.functions.labels import is_non_empty
from dialhouse.operators.keys import latest_per_key
from dialhouse.schema import SUBSCRIBER_UPDATES, SUBSCRIBERS
from dialhouse.sources.feeds import Feeds
from dialhouse.sources.store import Snapshot, Store, StoredTable, Transaction
from dialhouse.streaming.runner import append_and_compact, start_job

# Each row has the delivered_on and update_id of its source update, or nulls if it was never updated.
SUBSCRIBER_BASE = StoredTable("subscriber_base", SUBSCRIBER_UPDATES.ddl)
SUBSCRIBER_CHANGES = StoredTable("subscriber_changes", SUBSCRIBER_UPDATES.ddl)
_BASE_ROW_COUNT_METADATA_KEY = "rows/subscriber_base"


def start_subscriber_upsert(
    updates: DataFrame,
    masters: Feeds,
    store: Store,
    merge_share: float = 0.1,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert updates into the tables read by `current_subscribers`, initialized from the master table.

    The update with the latest delivered_on is kept regardless of arrival order, with ties broken by the
    highest update_id. Batches only append to the changes table, which is merged into the base table once
    it exceeds `merge_share` of the base row count. This keeps the amortized write cost per update constant.
    """

    def overwrite_base(transaction: Transaction, subscribers: DataFrame) -> None:
        transaction.replace(SUBSCRIBER_BASE, subscribers)
        transaction.drop(SUBSCRIBER_CHANGES)
        transaction.marks[_BASE_ROW_COUNT_METADATA_KEY] = transaction.read(
            SUBSCRIBER_BASE
        ).count()

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        append_and_compact(
            transaction,
            SUBSCRIBER_CHANGES,
            _get_latest_updates(batch_df),
            _get_latest_updates,
        )
        if (
            transaction.read(SUBSCRIBER_CHANGES).count()
            > merge_share * transaction.marks[_BASE_ROW_COUNT_METADATA_KEY]
        ):
            overwrite_base(transaction, _merge_base_and_changes(transaction))

    if _BASE_ROW_COUNT_METADATA_KEY not in store.snapshot().marks:
        with store.transaction() as transaction:
            overwrite_base(
                transaction, masters.members("subscribers", *SUBSCRIBERS.columns[1:])
            )
    return start_job(
        "subscriber_upsert",
        updates.filter(is_non_empty("subscriber_id")),
        store,
        upsert_batch,
        interval,
    )


def current_subscribers(snapshot: Snapshot) -> DataFrame:
    """Return the current row for each subscriber, with the update_id of the last applied update, if any."""
    return _merge_base_and_changes(snapshot).select(
        "subscriber_id", "update_id", *SUBSCRIBERS.columns[1:]
    )


def _get_latest_updates(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, ["subscriber_id"], ["delivered_on", "update_id"])


def _merge_base_and_changes(snapshot: Snapshot) -> DataFrame:
    base_df = snapshot.read(SUBSCRIBER_BASE)
    changes_df = snapshot.read(SUBSCRIBER_CHANGES)
    changed_keys = changes_df.select("subscriber_id")
    candidates_df = base_df.join(
        changed_keys, "subscriber_id", "left_semi"
    ).unionByName(changes_df)
    return base_df.join(changed_keys, "subscriber_id", "left_anti").unionByName(
        _get_latest_updates(candidates_df)
    )
