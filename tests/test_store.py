import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from dialhouse.plans.retention import vacuum_store, find_unreferenced_folders
from dialhouse.session import run_concurrently
from dialhouse.sources import lease
from dialhouse.sources.lease import ConcurrentWriteError
from dialhouse.sources.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_dir,
)
from dialhouse.sources.store import MissingTableError, Store, StoredTable
from tests.support import to_multiset, collect_multiset

UNPARTITIONED_TABLE = StoredTable("plain", "id bigint, note string")
EVENTS_TABLE = StoredTable(
    "events",
    "row_key bigint, id bigint, part int",
    partition_by="part",
    serial="row_key",
)


def events(spark, start, stop):
    return spark.range(start, stop).selectExpr("id", "int(id div 10) AS part")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_create_makes_empty_table_and_is_idempotent(spark, store):
    with store.transaction() as transaction:
        transaction.create(UNPARTITIONED_TABLE)
    assert store.snapshot()["plain"].dtypes == [("id", "bigint"), ("note", "string")]
    assert store.snapshot()["plain"].isEmpty()
    with store.transaction() as transaction:
        transaction.append(UNPARTITIONED_TABLE, spark.range(2))
    with store.transaction() as transaction:
        transaction.create(UNPARTITIONED_TABLE)
    reopened = Store(spark, store.root.path).snapshot()
    assert reopened.version == 2
    assert collect_multiset(reopened["plain"]) == to_multiset([(0, None), (1, None)])
    with pytest.raises(MissingTableError):
        reopened["other"]


def test_failed_transaction_commits_nothing(spark, store):
    with store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, spark.range(5))
        transaction.marks["seen"] = True
        assert ids(store.snapshot().read(UNPARTITIONED_TABLE)) == [0, 1]
        raise ZeroDivisionError
    assert ids(store.snapshot().read(UNPARTITIONED_TABLE)) == [0, 1]
    assert store.snapshot().marks == {}
    assert len(find_unreferenced_folders(store)) == 1


def test_snapshot_is_isolated_from_later_overwrites(spark, store):
    with store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, spark.range(3))
    old_snapshot = store.snapshot()
    with store.transaction() as transaction:
        transaction.replace(
            UNPARTITIONED_TABLE, old_snapshot.read(UNPARTITIONED_TABLE).filter("id > 1")
        )
    assert (
        ids(old_snapshot.read(UNPARTITIONED_TABLE)),
        ids(store.snapshot().read(UNPARTITIONED_TABLE)),
    ) == ([0, 1, 2], [2])


def test_concurrent_writer_fails_fast_or_waits_for_lease(spark, store):
    def append_with_wait():
        with Store(
            spark, store.root.path, wait_seconds=60
        ).transaction() as second_transaction:
            second_transaction.append(UNPARTITIONED_TABLE, spark.range(1, 2))

    with ThreadPoolExecutor(1) as pool, store.transaction() as first_transaction:
        with pytest.raises(ConcurrentWriteError), Store(
            spark, store.root.path
        ).transaction():
            pytest.fail("The second writer started")
        future = pool.submit(append_with_wait)
        first_transaction.append(UNPARTITIONED_TABLE, spark.range(1))
    future.result()
    assert ids(store.snapshot().read(UNPARTITIONED_TABLE)) == [0, 1]


def test_lease_of_another_process_blocks_writes_only_while_renewed(
    spark, store, monkeypatch
):
    monkeypatch.setattr(lease, "LEASE_SECONDS", 3)
    other_lease = Path(store.root.child("_leases/lease-of-another-process"))
    other_lease.parent.mkdir(parents=True)

    def create_table():
        with store.transaction() as transaction:
            transaction.create(UNPARTITIONED_TABLE)

    other_lease.touch()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(create_table)
        while not future.done():
            other_lease.touch()
            time.sleep(0.1)
    assert isinstance(future.exception(), ConcurrentWriteError)
    create_table()
    assert store.snapshot().table_names == ["plain"] and other_lease.exists()


def test_writer_with_expired_lease_fails_on_commit_conflict(spark, store, monkeypatch):
    with pytest.raises(
        ConcurrentWriteError, match="changed during"
    ), store.transaction() as slow_transaction:
        slow_transaction.replace(UNPARTITIONED_TABLE, spark.range(5))
        monkeypatch.setattr(lease, "LEASE_SECONDS", 0.05)
        with Store(
            spark, store.root.path, wait_seconds=60
        ).transaction() as fast_transaction:
            fast_transaction.replace(UNPARTITIONED_TABLE, spark.range(1))
    assert ids(store.snapshot().read(UNPARTITIONED_TABLE)) == [0]


def test_vacuum_deletes_only_unreferenced_files_written_by_current_run(spark, store):
    for start, stop in ((0, 30), (10, 12), (10, 11)):
        with store.transaction() as transaction:
            transaction.replace_partitions(EVENTS_TABLE, events(spark, start, stop))
    with pytest.raises(ConcurrentWriteError), store.transaction() as open_transaction:
        open_transaction.replace(UNPARTITIONED_TABLE, spark.range(3))
        vacuum_store(store)
    untracked_folders = [
        Path(store.root.child(name))
        for name in ("events/notes", "events/write=of-an-earlier-run")
    ]
    for folder in untracked_folders:
        folder.mkdir()
    report = vacuum_store(store, keep_versions=1)
    assert set(report.freed_bytes) == {"events", "plain"} and report.left == [
        str(untracked_folders[1])
    ]
    assert ids(store.snapshot(2).read(EVENTS_TABLE)) == [*range(12), *range(20, 30)]
    assert vacuum_store(store, keep_versions=0).freed_bytes["events"] > 0
    assert not vacuum_store(store, keep_versions=0).freed_bytes and all(
        map(Path.exists, untracked_folders)
    )
    on_disk_df = spark.read.parquet(
        store.root.child("events"), recursiveFileLookup=True
    )
    assert (
        ids(on_disk_df)
        == ids(store.snapshot().read(EVENTS_TABLE))
        == [*range(11), *range(20, 30)]
    )


def test_replace_partitions_does_not_rewrite_other_partitions(spark, store):
    with store.transaction() as transaction:
        transaction.replace(EVENTS_TABLE, events(spark, 0, 30))
    original_files = store.snapshot().read(EVENTS_TABLE, [0]).inputFiles()
    with store.transaction() as transaction:
        assert transaction.replace_partitions(
            EVENTS_TABLE, events(spark, 15, 16), [2]
        ) == ["1"]
    assert ids(store.snapshot().read(EVENTS_TABLE)) == [*range(10), 15]
    assert store.snapshot().read(EVENTS_TABLE, [0]).inputFiles() == original_files


def test_surrogate_keys_stay_unique_and_stable_across_appends_and_compaction(
    spark, store
):
    previous_keys = {}
    steps = [
        lambda transaction: transaction.replace(EVENTS_TABLE, events(spark, 0, 5)),
        lambda transaction: transaction.append(EVENTS_TABLE, events(spark, 5, 10)),
        lambda transaction: transaction.append(EVENTS_TABLE, events(spark, 10, 15)),
        lambda transaction: transaction.append(EVENTS_TABLE, events(spark, 0, 0)),
        lambda transaction: transaction.compact(EVENTS_TABLE),
        lambda transaction: transaction.append(EVENTS_TABLE, events(spark, 20, 25)),
    ]
    for step in steps:
        with store.transaction() as transaction:
            step(transaction)
        current_keys = {
            row.id: row.row_key for row in store.snapshot().read(EVENTS_TABLE).collect()
        }
        assert current_keys.items() >= previous_keys.items() and len(
            set(current_keys.values())
        ) == len(current_keys)
        previous_keys = current_keys
    assert len(previous_keys) == 20 and len(store.snapshot().folders(EVENTS_TABLE)) == 3
    with store.transaction() as transaction:
        transaction.replace(EVENTS_TABLE, events(spark, 7, 8))
    assert store.snapshot().read(EVENTS_TABLE).first().row_key == 1


def test_scratch_uses_checkpoint_dir_and_scope_removes_only_its_own_folders(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_dir = Path(create_scratch_folder(spark, "kept"))
    with scratch_scope():
        dfs = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "passing")] * 2
        )
        assert [ids(df) for df in dfs] == [[0, 1, 2]] * 2
        assert len(list(checkpoint_dir.glob("passing-*"))) == 2
    assert not list(checkpoint_dir.glob("passing-*"))
    assert unscoped_dir.exists() and unscoped_dir.parent == checkpoint_dir


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
