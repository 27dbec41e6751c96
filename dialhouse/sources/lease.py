"""Lease-based single-writer locking for file systems without native locks."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from dialhouse.sources.files import Folder

LEASE_SECONDS = 60.0
_RENEWALS_PER_LEASE = 12


class ConcurrentWriteError(RuntimeError):
    """Another job is writing to the store or committed first. None of this job's writes were committed."""


@contextmanager
def sole_writer(leases: Folder, wait_seconds: float = 0) -> Iterator[None]:
    """Hold an exclusive lease on a folder during a `with` block, or raise before entering it.

    A writer creates a lease file, proceeds only if no other unexpired lease exists, and renews its lease
    with a heartbeat. It waits up to `wait_seconds` for an active writer. If a killed writer left a stale
    lease, it waits for that lease to expire, which takes at most `LEASE_SECONDS` and needs no cleanup.
    """
    lease_name = _acquire_lease(leases, time.monotonic() + wait_seconds)
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / _RENEWALS_PER_LEASE):
            leases.write_text(lease_name, "")

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        leases.remove_own(lease_name)


def _acquire_lease(leases: Folder, deadline: float) -> str:
    initial_mtimes: dict[str, float] = {}
    while True:
        lease_name = leases.new_name("lease-")
        leases.write_text(lease_name, "")
        mtimes = leases.modified("lease-*")
        now = mtimes.pop(lease_name)
        competing_leases = {
            name: mtime for name, mtime in mtimes.items() if now - mtime < LEASE_SECONDS
        }
        if not competing_leases:
            return lease_name
        leases.remove_own(lease_name)
        initial_mtimes = competing_leases | initial_mtimes
        has_active_writer = any(
            leases.is_own(name) or mtime > initial_mtimes[name]
            for name, mtime in competing_leases.items()
        )
        if has_active_writer and time.monotonic() >= deadline:
            raise ConcurrentWriteError(
                f"Another job is writing; its lease is in {leases.path}"
            )
        time.sleep(random.uniform(0.1, 0.5))
