"""An exclusive write lock on a table directory, enforced across threads and Spark applications."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from vanelog.sources.files import hadoop_path

LEASE_SECONDS = 300.0


class UpdateInProgress(RuntimeError):
    """Another job is updating the same directory."""


@contextmanager
def update_lock(
    spark: SparkSession,
    folder: str,
    wait_seconds: float = 1.0,
    lease_seconds: float = LEASE_SECONDS,
) -> Iterator[None]:
    """Acquire the write lock on ``folder``, or raise :class:`UpdateInProgress` after ``wait_seconds``.

    A job creates a uniquely named lock file and proceeds if it then finds no other. This needs no atomic
    rename, so it also works on object stores. A heartbeat thread renews the lease; a lock file that has not been
    renewed for ``lease_seconds`` is assumed to belong to a crashed job and is ignored.
    """
    fs, lock_path = hadoop_path(spark, f"{folder}/_locks/{uuid.uuid4().hex}")
    released = threading.Event()

    def write_lock_file() -> None:
        fs.create(lock_path, True).close()

    def is_contended() -> bool:
        expiry_cutoff_ms = (
            fs.getFileStatus(lock_path).getModificationTime() - lease_seconds * 1000
        )
        return (
            sum(
                status.getModificationTime() > expiry_cutoff_ms
                for status in fs.listStatus(lock_path.getParent())
            )
            > 1
        )

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            write_lock_file()

    deadline = time.monotonic() + wait_seconds
    write_lock_file()
    while is_contended():
        fs.delete(lock_path, False)
        if time.monotonic() >= deadline:
            raise UpdateInProgress(f"another job is updating {folder}")
        time.sleep(random.uniform(0.1, 0.5))
        write_lock_file()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        released.set()
        heartbeat_thread.join()
        fs.delete(lock_path, False)
