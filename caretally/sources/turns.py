"""A lease-based lock that serializes writes to a folder across applications.

A writer creates a lease file in the folder, then checks for other leases. If two writers race, at
least one sees the other and backs off, so the lock needs no atomic rename and also works on object
stores. A lease is renewed while its writer is alive and expires if the writer dies.
"""

from __future__ import annotations

import logging
import random
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from caretally.sources import folders

log = logging.getLogger(__name__)

LEASE_TIMEOUT_SETTING = "spark.caretally.writerLapseSeconds"
LEASE_TIMEOUT_SECONDS = 300

_LEASE_PREFIX = "_writer-"
_RENEWALS_PER_TIMEOUT = 10
_MAX_BACKOFF_SECONDS = 2.0

_held_leases: ContextVar[Mapping[str, _Lease]] = ContextVar("tickets by folder")


class LeaseExpiredError(RuntimeError):
    """The lease was not renewed in time, so another writer may have acquired the lock."""


class _Lease:
    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._name = f"{_LEASE_PREFIX}{uuid.uuid4().hex}"
        self._lapse = float(
            spark.conf.get(LEASE_TIMEOUT_SETTING, str(LEASE_TIMEOUT_SECONDS))
        )
        self._file_system, self._location = folders.resolve(
            spark, f"{folder}/{self._name}"
        )
        self._valid_until = 0.0

    def _write(self) -> float:
        """Write the lease file and return its expiry time."""
        started_at = time.time()
        self._file_system.create(self._location, True).close()
        return started_at + self._lapse

    def _is_alone(self) -> bool:
        """Check that no other lease is active, using the file system's clock to avoid clock skew."""
        mtimes = folders.get_modification_times(
            self._spark, self._folder, f"{_LEASE_PREFIX}*"
        )
        now = mtimes.pop(self._name)
        return all(now - mtime > self._lapse for mtime in mtimes.values())

    def is_valid(self) -> bool:
        return time.time() < self._valid_until

    def wait_for_turn(self) -> None:
        self._valid_until = self._write()
        while not self._is_alone():
            self.withdraw()
            log.info("Waiting for another writer in %s", self._folder)
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))
            self._valid_until = self._write()

    def renew_until(self, stop_event: threading.Event) -> None:
        while (
            not stop_event.wait(self._lapse / _RENEWALS_PER_TIMEOUT) and self.is_valid()
        ):
            try:
                new_expiry = self._write()
                if self.is_valid():
                    self._valid_until = new_expiry
            except Py4JJavaError as error:
                log.warning("Could not renew the ticket in %s: %s", self._folder, error)

    def withdraw(self) -> None:
        self._file_system.delete(self._location, False)


@contextmanager
def turn(spark: SparkSession, folder: str) -> Iterator[None]:
    """Wait for the folder's exclusive write lock and hold it for the duration of the block.

    The lock is reentrant. A nested block raises :class:`LeaseExpiredError` if the lease has expired.
    """
    leases = _held_leases.get({})
    if folder in leases:
        if not leases[folder].is_valid():
            raise LeaseExpiredError(
                f"The turn to write to {folder} has lapsed; run the job again"
            )
        yield
        return
    lease = _Lease(spark, folder)
    stop_event = threading.Event()
    renewal_thread = threading.Thread(
        target=lease.renew_until, args=[stop_event], daemon=True
    )
    token = _held_leases.set({**leases, folder: lease})
    try:
        lease.wait_for_turn()
        renewal_thread.start()
        yield
    finally:
        _held_leases.reset(token)
        stop_event.set()
        if renewal_thread.is_alive():
            renewal_thread.join()
        lease.withdraw()
