"""A lease-based writer lock for a folder, on any file system with list-after-write consistency.

A writer creates a claim in the folder, then checks for competing claims. If two writers race, at
least one sees the other and aborts, so no atomic operation is needed. A heartbeat renews the claim
while its writer is running. A claim with no heartbeat for a full lease is revoked, so a crashed
writer blocks others only briefly, and a stalled writer can no longer publish.
"""

import logging
import threading
import time
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from perkmart.retry import NonRetryableError, short_error_message
from perkmart.sources import files

log = logging.getLogger(__name__)

LEASE_SETTING = "spark.perkmart.writerLeaseSeconds"
DEFAULT_LEASE_SECONDS = 30
_RENEWALS_PER_LEASE = 15

# Claims held by this process, which are known to be active without waiting for a heartbeat.
_held: set[str] = set()


class LockHeldError(NonRetryableError):
    """Raised when another writer holds the folder's lock, or this writer has lost it."""


class WriterLock:
    """A lock context manager. Entering raises :class:`LockHeldError` if another writer holds it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._lease = float(spark.conf.get(LEASE_SETTING, str(DEFAULT_LEASE_SECONDS)))
        # Encode the lease duration in the name so other writers honor it regardless of their config.
        self._name = f"_writer-{uuid.uuid4().hex}-{self._lease}"
        self._released = threading.Event()
        self._renewer = threading.Thread(target=self._keep_alive, daemon=True)

    def __enter__(self) -> "WriterLock":
        self._claim = files.OwnedFolder(self.spark, f"{self.root}/{self._name}")
        _held.add(self._name)
        try:
            self._renew()
            for heartbeat_path in files.find(
                self.spark, f"{self.root}/_writer-*/alive"
            ):
                if self._name not in heartbeat_path:
                    self._outlast(heartbeat_path.removesuffix("/alive"))
        except BaseException:
            self._withdraw()
            raise
        self._renewer.start()
        return self

    def __exit__(self, *_) -> None:
        self._released.set()
        self._renewer.join()
        self._withdraw()

    def confirm(self) -> None:
        """Raise unless the lock is still held. Call this immediately before committing a change."""
        if self._released.is_set() or files.exists(
            self.spark, f"{self._claim.path}/revoked"
        ):
            raise LockHeldError(f"this writer no longer holds {self.root}")

    def _withdraw(self) -> None:
        _held.discard(self._name)
        self._claim.remove()

    def _renew(self) -> None:
        files.overwrite_text_file(self.spark, f"{self._claim.path}/alive")

    def _keep_alive(self) -> None:
        while not self._released.wait(self._lease / _RENEWALS_PER_LEASE):
            try:
                self._renew()
            except Py4JError as error:
                log.warning(
                    "could not renew the lock on %s: %s",
                    self.root,
                    short_error_message(error),
                )

    def _outlast(self, other_claim: str) -> None:
        """Wait for a competing claim to be released or expire; raise if its writer is active."""
        lease = float(other_claim.rpartition("-")[2])
        initial_heartbeat = files.get_modification_time(
            self.spark, f"{other_claim}/alive"
        )
        while not files.exists(self.spark, f"{other_claim}/revoked"):
            last_heartbeat = files.get_modification_time(
                self.spark, f"{other_claim}/alive"
            )
            if last_heartbeat is None:
                return
            if (
                last_heartbeat != initial_heartbeat
                or files.name_of(other_claim) in _held
            ):
                raise LockHeldError(f"another writer is at work in {self.root}")
            # Both timestamps come from the file system, so clock skew between hosts is harmless.
            self._renew()
            if (
                files.get_modification_time(self.spark, f"{self._claim.path}/alive")
                - last_heartbeat
                > lease
            ):
                files.overwrite_text_file(self.spark, f"{other_claim}/revoked")
            else:
                time.sleep(min(lease, self._lease) / _RENEWALS_PER_LEASE / 2)
