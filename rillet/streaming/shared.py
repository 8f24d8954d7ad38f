"""Named models shared by multiple streams, with a lease that allows one trainer at a time."""

from __future__ import annotations

import re
import threading
import time
from collections.abc import Sequence
from contextlib import ExitStack, suppress

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.errors import ConcurrentWriteError, TrainerBusyError
from rillet.plans.small import create_arrow_table
from rillet.sources.stream import Stream
from rillet.storage.files import FileStore
from rillet.storage.versioned import VersionedTable
from rillet.streaming.batches import Sink
from rillet.streaming.bayes import NaiveBayesTrainer

LEASE_SECONDS = 60
RENEWAL_SECONDS = 20


class Lease:
    """An exclusive, expiring lock on training a model, enforced across applications.

    Acquiring and releasing the lease are commits. In between, the owner keeps one marker file named
    after the expiry time and replaces it while the stream runs. Renewals therefore do not
    accumulate files, and a crashed application's lease expires after ``LEASE_SECONDS``.
    """

    def __init__(self, spark: SparkSession, path: str, owner: str) -> None:
        """Acquire the lease, or raise ``TrainerBusyError`` if another owner holds it."""
        self._table = VersionedTable(spark, f"{path}/lease")
        self._owner = owner
        self._marker = ExitStack()
        while True:
            self._version = self._table.version
            for lease_row in self._table.read_small(self._version):
                expires_at = max(
                    [lease_row["expires"], *map(float, self._renewals.names(""))]
                )
                if lease_row["owner"] != owner and expires_at > time.time():
                    raise TrainerBusyError(f"{lease_row['owner']} is training {path}")
            if self._commit(LEASE_SECONDS):
                break

    def hold_while_running(self, query: StreamingQuery) -> threading.Thread:
        """Renew the lease until the query terminates. Stop the query if the lease is lost."""

        def run_heartbeat() -> None:
            with suppress(StreamingQueryException):
                while not query.awaitTermination(RENEWAL_SECONDS):
                    if not self.renew():
                        query.stop()
            self.release()

        heartbeat_thread = threading.Thread(
            target=run_heartbeat, name="lease", daemon=True
        )
        heartbeat_thread.start()
        return heartbeat_thread

    def renew(self) -> bool:
        """Extend the lease from now. Return False if another owner has acquired it."""
        with self._marker.pop_all():
            self._marker.enter_context(
                self._renewals.marker(repr(time.time() + LEASE_SECONDS))
            )
        return self._table.version == self._version

    def release(self) -> None:
        with self._marker:
            self._commit(-LEASE_SECONDS)

    @property
    def _renewals(self) -> FileStore:
        return FileStore(
            self._table.spark, f"{self._table.path}/renewals/{self._version}"
        )

    def _commit(self, ttl_seconds: float) -> bool:
        """Commit the lease with the given TTL. Return False if another owner has acquired it."""
        lease_record = create_arrow_table(
            [(self._owner, time.time() + ttl_seconds)], "owner string, expires double"
        )
        try:
            self._table.replace(lease_record, parent=self._version)
        except ConcurrentWriteError:
            return False
        self._version += 1
        return True


class SharedModel(NaiveBayesTrainer):
    """A naive Bayes model stored by name in a model directory, readable at any time.

    Each stream has its own checkpoint, so batch ids from different streams do not collide.
    While one stream trains the model, all others are rejected, even from other applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        num_features: int | None = None,
        **options,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name):
            raise ValueError(f"{name!r} cannot name a model")
        super().__init__(spark, f"{folder}/{name}", num_features, **options)
        self._keeper: threading.Thread | None = None

    def start(
        self, source: Stream | DataFrame, observers: Sequence[Sink] = ()
    ) -> StreamingQuery:
        self._refuse_if_running()
        owner = f"{self.spark.sparkContext.applicationId}/{id(self.spark)}"
        lease = Lease(self.spark, self.path, owner)
        try:
            query = super().start(source, observers)
        except Exception:
            lease.release()
            raise
        self._keeper = lease.hold_while_running(query)
        return query

    def run(self, stream: Stream, observers: Sequence[Sink] = ()) -> None:
        """Train on a bounded stream and block until the lease is released."""
        self._keeper = None
        try:
            super().run(stream, observers)
        finally:
            if self._keeper:
                self._keeper.join()
