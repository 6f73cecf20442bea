"""Atomically published outputs.

``mode("overwrite")`` deletes the old data before the new data exists, so a failed write loses
both. Here every write goes to a new directory and is committed by a small marker file. Only then
is the previous version retired, so that a plain read of the output sees each row once.

Superseded and uncommitted versions are identified from the directories alone, so any run can clean
up after any other. A run deletes the versions written by its own process. It archives and reports
the rest for their owner to remove. Concurrent writers are rejected.
"""

import copy
import json
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import IntegerType, StructField, StructType

from perkmart.functions.columns import named
from perkmart.operators.joins import semi_join
from perkmart.operators.latest import latest_per_key
from perkmart.retry import NonRetryableError
from perkmart.sources import files
from perkmart.sources.lock import WriterLock
from perkmart.sources.names import CatalogNames
from perkmart.sources.scratch import create_small_df

PUBLISH_MARKER = "_PUBLISHED"
GRACE_SETTING = "spark.perkmart.readerGraceSeconds"
_CONTENTS = "_contents"
_BUCKET, _BUCKETS = "_bucket", 4096


@dataclass(frozen=True)
class Version:
    """A published directory and its commit metadata (``notes``), such as row counts."""

    path: str
    notes: dict


class ReclaimResult(NamedTuple):
    """Deleted versions (``freed``; no metadata if uncommitted) and remaining paths (``left``)."""

    freed: list[Version]
    left: list[str]


class IncompleteCleanupError(NonRetryableError):
    """The operation succeeded, but superseded versions remain for their owner to remove."""

    def __init__(self, operation: str, paths: Sequence[str]):
        super().__init__(
            "\n".join([f"{operation} is incomplete until these are removed:", *paths])
        )
        self.paths = list(paths)


class Output(ABC):
    """Base class managing an output's current, superseded and uncommitted versions in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._run: WriterLock | None = None

    def within(self, run_lock: WriterLock | None) -> Self:
        """Return a copy bound to a longer run, which calls :meth:`reclaim` once at its end."""
        bound_output = copy.copy(self)
        bound_output._run = run_lock
        return bound_output

    @abstractmethod
    def current(self) -> Version | None:
        """Return the latest published version, if any."""

    def publish(self, write: Callable[[str], dict]) -> Version:
        """Publish the files and metadata produced by ``write``; if it raises, nothing changes."""
        with WriterLock(self.spark, self.root) as lock:
            folder = files.OwnedFolder(self.spark, self._new_path())
            try:
                metadata = write(folder.path)
                for held_lock in filter(None, (lock, self._run)):
                    held_lock.confirm()
            except Exception:
                folder.remove()
                raise
            marker = {
                **metadata,
                _CONTENTS: files.get_content_summary(self.spark, folder.path),
            }
            files.write_note(
                self.spark, f"{folder.path}/{PUBLISH_MARKER}", json.dumps(marker)
            )
            version = Version(self._go_live(folder.path), metadata)
            if self._run is None:
                self._retire(self._stale_paths())
            return version

    def reclaim(self) -> ReclaimResult:
        """Delete or archive all superseded and uncommitted versions, whichever run wrote them."""
        deleted = []
        if self._stale_paths():
            with WriterLock(self.spark, self.root):
                deleted = self._retire(self._stale_paths())
        return ReclaimResult(deleted, self.superseded_paths())

    def superseded_paths(self) -> list[str]:
        """Return the paths of archived and stale versions that still take up storage."""
        return (
            files.find(self.spark, f"{self.root}/{files.ARCHIVE_DIR}/*")
            + self._stale_paths()
        )

    def require_one_copy(self) -> None:
        """Raise :class:`IncompleteCleanupError` if any archived or stale versions remain."""
        if remaining := self.superseded_paths():
            raise IncompleteCleanupError(f"replacing {self.root}", remaining)

    @abstractmethod
    def _new_path(self) -> str:
        """Return the path to write the next version to."""

    @abstractmethod
    def _go_live(self, path: str) -> str:
        """Expose a committed directory to readers and return its final path."""

    @abstractmethod
    def _stale_paths(self) -> list[str]:
        """Return the superseded and uncommitted paths not yet deleted or archived."""

    def _retire(self, paths: Sequence[str]) -> list[Version]:
        deleted = []
        for path in paths:
            self._let_readers_finish()
            archive_path = (
                f"{self.root}/{files.ARCHIVE_DIR}/{files.name_of(path).lstrip('_')}"
            )
            if files.exists(self.spark, archive_path):
                archive_path += f"-{uuid.uuid4().hex}"
            version, is_unmodified = self._inspect(path)
            if not is_unmodified:
                files.move(self.spark, path, archive_path)
            elif files.delete_or_archive(self.spark, path, archive_path):
                deleted.append(version)
        return deleted

    def _let_readers_finish(self) -> None:
        """Wait out the grace period for queries that started before the last publish."""
        grace = float(self.spark.conf.get(GRACE_SETTING, "0"))
        if grace and (current := self.current()):
            published = files.get_modification_time(
                self.spark, f"{current.path}/{PUBLISH_MARKER}"
            )
            time.sleep(min(max(published + grace - time.time(), 0), grace))

    def _inspect(self, path: str) -> tuple[Version, bool]:
        """Return the version at ``path`` and whether it is unmodified since it was written."""
        if not files.exists(self.spark, f"{path}/{PUBLISH_MARKER}"):
            return Version(path, {}), True
        marker = files.read_text_file(self.spark, f"{path}/{PUBLISH_MARKER}")
        meta, (count, size) = json.loads(marker), files.get_content_summary(
            self.spark, path
        )
        return Version(path, meta), meta.pop(_CONTENTS, None) == [
            count - 1,
            size - len(marker),
        ]

    def _version(self, path: str) -> Version:
        metadata = json.loads(
            files.read_text_file(self.spark, f"{path}/{PUBLISH_MARKER}")
        )
        metadata.pop(_CONTENTS, None)
        return Version(path, metadata)


class FixedFolder(Output):
    """An output published at the stable path ``<root>/current`` for external consumers."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.path = f"{root}/current"
        self._previous = f"{root}/_previous"

    def current(self) -> Version | None:
        """Return the latest published version, even if a writer died during the directory swap."""
        for path in (self.path, self._previous):
            if files.exists(self.spark, f"{path}/{PUBLISH_MARKER}"):
                return self._version(path)
        return None

    def _new_path(self) -> str:
        return f"{self.root}/_draft-{uuid.uuid4().hex}"

    def _go_live(self, path: str) -> str:
        if files.exists(self.spark, self.path):
            self._retire(files.find(self.spark, self._previous))
            files.move(self.spark, self.path, self._previous)
        files.move(self.spark, path, self.path)
        return self.path

    def _stale_paths(self) -> list[str]:
        replaced = files.exists(self.spark, self.path) and files.find(
            self.spark, self._previous
        )
        return files.find(self.spark, f"{self.root}/_draft-*") + (replaced or [])


class VersionedFolder(Output):
    """A series of ``version=N`` directories, of which only the committed ones are visible."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.names = CatalogNames(spark, root)
        self._pattern = f"{root}/version={'[0-9]' * 9}"

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        published = self._published()
        return self._version(published[-1]) if published else None

    def live_paths(self) -> list[str]:
        """Return the directories that make up the current snapshot, oldest first."""
        published = self._published()
        metadata = self._version(published[-1]).notes if published else {}
        if "earlier" not in metadata:
            return published[-metadata.get("parts", 1) :]
        parent = published[-1].rpartition("/")[0]
        return [*(f"{parent}/{name}" for name in metadata["earlier"]), published[-1]]

    def _published(self) -> list[str]:
        markers = files.find(self.spark, f"{self._pattern}/{PUBLISH_MARKER}")
        return [marker.removesuffix(f"/{PUBLISH_MARKER}") for marker in markers]

    def _new_path(self) -> str:
        existing_paths = files.find(self.spark, self._pattern)
        next_version = (
            int(existing_paths[-1].rpartition("=")[2]) + 1 if existing_paths else 1
        )
        return f"{self.root}/version={next_version:09d}"

    def _go_live(self, path: str) -> str:
        self.names.switch(path)
        return path

    def _stale_paths(self) -> list[str]:
        return sorted(
            set(files.find(self.spark, self._pattern)).difference(self.live_paths())
        )

    def _retire(self, paths: Sequence[str]) -> list[Version]:
        if paths and self.names.recorded():
            # A writer may have been killed between writing its marker and updating the catalog.
            if current := self.current():
                self.names.switch(current.path)
            paths = [path for path in paths if not self.names.hold(path)]
        return super()._retire(paths)


class StoredTable(VersionedFolder):
    """A Parquet table that starts empty and supports full overwrites and batch appends.

    With ``keys``, a row supersedes earlier rows with the same key (merge-on-read), so an upsert
    writes only changed rows. A write whose ``batch_id`` is not greater than the last one is
    skipped, which makes batch replays idempotent. With ``found_by``, files are sorted by a hash
    bucket of that column, so that selective lookups skip most Parquet pages.
    """

    # Compact the newest parts once a read would have to open more than this many.
    MAX_PARTS = 16

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
        found_by: str | None = None,
    ):
        super().__init__(spark, root)
        declared_schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        )
        self.schema = declared_schema.toNullable()
        self.keys = list(keys)
        self.found_by = found_by

    def _bucket(self) -> Column:
        value = col(self.found_by).cast(self.schema[self.found_by].dataType)
        return pmod(F.hash(value), lit(_BUCKETS))

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered by a null-safe semi join with ``keys``.

        The filter runs before the parts are merged, so a small batch avoids a large shuffle.
        """
        return self._read_parts(self.live_paths(), keys)

    def read_batch(self, batch_id: int) -> DataFrame | None:
        """Read the rows a batch added, or return None unless the latest part is just that batch."""
        current = self.current()
        if current is None or current.notes.get("added") != batch_id:
            return None
        return self._read_parts([current.path])

    def _read_parts(
        self, paths: Sequence[str], keys: DataFrame | None = None
    ) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        file_schema = StructType([*self.schema, StructField(_BUCKET, IntegerType())])
        rows = (
            self.spark.read.schema(file_schema)
            .option("basePath", self.root)
            .parquet(*paths)
        )
        if keys is not None and self.found_by in keys.columns:
            buckets = [
                str(row[0]) for row in keys.select(self._bucket()).distinct().collect()
            ]
            # Above this threshold every page contains a matching bucket, so none can be skipped.
            if len(buckets) < _BUCKETS // 2:
                rows = rows.filter(
                    f"{_BUCKET} is null or {_BUCKET} in ({', '.join(buckets) or -1})"
                )
        rows = rows.drop(_BUCKET)
        if keys is not None:
            rows = semi_join(rows, keys, keys.columns, nulls_match=True)
        if self.keys and len(paths) > 1:
            rows = latest_per_key(rows, self.keys, ["version"])
        return rows.select(*map(named, self.schema.names))

    def register(self, name: str) -> None:
        """Register the table in the shared catalog as ``name``, which stays valid on reload."""
        with WriterLock(self.spark, self.root):
            current = self.current()
            self.names.register(name, self.schema, current and current.path)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, is already committed."""
        current = self.current()
        last_batch_id = current.notes.get("batch_id") if current else None
        return last_batch_id is not None and batch_id <= last_batch_id

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        if batch_id is None or not self.has_batch(batch_id):
            self._write(rows, batch_id=batch_id)

    def derive(self, rows: DataFrame, edition: int) -> None:
        """Overwrite the table with ``rows`` unless it was built from source version ``edition``."""
        current = self.current()
        if current is None or current.notes.get("edition") != edition:
            self._write(rows, edition=edition)

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``; in a keyed table they must have distinct keys and are upserted."""
        if batch_id is not None and self.has_batch(batch_id):
            return
        if self.names.recorded():
            raise ValueError(
                f"{self.root} has a name in a catalog, so it can only be replaced"
            )
        base_paths = self.live_paths()
        self._write(rows, base_paths, batch_id=batch_id, added=batch_id)
        if len(base_paths) >= self.MAX_PARTS:
            self._merge_small_parts(batch_id)

    def _merge_small_parts(self, batch_id: int | None) -> None:
        """Compact the parts, skipping leading ones that are larger than all later ones combined.

        This limits write amplification: a row is rewritten only into a part of twice the size, so
        most of the table is rarely rewritten.
        """
        paths, start = self.live_paths(), 0
        sizes = [files.get_content_summary(self.spark, path)[1] for path in paths]
        while start < len(paths) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._write(self._read_parts(paths[start:]), paths[:start], batch_id=batch_id)

    def _write(
        self, rows: DataFrame, base_paths: Sequence[str] = (), **metadata
    ) -> None:
        """Publish a snapshot consisting of the parts in ``base_paths`` followed by ``rows``."""
        metadata["earlier"] = list(map(files.name_of, base_paths))

        def write_part(path: str) -> dict:
            df = rows.to(self.schema)
            if self.found_by:
                df = df.withColumn(_BUCKET, self._bucket()).sortWithinPartitions(
                    _BUCKET
                )
            df.write.mode("append").parquet(path)
            return metadata

        self.publish(write_part)
