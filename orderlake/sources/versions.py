"""Versioned storage with atomic commits, so readers never see a partial write.

Nothing is overwritten. Each write goes to a new directory and is committed by creating an empty marker
file. This needs no atomic rename, so it also works on object stores::

    <root>/_version-0000000007-full-12-3f9c01ab/   data files
    <root>/_commits/0000000007-full-12-3f9c01ab    commit marker, written last

Parquet readers ignore names that start with an underscore, so reading a root directly fails instead of mixing
versions. Such readers use a served copy at a stable path. Each root supports only one writer at a time.
"""

import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_join, last_per_key
from orderlake.sources.location import Location
from orderlake.sources.serving import RETIRED_PREFIX, ServedFolder

FULL = "full"
CHANGES = "changes"
RETENTION_SECONDS = 3600.0
COMPACT_AFTER_CHANGES = 50

# Up to this size, copying a version's files is cheaper than rewriting them with a Spark job.
_COPY_BYTES = 16 * 1024 * 1024


class Version(NamedTuple):
    """A commit, whose name encodes the version number, kind, optional batch id and a random token."""

    name: str

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def kind(self) -> str:
        return self.name.split("-")[1]

    @property
    def batch_id(self) -> int | None:
        raw_batch_id = self.name.split("-")[2]
        return int(raw_batch_id) if raw_batch_id.isdigit() else None


class VersionLog:
    """The commit log for the version directories under a root.

    A full version supersedes all earlier versions. Superseded versions written by this instance are deleted
    after ``retention_seconds``, giving active readers time to finish. Other versions are never deleted.
    """

    def __init__(self, root: Location, retention_seconds: float = RETENTION_SECONDS):
        self.root = root
        self.retention_seconds = retention_seconds
        self._own_current: list[Version] = []
        self._own_superseded: list[tuple[float, Version]] = []

    def folder(self, version: Version) -> Location:
        return self.root / f"_version-{version.name}"

    def marker(self, version: Version) -> Location:
        return self.root / "_commits" / version.name

    def current(self) -> list[Version]:
        """Return the latest full version and all subsequent deltas, oldest first."""
        return self._history()[1]

    def superseded(self) -> list[Version]:
        """Return the versions that new reads no longer use."""
        return self._history()[0]

    def _history(self) -> tuple[list[Version], list[Version]]:
        versions = [Version(name) for name in (self.root / "_commits").names()]
        base_index = max(
            (index for index, version in enumerate(versions) if version.kind == FULL),
            default=0,
        )
        return versions[:base_index], versions[base_index:]

    def commit(
        self,
        write: Callable[[str], None],
        kind: str = FULL,
        batch_id: int | None = None,
    ) -> Version:
        """Call ``write`` with the URI of a new version directory, then create its commit marker."""
        number = max((version.number for version in self.current()), default=0) + 1
        version = Version(
            f"{number:010d}-{kind}-{'x' if batch_id is None else batch_id}-{uuid.uuid4().hex[:8]}"
        )
        write(self.folder(version).uri)
        self.marker(version).mark()
        if kind == FULL:
            self._own_superseded += [
                (time.monotonic(), old_version) for old_version in self._own_current
            ]
            self._own_current = []
        self._own_current.append(version)
        self._remove_own_expired()
        return version

    def _remove_own_expired(self) -> None:
        while (
            self._own_superseded
            and time.monotonic() - self._own_superseded[0][0] >= self.retention_seconds
        ):
            _, version = self._own_superseded.pop(0)
            self.marker(version).remove()
            self.folder(version).remove()


def superseded_paths(folder: Location) -> Iterator[str]:
    """Recursively yield the URIs of superseded versions, their commit markers and retired served copies."""
    names = folder.names()
    if "_commits" in names:
        version_log = VersionLog(folder)
        for version in version_log.superseded():
            yield from (
                version_log.marker(version).uri,
                version_log.folder(version).uri,
            )
        yield from (
            (folder / name).uri for name in names if name.startswith(RETIRED_PREFIX)
        )
        return
    for name in names:
        if "." not in name and not name.startswith("_"):
            yield from superseded_paths(folder / name)


class VersionedTable:
    """A versioned Parquet table that supports full replacement and, given a key, upserts.

    An upsert writes only the changed rows, which ``read`` merges with the latest full version. After
    ``fold_after`` upserts, the table is compacted into a new full version to bound the cost of reads.

    Once the table has been served at ``served_at``, or if ``always_served`` is set, every write refreshes that copy.
    Each refresh reads the whole table, even after an upsert.
    """

    def __init__(
        self,
        root: Location,
        key: Sequence[str] = (),
        fold_after: int = COMPACT_AFTER_CHANGES,
        retention_seconds: float = RETENTION_SECONDS,
        served_at: Location | None = None,
        always_served: bool = False,
    ):
        self.root = root
        self.key = tuple(key)
        self.fold_after = fold_after
        self.versions = VersionLog(root, retention_seconds)
        self.served = ServedFolder(served_at or root / "current", root)
        self._always_served = always_served

    def exists(self) -> bool:
        return bool(self.versions.current())

    def latest(self) -> Version:
        if not self.exists():
            raise FileNotFoundError(f"Nothing has been committed to {self.root.uri}")
        return self.versions.current()[-1]

    def last_batch_id(self) -> int | None:
        """Return the batch id of the latest version, if any."""
        versions = self.versions.current()
        return versions[-1].batch_id if versions else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        versions = self.versions.current()
        if not versions:
            raise FileNotFoundError(f"Nothing has been committed to {self.root.uri}")
        base, *deltas = versions
        if not deltas:
            return self.read_version(base)
        if not self.key:
            raise ValueError(
                f"{self.root.uri} has been upserted, so reading it takes its key"
            )
        base_df = self.read_version(base)
        changes_df = self.root.spark.read.schema(base_df.schema).parquet(
            *(self.versions.folder(v).uri for v in deltas)
        )
        latest_df = (
            changes_df
            if len(deltas) == 1
            else last_per_key(changes_df, self.key, F.col("_metadata.file_path"))
        )
        return null_safe_join(
            base_df, changes_df.select(*self.key), self.key, "left_anti"
        ).unionByName(latest_df)

    def read_version(self, version: Version) -> DataFrame:
        """Read the rows written by a single commit."""
        return self.root.spark.read.parquet(self.versions.folder(version).uri)

    def replace(self, df: DataFrame, batch_id: int | None = None) -> Version:
        """Replace the table's contents with ``df``."""
        version = self.versions.commit(df.write.parquet, FULL, batch_id)
        self.renew_served_copy()
        return version

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> Version:
        """Upsert ``df``, which must have unique keys."""
        if not self.key:
            raise ValueError(f"{self.root.uri} has no key to upsert by")
        prior_version_count = len(self.versions.current())
        version = self.versions.commit(
            df.write.parquet, CHANGES if prior_version_count else FULL, batch_id
        )
        if prior_version_count >= self.fold_after:
            self.replace(self.read(), batch_id)
        self.renew_served_copy()
        return version

    def serve(self) -> str:
        """Serve the current snapshot as plain Parquet at a stable path and return its URI."""
        latest = self.latest()
        folder = self.versions.folder(latest)

        def write_snapshot(target: Location) -> None:
            if latest.kind == FULL and folder.size() <= _COPY_BYTES:
                folder.copy_to(target)
            else:
                self.read().write.parquet(target.uri)

        self.served.update(latest.name, write_snapshot)
        return self.served.path.uri

    def renew_served_copy(self) -> None:
        """Refresh the served copy if serving is enabled. An interrupted run may have left it one version behind."""
        if self._always_served or self.served.label():
            self.serve()
