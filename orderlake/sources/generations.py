"""Manifest-based storage that adds and replaces partition directories in atomic commits.

::

    <root>/generation=12/<partition dirs>/       data added by one write
    <root>/_index/                               versioned manifest of the active directories

The manifest has one line per directory, not per file.
"""

from collections.abc import Collection, Iterator, Sequence

from pyspark.sql import DataFrame

from orderlake.session import listing_settings, overriding
from orderlake.sources.location import Location
from orderlake.sources.versions import Version, VersionLog

GENERATION = "generation"

_MANIFEST_FILE = "folders.txt"


def generation_of(folder: str) -> int:
    return int(folder.partition("/")[0].removeprefix(f"{GENERATION}="))


def partition_of(folder: str) -> str:
    return folder.partition("/")[2]


def read_partitions(
    base_path: Location, folders: Sequence[str], schema: str, **options: str
) -> DataFrame:
    """Read the given partition directories under ``base_path`` without listing the others."""
    reader = base_path.spark.read.schema(schema).options(
        **options, **({"basePath": base_path.uri} if folders else {})
    )
    with overriding(base_path.spark, listing_settings(base_path.spark)):
        return reader.parquet(*((base_path / folder).uri for folder in folders))


class Generations:
    """Folders are named relative to the root, like ``generation=12/year=2024/month=1/day=7``."""

    def __init__(self, root: Location, levels: Sequence[str]):
        self.root = root
        self.levels = tuple(levels)
        self._index = VersionLog(root / "_index", retention_seconds=float("inf"))

    def latest(self) -> Version | None:
        """Return the latest commit, if any. Its ``batch_id`` is the generation it added."""
        return next(reversed(self._index.current()), None)

    def folders(self, commit: Version | None) -> list[str]:
        """Return the active directories as of ``commit``."""
        return (
            (self._index.folder(commit) / _MANIFEST_FILE).read_note().splitlines()
            if commit
            else []
        )

    def unused_number(self) -> int:
        """Return the next generation number, higher than any existing one, committed or not."""
        return 1 + max(
            map(generation_of, self.root.matches(f"{GENERATION}=*")), default=0
        )

    def scan(self, folders: Sequence[str], schema: str) -> DataFrame:
        """Read the given directories, including the ``generation`` column."""
        return read_partitions(self.root, folders, f"{schema}, {GENERATION} int")

    def write(self, df: DataFrame, generation: int) -> None:
        """Write ``df`` as a new generation, which is not visible until committed."""
        df.write.partitionBy(*self.levels).parquet(
            (self.root / f"{GENERATION}={generation}").uri
        )

    def commit(self, generation: int, replaced: Collection[str] = ()) -> None:
        """Commit a manifest that adds the generation's directories and drops the ``replaced`` ones."""
        manifest = "\n".join(
            sorted(
                {*self.folders(self.latest()), *self._stored(generation)} - {*replaced}
            )
        )
        self._index.commit(
            lambda uri: (Location(self.root.spark, uri) / _MANIFEST_FILE).write_note(
                manifest
            ),
            batch_id=generation,
        )

    def superseded(self) -> Iterator[str]:
        """Yield the URIs of directories that were replaced, or orphaned by a failed write."""
        if latest := self.latest():
            unreferenced = sorted({*self._stored("*")} - {*self.folders(latest)})
            yield from (
                (self.root / folder).uri
                for folder in unreferenced
                if generation_of(folder) <= latest.batch_id
            )

    def _stored(self, generation: int | str) -> list[str]:
        return self.root.matches(
            "/".join(
                [
                    f"{GENERATION}={generation}",
                    *(f"{column}=*" for column in self.levels),
                ]
            )
        )
