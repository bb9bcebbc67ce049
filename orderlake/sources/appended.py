"""Append-only Parquet tables with unique keys.

Files are never modified or deleted once visible, so the directory can be used as a streaming source.
An interrupted write is recovered by appending the missing keys, never by rolling back.

A table has one writer at a time. Each change of writer starts a new *epoch*. File names are prefixed
with their epoch, so a glob filter can select the files added after any given epoch.
"""

import secrets
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_anti_join
from orderlake.sources.file_streams import TriggerConfig, read_parquet_stream
from orderlake.sources.location import Location

# Writers with this name prefix are compactions and add no new rows.
COMPACTION_PREFIX = "compaction-"


def _epoch_name(epoch: int) -> str:
    return f"E{epoch:06d}"


def epoch_from_path(path: Column) -> Column:
    """Extract the epoch from a file path, or null for externally written files."""
    return F.regexp_extract(path, r"/E(\d{6})-[^/]*$", 1).try_cast("int")


def files_after(epoch: int) -> dict[str, str]:
    """Return reader options that skip files from ``epoch`` and earlier. Externally written files are always included."""
    if not epoch:
        return {}
    name = _epoch_name(epoch)
    later_epoch_globs = (f"{name[:i]}[!0-{name[i]}]*" for i in range(1, len(name)))
    return {"pathGlobFilter": "{[!E]*," + ",".join(later_epoch_globs) + "}"}


class AppendTable:
    """An append-only Parquet table with an explicit schema and a unique key."""

    def __init__(self, root: Location, schema: str, key: Sequence[str]):
        self.root = root
        self.schema = schema
        self.key = tuple(key)

    def read(self) -> DataFrame:
        """Return a snapshot of the table, unaffected by later appends. It is empty before the first write."""
        return self._appended_after(0)

    def read_after(self, epoch: int) -> DataFrame:
        """Read all rows added after ``epoch``. May include other rows that file pruning cannot exclude."""
        return self._appended_after(epoch)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read at least the partitions that could contain the rows in ``df``."""
        return self.read()

    def stream(self, trigger: TriggerConfig) -> DataFrame:
        """Stream each existing and newly appended row once."""
        return read_parquet_stream(self.root, self.schema, trigger)

    def append(self, df: DataFrame, writer: str | None = None) -> None:
        """Append rows whose keys the caller guarantees are new. Streams pass their name as ``writer``."""
        self._write(df, self._enter(writer or uuid.uuid4().hex))

    def append_missing(self, df: DataFrame, writer: str | None = None) -> None:
        """Append rows whose keys are not yet in the table. Idempotent and safe to retry after a failure."""
        self.append(
            null_safe_anti_join(df, self.read(), self.key) if self.has_files() else df,
            writer,
        )

    def epochs(self) -> dict[int, str]:
        """Return a mapping of epoch number to writer name. Epochs start at 1."""
        markers = (name.partition("-") for name in (self.root / "_epochs").names())
        return {int(epoch.removeprefix("E")): writer for epoch, _, writer in markers}

    def has_files(self) -> bool:
        return any(not name.startswith(("_", ".")) for name in self.root.names())

    def _appended_after(self, epoch: int) -> DataFrame:
        paths = [self.root.uri] if self.root.exists() else []
        return (
            self.root.spark.read.schema(self.schema)
            .options(**files_after(epoch))
            .parquet(*paths)
        )

    def _enter(self, writer: str) -> int:
        """Return the current epoch, starting a new one if the writer has changed."""
        epochs = self.epochs()
        epoch = max(epochs, default=0)
        if epochs.get(epoch) != writer:
            epoch += 1
            (self.root / "_epochs" / f"{_epoch_name(epoch)}-{writer}").mark()
        return epoch

    def _write(
        self, df: DataFrame, epoch: int, partition_columns: Sequence[str] = ()
    ) -> None:
        options = {
            "mapreduce.output.basename": _epoch_name(epoch),
            # Hadoop's committer publishes everything in the attempt's staging directory. A random
            # attempt ID prevents this write from committing task files left by a crashed write.
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31),
        }
        df.write.options(**options).partitionBy(*partition_columns).mode(
            "append"
        ).parquet(self.root.uri)
