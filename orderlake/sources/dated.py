"""Append-only tables partitioned by ``year=/month=/day=``, with small-file compaction."""

import math
import uuid
from collections.abc import Collection, Iterator, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import join_lookup
from orderlake.schema import DATE_PARTITION_COLUMNS
from orderlake.session import listing_settings, materialize, overriding
from orderlake.sources.appended import (
    COMPACTION_PREFIX,
    AppendTable,
    epoch_from_path,
    files_after,
)
from orderlake.sources.file_streams import TriggerConfig, read_parquet_stream
from orderlake.sources.generations import (
    GENERATION,
    Generations,
    partition_of,
    read_partitions,
)
from orderlake.sources.location import Location
from orderlake.sources.versions import Version

TARGET_FILE_BYTES = 512 * 1024 * 1024

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNCOMPACTED = "uncompacted"

# Rebalancing splits a skewed date across several tasks. Opening a file costs more than writing a small
# one, so small date partitions are spread across all cores instead of being coalesced into one task.
_LAYOUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
}


class DatePartitionedTable(AppendTable):
    """An append-only table partitioned by date.

    Each compaction runs in its own epoch and copies rows from all earlier epochs into a generation of date partitions
    under ``_compacted``. A read takes two scans regardless of the number of compactions: one of the compacted
    partitions and one of the files from later epochs. Readers never see duplicate or missing rows.
    """

    def __init__(self, root: Location, schema: str, key: Sequence[str]):
        super().__init__(root, schema, key)
        self._compacted = Generations(root / "_compacted", DATE_PARTITION_COLUMNS)

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Return a snapshot of the table, listing only the partitions for ``days`` if given.

        A None entry in ``days`` selects rows with a null date. An externally written table without
        date partitions is always read in full.
        """
        compaction = self._last_compaction()
        epoch, compacted_dirs = (
            compaction.batch_id if compaction else 0
        ), self._compacted.folders(compaction)
        if days is None or self._has_loose_files():
            appended_df = self._appended_after(epoch)
        else:
            requested_partitions = set(map(_day_partition_path, days))
            compacted_dirs = [
                path
                for path in compacted_dirs
                if partition_of(path) in requested_partitions
            ]
            existing_partitions = [
                path
                for path in sorted(requested_partitions)
                if (self.root / path).exists()
            ]
            appended_df = read_partitions(
                self.root, existing_partitions, self.schema, **files_after(epoch)
            )
        return (
            appended_df.unionByName(
                self._compacted.scan(compacted_dirs, self.schema).drop(GENERATION)
            )
            if compacted_dirs
            else appended_df
        )

    def read_after(self, epoch: int) -> DataFrame:
        compaction = self._last_compaction()
        return (
            self.read()
            if compaction and compaction.batch_id > epoch
            else self._appended_after(epoch)
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        return self.read(
            [
                row[0]
                for row in df.select(F.make_date(*DATE_PARTITION_COLUMNS))
                .distinct()
                .collect()
            ]
        )

    def stream(
        self, trigger: TriggerConfig, checkpoint: Location | None = None
    ) -> DataFrame:
        """Stream each row once. If ``checkpoint`` is given, a new stream starts from the compacted files.

        The starting compaction is recorded in the checkpoint, so later compactions do not affect the stream.
        """
        compaction = self._starting_point(checkpoint) if checkpoint else None
        if not compaction:
            return super().stream(trigger)
        compacted_df = read_parquet_stream(
            self._compacted.root, f"{self.schema}, {GENERATION} int", trigger
        )
        history_df = compacted_df.filter(
            _partition_path_column(GENERATION, *DATE_PARTITION_COLUMNS).isin(
                self._compacted.folders(compaction)
            )
        )
        appended_df = read_parquet_stream(
            self.root, self.schema, trigger, **files_after(compaction.batch_id)
        )
        return appended_df.unionByName(history_df.drop(GENERATION))

    def files(self) -> DataFrame:
        """List the active files without opening them: ``path``, ``length``, ``generation`` and partition columns."""
        compaction = self._last_compaction()
        appended_files_df = self._listing(
            [self.root], **files_after(compaction.batch_id if compaction else 0)
        )
        compacted_dirs = [
            self._compacted.root / path for path in self._compacted.folders(compaction)
        ]
        return appended_files_df.union(self._listing(compacted_dirs))

    def has_files(self) -> bool:
        return super().has_files() or bool(self._last_compaction())

    def latest_day(self) -> date | None:
        """Return the latest partition date, using directory names only."""
        compacted_segments = (
            partition_of(path).split("/")
            for path in self._compacted.folders(self._last_compaction())
        )
        partition_values = (
            [segment.partition("=")[2] for segment in segments]
            for segments in compacted_segments
        )
        candidates = [
            tuple(map(int, day))
            for day in partition_values
            if _NULL_PARTITION not in day
        ]
        candidates.append(_find_latest_partition(self.root, DATE_PARTITION_COLUMNS))
        return max(
            (date(*date_parts) for date_parts in candidates if date_parts), default=None
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact data appended since the last compaction into as few files as ``target_bytes`` allows.

        When a partition has new data, its earlier generations are merged in only if they are small, so a few
        late-arriving rows never trigger a rewrite of a large partition. Externally written files are not compacted.
        Changes become visible only at the final commit, so an interrupted run is safe to retry. Appends that start
        during compaction get a later epoch. An append that started before it and commits during it fails the run.
        """
        last_compaction = self._last_compaction()
        last_epoch = max(self.epochs(), default=0)
        compacted_epoch = last_compaction.batch_id if last_compaction else 0
        if last_epoch == compacted_epoch:
            return
        epoch = self._enter(f"{COMPACTION_PREFIX}{uuid.uuid4().hex}")
        is_pending = epoch_from_path(F.col("path")) < epoch
        partition_sizes_df = materialize(
            self.files()
            .filter(is_pending | F.isnotnull(GENERATION))
            .groupBy(
                GENERATION,
                *DATE_PARTITION_COLUMNS,
                _partition_path_column(*DATE_PARTITION_COLUMNS).alias("day_folder"),
            )
            .agg(F.sum("length").alias("length"))
        )
        changed_partitions_df = partition_sizes_df.filter(F.isnull(GENERATION)).select(
            "day_folder"
        )
        should_rewrite = F.isnull(GENERATION) | (F.col("length") < target_bytes / 2)
        partition_sizes_df = partition_sizes_df.filter(should_rewrite).join(
            changed_partitions_df, "day_folder", "left_semi"
        )
        replaced_dirs_expr = F.collect_list(
            F.when(
                F.isnotnull(GENERATION),
                _partition_path_column(GENERATION, *DATE_PARTITION_COLUMNS),
            )
        )
        pending_bytes_expr = F.sum(F.when(F.isnull(GENERATION), F.col("length")))
        total_bytes, pending_bytes, replaced_dirs = partition_sizes_df.agg(
            F.sum("length"), pending_bytes_expr, replaced_dirs_expr
        ).first()
        if not total_bytes:
            return

        pending_df = self._appended_after(compacted_epoch).filter(
            epoch_from_path(F.col("_metadata.file_path")) < epoch
        )
        rewrite_df = pending_df.unionByName(
            self._compacted.scan(replaced_dirs, self.schema).drop(GENERATION)
        )
        shard_counts_df = materialize(
            partition_sizes_df.groupBy(*DATE_PARTITION_COLUMNS).agg(
                F.ceil(F.sum("length") / target_bytes).alias("shards")
            )
        )
        task_count = max(
            2 * math.ceil(total_bytes / target_bytes),
            self.root.spark.sparkContext.defaultParallelism,
        )
        shard = F.pmod(F.xxhash64(*self.key), "shards")
        repartitioned_df = (
            join_lookup(rewrite_df, shard_counts_df, DATE_PARTITION_COLUMNS)
            .repartition(task_count, *DATE_PARTITION_COLUMNS, shard)
            .drop("shards")
        )
        self._compacted.write(repartitioned_df, epoch)
        if (
            self.files().filter(is_pending).agg(F.sum("length")).first()[0]
            != pending_bytes
        ):
            raise RuntimeError(
                f"An append to {self.root.uri} landed during compaction. Nothing changed; run it again."
            )
        self._compacted.commit(epoch, replaced_dirs)

    def superseded(self) -> Iterator[str]:
        """Yield the appended files and compacted directories that new reads and streams no longer use."""
        if compaction := self._last_compaction():
            superseded_df = self._listing([self.root]).filter(
                epoch_from_path(F.col("path")) <= compaction.batch_id
            )
            yield from (row.path for row in superseded_df.toLocalIterator())
            yield from self._compacted.superseded()

    def _write(
        self,
        df: DataFrame,
        epoch: int,
        partition_columns: Sequence[str] = DATE_PARTITION_COLUMNS,
    ) -> None:
        with overriding(df.sparkSession, _LAYOUT_SETTINGS):
            super()._write(
                df.hint("rebalance", *partition_columns), epoch, partition_columns
            )

    def _last_compaction(self) -> Version | None:
        return None if self.root.is_file() else self._compacted.latest()

    def _has_loose_files(self) -> bool:
        return any(
            not name.startswith(("_", ".", f"{DATE_PARTITION_COLUMNS[0]}="))
            for name in self.root.names()
        )

    def _starting_point(self, checkpoint: Location) -> Version | None:
        marker_dir = checkpoint / "starts_from"
        if not marker_dir.names():
            compaction = self._last_compaction()
            (marker_dir / (compaction.name if compaction else _UNCOMPACTED)).mark()
        (name,) = marker_dir.names()
        return None if name == _UNCOMPACTED else Version(name)

    def _listing(self, directories: Sequence[Location], **options: str) -> DataFrame:
        spark = self.root.spark
        reader = (
            spark.read.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(recursiveFileLookup=True, **options)
        )
        partition_exprs = (
            f"try_cast(regexp_extract(split_part(path, '/', {segment_index}), '^{column}=(.*)') AS int) AS {column}"
            for segment_index, column in enumerate(
                (GENERATION, *DATE_PARTITION_COLUMNS), -len(DATE_PARTITION_COLUMNS) - 2
            )
        )
        with overriding(spark, listing_settings(spark)):
            files_df = reader.load(
                [directory.uri for directory in directories]
                if self.root.exists()
                else []
            )
        return files_df.selectExpr("path", "length", *partition_exprs)


def _day_partition_path(day: date | None) -> str:
    return "/".join(
        f"{column}={getattr(day, column) if day else _NULL_PARTITION}"
        for column in DATE_PARTITION_COLUMNS
    )


def _partition_path_column(*columns: str) -> Column:
    segments = (
        F.expr(f"concat('{column}=', coalesce(string({column}), '{_NULL_PARTITION}'))")
        for column in columns
    )
    return F.concat_ws("/", *segments)


def _find_latest_partition(
    base_dir: Location, columns: Sequence[str]
) -> tuple[int, ...] | None:
    if not columns:
        return ()
    values = (
        name.removeprefix(f"{columns[0]}=")
        for name in base_dir.names()
        if name.startswith(f"{columns[0]}=")
    )
    for partition_value in sorted(
        (int(value) for value in values if value.isdigit()), reverse=True
    ):
        subpartition = _find_latest_partition(
            base_dir / f"{columns[0]}={partition_value}", columns[1:]
        )
        if subpartition is not None:
            return (partition_value, *subpartition)
    return None
