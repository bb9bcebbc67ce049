"""Idempotent ``foreachBatch`` handlers.

On restart, Spark replays the last uncommitted micro-batch, even though it may already have been
partially or fully written.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.keyed import null_safe_anti_join
from orderlake.session import cached
from orderlake.sources.appended import COMPACTION_PREFIX, AppendTable
from orderlake.sources.file_streams import AVAILABLE_NOW, read_parquet_stream
from orderlake.sources.location import Location
from orderlake.sources.versions import VersionedTable
from orderlake.streaming.runner import BatchHandler


class BatchAttemptTracker:
    """Detects replayed batches using markers in the checkpoint directory."""

    def __init__(self, checkpoint: Location):
        self._begun = checkpoint / "batches_begun"
        self._own_marker: Location | None = None
        stream_id_dir = checkpoint / "stream_id"
        if not stream_id_dir.names():
            (stream_id_dir / uuid.uuid4().hex).mark()
        self.stream_id = uuid.UUID(stream_id_dir.names()[0])

    def begin(self, batch_id: int) -> bool:
        """Record the start of a batch write and return whether this is the first attempt."""
        marker = self._begun / str(batch_id)
        if not marker.mark():
            return False
        if self._own_marker:
            self._own_marker.remove()
        self._own_marker = marker
        return True


class AppendSink:
    """Appends micro-batches from a stream that tracks the table's keys in its state.

    That state lacks the keys written by a backfill or under an earlier checkpoint. It is seeded once with just
    those keys through ``foreign_keys``, which avoids joining every batch against the table.
    """

    def __init__(self, table: AppendTable, checkpoint: Location):
        self._table = table
        self._attempts = BatchAttemptTracker(checkpoint)
        self._name = self._attempts.stream_id.hex
        self._foreign = checkpoint / "foreign_keys"
        self._in_state = checkpoint / "epochs_in_state"

        epochs = table.epochs()
        last_synced_epoch = max(map(int, self._in_state.names()), default=None)
        external_epochs = (
            epoch
            for epoch, writer in epochs.items()
            if not writer.startswith((self._name, COMPACTION_PREFIX))
        )
        first_unsynced_epoch = (
            1
            if last_synced_epoch is None
            else min(
                (epoch for epoch in external_epochs if epoch > last_synced_epoch),
                default=None,
            )
        )
        self._epoch = max(epochs, default=0)
        self.handed_over: DataFrame | None = None
        self._planned_earlier: list[str] = []
        if first_unsynced_epoch and table.has_files():
            self._planned_earlier = (checkpoint / "offsets").names()
            self.handed_over = table.read_after(first_unsynced_epoch - 1).select(
                *table.key
            )
            self.handed_over.write.mode("append").parquet(self._foreign.uri)
        else:
            (self._in_state / str(self._epoch)).mark()

    def foreign_keys(self) -> DataFrame:
        """Return a stream of the keys stored by other writers. The first new batch reads all of them."""
        return read_parquet_stream(
            self._foreign, self._table.schema, AVAILABLE_NOW
        ).select(*self._table.key)

    def keys_missed_by(self, batch_id: int) -> DataFrame:
        """Return the seed keys (``handed_over``) that the first batch does not receive from ``foreign_keys``.

        A batch planned before seeding keeps its original offsets and misses all of them. Other batches miss none.
        """
        return (
            self.handed_over
            if str(batch_id) in self._planned_earlier
            else self.handed_over.limit(0)
        )

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        # The first batch may have been planned before seeding, in which case its state lacks the seed keys.
        new_df = (
            rows
            if self.handed_over is None
            else null_safe_anti_join(rows, self.handed_over, self._table.key)
        )
        self.add_new(new_df, batch_id)

    def add_new(self, new_df: DataFrame, batch_id: int) -> None:
        """Append a batch. The caller must already have filtered out the keys in ``handed_over``."""
        table = self._table
        if self._attempts.begin(batch_id):
            table.append(new_df, self._name)
        else:
            with cached(new_df):
                table.append(
                    null_safe_anti_join(new_df, table.read_around(new_df), table.key),
                    self._name,
                )
        if self.handed_over is not None:
            (self._in_state / str(self._epoch)).mark()
            self.handed_over = None


def _is_committed(table: VersionedTable, rows: DataFrame, batch_id: int) -> bool:
    """Return whether the table already has this batch. If so, run a no-op write to update the streaming state."""
    if batch_id == 0 or table.last_batch_id() != batch_id:
        return False
    rows.write.format("noop").mode("append").save()
    table.renew_served_copy()
    return True


def upsert_changes(table: VersionedTable) -> BatchHandler:
    """Return a handler that upserts the groups emitted by an update-mode aggregation.

    Batch 0 overwrites the table, because a new checkpoint recomputes the aggregation from scratch.
    """

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        if not _is_committed(table, updates_df, batch_id):
            (table.upsert if batch_id else table.replace)(updates_df, batch_id)

    return process_batch


def accumulate_totals(
    table: VersionedTable, derived_columns: Mapping[str, str] | None = None
) -> BatchHandler:
    """Return a handler that adds each batch's partial sums to a totals table, summing all non-key columns.

    ``derived_columns`` maps extra columns, such as means, to SQL expressions over the totals. The table
    is rewritten on every batch, so its key should have low cardinality, such as hours or days.
    """

    def process_batch(sums_df: DataFrame, batch_id: int) -> None:
        if _is_committed(table, sums_df, batch_id):
            return
        if batch_id:
            sum_exprs = [
                F.sum(column).alias(column)
                for column in sums_df.columns
                if column not in table.key
            ]
            sums_df = (
                sums_df.unionByName(table.read().select(*sums_df.columns))
                .groupBy(*table.key)
                .agg(*sum_exprs)
            )
        table.replace(
            sums_df.selectExpr(
                "*",
                *(f"{sql} AS {name}" for name, sql in (derived_columns or {}).items()),
            ),
            batch_id,
        )

    return process_batch
