"""Streaming validation and deduplication from bronze to silver."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.refine import (
    EVENT_KEY,
    rejected_rows,
    to_silver_rows,
    select_valid_rows,
)
from orderlake.schema import DATE_PARTITION_COLUMNS, LINE_COLUMNS
from orderlake.session import cached
from orderlake.sources.dated import DatePartitionedTable
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.streaming.first_copies import (
    deduplicate_with_counts,
    deduplicate_new_events,
    start_counted_batches,
    filter_unseen_keys,
    with_running_counts,
)
from orderlake.streaming.runner import start_file_sink, start_foreach_batch
from orderlake.streaming.sinks import AppendSink, accumulate_totals

REJECTS = "rejected_orders"
DROPPED_ROWS = "silver_dropped_rows"
DEFAULT_HORIZON = "24 hours"

_EVENT_METADATA_COLUMNS = ("event_id", "event_time")
_HAS_EVENT_METADATA = "event_id IS NOT NULL AND event_time IS NOT NULL"


def start_silver(
    lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW, withhold: Sequence[str] = ()
) -> StreamingQuery:
    """Append the first valid record of each bronze event to silver, however late it arrives.

    Columns in ``withhold``, such as ``PII_COLUMNS``, are not written and read back as null.
    """
    checkpoint = lake.checkpoint("silver")
    sink = AppendSink(lake.silver, checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if sink.handed_over is None:
            sink(
                to_silver_rows(
                    filter_unseen_keys(deduplicate_with_counts(batch_df, EVENT_KEY))
                ),
                batch_id,
            )
        else:
            # After a backfill or checkpoint loss, the first batch is a backlog, much of which may already be in silver.
            sink.add_new(
                to_silver_rows(
                    deduplicate_new_events(batch_df, sink.keys_missed_by(batch_id))
                ),
                batch_id,
            )

    return start_counted_batches(
        _read_valid_stream(lake, withhold),
        process_batch,
        checkpoint,
        trigger,
        sink.foreign_keys(),
    )


def _read_valid_stream(lake: Lake, withhold: Sequence[str]) -> DataFrame:
    return select_valid_rows(
        lake.stream_bronze(),
        [column for column in LINE_COLUMNS if column not in withhold],
    )


def start_bounded_silver(
    lake: Lake,
    watermark_delay: str = DEFAULT_HORIZON,
    trigger: TriggerConfig = AVAILABLE_NOW,
    withhold: Sequence[str] = (),
) -> StreamingQuery:
    """Like ``start_silver``, but expire deduplication state after ``watermark_delay`` of event time.

    This bounds the state size. The trade-off is that events are keyed by both id and event time, and
    rows that lack either or arrive behind the watermark are dropped. Monitor their counts in the
    ``silver_dropped_rows`` report: one producer's clock running far ahead makes all other rows late.
    """
    checkpoint = lake.checkpoint("bounded_silver")
    sink = AppendSink(
        DatePartitionedTable(
            lake.silver.root, lake.silver.schema, _EVENT_METADATA_COLUMNS
        ),
        checkpoint,
    )
    update_metrics = accumulate_totals(lake.report(DROPPED_ROWS))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_with_counts(batch_df, _EVENT_METADATA_COLUMNS)
        ) as deduplicated_df:
            sink(to_silver_rows(filter_unseen_keys(deduplicated_df)), batch_id)
            update_metrics(_count_dedup_outcomes(deduplicated_df), batch_id)

    valid_df = _read_valid_stream(lake, withhold)
    keys_df = (
        valid_df.select(*_EVENT_METADATA_COLUMNS)
        .union(sink.foreign_keys())
        .filter(_HAS_EVENT_METADATA)
    )
    counted_df = with_running_counts(
        valid_df,
        keys_df.withWatermark("event_time", watermark_delay),
        _EVENT_METADATA_COLUMNS,
    )
    return start_foreach_batch(
        counted_df, process_batch, checkpoint, trigger, mode="update", large_state=True
    )


@dataclass(frozen=True)
class SilverConfig:
    """Silver stream settings: columns to exclude (``withhold``) and an optional watermark delay (``horizon``)."""

    withhold: Sequence[str] = ()
    horizon: str | None = None

    def start(
        self, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        if self.horizon:
            return start_bounded_silver(lake, self.horizon, trigger, self.withhold)
        return start_silver(lake, trigger, self.withhold)


def _count_dedup_outcomes(deduplicated_df: DataFrame) -> DataFrame:
    """Count a batch's valid rows by deduplication outcome. Rows behind the watermark have a null running count."""
    kept_expr = "int(copies_now <=> copies_ever)"
    count_exprs = {
        "kept_rows": kept_expr,
        "repeated_rows": f"if(copies_ever IS NULL, 0, copies_now - {kept_expr})",
        "late_rows": f"if(copies_ever IS NULL AND {_HAS_EVENT_METADATA}, copies_now, 0)",
        "unstamped_rows": f"if({_HAS_EVENT_METADATA}, 0, copies_now)",
    }
    return deduplicated_df.selectExpr(
        *(
            f"coalesce(sum({expr}), 0) AS {outcome}"
            for outcome, expr in count_exprs.items()
        )
    )


def start_rejects(lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
    """Quarantine bronze rows that fail validation, with a flag for each violated rule."""
    rejected_df = rejected_rows(lake.stream_bronze().drop(*DATE_PARTITION_COLUMNS))
    return start_file_sink(
        rejected_df, lake.quarantine(REJECTS), lake.checkpoint(REJECTS), trigger
    )
