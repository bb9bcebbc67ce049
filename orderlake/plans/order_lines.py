"""Maintain one current row per order line, so a republished line is updated rather than double-counted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.keyed import split_by_key_uniqueness
from orderlake.operators.refine import LINE_KEY, get_latest_order_lines, recency_order
from orderlake.schema import LINE_COLUMNS
from orderlake.session import materialize
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.ranged import RangedTable
from orderlake.streaming.runner import start_foreach_batch

_HAS_LINE_KEY = "order_item_id IS NOT NULL"


def overwrite_order_lines(events: DataFrame, table: RangedTable) -> None:
    """Overwrite the table with the latest event for each order line."""
    lines = events.select(*LINE_COLUMNS).filter(_HAS_LINE_KEY)
    unique_lines, conflicting_lines = split_by_key_uniqueness(lines, LINE_KEY, lines)
    table.replace(
        unique_lines.unionByName(get_latest_order_lines(conflicting_lines)).withColumn(
            "outcome", F.lit("unchanged")
        )
    )


def upsert_order_lines(events: DataFrame, table: RangedTable) -> None:
    """Upsert cleaned events into the order lines table, recording the ``outcome`` on each changed row.

    Only the affected id ranges are read, pruned to three columns. An event must be newer than the
    stored one, so stale events and reruns have no effect. The events are materialized because the
    range lookup, key conflict detection and the write all reuse them.
    A new line with a single event skips the comparison and is shuffled only once, into its range partition.
    """
    lines = materialize(events.select(*LINE_COLUMNS).filter(_HAS_LINE_KEY))
    existing_lines = table.read_around(lines)
    unique_lines, conflicting_lines = split_by_key_uniqueness(
        lines, LINE_KEY, lines, existing_lines
    )
    latest_lines = get_latest_order_lines(conflicting_lines)
    stored_versions = existing_lines.select(*LINE_KEY, recency_order().alias("stored"))
    newer_lines = latest_lines.join(stored_versions, list(LINE_KEY), "left").filter(
        F.isnull("stored") | (recency_order() > F.col("stored"))
    )
    changes = newer_lines.selectExpr(
        *LINE_COLUMNS, "if(stored IS NULL, 'inserted', 'updated') AS outcome"
    )
    table.upsert(
        unique_lines.withColumn("outcome", F.lit("inserted")).unionByName(changes)
    )


def start_order_line_upserts(
    lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Start a stream that upserts each silver micro-batch into the lake's order lines table."""
    checkpoint = lake.checkpoint("order_lines")
    events = lake.silver.stream(trigger, checkpoint)
    return start_foreach_batch(
        events,
        lambda batch, _: upsert_order_lines(batch, lake.order_lines),
        checkpoint,
        trigger,
    )
