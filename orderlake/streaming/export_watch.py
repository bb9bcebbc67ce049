"""Publish export files to the order topic as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.events import encode_events, add_event_metadata
from orderlake.operators.exports import inspect_files, order_lines
from orderlake.plans.publishing import quarantine_broken_lines
from orderlake.session import cached
from orderlake.sources.exports import Exports
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.topics import Topic
from orderlake.sources.versions import VersionedTable
from orderlake.streaming.runner import start_foreach_batch
from orderlake.streaming.sinks import BatchAttemptTracker, upsert_changes


def publishing_log(lake: Lake) -> VersionedTable:
    """Return the audit table with one row per received file, recording its published totals or missing headers."""
    return lake.report("publishing_log", ["file_name"])


def start_export_watch(
    exports: Exports, topic: Topic, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Publish the order lines of each new file once. Files with missing headers are logged and skipped.

    Event ids are derived from the checkpoint, file and record, so a micro-batch that is retried
    after a restart produces the same ids.
    """
    checkpoint = lake.checkpoint("export_watch")
    attempts = BatchAttemptTracker(checkpoint)
    upsert_log = upsert_changes(publishing_log(lake))

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        content = exports.content_of(batch_df)
        files_df = inspect_files(content.headers)
        quarantine_broken_lines(content, files_df, lake)
        events_df = add_event_metadata(
            order_lines(content.records, files_df), attempts.stream_id
        )
        with cached(
            encode_events(events_df, keep=("file_name", "sales"))
        ) as messages_df:
            topic.publish(messages_df, is_retry=not attempts.begin(batch_id))
            upsert_log(_build_log_entries(files_df, messages_df), batch_id)

    return start_foreach_batch(
        exports.stream(trigger), publish_batch, checkpoint, trigger
    )


def _build_log_entries(files_df: DataFrame, messages_df: DataFrame) -> DataFrame:
    file_totals_df = messages_df.groupBy("file_name").agg(
        F.count("*").alias("published_messages"),
        F.count_if(F.isnull("message_key")).alias("keyless_messages"),
        F.sum("sales").alias("total_sales"),
    )
    return (
        files_df.select("file_name", "accepted", "missing_headers")
        .join(file_totals_df, "file_name", "left")
        .fillna(0, ["published_messages", "keyless_messages"])
    )
