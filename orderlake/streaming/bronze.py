"""Streaming ingestion from the order topic into bronze."""

from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.events import bronze_rows
from orderlake.operators.topic_health import dead_letters
from orderlake.schema import DATE_PARTITION_COLUMNS
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.topics import Topic
from orderlake.streaming.runner import start_file_sink

DEAD_LETTERS = "dead_letters"


def start_bronze(
    topic: Topic, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Append one typed row per message to bronze, partitioned by event date.

    No shuffle is needed because nearly all events in a micro-batch were published on the same day.
    """
    bronze_df = bronze_rows(topic.stream(trigger))
    return start_file_sink(
        bronze_df,
        lake.bronze,
        lake.checkpoint("bronze"),
        trigger,
        DATE_PARTITION_COLUMNS,
    )


def start_dead_letters(
    topic: Topic, lake: Lake, trigger: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Quarantine messages that cannot be parsed into an identifiable event, preserving their raw bytes."""
    dead_letters_df = dead_letters(topic.stream(trigger))
    return start_file_sink(
        dead_letters_df,
        lake.quarantine(DEAD_LETTERS),
        lake.checkpoint(DEAD_LETTERS),
        trigger,
    )
