"""Streaming reads from file sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader

from orderlake.sources.location import Location


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and rate limits for a streaming query.

    Without an ``interval``, the query processes all available data and stops. With one, such as ``"1 minute"``,
    it runs until stopped. The rate limits split a backlog into micro-batches without affecting results.
    ``messages_per_batch`` applies to Kafka, in offset order. ``files_per_batch`` applies to exports and
    silver. Folder topics and bronze are never rate limited: their file order differs from message order,
    so splitting by file would change which duplicate of an event arrives first.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    messages_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()

# Copied files may keep an old modification time, and by default Spark ignores files older than a week.
_MAX_FILE_AGE = "36500d"


def read_file_stream(
    reader: DataStreamReader, source: Location, trigger: TriggerConfig
) -> DataFrame:
    """Stream from ``source``, either a single file or a directory, which is created if missing."""
    reader = reader.option("maxFileAge", _MAX_FILE_AGE)
    if trigger.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
    if source.is_file():
        # Spark only accepts a single file as a streaming source when it is given as a glob pattern.
        parent, separator, file_name = source.uri.rpartition("/")
        return reader.load(f"{parent}{separator}{{{file_name}}}")
    if not source.exists():
        source.make_folder()
    return reader.load(source.uri)


def read_parquet_stream(
    source: Location, schema: str, trigger: TriggerConfig, **options: str
) -> DataFrame:
    """Stream a Parquet table with an explicit schema."""
    return read_file_stream(
        source.spark.readStream.format("parquet").schema(schema).options(**options),
        source,
        trigger,
    )
