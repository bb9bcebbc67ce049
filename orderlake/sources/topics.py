"""The order topic, backed by either Kafka or a Parquet directory.

Both implementations accept ``event_id``, ``message_key`` and ``message_value``, and return messages with
``topic_partition``, ``topic_offset``, ``message_time``, ``message_key`` and ``message_value``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import MESSAGE_SCHEMA
from orderlake.sources.appended import AppendTable
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.location import Location
from orderlake.sources.spreading import repartition_if_small

KAFKA_SCHEME = "kafka://"

# Require acks from all in-sync replicas, retry up to five times, and batch sends for up to 10 ms.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "5", "kafka.linger.ms": "10"}


class KafkaTopic:
    """A Kafka-backed topic. Requires Spark's Kafka connector on the classpath.

    ``options``, such as ``kafka.security.protocol``, are passed through to the connector.
    """

    connector = "kafka"

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def publish(self, messages_df: DataFrame, is_retry: bool = False) -> None:
        """Publish messages. A retry resends them with the same event ids, and silver deduplicates them."""
        records_df = messages_df.selectExpr(
            "message_key AS key", "message_value AS value"
        )
        options = {**PRODUCER_OPTIONS, "topic": self.name, **self.options}
        records_df.write.format(self.connector).options(**options).mode("append").save()

    def read(self) -> DataFrame:
        """Read all messages currently retained in the topic."""
        return _as_messages(
            self.spark.read.format(self.connector)
            .options(**self._subscription())
            .load()
        )

    def stream(self, trigger: TriggerConfig) -> DataFrame:
        """Stream messages from the earliest offset, or resume from the checkpoint if one exists."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(trigger.messages_per_batch)}
            if trigger.messages_per_batch
            else {}
        )
        options = {**self._subscription(), **rate_limit}
        return _as_messages(
            self.spark.readStream.format(self.connector).options(**options).load()
        )

    def _subscription(self) -> dict[str, str]:
        # A high-volume customer skews one partition; minPartitions splits its offset range across tasks.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": min_partitions,
            **self.options,
        }


def _as_messages(records_df: DataFrame) -> DataFrame:
    return records_df.selectExpr(
        "partition AS topic_partition",
        "offset AS topic_offset",
        "timestamp AS message_time",
        "key AS message_key",
        "value AS message_value",
    )


class FolderTopic:
    """A Parquet-backed topic, for archived messages or for running without a broker."""

    def __init__(self, root: Location, partitions: int = 12):
        self.partitions = partitions
        self._table = AppendTable(
            root, f"{MESSAGE_SCHEMA}, event_id string", ["event_id"]
        )

    def publish(self, messages_df: DataFrame, is_retry: bool = False) -> None:
        """Append messages. A retry appends only events that are not already stored.

        Messages with the same key go to the same partition. Offsets increase across calls but are not contiguous.
        """
        next_offset = 0
        if self._table.has_files():
            next_offset = (
                self._table.read()
                .selectExpr("coalesce(max(topic_offset) + 1, 0)")
                .first()[0]
            )
        partition_hash = F.hash(
            F.coalesce("message_key", F.col("event_id").cast("binary"))
        )
        records_df = messages_df.select(
            F.pmod(partition_hash, F.lit(self.partitions)).alias("topic_partition"),
            (F.monotonically_increasing_id() + next_offset).alias("topic_offset"),
            F.current_timestamp().alias("message_time"),
            "message_key",
            "message_value",
            "event_id",
        )
        (self._table.append_missing if is_retry else self._table.append)(
            records_df, writer="publisher"
        )

    def read(self) -> DataFrame:
        """Read all messages currently stored in the directory."""
        stored_df = self._table.read()
        return self._for_parsing(stored_df, stored_df)

    def stream(self, trigger: TriggerConfig) -> DataFrame:
        """Stream messages from the beginning, or resume from the checkpoint if one exists."""
        messages_df = self._table.stream(AVAILABLE_NOW)
        # Skip repartitioning for long-running streams: the current directory size does not predict batch sizes.
        return (
            messages_df.drop("event_id")
            if trigger.interval
            else self._for_parsing(messages_df, self._table.read())
        )

    def _for_parsing(self, messages_df: DataFrame, stored_df: DataFrame) -> DataFrame:
        shuffle_key = ("topic_partition", "topic_offset")
        return repartition_if_small(
            messages_df.drop("event_id"),
            shuffle_key,
            self._table.root,
            stored_df.inputFiles(),
        )


Topic = KafkaTopic | FolderTopic


def open_topic(
    spark: SparkSession, uri: str, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other path."""
    if not uri.startswith(KAFKA_SCHEME):
        return FolderTopic(Location(spark, uri))
    servers, _, name = uri.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, not {uri}")
    return KafkaTopic(spark, servers, name, options)
