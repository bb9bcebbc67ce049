"""Helpers for starting streaming queries and awaiting their termination."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.session import default_partitions, listing_settings, overriding
from orderlake.sources.file_streams import TriggerConfig
from orderlake.sources.location import Location

BatchHandler = Callable[[DataFrame, int], None]

_STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_SETTINGS = {
    _STATE_STORE_CONF: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_SMALL_STATE_DIVISOR = 16
_POLL_SECONDS = 0.1
_START_LOCK = threading.Lock()


def _start_query(
    writer: DataStreamWriter,
    checkpoint: Location,
    trigger: TriggerConfig,
    settings: Mapping[str, str],
) -> StreamingQuery:
    """Start a streaming query with ``settings`` applied to its cloned session."""
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    with _START_LOCK, overriding(
        checkpoint.spark, {**listing_settings(checkpoint.spark), **settings}
    ):
        return (
            writer.queryName(checkpoint.uri)
            .option("checkpointLocation", checkpoint.uri)
            .trigger(**trigger_options)
            .start()
        )


def start_file_sink(
    df: DataFrame,
    table: Location,
    checkpoint: Location,
    trigger: TriggerConfig,
    partition_columns: Iterable[str] = (),
) -> StreamingQuery:
    """Append a stateless stream to a Parquet table, exactly once, through Spark's file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", table.uri)
        .partitionBy(*partition_columns)
    )
    return _start_query(writer, checkpoint, trigger, {})


def start_foreach_batch(
    df: DataFrame,
    batch_handler: BatchHandler,
    checkpoint: Location,
    trigger: TriggerConfig,
    mode: str = "append",
    large_state: bool = False,
) -> StreamingQuery:
    """Run ``batch_handler`` on each micro-batch. It must be idempotent, as batches can be replayed.

    Set ``large_state`` for aggregations whose number of groups grows with the data.
    """
    settings = {} if mode == "append" else _state_settings(df.sparkSession, large_state)
    return _start_query(
        df.writeStream.outputMode(mode).foreachBatch(batch_handler),
        checkpoint,
        trigger,
        settings,
    )


def _state_settings(spark: SparkSession, large_state: bool) -> dict[str, str]:
    """Return the state store provider and partition count settings.

    Large state uses the session's shuffle partitions (one per core if unset) and RocksDB, unless
    the session configures a provider. Small, pre-aggregated state uses only a fraction of those
    partitions, because every state partition writes files in every micro-batch.
    """
    num_partitions = int(
        spark.conf.get(_SHUFFLE_PARTITIONS_CONF, None) or default_partitions(spark)
    )
    if not large_state:
        return {
            _SHUFFLE_PARTITIONS_CONF: str(
                max(2, num_partitions // _SMALL_STATE_DIVISOR)
            )
        }
    return {
        _SHUFFLE_PARTITIONS_CONF: str(num_partitions),
        **({} if spark.conf.get(_STATE_STORE_CONF, None) else _ROCKSDB_STATE_SETTINGS),
    }


def start_all(
    query_factories: Iterable[Callable[[], StreamingQuery]],
) -> list[StreamingQuery]:
    """Start all queries. If one fails to start, stop those already started."""
    with ExitStack() as cleanup:
        queries = []
        for start_query in query_factories:
            queries.append(start_query())
            cleanup.callback(queries[-1].stop)
        cleanup.pop_all()
    return queries


@contextmanager
def running(queries: Sequence[StreamingQuery]) -> Iterator[Sequence[StreamingQuery]]:
    """Stop the queries when the context exits, including on error."""
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with running(queries) as active:
        while active:
            active = [
                query for query in active if not query.awaitTermination(_POLL_SECONDS)
            ]
