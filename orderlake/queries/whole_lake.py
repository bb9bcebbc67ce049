"""End-to-end jobs that span multiple lake layers."""

import logging
import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.summaries import CUSTOMER_SALES, GOLD_SUMMARIES, SALES_SUMMARY
from orderlake.plans import end_to_end
from orderlake.plans.publishing import publish_exports
from orderlake.plans.rebuild import reconcile
from orderlake.queries import common_sql as sql
from orderlake.queries.dataset import create_empty_lake, order_export, order_topic
from orderlake.queries.gold import stacked_summaries, read_summary
from orderlake.sources.file_streams import TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.object_store import configured_root, configure_object_store
from orderlake.sources.topics import FolderTopic, open_topic
from orderlake.streaming.bronze import start_bronze
from orderlake.streaming.gold import start_gold
from orderlake.streaming.replay import replay_batches
from orderlake.streaming.runner import running, await_all

log = logging.getLogger(__name__)

TRIAL_TOPIC_ENV_VAR = "ORDERLAKE_TRIAL_TOPIC"


def export_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the publish, bronze, silver and gold stages in order and return the daily sales summary."""
    lake = create_empty_lake(spark)
    end_to_end.exports_to_gold(order_export(spark, data_dir), lake)
    return read_summary(lake, SALES_SUMMARY)


EXPORTED_DAILY_SALES_SQL = f"""
    WITH {sql.EXPORT_LINES}, valid_lines AS (FROM export_lines WHERE {sql.IS_VALID}) {sql.daily_sales("valid_lines")}"""


def topic_to_gold_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per customer after stopping the pipeline halfway through the topic and restarting it.

    The second half arrives while all streams are stopped. A final restart finds no new data, and the
    layers are reconciled before the result is read. If a stream stopped between writing and committing
    a batch, the idempotent sinks in ``streaming.sinks`` would detect the replayed batch.
    """
    lake = create_empty_lake(spark)
    topic_dir = lake.root / "topic"
    for _ in replay_batches(
        order_topic(spark, data_dir).read(), topic_dir, F.col("topic_offset"), 2
    ):
        end_to_end.topic_to_gold(FolderTopic(topic_dir), lake)
    end_to_end.topic_to_gold(FolderTopic(topic_dir), lake)
    reconcile(lake)
    return read_summary(lake, CUSTOMER_SALES)


TOPIC_CUSTOMER_SALES_SQL = f"WITH {sql.DEDUPED_MESSAGES} {sql.customer_sales('kept')}"


def topic_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run raw messages through bronze and silver, train and save a model, and return row counts and RMSE metrics."""
    lake = create_empty_lake(spark)
    report = end_to_end.topic_to_model(order_topic(spark, data_dir), lake)
    row = (
        lake.read_bronze().count(),
        report.input_rows,
        report.usable_rows,
        report.rmse,
        report.baseline_rmse,
    )
    schema = "bronze_rows bigint, silver_rows bigint, usable_rows bigint, rmse double, baseline_rmse double"
    return spark.createDataFrame([row], schema)


def gold_live_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and read gold snapshots while all streaming queries keep running.

    Gold is read after each replayed batch. Returns the last snapshot, including its ``processed_time``.
    """
    lake = create_empty_lake(spark)
    topic_dir = lake.root / "topic"
    with running(
        end_to_end.start_layers(
            FolderTopic(topic_dir), lake, TriggerConfig(interval="250 milliseconds")
        )
    ) as queries:
        for _ in replay_batches(
            order_topic(spark, data_dir).read(), topic_dir, F.col("topic_offset"), 2
        ):
            for query in queries:
                query.processAllAvailable()
            snapshot_df = stacked_summaries(lake.read_summary)
            log.info(
                "Gold is current as of %s",
                snapshot_df.agg(F.max("processed_time")).first()[0],
            )
    return snapshot_df.selectExpr("* EXCEPT (processed_time)", "processed_time")


def broker_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports to a topic, consume it, and count messages and distinct events per partition.

    Set ``ORDERLAKE_TRIAL_TOPIC`` to ``kafka://host:port/name`` to use a Kafka topic. Otherwise a
    folder-backed topic is used, as reported in ``transport``. Messages without a key may go to any
    partition and are counted under a null partition. More messages than events indicates duplicate sends.
    """
    lake = create_empty_lake(spark)
    topic = open_topic(
        spark, os.environ.get(TRIAL_TOPIC_ENV_VAR) or (lake.root / "topic").uri
    )
    publish_exports(order_export(spark, data_dir), topic, lake)
    await_all([start_bronze(topic, lake)])
    transport = F.lit("folder" if isinstance(topic, FolderTopic) else "kafka").alias(
        "transport"
    )
    return (
        lake.read_bronze()
        .groupBy(
            transport,
            F.expr("if(customer_id IS NULL, NULL, topic_partition) AS topic_partition"),
        )
        .agg(
            F.count("*").alias("messages"), F.count_distinct("event_id").alias("events")
        )
    )


def object_store_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, checkpoints and the model under one root and return each table's row count.

    The root is a new directory in ``ORDERLAKE_BUCKET`` if set, otherwise in the shared directory.
    """
    if bucket := configured_root():
        configure_object_store(spark)
        lake = Lake(spark, f"{bucket}/lake-{uuid.uuid4().hex}")
    else:
        lake = create_empty_lake(spark)
    end_to_end.topic_to_model(order_topic(spark, data_dir), lake)
    await_all(start_gold(lake))
    tables = {
        "bronze/orders": lake.read_bronze(),
        "silver/orders": lake.silver.read(),
        "gold/orders": lake.gold("orders").read(),
        **{
            f"gold/{summary.name}": lake.read_summary(summary)
            for summary in GOLD_SUMMARIES
        },
    }
    counts = (
        df.selectExpr(f"'{path}' AS table_path", "count(*) AS row_count")
        for path, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


LAKE_INVENTORY_SQL = f"""
    WITH {sql.DEDUPED_MESSAGES}
    SELECT 'bronze/orders' AS table_path, count(*) AS row_count FROM order_messages
    UNION ALL SELECT unnest(['silver/orders', 'gold/orders']), count(*) FROM kept
    UNION ALL SELECT 'gold/' || summary, count(*) FROM ({sql.union_summaries("kept")}) GROUP BY summary"""
