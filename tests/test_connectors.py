"""Tests for the Kafka and object store connectors that run without either service."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from orderlake.ml.forest import ForestSettings, ModelStore
from orderlake.operators.summaries import CUSTOMER_SALES
from orderlake.plans.end_to_end import get_lake_topic, topic_to_gold, topic_to_model
from orderlake.plans.publishing import republish
from orderlake.queries.gold import read_summary
from orderlake.schema import MESSAGE_SCHEMA
from orderlake.session import scratch_path, get_shared_dir
from orderlake.sources.file_streams import TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.object_store import configured_root, get_s3a_settings
from orderlake.sources.topics import FolderTopic, open_topic
from orderlake.streaming.bronze import start_bronze
from orderlake.streaming.runner import await_all
from tests.builders import (
    make_df,
    append_parquet_file,
    line,
    make_message_rows,
    make_payload,
)
from tests.comparison import assert_rows_equal


def make_recording_connector(output_dir: Path) -> type[DataSource]:
    """Create a fake Kafka data source that saves its options and written records to ``output_dir``."""

    class Writer(DataSourceWriter):
        def write(self, rows):
            (output_dir / "records").write_text(
                json.dumps([[row.key.decode(), row.value.decode()] for row in rows])
            )
            return WriterCommitMessage()

    class Reader(SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            messages = json.loads((output_dir / "records").read_text())
            rows = [
                (key.encode(), value.encode(), 3, offset, datetime(2024, 1, 7))
                for offset, (key, value) in enumerate(messages)
            ]
            return iter(rows[start["next"] :]), {"next": len(rows)}

    class Connector(DataSource):
        def schema(self):
            return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

        def writer(self, schema, overwrite):
            (output_dir / "sending").write_text(json.dumps(dict(self.options)))
            return Writer()

        def simpleStreamReader(self, schema):
            (output_dir / "subscribing").write_text(json.dumps(dict(self.options)))
            return Reader()

    return Connector


def test_kafka_connector_receives_keyed_records_and_delivery_options(
    spark, lake, tmp_path
):
    spark.dataSource.register(make_recording_connector(tmp_path))
    topic = open_topic(
        spark,
        "kafka://one.invalid:9092,two.invalid:9092/orders",
        {"kafka.compression.type": "zstd"},
    )
    topic.connector = "Connector"
    republish(
        make_df(spark, [line("e1", customer_id=0), line("e2")]).coalesce(1), topic
    )
    await_all([start_bronze(topic, lake, TriggerConfig(messages_per_batch=500))])

    common_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.compression.type": "zstd",
    }
    producer_options = {
        **common_options,
        "topic": "orders",
        "kafka.acks": "all",
        "kafka.retries": "5",
        "kafka.linger.ms": "10",
    }
    consumer_options = {
        **common_options,
        "subscribe": "orders",
        "startingoffsets": "earliest",
        "maxoffsetspertrigger": "500",
    }
    assert json.loads((tmp_path / "sending").read_text()) == producer_options
    assert (
        json.loads((tmp_path / "subscribing").read_text()).items()
        >= consumer_options.items()
    )
    assert [key for key, _ in json.loads((tmp_path / "records").read_text())] == [
        "0",
        "7",
    ]
    assert_rows_equal(
        lake.read_bronze().select("topic_partition", "topic_offset", "event_id"),
        [(3, 0, "e1"), (3, 1, "e2")],
    )


def test_open_topic_accepts_directory_and_rejects_kafka_uri_without_topic(
    spark, tmp_path
):
    assert isinstance(open_topic(spark, str(tmp_path)), FolderTopic)
    with pytest.raises(ValueError, match="host:port/topic"):
        open_topic(spark, "kafka://one.invalid:9092")


def test_object_store_config_reads_environment_and_excludes_secrets():
    # The secret is a dummy value.
    environment = {
        "ORDERLAKE_BUCKET": "shop/prod/",
        "AWS_ENDPOINT_URL": "https://store.invalid",
        "AWS_SECRET_ACCESS_KEY": "not-a-real-secret",
    }
    assert configured_root(environment) == "s3a://shop/prod"
    assert configured_root({"ORDERLAKE_BUCKET": "gs://shop"}) == "gs://shop"
    assert configured_root({}) is None
    assert get_s3a_settings(environment) == {
        "fs.s3a.endpoint": "https://store.invalid",
        "fs.s3a.path.style.access": "true",
    }


def test_pipeline_runs_end_to_end_on_non_default_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.bucket.link./shop", tmp_path.as_uri()
    )
    lake = Lake(spark, "viewfs://bucket/shop")
    payloads = [
        make_payload(f"e{n}", Order_Item_Discount=0, Order_Item_Discount_Rate=0)
        for n in range(10)
    ]
    append_parquet_file(
        lake.root / "topic", make_message_rows(payloads), MESSAGE_SCHEMA
    )
    topic_to_gold(get_lake_topic(lake), lake)
    topic_to_model(get_lake_topic(lake), lake, ForestSettings(trees=2))

    assert_rows_equal(read_summary(lake, CUSTOMER_SALES), [(7, 200.0, 20.0)])
    assert ModelStore(lake.model).load().stages[-1].getNumTrees == 2
    assert {path.name for path in tmp_path.iterdir()} == {
        "topic",
        "bronze",
        "silver",
        "gold",
        "checkpoints",
        "models",
    }


def test_scratch_path_is_under_shared_dir(spark):
    assert scratch_path(spark, "lake").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_dir_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
