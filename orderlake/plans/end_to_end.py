"""End-to-end pipeline entry points. Layers exchange data only through what each has committed to the lake."""

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from orderlake.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    ModelStore,
    TrainingReport,
    train_and_save,
)
from orderlake.operators.summaries import GOLD_SUMMARIES
from orderlake.plans.publishing import publish_exports
from orderlake.plans.rebuild import build_order_table
from orderlake.sources.exports import Exports
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.sources.topics import FolderTopic, Topic
from orderlake.streaming.bronze import start_bronze
from orderlake.streaming.export_watch import start_export_watch
from orderlake.streaming.gold import start_gold, start_summary
from orderlake.streaming.runner import start_all, await_all
from orderlake.streaming.silver import SilverConfig


def get_lake_topic(lake: Lake) -> FolderTopic:
    """Return a file-based topic inside the lake, for running without a broker."""
    return FolderTopic(lake.root / "topic")


def topic_to_silver(
    topic: Topic,
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
    refinery: SilverConfig = SilverConfig(),
) -> None:
    """Bring bronze and then silver up to date with the topic."""
    if trigger.interval:
        raise ValueError(
            "Layers that run without end must run side by side; use start_layers."
        )
    await_all([start_bronze(topic, lake, trigger)])
    await_all([refinery.start(lake, trigger)])


def topic_to_gold(
    topic: Topic,
    lake: Lake,
    trigger: TriggerConfig = AVAILABLE_NOW,
    refinery: SilverConfig = SilverConfig(),
) -> None:
    """Bring all layers up to date with the topic, resuming each from its checkpoint, then stop."""
    topic_to_silver(topic, lake, trigger, refinery)
    await_all(start_gold(lake, trigger))


def exports_to_gold(
    exports: Exports,
    lake: Lake,
    topic: Topic | None = None,
    refinery: SilverConfig = SilverConfig(),
) -> None:
    """Publish the exports and process their order lines through to the gold summaries."""
    topic = topic or get_lake_topic(lake)
    publish_exports(exports, topic, lake)
    topic_to_gold(topic, lake, refinery=refinery)


def topic_to_model(
    topic: Topic, lake: Lake, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> TrainingReport:
    """Bring silver up to date, build the order-level gold table and train the sales model on it."""
    topic_to_silver(topic, lake)
    orders = build_order_table(lake, lake.silver.read())
    return train_and_save(orders.read(), ModelStore(lake.model), settings)


def start_layers(
    topic: Topic,
    lake: Lake,
    trigger: TriggerConfig,
    exports: Exports | None = None,
    refinery: SilverConfig = SilverConfig(),
) -> list[StreamingQuery]:
    """Start all layers, plus a watcher on ``exports`` if given, to run concurrently until stopped."""
    if not trigger.interval:
        raise ValueError(
            "Layers that end when they have caught up must run in turn; use topic_to_gold."
        )
    watch_starters = [partial(start_export_watch, exports, topic)] if exports else []
    gold_starters = (partial(start_summary, summary) for summary in GOLD_SUMMARIES)
    starters = (
        *watch_starters,
        partial(start_bronze, topic),
        refinery.start,
        *gold_starters,
    )
    return start_all(partial(start, lake, trigger) for start in starters)
