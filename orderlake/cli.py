"""Command-line interface: ``python -m orderlake <job> --lake <root> ...``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlake.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    ModelStore,
    train_and_save,
)
from orderlake.ml.scoring import BATCH_PREDICTIONS, score_table
from orderlake.ml.selection import retrain_and_promote, tune_forest
from orderlake.operators.exports import inspect_files
from orderlake.operators.summaries import (
    CUSTOMER_ACTIVITY,
    GOLD_SUMMARIES,
    INGESTION_LAG,
    MARKET_WINDOWS,
)
from orderlake.plans import end_to_end
from orderlake.plans.backfill import load_exports, merge_into_silver
from orderlake.plans.order_lines import start_order_line_upserts
from orderlake.plans.publishing import (
    publish_exports,
    quarantine_broken_lines,
    quarantine_faulty_records,
    republish,
)
from orderlake.plans.rebuild import build_order_table, rebuild_summary, reconcile
from orderlake.plans.reporting import REPORTS, run_report
from orderlake.plans.restatement import restate_daily_sales
from orderlake.plans.silver_upkeep import compact_silver, recent_sales
from orderlake.schema import PII_COLUMNS
from orderlake.session import build_session
from orderlake.sources.exports import Exports
from orderlake.sources.file_streams import TriggerConfig
from orderlake.sources.lake import SERVED_TABLES, Lake
from orderlake.sources.location import Location
from orderlake.sources.object_store import (
    BUCKET_ENV_VAR,
    configured_root,
    configure_object_store,
)
from orderlake.sources.topics import Topic, open_topic
from orderlake.sources.versions import VersionedTable
from orderlake.streaming.bronze import start_bronze, start_dead_letters
from orderlake.streaming.export_watch import start_export_watch
from orderlake.streaming.gold import (
    start_gold,
    start_hourly_sales,
    start_ingestion_lag,
    start_live_forecast,
)
from orderlake.streaming.runner import start_all, await_all
from orderlake.streaming.scoring import LiveModel
from orderlake.streaming.silver import SilverConfig, start_rejects

SILVER_SUMMARIES = {
    summary.name: summary
    for summary in (*GOLD_SUMMARIES, CUSTOMER_ACTIVITY, MARKET_WINDOWS)
}
ALL_SUMMARIES = {**SILVER_SUMMARIES, INGESTION_LAG.name: INGESTION_LAG}

ARGUMENT_SPECS = {
    "exports": {
        "help": "a CSV file, a folder of them, or a .parquet archive of records"
    },
    "report": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "table": {"choices": ALL_SUMMARIES},
    "names": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "gold tables, or 'model' (default: all that are always served)",
    },
    "--source": {
        "choices": ("silver", "bronze"),
        "default": "silver",
        "help": "bronze lacks what 'load' has added",
    },
    "--exports": {"help": "exports to publish first; each file is published once"},
    "--topic": {
        "help": "kafka://host:port/name or a folder (default: a folder in the lake)"
    },
    "--topic-option": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "for the Kafka connector",
    },
    "--interval": {
        "help": "run until stopped, one batch per interval, such as '1 minute' (default: catch up and end)"
    },
    "--files-per-batch": {
        "type": int,
        "help": "work off a backlog of exports or of silver in batches of this size",
    },
    "--messages-per-batch": {
        "type": int,
        "help": "work off a broker's backlog in batches of this size",
    },
    "--horizon": {
        "help": "forget events after this much event time, such as '24 hours' (default: never)"
    },
    "--without-personal": {
        "action": "store_true",
        "help": "store no e-mail, name, password or street",
    },
    "--summaries": {
        "nargs": "+",
        "choices": SILVER_SUMMARIES,
        "default": [table.name for table in GOLD_SUMMARIES],
    },
    "--orders": {"help": "an order-level Parquet table (default: the lake's silver)"},
    "--model": {"help": "where the model is kept (default: in the lake)"},
    "--trees": {"type": int, "default": DEFAULT_FOREST_SETTINGS.trees},
    "--max-depth": {"type": int, "default": DEFAULT_FOREST_SETTINGS.max_depth},
    "--days": {"type": int, "default": 30},
}
TOPIC_ARGUMENTS = ("--topic", "--topic-option")
MICRO_BATCH_ARGUMENTS = ("--interval", "--files-per-batch", "--messages-per-batch")
SILVER_ARGUMENTS = ("--horizon", "--without-personal")
MODEL_ARGUMENTS = ("--orders", "--model")
FOREST_ARGUMENTS = ("--trees", "--max-depth")

JOB_ARGUMENTS = {
    "check": ("exports",),
    "publish": ("exports", *TOPIC_ARGUMENTS),
    "watch": ("exports", *TOPIC_ARGUMENTS, *MICRO_BATCH_ARGUMENTS),
    "republish": TOPIC_ARGUMENTS,
    "bronze": (*TOPIC_ARGUMENTS, *MICRO_BATCH_ARGUMENTS),
    "silver": (*SILVER_ARGUMENTS, *MICRO_BATCH_ARGUMENTS),
    "gold": ("--summaries", *MICRO_BATCH_ARGUMENTS),
    "run": ("--exports", *TOPIC_ARGUMENTS, *SILVER_ARGUMENTS, *MICRO_BATCH_ARGUMENTS),
    "monitor": (*TOPIC_ARGUMENTS, *MICRO_BATCH_ARGUMENTS),
    "train": (*MODEL_ARGUMENTS, *FOREST_ARGUMENTS),
    "tune": MODEL_ARGUMENTS,
    "retrain": (*MODEL_ARGUMENTS, *FOREST_ARGUMENTS),
    "predict": MODEL_ARGUMENTS,
    "score": MICRO_BATCH_ARGUMENTS,
    "forecast": MICRO_BATCH_ARGUMENTS,
    "load": ("exports", "--without-personal"),
    "merge": ("--without-personal",),
    "lines": MICRO_BATCH_ARGUMENTS,
    "restate": (),
    "rebuild": ("--source",),
    "compact": (),
    "reconcile": (),
    "superseded": (),
    "recent": ("--days",),
    "report": ("report", *TOPIC_ARGUMENTS),
    "serve": ("names",),
    "show": ("table",),
}


class Jobs:
    """CLI jobs, one per public method. Each method's docstring is used as the job's help text."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.lake = Lake(spark, options.lake)

    def check(self) -> None:
        """Check exports for missing headers, malformed quoting and unparseable cells, without publishing them."""
        content = self._exports().content()
        files_df = inspect_files(content.records)
        quarantine_broken_lines(content, files_df, self.lake)
        invalid_df = quarantine_faulty_records(
            content.records, files_df, self.lake
        ).read()
        self.lake.report("export_headers").replace(files_df.drop("headers"))
        files_df.drop("headers").orderBy("accepted").show(truncate=False)
        invalid_df.selectExpr("file_name", "record_no", "inline(faults)").show(
            truncate=False
        )

    def publish(self) -> None:
        """Publish every order line of the exports as a new event."""
        publish_exports(self._exports(), self._topic(), self.lake)

    def watch(self) -> None:
        """Publish each export file once, as it arrives."""
        await_all(
            [
                start_export_watch(
                    self._exports(), self._topic(), self.lake, self._pace()
                )
            ]
        )

    def republish(self) -> None:
        """Republish silver events with their original ids."""
        republish(self.lake.silver.read(), self._topic())

    def bronze(self) -> None:
        """Stream the topic into bronze."""
        await_all([start_bronze(self._topic(), self.lake, self._pace())])

    def silver(self) -> None:
        """Stream bronze into silver."""
        await_all([self._refinery().start(self.lake, self._pace())])

    def gold(self) -> None:
        """Stream silver into the gold summaries."""
        await_all(
            start_gold(
                self.lake,
                self._pace(),
                [SILVER_SUMMARIES[name] for name in self.options.summaries],
            )
        )

    def run(self) -> None:
        """Run all layers: sequentially until they have caught up, or concurrently with --interval."""
        topic, trigger = self._topic(), self._pace()
        exports = self._exports() if self.options.exports else None
        if trigger.interval:
            await_all(
                end_to_end.start_layers(
                    topic, self.lake, trigger, exports, self._refinery()
                )
            )
            return
        if exports:
            self.watch()
        end_to_end.topic_to_gold(topic, self.lake, trigger, self._refinery())

    def monitor(self) -> None:
        """Quarantine dead letters and rejected rows, and track ingestion lag and hourly sales."""
        streams = (
            partial(start_dead_letters, self._topic()),
            start_rejects,
            start_ingestion_lag,
            start_hourly_sales,
        )
        await_all(
            start_all(partial(start, self.lake, self._pace()) for start in streams)
        )

    def train(self) -> None:
        """Train the sales model, report its held-out error, save it and print its path."""
        store = self._model_store()
        print(train_and_save(self._orders(), store, self._forest()))
        print(store.serve())

    def tune(self) -> None:
        """Choose the forest's size and depth by cross-validation, and save the best."""
        tune_forest(self._orders(), self._model_store()).show()

    def retrain(self) -> None:
        """Train a candidate, and save it only if it beats the saved model on the latest four weeks."""
        retrain_and_promote(
            self._orders(), self._model_store(), settings=self._forest()
        ).show()

    def predict(self) -> None:
        """Score a whole order table with the saved model, and store the predictions."""
        score_table(
            self._model_store().load(),
            self._orders(),
            self.lake.gold(BATCH_PREDICTIONS),
        )

    def score(self) -> None:
        """Score order lines as they land in bronze, and track the model's daily error."""
        model = LiveModel(self.lake)
        await_all(
            start_all(
                partial(start, self._pace())
                for start in (model.start_scoring, model.start_error_watch)
            )
        )

    def forecast(self) -> None:
        """Refresh the four-week sales forecast after each silver micro-batch."""
        await_all([start_live_forecast(self.lake, self._pace())])

    def load(self) -> None:
        """Backfill silver directly from exports; resent files and reruns add no duplicates."""
        load_exports(self._exports(), self.lake, self._withheld())

    def merge(self) -> None:
        """Merge missing bronze events into silver, without streaming state."""
        merge_into_silver(self.lake.read_bronze(), self.lake, self._withheld())

    def lines(self) -> None:
        """Stream upserts from silver into the table of current order lines."""
        await_all([start_order_line_upserts(self.lake, self._pace())])

    def restate(self) -> None:
        """Restate stored daily sales with the bronze events missing from silver, and print the changed days."""
        restate_daily_sales(self.lake.read_bronze(), self.lake).show()

    def rebuild(self) -> None:
        """Rebuild the gold summaries and the order-level table in one batch, and print their paths."""
        events_df = self.lake.silver.read() if self.options.source == "silver" else None
        for summary in GOLD_SUMMARIES:
            print(rebuild_summary(summary, self.lake, events_df).serve())
        print(build_order_table(self.lake, events_df).serve())

    def compact(self) -> None:
        """Compact small files in silver."""
        compact_silver(self.lake).groupBy().sum("files_before", "files_after").show()

    def reconcile(self) -> None:
        """Fail if sales totals differ between silver and the gold sales tables."""
        reconcile(self.lake).show()

    def superseded(self) -> None:
        """Print the paths of old versions and pre-compaction files, which can be deleted once their readers finish."""
        for path in self.lake.superseded():
            print(path)

    def recent(self) -> None:
        """Store and print sales per market for the latest days, reading only their partitions."""
        table = self.lake.report("recent_sales")
        table.replace(recent_sales(self.lake, self.options.days))
        table.read().orderBy("order_date", ascending=False).show()

    def report(self) -> None:
        """Store a report in the lake and print its first rows."""
        run_report(self.options.report, self.lake, self._topic()).read().show(
            truncate=False
        )

    def serve(self) -> None:
        """Print stable paths for reading gold tables with any Parquet reader and loading the model with MLlib."""
        stores = {
            name: self._served(name)
            for name in self.options.names or (*SERVED_TABLES, "model")
        }
        for name, store in stores.items():
            if name in self.options.names or store.exists():
                print(store.serve())

    def show(self) -> None:
        """Print the first rows of a gold table's latest snapshot."""
        self.lake.read_summary(ALL_SUMMARIES[self.options.table]).show(truncate=False)

    def _served(self, name: str) -> ModelStore | VersionedTable:
        if name == "model":
            return ModelStore(self.lake.model)
        return (
            self.lake.summary(ALL_SUMMARIES[name])
            if name in ALL_SUMMARIES
            else self.lake.gold(name)
        )

    def _withheld(self) -> Sequence[str]:
        return PII_COLUMNS if self.options.without_personal else ()

    def _refinery(self) -> SilverConfig:
        return SilverConfig(self._withheld(), self.options.horizon)

    def _exports(self) -> Exports:
        return Exports(Location(self.spark, self.options.exports))

    def _topic(self) -> Topic:
        if not self.options.topic:
            return end_to_end.get_lake_topic(self.lake)
        connector_options = dict(
            pair.split("=", 1) for pair in self.options.topic_option
        )
        return open_topic(self.spark, self.options.topic, connector_options)

    def _pace(self) -> TriggerConfig:
        return TriggerConfig(
            self.options.interval,
            self.options.files_per_batch,
            self.options.messages_per_batch,
        )

    def _orders(self) -> DataFrame:
        return (
            self.spark.read.parquet(self.options.orders)
            if self.options.orders
            else self.lake.silver.read()
        )

    def _model_store(self) -> ModelStore:
        return ModelStore(
            Location(self.spark, self.options.model)
            if self.options.model
            else self.lake.model
        )

    def _forest(self) -> ForestSettings:
        return ForestSettings(
            trees=self.options.trees, max_depth=self.options.max_depth
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlake", description="Run one job on an order lake."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    root = configured_root()
    for name, arguments in JOB_ARGUMENTS.items():
        help_text = getattr(Jobs, name).__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "--lake",
            default=root,
            required=not root,
            help=f"its root (default: ${BUCKET_ENV_VAR})",
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENT_SPECS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    spark = spark or build_session(f"orderlake {options.job}")
    configure_object_store(spark)
    getattr(Jobs(spark, options), options.job)()
