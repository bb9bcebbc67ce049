"""Streaming inference on bronze order lines using the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.dates import utc_date
from orderlake.ml.features import LABEL, MODEL_INPUTS, is_trainable
from orderlake.ml.forest import ModelStore, predict
from orderlake.ml.scoring import require_equal_predictions
from orderlake.operators.refine import (
    EVENT_KEY,
    validate_and_deduplicate,
    select_valid_rows,
)
from orderlake.sources.appended import AppendTable
from orderlake.sources.file_streams import AVAILABLE_NOW, TriggerConfig
from orderlake.sources.lake import Lake
from orderlake.streaming.first_copies import start_deduplication
from orderlake.streaming.sinks import AppendSink, accumulate_totals

_PREDICTION_SCHEMA = "event_id string, order_date date, sales float, prediction double, model_version string"
_ERROR_MEANS = {
    "avg_sales": "total_sales / scored_rows",
    "bias": "total_error / scored_rows",
    "rmse": "sqrt(total_squared_error / scored_rows)",
}


class LiveModel:
    """The lake's serving model, loaded once and reused across micro-batches.

    ``predictions`` is shared across model versions. ``errors`` is scoped to this version, so that
    daily metrics never mix two models.
    """

    def __init__(self, lake: Lake):
        store = ModelStore(lake.model)
        version = store.serving()
        self.lake = lake
        self.version = version.name
        self.model: PipelineModel = store.load(version)
        self.predictions = AppendTable(
            lake.root / "gold/predictions", _PREDICTION_SCHEMA, EVENT_KEY
        )
        self.errors = lake.report(f"model_error/{self.version}", ["ingestion_date"])

    def start_scoring(self, trigger: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
        """Append one prediction per event, based on its first scorable record."""
        checkpoint = self.lake.checkpoint("predictions")
        sink = AppendSink(self.predictions, checkpoint)

        def process_batch(events_df: DataFrame, batch_id: int) -> None:
            version_col = F.lit(self.version).alias("model_version")
            sink(
                predict(self.model, events_df).select(
                    "event_id", "order_date", LABEL, "prediction", version_col
                ),
                batch_id,
            )

        return start_deduplication(
            self._candidates(), process_batch, checkpoint, trigger, sink.foreign_keys()
        )

    def start_error_watch(
        self, trigger: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Incrementally update the model's bias and RMSE per ingestion date."""
        update_metrics = accumulate_totals(self.errors, _ERROR_MEANS)

        def process_batch(events_df: DataFrame, batch_id: int) -> None:
            sums_df = (
                predict(self.model, events_df)
                .groupBy(utc_date("ingestion_time").alias("ingestion_date"))
                .agg(
                    F.expr("count(*) AS scored_rows"),
                    F.expr("sum(sales) AS total_sales"),
                    F.expr("sum(prediction - sales) AS total_error"),
                    F.expr("sum(pow(prediction - sales, 2)) AS total_squared_error"),
                )
            )
            update_metrics(sums_df, batch_id)

        checkpoint = self.lake.checkpoint(f"model_error/{self.version}")
        return start_deduplication(
            self._candidates(), process_batch, checkpoint, trigger
        )

    def check_against_batch(self) -> None:
        """Raise if this model's streaming predictions differ from its batch predictions on bronze."""
        events_df = validate_and_deduplicate(
            _filter_scorable(self.lake.read_bronze()), (*EVENT_KEY, *MODEL_INPUTS)
        )
        streamed_df = self.predictions.read().filter(
            F.col("model_version") == self.version
        )
        joined_df = streamed_df.selectExpr("event_id", "prediction AS expected").join(
            events_df, "event_id", "left"
        )
        require_equal_predictions(
            predict(self.model, joined_df), "Streamed and batch predictions"
        )

    def _candidates(self) -> DataFrame:
        return select_valid_rows(
            _filter_scorable(self.lake.stream_bronze()), (*MODEL_INPUTS, LABEL)
        )


def _filter_scorable(bronze_df: DataFrame) -> DataFrame:
    return bronze_df.filter(F.isnotnull("event_id") & is_trainable())
