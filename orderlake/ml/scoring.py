"""Batch scoring of order lines with the saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.ml.features import MODEL_INPUTS
from orderlake.ml.forest import ModelStore, predict
from orderlake.sources.versions import VersionedTable

BATCH_PREDICTIONS = "batch_predictions"
PREDICTION_TOLERANCE = 1e-9


class PredictionMismatchError(RuntimeError):
    """Raised when two scoring paths produce different predictions for the same model and input."""


def require_equal_predictions(predictions: DataFrame, description: str) -> None:
    """Raise unless ``prediction`` and ``expected`` are non-null and equal within a relative tolerance in every row."""
    abs_diff = "abs(prediction - expected)"
    is_mismatch = f"({abs_diff} <= {PREDICTION_TOLERANCE} * abs(expected)) IS NOT TRUE"
    mismatch_count, mean_abs_diff = predictions.selectExpr(
        f"count_if({is_mismatch})", f"avg({abs_diff})"
    ).first()
    if mismatch_count:
        raise PredictionMismatchError(
            f"{description} differ for {mismatch_count} order lines; the mean gap over all is {mean_abs_diff}."
        )


def save_and_reload(
    model: PipelineModel, store: ModelStore, lines: DataFrame
) -> PipelineModel:
    """Save and reload a model, verifying that its predictions are unchanged. All ``lines`` must be scorable."""
    loaded_model = store.load(store.save(model))
    expected = predict(model, lines).withColumnRenamed("prediction", "expected")
    require_equal_predictions(
        predict(loaded_model, expected), "The trained and the loaded model"
    )
    return loaded_model


def score_table(model: PipelineModel, lines: DataFrame, target: VersionedTable) -> None:
    """Overwrite ``target`` with one prediction row per order line, including duplicates.

    A line is ``scored`` if it has all features and a positive price and quantity. The sales label is not required.
    """
    id_columns = ("event_id", "ingestion_time", "order_item_id")
    is_scorable = F.expr("product_price > 0 AND order_item_quantity > 0")
    scored = predict(model, lines.select(*id_columns, *MODEL_INPUTS), only=is_scorable)
    target.replace(
        scored.selectExpr(*id_columns, "prediction IS NOT NULL AS scored", "prediction")
    )
