"""Random forest sales model, saved together with its feature engineering stages.

The model estimates an order line's sales from that same line's price, quantity and discount. It is a
regression model suited to detecting anomalous amounts; see ``forecast`` for time series forecasting.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import CALENDAR_FEATURES, with_calendar_features
from orderlake.ml import features, flat_forest
from orderlake.ml.features import (
    FEATURES,
    INDEX_COLUMNS,
    LABEL,
    MODEL_INPUTS,
    SEED,
    TEST_FRACTION,
)
from orderlake.ml.packed_forest import PackedForestRegressor
from orderlake.ml.steps import apply_stages, build_feature_array
from orderlake.schema import CATEGORY_COLUMNS
from orderlake.session import materialize
from orderlake.sources.location import Location
from orderlake.sources.serving import ServedFolder
from orderlake.sources.versions import Version, VersionLog

log = logging.getLogger(__name__)

# A tree needs one bin per category value, and the category index is stored in the model. Above this
# cardinality, the statistics of a few nodes would exhaust a task's memory, so training raises an error.
MAX_CATEGORY_VALUES = 100_000
DEFAULT_BINS = 32

# With 100 trees, a cached training row takes about 1 KB, and each task shuffles up to 50 MB of node
# statistics regardless of its row count. Even a small dataset needs several tasks for the split search.
ROWS_PER_TASK = 100_000
MIN_TASKS = 8

# Larger datasets are trained from packed blocks, using MLlib's algorithm but different random draws.
PACK_ABOVE_ROWS = 100_000

_TRAINED_UNTIL = "_trained_until"


class NoTrainingRowsError(ValueError):
    """Raised when there are no usable order lines to train on."""


class CategoryCardinalityError(ValueError):
    """Raised when a categorical column has more distinct values than MLlib's trees support."""


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 100
    max_depth: int = 10
    test_share: float = TEST_FRACTION
    seed: int = SEED


DEFAULT_FOREST_SETTINGS = ForestSettings()


class TrainingSet:
    """Trainable order lines encoded for MLlib, with the stages needed to encode new lines.

    ``rows`` holds one row per input line. Bootstrap sampling depends on row order, so rows are partitioned
    by event ID and sorted. This makes the model independent of storage layout and cluster size, and
    ensures that a partition is recomputed identically after an executor failure.
    """

    def __init__(
        self, lines: DataFrame, model_name: str = "sales", keep: Sequence[str] = ()
    ):
        aggregations = (
            F.count("*").alias("lines"),
            F.sum(LABEL).alias("total"),
            F.max("order_date").alias("last"),
        )
        category_stats = materialize(
            lines.groupBy(*CATEGORY_COLUMNS).agg(*aggregations)
        )
        self.count, total_sales, self.last_day = category_stats.agg(
            F.sum("lines"), F.sum("total"), F.max("last")
        ).first()
        if not self.count:
            raise NoTrainingRowsError(
                f"The {model_name} model has no usable order lines to learn from."
            )
        self.mean_sales = total_sales / self.count
        labels = _category_labels(category_stats, self.count)
        self.bins = max(DEFAULT_BINS, *(len(values) + 1 for values in labels))
        self._encoding = _build_encoding_stages(labels)
        projected = lines.select("event_id", *MODEL_INPUTS, LABEL, *keep)
        num_partitions = max(MIN_TASKS, math.ceil(self.count / ROWS_PER_TASK))
        self._is_large = self.count > PACK_ABOVE_ROWS
        sort_columns = (
            (*features.MEASURES, *projected.columns)
            if self._is_large
            else projected.columns
        )
        partitioned = materialize(
            projected.repartition(num_partitions, "event_id").sortWithinPartitions(
                *sort_columns
            )
        )
        self.rows = apply_stages(self._encoding, with_calendar_features(partitioned))

    def forest(self, settings: ForestSettings) -> RandomForestRegressor:
        """Build a forest estimator for this dataset. Caching node IDs avoids traversing every tree on each pass."""
        return (PackedForestRegressor if self._is_large else RandomForestRegressor)(
            labelCol=LABEL,
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            seed=settings.seed,
            maxBins=self.bins,
            cacheNodeIds=True,
        )

    def fit(self, estimator: Estimator) -> PipelineModel:
        """Fit an estimator and return a pipeline model that accepts unencoded order lines."""
        return self.complete(estimator.fit(self.rows))

    def complete(self, fitted_model: Transformer) -> PipelineModel:
        """Prepend the feature stages to a model fitted on ``rows``."""
        calendar_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in CALENDAR_FEATURES.items()
        )
        return PipelineModel(
            [
                SQLTransformer(statement=f"SELECT *, {calendar_sql} FROM __THIS__"),
                *self._encoding,
                fitted_model,
            ]
        )


def _category_labels(category_stats: DataFrame, lines: int) -> list[list[str]]:
    """Return each categorical column's values in index order, checking cardinality before collecting them."""
    index_df = features.build_category_index(category_stats, F.col("lines")).filter(
        "category_value IS NOT NULL"
    )
    # One extra index is reserved for null and unseen values, and MLlib requires at least as many rows as indices.
    max_cardinality = min(MAX_CATEGORY_VALUES, lines - 1)
    if (
        violation := index_df.groupBy("column_name")
        .count()
        .filter(F.col("count") > max_cardinality)
        .first()
    ):
        raise CategoryCardinalityError(
            f"{violation.column_name} has {violation['count']} values, but a forest on {lines} lines takes at most {max_cardinality}."
        )
    index_rows = sorted(index_df.collect(), key=lambda row: row.category_index)
    return [
        [row.category_value for row in index_rows if row.column_name == column]
        for column in CATEGORY_COLUMNS
    ]


def _build_encoding_stages(labels: list[list[str]]) -> list[Transformer]:
    # One indexer per column: from_arrays_of_labels would pad the shorter lists with nulls.
    indexers = (
        StringIndexerModel.from_labels(
            values, input_col, output_col, handleInvalid="keep"
        )
        for values, input_col, output_col in zip(
            labels, CATEGORY_COLUMNS, INDEX_COLUMNS
        )
    )
    return [
        *indexers,
        VectorAssembler(
            inputCols=list(FEATURES), outputCol="features", handleInvalid="keep"
        ),
    ]


def _with_prediction(
    model: PipelineModel, lines: DataFrame, condition: Column
) -> DataFrame:
    *feature_stages, regressor = model.stages
    if flat_forest.has_batch_predictor(regressor):
        encoded, feature_array = build_feature_array(
            feature_stages, lines, regressor.getFeaturesCol()
        )
        prediction = flat_forest.prediction(regressor, F.when(condition, feature_array))
        return encoded.select(*lines.columns, prediction.alias("prediction"))
    # Sorting improves CPU cache locality, because similar rows follow the same paths through the trees.
    scored = model.transform(
        lines if lines.isStreaming else lines.sortWithinPartitions(*features.MEASURES)
    )
    return scored.select(
        *lines.columns, F.when(condition, F.col("prediction")).alias("prediction")
    )


def predict(
    model: PipelineModel, lines: DataFrame, only: Column | None = None
) -> DataFrame:
    """Add a ``prediction`` column, which is null where a feature is missing or the ``only`` condition is not met."""
    return _with_prediction(
        model,
        lines,
        features.has_features() if only is None else features.has_features() & only,
    )


class HoldoutMetrics(NamedTuple):
    test_rows: int
    rmse: float | None
    baseline_rmse: float | None


def evaluate_holdout(
    model: PipelineModel, holdout_df: DataFrame, training_mean: float | None
) -> HoldoutMetrics:
    """Compute holdout RMSE for the model and for a baseline that always predicts the training mean.

    Duplicate rows are scored once, since tree traversal costs far more than grouping.
    """
    deduplicated = holdout_df.groupBy(*MODEL_INPUTS, LABEL).agg(
        F.count("*").alias("lines")
    )
    rmse, baseline_rmse = (
        F.sqrt(
            F.sum(F.pow(prediction - F.col(LABEL).cast("double"), 2) * F.col("lines"))
            / F.sum("lines")
        )
        for prediction in (F.col("prediction"), F.lit(training_mean))
    )
    scored = _with_prediction(model, deduplicated, F.lit(True))
    return HoldoutMetrics(
        *scored.agg(F.zeroifnull(F.sum("lines")), rmse, baseline_rmse).first()
    )


class HoldoutFit(NamedTuple):
    model: PipelineModel
    training: TrainingSet
    held_out: DataFrame


def fit_with_holdout(
    lines: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> HoldoutFit:
    """Split the trainable lines into training and holdout sets, and fit the forest on the training set."""
    train_df, holdout_df = features.split(
        features.select_trainable_lines(lines), settings.test_share, settings.seed
    )
    training_set = TrainingSet(train_df)
    return HoldoutFit(
        training_set.fit(training_set.forest(settings)), training_set, holdout_df
    )


class ModelStore:
    """Versioned model storage. If a save is interrupted, the previous version continues to be served.

    A copy is published at the fixed path ``<root>/current``. It contains only built-in MLlib stages, so
    ``PipelineModel.load`` can read it without this library, and it scores order lines without preprocessing.
    """

    def __init__(self, root: Location):
        self._versions = VersionLog(root)
        self._served = ServedFolder(root / "current", root)

    def save(self, model: PipelineModel, trained_until: date | None = None) -> Version:
        """Save and serve a model, recording the latest order date in its training data if given."""

        def write_model(uri: str) -> None:
            model.save(uri)
            if trained_until:
                (Location(self._versions.root.spark, uri) / _TRAINED_UNTIL).write_note(
                    trained_until.isoformat()
                )

        version = self._versions.commit(write_model)
        self.serve()
        return version

    def serve(self) -> str:
        """Publish the current version to the fixed serving path and return its URI."""
        version = self.serving()
        self._served.update(version.name, self._versions.folder(version).copy_to)
        return self._served.path.uri

    def trained_until(self) -> date | None:
        cutoff_file = self._versions.folder(self.serving()) / _TRAINED_UNTIL
        return (
            date.fromisoformat(cutoff_file.read_note())
            if cutoff_file.exists()
            else None
        )

    def exists(self) -> bool:
        return bool(self._versions.current())

    def serving(self) -> Version:
        """Return the current version, which ``load`` reads by default."""
        if not self.exists():
            raise FileNotFoundError(
                f"No model has been saved to {self._versions.root.uri}"
            )
        return self._versions.current()[-1]

    def load(self, version: Version | None = None) -> PipelineModel:
        model_dir = self._versions.folder(version or self.serving())
        model = PipelineModel.load(model_dir.uri)
        for last_stage in model.stages[-1:]:
            if isinstance(last_stage, RandomForestRegressionModel):
                nodes_path = (
                    model_dir / f"stages/{len(model.stages) - 1}_{last_stage.uid}/data"
                )
                if nodes_path.exists():
                    flat_forest.attach_batch_predictor(
                        last_stage,
                        model_dir.spark.read.parquet(nodes_path.uri).toArrow(),
                    )
        return model


class TrainingReport(NamedTuple):
    input_rows: int
    usable_rows: int
    train_rows: int
    test_rows: int
    trees: int
    rmse: float | None
    baseline_rmse: float | None


def train_and_save(
    lines: DataFrame,
    store: ModelStore,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> TrainingReport:
    """Train the sales model on an order-level table, evaluate it on a holdout set and save it."""
    model, training_set, holdout_df = fit_with_holdout(lines, settings)
    metrics = evaluate_holdout(model, holdout_df, training_set.mean_sales)
    store.save(model, training_set.last_day)
    log.info(
        "Held-out RMSE is %s, against %s for the training mean",
        metrics.rmse,
        metrics.baseline_rmse,
    )
    return TrainingReport(
        input_rows=lines.count(),
        usable_rows=training_set.count + metrics.test_rows,
        train_rows=training_set.count,
        trees=model.stages[-1].getNumTrees,
        **metrics._asdict(),
    )
