"""Model selection through cross-validation, backtesting and comparison with other regressors."""

import logging
import operator
from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.ml.features import (
    LABEL,
    NUMERIC_FEATURES,
    SEED,
    deterministic_uniform,
    split,
    select_trainable_lines,
)
from orderlake.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    ModelStore,
    NoTrainingRowsError,
    TrainingSet,
    evaluate_holdout,
)
from orderlake.session import run_concurrently

log = logging.getLogger(__name__)

EVALUATION_DAYS = 28

_EVALUATION_SCHEMA = (
    "train_rows bigint, test_rows bigint, baseline_rmse double, rmse double"
)


class NoEvaluationRowsError(ValueError):
    """Raised when no order lines are newer than the saved model's training data, so a comparison would favour it."""


def tune_forest(
    lines: DataFrame,
    store: ModelStore,
    tree_counts: Sequence[int] = (20, 100),
    depths: Sequence[int] = (5, 10),
    num_folds: int = 3,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate a grid of tree counts and depths, then refit the best model on all trainable lines and save it.

    Ties are broken in favour of the smallest forest.
    """
    training_set = TrainingSet(
        select_trainable_lines(lines).withColumn(
            "fold", (deterministic_uniform(seed) * num_folds).cast("int")
        ),
        keep=["fold"],
    )
    forest = training_set.forest(ForestSettings(seed=seed))
    param_grid = [
        (num_trees, depth)
        for num_trees in sorted(tree_counts)
        for depth in sorted(depths)
    ]
    validator = CrossValidator(
        estimator=forest,
        estimatorParamMaps=[
            {forest.numTrees: num_trees, forest.maxDepth: depth}
            for num_trees, depth in param_grid
        ],
        evaluator=RegressionEvaluator(labelCol=LABEL),
        numFolds=num_folds,
        foldCol="fold",
        parallelism=len(param_grid),
    )
    cv_model = validator.fit(training_set.rows.select("features", LABEL, "fold"))
    store.save(training_set.complete(cv_model.bestModel), training_set.last_day)
    cv_rmses = [float(rmse) for rmse in cv_model.avgMetrics]
    best_index = cv_rmses.index(min(cv_rmses))
    rows = [
        (*params, training_set.count, cv_rmses[i], i == best_index)
        for i, params in enumerate(param_grid)
    ]
    schema = (
        "trees int, max_depth int, usable_rows bigint, cv_rmse double, is_best boolean"
    )
    return lines.sparkSession.createDataFrame(rows, schema)


class _EvaluationResult(NamedTuple):
    train_rows: int | None
    test_rows: int
    baseline_rmse: float | None
    rmse: float


def _evaluate_model(
    model: PipelineModel, training_set: TrainingSet | None, holdout_df: DataFrame
) -> _EvaluationResult:
    metrics = evaluate_holdout(
        model, holdout_df, training_set.mean_sales if training_set else None
    )
    return _EvaluationResult(
        train_rows=training_set.count if training_set else None, **metrics._asdict()
    )


def backtest_by_month(
    lines: DataFrame,
    num_months: int = 3,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """For each of the latest months, train on all earlier data and evaluate on that month."""
    trainable_df = select_trainable_lines(lines)
    month_starts = trainable_df.select(
        F.trunc("order_date", "month").alias("start")
    ).distinct()
    # Fetch one extra month and drop the oldest, so every test month has at least one earlier month to train on.
    test_months = [
        row.start for row in month_starts.orderBy(F.desc("start")).take(num_months + 1)
    ][:-1]

    def backtest_month(month_start: date) -> tuple:
        training_set = TrainingSet(
            trainable_df.filter(F.col("order_date") < month_start)
        )
        holdout_df = trainable_df.filter(
            F.col("order_date").between(month_start, F.last_day(F.lit(month_start)))
        )
        return month_start, *_evaluate_model(
            training_set.fit(training_set.forest(settings)), training_set, holdout_df
        )

    rows = run_concurrently(lines.sparkSession, backtest_month, test_months)
    return lines.sparkSession.createDataFrame(
        rows, f"month_start date, {_EVALUATION_SCHEMA}"
    )


def retrain_and_promote(
    lines: DataFrame,
    store: ModelStore,
    evaluation_days: int = EVALUATION_DAYS,
    initial_model_age_days: int = 120,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Train a candidate and promote it only if it outperforms the saved model on the latest ``evaluation_days``.

    The candidate is trained on all earlier lines. An empty store is first initialised with a model trained
    on lines at least ``initial_model_age_days`` days old. For an existing model, the training row count
    and baseline RMSE are unknown and reported as null. Both models are evaluated only on dates that
    neither was trained on; ``NoEvaluationRowsError`` is raised if there are none.
    """
    trainable_df = select_trainable_lines(lines)
    latest_date = trainable_df.agg(F.max("order_date")).first()[0]
    if latest_date is None:
        raise NoTrainingRowsError(
            "There are no usable order lines to train or to try a model on."
        )
    cutoff_date = max(
        latest_date - timedelta(evaluation_days),
        (store.exists() and store.trained_until()) or date.min,
    )
    if cutoff_date >= latest_date:
        raise NoEvaluationRowsError(
            f"The saved model has learnt from orders up to {cutoff_date}, and there are no later ones."
        )
    holdout_df = trainable_df.filter(F.col("order_date") > cutoff_date)

    def build_training_set(min_age_days: int, model_role: str) -> TrainingSet:
        return TrainingSet(
            trainable_df.filter(
                F.col("order_date") <= latest_date - timedelta(min_age_days)
            ),
            model_role,
        )

    def evaluate_current() -> _EvaluationResult:
        training_set = (
            None
            if store.exists()
            else build_training_set(initial_model_age_days, "current")
        )
        if training_set:
            store.save(
                training_set.fit(training_set.forest(settings)), training_set.last_day
            )
        return _evaluate_model(store.load(), training_set, holdout_df)

    def evaluate_candidate() -> tuple[PipelineModel, _EvaluationResult]:
        training_set = build_training_set(evaluation_days, "candidate")
        model = training_set.fit(training_set.forest(settings))
        return model, _evaluate_model(model, training_set, holdout_df)

    current_metrics, (candidate_model, candidate_metrics) = run_concurrently(
        lines.sparkSession, operator.call, [evaluate_current, evaluate_candidate]
    )
    promoted = candidate_metrics.rmse < current_metrics.rmse
    if promoted:
        store.save(candidate_model, latest_date - timedelta(evaluation_days))
    log.info(
        "Candidate RMSE is %s against %s; promoted: %s",
        candidate_metrics.rmse,
        current_metrics.rmse,
        promoted,
    )
    rows = [
        ("current", *current_metrics, not promoted),
        ("candidate", *candidate_metrics, promoted),
    ]
    return lines.sparkSession.createDataFrame(
        rows, f"model_role string, {_EVALUATION_SCHEMA}, serving boolean"
    )


def compare_regressors(
    lines: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Compare the RMSE of random forest, gradient-boosted trees, linear regression and a mean baseline on one holdout set."""
    train_df, holdout_df = split(
        select_trainable_lines(lines), settings.test_share, settings.seed
    )
    training_set = TrainingSet(train_df)
    numeric_assembler = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES), outputCol="numbers"
    )
    estimators = {
        "forest": training_set.forest(settings),
        "boosted": GBTRegressor(
            maxIter=20,
            maxDepth=5,
            maxBins=training_set.bins,
            seed=settings.seed,
            labelCol=LABEL,
        ),
        "linear": Pipeline(
            stages=[
                numeric_assembler,
                LinearRegression(featuresCol="numbers", labelCol=LABEL),
            ]
        ),
    }
    holdout_metrics = run_concurrently(
        lines.sparkSession,
        lambda estimator: evaluate_holdout(
            training_set.fit(estimator), holdout_df, training_set.mean_sales
        ),
        estimators.values(),
    )
    test_rows, _, baseline_rmse = holdout_metrics[0]
    rmse_by_model = {
        **{name: metrics.rmse for name, metrics in zip(estimators, holdout_metrics)},
        "mean": baseline_rmse,
    }
    rows = [
        (name, training_set.count + test_rows, test_rows, rmse)
        for name, rmse in rmse_by_model.items()
    ]
    schema = "model_name string, usable_rows bigint, test_rows bigint, rmse double"
    return lines.sparkSession.createDataFrame(rows, schema)
