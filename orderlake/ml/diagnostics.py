"""Model and data diagnostics: baselines, error analysis, feature statistics and input drift."""

from itertools import combinations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.dates import with_calendar_features
from orderlake.ml.features import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    select_trainable_lines,
    with_split,
)
from orderlake.ml.forest import (
    DEFAULT_FOREST_SETTINGS,
    ForestSettings,
    fit_with_holdout,
    predict,
)
from orderlake.operators.columns import unpivot_categories
from orderlake.operators.keyed import join_lookup
from orderlake.operators.refine import get_new_events
from orderlake.schema import CATEGORY_COLUMNS
from orderlake.session import materialize


def _root_mean_square(error: Column) -> Column:
    return F.sqrt(F.avg(F.pow(error, 2)))


def baseline_errors(lines: DataFrame) -> DataFrame:
    """Compute RMSE and MAE for three naive baselines to compare the model against."""
    product_totals = materialize(
        lines.groupBy("product_card_id").agg(
            F.sum(LABEL).alias("total"), F.count("*").alias("lines")
        )
    )
    overall_mean = product_totals.selectExpr("sum(total) / sum(lines)").first()[0]
    product_means = product_totals.selectExpr(
        "product_card_id", "total / lines AS product_mean"
    )
    predictors = {
        "overall_mean": F.lit(overall_mean).cast("double"),
        "product_mean": F.col("product_mean"),
        "price_times_quantity": F.expr("double(product_price) * order_item_quantity"),
    }
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("row_count"),
            _root_mean_square(prediction - F.col(LABEL)).alias("rmse"),
            F.avg(F.abs(prediction - F.col(LABEL))).alias("mae"),
        )
        for name, prediction in predictors.items()
    ]
    summary = join_lookup(lines, product_means, ["product_card_id"]).agg(
        F.array(*metrics).alias("results")
    )
    return summary.select(F.inline("results"))


def feature_correlations(lines: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations among the numeric features and the label.

    One pass computes the means and a second sums products of deviations. This is several times cheaper
    than 21 ``corr`` aggregates, which also fail on a constant column in ANSI mode.
    """
    variables = sorted((*NUMERIC_FEATURES, LABEL))
    df = with_calendar_features(select_trainable_lines(lines))
    # Use the exact value for constant columns: floating-point error in avg could produce non-zero deviations.
    means = ", ".join(
        f"if(min({name}) = max({name}), min({name}), avg({name})) AS {name}"
        for name in variables
    )
    deviations = df.withColumn(
        "mean", df.selectExpr(f"struct({means})").scalar()
    ).selectExpr(*(f"{name} - mean.{name} AS {name}" for name in variables))
    pairs = (
        f"struct('{a}' AS variable_a, '{b}' AS variable_b, count(*) AS row_count, "
        f"try_divide(sum({a} * {b}), sqrt(sum({a} * {a}) * sum({b} * {b}))) AS correlation)"
        for a, b in combinations(variables, 2)
    )
    return deviations.selectExpr(f"array({', '.join(pairs)}) AS pairs").select(
        F.inline("pairs")
    )


def category_drift(history: DataFrame, bronze: DataFrame) -> DataFrame:
    """Compare each category value's share of the training history with its share of new events."""
    historical = history.selectExpr(*CATEGORY_COLUMNS, "false AS live")
    live = get_new_events(bronze, history, CATEGORY_COLUMNS).selectExpr(
        *CATEGORY_COLUMNS, "true AS live"
    )
    combination_counts = (
        historical.unionByName(live).groupBy(*CATEGORY_COLUMNS, "live").count()
    )
    value_counts = (
        unpivot_categories(combination_counts, CATEGORY_COLUMNS)
        .groupBy("column_name", "category_value")
        .agg(
            F.expr("sum(if(live, 0, count)) AS history_rows"),
            F.expr("sum(if(live, count, 0)) AS live_rows"),
        )
    )
    column_window = Window.partitionBy("column_name")
    shares = {
        f"{source}_share": F.col(f"{source}_rows")
        / F.greatest(F.sum(f"{source}_rows").over(column_window), F.lit(1))
        for source in ("history", "live")
    }
    return value_counts.withColumns({**shares, "unseen": F.col("history_rows") == 0})


def holdout_predictions(
    lines: DataFrame, settings: ForestSettings = DEFAULT_FOREST_SETTINGS
) -> DataFrame:
    """Fit a model and return all trainable lines with ``split_name`` and, for the test set, a ``prediction``."""
    model = fit_with_holdout(lines, settings).model
    split_lines = with_split(
        select_trainable_lines(lines), settings.test_share, settings.seed
    )
    return predict(model, split_lines, only=F.col("split_name") == "test")


def error_by_group(predictions: DataFrame) -> DataFrame:
    """Compute test error metrics per category value from the output of ``holdout_predictions``."""
    errors = predictions.selectExpr(*CATEGORY_COLUMNS, f"prediction - {LABEL} AS error")
    return (
        unpivot_categories(errors, CATEGORY_COLUMNS)
        .groupBy("column_name", "category_value")
        .agg(
            F.count("*").alias("usable_rows"),
            F.count("error").alias("test_rows"),
            F.avg("error").alias("bias"),
            F.avg(F.abs("error")).alias("mae"),
            _root_mean_square(F.col("error")).alias("rmse"),
        )
    )


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's importance as its share of the variance explained by the forest."""
    importances = model.stages[-1].featureImportances.toArray().tolist()
    rows = [
        (name, position, importances[position])
        for position, name in enumerate(FEATURES)
    ]
    return spark.createDataFrame(
        rows, "feature_name string, feature_position int, importance double"
    )
